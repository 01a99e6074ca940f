"""Small inputs the tests build by hand.

Symbols, prices and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tick_signals import schemas

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ticks(spark: SparkSession, series: dict[str, list], start_seq: int = 1) -> DataFrame:
    """Decoded ticks: each symbol's prices one second apart, seq in list order.

    Symbols are interleaved by position so that their seqs alternate.
    """
    rows = []
    seq = start_seq
    longest = max(len(p) for p in series.values())
    for i in range(longest):
        for symbol, prices in series.items():
            if i < len(prices):
                ts = EPOCH + dt.timedelta(seconds=i + 1)
                rows.append((seq, symbol, prices[i], 1.0, ts, ts.strftime("%Y-%m-%d %H:%M:%S")))
                seq += 1
    return spark.createDataFrame(rows, schemas.TICKS)


def timed_ticks(spark: SparkSession, symbol: str, points: list[tuple[int, float]], start_seq: int = 1) -> DataFrame:
    """Decoded ticks of one symbol from ``(second, price)`` pairs in arrival order."""
    rows = []
    for i, (second, price) in enumerate(points):
        ts = EPOCH + dt.timedelta(seconds=second)
        rows.append((start_seq + i, symbol, float(price), 1.0, ts, ts.strftime("%Y-%m-%d %H:%M:%S")))
    return spark.createDataFrame(rows, schemas.TICKS)


def rounded(values, places: int = 6):
    return [None if v is None else round(v, places) for v in values]
