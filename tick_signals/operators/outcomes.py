"""What prices did within some minutes after a signal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tick_signals.functions.numbers import missing_as_null
from tick_signals.operators import indicators, ranges, segments, signals

MINUTE = 60_000_000


def new_signals(ticks: DataFrame, period: int = indicators.PIPELINE_PERIOD, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Every tick as ``(seq, symbol, timestamp, price, signal, is_new)``.

    ``is_new`` marks a BUY or SELL that the symbol's previous tick didn't have.
    """
    scored = indicators.with_rsis(signals.clean_ticks(ticks), [period], rows_per_segment=rows_per_segment)
    signal = signals.settled_signal(F.col(f"rsi_{period}"))
    is_new = (signal != signals.HOLD) & (signal != signals.settled_signal(F.col(f"previous_rsi_{period}")))
    return scored.select("seq", "symbol", "timestamp", "price", signal.alias("signal"), is_new.alias("is_new"))


def outcomes(scored: DataFrame, minutes: Sequence[int]) -> DataFrame:
    """For each new signal and each number of minutes, the prices of the later ticks up to then.

    ``scored`` comes from :func:`new_signals` and is read twice; pass a stored
    table. Ticks at the signal's own time don't count, those exactly at the
    end do. Without any, ``trades`` is 0 and the prices are NULL.
    """
    span = F.explode(F.array(*map(F.lit, minutes))).alias("minutes")
    at = F.unix_micros("timestamp").alias("at")
    price = missing_as_null(F.col("price"))
    ticks = scored.select("symbol", span, at, F.when(price.isNotNull(), F.struct("timestamp", "seq", price.alias("price"))).alias("tick"))
    starts = scored.where("is_new").select("symbol", span, at, F.struct("seq", "timestamp", "signal", "price").alias("row"))
    tick = F.col("tick")
    totals = {"trades": (F.count, F.sum, tick), "high": (F.max, F.max, tick["price"]), "low": (F.min, F.min, tick["price"]), "last": (F.max, F.max, tick)}
    found = ranges.with_totals(starts, ticks, ("symbol", "minutes"), F.col("minutes").cast("long") * F.lit(MINUTE), totals, from_start=False)
    return found.select("row.seq", "minutes", "symbol", "row.timestamp", "row.signal", "row.price", "trades", "high", "low", F.col("last.price").alias("last"))
