"""Candles and bursts equal a plain loop, for any split and order of the landed files and across a stop."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tick_signals.operators import candles, messages
from tick_signals.plans import streams
from tick_signals.sources.tables import read_table
from tick_signals.streaming import summaries

MINUTE = 60_000


def _ticks(spark, base) -> dict[str, list]:
    """Each symbol's priced ticks (ms, seq, price, volume) in time order."""
    found = defaultdict(set)
    accepted = candles.priced_ticks(messages.classify_messages(read_table(spark, base, "tick_messages")))
    for r in accepted.select("symbol", F.unix_millis("timestamp"), "seq", "price", "volume").collect():
        found[r[0]].add((r[1], r[2], r[3], r[4] if r[4] is not None and math.isfinite(r[4]) else 0.0))
    return {symbol: sorted(ticks) for symbol, ticks in found.items()}


def expected_candles(spark, base) -> dict:
    minutes = defaultdict(list)
    for symbol, ticks in _ticks(spark, base).items():
        for tick in ticks:
            minutes[symbol, tick[0] // MINUTE * MINUTE].append(tick)
    return {k: (t[0][2], max(x[2] for x in t), min(x[2] for x in t), t[-1][2], pytest.approx(sum(x[3] for x in t)), len(t)) for k, t in minutes.items()}


def expected_bursts(spark, base) -> dict:
    bursts = {}
    for symbol, ticks in _ticks(spark, base).items():
        groups = []
        for tick in ticks:
            if not groups or tick[0] - groups[-1][-1][0] >= MINUTE:
                groups.append([])
            groups[-1].append(tick)
        bursts |= {(symbol, t[0][0]): (t[-1][0], len(t), pytest.approx(sum(x[3] for x in t)), t[0][2], t[-1][2]) for t in groups}
    return bursts


def _keyed(df, *times) -> dict:
    rows = [tuple(r) for r in df.withColumns({t: F.unix_millis(t) for t in times}).collect()]
    found = {r[:2]: r[2:] for r in rows}
    assert len(found) == len(rows)
    return found


JOBS = {
    "candles": (streams.stream_candles, expected_candles, ("minute",)),
    "bursts": (streams.trading_bursts, expected_bursts, ("started", "ended")),
}


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summaries_equal_a_plain_loop(spark, odd, folder, name):
    base = os.path.join(os.path.dirname(odd), folder)
    job, expected, times = JOBS[name]
    assert _keyed(job(spark, base), *times) == expected(spark, base)


@pytest.mark.parametrize("name", JOBS)
def test_files_in_any_order_and_a_stop_change_nothing(spark, sf0001, tmp_path, monkeypatch, name):
    job, expected, times = JOBS[name]
    landing = str(tmp_path / "landing")
    # Rows dealt by hash: every file holds ticks of all days, so most candles are revised.
    for k in (2, 0, 1):
        read_table(spark, sf0001, "tick_messages").where(F.pmod(F.xxhash64("seq"), F.lit(3)) == k).coalesce(1).write.mode("append").parquet(f"{landing}/tick_messages.parquet")
    add, calls = summaries.add_summaries, []

    def stopped(*args):
        add(*args)
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test after the table was written")

    monkeypatch.setattr(summaries, "add_summaries", stopped)
    with pytest.raises(StreamingQueryException):
        job(spark, landing, run_id=f"stopped-{name}", max_files_per_trigger=1)
    found = job(spark, landing, run_id=f"stopped-{name}", max_files_per_trigger=1)
    assert len(calls) == 4 and _keyed(found, *times) == expected(spark, sf0001)


def test_a_late_tick_joins_two_bursts_and_bursts_pass_midnight(spark):
    # Made-up ticks, in milliseconds around midnight UTC.
    day = 86_400_000
    rows = [(1, "A", day - 70_000), (2, "A", day - 11_000), (3, "A", day + 48_999), (4, "A", day + 170_000), (5, "A", day + 109_000)]
    ticks = spark.createDataFrame(rows, "seq long, symbol string, ms long").selectExpr("seq", "symbol", "timestamp_millis(ms) AS timestamp", "double(seq) AS price", "1D AS volume")
    before, after = (candles.burst_prices(candles.bursts(t)).orderBy("started").collect() for t in (ticks.where("seq < 5"), ticks))
    assert [(r.trades, r.open, r.close) for r in before] == [(3, 1.0, 3.0), (1, 4.0, 4.0)]
    assert [(r.trades, r.open, r.close) for r in after] == [(3, 1.0, 3.0), (1, 5.0, 5.0), (1, 4.0, 4.0)]
