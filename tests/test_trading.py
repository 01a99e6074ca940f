"""Jobs that hold signals against later prices, and the feed report, against plain loops."""

from __future__ import annotations

import math
import os
from bisect import bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tick_signals.operators import asof, backtest, feed
from tick_signals.plans import messages, store, trading


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, odd):
    return os.path.join(os.path.dirname(odd), request.param)


@pytest.mark.parametrize("base, rows_per_segment", [("odd", None), ("sf0.01", 40)], indirect=["base"])
def test_jobs_match_reference_sql_with_symbols_whole_and_in_segments(spark, base, rows_per_segment):
    backtested = trading.signal_backtest(spark, base, rows_per_segment=rows_per_segment)
    assert assert_same_rows(backtested, base, trading.SIGNAL_BACKTEST_SQL, rel=1e-6, key=["symbol", "period"]) > 0
    followed = trading.signal_outcomes(spark, base, rows_per_segment=rows_per_segment)
    assert assert_same_rows(followed, base, trading.SIGNAL_OUTCOMES_SQL, key=["seq", "minutes"]) > 0


def test_backtest_equals_a_plain_loop_however_it_is_cut(spark):
    # Made-up sides: positions carried over segments, sells before any buy, a symbol without trades.
    sides = {"A": "SBBSSBSBBBSB", "B": "BSSSBBBBBBBB", "C": "SSSS", "D": "BSBSBSBSBSBS", "E": "B"}
    names = {"B": "BUY", "S": "SELL"}
    rows = [(s, 6, i + 1, i + 1, names[side], float((i * 7 + ord(s)) % 11 + 1)) for s, text in sides.items() for i, side in enumerate(text)]
    rows += [(s, 6, 0, 0, None, None) for s in "ABCDEF"]
    events = spark.createDataFrame(rows, "symbol string, period int, at int, seq long, side string, price double")
    events = events.withColumn("timestamp", F.timestamp_seconds("at")).drop("at")
    want = {}
    for symbol in "ABCDEF":
        trades, wins, total, bought = 0, 0, 0.0, None
        for _, _, _, _, side, price in sorted(r for r in rows if r[0] == symbol and r[4]) if symbol != "F" else []:
            if side == "BUY" and bought is None:
                bought = price
            elif side == "SELL" and bought is not None:
                trades, wins, total, bought = trades + 1, wins + (price > bought), total + math.log(price / bought), None
        want[symbol] = (trades, wins, pytest.approx(total), bought)
    for size in (None, 6, 2, 1):
        assert {r.symbol: (r.trades, r.wins, r.log_return, r.open_price) for r in backtest.backtest(events, size).collect()} == want


@pytest.mark.parametrize("base, rows_per_segment", [("odd", None), ("sf0.01", 50)], indirect=["base"])
def test_signal_in_force_equals_a_search(spark, base, rows_per_segment):
    table = defaultdict(list)
    for r in store.signal_upsert(spark, base).select("symbol", F.unix_millis("timestamp"), "signal", F.col("price").cast("string")).collect():
        table[r[0]].append(tuple(r[1:]))
    for rows in table.values():
        rows.sort(key=lambda r: r[0])
    accepted = {r.seq for r in messages.tick_rejects(spark, base).where("reason IS NULL").collect()}
    found = trading.signal_in_force(spark, base, rows_per_segment)
    assert found.columns == ["seq", "symbol", "timestamp", "price", "signal", "signal_time", "signal_price"]
    rows = found.select("seq", "symbol", F.unix_millis("timestamp"), F.unix_millis("signal_time"), "signal", F.col("signal_price").cast("string")).collect()
    assert {r.seq for r in rows} == accepted and len(rows) == len(accepted)
    for _, symbol, at, *got in rows:
        place = bisect_right(table[symbol], at, key=lambda r: r[0])
        assert tuple(got) == (table[symbol][place - 1] if place else (None, None, None))


def test_a_fact_is_carried_over_segments_without_any(spark):
    rows = spark.createDataFrame([(i, "A", i) for i in range(20)] + [(99, "B", 5)], "seq long, symbol string, timestamp long")
    facts = spark.createDataFrame([("A", 3, None), ("A", 2, "x"), ("C", 1, "y")], "symbol string, timestamp long, said string")
    got = asof.with_latest(asof.timeline(rows, facts), {"said": "said", "since": "timestamp"}, rows_per_segment=2)
    assert {r.seq: (r.said, r.since) for r in got.collect()} == {99: (None, None), 0: (None, None), 1: (None, None), 2: ("x", 2), **{i: (None, 3) for i in range(3, 20)}}
