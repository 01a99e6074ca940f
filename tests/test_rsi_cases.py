"""Hand-worked RSI(6) cases: warm-up, zero denominators, thresholds, missing prices."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.builders import rounded, ticks
from tick_signals.operators import indicators, signals

CASES = {
    "rise": ([1, 2, 3, 4, 5, 6, 7], [100, 100], ["SELL", "SELL"]),
    "fall": ([7, 6, 5, 4, 3, 2, 1], [0, 0], ["BUY", "BUY"]),
    "flat": ([5, 5, 5, 5, 5, 5, 5], [None, None], ["HOLD", "HOLD"]),
    "exactly_70": ([100, 107, 104, 104, 104, 104], [70], ["HOLD"]),
    "exactly_30": ([100, 103, 96, 96, 96, 96], [30], ["HOLD"]),
    "mixed": (
        [10, 12, 11, 14, 12, 13, 9, 8, 8, 15],
        [66.666667, 46.153846, 33.333333, 36.363636, 53.333333],
        ["HOLD"] * 5,
    ),
    "gain_leaves_frame": ([1, 2, 2, 2, 2, 2, 2, 2], [100, 100, None], ["SELL", "SELL", "HOLD"]),
    "missing_price": ([10, 11, None, 20, 19, 21], [75], ["SELL"]),
}


def _scored(spark, series, **kw):
    df = ticks(spark, {k: [None if v is None else float(v) for v in p] for k, p in series.items()})
    out = signals.score_ticks(df, period=6, **kw).orderBy("symbol", "seq").collect()
    by_symbol: dict[str, list] = {}
    for r in out:
        by_symbol.setdefault(r.symbol, []).append(r)
    return by_symbol


def _check(rows, expected_rsi, expected_signals):
    assert all(r.rsi is None and r.signal == "HOLD" for r in rows[:5])
    assert rounded([r.rsi for r in rows[5:]]) == expected_rsi
    assert [r.signal for r in rows[5:]] == expected_signals


@pytest.mark.parametrize("case", sorted(CASES))
def test_each_case_alone(spark, case):
    prices, rsi, sig = CASES[case]
    _check(_scored(spark, {case: prices})[case], rsi, sig)


def test_all_cases_interleaved(spark):
    scored = _scored(spark, {k: v[0] for k, v in CASES.items()})
    for case, (_, rsi, sig) in CASES.items():
        _check(scored[case], rsi, sig)


def test_nan_counts_as_missing(spark):
    prices = [10, 11, float("nan"), 20, 19, 21]
    rows = _scored(spark, {"nan": prices})["nan"]
    assert rounded([rows[5].rsi]) == [75]
    assert rows[5].signal == "SELL"
    assert math.isnan(rows[2].price)


def test_split_segments_match_whole_sequence(spark):
    series = {"hot": [float(10 + (i * 7919) % 13) for i in range(400)], "cold": [1.0, 2.0, 3.0, 2.0, 1.0, 5.0, 4.0]}
    df = ticks(spark, series)
    whole = indicators.sequence_indicators(df, period=6, rows_per_segment=None)
    split = indicators.sequence_indicators(df, period=6, rows_per_segment=17)
    a = {r.seq: (r.delta, r.avg_gain, r.avg_loss, r.rsi) for r in whole.collect()}
    b = {r.seq: (r.delta, r.avg_gain, r.avg_loss, r.rsi) for r in split.collect()}
    assert a.keys() == b.keys()
    for seq, values in a.items():
        for x, y in zip(values, b[seq]):
            assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x))


def test_copies_count_once(spark):
    df = ticks(spark, {"dup": [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 5.0]})
    doubled = df.unionByName(df.where(F.col("seq").isin(2, 4, 6)))
    once = {r.seq: r.rsi for r in indicators.with_rsi(df, period=6).collect()}
    twice = {r.seq: r.rsi for r in indicators.with_rsi(doubled, period=6, rows_per_segment=2).collect()}
    assert once == twice


def test_rsi_is_null_or_in_range_and_symbols_independent(spark):
    a = {"a": [float((i * 31) % 17) for i in range(60)]}
    b = {"b": [float((i * 13) % 7) for i in range(60)]}
    alone = {r.seq: r.rsi for r in indicators.with_rsi(ticks(spark, a), period=6).collect()}
    both = ticks(spark, {**a, **b})
    rows = indicators.with_rsi(both, period=6).collect()
    assert all(r.rsi is None or 0.0 <= r.rsi <= 100.0 for r in rows)
    a_rows = sorted((r for r in rows if r.symbol == "a"), key=lambda r: r.seq)
    assert [r.rsi for r in a_rows] == [alone[s] for s in sorted(alone)]
