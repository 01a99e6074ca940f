"""Hot symbols are scored in parallel segments with the same results.

A symbol with more rows than ``rows_per_segment`` is cut into ranges that
run as separate window tasks. These checks build one hot symbol and one cold
one (prices and times made up for the tests) and compare split scoring with
whole-sequence scoring, for batch scoring over stored history too, where the
history rows sort ahead of every new tick.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import EPOCH, ticks
from tick_signals.operators import history, indicators, segments


def _batch_and_history(spark):
    hot = [float(10 + (i * 7919) % 13) for i in range(300)]
    batch = ticks(spark, {"hot": hot, "cold": [1.0, 2.0, 3.0, 2.0]})
    # Late ticks: they arrive last (next seqs) with event times 100 s too late.
    late = ticks(spark, {"hot": [9.0, 30.0]}, start_seq=batch.count() + 1).withColumn(
        "timestamp", F.col("timestamp") + F.expr("INTERVAL 100 SECONDS")
    )
    batch = batch.unionByName(late)
    stored = [
        (symbol, EPOCH - dt.timedelta(seconds=60 - i), float(20 + (i * 5) % 7))
        for symbol in ("hot", "cold", "idle")
        for i in range(40)
    ]
    hist = spark.createDataFrame(stored, "symbol string, timestamp timestamp, price double")
    return batch, history.history_for(batch, hist)


def _close(x, y):
    return (x is None and y is None) or (x is not None and y is not None and abs(x - y) <= 1e-9 * max(1.0, abs(x)))


@pytest.mark.parametrize("order", ["event", "arrival"])
def test_incremental_scoring_split_matches_whole(spark, order):
    batch, hist = _batch_and_history(spark)
    whole = history.score_increment(batch, hist, rows_per_segment=None, order=order).collect()
    split = history.score_increment(batch, hist, rows_per_segment=25, order=order).collect()
    a = {r.seq: (r.rsi, r.signal) for r in whole}
    b = {r.seq: (r.rsi, r.signal) for r in split}
    assert a.keys() == b.keys() == {r.seq for r in batch.collect()}
    for seq, (rsi, signal) in a.items():
        assert _close(rsi, b[seq][0]) and signal == b[seq][1]


@pytest.mark.parametrize("order", ["event", "arrival"])
def test_new_ticks_of_a_hot_symbol_spread_over_segments(spark, order):
    batch, hist = _batch_and_history(spark)
    seq_ = history.prepend_history(batch, hist, order=order)
    cols = ("_new", "_order", "seq") if order == "arrival" else ("_order", "seq")
    split = segments.segment_keys(seq_, "symbol", cols, context=6, rows_per_segment=25, split_on=history.SPLIT)
    own = split.where(~F.col(segments.CONTEXT) & (F.col("symbol") == "hot"))
    sizes = [r["count"] for r in own.groupBy(segments.SEGMENT).count().collect()]
    # 302 new ticks and 30 history rows in ranges of about 25 new ticks each.
    assert len(sizes) >= 10
    assert max(sizes) <= 3 * 25 + 30
    history_segments = own.where(~F.col("is_new")).select(segments.SEGMENT).distinct().collect()
    assert [r[0] for r in history_segments] == [0]


def test_history_union_split_matches_whole(spark):
    batch, hist = _batch_and_history(spark)
    whole = history.history_union(batch, hist, rows_per_segment=None)
    split = history.history_union(batch, hist, rows_per_segment=25)
    key = ("symbol", "position", "seq", "timestamp", "price", "is_new")
    assert sorted(tuple(r[k] for k in key) for r in whole.collect()) == sorted(
        tuple(r[k] for k in key) for r in split.collect()
    )


def test_far_outlier_does_not_gather_a_hot_symbol_in_one_segment(spark):
    # One tick of the hot symbol stamped ten years late, as from a bad clock.
    df = ticks(spark, {"hot": [float(10 + (i * 37) % 11) for i in range(400)], "cold": [1.0, 2.0]})
    df = df.withColumn(
        "timestamp",
        F.when(F.col("seq") == 401, F.col("timestamp") + F.expr("INTERVAL 3650 DAYS")).otherwise(F.col("timestamp")),
    )
    split = segments.segment_keys(df, "symbol", ("timestamp", "seq"), context=6, rows_per_segment=40)
    own = split.where(~F.col(segments.CONTEXT) & (F.col("symbol") == "hot"))
    sizes = sorted(r["count"] for r in own.groupBy(segments.SEGMENT).count().collect())
    assert sum(sizes) == 400
    assert len(sizes) >= 8 and sizes[-1] <= 80
    whole = indicators.sequence_indicators(df, period=6, rows_per_segment=None).collect()
    cut = indicators.sequence_indicators(df, period=6, rows_per_segment=40).collect()
    a = {r.seq: r.rsi for r in whole}
    b = {r.seq: r.rsi for r in cut}
    assert a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)


def test_a_record_copied_many_times_is_kept_once_before_the_window(spark):
    df = ticks(spark, {"hot": [float(10 + (i * 37) % 11) for i in range(300)], "cold": [1.0, 2.0, 1.0]})
    # One record landed 600 more times, as a replaying source would.
    copied = df.where(F.col("seq") == 151)
    many = df.unionByName(copied.withColumn("_n", F.explode(F.sequence(F.lit(1), F.lit(600)))).drop("_n"))
    split = segments.segment_keys(many, "symbol", ("timestamp", "seq"), 6, rows_per_segment=40, copies_of="seq")
    own = split.where(~F.col(segments.CONTEXT) & (F.col("symbol") == "hot"))
    assert own.count() == 300
    assert max(r["count"] for r in own.groupBy(segments.SEGMENT).count().collect()) <= 80
    whole = {r.seq: r.rsi for r in indicators.sequence_indicators(df, period=6, rows_per_segment=None).collect()}
    cut = {r.seq: r.rsi for r in indicators.sequence_indicators(many, period=6, rows_per_segment=40).collect()}
    assert whole.keys() == cut.keys() and all(_close(whole[k], cut[k]) for k in whole)


def test_split_scoring_leaves_nothing_cached(spark):
    df = ticks(spark, {"hot": [float(10 + (i * 37) % 11) for i in range(200)]})
    for _ in range(2):
        indicators.sequence_indicators(df, period=6, rows_per_segment=30).collect()
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_many_split_keys_join_by_shuffle_with_the_same_result(spark, monkeypatch):
    df = ticks(spark, {s: [float(10 + (i * 37 + k) % 11) for i in range(120)] for k, s in enumerate("abc")})
    whole = {r.seq: r.rsi for r in indicators.sequence_indicators(df, period=6, rows_per_segment=None).collect()}
    monkeypatch.setattr(segments, "MAX_BROADCAST_KEYS", 1)
    cut = {r.seq: r.rsi for r in indicators.sequence_indicators(df, period=6, rows_per_segment=25).collect()}
    assert whole.keys() == cut.keys() and all(_close(whole[k], cut[k]) for k in whole)
