"""Signal table semantics: create, upsert, replay, retry, and the micro-batch
processor across batch boundaries. Ticks are made up for the tests."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import EPOCH, rounded, timed_ticks
from tests.conftest import data_root
from tick_signals import schemas
from tick_signals.operators import messages, signals
from tick_signals.plans import store
from tick_signals.sources import signal_table as st
from tick_signals.streaming import processor


def _rows(df):
    def price(x):
        return "nan" if x is not None and math.isnan(x) else x

    return sorted((r.symbol, str(r.timestamp), price(r.price), r.signal) for r in df.collect())


def test_create_only_when_absent(spark, tmp_path):
    path = str(tmp_path / "signals")
    st.ensure_signal_table(spark, path)
    assert st.read_signals(spark, path).count() == 0
    seed = spark.createDataFrame([("A", EPOCH, 1.0, "BUY")], schemas.SIGNALS)
    st.ensure_signal_table(spark, path, seed=seed)
    assert st.read_signals(spark, path).count() == 0


def test_upsert_replaces_keys_and_replays_idempotently(spark, tmp_path):
    path = str(tmp_path / "signals")
    stored = spark.createDataFrame(
        [("A", EPOCH, 1.0, "BUY"), ("A/B", EPOCH, float("nan"), "SELL")], schemas.SIGNALS
    )
    st.ensure_signal_table(spark, path, seed=stored)
    updates = spark.createDataFrame(
        [("A", EPOCH, 2.0, "HOLD", 5), ("A", EPOCH, 3.0, "SELL", 9), ("C", EPOCH, 4.0, "HOLD", 1)],
        "symbol STRING, timestamp TIMESTAMP, price DOUBLE, signal STRING, seq BIGINT",
    )
    st.upsert_signals(spark, updates, path)
    once = _rows(st.read_signals(spark, path))
    st.upsert_signals(spark, updates, path)
    assert _rows(st.read_signals(spark, path)) == once
    by_symbol = {r[0]: r for r in once}
    assert by_symbol["A"][2] == 3.0 and by_symbol["C"][2] == 4.0
    assert by_symbol["A/B"][3] == "SELL"
    assert st.read_signals(spark, path, symbols=["A/B"]).count() == 1


def test_upsert_reads_only_the_days_it_touches(spark, tmp_path):
    import datetime as dt

    path = str(tmp_path / "signals")
    other_day = EPOCH - dt.timedelta(days=3)
    stored = spark.createDataFrame(
        [("A", EPOCH, 1.0, "BUY"), ("A", other_day, 7.0, "SELL")], schemas.SIGNALS
    )
    st.ensure_signal_table(spark, path, seed=stored)
    untouched = [d for d in os.listdir(path) if d.startswith("day=") and d != f"day={EPOCH.date()}"]
    assert untouched == [f"day={other_day.date()}"]
    # An unreadable file made up for the test: any read of that day fails.
    with open(os.path.join(path, untouched[0], "broken.parquet"), "wb") as f:
        f.write(b"not parquet")
    updates = spark.createDataFrame(
        [("A", EPOCH, 2.0, "HOLD", 1), ("B", EPOCH, 3.0, "SELL", 2)],
        "symbol STRING, timestamp TIMESTAMP, price DOUBLE, signal STRING, seq BIGINT",
    )
    st.upsert_signals(spark, updates, path)
    today = spark.read.parquet(os.path.join(path, f"day={EPOCH.date()}"))
    assert sorted((r.symbol, r.price, r.signal) for r in today.collect()) == [("A", 2.0, "HOLD"), ("B", 3.0, "SELL")]


def test_backfill_retry_reads_the_table_before_its_first_attempt(spark):
    base = os.path.join(data_root(), "sf0.001")
    first = _rows(store.signal_backfill(spark, base, run_id="retry-test"))
    again = _rows(store.signal_backfill(spark, base, run_id="retry-test"))
    assert first == again


def _messages(spark, points, start_seq):
    rows = []
    for i, (second, price) in enumerate(points):
        body = {"symbol": "S", "price": price, "volume": 1.0, "timestamp": int(EPOCH.timestamp() * 1000) + second * 1000}
        rows.append((start_seq + i, bytearray(json.dumps(body).encode())))
    return spark.createDataFrame(rows, "seq BIGINT, value BINARY")


# Ticks are (second, price) in arrival order; each inner list is a micro-batch.
BOUNDARY_CASES = {
    "in_order": ([[(1, 10), (2, 12), (3, 11)], [(4, 14), (5, 12), (6, 13), (7, 9)]], 46.153846, 7),
    "same_time_one_batch": ([[(1, 10), (2, 11), (3, 20), (3, 12), (4, 13), (5, 14), (6, 15)]], 61.904762, 6),
    "same_time_two_batches": ([[(1, 10), (2, 11), (3, 20), (3, 12)], [(4, 13), (5, 14), (6, 15)]], 100.0, 6),
    "late_tick": ([[(1, 10), (2, 11), (3, 12), (5, 13), (6, 14), (7, 15)], [(4, 5)]], 33.333333, 7),
    "after_late_tick": (
        [[(1, 10), (2, 11), (3, 12), (5, 13), (6, 14), (7, 15)], [(4, 5)], [(8, 16)]], 63.157895, 8,
    ),
}


@pytest.mark.parametrize("case", sorted(BOUNDARY_CASES))
def test_processor_batch_boundaries(spark, tmp_path, case):
    batches, last_rsi, stored = BOUNDARY_CASES[case]
    table, work = str(tmp_path / "table"), str(tmp_path / "work")
    st.ensure_signal_table(spark, table)
    processor.seed_history(spark, table, work, depth=30)
    seq = 1
    for batch_id, points in enumerate(batches):
        batch = _messages(spark, points, seq)
        if batch_id == len(batches) - 1:
            accepted = messages.classify_messages(batch).where("reason IS NULL")
            previous = processor.history_before(spark, work, batch_id)
            scored = processor.score_batch(accepted, previous).orderBy(F.col("seq").desc()).first()
            assert rounded([scored.rsi]) == [last_rsi]
        processor.process_batch(spark, batch, batch_id, table, work)
        seq += len(points)
    assert st.read_signals(spark, table).count() == stored


def test_processor_replayed_batch_changes_nothing(spark, tmp_path):
    table, work = str(tmp_path / "table"), str(tmp_path / "work")
    st.ensure_signal_table(spark, table)
    processor.seed_history(spark, table, work, depth=30)
    b0 = _messages(spark, [(1, 10), (2, 12), (3, 11)], 1)
    b1 = _messages(spark, [(4, 14), (5, 12), (6, 13), (7, 9)], 4)
    processor.process_batch(spark, b0, 0, table, work)
    processor.process_batch(spark, b1, 1, table, work)
    before = _rows(st.read_signals(spark, table))
    processor.process_batch(spark, b1, 1, table, work)
    assert _rows(st.read_signals(spark, table)) == before


def test_event_order_scores_late_tick_at_its_time(spark):
    df = timed_ticks(spark, "S", [(1, 10), (2, 11), (3, 12), (5, 13), (6, 14), (7, 15), (4, 5)])
    event = {r.seq: r.rsi for r in signals.score_ticks(df, order="event").collect()}
    arrival = {r.seq: r.rsi for r in signals.score_ticks(df, order="arrival").collect()}
    assert event[7] is None
    assert rounded([arrival[7]]) == [33.333333]
