"""Streams equal their batch definitions, across micro-batch splits and a
restart from the checkpoint. The landed tables are rewritten as several
files, one after another, from the sf0.01 tables."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tick_signals.operators import indicators, messages, views
from tick_signals.plans import streams
from tick_signals.sources.tables import read_table
from tick_signals.streaming import ingest, snapshot

PARTS = 4


def _land(spark, source, target, name, parts=PARTS, upto=None):
    """Write table ``name`` as ``parts`` files split by seq range; only the first ``upto`` now."""
    df = read_table(spark, source, name)
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    for k in range(parts if upto is None else upto):
        piece = df.where((F.col("seq") >= lo + k * step) & (F.col("seq") < lo + (k + 1) * step))
        piece.coalesce(1).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


def _land_rest(spark, source, target, name, done):
    df = read_table(spark, source, name)
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // PARTS + 1
    for k in range(done, PARTS):
        piece = df.where((F.col("seq") >= lo + k * step) & (F.col("seq") < lo + (k + 1) * step))
        piece.coalesce(1).write.mode("append").parquet(os.path.join(target, f"{name}.parquet"))


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.01")


def _batch_arrival_scores(spark, source):
    decoded = messages.classify_messages(read_table(spark, source, "tick_messages"))
    accepted = decoded.where("reason IS NULL")
    return {
        r.seq: r.rsi
        for r in indicators.with_rsi(accepted, period=6, order="arrival", rows_per_segment=None).collect()
    }


def test_stateful_stream_equals_batch_across_restart(spark, source, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, source, landing, "tick_messages", upto=2)
    first = streams.stream_rsi_stateful(spark, landing, run_id="restart", max_files_per_trigger=1).count()
    _land_rest(spark, source, landing, "tick_messages", done=2)
    out = streams.stream_rsi_stateful(spark, landing, run_id="restart", max_files_per_trigger=1)
    rows = out.collect()
    assert 0 < first < len(rows)
    got = {r.seq: r.rsi for r in rows}
    assert len(got) == len(rows)
    want = _batch_arrival_scores(spark, source)
    assert got.keys() == want.keys()
    for seq, rsi in want.items():
        other = got[seq]
        assert (rsi is None and other is None) or math.isclose(rsi, other, rel_tol=1e-9, abs_tol=1e-9)


def test_snapshot_is_latest_scored_tick(spark, source, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, source, landing, "tick_messages")
    snap = {r.symbol: r for r in streams.stream_snapshot(spark, landing, run_id="snap", max_files_per_trigger=2).collect()}
    decoded = messages.classify_messages(read_table(spark, source, "tick_messages")).where("reason IS NULL")
    latest = decoded.groupBy("symbol").agg(F.max_by("seq", F.struct("timestamp", "seq")).alias("seq"))
    want = {r.symbol: r.seq for r in latest.collect()}
    assert {s: r.seq for s, r in snap.items()} == want


def test_a_failed_snapshot_write_leaves_the_last_one_readable(spark, tmp_path):
    path, landing = str(tmp_path / "snapshot"), str(tmp_path / "scored")
    assert snapshot.read_snapshot(spark, path).collect() == []
    scored = spark.createDataFrame([("A", 1, 2.0)], "symbol string, seq long, price double").selectExpr("seq", "symbol", "timestamp_seconds(seq) AS timestamp", "price", "0D AS rsi", "'HOLD' AS signal")
    for k in range(4):
        scored.withColumn("seq", F.col("seq") + k).write.mode("append").parquet(landing)
    stream = spark.readStream.schema(scored.schema).option("maxFilesPerTrigger", 1).parquet(landing)
    snapshot.start_snapshot(stream, path, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    versions = sorted(os.listdir(path))
    assert len(versions) == snapshot.KEPT_VERSIONS
    # A write that was cut off: files, but no mark of success.
    scored.write.parquet(f"{path}/v={99:012d}")
    os.remove(f"{path}/v={99:012d}/_SUCCESS")
    (row,) = snapshot.read_snapshot(spark, path).collect()
    assert (row.symbol, row.seq) == ("A", 4)


def test_signal_table_stream_upserts_every_accepted_message(spark, source, tmp_path):
    landing = str(tmp_path / "landing")
    read_table(spark, source, "market_signals").write.parquet(os.path.join(landing, "market_signals.parquet"))
    _land(spark, source, landing, "tick_messages")
    table = streams.stream_signal_table(spark, landing, run_id="t2", max_files_per_trigger=1)
    decoded = messages.classify_messages(read_table(spark, source, "tick_messages")).where("reason IS NULL")
    keys = decoded.select("symbol", "timestamp").distinct()
    stored = read_table(spark, source, "market_signals").select("symbol", "timestamp")
    assert table.count() == keys.unionByName(stored).distinct().count()
    assert table.groupBy("symbol", "timestamp").count().where("count > 1").count() == 0
    assert set(r.signal for r in table.join(keys, ["symbol", "timestamp"]).collect()) <= {"BUY", "SELL", "HOLD"}


def test_latest_per_symbol_matches_views(spark, source):
    signals_ = read_table(spark, source, "market_signals")
    a = {r.symbol: str(r.timestamp) for r in views.latest_per_symbol(signals_).collect()}
    b = {r.symbol: str(r.timestamp) for r in signals_.groupBy("symbol").agg(F.max("timestamp").alias("timestamp")).collect()}
    assert a == b


def test_ingest_keeps_encoded_records_and_sorts_out_rejects(spark, tmp_path):
    # Made-up frames: a good one, its copy, one without a price, one that is no JSON, none at all, and another channel.
    trade = '{"stream":"x@trade","data":{"s":"X","p":%s,"q":"2","T":1741000000000}}'
    frames_ = [(1, trade % '"1.5"'), (1, trade % '"1.5"'), (2, trade % "null"), (3, "{"), (4, None), (5, '{"stream":"x@depth","data":{}}')]
    spark.createDataFrame(frames_, "seq long, value string").write.parquet(str(tmp_path / "landed"))
    # A name listed twice must not double the rejects.
    aliases = spark.createDataFrame([("Y", "Why"), ("Y", "Why")], "raw_symbol string, symbol string")
    published, plans = [], []

    def sink(records, batch_id):
        plans.append(records._jdf.queryExecution().optimizedPlan().toString())
        published.extend(records.collect())

    stream = spark.readStream.schema("seq long, value string").parquet(str(tmp_path / "landed"))
    ingest.start_ingest(stream, aliases, sink, str(tmp_path / "rejects"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    ((seq, key, value),) = published
    assert (seq, key, json.loads(value)["price"]) == (1, "X", 1.5)
    rejects = spark.read.parquet(str(tmp_path / "rejects")).select("seq", "value", "reason").collect()
    assert sorted(map(tuple, rejects)) == [(2, trade % "null", "bad_price"), (3, "{", "bad_envelope"), (4, None, "bad_envelope")]
    # Whatever the sink does with the records, they are not encoded again.
    assert all("json" not in plan.split("InMemoryRelation")[0].lower() for plan in plans)
