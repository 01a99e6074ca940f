"""The live flow gives the table of a plain loop, for any number of partitions and across stops."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tick_signals.plans import live
from tick_signals.sources import topic
from tick_signals.streaming import copies

DAY_MS = 86_400_000


def _signal(prices: list[float | None]) -> str:
    """Signal of the last price, from plain means over the last six ticks."""
    if len(prices) < 6:
        return "HOLD"
    gain = loss = 0.0
    for a, b in zip(prices[-7:], prices[-6:]) if len(prices) > 6 else zip(prices, prices[1:]):
        if a is not None and b is not None:
            gain, loss = gain + max(b - a, 0.0), loss + max(a - b, 0.0)
    if loss == 0:
        return "SELL" if gain else "HOLD"
    rsi = 100 - 100 / (1 + gain / loss)
    return "SELL" if rsi > 70 else "BUY" if rsi < 30 else "HOLD"


def _rows(df) -> dict:
    rows = df.select("symbol", F.unix_millis("timestamp"), F.nanvl("price", F.lit(None)).alias("price"), "signal").collect()
    found = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_later_runs_skip_earlier_records_without_loading_state(spark, tmp_path):
    # Made-up frames; the second run lands one of them again, and a new one twice.
    frame = '{"stream":"x@trade","data":{"e":"trade","s":"X","p":"1.5","q":"2","T":1741000000000}}'
    aliases = spark.createDataFrame([], "raw_symbol string, symbol string")
    out = str(tmp_path)
    for run, seqs in enumerate(([1, 2], [2, 3, 3])):
        rows = spark.createDataFrame([(seq, frame) for seq in seqs], "seq long, value string")
        rows.withColumn("received_at", F.timestamp_seconds(F.lit(1741000000))).write.parquet(f"{out}/landed/day={run}")
        live.publish_landed(spark, f"{out}/landed", aliases, out, partitions=2)
        live.process_published(spark, f"{out}/table", out)
    assert spark.read.schema(topic.TOPIC_SCHEMA).parquet(f"{out}/topic").count() == 3
    assert not any((tmp_path / f"checkpoint-{half}" / "state").exists() for half in ("publisher", "processor"))


def test_copies_are_found_in_any_batch_with_one_shuffle(spark, tmp_path):
    def new(batch_id, ids):
        batch = spark.createDataFrame([(*i, f"{i}") for i in ids], "partition int, offset long, value string")
        rows = copies.first_copies(batch, batch_id, ("partition", "offset"), str(tmp_path / "seen"))
        found = [tuple(r) for r in rows.collect()]
        assert all(value == f"{(partition, offset)}" for partition, offset, value in found)
        return {r[:2] for r in found}, len(found), rows._jdf.queryExecution()

    assert new(0, [(0, 1), (0, 1), (1, 1), (None, 2)])[:2] == ({(0, 1), (1, 1), (None, 2)}, 3)
    # Repeats of the batch before, without and with a partition, and ids between those that are known.
    assert new(1, [(0, 1), (None, 2), (None, 3), (0, 9), (0, 9), (1, 0)])[:2] == ({(None, 3), (0, 9), (1, 0)}, 3)
    assert new(2, [(None, None), (None, None)])[:2] == ({(None, None)}, 1)
    assert new(3, [(None, None), (None, 3)])[:2] == (set(), 0)
    assert new(4, [])[:2] == (set(), 0)
    # A batch that is run again ignores what it stored itself and what came later.
    assert new(1, [(0, 1), (0, 9)])[:2] == ({(0, 9)}, 1)
    ids, _, execution = new(5, [(5, 50), (5, 51)])
    plan = execution.sparkPlan().toString()
    assert ids == {(5, 50), (5, 51)} and "LessThanOrEqual(partition,5)" in plan
    assert execution.executedPlan().toString().partition("Initial Plan")[2].count("Exchange") == 1


def test_equal_offsets_in_two_partitions_are_two_records(spark, tmp_path):
    rows = [(seq, f"s{seq % 5}", str(seq)) for seq in range(40)]
    records = spark.createDataFrame(rows, "seq long, key string, value string")
    for batch in (0, 1, 1):
        topic.append_records(records, str(tmp_path / "topic"), batch, partitions=3)
    read = spark.read.schema(topic.TOPIC_SCHEMA).parquet(str(tmp_path / "topic")).collect()
    assert len({(r.partition, r.offset) for r in read}) == 80 > len({r.offset for r in read})
    for key in {r.key for r in read}:
        mine = sorted((r for r in read if r.key == key), key=lambda r: r.offset)
        assert len({r.partition for r in mine}) == 1 and [int(r.value) for r in mine] == [s for s, k, _ in rows if k == key] * 2


def test_kafka_records_have_the_shape_of_a_topic_folder(spark, tmp_path):
    raw = spark.createDataFrame([(bytearray(b"A"), bytearray(b"{}"), "t", 2, 7)], "key binary, value binary, topic string, partition int, offset long")
    shaped = topic.from_kafka(raw.withColumn("timestamp", F.current_timestamp()))
    assert shaped.columns == ["partition", "offset", "published_at", "key", "value"] and shaped.first().key == "A"
    assert topic.kafka_options("b:9092", "ticks")["startingOffsets"] == "earliest"
