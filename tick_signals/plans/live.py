"""The live flow from raw frames to the signal table, as two streams joined by the tick topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals import schemas
from tick_signals.session import path_exists, run_dir
from tick_signals.sources import signal_table as st
from tick_signals.sources import topic
from tick_signals.sources.tables import read_table
from tick_signals.streaming import ingest, processor


#: Length of a replayed split.
DAY_MICROS = 86_400_000_000


def publish_landed(spark: SparkSession, landed: str, aliases: DataFrame, out: str, partitions: int) -> None:
    """Publisher half: every frame landed since its last run goes to the topic or to the rejects."""
    ingest.start_ingest(
        spark.readStream.schema(schemas.TRADE_FRAMES).parquet(landed).select("seq", "received_at", "value"),
        aliases,
        sink=lambda records, batch_id: topic.append_records(records, f"{out}/topic", batch_id, partitions),
        rejects=f"{out}/rejects",
        checkpoint=f"{out}/checkpoint-publisher",
        available_now=True,
        seen=f"{out}/seen-frames",
    ).awaitTermination()


def process_published(spark: SparkSession, table: str, out: str) -> None:
    """Processor half: every record published since its last run is scored and stored."""
    processor.start_signal_pipeline(
        spark, topic.topic_stream(spark, f"{out}/topic"), table,
        work=f"{out}/work", checkpoint=f"{out}/checkpoint-processor", available_now=True, record_id=topic.RECORD_ID, seen=f"{out}/seen-records",
    ).awaitTermination()


def live_signal_path(
    spark: SparkSession, base: str, run_id: str | None = None, partitions: int = topic.DEFAULT_PARTITIONS
) -> DataFrame:
    """Frames through the topic into the signal table, replayed one day of arrival at a time.

    Each UTC day of ``received_at`` lands as a whole, is published by one
    stream and scored and upserted as one micro-batch by the other. Both
    resume from their checkpoints: a run stopped anywhere and called again
    with its ``run_id`` ends with the same table, which starts as a copy of
    the stored signals. Returns the table after the last day.
    """
    out = run_dir(spark, "live-signal-path", run_id)
    frames = read_table(spark, base, "trade_frames")
    aliases = read_table(spark, base, "symbol_aliases")
    table = st.ensure_signal_table(spark, f"{out}/table", seed=read_table(spark, base, "market_signals"))
    day_number = F.floor(F.unix_micros("received_at") / DAY_MICROS)
    for (day,) in frames.select(day_number.alias("day")).distinct().orderBy("day").collect():
        landed = f"{out}/landed/day={day}"
        if not path_exists(spark, f"{landed}/_SUCCESS"):
            start, end = (F.timestamp_micros(F.lit(n * DAY_MICROS)) for n in (day, day + 1))
            frames.where((F.col("received_at") >= start) & (F.col("received_at") < end)).write.mode("overwrite").parquet(landed)
        publish_landed(spark, f"{out}/landed", aliases, out, partitions)
        process_published(spark, table, out)
    return st.read_signals(spark, table)
