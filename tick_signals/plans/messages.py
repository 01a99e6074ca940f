"""Jobs over the tick topic (``tick_messages``): subscribe, decode, reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals.operators import messages as msg
from tick_signals.session import run_dir
from tick_signals.sources.tables import read_messages


def tick_stream_scan(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Every message of the topic from its earliest record, body as text.

    The topic is read as a stream (all landed files, oldest first) into a
    folder with a checkpoint; a restart with the same ``run_id`` resumes.
    """
    out = run_dir(spark, "tick-stream-scan", run_id)
    stream = read_messages(spark, base, streaming=True)
    query = (
        stream.select("seq", msg.message_text(F.col("value")).alias("value"))
        .writeStream.format("parquet")
        .option("path", f"{out}/rows")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema("seq BIGINT, value STRING").parquet(f"{out}/rows")


def tick_decode(spark: SparkSession, base: str) -> DataFrame:
    """One decoded tick per distinct seq, bad fields NULL."""
    decoded = msg.decode_ticks(read_messages(spark, base, spread=True))
    return decoded.select("seq", "symbol", "price", "volume", "timestamp", "time_str").dropDuplicates(["seq"])


def tick_rejects(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct seq with the reason it cannot be scored (NULL if accepted)."""
    return msg.classify_messages(read_messages(spark, base, spread=True)).select("seq", "reason").dropDuplicates(["seq"])
