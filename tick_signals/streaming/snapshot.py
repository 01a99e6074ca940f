"""The latest state of every symbol, kept current from a stream of scored ticks.

A streaming aggregate in complete mode: per symbol the tick with the greatest
(timestamp, seq), so a late tick never displaces a newer one, whatever order
ticks arrive in. State is one row per symbol. Each trigger writes the full,
current result as a new version beside the earlier one, so readers find a
complete snapshot while the next is written, and after a write that failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tick_signals.session import list_names, path_exists, remove_own

SNAPSHOT_SCHEMA = "symbol STRING, seq BIGINT, timestamp TIMESTAMP, price DOUBLE, signal STRING"
#: Versions that stay on disk, for readers that began before the newest was written.
KEPT_VERSIONS = 2


def latest_state(scored: DataFrame) -> DataFrame:
    """Per symbol, seq, timestamp, price and signal of its tick with the greatest (timestamp, seq)."""
    latest = F.max_by(F.struct("seq", "timestamp", "price", "signal"), F.struct("timestamp", "seq")).alias("_l")
    return scored.groupBy("symbol").agg(latest).select("symbol", "_l.seq", "_l.timestamp", "_l.price", "_l.signal")


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the snapshot at ``path``; no rows before the first."""
    for name in reversed(list_names(spark, path)):
        if name.startswith("v=") and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{path}/{name}")
    return spark.createDataFrame([], SNAPSHOT_SCHEMA)


def start_snapshot(
    scored: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    processing_time: str = "1 second",
) -> StreamingQuery:
    """Keep ``path`` holding the latest state per symbol of the ``scored`` stream (see :func:`read_snapshot`).

    Versions that this run wrote are removed once newer ones are complete.
    """
    written: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        version = f"{path}/v={batch_id:012d}"
        batch.write.mode("overwrite").parquet(version)
        written.append(version)
        while len(written) > KEPT_VERSIONS:
            remove_own(batch.sparkSession, written.pop(0))

    writer = (
        latest_state(scored)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
