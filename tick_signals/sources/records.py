"""Publishing tick records ``(seq, key, value)`` to the tick topic or a folder.

Records are keyed by symbol. On Kafka the key picks the topic partition, so
one consumer sees a symbol's records in the order they were sent; the writer
therefore groups records by key and sends each group in seq order. In a
folder the records are range-partitioned by (key, seq) and sorted, so a hot
symbol spreads over several files whose names follow its seq order, and
reading files in name order gives each symbol's records in seq order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals import schemas

FOLDER_FORMATS = ("parquet", "json")


def publish_records(
    records: DataFrame,
    sink: str,
    fmt: str = "parquet",
    topic: str | None = None,
    partitions: int | None = None,
    mode: str = "append",
) -> None:
    """Write records to a folder (``fmt`` parquet or json) or, with ``fmt="kafka"``,
    to ``topic`` on the brokers named by ``sink``."""
    if fmt == "kafka":
        if not topic:
            raise ValueError("a Kafka sink needs a topic")
        n = partitions or records.sparkSession.sparkContext.defaultParallelism
        (
            records.repartition(n, "key")
            .sortWithinPartitions("key", "seq")
            .select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", sink)
            .option("topic", topic)
            .save()
        )
        return
    if fmt not in FOLDER_FORMATS:
        raise ValueError(f"unknown sink format {fmt!r}")
    ordered = records.repartitionByRange(partitions, "key", "seq") if partitions else records.repartitionByRange("key", "seq")
    ordered.sortWithinPartitions("key", "seq").write.mode(mode).format(fmt).save(sink)


def read_records(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    """Records written to a folder, read back with their declared schema."""
    return spark.read.schema(schemas.TICK_RECORDS).format(fmt).load(sink).select("seq", "key", "value")


def records_stream(spark: SparkSession, sink: str, fmt: str = "parquet") -> DataFrame:
    """Records of a folder as a stream, oldest files first."""
    return spark.readStream.schema(schemas.TICK_RECORDS).format(fmt).load(sink).select("seq", F.col("key"), "value")
