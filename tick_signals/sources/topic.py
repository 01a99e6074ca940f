"""The tick topic: records with a partition, an offset and a time, keyed by symbol.

A topic has several partitions. All records of a key share one and keep their
order there; offsets increase inside a partition only, so it takes partition
and offset together to name a record. The topic is either one on Kafka or a
folder of the same records, for runs without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals.operators import segments

RECORD_ID = ("partition", "offset")
TOPIC_SCHEMA = "partition INT, offset BIGINT, published_at TIMESTAMP, key STRING, value STRING"
DEFAULT_PARTITIONS = 8
#: Offsets of a batch start at its number times this, so they need no look at earlier batches.
OFFSETS_PER_BATCH = 1 << 40


def append_records(records: DataFrame, path: str, batch_id: int, partitions: int = DEFAULT_PARTITIONS) -> None:
    """Appends one batch of records ``(seq, key, value)`` to the topic folder ``path``.

    Records of a key keep the order of ``seq``. Publishing a batch again
    replaces it by the same records with the same offsets.
    """
    placed = records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    numbered = segments.number_in_order(placed, "partition", ("seq",), "_n")
    (
        numbered.select("partition", (F.lit(batch_id * OFFSETS_PER_BATCH) + F.col("_n") - 1).alias("offset"), F.current_timestamp().alias("published_at"), "key", "value")
        .write.mode("overwrite")
        .parquet(f"{path}/batch={batch_id}")
    )


def topic_stream(spark: SparkSession, path: str) -> DataFrame:
    """A topic folder as a stream from its earliest record."""
    return spark.readStream.schema(TOPIC_SCHEMA).parquet(path).drop("batch")


def from_kafka(raw: DataFrame) -> DataFrame:
    """Records as Kafka's source gives them, in the shape of a topic folder."""
    return raw.select("partition", "offset", F.col("timestamp").alias("published_at"), F.col("key").cast("string").alias("key"), "value")


def kafka_options(servers: str, topic: str) -> dict[str, str]:
    """Source options: the whole topic from its earliest offsets, so that nothing sent while a job was down is skipped."""
    return {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest"}


def kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """A Kafka topic as a stream. Needs the Spark Kafka connector on the classpath."""
    return from_kafka(spark.readStream.format("kafka").options(**kafka_options(servers, topic)).load())
