"""Reading the landed tables with their declared schemas, as batch or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tick_signals import schemas
from tick_signals.session import is_dir


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of a landed table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many tasks as the cluster has cores.

    A small table in one file and row group scans as one or two tasks; for
    per-row heavy work (JSON parsing) it is worth one shuffle to use every
    core. Large inputs already scan as many splits and are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a landed table: every file, oldest first.

    Files are taken in modification order, so landing tools must write them
    one after another. ``max_files_per_trigger`` caps a micro-batch.
    """
    reader = spark.readStream.schema(schemas.TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(base, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A table landed as a single file: watch its folder for that name only.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def read_frames(spark: SparkSession, source: str, streaming: bool = False, **options) -> DataFrame:
    """Raw trade frames ``(seq, value)`` from a landed folder, declared schema."""
    if streaming:
        df = stream_table(spark, source, "trade_frames", options.get("max_files_per_trigger"))
    else:
        df = read_table(spark, source, "trade_frames")
        if options.get("spread", False):
            df = spread(df.select("seq", "value"))
    return df.select("seq", "value")


def read_messages(spark: SparkSession, source: str, streaming: bool = False, **options) -> DataFrame:
    """Tick messages ``(seq, published_at, value)`` from a landed folder, declared schema."""
    if streaming:
        return stream_table(spark, source, "tick_messages", options.get("max_files_per_trigger"))
    df = read_table(spark, source, "tick_messages")
    return spread(df) if options.get("spread", False) else df
