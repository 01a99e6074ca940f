"""Tables of summaries that grow with a stream, stored in one folder per UTC day.

A summary (a price candle, a burst of trading) can be combined with another of
its kind, so a batch adds its own summaries to the stored ones and only the
days it touches are read and written again, however late its rows are. The
table is the memory of the stream: no state is kept for old days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tick_signals.session import path_exists
from tick_signals.sources.signal_table import stage_by_day, staged_days


def add_summaries(spark: SparkSession, news: DataFrame, path: str, stage: str, combine: Callable[[DataFrame], DataFrame]) -> None:
    """Adds the summaries ``news``, which have a ``day``, to the table at ``path``.

    ``combine`` takes stored and new summaries of whole days together and
    returns them combined, with the same columns. Every step is written under
    ``stage`` first. A retry with the same ``stage`` writes a complete result
    again instead of adding to a table that may already hold it, so nothing
    counts twice.
    """
    added, merged = f"{stage}/added", f"{stage}/merged"
    # Also on a retry: a stream's batch has to be read for its state to move on.
    stage_by_day(news, added)
    if not path_exists(spark, f"{merged}/_SUCCESS"):
        days = staged_days(spark, added)
        if days is None:
            return
        rows = spark.read.schema(news.schema).parquet(added)
        if path_exists(spark, path):
            rows = rows.unionByName(spark.read.schema(news.schema).parquet(path).where(days))
        stage_by_day(combine(rows).select(*news.columns), merged)
    result = spark.read.schema(news.schema).parquet(merged).hint("rebalance", "day")
    result.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
