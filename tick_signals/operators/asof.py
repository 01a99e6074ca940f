"""As-of join: every row with the newest row of another table up to its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tick_signals.operators import segments


def timeline(rows: DataFrame, facts: DataFrame, key: str = "symbol", time: str = "timestamp") -> DataFrame:
    """``rows`` and ``facts`` in one table: key, time, ``row`` and ``fact`` (structs, one of them NULL)."""
    as_struct = lambda df: F.struct(*df.columns)
    left = rows.select(key, time, as_struct(rows).alias("row"))
    right = facts.select(key, time, as_struct(facts).alias("fact"))
    return left.unionByName(right, allowMissingColumns=True)


def with_latest(
    line: DataFrame, columns: dict[str, str], key: str = "symbol", time: str = "timestamp", rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT
) -> DataFrame:
    """The rows of a :func:`timeline`, each with ``columns`` of the newest fact of its key at or before its time.

    ``columns`` gives each output name its column of the fact; all are NULL
    where there is no such fact. A fact counts as a whole, NULLs in it
    included. ``line`` is read more than once; pass a stored table.

    Instead of matching pairs, the last fact seen is carried along the time
    line. A hot key is cut into segments, which also hand their last fact on.
    """
    ordered = line.withColumn("_late", F.col("row").isNotNull())
    split, was_split = segments.split_keys(ordered, key, (time, "_late"), 0, rows_per_segment)
    w = segments.segment_window(key, (time, "_late"))
    seen = split.withColumn("_seen", F.last("fact", ignorenulls=True).over(w))
    if was_split:
        last = split.groupBy(key, segments.SEGMENT).agg(F.max_by("fact", F.when(F.col("fact").isNotNull(), F.col(time))).alias("_last"))
        before = Window.partitionBy(key).orderBy(segments.SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
        carried = last.select(key, segments.SEGMENT, F.last("_last", ignorenulls=True).over(before).alias("_carried"))
        seen = seen.join(carried, [key, segments.SEGMENT], "left").withColumn("_seen", F.coalesce("_seen", "_carried"))
    return seen.where("_late").select("row.*", *[F.col(f"_seen.{name}").alias(out) for out, name in columns.items()])
