"""Shards cut from one Hilbert-curve order over several metadata dimensions.

Rows that are close in every dimension get close curve positions, so each
shard (a run of the curve) covers a small box of the metadata space and a
reader that filters on any of the dimensions can skip most shards by their
minimum and maximum values.
"""

from __future__ import annotations

import bisect

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tick_signals.llm.common import column_name, staged


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Hilbert index of integer points.

    ``cells`` has one row per dimension, values in [0, 2**bits). The axes are
    first rotated into the curve's frame from the highest bit down, then Gray
    coded, and the bits are interleaved with dimension 0 first.
    """
    axes = cells.astype(np.int64).copy()
    dims = len(axes)
    for bit in range(bits - 1, 0, -1):
        high, low = np.int64(1) << bit, (np.int64(1) << bit) - 1
        for d in range(dims):
            set_here = (axes[d] & high) != 0
            swap = np.where(set_here, 0, (axes[0] ^ axes[d]) & low)
            axes[0] ^= np.where(set_here, low, swap)
            if d:
                axes[d] ^= swap
    for d in range(1, dims):
        axes[d] ^= axes[d - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> bit) & 1 == 1, (np.int64(1) << bit) - 1, 0)
    axes ^= flip
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            index = (index << 1) | ((axes[d] >> bit) & 1)
    return index


def text_rank(df: DataFrame, value: Column, steps: int = 1024) -> Column:
    """The place of a string among all different strings of the column ``value`` of ``df`` (null: null).

    With more than ``steps`` different strings, neighbours share a place, about
    equally many each. Only the first string of each place goes to the driver.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    different = df.select(value.alias("value")).where("value IS NOT NULL").distinct()
    ranged = staged(different.repartitionByRange(parts, "value").withColumn("range", F.spark_partition_id()), "text-ranks")
    counts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"), F.sum("n").over(Window.partitionBy()).alias("total"))
    place = F.col("offset") + F.row_number().over(Window.partitionBy("range").orderBy("value")) - 1
    step = F.floor(place * steps / F.greatest("total", F.lit(steps)))
    firsts = ranged.join(F.broadcast(offsets), "range").select("value", step.alias("step")).groupBy("step").agg(F.min("value").alias("first"))
    # Code points order strings like their UTF-8 bytes do.
    known = sorted(r["first"] for r in firsts.collect())

    @F.pandas_udf("double")
    def rank(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else bisect.bisect_right(known, v)).astype(float)

    return rank(value)


def _curve_column(df: DataFrame, dimensions: list[Column], bits: int) -> Column:
    """Curve index of each row, each dimension cut at its approximate quantiles."""
    steps = [i / 2**bits for i in range(1, 2**bits)]
    numbers = [dim.cast("double") for dim in dimensions]
    row = df.agg(*[F.percentile_approx(n, steps, 1000).alias(f"q{i}") for i, n in enumerate(numbers)]).first()
    bounds = [np.array(q or [], dtype=float) for q in row]

    @F.pandas_udf("long")
    def index(*values: pd.Series) -> pd.Series:
        cells = [np.searchsorted(b, v.fillna(-np.inf).to_numpy(float), side="right") for b, v in zip(bounds, values)]
        return pd.Series(curve_index(np.stack(cells), bits))

    return index(*numbers)


def hilbert_shards(
    df: DataFrame, dimensions: list[Column], ties: list[Column], size: Column, shards: int = 16, law: str = "rows", bits: int = 5
) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (its place there, from 0).

    ``dimensions`` are numeric columns (null: lowest cell). ``ties`` order rows
    of one cell; rows equal in them too are interchangeable. ``law``: ``rows``
    makes shard counts differ by one at most; ``bytes`` cuts the order where the
    running sum of ``size`` passes each equal share.

    The order is built by a range sort, which splits a crowded cell by its
    ties, so no cell or value meets in one task. Only per-range totals are
    summed in one place, one row for each range. Where ``df`` has a column of
    its own named ``shard`` or ``slot``, the new one ends with an underscore.
    """
    if law not in ("rows", "bytes"):
        raise ValueError("law is 'rows' or 'bytes'")
    keys = [f"_tie{i}" for i in range(len(ties))]
    keyed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row"), _curve_column(df, dimensions, bits).alias("_curve"),
        (F.lit(1) if law == "rows" else size).cast("long").alias("_weight"), *[t.alias(k) for t, k in zip(ties, keys)],
    )
    order = ["_curve", *keys]
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = staged(keyed.repartitionByRange(parts, *order).withColumn("_range", F.spark_partition_id()), "hilbert-ranges")
    totals = ranged.groupBy("_range").agg(F.sum("_weight").alias("_sum"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"), F.sum("_sum").over(Window.partitionBy()).alias("_total"))
    inside = Window.partitionBy("_range").orderBy(*order)
    placed = (
        ranged.withColumn("_before", F.coalesce(F.sum("_weight").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_place", F.row_number().over(inside))
        .join(F.broadcast(offsets), "_range")
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor((F.col("_offset") + F.col("_before")) * shards / F.greatest(F.col("_total"), F.lit(1)))).cast("int"))
    )
    starts = placed.groupBy("_range", "shard").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    earlier = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select("_range", "shard", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_slots"))
    return placed.join(F.broadcast(starts), ["_range", "shard"]).select(
        "_row.*", F.col("shard").alias(column_name(df, "shard")), (F.col("_slots") + F.col("_place") - F.col("_first")).cast("long").alias(column_name(df, "slot"))
    )
