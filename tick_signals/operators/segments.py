"""Splitting hot keys so that per-key sequence windows scale.

A window partitioned by symbol sends all ticks of a symbol to one task. When
one symbol holds a third of all rows that task holds a third of the data, and
adaptive execution cannot split a window partition. The indicators here only
look a bounded number of rows back, so a symbol's sequence can be cut into
contiguous segments computed in parallel, as long as every segment also sees
the ``context`` rows that precede it.

Only keys with more than ``rows_per_segment`` rows are split. Each is cut into
ranges of a split column (by default the first order column) holding about
equal numbers of rows, placed by approximate quantiles of the key; a segment
receives copies of the last ``context`` rows before it (they may come from
several earlier segments when those are sparse), flagged so they can be
dropped after the window. Rows whose split value is NULL go to the first
segment, as NULLs sort first in an ascending window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tick_signals.session import shared_dir


SEGMENT = "_segment"
CONTEXT = "_context"

# Rows per window task for a split key; about 100-200 MB of tick rows.
DEFAULT_ROWS_PER_SEGMENT = 2_000_000
# Above this many split keys the segment bounds are joined by shuffle, not broadcast.
MAX_BROADCAST_KEYS = 200_000
# Quantiles per split key that place the segment cuts (a power of two), and
# the accuracy of their approximation (relative rank error 1 / accuracy).
QUANTILES = 64
QUANTILE_ACCURACY = 10_000


def _split_value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(name))
    if isinstance(dtype, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(name))
    return F.col(name).cast("long")


def segment_keys(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    context: int,
    rows_per_segment: int | None = DEFAULT_ROWS_PER_SEGMENT,
    split_on: str | None = None,
    copies_of: str | None = None,
) -> DataFrame:
    """See :func:`split_keys`; returns only the DataFrame."""
    return split_keys(df, key, order, context, rows_per_segment, split_on, copies_of)[0]


def split_keys(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    context: int,
    rows_per_segment: int | None = DEFAULT_ROWS_PER_SEGMENT,
    split_on: str | None = None,
    copies_of: str | None = None,
) -> tuple[DataFrame, bool]:
    """``df`` plus ``_segment`` and ``_context``, with context copies for split keys.

    A window over ``partitionBy(key, "_segment").orderBy(*order)`` then sees,
    for every own row (``_context`` false), the same ``context`` preceding rows
    as the unsplit window would. Rows equal in all of ``order`` are treated as
    one position, so exact copies travel together. The flag tells whether
    any key was split.

    ``split_on`` (default: the first of ``order``) is the column whose value
    ranges become segments. Within a key it must not decrease along
    ``order``, and it may be NULL only on rows that come before every
    non-NULL one; those rows join the first segment. A leading block of a
    few rows (stored history ahead of new ticks, say) is kept out of the
    ranges that way, so the rows after it still spread evenly.

    With ``copies_of``, rows of split keys that are equal in that column (and
    not NULL there) are copies of one record and are kept once, by an
    aggregate that drops copies before its shuffle. Copies share their order
    values and so a segment; without this, a record copied a huge number of
    times would still gather in one task.

    The keys are counted first, from the key column alone. If some are split,
    their rows are checkpointed, and the result reads ``df`` only once more,
    for the other keys' rows. Spark removes checkpoints that are no longer used
    if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    parts = _split_rows(df, key, split_on or order[0], rows_per_segment, copies_of)
    if parts is None:
        return _unsplit(df), False
    rest, own = parts
    split = _unsplit(rest).unionByName(own.withColumn(CONTEXT, F.lit(False)))
    if context <= 0:
        return split, True
    # The last `context` positions of every segment of a split key; the
    # rank filter lets Spark keep only those rows before the shuffle.
    newest_first = Window.partitionBy(key, SEGMENT).orderBy(*[F.col(c).desc() for c in order])
    tails = own.withColumn("_r", F.dense_rank().over(newest_first)).where(F.col("_r") <= F.lit(context))
    # Number the non-empty segments of each split key.
    numbered = own.select(key, SEGMENT).distinct().withColumn(
        "_k", F.row_number().over(Window.partitionBy(key).orderBy(SEGMENT))
    )
    # The r-th newest row of segment k is context for segments k+1 .. k+context+1-r:
    # every segment in between holds at least one row of its own.
    copies = (
        tails.join(numbered, [key, SEGMENT])
        .withColumn("_j", F.explode(F.sequence(F.lit(1), F.lit(context + 1) - F.col("_r"))))
        .withColumn("_k", F.col("_k") + F.col("_j"))
        .drop(SEGMENT)
        .join(numbered, [key, "_k"])
        .select(*df.columns, SEGMENT, F.lit(True).alias(CONTEXT))
    )
    return split.unionByName(copies), True


def _unsplit(df: DataFrame) -> DataFrame:
    """``df`` with every row in segment 0."""
    return df.withColumn(SEGMENT, F.lit(0).cast("long")).withColumn(CONTEXT, F.lit(False))


def _split_rows(
    df: DataFrame, key: str, split_col: str, rows_per_segment: int | None, copies_of: str | None
) -> tuple[DataFrame, DataFrame] | None:
    """The rows of keys that stay whole, and a checkpoint of the split keys' rows with ``_segment``.

    None if no key has more than ``rows_per_segment`` rows.
    """
    if not rows_per_segment:
        return None
    counts = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col(key).isNotNull() & (F.col("_n") > F.lit(rows_per_segment)))
        .select(key, F.ceil(F.col("_n") / F.lit(rows_per_segment)).alias("_nseg"))
    )
    # The split keys are few (at most rows / rows_per_segment). Count them
    # once; up to MAX_BROADCAST_KEYS they become a local table that is
    # broadcast, beyond it a checkpointed table in the shared folder joined
    # by shuffle. Nothing stays cached, so repeated calls (one per
    # micro-batch) do not pile up cached tables.
    cached = counts.persist()
    try:
        n_split = cached.count()
        if n_split == 0:
            return None
        shared_dir(df.sparkSession)
        if n_split <= MAX_BROADCAST_KEYS:
            counts = df.sparkSession.createDataFrame(cached.collect(), cached.schema)
        else:
            counts = cached.checkpoint(eager=True)
    finally:
        cached.unpersist()

    def small(d: DataFrame) -> DataFrame:
        return F.broadcast(d) if n_split <= MAX_BROADCAST_KEYS else d

    keys = small(counts.select(key))
    hot = df.join(keys, key, "left_semi").select(*df.columns, _split_value(df, split_col).alias("_sv"))
    if copies_of:
        # Rows without a record number are no copies: each gets a number of its own.
        lone = F.when(F.col(copies_of).isNull(), F.monotonically_increasing_id())
        hot = hot.withColumn("_lone", lone).dropDuplicates([key, copies_of, "_lone"]).drop("_lone")
    hot = hot.checkpoint(eager=True)
    # Cutting at approximate quantiles of each key's values keeps segments even
    # when a few values lie far from the rest (a bad clock, a gap in the sequence).
    grid = hot.groupBy(key).agg(F.percentile_approx("_sv", [i / QUANTILES for i in range(QUANTILES + 1)], QUANTILE_ACCURACY).alias("_q"))
    tagged = hot.join(small(counts.join(grid, key)), key)
    # Binary search for the quantile interval holding the value, one step
    # per projection so each step reads the last one instead of repeating it.
    tagged = tagged.withColumn("_g", F.lit(0))
    step = QUANTILES // 2
    while step >= 1:
        probe = F.element_at(F.col("_q"), F.col("_g") + F.lit(step + 1))
        tagged = tagged.withColumn("_g", F.col("_g") + F.when(probe <= F.col("_sv"), F.lit(step)).otherwise(F.lit(0)))
        step //= 2
    lo = F.element_at(F.col("_q"), F.col("_g") + F.lit(1)).cast("double")
    hi = F.element_at(F.col("_q"), F.col("_g") + F.lit(2)).cast("double")
    inside = F.when(hi > lo, (F.col("_sv").cast("double") - lo) / (hi - lo)).otherwise(F.lit(0.0))
    # Position of the value in the key's distribution, 0 to 1, never
    # decreasing with the value; equal values share a segment.
    rank = (F.col("_g") + F.least(F.greatest(inside, F.lit(0.0)), F.lit(1.0))) / F.lit(float(QUANTILES))
    segment = F.least(F.floor(rank * F.col("_nseg")), F.col("_nseg") - F.lit(1))
    own = tagged.select(*df.columns, F.coalesce(segment, F.lit(0)).cast("long").alias(SEGMENT))
    return df.join(keys, key, "left_anti").select(*df.columns), own


def segment_window(key: str, order: Sequence[str]) -> Window:
    """The window over a segmented key, in sequence order."""
    return Window.partitionBy(key, SEGMENT).orderBy(*order)


def number_in_order(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    out: str = "position",
    rows_per_segment: int | None = DEFAULT_ROWS_PER_SEGMENT,
    drop_copies_of: str | None = None,
    split_on: str | None = None,
) -> DataFrame:
    """Adds ``out``: 1, 2, ... per key in ``order``, with no gaps.

    With ``drop_copies_of``, rows equal in that column (and so adjacent in
    ``order``, which must end with it) count once. A split key is numbered
    per segment and shifted by the row counts of its earlier segments, a
    small aggregate, so no task holds a whole hot key.
    """
    parts = _split_rows(df, key, split_on or order[0], rows_per_segment, drop_copies_of)
    rows = _unsplit(df) if parts is None else _unsplit(parts[0]).unionByName(parts[1].withColumn(CONTEXT, F.lit(False)))
    w = segment_window(key, order)
    if drop_copies_of:
        copy = F.lag(drop_copies_of).over(w) == F.col(drop_copies_of)
        rows = rows.withColumn("_copy", F.coalesce(copy, F.lit(False))).where(~F.col("_copy")).drop("_copy")
    numbered = rows.withColumn(out, F.row_number().over(w).cast("long"))
    if parts is not None:
        # Copies of split keys' rows are gone already, so their rows can be counted before the window.
        counts = parts[1].groupBy(key, SEGMENT).agg(F.count(F.lit(1)).alias("_n"))
        before = Window.partitionBy(key).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(key, SEGMENT, F.sum("_n").over(before).alias("_offset"))
        numbered = numbered.join(offsets, [key, SEGMENT], "left").withColumn(out, F.col(out) + F.coalesce("_offset", F.lit(0)))
    return numbered.drop(SEGMENT, CONTEXT, "_offset")
