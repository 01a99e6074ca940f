"""The signal table: BUY/SELL/HOLD per (symbol, timestamp).

Stored as Parquet in one folder per UTC day, and inside a day laid out by
symbol: files are range-partitioned and sorted by (symbol, timestamp), so a
read of some symbols skips the row groups of all others by their min/max
statistics. Writes are upserts: the new rows of a batch replace stored rows
with their key and every other stored row stays. Only the days a batch
touches are read and rewritten (dynamic partition overwrite), and the merge
is a keyed aggregate, so replaying a batch gives the same table. Day folders
keep the folder count independent of the number of symbols.

This table has one writer at a time; a store with native upserts (the
Cassandra connector, a lakehouse table) is the choice for many writers or
second-by-second commits.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals import schemas
from tick_signals.functions import times
from tick_signals.session import list_names, path_exists, run_dir

KEY = ("symbol", "timestamp")
COLUMNS = ("symbol", "timestamp", "price", "signal")
STORED_SCHEMA = "symbol STRING, timestamp TIMESTAMP, price DOUBLE, signal STRING, day DATE"


def _empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.SIGNALS)


def with_day(df: DataFrame) -> DataFrame:
    """Adds ``day``: the UTC calendar day of ``timestamp`` (the storage folder)."""
    return df.withColumn("day", times.utc_wall_clock(F.col("timestamp")).cast("date"))


def _write(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows into day folders, replacing only the days present.

    Rows are range-partitioned by (day, symbol, timestamp): each task writes
    a contiguous run of one day's symbols, a hot symbol's day is spread over
    several tasks, and every file is sorted by symbol and time.
    """
    laid_out = with_day(df.select(*COLUMNS)).repartitionByRange("day", "symbol", "timestamp")
    (
        laid_out.sortWithinPartitions("day", "symbol", "timestamp")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def stage_by_day(df: DataFrame, path: str) -> None:
    """Write rows with a ``day`` into day folders of a staging copy.

    Rows are grouped by day before the write, with adaptive execution
    splitting a hot day over several tasks and merging tiny ones; the sorted
    layout is left to the final write into the table.
    """
    df.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)


def _read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with their ``day`` folder (NULL for a table not laid out by day)."""
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def ensure_signal_table(spark: SparkSession, path: str, seed: DataFrame | None = None) -> str:
    """Create the table at ``path`` if it is absent; existing rows are untouched.

    A new table starts empty, or with the rows of ``seed`` (one row per key),
    for instance an export of the table being replaced. A first write that was
    interrupted (unfinished task output and no success mark) is done again.
    """
    unfinished = path_exists(spark, f"{path}/_temporary") and not path_exists(spark, f"{path}/_SUCCESS")
    if unfinished or not path_exists(spark, path):
        _write(seed if seed is not None else _empty(spark), path)
    return path


def read_signals(
    spark: SparkSession,
    path: str,
    symbols: Iterable[str] | None = None,
    columns: Sequence[str] = COLUMNS,
) -> DataFrame:
    """Rows of the table, optionally for some symbols only; an empty result is normal."""
    df = _read_stored(spark, path)
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    return df.select(*columns)


def merge_signals(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The table after an upsert, as a DataFrame.

    ``updates`` has the four columns plus ``seq``: among rows sharing a key
    the highest seq wins, and an update replaces the stored row with its key.
    Stored rows of other keys stay as they are, NaN prices included. The merge
    is a grouped ``max_by`` that aggregates partially before its shuffle.
    """
    old = stored.select(*COLUMNS, F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_seq"))
    new = updates.select(*COLUMNS, F.lit(1).alias("_src"), F.col("seq").alias("_seq"))
    rank = F.struct("_src", "_seq")
    winner = F.max_by(F.struct("price", "signal"), rank).alias("_w")
    merged = old.unionByName(new).groupBy(*KEY).agg(winner)
    return merged.select("symbol", "timestamp", "_w.price", "_w.signal")


UPDATES_SCHEMA = "symbol STRING, timestamp TIMESTAMP, price DOUBLE, signal STRING, seq BIGINT, day DATE"
_DAY_FOLDER = "day="
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def staged_days(spark: SparkSession, folder: str) -> Column | None:
    """A filter on ``day`` for the day folders under ``folder``; None when there are none.

    Listing folders reads no data. The list is bounded by the calendar days
    the updates span, and as literals it prunes the table's folders when the
    query is planned.
    """
    names = [n[len(_DAY_FOLDER):] for n in list_names(spark, folder) if n.startswith(_DAY_FOLDER)]
    if not names:
        return None
    dates = [dt.date.fromisoformat(n) for n in names if n != _NULL_FOLDER]
    cond = F.col("day").isin(dates)
    if _NULL_FOLDER in names:
        cond = cond | F.col("day").isNull()
    return cond


def upsert_signals(
    spark: SparkSession, updates: DataFrame, path: str, stage: str | None = None, run_id: str | None = None
) -> str:
    """Upsert scored rows ``(symbol, timestamp, price, signal, seq)`` into the table at ``path``.

    Three steps, each written under ``stage``: the updates by day (so the
    work that produced them runs once), then the merge of those days with
    the stored rows of the same days only (the day folders are listed and
    given to the read as literals, so no other day is scanned), then the
    overwrite of those days in the table. The overwrite never reads its own
    target. A retry of the same upsert (same ``stage``) reuses every step
    that completed; in particular a complete merge is written again instead
    of merging with a table its first attempt may have half replaced.
    """
    ensure_signal_table(spark, path)
    stage = stage or f"{run_dir(spark, 'signal-upsert', run_id)}/staged"
    staged_updates, merged = f"{stage}/updates", f"{stage}/merged"
    if not path_exists(spark, f"{merged}/_SUCCESS"):
        if not path_exists(spark, f"{staged_updates}/_SUCCESS"):
            stage_by_day(with_day(updates.select(*COLUMNS, "seq")), staged_updates)
        days = staged_days(spark, staged_updates)
        if days is None:
            if not spark.read.schema(UPDATES_SCHEMA).parquet(staged_updates).isEmpty():
                raise RuntimeError(f"updates staged under {staged_updates} have no day folders")
            return path
        news = spark.read.schema(UPDATES_SCHEMA).parquet(staged_updates)
        stored = _read_stored(spark, path).where(days).select(*COLUMNS)
        stage_by_day(with_day(merge_signals(stored, news)), merged)
    _write(_read_stored(spark, merged), path)
    return path
