"""Jobs that read and write the signal table: create, upsert, history lookup,
incremental scoring and the backfill from the decoded tick archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tick_signals.operators import history, segments, signals
from tick_signals.session import path_exists, run_dir
from tick_signals.sources import signal_table as st
from tick_signals.sources.tables import read_table, table_path


def signal_table_create(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """Create the signal table if absent and read it back.

    By default the table is the stored ``market_signals`` of ``base``, which
    exists, so nothing is written and its rows come back unchanged.
    """
    table = table or table_path(base, "market_signals")
    st.ensure_signal_table(spark, table)
    return st.read_signals(spark, table)


def _seeded_table(spark: SparkSession, base: str, work: str) -> str:
    """A signal table under ``work`` that starts as a copy of the stored signals."""
    return st.ensure_signal_table(spark, f"{work}/table", seed=read_table(spark, base, "market_signals"))


def signal_upsert(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Upsert every scored archive tick into the signal table; returns the table afterwards."""
    work = run_dir(spark, "signal-upsert-job", run_id)
    table = _seeded_table(spark, base, work)
    scored = signals.score_ticks(read_table(spark, base, "trade_ticks"))
    st.upsert_signals(spark, scored.select(*st.COLUMNS, "seq"), table, stage=f"{work}/upsert")
    return st.read_signals(spark, table)


def _batch(spark: SparkSession, base: str) -> DataFrame:
    return signals.clean_ticks(read_table(spark, base, "trade_ticks"))


def _history(spark: SparkSession, base: str, depth: int = history.HISTORY_DEPTH) -> DataFrame:
    return history.history_for(read_table(spark, base, "trade_ticks"), read_table(spark, base, "market_signals"), depth)


def history_lookup(spark: SparkSession, base: str, depth: int = history.HISTORY_DEPTH) -> DataFrame:
    """Each archive symbol's ``depth`` newest stored prices."""
    return _history(spark, base, depth)


def history_union(spark: SparkSession, base: str, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Stored history ahead of the archive ticks, numbered per symbol."""
    return history.history_union(_batch(spark, base), _history(spark, base), rows_per_segment=rows_per_segment)


def rsi_incremental(spark: SparkSession, base: str, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Archive ticks scored with RSI(6) over stored history followed by the batch."""
    batch = _batch(spark, base)
    hist = _history(spark, base)
    scored = history.score_increment(batch, hist, rows_per_segment=rows_per_segment)
    return scored.select("seq", "symbol", "timestamp", "price", "rsi", "signal")


def backfill_from_ticks(
    spark: SparkSession,
    ticks: DataFrame,
    table: str,
    work: str,
    period: int = 6,
    depth: int = history.HISTORY_DEPTH,
    run_id: str | None = None,
) -> str:
    """Score ``ticks`` over each symbol's newest stored prices and upsert them into ``table``.

    The history is frozen under ``work`` before anything is written, and a
    retry that finds it there reuses it, so a retried run reads the table as
    it was before its first attempt, never its own output.
    """
    batch = signals.clean_ticks(ticks)
    frozen = f"{work}/history"
    if not path_exists(spark, f"{frozen}/_SUCCESS"):
        history.history_for(batch, st.read_signals(spark, table), depth).write.mode("overwrite").parquet(frozen)
    hist = spark.read.schema("symbol STRING, timestamp TIMESTAMP, price DOUBLE").parquet(frozen)
    scored = history.score_increment(batch, hist, period=period)
    st.upsert_signals(spark, scored.select(*st.COLUMNS, "seq"), table, stage=f"{work}/upsert")
    return table


def signal_backfill(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Backfill the archive into the signal table, seeded with stored history; returns the table."""
    work = run_dir(spark, "signal-backfill", run_id)
    table = _seeded_table(spark, base, work)
    backfill_from_ticks(spark, read_table(spark, base, "trade_ticks"), table, work, run_id=run_id)
    return st.read_signals(spark, table)


# Reference SQL (DuckDB, tables as views under their names).

HISTORY_LOOKUP_SQL = """
    SELECT symbol, timestamp, price FROM (
      SELECT symbol, timestamp, price, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS r
      FROM market_signals WHERE symbol IN (SELECT symbol FROM trade_ticks WHERE symbol IS NOT NULL))
    WHERE r <= 30"""


def _union_sql() -> str:
    from tick_signals.plans.archive import _ticks_sql

    return f"""
    SELECT symbol, CAST(NULL AS BIGINT) AS seq, timestamp, price, false AS is_new FROM ({HISTORY_LOOKUP_SQL})
    UNION ALL
    SELECT symbol, seq, timestamp, price, true AS is_new FROM ({_ticks_sql()})"""


HISTORY_UNION_SQL = f"""
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY is_new, timestamp, seq) AS position,
           seq, timestamp, price, is_new
    FROM ({_union_sql()})"""


def _incremental_sql() -> str:
    from tick_signals.plans.archive import indicator_sql

    return f"""SELECT * FROM ({indicator_sql(6, 'is_new, "timestamp", seq', ticks_sql=_union_sql())}) WHERE is_new"""


RSI_INCREMENTAL_SQL = f"SELECT seq, symbol, timestamp, price, rsi, signal FROM ({_incremental_sql()})"


def upsert_sql(scored_sql: str) -> str:
    """The stored signals after upserting the scored ticks of ``scored_sql`` (with seq)."""
    return f"""
    WITH w AS (
      SELECT symbol, timestamp, price, signal FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY seq DESC) AS r FROM ({scored_sql}))
      WHERE r = 1)
    SELECT symbol, timestamp, price, signal FROM w
    UNION ALL
    SELECT m.symbol, m.timestamp, m.price, m.signal FROM market_signals m
    WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.symbol = m.symbol AND w.timestamp = m.timestamp)"""


def _signal_upsert_sql() -> str:
    from tick_signals.plans.archive import indicator_sql

    return upsert_sql(indicator_sql(6))


SIGNAL_UPSERT_SQL = _signal_upsert_sql()
SIGNAL_BACKFILL_SQL = upsert_sql(_incremental_sql())
SIGNAL_TABLE_CREATE_SQL = "SELECT symbol, timestamp, price, signal FROM market_signals"
