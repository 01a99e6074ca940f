"""Monitoring jobs over the signal table: latest state, chart series, recent
history and their building blocks, for every symbol at once.

The stored instants are shown as display time: the UTC wall clock moved by a
fixed offset (seven hours by default), zone-free and independent of the
session time zone.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tick_signals.functions import text, times
from tick_signals.operators import segments, views
from tick_signals.sources.tables import read_table

SCANNED_SYMBOLS = ("KVRN/USDT", "YSKATRY", "NONE/USDT")
DASHBOARD_SYMBOL = "KVRN/USDT"


def stored_signals(spark: SparkSession, base: str) -> DataFrame:
    """The stored signal table of a folder of landed tables."""
    return read_table(spark, base, "market_signals")


def signal_table_scan(spark: SparkSession, base: str, symbols: Sequence[str] | None = SCANNED_SYMBOLS) -> DataFrame:
    """Stored rows of the chosen symbols (None for all)."""
    return views.for_symbols(stored_signals(spark, base), symbols).select("symbol", "timestamp", "price", "signal")


def latest_per_symbol(spark: SparkSession, base: str) -> DataFrame:
    """The newest stored row of every symbol."""
    return views.latest_per_symbol(stored_signals(spark, base))


def newest_n(spark: SparkSession, base: str, n: int = 30) -> DataFrame:
    """Each symbol's ``n`` newest stored rows, rank 1 the newest."""
    return views.newest_n(stored_signals(spark, base), n)


def oldest_n(spark: SparkSession, base: str, n: int = 60) -> DataFrame:
    """Each symbol's ``n`` oldest stored rows, rank 1 the oldest."""
    return views.oldest_n(stored_signals(spark, base), n)


def chronological(spark: SparkSession, base: str, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Every stored row with its position in its symbol's time order."""
    return views.chronological(stored_signals(spark, base), rows_per_segment=rows_per_segment)


def _slice(spark: SparkSession, base: str, n: int, take: str) -> DataFrame:
    return views.with_change(views.slice_in_time_order(stored_signals(spark, base), n, take))


def view_change(spark: SparkSession, base: str, n: int = 60) -> DataFrame:
    """Price change inside each symbol's displayed slice of its ``n`` newest rows."""
    return _slice(spark, base, n, "newest").select("symbol", "timestamp", "price", "diff")


def price_direction(spark: SparkSession, base: str, n: int = 60) -> DataFrame:
    """Up/down label of each displayed row."""
    return views.with_direction(_slice(spark, base, n, "newest")).select("symbol", "timestamp", "diff", "status")


def signal_advice(spark: SparkSession, base: str) -> DataFrame:
    """Action and market-zone label for every stored signal."""
    df = views.with_advice(stored_signals(spark, base))
    return df.select("symbol", "timestamp", "signal", "action", "zone")


def local_time(spark: SparkSession, base: str, offset: str = times.DISPLAY_OFFSET) -> DataFrame:
    """Every stored row's time as display time."""
    df = stored_signals(spark, base)
    return df.select("symbol", "timestamp", times.local_time(F.col("timestamp"), offset).alias("local_ts"))


def clock_text(spark: SparkSession, base: str, offset: str = times.DISPLAY_OFFSET) -> DataFrame:
    """Time of day of every stored row's display time."""
    df = stored_signals(spark, base)
    local = times.local_time(F.col("timestamp"), offset)
    return df.select("symbol", "timestamp", times.clock_text(local).alias("clock_text"))


def price_text(spark: SparkSession, base: str) -> DataFrame:
    """Every stored price as dollar text."""
    df = stored_signals(spark, base)
    return df.select("symbol", "timestamp", text.price_text(F.col("price")).alias("price_text"))


def chart_view(signals: DataFrame, n: int = 60, take: str = "newest", offset: str = times.DISPLAY_OFFSET) -> DataFrame:
    """Chart series of a signal table: ``n`` rows per symbol in time order,
    display time, price change inside the slice and its direction."""
    sliced = views.with_direction(views.with_change(views.slice_in_time_order(signals, n, take)))
    return sliced.select(
        "symbol",
        "position",
        times.local_time(F.col("timestamp"), offset).alias("timestamp"),
        "price",
        "signal",
        "diff",
        "status",
    )


def chart_series(spark: SparkSession, base: str, n: int = 60) -> DataFrame:
    """Each symbol's ``n`` newest stored signals as a chart series."""
    return chart_view(stored_signals(spark, base), n, "newest")


def chart_series_oldest(spark: SparkSession, base: str, n: int = 60) -> DataFrame:
    """Each symbol's ``n`` oldest stored signals as a chart series (a plain
    unordered limit on a table clustered by ascending time)."""
    return chart_view(stored_signals(spark, base), n, "oldest")


def snapshot_view(signals: DataFrame, offset: str = times.DISPLAY_OFFSET) -> DataFrame:
    """Latest-state card per symbol: price and its text, signal, advice, update time."""
    latest = views.with_advice(views.latest_per_symbol(signals))
    local = times.local_time(F.col("timestamp"), offset)
    return latest.select(
        "symbol",
        "price",
        text.price_text(F.col("price")).alias("price_text"),
        "signal",
        "action",
        "zone",
        local.alias("updated_at"),
        times.clock_text(local).alias("clock_text"),
    )


def market_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Latest-state card of every symbol of the stored table."""
    return snapshot_view(stored_signals(spark, base))


def recent_view(signals: DataFrame, k: int = 5, offset: str = times.DISPLAY_OFFSET) -> DataFrame:
    """Each symbol's ``k`` newest rows, rank 1 the newest, at display time."""
    ranked = views.newest_n(signals, k, out="rank")
    return ranked.select(
        "symbol", "rank", times.local_time(F.col("timestamp"), offset).alias("timestamp"), "price", "signal"
    )


def recent_signals(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Each symbol's five newest stored signals, newest first."""
    return recent_view(stored_signals(spark, base), k)


def dashboard_panels(signals: DataFrame, symbol: str, n: int = 60, take: str = "newest") -> dict[str, DataFrame]:
    """The card, chart and history of one chosen symbol.

    The symbol filter is applied first, so on a table laid out by symbol
    only that symbol's files are read.
    """
    mine = views.for_symbols(signals, [symbol])
    chart = chart_view(mine, n, take)
    return {
        "card": snapshot_view(mine),
        "chart": chart,
        "history": recent_view(mine),
    }


def dashboard_refresh(spark: SparkSession, base: str, symbol: str = DASHBOARD_SYMBOL) -> DataFrame:
    """One symbol's dashboard, rebuilt from the signal table as it is now.

    Chart rows joined with the symbol's card and, on its newest rows, their
    rank in the recent history.
    """
    panels = dashboard_panels(stored_signals(spark, base), symbol)
    card = panels["card"].select(
        "symbol",
        F.col("price").alias("latest_price"),
        "price_text",
        F.col("signal").alias("latest_signal"),
        "action",
        "zone",
        "updated_at",
        "clock_text",
    )
    history = panels["history"].select("symbol", "timestamp", F.col("rank").alias("recent_rank"))
    return panels["chart"].join(card, "symbol").join(history, ["symbol", "timestamp"], "left")


def follow_dashboard(
    spark: SparkSession,
    base: str,
    show: Callable[[list[Row]], None],
    symbol: str = DASHBOARD_SYMBOL,
    interval: float = 1.0,
    refreshes: int | None = None,
) -> None:
    """Gives ``show`` the rows of a new :func:`dashboard_refresh` every
    ``interval`` seconds, without end unless ``refreshes`` is set.

    A refresh holds at most the 60 rows of a chart. Each one reads the table
    again, so signals stored in between appear.
    """
    for done in itertools.count(1):
        show(dashboard_refresh(spark, base, symbol).orderBy("timestamp").collect())
        if done == refreshes:
            return
        time.sleep(interval)


# Reference SQL (DuckDB, tables as views under their names).

def _local(col: str) -> str:
    return f"(timezone('UTC', {col}) + INTERVAL 7 HOUR)"


SIGNAL_TABLE_SCAN_SQL = (
    "SELECT symbol, timestamp, price, signal FROM market_signals "
    "WHERE symbol IN ('KVRN/USDT', 'YSKATRY', 'NONE/USDT')"
)
LATEST_PER_SYMBOL_SQL = """SELECT m.symbol, m.timestamp, m.price, m.signal FROM market_signals m
    JOIN (SELECT symbol, max(timestamp) AS timestamp FROM market_signals GROUP BY symbol) l USING (symbol, timestamp)"""
NEWEST_N_SQL = """SELECT * FROM (SELECT symbol, timestamp, price, signal,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS INTEGER) AS rank FROM market_signals) WHERE rank <= 30"""
OLDEST_N_SQL = """SELECT * FROM (SELECT symbol, timestamp, price, signal,
    CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS INTEGER) AS rank FROM market_signals) WHERE rank <= 60"""
CHRONOLOGICAL_SQL = """SELECT symbol, timestamp, price, signal,
    row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS position FROM market_signals"""


def chart_base_sql(take: str = "newest", n: int = 60) -> str:
    """Each symbol's slice with stored ``timestamp``, ``position``, ``diff`` and ``status``."""
    direction = "DESC" if take == "newest" else "ASC"
    return f"""
    WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp {direction}) AS r
                              FROM market_signals) WHERE r <= {n}),
    d AS (SELECT *, price - lag(price) OVER (PARTITION BY symbol ORDER BY timestamp) AS d0,
                 CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp) AS INTEGER) AS position FROM s),
    c AS (SELECT *, CASE WHEN d0 IS NULL OR isnan(d0) THEN 0.0 ELSE d0 END AS diff FROM d)
    SELECT symbol, position, timestamp, price, signal, diff,
           CASE WHEN diff >= 0 THEN 'Tăng' ELSE 'Giảm' END AS status
    FROM c"""


def chart_sql(take: str = "newest", n: int = 60) -> str:
    return f"""SELECT symbol, position, {_local('timestamp')} AS timestamp, price, signal, diff, status
    FROM ({chart_base_sql(take, n)})"""


CHART_SERIES_SQL = chart_sql("newest")
CHART_SERIES_OLDEST_SQL = chart_sql("oldest")
VIEW_CHANGE_SQL = f"SELECT symbol, timestamp, price, diff FROM ({chart_base_sql('newest')})"
PRICE_DIRECTION_SQL = f"SELECT symbol, timestamp, diff, status FROM ({chart_base_sql('newest')})"
PRICE_TEXT_SQL = "SELECT symbol, timestamp, '$' || format('{:,.2f}', price) AS price_text FROM market_signals"
SIGNAL_ADVICE_SQL = """SELECT symbol, timestamp, signal,
    CASE signal WHEN 'BUY' THEN 'MUA VÀO' WHEN 'SELL' THEN 'BÁN RA' ELSE 'GIỮ VỊ THẾ' END AS action,
    CASE signal WHEN 'BUY' THEN 'Vùng quá bán (RSI < 30)' WHEN 'SELL' THEN 'Vùng quá mua (RSI > 70)'
                ELSE 'Thị trường đi ngang' END AS zone
    FROM market_signals"""
LOCAL_TIME_SQL = f"SELECT symbol, timestamp, {_local('timestamp')} AS local_ts FROM market_signals"
CLOCK_TEXT_SQL = f"""SELECT symbol, timestamp,
    CASE WHEN microsecond({_local('timestamp')}) % 1000000 = 0 THEN strftime({_local('timestamp')}, '%H:%M:%S')
         ELSE strftime({_local('timestamp')}, '%H:%M:%S.%f') END AS clock_text
    FROM market_signals"""
RECENT_SIGNALS_SQL = f"""SELECT symbol, rank, {_local('timestamp')} AS timestamp, price, signal FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS INTEGER) AS rank
    FROM market_signals) WHERE rank <= 5"""
MARKET_SNAPSHOT_SQL = f"""
    WITH l AS (SELECT symbol, max(timestamp) AS timestamp FROM market_signals GROUP BY symbol),
    r AS (SELECT m.* FROM market_signals m JOIN l USING (symbol, timestamp))
    SELECT symbol, price, '$' || format('{{:,.2f}}', price) AS price_text, signal,
      CASE signal WHEN 'BUY' THEN 'MUA VÀO' WHEN 'SELL' THEN 'BÁN RA' ELSE 'GIỮ VỊ THẾ' END AS action,
      CASE signal WHEN 'BUY' THEN 'Vùng quá bán (RSI < 30)' WHEN 'SELL' THEN 'Vùng quá mua (RSI > 70)'
                  ELSE 'Thị trường đi ngang' END AS zone,
      {_local('timestamp')} AS updated_at,
      CASE WHEN microsecond({_local('timestamp')}) % 1000000 = 0 THEN strftime({_local('timestamp')}, '%H:%M:%S')
           ELSE strftime({_local('timestamp')}, '%H:%M:%S.%f') END AS clock_text
    FROM r"""
