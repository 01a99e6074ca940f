"""Jobs over the decoded tick archive (``trade_ticks``): indicators and signals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tick_signals.operators import indicators, segments, signals, views
from tick_signals.sources.tables import read_table

WATCHED_SYMBOLS = ("KVRN/USDT", "FEMOUSDT", "NONE/USDT")


def archive_ticks(spark: SparkSession, base: str) -> DataFrame:
    """The tick archive with unscorable rows left out (see :func:`signals.clean_ticks`)."""
    return signals.clean_ticks(read_table(spark, base, "trade_ticks"))


def price_delta(spark: SparkSession, base: str, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Change from each symbol's previous price in event order (NULL when undefined)."""
    out = indicators.with_delta(archive_ticks(spark, base), order="event", rows_per_segment=rows_per_segment)
    return out.select("seq", "symbol", "timestamp", "price", "delta")


def rolling_gain(spark: SparkSession, base: str, period: int = 6, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Mean gain over each symbol's last ``period`` ticks."""
    out = indicators.with_avg_gain(archive_ticks(spark, base), period=period, rows_per_segment=rows_per_segment)
    return out.select("seq", "symbol", "timestamp", "avg_gain")


def rolling_loss(spark: SparkSession, base: str, period: int = 6, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Mean loss over each symbol's last ``period`` ticks."""
    out = indicators.with_avg_loss(archive_ticks(spark, base), period=period, rows_per_segment=rows_per_segment)
    return out.select("seq", "symbol", "timestamp", "avg_loss")


def rsi(spark: SparkSession, base: str, period: int = 6, order: str = "event", rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """RSI over each symbol's last ``period`` ticks."""
    out = indicators.with_rsi(archive_ticks(spark, base), period=period, order=order, rows_per_segment=rows_per_segment)
    return out.select("seq", "symbol", "timestamp", "price", "rsi")


def rsi_6(spark: SparkSession, base: str) -> DataFrame:
    """RSI(6) per symbol in event order."""
    return rsi(spark, base, period=6)


def rsi_14(spark: SparkSession, base: str) -> DataFrame:
    """RSI(14) per symbol in event order."""
    return rsi(spark, base, period=14)


def scored_archive(spark: SparkSession, base: str, period: int = 6, order: str = "event", rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Every archived tick with ``rsi`` and ``signal``."""
    return signals.score_ticks(read_table(spark, base, "trade_ticks"), period=period, order=order, rows_per_segment=rows_per_segment)


def signal_classify(spark: SparkSession, base: str) -> DataFrame:
    """BUY/SELL/HOLD for every tick from its RSI(6)."""
    return scored_archive(spark, base).select("seq", "symbol", "timestamp", "rsi", "signal")


def multi_symbol_signals(spark: SparkSession, base: str) -> DataFrame:
    """All symbols scored at once: the tick columns plus ``rsi`` and ``signal``."""
    return scored_archive(spark, base).select(
        "seq", "symbol", "price", "volume", "timestamp", "time_str", "rsi", "signal"
    )


def late_tick_signals(spark: SparkSession, base: str) -> DataFrame:
    """Ticks scored in arrival (seq) order, as a stream sees them."""
    return scored_archive(spark, base, order="arrival").select("seq", "symbol", "timestamp", "price", "rsi", "signal")


def signal_rows(spark: SparkSession, base: str) -> DataFrame:
    """Scored ticks projected to the signal table's four columns, one row per tick."""
    return signals.to_signal_rows(scored_archive(spark, base))


def batch_preview(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The last ``k`` rows of the archive scored as one arrival-order batch."""
    return signals.batch_preview(read_table(spark, base, "trade_ticks"), k)


def active_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Distinct symbols of the archive."""
    return views.active_symbols(read_table(spark, base, "trade_ticks"))


def symbol_filter(spark: SparkSession, base: str, symbols: Sequence[str] = WATCHED_SYMBOLS) -> DataFrame:
    """Archive rows of the chosen symbols, as stored."""
    return views.for_symbols(read_table(spark, base, "trade_ticks"), symbols)



# Reference SQL (DuckDB, tables as views under their names) for the archive jobs.

def _ticks_sql() -> str:
    return """
    SELECT DISTINCT seq, symbol, price, volume, "timestamp", time_str FROM trade_ticks
    WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL AND (price IS NULL OR NOT isinf(price))"""


def indicator_sql(period: int, order: str = '"timestamp", seq', ticks_sql: str | None = None) -> str:
    """Ticks with delta, avg_gain, avg_loss, rsi and signal over a ``period`` frame in ``order``.

    ``ticks_sql`` gives the ticks (one row per seq); the archive by default.
    """
    return f"""
    WITH t AS ({ticks_sql or _ticks_sql()}),
    d AS (
      SELECT *, px - lag(px) OVER w AS delta, row_number() OVER w AS n
      FROM (SELECT *, CASE WHEN isnan(price) THEN NULL ELSE price END AS px FROM t)
      WINDOW w AS (PARTITION BY symbol ORDER BY {order})
    ),
    s AS (
      SELECT *,
        sum(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER f AS g,
        sum(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER f AS l
      FROM d WINDOW f AS (PARTITION BY symbol ORDER BY {order} ROWS BETWEEN {period - 1} PRECEDING AND CURRENT ROW)
    ),
    r AS (
      SELECT *,
        CASE WHEN n < {period} THEN NULL ELSE g / {period} END AS avg_gain,
        CASE WHEN n < {period} THEN NULL ELSE l / {period} END AS avg_loss,
        CASE WHEN n < {period} OR (g = 0 AND l = 0) THEN NULL WHEN l = 0 THEN 100.0
             ELSE 100 - 100 / (1 + g / l) END AS rsi
      FROM s
    )
    SELECT *, CASE WHEN rsi > 70 THEN 'SELL' WHEN rsi < 30 THEN 'BUY' ELSE 'HOLD' END AS signal FROM r"""


PRICE_DELTA_SQL = f"SELECT seq, symbol, timestamp, price, delta FROM ({indicator_sql(6)})"
ROLLING_GAIN_SQL = f"SELECT seq, symbol, timestamp, avg_gain FROM ({indicator_sql(6)})"
ROLLING_LOSS_SQL = f"SELECT seq, symbol, timestamp, avg_loss FROM ({indicator_sql(6)})"
RSI_6_SQL = f"SELECT seq, symbol, timestamp, price, rsi FROM ({indicator_sql(6)})"
RSI_14_SQL = f"SELECT seq, symbol, timestamp, price, rsi FROM ({indicator_sql(14)})"
SIGNAL_CLASSIFY_SQL = f"SELECT seq, symbol, timestamp, rsi, signal FROM ({indicator_sql(6)})"
MULTI_SYMBOL_SIGNALS_SQL = (
    f"SELECT seq, symbol, price, volume, timestamp, time_str, rsi, signal FROM ({indicator_sql(6)})"
)
LATE_TICK_SIGNALS_SQL = f"SELECT seq, symbol, timestamp, price, rsi, signal FROM ({indicator_sql(6, 'seq')})"
SIGNAL_ROWS_SQL = f"SELECT symbol, timestamp, price, signal FROM ({indicator_sql(6)})"
ACTIVE_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM trade_ticks WHERE symbol IS NOT NULL"
SYMBOL_FILTER_SQL = (
    "SELECT seq, symbol, price, volume, timestamp, time_str FROM trade_ticks "
    "WHERE symbol IN ('KVRN/USDT', 'FEMOUSDT', 'NONE/USDT')"
)
BATCH_PREVIEW_SQL = f"""
    WITH s AS ({indicator_sql(6, 'seq')}),
    f AS (SELECT symbol, min(seq) AS first_seq FROM s GROUP BY symbol)
    SELECT CAST(row_number() OVER (ORDER BY f.first_seq DESC, s.seq DESC) AS INTEGER) AS rank,
           s.time_str, s.symbol, s.price, s.signal
    FROM s JOIN f USING (symbol)
    ORDER BY f.first_seq DESC, s.seq DESC LIMIT 3"""
