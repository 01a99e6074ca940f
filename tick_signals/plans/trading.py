"""What the signals are worth: jobs that hold them against the prices that followed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals.operators import asof, backtest, messages, outcomes, segments
from tick_signals.plans.archive import indicator_sql
from tick_signals.session import run_dir
from tick_signals.sources import signal_table as st
from tick_signals.sources.tables import read_messages, read_table

BACKTEST_PERIODS = (6, 14)
OUTCOME_MINUTES = (5, 15, 60)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once, for an operator that reads it more than once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def signal_backtest(
    spark: SparkSession, base: str, periods: Sequence[int] = BACKTEST_PERIODS, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT
) -> DataFrame:
    """Trades, wins and summed log return of every symbol's signals, for each RSI period.

    The ticks that would trade are kept in the run's folder.
    """
    events = backtest.trade_events(read_table(spark, base, "trade_ticks"), periods, rows_per_segment)
    return backtest.backtest(_stored(events, f"{run_dir(spark, 'signal-backtest')}/events"), rows_per_segment)


def signal_outcomes(
    spark: SparkSession, base: str, minutes: Sequence[int] = OUTCOME_MINUTES, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT
) -> DataFrame:
    """Highest, lowest and last price within some minutes after each new BUY or SELL."""
    scored = outcomes.new_signals(read_table(spark, base, "trade_ticks"), rows_per_segment=rows_per_segment)
    return outcomes.outcomes(_stored(scored, f"{run_dir(spark, 'signal-outcomes')}/ticks"), minutes)


def signal_in_force(spark: SparkSession, base: str, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """Every trade on the topic with the newest signal stored for its symbol up to its time.

    The signals are the stored ones with those of the whole tick archive upserted.
    """
    accepted = messages.classify_messages(read_messages(spark, base, spread=True)).where("reason IS NULL")
    trades = accepted.select("seq", "symbol", "timestamp", "price").dropDuplicates(["seq"])
    scored = outcomes.new_signals(read_table(spark, base, "trade_ticks"), rows_per_segment=rows_per_segment)
    table = st.merge_signals(read_table(spark, base, "market_signals"), scored)
    line = _stored(asof.timeline(trades, table), f"{run_dir(spark, 'signal-in-force')}/timeline")
    return asof.with_latest(line, {"signal": "signal", "signal_time": "timestamp", "signal_price": "price"}, rows_per_segment=rows_per_segment)


# Reference SQL (DuckDB, tables as views under their names).

def _sides_sql(period: int) -> str:
    """Scored ticks with the side each would trade, NULL for none."""
    return f"""
    SELECT *, {period} AS period, CASE WHEN NOT coalesce(price > 0 AND NOT isnan(price), false) THEN NULL
      WHEN rsi < 30 - 1e-9 THEN 'BUY' WHEN rsi > 70 + 1e-9 THEN 'SELL' END AS side
    FROM ({indicator_sql(period)})"""


SIGNAL_BACKTEST_SQL = f"""
    WITH s AS ({' UNION ALL '.join(f'SELECT symbol, period, timestamp, seq, price, side FROM ({_sides_sql(p)})' for p in BACKTEST_PERIODS)}),
    c AS (
      SELECT *, lag(side) OVER w AS last_side FROM s WHERE side IS NOT NULL
      WINDOW w AS (PARTITION BY symbol, period ORDER BY timestamp, seq)),
    t AS (
      SELECT *, lag(price) OVER w AS bought, lead(side) OVER w AS next_side FROM c
      WHERE last_side IS DISTINCT FROM side AND (side = 'BUY' OR last_side = 'BUY')
      WINDOW w AS (PARTITION BY symbol, period ORDER BY timestamp, seq))
    SELECT symbol, CAST(period AS INTEGER) AS period,
      count(*) FILTER (t.side = 'SELL') AS trades, count(*) FILTER (t.side = 'SELL' AND t.price > bought) AS wins,
      coalesce(sum(ln(t.price / bought)) FILTER (t.side = 'SELL'), 0) AS log_return,
      max(t.price) FILTER (t.side = 'BUY' AND next_side IS NULL) AS open_price
    FROM (SELECT DISTINCT symbol, period FROM s) LEFT JOIN t USING (symbol, period) GROUP BY ALL"""


def _settled_sql() -> str:
    """Ticks with their RSI(6) signal, where one within 1e-9 of a threshold is HOLD."""
    return f"""
    SELECT seq, symbol, timestamp, price, px, CASE WHEN rsi < 30 - 1e-9 THEN 'BUY' WHEN rsi > 70 + 1e-9 THEN 'SELL' ELSE 'HOLD' END AS signal
    FROM ({indicator_sql(6)})"""


SIGNAL_OUTCOMES_SQL = f"""
    WITH t AS (SELECT *, lag(signal, 1, 'HOLD') OVER (PARTITION BY symbol ORDER BY timestamp, seq) AS last_signal FROM ({_settled_sql()})),
    s AS (SELECT *, unnest([5, 15, 60]) AS minutes FROM t WHERE signal != 'HOLD' AND signal != last_signal)
    SELECT s.seq, CAST(s.minutes AS INTEGER) AS minutes, any_value(s.symbol) AS symbol, any_value(s.timestamp) AS timestamp, any_value(s.signal) AS signal,
      any_value(s.price) AS price, count(l.px) AS trades, max(l.px) AS high, min(l.px) AS low, arg_max(l.px, (l.timestamp, l.seq)) AS last
    FROM s LEFT JOIN t l ON l.symbol = s.symbol AND l.px IS NOT NULL AND l.timestamp > s.timestamp AND l.timestamp <= s.timestamp + to_minutes(s.minutes)
    GROUP BY s.seq, s.minutes"""
