"""Reports over the archive: turnover, pairs that move together, active users."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tick_signals.functions import times
from tick_signals.operators import correlation
from tick_signals.operators.signals import clean_ticks
from tick_signals.session import run_dir
from tick_signals.sources.tables import read_table, table_path

#: Currencies that pairs without a slash end with.
QUOTES = ("FDUSD", "USDT", "USDC", "BRL", "EUR", "TRY")
HOUR = 3_600_000_000
MIN_SHARED_HOURS = 3
#: Sketches of 2^14 registers: a standard error of 0.8 % of the users counted.
SKETCH_LG = 14


def quote_currency(symbol: Column, quotes: Sequence[str] = QUOTES) -> Column:
    """The currency a pair is priced in: after its last slash, or the known one it ends with; else NULL."""
    known = F.coalesce(*[F.when(symbol.endswith(quote), quote) for quote in quotes])
    return F.when(F.contains(symbol, F.lit("/")), F.substring_index(symbol, "/", -1)).otherwise(known)


def turnover(ticks: DataFrame, quotes: Sequence[str] = QUOTES) -> DataFrame:
    """Trades and money traded per quote currency, pair and day, with subtotals.

    ``level`` tells subtotals from groups of ticks that lack a symbol or time.
    Ticks are summed up once per pair and day; all other levels come from
    those sums. A price or volume that is missing or not finite adds nothing.
    """
    finite = lambda name: F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) != float("inf"))
    money = F.when(finite("price") & finite("volume"), F.col("price") * F.col("volume")).otherwise(F.lit(0.0))
    once = ticks.select("seq", "symbol", times.utc_wall_clock(F.col("timestamp")).cast("date").alias("day"), money.alias("money")).dropDuplicates(["seq"])
    daily = once.groupBy("symbol", "day").agg(F.count("*").alias("trades"), F.sum("money").alias("turnover"))
    daily = daily.withColumn("quote", quote_currency(F.col("symbol"), quotes))
    quote, symbol, day = map(F.col, ("quote", "symbol", "day"))
    level = F.when(F.grouping("symbol") + F.grouping("day") == 2, "quote").when(F.grouping("symbol") == 1, "day").when(F.grouping("day") == 1, "pair").otherwise("pair_day")
    totals = daily.groupingSets([[quote, symbol, day], [quote, symbol], [quote, day], [quote]], quote, symbol, day)
    return totals.agg(level.alias("level"), F.sum("trades").alias("trades"), F.sum("turnover").alias("turnover")).select("level", "quote", "symbol", "day", "trades", "turnover")


def turnover_report(spark: SparkSession, base: str) -> DataFrame:
    """Turnover of the tick archive by currency, pair and day."""
    return turnover(read_table(spark, base, "trade_ticks"))


def correlations(ticks: DataFrame, min_hours: int = MIN_SHARED_HOURS) -> DataFrame:
    """Correlation of the hourly price changes of every two symbols with ``min_hours`` hours in common.

    Ticks are summed up to one return per symbol and hour first. The number of
    symbols is estimated from their column alone, to size the blocks in which
    they meet.
    """
    priced = clean_ticks(ticks).where((F.col("price") > 0) & ~F.isnan("price"))
    hour = F.floor(F.unix_micros("timestamp") / HOUR).alias("hour")
    closes = priced.groupBy("symbol", hour).agg(F.max_by("price", F.struct("timestamp", "seq")).alias("close"))
    previous = Window.partitionBy("symbol").orderBy("hour")
    change = F.when(F.lag("hour").over(previous) == F.col("hour") - 1, F.log(F.col("close") / F.lag("close").over(previous)))
    changes = closes.select("hour", "symbol", change.alias("value")).where("value IS NOT NULL")
    (symbols,) = ticks.agg(F.approx_count_distinct("symbol")).first()
    return correlation.pair_correlations(changes, min_hours, correlation.blocks_for(symbols))


def pair_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Which pairs of the tick archive move together, by their hourly price changes."""
    return correlations(read_table(spark, base, "trade_ticks"))


def daily_users(events: DataFrame) -> DataFrame:
    """Per kind of event and day, a sketch of the users that had one: ``(event_type, day, users)``.

    A sketch takes at most some 16 KB however many users it has seen, and
    sketches of several days can be united without counting anybody twice.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL")
    return known.groupBy("event_type", F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_LG)).alias("users"))


def users_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(event_type, users)``: different users from ``first`` to ``last``, both included, from the daily sketches alone."""
    days = daily.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.groupBy("event_type").agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"))


def users_in_all_ranges(daily: DataFrame) -> DataFrame:
    """:func:`users_between` for every range that starts and ends on a day with events of its kind.

    Each range adds one day to the range before it.
    """
    starts = daily.select(F.col("event_type").alias("_type"), F.col("day").alias("from_day"))
    ranges = daily.join(starts, F.col("event_type").eqNullSafe(F.col("_type")) & (F.col("from_day") <= F.col("day")))
    so_far = Window.partitionBy("event_type", "from_day").orderBy("day")
    users = F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far))
    return ranges.select("event_type", "from_day", F.col("day").alias("to_day"), users.alias("users"))


def active_users(spark: SparkSession, base: str) -> DataFrame:
    """Different users per kind of event over every range of days, from stored daily sketches."""
    daily = daily_users(spark.read.parquet(table_path(base, "events")))
    path = f"{run_dir(spark, 'active-users')}/daily"
    daily.write.parquet(path)
    return users_in_all_ranges(spark.read.schema(daily.schema).parquet(path))


# Reference SQL (DuckDB, tables as views under their names).

TURNOVER_REPORT_SQL = """
    WITH t AS (
      SELECT *, CASE WHEN isfinite(price) AND isfinite(volume) THEN price * volume ELSE 0 END AS money, CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day,
        CASE WHEN contains(symbol, '/') THEN regexp_extract(symbol, '[^/]*$') ELSE nullif(regexp_extract(symbol, '(FDUSD|USDT|USDC|BRL|EUR|TRY)$'), '') END AS quote
      FROM (SELECT DISTINCT ON (seq) * FROM trade_ticks))
    SELECT CASE grouping(symbol, day) WHEN 0 THEN 'pair_day' WHEN 1 THEN 'pair' WHEN 2 THEN 'day' ELSE 'quote' END AS level,
      quote, symbol, day, count(*) AS trades, sum(money) AS turnover
    FROM t GROUP BY GROUPING SETS ((quote, symbol, day), (quote, symbol), (quote, day), (quote))"""

PAIR_CORRELATION_SQL = """
    WITH c AS (
      SELECT symbol, epoch_us(timestamp) // 3600000000 AS hour, arg_max(price, (timestamp, seq)) AS close FROM trade_ticks
      WHERE symbol IS NOT NULL AND timestamp IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL),
    r AS (SELECT a.symbol, a.hour, ln(a.close / b.close) AS r FROM c a JOIN c b ON a.symbol = b.symbol AND a.hour = b.hour + 1)
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
      CASE WHEN max(a.r) - min(a.r) > 1e-12 AND max(b.r) - min(b.r) > 1e-12 THEN corr(a.r, b.r) END AS correlation
    FROM r a JOIN r b ON a.hour = b.hour AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 3"""
