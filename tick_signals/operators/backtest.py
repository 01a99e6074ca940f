"""Backtest of the signals: one position at a time, bought on BUY and sold on SELL.

A position is open after a BUY and closed after a SELL, whatever came before.
So only ticks whose side differs from the last traded side change anything,
and neighbouring changes are the trades. A hot symbol is cut into segments;
each is summed up as if it began without a position, with just enough of its
start to say what it does to a position carried in, and the few summaries of
a symbol are then applied one after another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tick_signals.operators import indicators, segments, signals


def trade_events(ticks: DataFrame, periods: Sequence[int], rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """``(symbol, period, timestamp, seq, side, price)``: the ticks that would buy or sell.

    Each symbol's first tick stays too, with NULL side and price, so that a
    symbol that never trades is known.
    """
    scored = indicators.with_rsis(signals.clean_ticks(ticks), periods, rows_per_segment=rows_per_segment)
    # NaN sorts above every number, so it has to be left out by name.
    tradable = (F.col("price") > 0) & ~F.isnan("price")
    side = lambda p: F.when(tradable, F.nullif(signals.settled_signal(F.col(f"rsi_{p}")), F.lit(signals.HOLD)))
    sides = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), side(p).alias("side")) for p in periods]))
    events = scored.select("symbol", "timestamp", "seq", "price", "position", sides.alias("_s")).where("_s.side IS NOT NULL OR position = 1")
    return events.select("symbol", "_s.period", "timestamp", "seq", "_s.side", F.when(F.col("_s.side").isNotNull(), F.col("price")).alias("price"))


def _applied(state: Column, part: Column) -> Column:
    """The result so far after one more segment of the symbol.

    A position carried in is sold at the segment's first SELL. If the segment
    bought before that, it was counted with its own price, which is undone.
    """
    bought, sold, carried = part["first_buy"], part["first_sell"], state["open_price"]
    closes = carried.isNotNull() & sold.isNotNull()
    own = bought.isNotNull()
    return F.struct(
        (state["trades"] + part["trades"] + F.when(closes & ~own, 1).otherwise(0)).alias("trades"),
        (state["wins"] + part["wins"] + F.when(closes, (sold > carried).cast("long") - F.when(own, (sold > bought).cast("long")).otherwise(0)).otherwise(0)).alias("wins"),
        (state["log_return"] + part["log_return"] + F.when(closes, F.log(F.coalesce(bought, sold) / carried)).otherwise(0.0)).alias("log_return"),
        F.when(sold.isNull(), F.coalesce(carried, bought)).otherwise(part["open_price"]).alias("open_price"),
    )


def backtest(events: DataFrame, rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT) -> DataFrame:
    """``(symbol, period, trades, wins, log_return, open_price)`` from :func:`trade_events`.

    ``events`` is read more than once; pass a stored table.
    """
    split = segments.segment_keys(events, "symbol", ("timestamp", "seq"), 0, rows_per_segment)
    group = ["symbol", "period", segments.SEGMENT]
    w = Window.partitionBy(*group).orderBy("timestamp", "seq")
    last_side = F.last("side", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    changes = split.withColumn("_last", last_side).where("side IS NULL OR _last IS NULL OR side != _last")
    # The price a SELL's position was bought at; NULL where the segment opened none before it.
    paired = changes.withColumn("_bought", F.when(F.col("side") == signals.SELL, F.lag("price").over(w)))
    at = F.when(F.col("side").isNotNull(), F.struct("timestamp", "seq"))
    buy_price = F.when(F.col("side") == signals.BUY, F.col("price"))
    parts = paired.groupBy(*group).agg(
        F.count("_bought").alias("trades"),
        F.count_if(F.col("price") > F.col("_bought")).alias("wins"),
        F.coalesce(F.sum(F.log(F.col("price") / F.col("_bought"))), F.lit(0.0)).alias("log_return"),
        F.min_by(buy_price, at).alias("first_buy"),
        F.min_by("price", F.when(F.col("side") == signals.SELL, at)).alias("first_sell"),
        F.max_by(buy_price, at).alias("open_price"),
    )
    listed = parts.groupBy("symbol", "period").agg(F.array_sort(F.collect_list(F.struct(segments.SEGMENT, *parts.columns[3:]))).alias("_parts"))
    none = F.struct(F.lit(0).cast("long").alias("trades"), F.lit(0).cast("long").alias("wins"), F.lit(0.0).alias("log_return"), F.lit(None).cast("double").alias("open_price"))
    return listed.select("symbol", "period", F.aggregate("_parts", none, _applied).alias("_r")).select("symbol", "period", "_r.*")
