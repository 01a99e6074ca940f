"""Scoring ticks: RSI per symbol, BUY/SELL/HOLD per tick, signal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tick_signals.operators import indicators, segments

BUY = "BUY"
SELL = "SELL"
HOLD = "HOLD"
BUY_BELOW = 30.0
SELL_ABOVE = 70.0
THRESHOLD_TOLERANCE = 1e-9
SIGNAL_COLUMNS = ("symbol", "timestamp", "price", "signal")


def clean_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks that can be scored: symbol and timestamp present, price not infinite.

    A NULL or NaN price stays: it is a missing value that still takes a slot.
    """
    inf = F.lit(float("inf"))
    return ticks.where(
        F.col("symbol").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.coalesce(F.abs(F.col("price")) != inf, F.lit(True))
    )


def signal_for(rsi: Column, buy_below: float = BUY_BELOW, sell_above: float = SELL_ABOVE) -> Column:
    """SELL above ``sell_above``, BUY below ``buy_below``, else HOLD (also for NULL)."""
    return (
        F.when(rsi > F.lit(sell_above), F.lit(SELL))
        .when(rsi < F.lit(buy_below), F.lit(BUY))
        .otherwise(F.lit(HOLD))
    )


def with_signal(df: DataFrame, buy_below: float = BUY_BELOW, sell_above: float = SELL_ABOVE) -> DataFrame:
    """Adds ``signal`` from ``rsi``; every row gets one, not only crossings."""
    return df.withColumn("signal", signal_for(F.col("rsi"), buy_below, sell_above))


def score_ticks(
    ticks: DataFrame,
    period: int = indicators.PIPELINE_PERIOD,
    order: str | Sequence[str] = "event",
    rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT,
) -> DataFrame:
    """Every tick of every symbol with ``rsi`` and ``signal``.

    One window partitioned by symbol replaces a loop over symbols: symbols
    never affect each other. ``order="event"`` sorts by (timestamp, seq);
    ``order="arrival"`` by seq alone, so a late tick is scored where it
    arrived and kept at its own time.
    """
    scored = indicators.with_rsi(clean_ticks(ticks), period=period, order=order, rows_per_segment=rows_per_segment)
    return with_signal(scored)


def settled_signal(rsi: Column) -> Column:
    """:func:`signal_for` where an RSI within 1e-9 of a threshold counts as on it, so that rounding decides no trade."""
    return signal_for(rsi, BUY_BELOW - THRESHOLD_TOLERANCE, SELL_ABOVE + THRESHOLD_TOLERANCE)


def to_signal_rows(scored: DataFrame) -> DataFrame:
    """Scored ticks as the four stored columns; ``rsi`` and ``seq`` are not kept."""
    return scored.select(*SIGNAL_COLUMNS)


def batch_preview(ticks: DataFrame, k: int = 3) -> DataFrame:
    """The last ``k`` rows of a batch of ticks, scored, in its assembled order.

    The batch is assembled symbol by symbol, symbols in order of their first
    arrival (smallest seq) and each symbol's ticks by seq; rank 1 is the very
    last row. The last ``k`` symbols hold these rows, and symbols never affect
    each other, so only their ticks are scored.
    """
    first_seen = clean_ticks(ticks).groupBy("symbol").agg(F.min("seq").alias("_first"))
    last_symbols = first_seen.orderBy(F.col("_first").desc()).limit(k)
    tail = score_ticks(ticks.join(F.broadcast(last_symbols.select("symbol")), "symbol", "left_semi"), order="arrival")
    tail = tail.join(F.broadcast(last_symbols), "symbol")
    ranked = tail.orderBy(F.col("_first").desc(), F.col("seq").desc()).limit(k)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("_first").desc(), F.col("seq").desc())).alias("rank"),
        "time_str",
        "symbol",
        "price",
        "signal",
    )
