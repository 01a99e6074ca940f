"""Price candles and bursts of trading, as summaries that can be combined.

Both are built from ticks ``(seq, symbol, timestamp, price, volume)`` and kept
with the first and last tick they hold, so late ticks and other summaries can
still be added. Minutes and days are those of UTC.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tick_signals.functions import times

MINUTE = 60_000_000
#: Ticks this many microseconds apart belong to different bursts.
BURST_GAP = 60_000_000

#: How each part of a summary is combined.
SUMS = {"opened": F.min, "closed": F.max, "high": F.max, "low": F.min, "trades": F.sum, "volume": F.sum, "started": F.min, "ended": F.max}


def priced_ticks(decoded: DataFrame) -> DataFrame:
    """Accepted decoded messages that have a price."""
    return decoded.where(F.col("reason").isNull() & F.col("price").isNotNull() & ~F.isnan("price"))


def _combined(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[combine(name).alias(name) for name, combine in SUMS.items() if name in rows.columns])


def _day(ts: str) -> Column:
    return times.utc_wall_clock(F.col(ts)).cast("date")


def _slots(ticks: DataFrame, length: int, *parts: str) -> DataFrame:
    """Summaries of the ticks of each symbol in each slot of ``length`` microseconds."""
    tick = F.struct("timestamp", "seq", "price")
    finite = F.col("volume").isNotNull() & ~F.isnan("volume") & (F.abs("volume") != float("inf"))
    every = {
        "opened": tick, "closed": tick, "high": F.col("price"), "low": F.col("price"), "trades": F.lit(1).cast("long"),
        "volume": F.when(finite, F.col("volume")).otherwise(F.lit(0.0)), "started": F.col("timestamp"), "ended": F.col("timestamp"),
    }
    slot = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / length) * length)
    return _combined(ticks.select("symbol", slot.alias("slot"), *[every[p].alias(p) for p in parts]), "symbol", "slot")


def candles(ticks: DataFrame) -> DataFrame:
    """Summaries of each symbol's minutes, with their ``day``."""
    return _slots(ticks, MINUTE, "opened", "closed", "high", "low", "trades", "volume").withColumnRenamed("slot", "minute").withColumn("day", _day("minute"))


def combined_candles(rows: DataFrame) -> DataFrame:
    """Candles of one minute put together."""
    return _combined(rows, "symbol", "minute", "day")


def candle_prices(rows: DataFrame) -> DataFrame:
    """Candles as ``(symbol, minute, open, high, low, close, volume, trades)``."""
    return rows.select("symbol", "minute", F.col("opened.price").alias("open"), "high", "low", F.col("closed.price").alias("close"), "volume", "trades")


def bursts(ticks: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Bursts of trading per symbol and day of their ticks.

    Ticks in one slot of the gap's length always belong together, so they are
    summed up before any sorting, and a hot symbol brings no more rows to a
    task than its day has slots.
    """
    slots = _slots(ticks, gap, "opened", "closed", "trades", "volume", "started", "ended")
    return combined_bursts(slots.drop("slot").withColumn("day", _day("started")), gap)


def combined_bursts(rows: DataFrame, gap: int = BURST_GAP, keys: Sequence[str] = ("symbol", "day")) -> DataFrame:
    """Bursts less than ``gap`` apart put together, within ``keys``.

    A burst over midnight is stored as one for each day; with ``keys`` of the
    symbol alone it becomes one.
    """
    order = Window.partitionBy(*keys).orderBy("started", "ended")
    reach = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("started") - F.unix_micros(reach) >= gap, F.lit(True))
    numbered = rows.withColumn("_begins", begins).withColumn("_burst", F.count_if("_begins").over(order))
    return _combined(numbered, *keys, "_burst").drop("_burst")


def burst_prices(rows: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Stored bursts as ``(symbol, started, ended, trades, volume, open, close)``, joined over midnight."""
    whole = combined_bursts(rows, gap, ("symbol",))
    return whole.select("symbol", "started", "ended", "trades", "volume", F.col("opened.price").alias("open"), F.col("closed.price").alias("close"))
