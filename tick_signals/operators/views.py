"""Monitoring views over the signal table: symbol filters, newest and oldest
slices, chronological order, price change and direction, advice labels,
latest state.

Per-symbol top-N slices use a ranking window with a rank filter, which Spark
turns into a partial limit on both sides of the shuffle: at most N rows per
symbol leave each task, however hot the symbol.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tick_signals.operators import segments


def _nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


# Direction labels of the chart (Vietnamese): up, down.
UP_LABEL = _nfc("Tăng")
DOWN_LABEL = _nfc("Giảm")

# Advice per stored signal (Vietnamese): action and market zone.
# BUY: "buy in", "oversold zone"; SELL: "sell", "overbought zone";
# anything else: "hold the position", "sideways market".
ADVICE = {
    "BUY": (_nfc("MUA VÀO"), _nfc("Vùng quá bán (RSI < 30)")),
    "SELL": (_nfc("BÁN RA"), _nfc("Vùng quá mua (RSI > 70)")),
}
HOLD_ADVICE = (_nfc("GIỮ VỊ THẾ"), _nfc("Thị trường đi ngang"))

CHART_ROWS = 60
HISTORY_DEPTH = 30
RECENT_ROWS = 5


def for_symbols(df: DataFrame, symbols: Iterable[str] | None) -> DataFrame:
    """Rows whose symbol is one of ``symbols`` exactly; None keeps all.

    A NULL symbol matches nothing and an unknown one simply gives no rows.
    On a table laid out by symbol the filter prunes partitions at the scan.
    """
    if symbols is None:
        return df
    return df.where(F.col("symbol").isin(list(symbols)))


def _rank_window(key: str, order: Sequence[Column]) -> Window:
    return Window.partitionBy(key).orderBy(*order)


def newest_n(df: DataFrame, n: int = HISTORY_DEPTH, key: str = "symbol", out: str = "rank") -> DataFrame:
    """Each key's ``n`` rows with the greatest timestamp; ``out`` is 1 for the newest."""
    w = _rank_window(key, [F.col("timestamp").desc()])
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= F.lit(n))


def oldest_n(df: DataFrame, n: int = CHART_ROWS, key: str = "symbol", out: str = "rank") -> DataFrame:
    """Each key's ``n`` rows with the smallest timestamp; ``out`` is 1 for the oldest.

    This is what an unordered ``LIMIT n`` returns from a table clustered by
    ascending time.
    """
    w = _rank_window(key, [F.col("timestamp").asc()])
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= F.lit(n))


def chronological(
    df: DataFrame, key: str = "symbol", rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT
) -> DataFrame:
    """Adds ``position``: each key's rows numbered by ascending timestamp from 1."""
    return segments.number_in_order(df, key, ("timestamp",), "position", rows_per_segment)


def slice_in_time_order(df: DataFrame, n: int = CHART_ROWS, take: str = "newest", key: str = "symbol") -> DataFrame:
    """Each key's displayed slice with ``position`` from 1 in time order.

    ``take="newest"`` shows the latest ``n`` rows; ``take="oldest"`` the first
    ``n``, as a plain unordered limit on the stored table does.
    """
    if take == "newest":
        ranked = newest_n(df, n, key, out="_rank")
        size = F.count(F.lit(1)).over(Window.partitionBy(key))
        return ranked.withColumn("position", (size - F.col("_rank") + F.lit(1)).cast("int")).drop("_rank")
    if take == "oldest":
        return oldest_n(df, n, key, out="position").withColumn("position", F.col("position").cast("int"))
    raise ValueError(f"take must be 'newest' or 'oldest', not {take!r}")


def with_change(view: DataFrame, key: str = "symbol") -> DataFrame:
    """Adds ``diff``: price minus the previous row's price inside the slice.

    It is 0 on the slice's first row, even when older rows exist outside it,
    and 0 where either price is NaN or NULL.
    """
    w = Window.partitionBy(key).orderBy("timestamp")
    d = F.col("price") - F.lag("price").over(w)
    return view.withColumn("diff", F.when(d.isNull() | F.isnan(d), F.lit(0.0)).otherwise(d))


def direction(diff: Column, up: str = UP_LABEL, down: str = DOWN_LABEL) -> Column:
    """Up when the change is zero or positive, else down."""
    return F.when(diff >= 0, F.lit(up)).otherwise(F.lit(down))


def with_direction(view: DataFrame) -> DataFrame:
    """Adds ``status`` from ``diff``."""
    return view.withColumn("status", direction(F.col("diff")))


def advice(signal: Column) -> tuple[Column, Column]:
    """``(action, zone)`` labels for a stored signal; exact match, NULL is hold."""
    action = F.when(signal == "BUY", F.lit(ADVICE["BUY"][0])).when(signal == "SELL", F.lit(ADVICE["SELL"][0]))
    zone = F.when(signal == "BUY", F.lit(ADVICE["BUY"][1])).when(signal == "SELL", F.lit(ADVICE["SELL"][1]))
    return action.otherwise(F.lit(HOLD_ADVICE[0])), zone.otherwise(F.lit(HOLD_ADVICE[1]))


def with_advice(df: DataFrame) -> DataFrame:
    """Adds ``action`` and ``zone`` from ``signal``."""
    action, zone = advice(F.col("signal"))
    return df.withColumn("action", action).withColumn("zone", zone)


def latest_per_symbol(df: DataFrame, columns: Sequence[str] = ("timestamp", "price", "signal")) -> DataFrame:
    """One row per symbol: its row with the greatest timestamp.

    A grouped ``max_by`` aggregates partially before the shuffle, so a hot
    symbol costs one row per task. Stored keys are unique, so there are no ties.
    """
    latest = F.max_by(F.struct(*columns), F.col("timestamp")).alias("_latest")
    return df.groupBy("symbol").agg(latest).select("symbol", *[F.col(f"_latest.{c}").alias(c) for c in columns])


def active_symbols(ticks: DataFrame) -> DataFrame:
    """Distinct non-null symbols of a batch, as exact text."""
    return ticks.select("symbol").where(F.col("symbol").isNotNull()).distinct()
