"""Per-symbol sequence indicators: price change, rolling mean gain and loss, RSI.

The RSI here uses plain means over the last ``period`` ticks (not Wilder's
recursive smoothing). Over the frame of a tick and the ``period - 1`` ticks
before it, G sums the positive price changes and L the sizes of the negative
ones; a change is undefined (and adds 0) on a symbol's first tick or when
either price is missing (NULL or NaN). Then

* RSI is NULL on a symbol's first ``period - 1`` ticks, and when G = L = 0;
* RSI is 100 when only L = 0;
* otherwise RSI = 100 - 100 / (1 + G / L).

Frames count ticks, not time. Every value depends on at most ``period + 1``
prices, so each frame is summed afresh and the result does not depend on how
the sequence is split across tasks or micro-batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tick_signals.functions.numbers import missing_as_null
from tick_signals.operators import segments

EVENT_ORDER = ("timestamp", "seq")
ARRIVAL_ORDER = ("seq",)
DEFAULT_PERIOD = 14
PIPELINE_PERIOD = 6


def order_columns(order: str | Sequence[str]) -> tuple[str, ...]:
    """``"event"`` is (timestamp, seq), ``"arrival"`` is (seq); or explicit columns."""
    if order == "event":
        return EVENT_ORDER
    if order == "arrival":
        return ARRIVAL_ORDER
    return tuple(order)


def rsi_from_sums(g: Column, loss: Column) -> Column:
    """RSI from the summed gains and losses of a full frame (NULL when both are 0)."""
    return (
        F.when((g == 0) & (loss == 0), F.lit(None).cast("double"))
        .when(loss == 0, F.lit(100.0))
        .otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + g / loss))
    )


def sequence_indicators(
    ticks: DataFrame,
    period: int = DEFAULT_PERIOD,
    order: str | Sequence[str] = "event",
    key: str = "symbol",
    rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT,
    split_on: str | None = None,
) -> DataFrame:
    """Ticks plus ``delta``, ``avg_gain``, ``avg_loss`` and ``rsi``, one row per distinct seq.

    ``ticks`` needs ``key``, ``seq``, ``price`` and the order columns; rows
    sharing a seq are copies and count once. The frame is the tick and the
    ``period - 1`` before it in ``order`` within its key. Unused outputs are
    pruned by the optimizer. Keys with more than ``rows_per_segment`` rows
    are scored in parallel segments cut on ``split_on`` (see
    :func:`segments.split_keys`).
    """
    unique, w = _with_deltas(ticks, period, order, key, rows_per_segment, split_on)
    g, loss = _frame_sums(w, period)
    scored = unique.withColumn("_pos", F.row_number().over(w)).withColumn("_g", g).withColumn("_l", loss)
    warm = F.col("_pos") >= F.lit(period)
    out = (
        scored.where(~F.col(segments.CONTEXT))
        .withColumn("avg_gain", F.when(warm, F.col("_g") / F.lit(float(period))))
        .withColumn("avg_loss", F.when(warm, F.col("_l") / F.lit(float(period))))
        .withColumn("rsi", F.when(warm, rsi_from_sums(F.col("_g"), F.col("_l"))))
    )
    return out.drop("_price", "_pos", "_g", "_l", segments.SEGMENT, segments.CONTEXT)


def _with_deltas(
    ticks: DataFrame, context: int, order: str | Sequence[str], key: str, rows_per_segment: int | None, split_on: str | None = None
) -> tuple[DataFrame, Window]:
    """Distinct ticks with ``_price`` (NULL when missing) and ``delta``, and the window that holds them in order.

    Segments of hot keys start with ``context`` flagged rows of the one before.
    """
    if context < 1:
        raise ValueError("period must be at least 1")
    cols = order_columns(order)
    if cols[-1] != "seq":
        cols = (*cols, "seq")
    base = ticks.withColumn("_price", missing_as_null(F.col("price")))
    split = segments.segment_keys(base, key, cols, context, rows_per_segment, split_on, copies_of="seq")
    w = segments.segment_window(key, cols)
    # Copies of one record sort next to each other; keep the first.
    unique = (
        split.withColumn("_first", F.coalesce(F.lag("seq").over(w) != F.col("seq"), F.lit(True)))
        .where(F.col("_first"))
        .drop("_first")
    )
    return unique.withColumn("delta", F.col("_price") - F.lag("_price").over(w)), w


def _frame_sums(w: Window, period: int, back: int = 0) -> tuple[Column, Column]:
    """Summed gains and losses of the tick ``back`` rows ago and the ``period - 1`` before it."""
    frame = w.rowsBetween(-(period - 1) - back, -back)
    gain = F.when(F.col("delta") > 0, F.col("delta")).otherwise(F.lit(0.0))
    loss = F.when(F.col("delta") < 0, -F.col("delta")).otherwise(F.lit(0.0))
    return F.sum(gain).over(frame), F.sum(loss).over(frame)


def with_rsis(
    ticks: DataFrame,
    periods: Sequence[int],
    order: str | Sequence[str] = "event",
    key: str = "symbol",
    rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT,
) -> DataFrame:
    """Ticks plus ``rsi_<period>`` for several periods in one pass, and ``position``.

    ``previous_rsi_<period>`` is that of the tick before, NULL on the first.
    ``position`` is 1 on a key's first tick only; in later segments of a hot
    key it starts above that.
    """
    scored, w = _with_deltas(ticks, max(periods) + 1, order, key, rows_per_segment)
    frames = {f"{name}rsi_{p}": (p, back) for p in periods for back, name in enumerate(("", "previous_"))}
    sums = {f"_{part}_{name}": column for name, frame in frames.items() for part, column in zip("gl", _frame_sums(w, *frame))}
    scored = scored.withColumns({"position": F.row_number().over(w), **sums}).where(~F.col(segments.CONTEXT))
    rsi = {name: F.when(F.col("position") - back >= p, rsi_from_sums(F.col(f"_g_{name}"), F.col(f"_l_{name}"))) for name, (p, back) in frames.items()}
    return scored.withColumns(rsi).drop("_price", "delta", *sums, segments.SEGMENT, segments.CONTEXT)


def with_delta(ticks: DataFrame, order: str | Sequence[str] = "event", key: str = "symbol", **kw) -> DataFrame:
    """Ticks plus ``delta``: price minus the previous tick's price (NULL when undefined)."""
    return sequence_indicators(ticks, period=1, order=order, key=key, **kw).drop("avg_gain", "avg_loss", "rsi")


def with_avg_gain(ticks: DataFrame, period: int = DEFAULT_PERIOD, **kw) -> DataFrame:
    """Ticks plus ``avg_gain``: mean positive change over the last ``period`` ticks."""
    return sequence_indicators(ticks, period=period, **kw).drop("delta", "avg_loss", "rsi")


def with_avg_loss(ticks: DataFrame, period: int = DEFAULT_PERIOD, **kw) -> DataFrame:
    """Ticks plus ``avg_loss``: mean size of negative changes over the last ``period`` ticks."""
    return sequence_indicators(ticks, period=period, **kw).drop("delta", "avg_gain", "rsi")


def with_rsi(ticks: DataFrame, period: int = DEFAULT_PERIOD, **kw) -> DataFrame:
    """Ticks plus ``rsi`` over the last ``period`` ticks of each symbol."""
    return sequence_indicators(ticks, period=period, **kw).drop("delta", "avg_gain", "avg_loss")
