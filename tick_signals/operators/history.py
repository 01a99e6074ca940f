"""Incremental scoring: seed each symbol of a batch with its newest stored
prices, put them ahead of the new ticks and score only the new ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tick_signals.operators import indicators, segments, signals, views

# Stored prices that seed a symbol's sequence; enough for any period up to it.
HISTORY_DEPTH = 30
# History rows sort before every new tick, whatever the tick's time.
_NEW_TICK_BASE = 1 << 60


def history_for(batch: DataFrame, stored: DataFrame, depth: int = HISTORY_DEPTH) -> DataFrame:
    """``(symbol, timestamp, price)``: each batch symbol's ``depth`` newest stored rows.

    No time bound applies. The newest rows are cut per symbol before the
    join, so only ``depth`` rows per symbol and task are shuffled; the batch
    contributes only its distinct symbols.
    """
    newest = views.newest_n(stored.select("symbol", "timestamp", "price"), depth, out="_rank").drop("_rank")
    return newest.join(views.active_symbols(batch), "symbol", "left_semi")


# Column on which a hot symbol's sequence is cut into parallel segments: the
# new ticks' own order value, NULL on history rows (they all come first).
SPLIT = "_split"


def _order_key(df: DataFrame, is_new: bool, order: str = "event") -> DataFrame:
    micros = F.unix_micros(F.col("timestamp"))
    if order == "arrival":
        key = F.col("seq") if is_new else micros
        out = df.withColumn("_new", F.lit(1 if is_new else 0)).withColumn("_order", key)
    else:
        out = df.withColumn("_order", micros + F.lit(_NEW_TICK_BASE) if is_new else micros)
    return out.withColumn(SPLIT, F.col("_order") if is_new else F.lit(None).cast("long"))


def prepend_history(
    batch: DataFrame, history: DataFrame, carry: tuple[str, ...] = (), order: str = "event"
) -> DataFrame:
    """History rows then batch ticks, per symbol.

    Columns: symbol, seq, timestamp, price, is_new, ``_order`` and the batch
    columns named in ``carry`` (NULL on history rows). History rows have
    ``is_new`` false and NULL seq and sort by timestamp; the ticks follow by
    (timestamp, seq), however old they are. ``_order`` is that order as one
    number, with seq as the tie-break. With ``order="arrival"`` the ticks
    follow by seq alone and the order is (``_new``, ``_order``, seq).
    ``_split`` is ``_order`` on ticks and NULL on history, the column on
    which hot symbols are cut into segments.
    """
    base = ("symbol", "seq", "timestamp", "price")
    carry = tuple(c for c in carry if c not in base)
    new_schema = dict((f.name, f.dataType) for f in batch.schema.fields)
    hist = _order_key(
        history.select(
            "symbol",
            F.lit(None).cast("long").alias("seq"),
            "timestamp",
            "price",
            F.lit(False).alias("is_new"),
            *[F.lit(None).cast(new_schema[c]).alias(c) for c in carry],
        ),
        is_new=False,
        order=order,
    )
    new = _order_key(batch.select(*base, F.lit(True).alias("is_new"), *carry), is_new=True, order=order)
    return hist.unionByName(new)


def history_union(
    batch: DataFrame,
    history: DataFrame,
    rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT,
) -> DataFrame:
    """:func:`prepend_history` numbered: ``position`` from 1 per symbol.

    Copies of a tick (same seq) count once; rows are never merged otherwise.
    """
    seq_ = prepend_history(batch, history)
    numbered = segments.number_in_order(
        seq_, "symbol", ("_order", "seq"), "position", rows_per_segment, drop_copies_of="seq", split_on=SPLIT
    )
    return numbered.select("symbol", "position", "seq", "timestamp", "price", "is_new")


def score_increment(
    batch: DataFrame,
    history: DataFrame,
    period: int = indicators.PIPELINE_PERIOD,
    rows_per_segment: int | None = segments.DEFAULT_ROWS_PER_SEGMENT,
    order: str = "event",
) -> DataFrame:
    """New ticks only, scored over stored history followed by the batch.

    History prices count as ticks: the first new tick's change uses the last
    stored price. The batch follows in (timestamp, seq) order, or with
    ``order="arrival"`` in seq order as a stream receives it. Returns the
    batch columns plus ``rsi`` and ``signal``.
    """
    if period > HISTORY_DEPTH:
        raise ValueError("history depth must be at least the RSI period")
    seq_ = prepend_history(batch, history, carry=tuple(batch.columns), order=order)
    cols = ("_new", "_order", "seq") if order == "arrival" else ("_order", "seq")
    scored = indicators.with_rsi(seq_, period=period, order=cols, rows_per_segment=rows_per_segment, split_on=SPLIT)
    new = scored.where(F.col("is_new")).select(*batch.columns, "rsi")
    return signals.with_signal(new)
