"""Streaming RSI per symbol with the recent prices kept as operator state.

Row windows are not available on streams, so each symbol's last ``period``
prices (and how many ticks it has seen) are carried across micro-batches by
``applyInPandasWithState``. Within a batch a symbol's ticks are put in seq
(arrival) order and each frame is summed afresh, so the result is the same
however the stream is cut into batches and across restarts from the
checkpoint. State per symbol is a few numbers, whatever the data volume.

Spark hands a symbol's rows of one micro-batch to one call, in no particular
order, so the call holds that symbol's share of the batch while it sorts it:
cap the batch size at the source (``maxFilesPerTrigger``,
``maxOffsetsPerTrigger``) to bound it. The micro-batch processor scores with
windows instead and splits hot symbols within a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, StructField, StructType

from tick_signals import schemas
from tick_signals.operators.signals import BUY, BUY_BELOW, HOLD, SELL, SELL_ABOVE

SCORED_COLUMNS = ("seq", "symbol", "timestamp", "price", "rsi", "signal")


def rsi_tail(prior: np.ndarray, prices: np.ndarray, seen: int, period: int) -> np.ndarray:
    """RSI of each new price given the ``prior`` prices before it.

    ``prior`` holds up to ``period`` earlier prices (NaN for missing) and
    ``seen`` how many ticks came before. The result follows the batch
    definition exactly: NULL (NaN here) before the ``period``-th tick and
    when gains and losses are both 0, 100 when only losses are 0.
    """
    n = len(prices)
    full = np.concatenate([prior, prices])
    delta = np.full(len(full), np.nan)
    delta[1:] = full[1:] - full[:-1]
    gain = np.where(delta > 0, delta, 0.0)
    loss = np.where(delta < 0, -delta, 0.0)
    pad = np.zeros(period - 1)
    start = len(prior)
    g = sliding_window_view(np.concatenate([pad, gain]), period).sum(axis=1)[start:]
    lsum = sliding_window_view(np.concatenate([pad, loss]), period).sum(axis=1)[start:]
    position = seen + np.arange(1, n + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        value = np.where(lsum == 0.0, 100.0, 100.0 - 100.0 / (1.0 + g / lsum))
    undefined = (position < period) | ((g == 0.0) & (lsum == 0.0))
    return np.where(undefined, np.nan, value)


def _signals(rsi: np.ndarray) -> list[str]:
    return [SELL if r > SELL_ABOVE else BUY if r < BUY_BELOW else HOLD for r in rsi]


def make_scorer(period: int):
    """The per-symbol state function for ``applyInPandasWithState``."""

    def score(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            prices_state, seen = state.get
            prior = np.asarray(prices_state if prices_state is not None else [], dtype="float64")
        else:
            prior, seen = np.empty(0), 0
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values("seq", kind="stable")
        if pdf.empty:
            return
        prices = pdf["price"].to_numpy(dtype="float64", na_value=np.nan)
        rsi = rsi_tail(prior, prices, int(seen), period)
        full = np.concatenate([prior, prices])
        state.update((full[-period:].tolist(), int(min(seen + len(prices), period))))
        out = pdf[["seq", "symbol", "timestamp", "price", "price_is_nan"]].copy()
        out["rsi"] = np.where(np.isnan(rsi), None, rsi)
        out["rsi"] = out["rsi"].astype("float64")
        out["signal"] = _signals(rsi)
        yield out

    return score


def score_stream(accepted: DataFrame, period: int = 6) -> DataFrame:
    """Streaming scored ticks from a stream of accepted decoded ticks.

    ``accepted`` needs seq, symbol, timestamp and price. Output is append-only:
    each tick is emitted once, in the batch where it arrives. Copies (same seq)
    are dropped; a tick that lands after later ones is scored after them.
    pandas can't tell a NaN price from a missing one, so a flag carries the
    difference through the call.
    """
    ticks = accepted.select("seq", "symbol", "timestamp", "price").dropDuplicates(["seq"])
    ticks = ticks.withColumn("price_is_nan", F.coalesce(F.isnan("price"), F.lit(False)))
    scored = ticks.groupBy("symbol").applyInPandasWithState(
        make_scorer(period),
        outputStructType=StructType([*schemas.STREAM_SCORED.fields[:4], StructField("price_is_nan", BooleanType()), *schemas.STREAM_SCORED.fields[4:]]),
        stateStructType=schemas.STREAM_STATE,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    price = F.when(F.col("price_is_nan"), F.lit(float("nan"))).otherwise(F.col("price"))
    return scored.withColumn("price", price).drop("price_is_nan")
