"""Correlation of every two symbols' values, block of symbols by block of symbols.

The values of one hour are packed into one row per block. Every two blocks meet
in one group, which keeps running sums for its pairs and nothing per hour, so
no row per pair and hour is ever made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group keeps some 80 bytes for each pair of symbols from its two blocks.
SYMBOLS_PER_BLOCK = 500
MIN_BLOCKS = 12
#: Values that all lie this close together don't vary.
FLAT = 1e-12


def _pair_sums(min_hours: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of symbols from two blocks, whose shared hours come as one row each, in any order."""
    flat_within = FLAT
    # Hours, both means, squares and products summed around the means, least and greatest values.
    start = np.array([0, 0, 0, 0, 0, 0, np.inf, -np.inf, np.inf, -np.inf])[:, None, None]

    def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: list[dict[str, int]] = []
        sums = np.empty((len(start), 0, 0))
        for batch in batches:
            if not places:
                same = batch["block_a"][0].as_py() == batch["block_b"][0].as_py()
                places = [{}] * 2 if same else [{}, {}]
            for hour in range(batch.num_rows):
                (rows, x), (columns, y) = (
                    ([place.setdefault(s, len(place)) for s in values.field("symbol").to_pylist()], values.field("value").to_numpy())
                    for place, values in ((place, batch[side][hour].values) for place, side in zip(places, "ab"))
                )
                size = tuple(len(place) for place in places)
                if size[0] > sums.shape[1] or size[1] > sums.shape[2]:
                    wider = np.tile(start, (1, 2 * size[0], 2 * size[1]))
                    wider[:, : sums.shape[1], : sums.shape[2]] = sums
                    sums = wider
                x, y, both = x[:, None], y[None, :], np.ix_(rows, columns)
                n, mean_x, mean_y, xx, yy, xy, low_x, high_x, low_y, high_y = (part[both] for part in sums)
                n += 1
                dx, dy = x - mean_x, y - mean_y
                mean_x += dx / n
                mean_y += dy / n
                xx += dx * (x - mean_x)
                xy += dx * (y - mean_y)
                yy += dy * (y - mean_y)
                ranges = np.minimum(low_x, x), np.maximum(high_x, x), np.minimum(low_y, y), np.maximum(high_y, y)
                for part, value in zip(sums, (n, mean_x, mean_y, xx, yy, xy, *ranges)):
                    part[both] = value
        shared = sums[0] >= min_hours
        rows, columns = np.nonzero(np.triu(shared, 1) if places[0] is places[1] else shared)
        n, _, _, xx, yy, xy, low_x, high_x, low_y, high_y = sums[:, rows, columns]
        flat = (high_x - low_x <= flat_within) | (high_y - low_y <= flat_within)
        with np.errstate(divide="ignore", invalid="ignore"):
            correlation = np.clip(xy / np.sqrt(xx) / np.sqrt(yy), -1.0, 1.0)
        symbols = [pa.array(list(place), pa.string()).take(pa.array(at)) for place, at in zip(places, (rows, columns))]
        yield pa.RecordBatch.from_arrays([*symbols, pa.array(n.astype(np.int64)), pa.array(correlation, mask=flat)], names=["x", "y", "hours", "correlation"])

    return pair_sums


def pair_correlations(values: DataFrame, min_hours: int, blocks: int) -> DataFrame:
    """``(symbol_a, symbol_b, hours, correlation)`` of every two symbols with ``min_hours`` hours in common.

    ``values`` has ``hour``, ``symbol`` and ``value``, at most one row per hour and
    symbol. The correlation is NULL where one side doesn't vary. Each value is
    sent to ``blocks`` groups; symbols are dealt to blocks by hash.
    """
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).alias("block")
    packed = values.groupBy("hour", block).agg(F.collect_list(F.struct("symbol", "value")).alias("values"))
    a, b = (packed.select("hour", F.col("block").alias(f"block_{side}"), F.col("values").alias(side)) for side in "ab")
    met = a.join(b, "hour").where("block_a <= block_b").drop("hour")
    pairs = met.groupBy("block_a", "block_b").applyInArrow(_pair_sums(min_hours), "x STRING, y STRING, hours BIGINT, correlation DOUBLE")
    return pairs.select(F.least("x", "y").alias("symbol_a"), F.greatest("x", "y").alias("symbol_b"), "hours", "correlation")


def blocks_for(symbols: int) -> int:
    """Blocks for about so many symbols."""
    return max(MIN_BLOCKS, -(-symbols // SYMBOLS_PER_BLOCK))
