"""Stretches of a text that repeat one block of words at least three times.

Seeds and diagonals: two words a period apart are equal all along a run, so a
run of ``min_length`` words or more holds two equal k-grams one period apart.
The k-grams of a text are indexed by hash for k = 16, 32, 64, ...; each size
sees the periods from over half of k up to k, for which the next occurrence of
a k-gram inside a run is exactly one period away. Each such pair is extended
along its lag until the words differ, and a table of how far each lag is
covered stops one run from being extended again from its other seeds.

Work and memory grow with n log n for a text of n words, also where all of its
words are equal, and every text is handled on its own.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import compress, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Times a block has to be said in full.
MIN_REPEATS = 3

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
REPETITION = StructType([StructField("runs", ArrayType(RUN)), StructField("strongest", RUN), StructField("collapsed", StringType())])


def _joined_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of k-grams of twice the length, from those of their two halves."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + (right ^ (right >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of ``a`` and ``b`` are equal, looking little further than that."""
    at, end, step = 0, min(len(a), len(b)), 64
    while at < end:
        until = min(at + step, end)
        differs = a[at:until] != b[at:until]
        if differs.any():
            return at + int(differs.argmax())
        at, step = until, step * 2
    return end


def _is_repeated(block: np.ndarray) -> bool:
    """Whether the block is a shorter one said several times."""
    return any(len(block) % d == 0 and (block[d:] == block[:-d]).all() for d in range(1, len(block) // 2 + 1))


def find_runs(words: np.ndarray, min_length: int = 24) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in a sequence of word numbers, by start and period.

    A run is a stretch with smallest period q and at least
    max(``min_length``, 3 q) words that can't be extended with that period.
    Runs may overlap.
    """
    runs: list[tuple[int, int, int]] = []
    hashes, size, shortest = words.astype(np.uint64), 1, 1
    least_shared = -(-2 * min_length // MIN_REPEATS)
    while len(hashes) > 1:
        if size * 2 > least_shared:  # shorter k-grams would only give more pairs
            order = np.argsort(hashes, kind="stable")
            again = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
            if not len(again):
                break
            starts, lags = order[again], order[again + 1] - order[again]
            for lag in np.unique(lags[(lags >= shortest) & (lags <= size)]).tolist():
                seeds, covered = np.sort(starts[lags == lag]), 0
                while (next_seed := int(np.searchsorted(seeds, covered))) < len(seeds):
                    seed = int(seeds[next_seed])
                    begin = seed - _equal_ahead(words[:seed][::-1], words[:seed + lag][::-1])
                    end = seed + _equal_ahead(words[seed:], words[seed + lag:])
                    covered = max(end, seed + 1)
                    if end - begin + lag >= max(min_length, MIN_REPEATS * lag) and not _is_repeated(words[begin:begin + lag]):
                        runs.append((begin, end - begin + lag, lag))
            shortest = size + 1
        hashes, size = _joined_hashes(hashes[:-size], hashes[size:]), size * 2
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repetition(text: str | None) -> dict:
    """The runs of a text, the one with most repeats, and the text without repeated blocks.

    Words lie between spaces and the controls 09 to 0D. A word goes if it
    follows the first block of some run that holds it; the others are joined
    by single spaces. The strongest run has the greatest length / period (then
    the smallest start and period). Null and empty texts have no runs.
    """
    words = text.encode("utf-8", "surrogatepass").split() if text else []
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    listed = [{"start": s, "length": n, "period": q} for s, n, q in runs]
    return {
        "runs": listed,
        "strongest": max(listed, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None),
        "collapsed": b" ".join(compress(words, keep.tolist())).decode("utf-8", "surrogatepass"),
    }


@F.pandas_udf(REPETITION)
def repetition(texts: pd.Series) -> pd.DataFrame:
    """Column form of :func:`without_repetition`: runs, strongest and collapsed."""
    return pd.DataFrame(map(without_repetition, texts), columns=["runs", "strongest", "collapsed"])


def repetition_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many runs it has, its strongest run, and hashes of all runs and of the collapsed text.

    Every row of ``docs`` gives one row, repeated and null keys included.
    """
    found = docs.select(F.col(key), repetition(F.col(text)).alias("_found")).select(key, "_found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    exponent = F.floor(F.col("strongest.length") * 1000 / F.col("strongest.period"))
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        exponent.cast("long").alias("exponent_milli"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
