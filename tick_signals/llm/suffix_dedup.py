"""Removal of long byte strings that an earlier document already holds.

A string of 50 bytes is judged among its own kind: all places whose strings
share the smallest hash of their 24-byte parts meet in one task. There the
triples of bytes at two of three positions are sorted and named, and names of
neighbouring triples are sorted again until they span 27 bytes. Two such names
and the bytes around them make up a string, so equal strings get equal names,
and the smallest document with a name holds the string first. No order of all
suffixes is built.

A first pass finds which of the smallest hashes occur in two documents or more,
so text that is nowhere repeated is never sent. They are kept as a bit table of
fixed size; a wrong bit only sends text that the comparison then clears.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tick_signals.llm.common import column_name, staged

#: Bytes of a string that counts as repeated, of its hashed parts, and number of these parts.
LENGTH, PART = 50, 24
PARTS = LENGTH - PART + 1
#: Bits of the table of hashes that occur in several documents, as a power of two.
TABLE_BITS = 28
#: Bytes hashed at once, and context bytes or hashes gathered before a task sends them.
PIECE, GATHERED = 1 << 18, 1 << 21
BASE = 0x9E3779B97F4A7C15
NO_ID = 2**63 - 1


def _powers(base: int) -> np.ndarray:
    powers = np.full(PIECE + LENGTH, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 2**64))


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first, last) for each run of strings with the same smallest part.

    ``first`` and ``last`` are starts of strings; the hash's low five bits are 0.
    """
    found = []
    for offset in range(0, max(len(data) - LENGTH + 1, 0), PIECE):
        piece = data[offset:offset + PIECE + LENGTH - 1]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((piece.astype(np.uint64) + np.uint64(1)) * POWERS[:len(piece)])))
        hashes = (sums[PART:] - sums[:-PART]) * INVERSES[:len(piece) - PART + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(BASE)
        # The low bits tell which part of a string holds the minimum.
        at = np.arange(len(hashes), dtype=np.uint64) & np.uint64(31)
        lowest, width = hashes & ~np.uint64(31) | at, 1
        while width < PARTS:
            step = min(width, PARTS - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        firsts = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
        # Minima lie close to zero; the product spreads them evenly over all hash ranges.
        found.append(((lowest[firsts] & ~np.uint64(31)) * np.uint64(BASE), firsts + offset, np.append(firsts[1:], len(lowest)) - 1 + offset))
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _hash_groups(groups_log2: int):
    """Maps texts to their distinct hashes, cut by hash range; bit 0 marks those of two documents or more."""
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[np.ndarray] = []

        def out() -> pd.DataFrame:
            values, times = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            cuts = np.searchsorted(values, np.arange(1, 1 << groups_log2, dtype=np.uint64) << np.uint64(64 - groups_log2))
            return pd.DataFrame({"group": range(1 << groups_log2), "hashes": [p.tobytes() for p in np.split(values | (times > 1).astype(np.uint64), cuts)]})

        for batch in batches:
            for text in batch["text"]:
                waiting.append(np.unique(anchors(_bytes(text))[0]))
            if sum(map(len, waiting)) >= GATHERED:
                yield out()
        if waiting:
            yield out()

    return hashes


def _repeated(texts: DataFrame, groups_log2: int) -> np.ndarray:
    """Bit table of the hashes that occur in two documents or more."""
    def table(frame: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(np.concatenate([np.frombuffer(h, np.uint64) for h in frame["hashes"]]))
        plain = values & ~np.uint64(31)
        several = plain[(values & np.uint64(1) == 1) | np.concatenate((plain[1:] == plain[:-1], [False]))]
        bits = np.unique(several >> np.uint64(64 - TABLE_BITS))
        return pd.DataFrame({"bits": [bits.astype(np.uint32).tobytes()]})

    marked = np.zeros((1 << TABLE_BITS) // 8, np.uint8)
    found = texts.mapInPandas(_hash_groups(groups_log2), "group int, hashes binary").groupBy("group").applyInPandas(table, "bits binary")
    for row in staged(found, "repeated-hashes").toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint32)
        np.bitwise_or.at(marked, bits >> 3, np.left_shift(1, bits & 7).astype(np.uint8))
    return marked


CONTEXTS = "group int, ids binary, marks binary, starts binary, sizes binary, contexts binary"


def _context_groups(shared, groups_log2: int):
    """Maps documents to the text around their repeated hashes, cut by hash range."""
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = shared.value
        waiting: list[tuple] = []

        def out() -> pd.DataFrame:
            groups, ids, marks, starts, sizes = (np.concatenate(c) for c in list(zip(*waiting))[:5])
            text = np.concatenate([w[5] for w in waiting])
            waiting.clear()
            order = np.argsort(groups, kind="stable")
            begins = np.cumsum(sizes) - sizes
            moved = np.repeat(begins[order] - (np.cumsum(sizes[order]) - sizes[order]), sizes[order]) + np.arange(len(text))
            text, groups = text[moved], groups[order]
            cuts = np.flatnonzero(np.diff(groups)) + 1
            ends = np.cumsum(sizes[order])
            columns = [[p.tobytes() for p in np.split(c[order], cuts)] for c in (ids, marks, starts.astype(np.int64), sizes.astype(np.int32))]
            parts = [p.tobytes() for p in np.split(text, ends[cuts - 1])]
            return pd.DataFrame(dict(zip(("group", "ids", "marks", "starts", "sizes", "contexts"), (groups[np.append(0, cuts)], *columns, parts))))

        for batch in batches:
            for number, mark, text in zip(batch["id"], batch["mark"], batch["text"]):
                data = _bytes(text)
                hashes, firsts, lasts = anchors(data)
                bits = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                keep = (marked[bits >> 3] >> (bits & 7)) & 1 == 1
                if keep.any():
                    hashes, firsts, sizes = hashes[keep], firsts[keep], (lasts - firsts)[keep] + LENGTH
                    at = np.repeat(firsts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
                    n = len(hashes)
                    waiting.append(((hashes >> np.uint64(64 - groups_log2)).astype(np.int32), np.full(n, number), np.full(n, mark), firsts, sizes, data[at]))
                    if sum(len(w[5]) for w in waiting[-1:]) and sum(len(w[5]) for w in waiting) >= GATHERED:
                        yield out()
        if waiting:
            yield out()

    return contexts


def _named(*keys: np.ndarray) -> np.ndarray:
    """Ranks of key tuples in sorted order; equal tuples share a rank."""
    joined, top = keys[0].astype(np.uint64), int(keys[0].max(initial=0)) + 1
    for key in keys[1:]:
        size = int(key.max(initial=0)) + 1
        if top * size >= 2**64:
            joined = np.unique(joined, return_inverse=True)[1].astype(np.uint64)
            top = int(joined.max(initial=0)) + 1
        joined, top = joined * np.uint64(size) + key.astype(np.uint64), top * size
    return np.unique(joined, return_inverse=True)[1]


def smallest_holder(text: np.ndarray, starts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each start the smallest owner of an equal string of ``LENGTH`` bytes.

    ``text`` must reach at least ``LENGTH`` bytes past every start.
    """
    size = len(text)
    padded = np.concatenate((text, np.zeros(2 * LENGTH, np.uint8))).astype(np.int64)
    sampled = np.flatnonzero(np.arange(size + LENGTH) % 3 != 0)
    names = np.zeros(size + 2 * LENGTH, np.int64)
    names[sampled] = _named(padded[sampled] << 16 | padded[sampled + 1] << 8 | padded[sampled + 2])
    for span in (3, 9):  # names of 3, then 9 bytes become names of 9, then 27
        inner = sampled[sampled + 2 * span < len(names)]
        names[inner] = _named(names[inner], names[inner + span], names[inner + 2 * span])
    least = owners.copy()
    # Any two positions reach sampled ones after the same 0, 1 or 2 bytes; a string is those bytes, two names and its end.
    for lead in range(3):
        mine = np.flatnonzero((starts + lead) % 3 != 0)
        at = starts[mine]
        head = padded[at] * (lead > 0) << 8 | padded[at + 1] * (lead > 1)
        tail = padded[at + 48] * (lead < 1) << 8 | padded[at + 49] * (lead < 2)
        ranks = _named(names[at + lead], names[at + lead + 21], head << 16 | tail)
        low = np.full(int(ranks.max(initial=-1)) + 1, NO_ID)
        np.minimum.at(low, ranks, owners[mine])
        least[mine] = np.minimum(least[mine], low[ranks])
    return least


def _removals(frame: pd.DataFrame) -> pd.DataFrame:
    """Runs of repeated strings in the contexts of one hash range: id, mark, and start and length in one number."""
    ids, marks, starts = (np.concatenate([np.frombuffer(b, np.int64) for b in frame[c]]) for c in ("ids", "marks", "starts"))
    sizes = np.concatenate([np.frombuffer(b, np.int32) for b in frame["sizes"]]).astype(np.int64)
    text = b"".join(frame["contexts"])
    ends = np.cumsum(sizes)
    # Equal contexts are compared once, for the smallest document that has them.
    numbers: dict[bytes, int] = {}
    same = np.fromiter((numbers.setdefault(text[e - s:e], len(numbers)) for e, s in zip(ends.tolist(), sizes.tolist())), np.int64, len(ends))
    owners = np.full(len(numbers), NO_ID)
    np.minimum.at(owners, same, ids)
    lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
    windows = lengths - LENGTH + 1
    begins, first = np.cumsum(lengths) - lengths, np.cumsum(windows) - windows
    at = np.repeat(begins - first, windows) + np.arange(windows.sum())
    least = smallest_holder(np.frombuffer(b"".join(numbers), np.uint8), at, np.repeat(owners, windows))
    count = windows[same]
    row = np.repeat(np.arange(len(ids)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    gone = least[first[same[row]] + place] < ids[row]
    row, place = row[gone], place[gone]
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)))[:len(row)])
    last = np.append(new[1:], len(row))[:len(new)] - 1
    run = row[new]
    return pd.DataFrame({"id": ids[run], "mark": marks[run], "run": (starts[run] + place[new]) << 8 | (place[last] - place[new] + LENGTH)})


KEPT = StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()), StructField("n_spans", LongType()), StructField("kept_sha256", StringType()), StructField("kept", StringType())])


def _cut(with_text: bool):
    @F.pandas_udf(KEPT)
    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, runs):
            data = _bytes(text)
            found = np.sort(np.asarray(found if found is not None else [], np.int64))
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, found >> 8, 1)
            np.add.at(edges, (found >> 8) + (found & 255), -1)
            gone = np.cumsum(edges)[:-1] > 0
            kept = data[~gone].tobytes()
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            rows.append((len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "replace") if with_text else None))
        return pd.DataFrame(rows, columns=KEPT.names)

    return cut


def without_repeats(docs: DataFrame, with_text: bool = True, group_bytes: int = 1 << 20, into: str = "deduped") -> DataFrame:
    """``docs`` (doc_id, text, ...) with a struct of n_bytes, n_removed, n_spans, kept_sha256 and kept.

    A byte goes if a string of 50 bytes around it also starts in a document
    with a smaller doc_id; all strings are judged on the texts as given. Null
    texts count as empty; a null doc_id counts as larger than any other.
    ``group_bytes`` is about how much text one comparison task gets.
    """
    key, mark, found = (column_name(docs, name) for name in ("_id", "_mark", "_runs"))
    keyed = docs.withColumn(key, F.coalesce("doc_id", F.lit(NO_ID)).cast("long")).withColumn(mark, F.xxhash64("text"))
    texts = keyed.select(F.col(key).alias("id"), F.col(mark).alias("mark"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups_log2 = min(20, max(4, (total // group_bytes).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(_repeated(texts.select("text"), groups_log2))
    contexts = texts.mapInPandas(_context_groups(shared, groups_log2), CONTEXTS)
    runs = contexts.groupBy("group").applyInPandas(_removals, "id long, mark long, run long")
    runs = staged(runs.groupBy(F.col("id").alias(key), F.col("mark").alias(mark)).agg(F.collect_list("run").alias(found)), "repeated-runs")
    return keyed.join(runs, [key, mark], "left").withColumn(into, _cut(with_text)("text", found)).drop(key, mark, found)
