"""Exact Jaccard links between documents' word n-grams, searched with signature trees.

Equal sets are one node. Sets that could be similar are first brought together
by min-hash bands, whose joint chance to miss a pair at the threshold is below
1e-10; each such family is then searched exactly. A family's sets are the
leaves of signature trees: every node keeps the OR of its sets' bitmaps and
their size range, and pairs of nodes are dropped when even their largest
possible overlap is too small. Pairs already connected aren't compared again,
so a family of n near copies costs about n comparisons.

Large families are cut into blocks by set size. Blocks first connect what they
hold; after that only the sets outside the family's largest component are
compared with the other blocks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tick_signals.llm.common import column_name, staged, words_of
from tick_signals.llm.components import components

BANDS, ROWS = 40, 5
#: Bits of a set's bitmap, as 64-bit words.
BITMAP_WORDS = 64
#: Sets under one lowest node, and children of the nodes above.
FANOUT = 16
MIX = np.uint64(0x9E3779B97F4A7C15)
_SALTS = np.random.default_rng(7).integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams; with fewer words, of all its words as one."""
    words = words_of(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(n, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(words) - size + 1 + k]) * MIX
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


def _bands(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of min-hashes."""
    lowest = np.full(len(_SALTS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = (shingles[start:start + 4096] >> np.uint64(7))[:, None] * _SALTS
        lowest = np.minimum(lowest, part.min(axis=0))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in lowest.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _described(n: int):
    """Maps rows with a text to their set's size, fingerprint and band keys."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_hashes(t, n) for t in batch.pop("text")]
            batch["n_shingles"] = [len(s) for s in sets]
            batch["node"] = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            batch["bands"] = [_bands(s) if len(s) else None for s in sets]
            yield batch

    return describe


class Signatures:
    """A signature tree over sets, given in an order that keeps similar sets close."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        sizes = np.array([len(s) for s in sets])
        maps = np.zeros((len(sets), BITMAP_WORDS), np.uint64)
        for i, s in enumerate(sets):
            bits = s >> np.uint64(52)
            np.bitwise_or.at(maps[i], (bits >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bits & np.uint64(63)))
        # Shingles of a set that share a bit with another of its shingles.
        shared = sizes - np.bitwise_count(maps).sum(axis=1)
        #: Levels from the sets up: bitmaps, smallest and largest size, most shared bits.
        self.levels = [(maps, sizes, sizes, shared)]
        while len(self.levels[-1][1]) > 1:
            maps, low, high, shared = self.levels[-1]
            cuts = np.arange(0, len(low), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(maps, cuts), np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts), np.maximum.reduceat(shared, cuts)))

    def possible(self, level: int, a: np.ndarray, other: Signatures, b: np.ndarray, share: tuple[int, int]) -> np.ndarray:
        """Which node pairs could hold two sets with enough overlap."""
        maps, low, high, shared = self.levels[level]
        maps_b, low_b, high_b, shared_b = other.levels[level]
        num, den = share
        fits = (den * high_b[b] >= num * low[a]) & (den * high[a] >= num * low_b[b])
        most = np.bitwise_count(maps[a] & maps_b[b]).sum(axis=1) + np.minimum(shared[a], shared_b[b])
        return fits & ((num + den) * most >= num * (low[a] + low_b[b]))


def links(left: list[np.ndarray], right: list[np.ndarray] | None, groups: list[int], share: tuple[int, int]) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard share of at least num / den.

    Sets are numbered through ``left`` and then ``right``; without ``right``,
    ``left`` is compared with itself. ``groups`` holds known components. Of
    several ways to connect two components only one is returned.
    """
    group = list(range(len(groups)))
    first: dict[int, int] = {}
    for i, g in enumerate(groups):
        group[i] = first.setdefault(g, i)

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    a_tree = Signatures(left)
    b_tree, shift = (a_tree, 0) if right is None else (Signatures(right), len(left))
    # Both trees start at the level of the lower one's root.
    level = min(len(a_tree.levels), len(b_tree.levels)) - 1
    pairs = [(i, j) for i in range(len(a_tree.levels[level][1])) for j in range(len(b_tree.levels[level][1])) if right is not None or i <= j]
    stack = [(level, *pair) for pair in reversed(pairs)]
    num, den = share
    found = []
    while stack:
        level, i, j = stack.pop()
        if level:
            size_a, size_b = len(a_tree.levels[level - 1][1]), len(b_tree.levels[level - 1][1])
            a, b = (x.ravel() for x in np.meshgrid(np.arange(i * FANOUT, min(size_a, (i + 1) * FANOUT)), np.arange(j * FANOUT, min(size_b, (j + 1) * FANOUT)), indexing="ij"))
            if right is None and i == j:
                a, b = a[a <= b], b[a <= b]
            if level == 1:
                roots_a, roots_b = (np.array([root(x) for x in range(x0, x1)]) for x0, x1 in ((a[0], a[-1] + 1), (shift + b.min(), shift + b.max() + 1)))
                apart = roots_a[a - a[0]] != roots_b[b - b.min()]
                a, b = a[apart], b[apart]
            keep = a_tree.possible(level - 1, a, b_tree, b, share)
            stack += [(level - 1, int(x), int(y)) for x, y in zip(a[keep][::-1], b[keep][::-1])]
        elif root(i) != root(shift + j):
            x, y = left[i], b_tree.sets[j]
            both = len(np.intersect1d(x, y, assume_unique=True))
            if den * both >= num * (len(x) + len(y) - both):
                group[root(i)] = root(shift + j)
                found.append((i, shift + j))
    return found


EDGE = "a binary, b binary"


def _sets(frame: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(s, np.uint64) for s in frame["shingles"]]


def _in_blocks(families: DataFrame, block: int) -> DataFrame:
    """``families`` with the number of ``blocks`` of each family and each set's ``block``, of about ``block`` sets with neighbouring sizes."""
    part = lambda *keys: F.pmod(F.xxhash64(*keys), F.lit(1 << 20)) / (1 << 20)
    # Sets of one size are put in order by a hash, so that the cuts split them too; another hash spreads what lies between two cuts.
    families = families.withColumn("order", F.col("n_shingles") + part("node"))
    cuts = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"), F.percentile_approx("order", [i / 64 for i in range(1, 64)], 1000).alias("cuts"))
    at = F.size(F.filter("cuts", lambda c: c < F.col("order"))) + part("node", F.lit(1))
    return families.join(cuts, "family").withColumn("block", F.floor(at * F.col("blocks") / 64).cast("int")).drop("order", "cuts")


def _family_links(docs: DataFrame, families: DataFrame, n: int, share: tuple[int, int], block: int) -> DataFrame:
    """Edges between the sets of each family; ``families`` has node, family, doc (a row of ``docs``) and n_shingles."""
    @F.pandas_udf(BinaryType())
    def shingles(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingle_hashes(t, n).tobytes())

    placed = _in_blocks(families, block).select("node", "family", "blocks", "block", "doc")
    keyed = docs.select(F.struct("doc_id", _row_key(docs).alias("key")).alias("doc"), "text")
    members = staged(keyed.join(placed.hint("merge"), "doc").dropDuplicates(["node"]).select("node", "family", "blocks", "block", shingles("text").alias("shingles")), "ngram-families")

    def inside(frame: pd.DataFrame) -> pd.DataFrame:
        sets = _sets(frame)
        order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), sets[i][0]))
        nodes = frame["node"].tolist()
        found = links([sets[i] for i in order], None, order, share)
        return pd.DataFrame([(nodes[order[a]], nodes[order[b]]) for a, b in found], columns=["a", "b"])

    edges = staged(members.groupBy("family", "block").applyInPandas(inside, EDGE), "ngram-block-links")
    wide = members.where("blocks > 1")
    if not wide.limit(1).count():
        return edges
    known = wide.join(components(edges), "node", "left").withColumn("root", F.coalesce("root", "node"))
    main = known.groupBy("family", "root").count().groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    asked = staged(known.join(main, "family").where("root != main").drop("main"), "ngram-asked")
    return edges.unionByName(_across(known, asked, share, block))


def _across(known: DataFrame, asked: DataFrame, share: tuple[int, int], block: int) -> DataFrame:
    """Edges between the ``asked`` sets and the sets of their families' other blocks."""
    chunks = asked.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / block).alias("chunks"))
    asked = asked.join(chunks, "family").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    queries = asked.withColumn("to", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))).where("to != block")
    columns = ["family", F.col("to").alias("block"), "chunk", "node", "root", "shingles"]
    rows = known.join(chunks, "family").withColumn("chunk", F.explode(F.sequence(F.lit(0), (F.col("chunks") - 1).cast("int"))))

    def between(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype=object)
        queries, rows = (f.assign(size=f["shingles"].map(len)).sort_values(["size", "shingles"]) for f in (queries, rows))
        numbers: dict[bytes, int] = {}
        groups = [numbers.setdefault(r, len(numbers)) for r in itertools.chain(queries["root"], rows["root"])]
        nodes = [*queries["node"], *rows["node"]]
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in links(_sets(queries), _sets(rows), groups, share)], columns=["a", "b"])

    left = queries.select(*columns).groupBy("family", "block", "chunk")
    right = rows.select("family", "block", "chunk", "node", "root", "shingles").groupBy("family", "block", "chunk")
    return left.cogroup(right).applyInPandas(between, EDGE)


def _row_key(docs: DataFrame) -> Column:
    """A digest that only repeated rows of (doc_id, text) share."""
    return F.md5(F.concat_ws("#", F.coalesce(docs["doc_id"].cast("string"), F.lit("none")), docs["text"]))


def jaccard_components(docs: DataFrame, n: int = 5, share: tuple[int, int] = (4, 5), block: int = 2000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents link when the Jaccard share of their n-gram sets is at least
    ``share`` (a fraction); ``component_id`` is the smallest doc_id reachable
    by links. Texts without words link with nothing. Rows without a doc_id
    take part and get the smallest doc_id they reach, if any.
    """
    return _labelled(docs, n, share, block).select("doc_id", "n_shingles", "component_id")


def without_near_copies(docs: DataFrame, n: int = 5, share: tuple[int, int] = (4, 5), block: int = 2000) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of each component, once each; all columns stay.

    Texts without words are kept. A row without a doc_id stays if it links
    with no row that has one; rows without doc_ids that link only with each
    other all stay, unless they are equal.
    """
    key = column_name(docs, "_key")
    stay = _labelled(docs, n, share, block).where("component_id IS NULL OR doc_id = component_id").select(F.col("_key").alias(key)).distinct()
    keyed = docs.withColumn(key, _row_key(docs))
    return keyed.join(stay.hint("merge"), key, "left_semi").dropDuplicates([key]).drop(key)


def _labelled(docs: DataFrame, n: int, share: tuple[int, int], block: int) -> DataFrame:
    """Row key, doc_id, n_shingles and component_id of every row."""
    docs = docs.select("doc_id", "text")
    described = docs.select("doc_id", _row_key(docs).alias("key"), "text").mapInPandas(
        _described(n), "doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", key string, n_shingles long, node binary, bands array<long>"
    )
    rows = staged(described, "ngram-signatures")
    nodes = rows.where("node IS NOT NULL").groupBy("node").agg(F.min(F.struct("doc_id", "key")).alias("doc"), F.min("doc_id").alias("first"), F.max("n_shingles").alias("n_shingles"))
    nodes = staged(nodes, "ngram-sets")
    keys = rows.where("node IS NOT NULL").select("node", "bands", F.struct("doc_id", "key").alias("doc")).join(nodes.select("node", "doc"), ["node", "doc"], "left_semi")
    keys = keys.select("node", F.explode("bands").alias("band"))
    met = keys.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high").select("band", "low")
    together = components(keys.join(met, "band").where("node != low").select(F.col("node").alias("a"), F.col("low").alias("b")))
    families = staged(together.select("node", F.col("root").alias("family")).union(together.select("root", "root").distinct()).join(nodes, "node"), "ngram-candidates")
    roots = components(_family_links(docs, families, n, share, block))
    labels = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    labels = labels.join(labels.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("node", "component_id")
    return rows.join(labels, "node", "left").select(F.col("key").alias("_key"), "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
