"""Benchmark passages in training documents, found by spaced-seed hashing.

A mask picks some of the words in a window and ignores the others, so a changed
word under a hole of the mask doesn't hide the passage. Hashes of masked
windows join the documents with the benchmark; around each hit the two texts
are laid side by side and the longest stretch with enough equal words is taken.
Case, punctuation and symbols don't count, in any script.
"""

from __future__ import annotations

import functools
import itertools
import math
import unicodedata
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tick_signals.llm.common import words_of

#: Words that a mask looks at (more make chance hits rarer), the reach of a mask, and masks for one length of passage.
MASK_WORDS, MASK_REACH, MASK_COUNT = 6, 10, 4
#: Patterns of changed words that are tried when masks are chosen.
PATTERNS = 200_000
#: Room for rounding when shares of words are compared.
ROUNDING = 1e-9
#: What isn't a letter or digit in ASCII.
ASCII_MARKS = bytes(i for i in range(128) if not chr(i).isalnum())
#: Spellings whose numbers a task remembers at a time.
REMEMBERED = 1 << 20
MATCH = StructType([StructField("item_id", LongType()), StructField("start_word", IntegerType()), StructField("n_words", IntegerType()), StructField("n_equal", IntegerType())])


@functools.lru_cache
def masks_for(shortest: int, longest: int, share: float) -> tuple[tuple[int, ...], ...]:
    """Masks of which one sees no changed word in any passage of these lengths with ``share`` equal words."""
    changed = {n: min(n - 1, math.floor(n * (1 - share) + ROUNDING)) for n in range(shortest, longest + 1)}
    # A longer passage with as many changes holds a shorter one with no more of them.
    cases = {c: n for n, c in reversed(changed.items())}
    if sum(math.comb(n, c) for c, n in cases.items()) <= PATTERNS:
        patterns = {n: np.array([sum(1 << i for i in at) for at in itertools.combinations(range(n), c)], np.int64) for c, n in cases.items()}
        for size in range(min(MASK_WORDS, shortest - changed[shortest]), 1, -1):
            masks = [(0, *rest) for rest in itertools.combinations(range(1, min(shortest, MASK_REACH)), size - 1)]
            clear = np.array([np.concatenate([_clear(p, mask, n) for n, p in patterns.items()]) for mask in masks])
            chosen, left = [], np.ones(clear.shape[1], bool)
            while left.any() and len(chosen) < MASK_COUNT:
                chosen.append(int(np.argmax((clear & left).sum(axis=1))))
                left &= ~clear[chosen[-1]]
            if not left.any():
                return tuple(masks[i] for i in chosen)
    # The changed words cut a passage into runs; the longest run is at least this long.
    return (tuple(range(min(math.ceil((n - c) / (c + 1)) for n, c in changed.items()))),)


def _clear(patterns: np.ndarray, mask: tuple[int, ...], n: int) -> np.ndarray:
    """Whether the mask fits somewhere into ``n`` words without seeing a changed one, for each pattern of changes."""
    bits = sum(1 << i for i in mask)
    return np.any([patterns & (bits << at) == 0 for at in range(n - mask[-1])], axis=0)


def plain_word(word: bytes) -> str:
    """The letters, marks and digits of a word without regard to case; empty if it has none."""
    if word.isascii():
        return word.translate(None, ASCII_MARKS).decode().lower()
    text = unicodedata.normalize("NFKC", word.decode("utf-8", "surrogatepass").casefold())
    return text if text.isalnum() else "".join(c for c in text if unicodedata.category(c)[0] in "LMN")


class Spellings(dict):
    """Numbers of words by how they are written, each found once: 0 if no item has the word, -1 for bare punctuation."""

    def __init__(self, numbers: dict[str, int]):
        super().__init__()
        self.numbers = numbers

    def __missing__(self, word: bytes) -> int:
        plain = plain_word(word)
        self[word] = number = self.numbers.get(plain, 0) if plain else -1
        return number


class Passages:
    """Masked-window hashes of benchmark items, and the matching of texts against them."""

    def __init__(self, items: list[tuple[int, str]], min_words: int, min_share: float):
        self.min_words, self.min_share = min_words, min_share
        split = [(item, words) for item, text in items if (words := [w for w in map(plain_word, words_of(text)) if w])]
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(itertools.chain.from_iterable(w for _, w in split)), 1)}
        self.spellings = Spellings(self.numbers)
        self.items = np.array([item for item, _ in split], np.int64)
        self.sizes = np.array([len(words) for _, words in split], np.int64)
        least = np.minimum(self.sizes, min_words)
        masks: dict[tuple[int, ...], list[int]] = {}
        for n in np.unique(least).tolist():
            # A short item counts as a whole; a passage of twice the least length or more has a half that is as good.
            for mask in masks_for(n, n if n < min_words else 2 * n - 1, min_share):
                masks.setdefault(mask, []).append(n)
        self.gap = gap = np.zeros(1 + max(map(max, masks), default=0), np.int64)
        self.flat = np.array([n for _, words in split for n in (*map(self.numbers.get, words), *gap)], np.int64)
        self.bounds = np.cumsum([0, *(len(words) + len(gap) for _, words in split)])
        least = np.repeat(least, self.sizes + len(gap))
        self.tables = []
        for mask, lengths in masks.items():
            keys, at = self._keys(self.flat, mask)
            mine = np.flatnonzero(np.isin(least[at], lengths))
            order = mine[np.argsort(keys[mine], kind="stable")]
            keys, at = keys[order], at[order]
            seen = np.zeros(1 << 20, bool)
            seen[keys >> np.uint64(44)] = True
            self.tables.append((mask, keys, at, seen))

    @staticmethod
    def _keys(flat: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the masked windows whose words are all known, and their places."""
        n, known = max(0, len(flat) - mask[-1]), flat > 0
        whole = np.ones(n, bool)
        for offset in mask:
            whole &= known[offset:offset + n]
        at = np.flatnonzero(whole)
        keys = np.zeros(len(at), np.uint64)
        for offset in mask:
            keys = (keys ^ flat[at + offset].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            keys ^= keys >> np.uint64(29)
        return keys * np.uint64(0xBF58476D1CE4E5B9), at

    def _numbered(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of a text's words (0 if no item has the word) and their places; bare punctuation is left out."""
        if len(self.spellings) > REMEMBERED:
            self.spellings.clear()
        words = words_of(text)
        numbers = np.fromiter(map(self.spellings.__getitem__, words), np.int64, len(words))
        places = np.flatnonzero(numbers >= 0)
        return numbers[places], places

    def matches(self, texts: list[str | None]) -> list[list[dict]]:
        """For each text the stretches that match an item, at most one for each item and alignment."""
        split, places = zip(*map(self._numbered, texts)) if texts else ((), ())
        flat = np.concatenate([np.empty(0, np.int64), *itertools.chain.from_iterable((s, self.gap) for s in split)])
        starts = np.cumsum([0, *(len(s) + len(self.gap) for s in split)])
        lined: set[tuple[int, int, int]] = set()
        for mask, table, at, seen in self.tables:
            keys, here = self._keys(flat, mask)
            likely = seen[keys >> np.uint64(44)]
            keys, here = keys[likely], here[likely]
            low, high = (np.searchsorted(table, keys, side) for side in ("left", "right"))
            for place, a, b in zip(here[high > low], low[high > low], high[high > low]):
                doc = int(np.searchsorted(starts, place, "right")) - 1
                for there in at[a:b]:
                    item = int(np.searchsorted(self.bounds, there, "right")) - 1
                    lined.add((doc, item, int((place - starts[doc]) - (there - self.bounds[item]))))
        found: list[list[dict]] = [[] for _ in texts]
        for doc, item, shift in sorted(lined):
            first, last = max(0, shift), min(len(split[doc]), shift + int(self.sizes[item]))
            base = int(self.bounds[item]) - shift
            equal = split[doc][first:last] == self.flat[base + first:base + last]
            start, end = longest_stretch(equal, min(self.min_words, int(self.sizes[item])), self.min_share)
            if end:
                start_word, last_word = (int(places[doc][first + i]) for i in (start, end - 1))
                found[doc].append({"item_id": int(self.items[item]), "start_word": start_word, "n_words": last_word + 1 - start_word, "n_equal": int(equal[start:end].sum())})
        return found


def longest_stretch(equal: np.ndarray, least: int, share: float) -> tuple[int, int]:
    """Start and end of the first longest stretch of ``least`` words or more with ``share`` of them equal; (0, 0) if none is."""
    sums = np.concatenate(([0.0], np.cumsum(equal - share)))
    # The last place from which on no sum reaches a start's sum ends its longest stretch.
    highest = np.maximum.accumulate(sums[::-1])
    ends = len(equal) - np.searchsorted(highest, sums - ROUNDING)
    start = int(np.argmax(ends - np.arange(len(sums))))
    return (start, int(ends[start])) if ends[start] - start >= max(least, 1) else (0, 0)


def _matcher(shared: Broadcast) -> Callable[[Column], Column]:
    @F.pandas_udf(ArrayType(MATCH))
    def matches(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.matches(texts.tolist()))

    return matches


def benchmark_matches(text: Column, benchmark: DataFrame, min_words: int = 13, min_share: float = 0.8, slice_chars: int = 50_000_000) -> Column:
    """Array of (item_id, start_word, n_words, n_equal) for a text column; empty for null texts.

    A stretch counts from ``min_words`` words (or the whole item, if shorter)
    on, with ``min_share`` of its words equal at their places; the longest one
    is given. Words are compared without case and punctuation; ``start_word``
    and ``n_words`` are its place among all words between white space, bare
    punctuation included. Items with the same text count as the one with the
    smallest id. The benchmark is sent to the tasks in slices of about
    ``slice_chars`` characters; a Python worker ends up with all of them, so
    the benchmark as a whole must fit into its memory.
    """
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    slices = max(1, math.ceil(total / slice_chars))
    found = []
    for k in range(slices):
        part = [(r.item_id, r.text) for r in items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).collect()]
        found.append(_matcher(benchmark.sparkSession.sparkContext.broadcast(Passages(part, min_words, min_share)))(text))
    return F.concat(*found) if len(found) > 1 else found[0]
