"""Text scoring with a hashed maximum-entropy language model.

The next word's class is predicted by a softmax over hashed features of the
words before it (the last word, the one before, and both together); within its
class a word has its own share of the class's count. Classes gather words that
follow similar words. Weights are trained by passes over all training texts:
every partition sums the observed and expected feature counts of its texts, and
each round moves the weights along the difference of the two.

Counts of all words stay in a table. The commonest go to every task; the rest
of a text's words are looked up by a join, so the vocabulary has no limit.
The words told apart as context and the feature buckets grow with the fourth
root of the number of training tokens: 0.5 GB of text gives a model of about
10 MB, a thousand times as much one of 50 MB, and 100 TB one of 200 MB.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tick_signals.llm.common import column_name, staged, words_of

#: The end of a text, counted like a word; no word is empty.
END = b""
#: Commonest words whose counts every task holds; more if the model tells more apart.
LOOKUP = 1 << 18
#: Words that the model tells apart, and feature buckets, for each fourth root of the number of training tokens.
MODELLED, BUCKETS = 700, 350
#: Classes (the last one holds all other words), and words that describe a word's surroundings.
CLASSES, NEIGHBOURS = 32, 32
#: Characters of texts and tokens handled at once, so that their arrays stay in the processor's cache.
GROUP, BLOCK = 1_000_000, 25_000
#: Made-up sightings of each feature, spread like the classes, that keep rare features from saying much.
PRIOR = 10
#: Parts of a summed matrix that meet in different tasks.
SLICES = 32


@dataclass
class Model:
    """Word counts, classes and weights, as sent to the tasks."""

    words: list[bytes]
    counts: np.ndarray
    total: int
    distinct: int
    classes: np.ndarray | None = None
    prior: np.ndarray | None = None
    weights: np.ndarray | None = None

    def prepare(self) -> None:
        """Builds what isn't sent: the word numbers and each word's log share of its class."""
        self.number = {w: i for i, w in enumerate(self.words)}
        self.known = np.log10(np.append(self.counts, 0) + 1.0)
        if self.classes is not None:
            inside = np.bincount(self.classes[:-1], self.counts[:len(self.classes) - 1], CLASSES)
            share = self.counts[:len(self.classes) - 1] / np.maximum(inside[self.classes[:-1]], 1)
            self.share = np.append(np.log10(np.maximum(share, 1e-300)), 0.0)

    @property
    def modelled(self) -> int:
        """Number of words that the model tells apart."""
        return min(math.ceil(MODELLED * max(self.total, 1) ** 0.25), len(self.words))

    @property
    def buckets(self) -> int:
        """Number of feature buckets, a power of two."""
        return max(SLICES, 1 << math.ceil(math.log2(BUCKETS * max(self.total, 1) ** 0.25)))

    def tokens(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
        """Numbers of all tokens in a row, the text of each, and the texts' tokens; unknown words have the last number."""
        split = [[*words_of(t), END] for t in texts]
        get, other = self.number.get, len(self.words)
        flat = np.fromiter((get(w, other) for w in itertools.chain.from_iterable(split)), np.int64, sum(map(len, split)))
        return flat, np.repeat(np.arange(len(split)), [len(s) for s in split]), split

    def features(self, flat: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Three bucket numbers for each token, from the two tokens before it in its text."""
        size = self.modelled
        near = np.minimum(flat, size) + 1
        back = [np.where(owner == np.concatenate((np.full(k, -1), owner[:-k]))[:len(owner)], np.concatenate((np.zeros(k, np.int64), near[:-k]))[:len(near)], 0) for k in (1, 2)]
        mixed = np.stack((back[0] * 3 + 1, back[1] * 3 + 2, (back[0] * (size + 2) + back[1]) * 3)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(65 - self.buckets.bit_length())).astype(np.int64)

    def class_chances(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unscaled chances of every class for each token, and their sums.

        Weights are sums of a few log ratios, so the exponentials stay in range.
        """
        logits = self.weights.take(features[0], axis=0)
        logits += self.weights.take(features[1], axis=0)
        logits += self.weights.take(features[2], axis=0)
        logits += self.prior
        np.exp(logits, out=logits)
        return logits, logits @ np.ones(CLASSES, np.float32)


def _groups(texts: list[str | None] | list[bytes]) -> Iterator[slice]:
    """Runs of texts with about ``GROUP`` characters (or bytes of token numbers) each."""
    start = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text or "")
        if size >= GROUP or i == len(texts):
            yield slice(start, i)
            start, size = i, 0


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()

    def out() -> pd.DataFrame:
        rows = pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())})
        counts.clear()
        return rows

    for batch in batches:
        for text in batch["text"]:
            counts.update(words_of(text))
            counts[END] += 1
        if len(counts) > 200_000:
            yield out()
    yield out()


def _numbered(texts: DataFrame, ready: Callable[[], Model]) -> DataFrame:
    """The texts as numbers of their tokens (tokens binary, 32 bits each), so that training reads words only once."""
    def numbers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = ready()
        for batch in batches:
            texts = batch["text"].tolist()
            for group in _groups(texts):
                flat, owner, split = model.tokens(texts[group])
                ends = np.cumsum([len(s) for s in split]).tolist()
                short = np.minimum(flat, model.modelled).astype(np.int32)
                yield pd.DataFrame({"tokens": [short[a:b].tobytes() for a, b in zip([0, *ends], ends)]})

    return staged(texts.mapInPandas(numbers, "tokens binary"), "lm-tokens")


def _summed(tokens: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Sum over all numbered texts of a matrix made from the tokens and text numbers of some of them.

    Every task adds up its own matrix and sends it in slices; slices meet by
    number in two steps, so no task holds more than about the root of all parts.
    ``shape`` has a multiple of ``SLICES`` rows.
    """
    rows = shape[0] // SLICES
    spread = math.isqrt(tokens.rdd.getNumPartitions()) + 1

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape, np.float64)
        for batch in batches:
            texts = batch["tokens"].tolist()
            for group in _groups(texts):
                flat = np.frombuffer(b"".join(texts[group]), np.int32).astype(np.int64)
                sizes = [len(t) // 4 for t in texts[group]]
                total += part(flat, np.repeat(np.arange(len(sizes)), sizes))
        salt = int(total.sum()) % spread
        yield pd.DataFrame({"slice": range(SLICES), "salt": salt, "sums": [total[i * rows:(i + 1) * rows].astype(np.float32).tobytes() for i in range(SLICES)]})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s, np.float32).astype(np.float64) for s in frame["sums"])
        return pd.DataFrame({"slice": frame["slice"][:1], "salt": 0, "sums": [total.astype(np.float32).tobytes()]})

    kind = "slice int, salt int, sums binary"
    parts = tokens.mapInPandas(local, kind).groupBy("slice", "salt").applyInPandas(add, kind).groupBy("slice").applyInPandas(add, kind).collect()
    if not parts:
        return np.zeros(shape)
    return np.concatenate([np.frombuffer(r["sums"], np.float32) for r in sorted(parts, key=lambda r: r["slice"])]).reshape(shape).astype(float)


def _classes_from(around: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Classes of words by k-means on the words before them; the last class stays free for all other words."""
    shares = np.sqrt((around + around.sum(axis=0) / max(around.sum(), 1)) / (around.sum(axis=1, keepdims=True) + 1))
    centres = shares[:CLASSES - 1].copy()
    for _ in range(12):
        nearest = np.argmax(shares @ centres.T, axis=1)
        for c in range(len(centres)):
            if (mine := nearest == c).any():
                centres[c] = np.average(shares[mine], axis=0, weights=counts[mine] + 1)
                centres[c] /= max(np.linalg.norm(centres[c]), 1e-12)
    return nearest


def _commonest(counts: DataFrame, size: int) -> list[dict]:
    """About ``size`` words (word, n) with the highest counts, commonest first; all of them if there are no more.

    A histogram of some hundred steps says from which count on words are
    taken, so the tasks send no others. Of the words in the last step, whose
    counts differ little, a hash picks as many as still fit.
    """
    step = F.floor(F.log2("n") * 16)
    place = F.pmod(F.xxhash64("word"), F.lit(1 << 20))
    left, wanted = size, F.lit(False)
    for level, words in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        wanted = (step > level) | ((step == level) & (place < math.ceil(min(1.0, left / words) * (1 << 20))))
        left -= words
        if left <= 0:
            break
    return sorted(counts.where(wanted).toArrow().to_pylist(), key=lambda r: (-r["n"], r["word"]))


def train(texts: DataFrame, rounds: int = 2, step: float = 0.6) -> tuple[Model, DataFrame]:
    """The model and the table of all word counts (word, n) learned from ``texts`` (text)."""
    texts = texts.select("text")
    counts = staged(texts.mapInPandas(_word_counts, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "lm-counts")
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = _commonest(counts, max(LOOKUP, math.ceil(MODELLED * max(size[0], 1) ** 0.25)))
    model = Model([bytes(r["word"]) for r in top], np.array([r["n"] for r in top], float), *size)
    size, buckets = model.modelled, model.buckets
    context = texts.sparkSession.sparkContext

    def shared() -> Callable[[], Model]:
        sent = context.broadcast(model)

        def ready() -> Model:
            if not hasattr(sent.value, "number"):
                sent.value.prepare()
            return sent.value

        return ready

    ready = shared()
    tokens = _numbered(texts, ready)
    rows = -(-(size + 1) // SLICES) * SLICES

    def around(flat: np.ndarray, owner: np.ndarray) -> np.ndarray:
        before = np.where(owner[1:] == owner[:-1], np.minimum(flat[:-1], NEIGHBOURS - 1), NEIGHBOURS - 1)
        return np.bincount(flat[1:] * NEIGHBOURS + before, minlength=rows * NEIGHBOURS).reshape(rows, NEIGHBOURS)

    if size:
        model.classes = np.append(_classes_from(_summed(tokens, around, (rows, NEIGHBOURS))[:size], model.counts[:size]), CLASSES - 1)
    else:
        model.classes = np.array([CLASSES - 1])
    mass = np.bincount(model.classes[:-1], model.counts[:size], CLASSES)
    mass[-1] = model.total - mass.sum() + 1
    model.prior = np.log((mass + 0.5) / (mass + 0.5).sum()).astype(np.float32)
    model.weights = np.zeros((buckets, CLASSES), np.float32)
    share = np.exp(model.prior.astype(float))
    ready = shared()

    def observed(flat: np.ndarray, owner: np.ndarray) -> np.ndarray:
        m = ready()
        return np.bincount((m.features(flat, owner) * CLASSES + m.classes[flat]).ravel(), minlength=buckets * CLASSES).reshape(buckets, CLASSES)

    seen = _summed(tokens, observed, (buckets, CLASSES))
    expected = seen.sum(axis=1, keepdims=True) * share  # of weights that are all zero
    for left in range(rounds - 1, -1, -1):
        # The gradient is seen - expected; its log ratio is the same direction in steps that fit each weight.
        model.weights += (step * np.log((seen + PRIOR * share) / (expected + PRIOR * share))).astype(np.float32)
        if left:
            ready = shared()
            expected = _summed(tokens, _expected(ready), (buckets, CLASSES))
    return model, counts


def _expected(ready: Callable[[], Model]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Feature counts that the model expects for each class."""
    def expected(flat: np.ndarray, owner: np.ndarray) -> np.ndarray:
        m = ready()
        features, total = m.features(flat, owner), np.zeros((CLASSES, m.buckets))
        for start in range(0, len(flat), BLOCK):
            block = features[:, start:start + BLOCK]
            chances, sums = m.class_chances(block)
            chances /= sums[:, None]
            for kind, column in enumerate(np.ascontiguousarray(chances.T)):
                total[kind] += np.bincount(block.ravel(), np.tile(column, len(block)), m.buckets)
        return total.T

    return expected


def _text_scores(ready: Callable[[], Model], columns: list[str]):
    """Maps texts to the sums over their common words, and their other words with counts."""
    def scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = ready()
        size, other = len(m.classes) - 1, len(m.words)
        for batch in (b.iloc[group] for b in batches for group in _groups(b["text"].tolist())):
            flat, owner, split = m.tokens(batch["text"].tolist())
            features, n = m.features(flat, owner), len(split)
            logs = np.empty(len(flat))
            for start in range(0, len(flat), BLOCK):
                kinds = m.classes[np.minimum(flat[start:start + BLOCK], size)]
                chances, sums = m.class_chances(features[:, start:start + BLOCK])
                logs[start:start + BLOCK] = np.log(chances[np.arange(len(kinds)), kinds] / sums)
            rare = flat >= size
            logs = logs / math.log(10) + m.share[np.minimum(flat, size)]
            rest = Counter(zip(owner[flat == other].tolist(), itertools.compress(itertools.chain.from_iterable(split), (flat == other).tolist())))
            words: list[list[tuple[bytes, int]]] = [[] for _ in split]
            for (text, word), times in rest.items():
                words[text].append((word, times))
            out = batch[columns].copy()
            out["n_tokens"] = np.bincount(owner, minlength=n)
            out["n_known"] = np.bincount(owner, flat < other, n).astype(int)
            out["n_rare"] = np.bincount(owner, rare, n).astype(int)
            out["known_logs"] = np.bincount(owner, m.known[flat], n)
            out["rare_logs"] = np.bincount(owner, m.known[flat] * rare, n)
            out["model_logs"] = np.bincount(owner, logs, n)
            out["words"] = [[w for w, _ in pairs] for pairs in words]
            out["times"] = [[t for _, t in pairs] for pairs in words]
            yield out

    return scores


def scored(texts: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """``texts`` (with a text column) plus n_tokens, n_known, train_tokens, base_score and score.

    ``score`` is the model's log10 probability of the text and its end;
    ``base_score`` that of add-one word counts. Null texts count as empty. Where
    ``texts`` has a column of such a name, the new one ends with an underscore.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def ready() -> Model:
        if not hasattr(sent.value, "number"):
            sent.value.prepare()
        return sent.value

    given = [c for c in texts.columns if c != "text"]
    columns = [f"_given{i}" for i in range(len(given))]
    kind = ", ".join(f"{c} {texts.schema[g].dataType.simpleString()}" for c, g in zip(columns, given))
    name = lambda out: column_name(texts, out)
    kind += ", n_tokens long, n_known long, n_rare long, known_logs double, rare_logs double, model_logs double, words array<binary>, times array<int>"
    key = "_row"
    renamed = texts.select(*[F.col(f"`{g}`").alias(c) for c, g in zip(columns, given)], "text")
    rows = staged(renamed.mapInPandas(_text_scores(ready, columns), kind).withColumn(key, F.monotonically_increasing_id()), "lm-texts")
    rest = rows.select(key, F.explode(F.arrays_zip("words", "times")).alias("w")).select(key, F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    found = rest.join(counts.hint("merge"), "word").groupBy(key).agg(F.sum("times").alias("_more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("_logs"))
    more, logs = F.coalesce("_more", F.lit(0)), F.coalesce("_logs", F.lit(0.0))
    size = len(model.classes) - 1
    rare = model.total - float(model.counts[:size].sum()) + (model.distinct - size) + 1
    log10 = lambda x: F.lit(math.log10(x))
    return rows.join(found, key, "left").select(
        *[F.col(c).alias(g) for c, g in zip(columns, given)], F.col("n_tokens").alias(name("n_tokens")),
        (F.col("n_known") + more).alias(name("n_known")), F.lit(model.total).cast("long").alias(name("train_tokens")),
        (F.col("known_logs") + logs - F.col("n_tokens") * log10(model.total + model.distinct + 1)).alias(name("base_score")),
        (F.col("model_logs") + F.col("rare_logs") + logs - F.col("n_rare") * log10(rare)).alias(name("score")),
    )


def held_out(key: Column, folds: int = 7, fold: int = 2) -> Column:
    """Whether a row is kept from training: one of ``folds`` parts by the CRC-32 of its key as text (null: empty)."""
    return F.crc32(F.encode(F.coalesce(key.cast("string"), F.lit("")), "UTF-8")) % folds == fold
