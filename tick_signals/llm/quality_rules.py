"""Quality rules learned as a decision list from labelled documents.

Sequential covering on Spark aggregates: each rule is grown one threshold
condition at a time on two thirds of the labelled rows, pruned on the rest, and
the rows it rejects leave before the next rule is grown. The result is an
ordered list of readable conditions that becomes one Spark conditional
expression. Everything runs as built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals.llm.common import WORD_GAP, column_name, staged

#: Statistics that rules may test, as shares so that they mean the same in any text length.
FEATURES = ("n_words", "mean_word_chars", "symbol_share", "capital_share", "mark_share", "dup_line_share", "repeat_share", "words_per_line")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes: sorted with their positions, equal
    ones become neighbours, so the work stays n log n for very long texts.
    """
    def marked(windows: Column) -> Column:
        same = lambda x, i: (i >= 0) & (i < F.size(windows)) & F.coalesce(F.get(windows, i)["h"] == x["h"], F.lit(False))
        return F.transform(F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"])

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-3).alias("at"), F.lit(0).cast("long").alias("n"))
        step = lambda acc, at: F.struct(at.alias("at"), (acc["n"] + F.least(F.lit(3), at - acc["at"])).alias("n"))
        return F.aggregate(F.array_sort(starts), first, step, lambda acc: acc["n"])

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))

    windows = F.array_sort(F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(covered(let(windows, marked)))


def _without(text: Column, characters: str) -> Column:
    """Length of a text without the characters of a regular-expression class."""
    return F.length(F.regexp_replace(text, f"[{characters}]+", "")).cast("long")


def text_statistics(text: Column) -> Column:
    """Struct of counts and shares of a text; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def counts(text: Column) -> Column:
        words = F.filter(F.split(text, WORD_GAP), lambda w: w != "")
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return let(words, lambda w: let(lines, lambda ln: F.struct(
            F.size(w).cast("long").alias("n_words"), _without(text, r"\x20\x09-\x0D").alias("word_chars"),
            (F.length(text) - _without(text, "#*$%&|<>")).alias("n_symbols"),
            (F.size(ln) - F.size(F.array_distinct(ln))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).alias("n_repeat_words"), F.size(ln).cast("long").alias("n_lines"),
            (F.length(text) - _without(text, "A-Z")).alias("n_capitals"), (F.length(text) - _without(text, "!-/:-@\\[-`{-~")).alias("n_marks"),
        )))

    def shares(c: Column) -> Column:
        chars, words, lines = (F.greatest(c[k], F.lit(1)) for k in ("word_chars", "n_words", "n_lines"))
        return F.struct(
            *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            (c["word_chars"] / words).alias("mean_word_chars"), (c["n_symbols"] / chars).alias("symbol_share"),
            (c["n_capitals"] / chars).alias("capital_share"), (c["n_marks"] / chars).alias("mark_share"),
            (c["n_dup_lines"] / lines).alias("dup_line_share"), (c["n_repeat_words"] / words).alias("repeat_share"),
            (c["n_words"] / lines).alias("words_per_line"),
        )

    return let(let(text, counts), shares)


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: Callable[[str], Column]) -> Column:
        column = value(self.feature)
        return column > self.threshold if self.above else column <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _all(rule: Rule, value: Callable[[str], Column]) -> Column:
    return reduce(lambda a, b: a & b, [c.holds(value) for c in rule], F.lit(True))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]], min_rows: int) -> tuple[Condition, float] | None:
    """The condition with the highest smoothed share of bad rows, from one aggregate per feature and bin."""
    cut = lambda f: F.size(F.filter(F.array(*map(F.lit, thresholds[f])), lambda t: F.col(f) > t))
    bins = F.array(*[F.struct(F.lit(f).alias("feature"), cut(f).alias("bin")) for f in thresholds])
    counted = rows.select(F.explode(bins).alias("b"), "bad").groupBy("b.feature", "b.bin").agg(F.sum("bad").alias("bad"), F.count("bad").alias("n")).collect()
    options = []
    for feature, cuts in thresholds.items():
        mine = {r["bin"]: (r["bad"], r["n"]) for r in counted if r["feature"] == feature}
        for i, threshold in enumerate(cuts):
            for above in (True, False):
                inside = [v for b, v in mine.items() if (b > i) == above]
                bad, n = sum(v[0] for v in inside), sum(v[1] for v in inside)
                if bad >= min_rows:
                    options.append(((bad + 1) / (n + 2), bad, str(c := Condition(feature, above, threshold)), c))
    if not options:
        return None
    share, _, _, condition = max(options)
    return condition, share


def learn_rules(
    labelled: DataFrame, max_rules: int = 8, max_conditions: int = 3, min_precision: float = 0.9, min_rows: int = 5, cuts: int = 32
) -> list[Rule]:
    """Ordered rejection rules from rows with the ``FEATURES`` columns, ``bad`` (0 or 1) and ``key``.

    A rule is kept if at least ``min_precision`` of the held-out rows it covers
    are bad. Without labelled rows, or without bad ones, there are no rules.
    """
    rows = staged(labelled.select("key", "bad", *[F.col(f).cast("double").alias(f) for f in FEATURES]).where("bad IS NOT NULL"), "quality-labelled")
    quantiles = rows.agg(*[F.percentile_approx(f, [i / cuts for i in range(1, cuts)], 10_000).alias(f) for f in FEATURES]).first()
    # Rows with something rare, such as symbols, can all lie above the top cut: half of the smallest positive value parts them from the rest.
    least = rows.agg(*[F.min(F.when(F.col(f) > 0, F.col(f))).alias(f) for f in FEATURES]).first()
    thresholds = {f: sorted({*quantiles[f], *([least[f] / 2] if least[f] else [])}) for f in FEATURES if quantiles[f]}
    if not thresholds:
        return []
    held_out = F.pmod(F.xxhash64("key"), F.lit(3)) == 0
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = reduce(lambda df, r: df.where(~_all(r, F.col)), rules, rows)
        rule: Rule = ()
        share = 0.0
        while len(rule) < max_conditions and share < 0.99:
            found = _best_condition(left.where(~held_out & _all(rule, F.col)), thresholds, min_rows)
            if not found or found[1] <= share:
                break
            rule, share = (*rule, found[0]), found[1]
        if not rule:
            break
        prefixes = [rule[: i + 1] for i in range(len(rule))]
        counts = left.where(held_out).agg(*[f for p in prefixes for f in (F.sum(F.when(_all(p, F.col), F.col("bad"))), F.count(F.when(_all(p, F.col), 1)))]).first()
        scored = [((counts[2 * i] or 0) / max(counts[2 * i + 1], 1), -i) for i in range(len(prefixes))]
        precision, kept = max(scored)
        if precision < min_precision:
            break
        rules.append(prefixes[-kept])
    return rules


def first_rule(rules: list[Rule], value: Callable[[str], Column]) -> Column:
    """Number of the first rule (from 1) that rejects a row, or 0."""
    if not rules:
        return F.lit(0)
    chain = F.when(_all(rules[0], value), 1)
    for i, rule in enumerate(rules[1:], 2):
        chain = chain.when(_all(rule, value), i)
    return chain.otherwise(0)


def labelled_statistics(docs: DataFrame, labels: DataFrame, max_labelled: int) -> DataFrame:
    """Statistics of at most ``max_labelled`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return rows.select(F.col("doc_id").alias("key"), (F.col("quality") == 0).cast("int").alias("bad"), text_statistics(F.col("text")).alias("s")).select("key", "bad", "s.*")


def judged(docs: DataFrame, rules: list[Rule], text: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` with a struct of their statistics, ``base_failed``, ``rule`` and ``kept``.

    ``base_failed``: under 50 words, or over half of them in repeated windows.
    ``rule`` is the first rule that rejects the text (0: none). Null texts
    count as empty and so fail the base test.
    """
    def verdict(s: Column) -> Column:
        failed = (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
        return let(first_rule(rules, lambda f: s[f]), lambda rule: F.struct(
            *[s[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            failed.alias("base_failed"), (~failed & (rule == 0)).alias("kept"), rule.alias("rule"),
        ))

    return docs.withColumn(into, let(text_statistics(F.col(text)), verdict))


def rules_for(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> list[Rule]:
    """Rules learned from a bounded number of labelled documents."""
    return learn_rules(labelled_statistics(docs, labels, max_labelled))


def passing(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that the base test and all rules keep, with their columns as they are."""
    into = column_name(docs, "_quality")
    return judged(docs, rules, into=into).where(F.col(into)["kept"]).drop(into)
