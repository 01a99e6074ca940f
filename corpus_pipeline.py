"""Training corpus from raw documents: five stages, each over all that the one before it kept.

``run`` writes every stage's result to the shared checkpoint folder and reads
it back, so a lost executor or a failed stage never repeats the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals.llm import pii_spans, quality_rules, sentencepiece_codec
from tick_signals.llm.common import staged, table
from tick_signals.llm.decontamination import benchmark_matches
from tick_signals.llm.ngram_join import without_near_copies


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that the base test or the learned quality rules reject."""
    return quality_rules.passing(docs, quality_rules.rules_for(spark, docs, table(spark, sf_dir, "labels")))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group linked by at least 0.8 of their five-word shingles."""
    return without_near_copies(docs, n=5, share=(4, 5))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark passage, changed words included."""
    return docs.where(F.size(benchmark_matches(F.col("text"), table(spark, sf_dir, "benchmark"))) == 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and credentials by their kind; ``n_chars`` follows the new text."""
    masked = docs.withColumn("text", pii_spans.mask("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the SentencePiece numbers of each text."""
    return sentencepiece_codec.encoded(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("SentencePiece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder of landed tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus-" + name.lower().replace(" ", "-"))
    return docs
