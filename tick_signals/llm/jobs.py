"""Corpus jobs: each takes (spark, folder of landed tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tick_signals.llm import hilbert_shards as hilbert
from tick_signals.llm import html_extraction, lm_scoring, pii_spans, quality_rules, sentencepiece_codec, suffix_dedup, token_files
from tick_signals.llm.common import sha256_hex, table
from tick_signals.llm.decontamination import benchmark_matches
from tick_signals.llm.ngram_join import jaccard_components
from tick_signals.session import run_dir


def curve_sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of equal row counts along a Hilbert curve over language, source and length."""
    docs = table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), "lang", "source",
    )
    dimensions = [hilbert.text_rank(docs, F.col("lang")), hilbert.text_rank(docs, F.col("source")), F.col("size")]
    placed = hilbert.hilbert_shards(docs, dimensions, [F.col("text_crc32"), F.col("doc_id")], F.col("size"), shards=16, law="rows")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = pii_spans.with_spans(table(spark, sf_dir, "documents").select("doc_id", "text"), into="found").select("doc_id", "found")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*pii_spans.BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii_spans.BASE_KINDS), sha256_hex(listed(base)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the learned keep-or-reject verdict of every document."""
    docs = table(spark, sf_dir, "documents")
    rules = quality_rules.rules_for(spark, docs, table(spark, sf_dir, "labels"))
    judged = quality_rules.judged(docs.select("doc_id", "text"), rules).select("doc_id", "quality.*")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Article text of every web page."""
    pages = html_extraction.with_main_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of equal words."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(F.col("text"), table(spark, sf_dir, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("match")).select("doc_id", "match.*")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SentencePiece numbers of every document, and whether decoding them restores the text."""
    docs = sentencepiece_codec.with_checked_pieces(table(spark, sf_dir, "documents").select("doc_id", "text"), sentencepiece_codec.model_bytes())
    return docs.select("doc_id", F.coalesce(F.size("pieces.token_ids"), F.lit(0)).cast("long").alias("n_tokens"), "pieces.token_ids", "pieces.restored")


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents linked by a Jaccard share of at least 0.85 of their 4-word shingles."""
    return jaccard_components(table(spark, sf_dir, "documents"), n=4, share=(17, 20))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out from training."""
    docs = table(spark, sf_dir, "documents").select("doc_id", lm_scoring.held_out(F.col("doc_id")).alias("held_out"), "text")
    return lm_scoring.scored(docs, *lm_scoring.train(docs.where("NOT held_out")))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document without the 50-byte strings that earlier documents hold."""
    docs = suffix_dedup.without_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"), with_text=False)
    return docs.select("doc_id", *[f"deduped.{c}" for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")])


def document_token_files(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Writes all documents as token files and digests what the files give back.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder TOKENIZER_DIR.
    """
    path = run_dir(spark, "token-files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(table(spark, sf_dir, "documents"), path, tokenizer, end=2)
    read = token_files.read_tokens(spark, path)
    digests = read.select("part", "block", "skipped", "key", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
    return token_files.with_starts(digests, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", "ids_crc32")
