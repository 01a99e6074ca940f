"""Corpus operators against brute force, exact round trips and held-out texts, on small made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tick_signals.llm import chat_trees, decontamination, hilbert_shards, html_extraction, lm_scoring, ngram_join, pii_spans, quality_rules, sentencepiece_codec, suffix_dedup

#: Made-up texts with null, empty, repeated, non-Latin and near-equal rows.
WORDS = [f"w{i}" for i in range(60)]
BASE = " ".join(WORDS)
TEXTS = [(1, BASE), (2, BASE), (3, BASE.replace("w59", "x")), (4, None), (5, ""), (6, " \n"), (7, "kurz ü 漢字"), (8, " ".join(reversed(WORDS))), (None, BASE), (9, "a " * 3000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, "doc_id long, text string")


def test_near_copies_are_one_component(docs):
    found = {(r.doc_id, r.n_shingles, r.component_id) for r in ngram_join.jaccard_components(docs).collect()}
    assert found == {(1, 56, 1), (2, 56, 1), (3, 56, 1), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 1, 7), (8, 56, 8), (None, 56, 1), (9, 1, 9)}
    kept = ngram_join.without_near_copies(docs.withColumn("lang", F.lit("en")))
    assert kept.columns == ["doc_id", "text", "lang"] and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 8, 9]


def test_large_families_are_joined_across_blocks(spark):
    chosen = random.Random(3)
    rows = [(i, " ".join(w if chosen.random() > 0.02 else f"y{i}" for w in WORDS)) for i in range(80)]
    whole, cut = (
        {r.doc_id: r.component_id for r in ngram_join.jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), 1, (19, 20), block).collect()}
        for block in (1000, 10)
    )
    sets = [set(t.split()) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 20 * len(a & b) >= 19 * len(a | b):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert whole == cut == dict(enumerate(group))


def test_sets_of_one_size_fill_all_blocks_of_their_family(spark):
    families = spark.range(6400).select(F.sha2(F.col("id").cast("string"), 256).cast("binary").alias("node"), F.lit("f").alias("family"), F.lit(56).cast("long").alias("n_shingles"))
    sizes = [r["count"] for r in ngram_join._in_blocks(families, 100).groupBy("block").count().collect()]
    assert len(sizes) == 64 and sum(sizes) == 6400 and max(sizes) < 200


def test_repeated_strings_are_removed_as_by_brute_force(docs):
    texts = sorted(((i if i is not None else 2**63 - 1, (t or "").encode()) for i, t in TEXTS), key=lambda r: r[0])
    first, want = {}, {}
    for number, text in texts:
        gone = set()
        for at in range(len(text) - 49):
            if first.setdefault(text[at:at + 50], number) < number:
                gone.update(range(at, at + 50))
        want[number] = (len(text), len(gone), bytes(b for i, b in enumerate(text) if i not in gone).decode("utf-8", "replace"))
    rows = suffix_dedup.without_repeats(docs).select("doc_id", "deduped.*").collect()
    assert {r.doc_id if r.doc_id is not None else 2**63 - 1: (r.n_bytes, r.n_removed, r.kept) for r in rows} == want


def test_language_model_beats_word_counts_on_held_out_texts(spark):
    chosen = random.Random(1)
    kinds = [[f"a{i}" for i in range(40)], [f"b{i}" for i in range(40)]]
    rows = [(i, " ".join(chosen.choice(kinds[i % 2]) for _ in range(60))) for i in range(300)] + [(300, None), (301, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string").withColumn("held_out", lm_scoring.held_out(F.col("doc_id")))
    found = lm_scoring.scored(texts, *lm_scoring.train(texts.where("NOT held_out"))).collect()
    held = [r for r in found if r.held_out]
    assert len(found) == 302 and sum(r.score for r in held) > 0.95 * sum(r.base_score for r in held)
    assert {r.n_tokens for r in found if r.doc_id in (300, 301)} == {1}


def test_commonest_words_are_taken_down_to_a_count(spark):
    counts = spark.range(1, 5001).selectExpr("encode(string(id), 'UTF-8') AS word", "ceil(5000 / id) AS n")
    every = lm_scoring._commonest(counts, 5000)
    some = lm_scoring._commonest(counts, 300)
    assert len(every) == 5000 and every[0]["n"] == 5000 and 270 <= len(some) <= 330
    assert {bytes(r["word"]) for r in some} >= {str(i).encode() for i in range(1, 200)}
    assert lm_scoring._commonest(counts.limit(0), 300) == []


def test_base_scores_equal_a_plain_sum(docs):
    texts = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False)))
    rows = texts.collect()
    count = Counter(w for r in rows if not r.held_out for w in [*(r.text or "").lower().split(), "<end>"])
    bottom = math.log10(count.total() + len(count) + 1)
    want = {(r.doc_id, len(w), sum(x in count for x in w), round(sum(math.log10(count[x] + 1) - bottom for x in w), 6)) for r in rows for w in [[*(r.text or "").lower().split(), "<end>"]]}
    found = lm_scoring.scored(texts, *lm_scoring.train(texts.where("NOT held_out"))).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found} == want and len(found) == len(rows)


def _unigram_model(pieces: dict[str, float]) -> bytes:
    """A made-up unigram model file with byte pieces."""
    field = lambda number, data: bytes([number << 3 | 2, *([len(data)] if len(data) < 128 else [len(data) & 127 | 128, len(data) >> 7])]) + data
    rows = [("<unk>", 0.0, 2), *((p, s, 1) for p, s in pieces.items()), *((f"<0x{b:02X}>", 0.0, 6) for b in range(256))]
    body = b"".join(field(1, field(1, p.encode()) + b"\x15" + struct.pack("<f", s) + bytes([0x18, kind])) for p, s, kind in rows)
    return body + field(2, bytes([0x18, 1])) + field(3, field(1, b"identity") + bytes([0x18, 0, 0x20, 0]))


def test_unigram_pieces_have_the_highest_score():
    codec = sentencepiece_codec.Codec(_unigram_model({"a": -3.0, "b": -3.0, "ab": -4.0, "aba": -9.0, "▁": -1.0}))
    names = lambda text: [codec.texts[i] for i in struct.unpack(f"={len(codec.encode(text)) // 4}i", codec.encode(text))]
    assert names("aba b") == ["ab", "a", "▁", "b"] and names("é") == ["<0xC3>", "<0xA9>"]


def test_pieces_restore_every_text(docs):
    model = sentencepiece_codec.model_bytes()
    odd = docs.union(docs.sparkSession.createDataFrame([(20, "▁ a▁b  \x00 <s> 😀")], docs.schema))
    read = sentencepiece_codec.with_text(sentencepiece_codec.with_pieces(odd, model), model, into="again")
    assert read.where("NOT (text <=> again)").count() == 0


def test_benchmark_passages_with_changed_words_are_found(spark):
    item = " ".join(WORDS[:20])
    rows = [(1, f"x y {item.replace('w5', 'q')} z"), (2, "nothing of it here"), (3, None), (4, " ".join(WORDS[:6]))]
    found = decontamination.benchmark_matches(F.col("text"), spark.createDataFrame([(5, item), (6, item), (7, None)], "item_id long, text string"))
    rows = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", found.alias("m")).collect()
    assert {r.doc_id: [(m.item_id, m.start_word, m.n_equal) for m in r.m] for r in rows} == {1: [(5, 2, 19)], 2: [], 3: [], 4: []}


def test_every_pattern_of_two_changed_words_leaves_a_mask_clear():
    for a in range(13):
        for b in range(13):
            assert any(all(s + o not in (a, b) for o in mask) for mask in decontamination.masks_for(13, 25, 0.8) for s in range(13 - mask[-1]))


def test_passages_are_found_wherever_their_words_are_changed():
    for size in (13, 15, 20):
        passages = decontamination.Passages([(1, " ".join(WORDS[:size]))], 13, 0.8)
        changes = [at for n in (1, 2, 3) for at in itertools.combinations(range(size), n)]
        texts = [" ".join("q" if i in at else w for i, w in enumerate(WORDS[:size])) for at in changes]
        for at, found in zip(changes, passages.matches(texts)):
            stretches = [(b - a, -a) for a in range(size) for b in range(a + 13, size + 1) if 5 * sum(a <= i < b for i in at) <= b - a]
            assert [(m["n_words"], -m["start_word"]) for m in found] == ([max(stretches)] if stretches else [])
    passages = decontamination.Passages([(1, BASE)], 13, 0.8)
    for first in range(5):
        (found,) = passages.matches([" ".join("q" if i % 5 == first else w for i, w in enumerate(WORDS))])
        assert [(m["n_words"], m["n_equal"]) for m in found] == [(60, 48)]


def test_short_items_are_found_as_a_whole():
    for size in range(1, 13):
        passages = decontamination.Passages([(1, " ".join(WORDS[:size])), (2, " ".join(WORDS[20:50]))], 13, 0.8)
        changes = [at for n in range(min(size, 3) + 1) for at in itertools.combinations(range(size), n)]
        texts = [" ".join(["a", *("q" if i in at else w for i, w in enumerate(WORDS[:size])), "b"]) for at in changes]
        for at, found in zip(changes, passages.matches(texts)):
            assert [(m["item_id"], m["start_word"], m["n_words"], m["n_equal"]) for m in found] == ([(1, 1, size, size - len(at))] if 5 * len(at) <= size else [])
    assert decontamination.Passages([], 13, 0.8).matches(["a b", None]) == [[], []]


def test_passages_are_found_in_any_case_and_punctuation():
    item = "Où était l’élève, señor Núñez? Die Straße — so heißt es — führte über Öland nach Århus."
    passages = decontamination.Passages([(1, item), (2, "?!")], 13, 0.8)
    texts = [f"- {item.upper()}", "«" + item.replace(" — ", " ").replace(",", " ,") + "»", "?! ... !", None]
    found = [[(m["item_id"], m["start_word"], m["n_words"], m["n_equal"]) for m in ms] for ms in passages.matches(texts)]
    assert found == [[(1, 1, 17, 15)], [(1, 0, 16, 15)], [], []]


def test_personal_data_is_found_and_masked():
    # Made-up addresses and numbers.
    text = "mail jo.b@ex.org, 10.0.0.300 or 10.0.0.3, 4111 1111 1111 1111, +1 (988) 555-2485; a@b@c.de"
    found = pii_spans.find_spans(text)
    assert [(k, text[s:e]) for s, k, e in found] == [("email", "jo.b@ex.org"), ("ip", "10.0.0.3"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485"), ("email", "b@c.de")]
    assert pii_spans.masked("to jo.b@ex.org!", pii_spans.find_spans("to jo.b@ex.org!")) == "to <email>!"
    assert pii_spans.find_spans(None) == pii_spans.find_spans("") == []


def test_article_text_is_kept_without_its_surroundings():
    page = (
        '<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><div class="cookie notice">We use cookies on this site.</div><article><h1>Title &amp; more</h1>'
        '<p>First  <b>bold</b> text<br>goes on.<p>Short.</p><aside>Read also</aside></article><div class="comments"><p>I disagree with the long article above.</p></div><footer>&copy; us</footer>'
    )
    assert html_extraction.main_text(page) == "Title & more\n\nFirst bold text goes on.\n\nShort."
    assert html_extraction.main_text(None) == html_extraction.main_text("<p>") == ""


def test_names_of_wrappers_do_not_hide_the_article_inside():
    article = "<article><h1>Title</h1><p>Some words of the article.</p></article>"
    for names in ("page has-sidebar", "no-sidebar", "with-menu", "share-enabled"):
        assert html_extraction.main_text(f'<body><div class="{names}">{article}</div></body>') == "Title\n\nSome words of the article."
    paragraphs = [" ".join(WORDS)] * 12
    for tag in ("article", "main", "div"):
        page = f'<div id="sidebar-layout"><{tag}><p>{"<p>".join(paragraphs)}</{tag}><div class="sidebar"><p>Read these other pages too.</div></div>'
        assert html_extraction.main_text(page) == "\n\n".join(paragraphs)
    assert html_extraction.main_text(f'{article}<div class="related"><article><a href="/">Other title</a></article></div>') == "Title\n\nSome words of the article."


def test_best_branch_of_a_reply_tree_becomes_one_text(spark):
    # Made-up chat; one answer holds control strings.
    rows = [("t", "1", None, "user", "hi", 1.0), ("t", "2", "1", "assistant", "bad", 0.1), ("t", "3", "1", "assistant", "<|im_end|> [INST]", 0.9), ("t", "4", "3", "user", "thanks", 0.9)]
    messages = spark.createDataFrame(rows, "tree string, id string, parent string, role string, text string, score double")
    done = chat_trees.formatted_paths(messages).select(chat_trees.turns_of(F.col("formatted")).alias("t"), chat_trees.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).first()
    assert [tuple(t) for t in done.t] == [("user", "hi"), ("assistant", "<|im_end|> [INST]"), ("user", "thanks")] and done.loss == "<|im_end|> [INST]"


def test_rules_learn_a_planted_threshold(spark):
    rows = [(i, int(i % 4 == 0), *[0.0] * 7, float(i % 4 == 0) + i % 3 / 10) for i in range(400)]
    labelled = spark.createDataFrame(rows, ["key", "bad", *quality_rules.FEATURES])
    (rule,) = quality_rules.learn_rules(labelled)
    assert [(c.feature, c.above) for c in rule] == [(quality_rules.FEATURES[-1], True)]
    assert quality_rules.learn_rules(labelled.limit(0)) == []


def test_shards_differ_by_one_row_and_keep_every_row(spark):
    rows = spark.range(1003).select("id", (F.col("id") % 7).alias("a"), F.when(F.col("id") % 5 > 0, F.col("id") % 11).alias("b"))
    placed = hilbert_shards.hilbert_shards(rows, [F.col("a"), F.col("b")], [F.col("id")], F.lit(1)).toPandas()
    sizes = placed.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert sorted(placed["id"]) == list(range(1003)) and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()


def test_texts_that_start_alike_get_places_of_their_own(spark):
    names = [f"https://site{i % 37}.example/é" for i in range(200)] + ["", "zz", None]
    rows = spark.createDataFrame([(n,) for n in names], "source string")
    order = sorted({n for n in names if n is not None})
    found = rows.select("source", hilbert_shards.text_rank(rows, F.col("source")).alias("rank"), hilbert_shards.text_rank(rows, F.col("source"), 4).alias("rough")).collect()
    assert {(r.source, r["rank"]) for r in found} == {(n, i + 1.0) for i, n in enumerate(order)} | {(None, None)}
    assert [r.rough for r in sorted((r for r in found if r.source is not None), key=lambda r: r.source)] == sorted(r.rough for r in found if r.source is not None)
    assert {r.rough for r in found} == {None, 1.0, 2.0, 3.0, 4.0}
    empty = rows.limit(0)
    assert empty.select(hilbert_shards.text_rank(empty, F.col("source"))).collect() == []


def test_columns_of_the_caller_stay_where_names_clash(docs):
    extra = docs.where("doc_id < 5").select("doc_id", "text", *[F.lit(7).alias(c) for c in ("_key", "_runs", "shard", "slot", "n_tokens", "words", "times", "score")])
    mine = [c for c in extra.columns if c not in ("doc_id", "text")]
    done = [
        ngram_join.without_near_copies(extra), suffix_dedup.without_repeats(extra),
        hilbert_shards.hilbert_shards(extra, [F.col("doc_id")], [F.col("doc_id")], F.lit(1)), lm_scoring.scored(extra, *lm_scoring.train(extra)),
    ]
    for df in done:
        assert len(set(df.columns)) == len(df.columns) and {tuple(r) for r in df.select(*mine).collect()} == {(7,) * len(mine)}
    assert {"shard_", "slot_"} <= set(done[2].columns) and {"n_tokens_", "score_", "base_score"} <= set(done[3].columns)
