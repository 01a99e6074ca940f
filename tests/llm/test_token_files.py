"""Token files give back what the tokenizer said, on made-up odd texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tick_signals.llm import token_files

TEXTS = [(3, "It's  here,\there!"), (1, None), (2, ""), (2, "<|endoftext|> 日本語 ΣΑΣ."), (None, "no key"), (2**60 + 1, "word " * 5000), (2**60, "é.x́, İ;")]


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=40))
def test_numbers_of_every_size_are_unpacked(numbers):
    assert token_files.unpack(*token_files.pack(np.array(numbers, np.uint32)), len(numbers)).tolist() == numbers


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_words_have_the_tokens_of_their_text(tokenizer):
    with open(tokenizer, "rb") as file:
        encoder = token_files.TextEncoder(file.read())

    @settings(deadline=None, max_examples=300)
    @given(st.text(st.sampled_from("ab'sé́Σİ\u09581٣. ,!?:;\n\t _-|<>") | st.characters(codec="utf-8")))
    def same(text):
        tokens, sizes = encoder(pa.array(["of", None, text, text]))
        own = np.array(encoder.tokenizer.encode(text, add_special_tokens=False).ids)
        assert sizes.tolist()[1:] == [0, len(own), len(own)] and tokens[sizes[0]:].tolist() == [*own, *own]

    same()


@pytest.mark.parametrize("block_texts", [1, 3, 1000])
def test_documents_are_read_in_key_order_with_their_tokens(spark, tmp_path, monkeypatch, tokenizer, block_texts):
    monkeypatch.setattr(token_files, "BLOCK_TEXTS", block_texts)
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS hash")
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, tokenizer, end=2)
    read = token_files.with_starts(token_files.read_tokens(spark, path), path).orderBy("start").collect()
    model = Tokenizer.from_file(tokenizer)
    said = {(key, np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()) for key, text in TEXTS}
    assert {(r.key, bytes(r.tokens)) for r in read} == said and len(read) == len(TEXTS)
    assert [r.key for r in read] == [None, 1, 2, 2, 3, 2**60, 2**60 + 1]
    assert [r.start for r in read] == [sum(len(r.tokens) // 4 for r in read[:i]) for i in range(len(read))]


def test_no_documents_make_empty_files(spark, tmp_path, tokenizer):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(spark.createDataFrame([], "doc_id string, text string"), path, tokenizer, end=2)
    assert token_files.with_starts(token_files.read_tokens(spark, path), path).collect() == []
