"""SentencePiece encoding and decoding as column functions.

An Aho-Corasick automaton over the pieces reports, at each position of a word,
every piece that ends there; one pass keeps the best way to reach each
position. For unigram models that is the highest sum of piece scores. For
byte-pair models the scores are merge ranks, and the way that merging would
take is the one whose neighbouring pieces don't merge otherwise, so a piece is
accepted when it and the piece before it are what their joined text merges to.

Encoding is lossless: characters without a piece, and the space mark itself
where a text holds it, become byte pieces.
"""

from __future__ import annotations

import math
import os
import re
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

SPACE = "▁"
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM, BPE = 1, 2
#: Words remembered by one Python worker, so that a repeated word is encoded once.
REMEMBERED = 300_000


def _fields(data: bytes):
    """(number, value) of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else 4 if kind == 5 else 8
            yield key >> 3, data[at:at + size]
            at += size


class Codec:
    """Encoder and decoder of one model file's contents."""

    def __init__(self, model: bytes):
        pieces, trainer, normalizer = [], {}, {}
        for number, value in _fields(model):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        self.texts = [piece for piece, *_ in pieces]
        self.kind = trainer.get(3, UNIGRAM)
        if self.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and byte-pair models are supported")
        if normalizer.get(2):
            raise ValueError("models that rewrite characters can't restore the text")
        self.prefix = bool(normalizer.get(3, 1))
        self.ids = {p: (i, score) for i, (p, score, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == BYTE}
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte pieces, so it can't write every text")
        self.values = [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode() if kind in (NORMAL, USER_DEFINED) else b"" for p, _, kind in pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in self.ids.items():
            # The last item remembers which pieces this one can follow.
            self.automaton.add_word(piece, (number, len(piece), score, {}))
        self.automaton.make_automaton()
        self.worst = min((score for _, score in self.ids.values()), default=0.0) - 10.0
        # Where no piece goes on after a word's end, words can be encoded one by one.
        crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.words = re.compile("(?s).+" if crossing else " *[^ ]+| +")
        self.known: dict[str, bytes] = {}
        self.missed = 0
        self.built = lru_cache(None)(self._built)  # one entry for each piece at most

    def _merged(self, parts: list[str]) -> tuple[list[str], list[tuple[str, str]]]:
        """What merging makes of neighbouring parts, and the merges in their order."""
        parts, merges = list(parts), []
        while scored := [(self.ids[a + b][1], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ids]:
            at = -max(scored)[1]
            merges.append((parts[at], parts[at + 1]))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts, merges

    def _built(self, piece: str) -> tuple[float, str, str, bool] | None:
        """(rank, left part, right part, whether ranks only rise on the way) of a piece's last merge.

        None if merging never makes the piece; single characters have rank -inf.
        """
        if len(piece) == 1:
            return -math.inf, "", "", True
        parts, merges = self._merged(list(piece))
        if len(parts) > 1:
            return None
        ranks = [-self.ids[a + b][1] for a, b in merges]
        return ranks[-1], *merges[-1], ranks == sorted(ranks)

    def _joins(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two pieces gives just these two.

        The merges that built the pieces are taken back from the last one on;
        at no time may the parts that face each other have merged first.
        """
        a, b = self.built(left) if left else (-math.inf, "", "", True), self.built(right)
        if not a or not b:
            return False
        if not left:
            return True
        if not (a[3] and b[3]):
            return self._merged(list(left + right))[0] == [left, right]
        if left + right in self.ids:
            return False
        while a[0] > -math.inf or b[0] > -math.inf:
            if undone_left := a[0] > b[0]:
                until, left = a[0], a[2]
                a = self.built(left)
            else:
                until, right = b[0], b[1]
                b = self.built(right)
            if (pair := self.ids.get(left + right)) and (-pair[1] < until or -pair[1] == until and not undone_left):
                return False
        return True

    def _pieces(self, word: str) -> bytes:
        """Piece numbers of a word, as 32-bit integers."""
        size = len(word)
        # Number of the last piece on the best way to each position; -1 where a character needs bytes.
        ways = [-1] * (size + 1)
        if self.kind == BPE:
            for last, (number, length, _, fits) in self.automaton.iter(word):
                if ways[last + 1] < 0:
                    before = ways[last + 1 - length]
                    if (fit := fits.get(before)) is None:
                        fit = fits[before] = self._joins(self.texts[before] if before >= 0 else "", self.texts[number])
                    if fit:
                        ways[last + 1] = number
        else:
            scores = [0.0] * (size + 1)
            done = 0  # positions up to here have their final score
            for last, (number, length, score, _) in self.automaton.iter(word):
                done = self._settle(ways, scores, done, last)
                if (total := scores[last + 1 - length] + score) > scores[last + 1] or ways[last + 1] < 0:
                    ways[last + 1], scores[last + 1] = number, total
        found: list[int] = []
        while size:
            number = ways[size]
            found += [number] if number >= 0 else [self.bytes[b] for b in reversed(word[size - 1].encode("utf-8", "surrogatepass"))]
            size -= len(self.texts[number]) if number >= 0 else 1
        return struct.pack(f"={len(found)}i", *reversed(found))

    def _settle(self, ways: list[int], scores: list[float], done: int, last: int) -> int:
        """Scores the positions that no piece reaches: one character in bytes."""
        for at in range(done + 1, last + 1):
            if ways[at] < 0:
                scores[at] = scores[at - 1] + self.worst
        return last

    def encode(self, text: str) -> bytes:
        """Piece numbers of a text, as 32-bit integers."""
        if not text:
            return b""
        if SPACE in text:
            mark = np.array([self.bytes[b] for b in SPACE.encode()], np.int32).tobytes()
            first, *rest = text.split(SPACE)
            # An empty first part still carries the prefix that decoding takes off.
            start = self.encode(first) or (self._pieces(SPACE) if self.prefix else b"")
            return mark.join([start, *map(self._encode_words, rest)])
        return self._encode_words(" " + text if self.prefix else text)

    def _encode_words(self, text: str) -> bytes:
        words = self.words.findall(text)
        found = list(map(self.known.get, words))
        if None in found:
            for i, word in enumerate(words):
                if found[i] is None:
                    if (done := self.known.get(word)) is None:
                        done = self._pieces(word.replace(" ", SPACE))
                        if len(self.known) < REMEMBERED and len(word) <= 64:
                            self.known[word] = done
                        else:
                            self.missed += 1
                            if self.missed > 10 * REMEMBERED:  # the texts have changed
                                self.known.clear()
                                self.missed = 0
                    found[i] = done
        return b"".join(found)

    def decode(self, numbers: list[int]) -> str:
        """The text of piece numbers; bytes that aren't UTF-8 become replacement characters."""
        text = b"".join(map(self.values.__getitem__, numbers)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def model_bytes(path: str | None = None) -> bytes:
    """Contents of a model file, read where the job starts; by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _id_lists(ids: list[bytes], missing: pa.Array) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)), mask=missing)


def with_pieces(df: DataFrame, model: bytes, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``df`` with the piece numbers of its text column (null: null, empty: none).

    The model travels to the executors with the function: they need no file.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return _id_lists([codec.encode(t.as_py() or "") for t in texts], texts.is_null())

    return df.withColumn(into, encode(F.col(text)))


def with_checked_pieces(df: DataFrame, model: bytes, text: str = "text", into: str = "pieces") -> DataFrame:
    """``df`` with a struct of ``token_ids`` and ``restored``: whether decoding them gives the text again."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(StructType([StructField("token_ids", ArrayType(IntegerType())), StructField("restored", BooleanType())]))
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        ids, restored = [], []
        for text in texts:
            text = text.as_py() or ""
            ids.append(codec.encode(text))
            restored.append(codec.decode(np.frombuffer(ids[-1], np.int32).tolist()) == text)
        return pa.StructArray.from_arrays([_id_lists(ids, texts.is_null()), pa.array(restored, pa.bool_())], ["token_ids", "restored"])

    return df.withColumn(into, encode(F.col(text)))


def with_text(df: DataFrame, model: bytes, token_ids: str = "token_ids", into: str = "text") -> DataFrame:
    """``df`` with the texts of its piece numbers (null: null)."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        flat, ends = ids.flatten().to_numpy(zero_copy_only=False).tolist(), np.cumsum(pa.compute.fill_null(ids.value_lengths(), 0)).tolist()
        texts = [codec.decode(flat[a:b]) for a, b in zip([0, *ends], ends)]
        return pa.array([t if valid else None for t, valid in zip(texts, ids.is_valid().to_pylist())], pa.string())

    return df.withColumn(into, decode(F.col(token_ids)))


def encoded(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` with ``token_ids``, by the model file at ``path``."""
    return with_pieces(df, model_bytes(path))
