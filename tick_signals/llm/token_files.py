"""Token numbers of a corpus in compact files, in the order of the documents' keys.

A file holds blocks of some thousand documents, one row each, that need nothing
else to be read:

``part``, ``block``
    Place of the block: blocks sorted by both are the corpus in key order.
``keys``, ``sizes``
    The documents in the block and how many tokens each has.
``ranked``
    The token numbers that occur, most frequent first (unsigned 32-bit,
    little-endian). Tokens are stored as places in this list, so that
    frequent ones are small numbers.
``control``, ``data``
    The places in 1 to 4 bytes each, low byte first, and apart from them the
    number of bytes of four places to a control byte, two bits each, low bits
    first. A table of the 256 control bytes gives the lengths of all places,
    so decoding needs no loop over tokens.

The container is Parquet: Spark commits whole files on any file system, and a
lost executor or a repeated task leaves neither gaps nor copies.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

#: Documents in a block, at most.
BLOCK_TEXTS = 4000
#: Words whose tokens a worker remembers, at about 250 bytes each.
KNOWN_WORDS = 1_000_000
CLOSING_MARKS = ".,;:!?"

NUMBER = np.dtype("<u4")
#: Bytes of each of the four places that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(places: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of non-negative numbers below 2^32."""
    raw = places.astype(NUMBER)
    longest = 1 + sum(int(raw.max(initial=0)) >= 1 << bits for bits in (8, 16, 24))
    lengths = np.ones(len(raw), np.uint8)
    for byte in range(1, longest):
        lengths += raw >= 1 << 8 * byte
    codes = np.zeros(-(-len(raw) // 4) * 4, np.uint8)
    codes[:len(raw)] = lengths - 1
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    used = np.arange(longest, dtype=np.uint8) < lengths[:, None]
    return control.tobytes(), raw.view(np.uint8).reshape(-1, 4)[:, :longest][used].tobytes()


def unpack(control: bytes, data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that ``pack`` was given."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:size]
    raw = np.frombuffer(data, np.uint8)
    starts = np.cumsum(lengths) - lengths
    places = raw[starts].astype(NUMBER)
    for byte in range(1, 4):
        longer = np.flatnonzero(lengths > byte)
        places[longer] |= raw[starts[longer] + byte].astype(NUMBER) << np.uint32(8 * byte)
    return places


class Spelling(dict):
    """Letters as a tokenizer writes them before it looks up pieces, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        plain = self.tokenizer.normalizer.normalize_str(chr(letter))
        self[letter] = written = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))
        return written


class TextEncoder(dict):
    """Token numbers of texts.

    Where the tokenizer drops white space and cuts at punctuation, a text's
    tokens are those of its words, and each word is looked up once; the
    entries of this dictionary are the known words, with their tokens as
    bytes. Words of letters alone then skip the tokenizer's regular
    expressions. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(tokenizer)
        parts = b"".join(map(self.encode, ("Some", "wörds", ",", "here", ".")))
        self.by_word = parts == self.encode("Some wörds,\n here.")
        if self.by_word:
            self.spelling = Spelling(self.tokenizer)
            self.by_letter = all(self.pieces(word) == self.encode(word) for word in ("Some", "wörds", "ОДНО", "字"))

    def encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def pieces(self, letters: str) -> bytes:
        return array("I", [token.id for token in self.tokenizer.model.tokenize(letters.translate(self.spelling))]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if self.by_letter and word.isalpha() and (word.isascii() or is_normalized("NFC", word)):
            found = self.pieces(word)
        else:
            stem = word.rstrip(CLOSING_MARKS)
            # After a letter or digit, marks are tokens of their own; after an accent that stays apart they may not be.
            last = stem[-1:] if stem.isascii() else normalize("NFC", stem.lower())[-1:]
            if stem != word and last.isalnum():
                return self[stem] + self[word[len(stem):]]
            found = self.encode(word)
        self[word] = found
        return found

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts one after another, and how many each has."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            found = list(map(self.encode, texts.to_pylist()))
            return np.frombuffer(b"".join(found), np.uint32), np.array(list(map(len, found)), np.int64) // 4
        if len(self) > KNOWN_WORDS:
            self.clear()
        words = pc.ascii_split_whitespace(texts)
        different = words.flatten().dictionary_encode()
        found = list(map(self.__getitem__, different.dictionary.to_numpy(zero_copy_only=False).tolist()))
        sizes = np.array(list(map(len, found)), np.int64) // 4
        which = different.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        shift = (np.cumsum(sizes) - sizes)[which] - ends[:-1]
        tokens = np.frombuffer(b"".join(found), np.uint32)[np.repeat(shift, sizes[which]) + np.arange(ends[-1])]
        return tokens, np.diff(ends[words.offsets.to_numpy() - words.offsets[0].as_py()])


@lru_cache(maxsize=1)
def _encoder(tokenizer: bytes) -> TextEncoder:
    """One encoder for all tasks of a worker, with the words it knows."""
    return TextEncoder(tokenizer)


def _block(tokens: np.ndarray, sizes: np.ndarray, keys: pa.Array) -> dict[str, pa.Array]:
    counts = np.bincount(tokens)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    place = np.zeros(len(counts), NUMBER)
    place[ranked] = np.arange(len(ranked))
    control, data = pack(place[tokens])
    one = lambda values: pa.ListArray.from_arrays([0, len(values)], values)
    return {"keys": one(keys), "sizes": one(pa.array(sizes)), "ranked": pa.array([ranked.astype(NUMBER).tobytes()]), "control": pa.array([control]), "data": pa.array([data])}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, key: str = "doc_id", text: str = "text") -> None:
    """Writes the token numbers of every text, each followed by ``end``, to new files in ``path``.

    ``tokenizer`` is the path of a tokenizers file on the driver. Documents
    are sorted by key (nulls first), those with equal keys by a hash of their
    texts; null and empty texts have only the end number. A task holds one
    batch of texts and one block in memory at a time.
    """
    model = Path(tokenizer).read_bytes()
    binary = [StructField(name, BinaryType()) for name in ("ranked", "control", "data")]
    schema = StructType([StructField("part", LongType()), StructField("block", LongType()), StructField("keys", ArrayType(docs.schema[key].dataType)), StructField("sizes", ArrayType(LongType())), *binary])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = _encoder(model), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first in range(0, batch.num_rows, BLOCK_TEXTS):
                docs = batch.slice(first, BLOCK_TEXTS)
                tokens, sizes = encoder(docs["text"])
                stored = _block(np.insert(tokens, np.cumsum(sizes), end), sizes + 1, docs["key"])
                yield pa.RecordBatch.from_pydict({"part": pa.array([part]), "block": pa.array([block])} | stored)
                block += 1

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    ordered = rows.repartitionByRange("key", "hash").sortWithinPartitions("key", "hash")
    ordered.select("key", "text").mapInArrow(blocks, schema).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files of ``path``: ``key``, ``tokens``, and its place (part, block, skipped).

    ``tokens`` are unsigned 32-bit little-endian numbers, the end number
    included; ``skipped`` counts the tokens before them in the block.
    """
    blocks = spark.read.parquet(path)
    schema = StructType([
        StructField("part", LongType()), StructField("block", LongType()), StructField("key", blocks.schema["keys"].dataType.elementType), StructField("skipped", LongType()), StructField("tokens", BinaryType()),
    ])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = batch["sizes"][row].values.to_numpy()
                ends = np.cumsum(sizes)
                control, data, ranked = (batch[name][row].as_py() for name in ("control", "data", "ranked"))
                tokens = np.frombuffer(ranked, NUMBER)[unpack(control, data, int(ends[-1]))].tobytes()
                cuts = zip((ends - sizes) * NUMBER.itemsize, ends * NUMBER.itemsize)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.repeat(batch["part"][row], len(ends)), "block": pa.repeat(batch["block"][row], len(ends)), "key": batch["keys"][row].values,
                    "skipped": pa.array(ends - sizes), "tokens": pa.array([tokens[a:b] for a, b in cuts], pa.binary()),
                })

    return blocks.mapInArrow(documents, schema)


def with_starts(docs: DataFrame, path: str) -> DataFrame:
    """Documents of ``read_tokens`` with ``start``, the tokens of all documents before them, in place of their place.

    Drop the tokens first if only numbers are needed: the rows are joined with the blocks' sizes.
    """
    size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    blocks = docs.sparkSession.read.parquet(path).select("part", "block", size.alias("size"))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task that wrote files.
    parts = blocks.groupBy("part").agg(F.sum("size").alias("size")).select("part", before(Window.orderBy("part")).alias("_part_start"))
    starts = blocks.select("part", "block", before(Window.partitionBy("part").orderBy("block")).alias("_block_start")).join(parts, "part")
    placed = docs.join(starts, ["part", "block"]).withColumn("start", F.col("_part_start") + F.col("_block_start") + F.col("skipped"))
    return placed.drop("part", "block", "skipped", "_part_start", "_block_start")
