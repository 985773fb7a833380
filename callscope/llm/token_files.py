"""Token ids of documents as compact binary files.

A file holds consecutive documents in this order: the magic ``TOKS``, then as unsigned 64-bit
little-endian integers the bits per id, the ids per block, the number of documents, of ids and of
blocks; per document its id (signed 64-bit), a byte that is 0 where that id is NULL, and its number
of token ids; the byte offset of each block; and the blocks. Every id takes the fewest bits that
hold the vocabulary, most significant bit first, and a block starts at a whole byte, so that any
range of ids is read by unpacking the blocks it lies in.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from callscope.llm.common import stored

#: Byte-level vocabularies write white space, control and other invisible bytes as characters from 256 on.
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or b >= 161) or b == 173)}
STOPS = ".,;:!?"
MAGIC = b"TOKS"
BLOCK_IDS = 8192
#: Ids after which a task closes a file.
FILE_IDS = 4_000_000
#: Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 800_000


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each, most significant first, filled up to a whole byte."""
    if bits in (8, 16, 32):
        return ids.astype(f">u{bits // 8}").tobytes()
    return np.packbits(np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)[:, 32 - bits:]).tobytes()


def unpack_ids(data: bytes, count: int, bits: int) -> np.ndarray:
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", count).astype(np.uint32)
    wide = np.zeros((count, 32), np.uint8)
    wide[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits).reshape(count, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)


def file_bytes(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray, bits: int) -> bytes:
    """One file's content for documents of the given lengths, whose ids follow each other."""
    blocks = [pack_ids(ids[at:at + BLOCK_IDS], bits) for at in range(0, len(ids), BLOCK_IDS)]
    head = MAGIC + pack("<5Q", bits, BLOCK_IDS, len(doc_ids), len(ids), len(blocks))
    head += np.array([d or 0 for d in doc_ids], "<i8").tobytes() + bytes(d is not None for d in doc_ids)
    head += np.array(lengths, "<u8").tobytes()
    offsets = len(head) + 8 * len(blocks) + np.cumsum([0, *map(len, blocks)])[:-1]
    return head + offsets.astype("<u8").tobytes() + b"".join(blocks)


class TokenFile:
    """Random access to the documents and ids of one file's content."""

    def __init__(self, content: bytes):
        if content[:4] != MAGIC:
            raise ValueError("not a token file")
        self.content = content
        self.bits, self.block_ids, docs, self.n_ids, blocks = np.frombuffer(content, "<u8", 5, 4).tolist()
        known = np.frombuffer(content, np.uint8, docs, 44 + 8 * docs)
        self.doc_ids = [d if k else None for d, k in zip(np.frombuffer(content, "<i8", docs, 44).tolist(), known)]
        self.lengths = np.frombuffer(content, "<u8", docs, 44 + 9 * docs).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.offsets = np.frombuffer(content, "<u8", blocks, 44 + 17 * docs).tolist()

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids at positions start to stop (exclusive) of the file."""
        first, found = start // self.block_ids, []
        for block in range(first, -(-stop // self.block_ids)):
            count = min(self.block_ids, self.n_ids - block * self.block_ids)
            at = self.offsets[block]
            found.append(unpack_ids(self.content[at:at - (-count * self.bits // 8)], count, self.bits))
        return np.concatenate(found or [np.zeros(0, np.uint32)])[start - first * self.block_ids:stop - first * self.block_ids]


class _Uneven(Exception):
    """A word next to more than one space, whose tokens depend on what follows."""


class Encoder(dict):
    """Texts to packed 32-bit ids, remembering the ids of words.

    Byte-level vocabularies split a text before every single space between two words, so there
    the words can be encoded one by one. Other texts and vocabularies are encoded as a whole.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        split = self.tokenizer.pre_tokenizer
        self.by_word = isinstance(split, pre_tokenizers.ByteLevel) and split.use_regex and not self.tokenizer.normalizer
        self.signs = {sign: self.whole(sign) for sign in STOPS}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        if word.isalpha():  # the model gets it in one part
            part = f" {word}".encode().decode("latin-1").translate(BYTE_CHARS)
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(part)]).tobytes()
        elif word[-1] in STOPS and word[:-1].isalpha():  # letters and signs are never in one part
            ids = self[word[:-1]] + self.signs[word[-1]]
        else:
            ids = self.whole(" " + word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        first, *words = text.split(" ")
        if self.by_word and words and first and not first[-1].isspace():
            try:
                return self.whole(first) + b"".join(map(self.__getitem__, words))
            except _Uneven:
                pass
        return self.whole(text)


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    return Encoder(vocabulary)


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of all texts, each followed by ``end_id``, in ascending order of doc_id, NULL
    first; rows that repeat a doc_id follow each other in any order.

    ``vocabulary`` is the content of a tokenizers JSON file. NULL texts count as empty. Each task
    takes a range of documents and writes a file for every few million ids; Spark's text source
    writes the bytes, so any of its file systems will do, and adds one line break that readers skip.
    """
    bits = max(Tokenizer.from_str(vocabulary).get_vocab_size() - 1, end_id, 1).bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(vocabulary), pack("<I", end_id)
        doc_ids, parts, size = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), np.uint32)
            content = file_bytes(doc_ids, [len(p) // 4 for p in parts], ids, bits)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for key, value in zip(batch[0], batch[1]):
                doc_ids.append(key.as_py())
                parts.append(encoder.encode(value.as_py() or "") + end)
                size += len(parts[-1]) // 4
                if size >= FILE_IDS:
                    yield closed()
                    doc_ids, parts, size = [], [], 0
        if doc_ids:
            yield closed()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    files = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, "content binary")
    files.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files under ``path``: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of its ids as little-endian 32-bit integers)."""
    schema = pa.schema([("file", pa.string()), ("first_id", pa.int64()), ("doc_id", pa.int64()), ("local_start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch[0], batch[1]):
                file = TokenFile(content.as_py())
                ids = file.ids(0, file.n_ids)
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip(file.starts.tolist(), file.lengths.tolist())]
                first = [file.doc_ids[0]] * len(sums)
                numbers = [pa.array(c, pa.int64()) for c in (first, file.doc_ids, file.starts, file.lengths, sums)]
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(sums), pa.string()), *numbers], schema=schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = stored(files.mapInArrow(run, "file string, first_id long, doc_id long, local_start long, n_tokens long, ids_crc32 long"), "tokens")
    # One row per file: the ids in all files before it. Files may begin with the same doc_id.
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file", "first_id").agg(F.sum("n_tokens").alias("n")).select(
        "file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    return rows.join(files, "file").select("doc_id", (F.col("earlier") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32")
