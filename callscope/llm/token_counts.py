"""Token counts of whole texts, however long, as a SentencePiece byte-pair model gives them.

A huge text is encoded in overlapping chunks, so that memory follows the chunk and not the text. Two
neighbouring chunks are spliced at a piece that both have at the same place. That is exact: a row of
pieces is the encoding of its text if merging keeps each two neighbours apart, and around the shared
piece every two neighbours come from one of the two encodings.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Longest text, in characters, that is encoded at once, and what the next chunk repeats of it at first.
CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200


def count_pieces(library: sentencepiece.SentencePieceProcessor, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Number of pieces of ``text``.

    Where two chunks share no piece, the overlap is doubled. It ends at the start of the text at the
    latest, where nothing is left to splice; chunks grow with it, so the work stays in proportion.
    """
    if len(text) <= chunk:
        return len(library.encode_as_numpy(text))

    def encoded(start: int, stop: int) -> list[tuple[int, int, int]]:
        found = library.encode_as_offset_mapping(text[start:stop])
        return [(piece, start + a, start + b) for piece, (a, b) in zip(found["ids"], found["offsets"])]

    before, held, end, back = 0, encoded(0, chunk), chunk, overlap
    while end < len(text):
        start, stop = max(0, end - back), end + max(chunk, back)
        following = encoded(start, stop)
        if start == 0:
            before, held, end, back = 0, following, stop, overlap
            continue
        # The bytes of a character without a piece have no width but for the last one. A chunk's first
        # piece may hold the space that the library puts before every text.
        places = {piece: i for i, piece in enumerate(held) if piece[2] > piece[1] >= start}
        shared = next((i for i, piece in enumerate(following) if i and piece in places), None)
        if shared is None:
            back *= 2
        else:
            before += places[following[shared]] + 1
            held, end, back = following[shared + 1:], stop, overlap
    return before + len(held)


@lru_cache(maxsize=1)
def _library(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def piece_count(text: Column, model: bytes, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Column:
    """Pieces of a text as a long, without begin and end marks; ``model`` is the content of a
    byte-pair model file. NULL and empty texts have none."""
    def run(texts: pa.Array) -> pa.Array:
        library = _library(model)
        return pa.array((count_pieces(library, text.as_py() or "", chunk, overlap) for text in texts), pa.int64())
    return F.arrow_udf(run, "long")(text)


def count_tokens(docs: DataFrame, model: bytes, limit: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Size of every text as (doc_id, n_bytes in UTF-8, n_tokens, over_limit: more than ``limit`` tokens).

    One row per row of ``docs``: repeated and NULL ids stay as they are, NULL texts count as empty,
    other columns are ignored, and an empty table gives an empty result.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(whole).cast("long").alias("n_bytes"),
                        piece_count(F.col(text), model).alias("n_tokens"))
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
