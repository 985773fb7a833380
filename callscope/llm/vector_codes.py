"""Vector compression: each part of a vector becomes the number of the nearest entry of a codebook.

Sorted, the distinct parts of a batch are the leaves of a trie whose levels are the part's
dimensions, in depth-first order. The distances from a node to all entries are added up once and
shared by all parts that begin with the node's numbers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.common import stored
from callscope.llm.vector_sums import extent, finite_vectors, scaled, summed

#: Factor that turns components into whole numbers.
SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Leaves that are walked at once.
LEAVES = 8_192


def cut(vectors: pa.Array, parts: int, length: int) -> np.ndarray:
    """Vectors as whole numbers by row, part and position within the part."""
    return scaled(vectors, SCALE, parts * length).reshape(len(vectors), parts, length)


def digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks in order, comma-joined."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each leaf and its squared distance; ties go to the first entry.

    ``leaves`` are distinct parts in lexicographic order. They are walked in blocks of neighbours,
    from the root down, with one row of distances per node of the level at hand.
    """
    best, error = np.zeros(len(leaves), np.int64), np.zeros(len(leaves), np.int64)
    for at in range(0, len(leaves), LEAVES):
        block = leaves[at:at + LEAVES]
        begins = np.arange(len(block)) == 0
        node, distance = np.zeros(len(block), np.int64), np.zeros((1, len(entries)), np.int64)
        for level in range(leaves.shape[1]):
            begins[1:] |= block[1:, level] != block[:-1, level]
            first = np.flatnonzero(begins)
            distance = distance[node[first]] + (block[first, level, None] - entries[:, level]) ** 2
            node = np.cumsum(begins) - 1
        best[at:at + LEAVES] = distance.argmin(1)[node]
        error[at:at + LEAVES] = distance.min(1)[node]
    return best, error


def assigned(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``rows`` in lexicographic order, the place of each row among them, and their
    nearest entries and errors."""
    order = np.lexsort(rows.T[::-1]) if rows.size else np.arange(len(rows))
    lined_up = rows[order]
    begins = np.arange(len(rows)) == 0
    begins[1:] = (lined_up[1:] != lined_up[:-1]).any(1)
    leaf = np.empty(len(rows), np.int64)
    leaf[order] = np.cumsum(begins) - 1
    return lined_up[begins], leaf, *nearest_entries(lined_up[begins], entries)


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks by part, entry and position within the part for ``vectors`` (vec_id, vector).

    They start as the parts of the smallest ids. Each round replaces an entry by the mean, rounded
    down, of the parts that are nearest to it; an entry without any stays.
    """
    length = -(-extent(vectors)[1] // parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    books = cut(pa.array([row[0] for row in first], pa.list_(pa.float64())), parts, length).transpose(1, 0, 2).copy()

    def totals(batch: pa.Array) -> np.ndarray:
        """Number of parts, then their sums by position, for each codebook and entry."""
        out = np.zeros((*books.shape[:2], 1 + length), np.int64)
        for total, rows, own in zip(out, cut(batch, parts, length).transpose(1, 0, 2), books):
            leaves, leaf, best, _ = assigned(rows, own)
            copies = np.bincount(leaf)[:, None]
            np.add.at(total, best, np.c_[copies, leaves * copies])
        return out

    for _ in range(rounds if first else 0):
        found = summed(vectors, totals, (*books.shape[:2], 1 + length), "long")
        used = found[..., 0] > 0
        books[used] = found[used][:, 1:] // found[used][:, :1]
    return books


def encode_vector(vector: Column, books: np.ndarray) -> Column:
    """A vector's code, two hex digits per part, and the sum of its parts' squared distances to their
    entries, as struct<code: string, error: long>."""
    def run(batch: pa.Array) -> pa.Array:
        codes, errors = np.zeros((len(batch), len(books)), np.uint8), np.zeros(len(batch), np.int64)
        for part, rows in enumerate(cut(batch, len(books), books.shape[2]).transpose(1, 0, 2)):
            _, leaf, best, error = assigned(rows, books[part])
            codes[:, part] = best[leaf]
            errors += error[leaf]
        return pa.StructArray.from_arrays([pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(errors)], ["code", "error"])
    return F.arrow_udf(run, "code string, error long")(vector)


def compress(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors as (vec_id, code, error, label_error), and the codebooks behind them.

    Components count as floor(256 * x). ``error`` is the sum of squared distances to the chosen
    entries, ``label_error`` its sum over the rows of the same label, those without one together.
    At most 256 ``entries`` fit a code.

    Vectors that are NULL or hold a NULL or non-finite component are left out, so a table without
    others gives no rows. Rows that repeat a vec_id are coded each on its own; a NULL vec_id
    comes last when codebooks start. Vectors shorter than the longest one, rounded up to whole parts, are filled up with
    zeros. Components beyond 65,536 either way count as that, and a label's error stops at the largest long.
    """
    if entries > 256:
        raise ValueError("a code has room for 256 entries at most")
    vectors = finite_vectors(rows, vector, F.col(vec_id).alias("vec_id"), F.col(label).alias("label"))
    books = learn_codebooks(vectors, parts, entries, rounds)
    coded = vectors.select("vec_id", "label", encode_vector(F.col("vector"), books).alias("coded"))
    coded = stored(coded.select("vec_id", "label", "coded.code", "coded.error"), "vector-codes")
    total = F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit((1 << 63) - 1)).cast("long")
    sums = coded.groupBy(F.col("label").alias("same_label")).agg(total.alias("label_error"))
    joined = coded.join(sums, F.col("label").eqNullSafe(F.col("same_label")))
    return joined.select("vec_id", "code", "error", "label_error"), books
