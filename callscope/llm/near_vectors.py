"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation learned from a sample turns each vector into a balanced 64-bit code. Four tables index
the quarters of the codes, each quarter as it is and with each of its bits deleted, so two vectors
meet if any quarter differs by one bit at most. Where they meet, the original vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.common import components, sorted_chunks, stored
from callscope.llm.simhash import spanning_links, variants
from callscope.llm.top_vectors import usable

MIN_COSINE = 0.98
BITS = 64
QUARTERS = (0, 16, 32, 48)
#: Vectors that the rotation is learned from, at most.
SAMPLE_ROWS = 20_000
#: Vectors of one index key that a task compares at once; longer lists are compared block by block.
BLOCK_ROWS = 1_000


def matrix(vectors: pa.Array, wide: int | None = None) -> np.ndarray:
    """Lists of numbers as unit rows, cut or filled with zeros to ``wide`` columns."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(sizes), int(sizes.max(initial=0))))
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(1, initial=1e-300)[:, None]  # squares then neither overflow nor vanish
    rows /= np.maximum(np.linalg.norm(rows, axis=1), 1e-300)[:, None]
    return rows if wide is None else np.pad(rows[:, :wide], ((0, 0), (0, max(0, wide - rows.shape[1]))))


def learn_rotation(sample: np.ndarray, bits: int = BITS, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection whose signs are the code: the main axes of the sample, rotated until
    they lie as close as possible to the corners of a cube."""
    mean = sample.mean(0)
    axes = np.linalg.eigh(np.cov((sample - mean).T).reshape(sample.shape[1], -1))[1][:, ::-1][:, :bits]
    flat = (sample - mean) @ axes
    turn = np.linalg.qr(np.random.default_rng(42).normal(size=(axes.shape[1], axes.shape[1])))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return mean, axes @ turn


def hamming_code(vector: Column, mean: np.ndarray, projection: np.ndarray) -> Column:
    """Signs of the projected vector as a signed 64-bit number."""
    def run(vectors: pa.Array) -> pa.Array:
        signs = (matrix(vectors, len(mean)) - mean) @ projection > 0
        signs = np.pad(signs, ((0, 0), (0, BITS - signs.shape[1])))
        return pa.array(np.packbits(signs, axis=1, bitorder="little").view(np.int64).ravel())
    return F.arrow_udf(run, "long")(vector)


def _linked(min_cosine: float):
    """Rows (a, b, links) within runs of equal ``run``: links that connect what is linked, and per
    vector the number of linked vectors, copies included. A pair counts in the first of the tables
    in which it meets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sorted_chunks(batches, "run", 1 << 30):
            keys, node, copies, part = (rows[c].to_numpy() for c in ("run", "node", "copies", "part"))
            code, variant = rows["fp"].to_numpy().view(np.uint64), rows["variant"].to_numpy()
            unit = matrix(rows["vector"].combine_chunks())
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            found = [np.zeros((3, 0), np.int64)]
            for at, end in zip(starts, np.r_[starts[1:], len(keys)]):
                own, table, bit = slice(at, end), int(variant[at]) // 64, int(variant[at]) % 64
                differ = code[own, None] ^ code[None, own]
                quarter = lambda first: (differ >> np.uint64(first)) & np.uint64(0xFFFF)
                near = quarter(table) == np.uint64(1 << bit >> 1)
                for earlier in range(0, table, 16):
                    near &= np.bitwise_count(quarter(earlier)) > 1
                if part[own].min() != part[own].max():
                    near &= part[own, None] != part[None, own]
                if near.any():
                    near &= unit[own] @ unit[own].T >= min_cosine
                    np.fill_diagonal(near, False)
                    linked = near @ copies[own]
                    some = linked > 0
                    found.append(np.stack([node[own][some], np.full(some.sum(), -1), linked[some]]))
                    found += [np.r_[x, np.zeros((1, x.shape[1]), np.int64)]
                              for x in spanning_links(lambda i, left: near[i, left], node[own])]
            out = np.concatenate(found, axis=1)
            is_link = out[2] == 0
            yield pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1], mask=~is_link), pa.array(out[2])], ["a", "b", "links"])
    return run


def near_duplicate_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                           min_cosine: float = MIN_COSINE, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Links between vectors of the same label with a cosine of ``min_cosine`` or more.

    Returns one row per vector: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable by links, itself included) and kept (whether that is its own).
    Links found are exact; about one in two hundred at a cosine of 0.98 may be missed, fewer above.
    Vectors that are NULL, all zero or hold a NULL or non-finite component, and those without a
    label, link with nothing. Vectors of different lengths are never linked. Equal vectors are
    compared once.
    """
    numbers = F.col(vector).cast("array<double>")
    named = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), numbers.alias("vector"))
    takes_part = usable(F.col("vector")) & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    named = named.withColumn("label", F.when(F.coalesce(takes_part, F.lit(False)), F.col("label")))
    valid = named.where("label is not null")
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()["vector"].combine_chunks()
    alone = named.where("label is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if not len(sample):
        return alone.withColumn("kept", F.lit(True))
    if isinstance(sample, pa.ChunkedArray):
        sample = sample.chunk(0)
    mean, projection = learn_rotation(matrix(sample))

    classes = valid.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    classes = stored(classes.withColumn("fp", hamming_code(F.col("vector"), mean, projection)), "vector-classes")
    keys = F.explode(F.array(*(key for first in QUARTERS for key in variants(first, 16)))).alias("key")
    keyed = classes.select("node", "label", "fp", F.size("vector").alias("wide"), keys).select(
        "node", F.xxhash64("label", "wide", "key").alias("run"), F.shiftright("key", 32).cast("int").alias("variant"),
        F.expr("shiftrightunsigned(fp, cast(shiftright(key, 38) + (shiftright(key, 32) & 63) - 1 as int)) & 1").alias("bit"))
    # A list with a deleted bit only matters if that bit differs; else the whole quarter is shared.
    shared = keyed.groupBy("run").agg(F.count("*").alias("n"), F.min("bit").alias("low"), F.max("bit").alias("high"))
    shared = shared.where("n > 1").withColumn("parts", F.ceil(F.col("n") / BLOCK_ROWS))
    met = keyed.join(shared, "run").where("low < high or variant % 64 = 0")
    met = met.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    met = met.select("node", "variant", "part", F.xxhash64("run", F.least("part", "other"), F.greatest("part", "other")).alias("run"))
    full = met.join(classes.select("node", "copies", "fp", "vector"), "node").repartition("run").sortWithinPartitions("run")
    found = stored(full.mapInArrow(_linked(min_cosine), "a long, b long, links long"), "vector-links")

    roots = components(found.where("b is not null").select("a", "b"))
    degrees = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    facts = classes.join(degrees, "node", "left").join(roots, "node", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node").alias("component_id"))
    linked = valid.join(facts, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
