"""Near-duplicate documents by SimHash fingerprints and deletion variants.

A fingerprint has 64 bits. Two fingerprints that differ in at most three bits differ in at most
one bit of their lower or of their upper half. So each half is indexed as it is and with each of
its 32 bits deleted: fingerprints within reach then share an index key. Equal keys meet in one
sorted run, where the bit distance is checked and a spanning set of links is kept rather than all
pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.common import components, sorted_chunks, stored

MAX_BITS = 3
SHINGLE_WORDS = 3
#: Longest run of equal keys that one task holds at once; longer runs get finer keys.
RUN_ROWS = 20_000


def shingle_hashes(words: Column, size: int) -> Column:
    """XXH64 (seed 42) of every run of ``size`` words, repeats included. A shorter sequence is
    one shingle, an empty one none."""
    whole = F.array(F.xxhash64(F.array_join(words, " ")))
    runs = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                       lambda i: F.xxhash64(F.concat_ws(" ", *[F.get(words, i + k) for k in range(size)])))
    return F.when(F.size(words) >= size, runs).when(F.size(words) > 0, whole).otherwise(F.array().cast("array<long>"))


def _majority(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch["hashes"]
        ends = hashes.offsets.to_numpy()
        values = hashes.values.to_numpy()
        sizes = np.diff(ends)
        filled = sizes > 0
        fingerprint = np.zeros(len(hashes), np.uint64)
        if filled.any():
            starts = ends[:-1][filled] - ends[0]
            values = values[ends[0]:ends[-1]].view(np.uint64)
            bits = np.zeros(len(starts), np.uint64)
            for bit in range(64):
                ones = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(1), starts)
                bits |= (2 * ones > sizes[filled].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
            fingerprint[filled] = bits
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(fingerprint.view(np.int64))], ["doc_id", "fp"])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """SimHash of each text as (doc_id, fp long): a bit is 1 if over half of the shingle hashes
    have it. A-Z is lower-cased, words are split at ASCII white space; NULL and empty texts give 0."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    words = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                        F.array_remove(F.split(lower, r"[ \t-\r]+"), "").alias("words"))
    hashed = words.select("doc_id", shingle_hashes(F.col("words"), shingle_words).alias("hashes"))
    return hashed.mapInArrow(_majority, "doc_id long, fp long")


def spanning_links(near: Callable[[int, np.ndarray], np.ndarray], node: np.ndarray) -> list[np.ndarray]:
    """Links that connect the same nodes as all links do, one per node at most.

    ``near`` tells which of the given positions are linked with a position. Each round links all
    that one known member reaches.
    """
    found, left = [], np.arange(len(node))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            linked = near(at, left)
            if linked.any():
                new = left[linked]
                found.append(np.stack([np.full(len(new), node[at]), node[new]]))
                reached.extend(new)
                left = left[~linked]
    return found


def _linked(max_bits: int, most: int):
    """Rows (a, b) of links within runs of equal keys; rows of longer runs come back as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, is_long in sorted_chunks(batches, "key", most):
            key, node = rows["key"].to_numpy(), rows["node"].to_numpy()
            fp = rows["fp"].to_numpy().view(np.uint64)
            if is_long:
                empty = pa.nulls(len(key), pa.int64())
                yield pa.RecordBatch.from_arrays([empty, empty, *(pa.array(x) for x in (key, node, fp.view(np.int64)))],
                                                 ["a", "b", "key", "node", "fp"])
                continue
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[starts, len(key)])
            pairs = starts[sizes == 2]
            pairs = pairs[np.bitwise_count(fp[pairs] ^ fp[pairs + 1]) <= max_bits]
            found = [np.stack([node[pairs], node[pairs + 1]])]
            for at, size in zip(starts[sizes > 2], sizes[sizes > 2]):
                own = fp[at:at + size]
                found += spanning_links(lambda i, left: np.bitwise_count(own[left] ^ own[i]) <= max_bits, node[at:at + size])
            links = np.unique(np.concatenate(found, axis=1), axis=1)
            empty = pa.nulls(links.shape[1], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1]), empty, empty, empty],
                                             ["a", "b", "key", "node", "fp"])
    return run


def _bits(at: int, size: int) -> Column:
    return F.shiftrightunsigned("fp", at).bitwiseAND(F.lit((1 << size) - 1))


def variants(at: int, size: int) -> list[Column]:
    """Index keys of one segment: the segment itself, then with each of its bits deleted."""
    segment = _bits(at, size)
    kept = [segment, *(segment.bitwiseAND(F.lit(((1 << size) - 1) ^ (1 << bit))) for bit in range(size))]
    return [F.lit((at * 64 + k) << 32).bitwiseOR(value) for k, value in enumerate(kept)]


def link_fingerprints(nodes: DataFrame, max_bits: int = MAX_BITS, run_rows: int = RUN_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``nodes`` (node long, fp long, each fp once)
    that differ in at most ``max_bits`` of 64 bits, with max_bits 3 or less.

    A run of over ``run_rows`` equal keys is not compared as one: its rows get finer keys from the
    quarters of their other half, one of which again differs by one bit at most. Such a run has
    18 free bits, so its size is bounded however many documents resemble each other.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3: two halves leave one bit of difference each")
    out = "a long, b long, key long, node long, fp long"

    def runs(keyed: DataFrame, most: int) -> DataFrame:
        return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_linked(max_bits, most), out)

    keyed = nodes.select("node", "fp", F.explode(F.array(*variants(0, 32), *variants(32, 32))).alias("key"))
    first = stored(runs(keyed, run_rows), "variant-runs")
    # Keys of the lower half are below 33 << 32; the other half then starts at bit 32.
    other = F.when(F.col("key") < F.lit(64 << 32), F.array(*variants(32, 16), *variants(48, 16)))
    other = other.otherwise(F.array(*variants(0, 16), *variants(16, 16)))
    finer = (first.where("a is null").select("node", "fp", "key", F.explode(other).alias("part"))
             .select("node", "fp", F.xxhash64("key", "part").alias("key")))
    return first.where("a is not null").select("a", "b").union(runs(finer, 1 << 19).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per document: doc_id, fp (the fingerprint as a signed long) and component_id,
    the smallest doc_id of the group. NULL and empty texts have fingerprint 0 and so form one
    group; equal fingerprints are one group whatever their number. Other columns of ``docs`` are
    not used. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct")
    roots = components(link_fingerprints(nodes, max_bits))
    named = nodes.join(roots, "node", "left").select("fp", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "fp", "left").select("doc_id", "fp", "component_id")
