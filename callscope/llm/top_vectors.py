"""Exact top-k search by inner product, with MaxScore pruning.

A vector is read as a document whose terms are its dimensions, with whole numbers as term weights.
For a query each term has a highest possible contribution. The terms with the highest ones are
essential: they are scored for all rows of a shard. A row's other terms are looked up only while
the row can still reach the k-th best score found so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 10
#: Factor that turns components into whole numbers.
SCALE = 1024
SHARD_ROWS = 10_000
QUERY_ROWS = 1_000
LONG = (1 << 63) - 1


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad, F.lit(False))


def whole_numbers(column: pa.ChunkedArray) -> np.ndarray:
    """floor(SCALE * x) of lists of numbers as rows of a matrix; missing dimensions are 0."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    values = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    return matrix


def best_of_shard(query: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
    """The k rows (score, id) with the highest inner product with ``query``, but not row ``own``;
    ties go to the smaller id."""
    bound = np.maximum(query * rows.max(0), query * rows.min(0))
    order = np.argsort(-bound, kind="stable")
    rest = np.r_[np.cumsum(bound[order][::-1])[::-1], 0]
    first = min(len(rows), 8 * (k + 1))
    scores = rows[:first] @ query
    scores = scores[ids[:first] != own]
    least = np.partition(scores, len(scores) - k)[len(scores) - k] if len(scores) >= k else -np.inf
    # Half of what all terms can add to a score comes from the essential ones, at least.
    essential = int(np.searchsorted(-rest, -(rest[0] / 2))) if rest[0] > 0 else len(order)
    alive, partial, done = np.arange(len(rows)), np.zeros(len(rows)), 0
    for stop in dict.fromkeys([essential, (essential + len(order)) // 2, len(order)]):
        terms = order[done:stop]
        partial = partial + rows[np.ix_(alive, terms)] @ query[terms]
        near = partial + rest[stop] >= least
        alive, partial, done = alive[near], partial[near], stop
    others = ids[alive] != own
    alive, partial = alive[others], partial[others]
    best = np.lexsort((ids[alive], -partial))[:k]
    return [(int(np.clip(partial[i], -LONG, LONG)), int(ids[alive[i]])) for i in best]


def top_by_inner_product(rows: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = K,
                         shard_rows: int = SHARD_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The k rows with the highest integer inner product for each row that ``queries`` selects.

    Returns query_id, rank from 1, vec_id and score; a query is not its own result. Components
    count as floor(1024 * x). NULL vectors and those with a NULL or non-finite component take no
    part; a shorter vector counts as filled up with zeros. Scores are exact while they stay
    below 2^53. Rows are dealt into shards and queries into blocks, and each pair of them is one
    group of bounded size, from which k rows per query come back.
    """
    valid = rows.where(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("is_query"))
    total, asked = valid.agg(F.count("*"), F.count_if("is_query")).first()
    shards, blocks = -(-total // shard_rows) or 1, -(-asked // query_rows) or 1

    def dealt(part: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        return part.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_parts - 1).cast("long"))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            asked, held = whole_numbers(left["vector"]), whole_numbers(right["vector"])
            wide = max(asked.shape[1], held.shape[1])
            asked, held = (np.pad(m, ((0, 0), (0, wide - m.shape[1]))) for m in (asked, held))
            ids = right["vec_id"].to_numpy()
            for own, query in zip(left["vec_id"].to_pylist(), asked):
                found += [(own, other, score) for score, other in best_of_shard(query, held, ids, own, k)]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    left = dealt(valid.where("is_query"), "block", blocks, "shard", shards).groupBy("block", "shard")
    right = dealt(valid, "shard", shards, "block", blocks).groupBy("block", "shard")
    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
