"""Helpers shared by the corpus operators: written intermediate tables, exact running totals,
connected components and streaming over sorted runs."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]+"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``.

    Python workers that start later also look for this package where the driver has it, so a
    checkout on a shared disk needs no installation. They get rows in batches of bounded size, so
    that very long texts don't fill their memory, unless the session sets a size of its own.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    root, workers = str(Path(__file__).parents[2]), spark.sparkContext.environment
    if root not in workers.get("PYTHONPATH", "").split(os.pathsep):
        workers["PYTHONPATH"] = os.pathsep.join(filter(None, [root, workers.get("PYTHONPATH")]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path in the folder that driver and executors share.

    The folder is ``spark.checkpoint.dir``. Only a session in local mode may leave it unset; it
    then gets a temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="callscope-")
    return f"{base.rstrip('/')}/{name}-{uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text``: runs of anything but ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def running_totals(df: DataFrame, group: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the rows of the same ``group`` that come earlier
    in ``order``.

    Rows are range-partitioned by group and order, so that a group of any size spreads over many
    tasks; each task sums its own rows, and only one subtotal per task and group is summed
    across tasks. ``order`` must tell the rows of a group apart.
    """
    dealt = df.repartitionByRange(group, *order).withColumn("part_no", F.spark_partition_id())
    dealt = stored(dealt, "ranges")
    subtotals = dealt.groupBy(group, "part_no").agg(F.sum(value).alias("part_total"))
    earlier = Window.partitionBy(group).orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    subtotals = subtotals.select(
        F.col(group).alias("part_group"), F.col("part_no").alias("part_key"),
        F.coalesce(F.sum("part_total").over(earlier), F.lit(0)).alias("part_before"))
    within = Window.partitionBy(group, "part_no").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = dealt.withColumn("local_before", F.coalesce(F.sum(value).over(within), F.lit(0)))
    same = (local["part_no"] == subtotals["part_key"]) & local[group].eqNullSafe(subtotals["part_group"])
    return (local.join(subtotals, same)
            .withColumn("before", F.col("local_before") + F.col("part_before"))
            .drop("part_no", "part_key", "part_group", "part_before", "local_before"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected ``links`` (a, b): one row (node, root) per linked node,
    with root the smallest node of its component.

    Alternates two rewiring steps until nothing changes. In the large step every node hangs its
    larger neighbours on the smallest node it knows; in the small step it hangs itself and its
    smaller neighbours there. The number of rounds grows with the logarithm of the longest chain
    of links, and no step gathers the neighbours of a node: each takes a grouped minimum and a join.
    """
    def rewired(edges: DataFrame, both_ways: bool) -> DataFrame:
        if both_ways:
            edges = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        least = least.withColumn("low", F.least("node", "low"))
        near = edges.join(least, edges["a"] == least["node"])
        if both_ways:
            return near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        moved = near.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return moved.union(least.select("node", "low")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    before, now = None, state(edges)
    while now != before:
        edges = stored(rewired(rewired(edges, True), False), "links")
        before, now = now, state(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def sorted_chunks(batches: Iterator[pa.RecordBatch], key: str, most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Regroup batches that are sorted by ``key`` so that the rows of a key stay together.

    Yields (rows, False) for chunks of whole runs of equal keys. A run of more than ``most`` rows
    comes in several chunks of its own instead, each as (rows, True), so that memory stays bounded.
    """
    held: pa.Table | None = None
    long_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        held = rows if held is None else pa.concat_tables([held, rows]).combine_chunks()
        keys = held[key].to_numpy()
        done = int(np.searchsorted(keys, long_key, "right")) if long_key is not None else 0
        if done:
            yield held.slice(0, done), True
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut > done:
            yield held.slice(done, cut - done), False
        held = held.slice(max(cut, done))
        if held.num_rows > most:
            long_key = keys[-1]
            yield held, True
            held = None
        elif not held.num_rows:
            held = None
    if held is not None:
        yield held, long_key is not None and held[key][0].as_py() == long_key
