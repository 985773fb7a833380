"""Feature preparation: category codes, feature arrays, min-max scaling, splits, row index."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.expressions import col, hash_bucket, split_label
from callscope.operators.profile import value_counts
from callscope.sources.storage import materialize


@dataclass
class CategoryCodes:
    """Frequency-ranked codes: the most frequent value gets 0.0, ties by value in code-point
    order, NULL gets no code. ``table`` holds one row (column, value, code) per distinct value."""

    columns: tuple[str, ...]
    table: DataFrame
    suffix: str = "_index"

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Add the code of each column, or of some ``columns``. The table is stored, so the planner
        knows its size and broadcasts it while it is small."""
        for c in columns or self.columns:
            codes = self.table.filter(F.col("column") == c).select(
                F.col("value").alias("_value"), F.col("code").alias(f"{c}{self.suffix}"))
            df = df.join(codes, col(c) == F.col("_value"), "left").drop("_value")
        return df


def fit_category_codes(df: DataFrame, columns: Sequence[str]) -> CategoryCodes:
    """Count values per column in one grouped pass and rank them per column.

    Values are ranked by their position in one distributed sort, so that a column with very many
    of them is not ranked in one task.
    """
    counts = value_counts(df, columns).filter(F.col("value").isNotNull()).withColumn("_order", -F.col("n"))
    placed = row_index(counts, ["column", "_order", "value"], "_place")
    first = placed.groupBy("column").agg(F.min("_place").alias("_first"))
    table = placed.join(first, "column").select("column", "value", (F.col("_place") - F.col("_first")).cast("double").alias("code"))
    return CategoryCodes(tuple(columns), materialize(table, "category-codes"))


def assemble(columns: Sequence[str]) -> Column:
    """Array of the columns as doubles, in the given order."""
    return F.array(*[col(c).cast("double") for c in columns])


@dataclass
class MinMaxScaling:
    """(x - min) / (max - min) per feature, 0.5 for a constant feature; not clipped, so
    rows outside the fitted range scale outside [0, 1]."""

    columns: tuple[str, ...]
    minimum: tuple[float | None, ...]
    maximum: tuple[float | None, ...]

    def expression(self) -> Column:
        parts = []
        for c, lo, hi in zip(self.columns, self.minimum, self.maximum):
            x = col(c).cast("double")
            if lo is None:
                parts.append(F.lit(None).cast("double"))
            elif lo == hi:
                parts.append(F.when(x.isNotNull(), F.lit(0.5)))
            else:
                parts.append((x - F.lit(lo)) / F.lit(hi - lo))
        return F.array(*parts)

    def transform(self, df: DataFrame, output: str = "scaled_features") -> DataFrame:
        return df.withColumn(output, self.expression())


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> MinMaxScaling:
    """Minimum and maximum of every feature in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs).collect()[0]
    return MinMaxScaling(tuple(columns), tuple(row[f"lo{i}"] for i in range(len(columns))),
                         tuple(row[f"hi{i}"] for i in range(len(columns))))


def keyed_split(df: DataFrame, *key_parts: Column | str, salt: str = "42:", train_below: int = 7000,
                bucket: str = "bucket", split: str = "split") -> DataFrame:
    """Add a repeatable bucket (MD5 of the key text, modulo 10000) and a train/test label."""
    b = hash_bucket(*key_parts, salt=salt)
    return df.withColumn(bucket, b).withColumn(split, split_label(F.col(bucket), train_below))


def random_split(df: DataFrame, weight: float = 0.7, seed: int = 42, split: str = "split") -> DataFrame:
    """Bernoulli split from a seeded generator, in one pass so every row lands exactly once.

    Like ``randomSplit``, membership depends on partitioning; unlike two ``randomSplit``
    halves evaluated separately, it can never lose or repeat a row.
    """
    return df.withColumn(split, F.when(F.rand(seed) < F.lit(weight), F.lit("train")).otherwise(F.lit("test")))


def row_index(df: DataFrame, order: Sequence[str], output: str = "row_index",
              partitions: int | None = None, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add a 0-based position in ``order`` (ascending, unique keys): rows with a smaller key.

    ``finish`` may drop or change rows before they are counted. It gets them with all rows of a key in
    one partition, so that picking one row per key takes no shuffle of its own.

    Distributed: a range shuffle puts consecutive keys in the same partition, each row's
    position inside its partition comes from ``monotonically_increasing_id`` after a local
    sort, and per-partition offsets come from a table with one row per partition, which is stored too,
    so that readers of the result don't count the rows again.
    """
    spark = df.sparkSession
    keys = [F.col(c) for c in order]
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys)
    ranged = ((finish(ranged) if finish else ranged).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    ranged = materialize(ranged, "row-index")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(w), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, so it is broadcast.
    return (ranged.join(F.broadcast(materialize(offsets, "row-offsets")), "_part")
            .withColumn(output, (F.col("_offset") + F.col("_pos")).cast("bigint"))
            .drop("_part", "_pos", "_offset"))
