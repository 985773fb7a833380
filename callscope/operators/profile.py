"""Profiles of a table, each one Spark aggregate returned as a long-form DataFrame.

Every profile is a single pass: per-column statistics are computed together in one
aggregate (or one grouped aggregate over an unpivoted view) instead of one job per column,
and only fixed-size results (a handful of numbers per column) ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.expressions import col, is_sentinel, long_form


def _one_row_to_long(agg_row: DataFrame, columns: Sequence[str], fields: Sequence[str],
                     name: str = "column", with_position: bool = False) -> DataFrame:
    """Turn a one-row aggregate with fields ``<field>__<i>`` into one row per column."""
    entries = []
    for i, c in enumerate(columns):
        parts = [F.lit(c).alias(name)]
        if with_position:
            parts.insert(0, F.lit(i + 1).alias("position"))
        parts += [F.col(f"{f}__{i}").alias(f) for f in fields]
        entries.append(F.struct(*parts))
    return agg_row.select(F.inline(F.array(*entries)))


def row_count(df: DataFrame) -> DataFrame:
    """One row: n, the number of rows (repeats included)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def label_balance(df: DataFrame, label: str = "y") -> DataFrame:
    """Rows per label value; a NULL label would form its own row."""
    return df.groupBy(col(label).alias(label)).agg(F.count(F.lit(1)).alias("n"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column, nulls): NULLs per column. Empty strings and placeholders are not NULL."""
    columns = list(columns or df.columns)
    agg = df.agg(*[F.count_if(col(c).isNull()).alias(f"nulls__{i}") for i, c in enumerate(columns)])
    return _one_row_to_long(agg, columns, ["nulls"])


def numeric_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, mean, stddev, n) over non-NULL values; sample deviation, NULL below two values."""
    aggs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean__{i}"), F.stddev_samp(x).alias(f"stddev__{i}"),
                 F.count(x).alias(f"n__{i}")]
    return _one_row_to_long(df.agg(*aggs), columns, ["mean", "stddev", "n"])


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, mean, n): arithmetic mean of the non-NULL values as double."""
    return numeric_stats(df, columns).select("column", "mean", "n")


def column_stddevs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, stddev, n): sample standard deviation (divisor n - 1) of the non-NULL values."""
    return numeric_stats(df, columns).select("column", "stddev", "n")


def sentinel_counts(df: DataFrame, columns: Sequence[str], sentinel: str = "unknown") -> DataFrame:
    """(position, column, n): rows holding exactly ``sentinel`` per column, in the given order."""
    agg = df.agg(*[F.count_if(is_sentinel(col(c), sentinel)).alias(f"n__{i}") for i, c in enumerate(columns)])
    return _one_row_to_long(agg, columns, ["n"], with_position=True)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, value, n): frequency of every exact value per column; NULL is its own value.

    One grouped aggregate over the unpivoted columns; the partial aggregate runs map-side,
    so the shuffle carries one row per distinct (column, value) per task, however hot a
    value is.
    """
    return (long_form(df, columns, cast="string")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")))


def value_label_rates(df: DataFrame, columns: Sequence[str], label: str = "y") -> DataFrame:
    """(column, value, n, positives, rate): subscription rate per exact value of each column."""
    return (long_form(df, columns, keep=[label], cast="string")
            .groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(col(label) == 1).alias("positives"))
            .withColumn("rate", F.try_divide(F.col("positives").cast("double"), F.col("n"))))


def top_values(counts: DataFrame, k: int = 20) -> DataFrame:
    """(column, rank, value, n): the ``k`` most frequent values per column.

    Order: n descending, then value ascending in code-point order, NULL after non-NULL
    values of equal n. ``counts`` is a ``value_counts`` result.
    """
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("column", "rank", "value", "n"))


def modes(counts: DataFrame) -> DataFrame:
    """(column, mode, n): most frequent non-NULL value per column, ties to the smallest value.

    A reduction (minimum of (-n, value)) per column, so no column's value list is gathered
    in one place. A column with only NULLs gets mode NULL and n 0.
    """
    best = F.min(F.when(F.col("value").isNotNull(),
                        F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))))
    return (counts.groupBy("column").agg(best.alias("best"))
            .select("column", F.col("best.value").alias("mode"),
                    F.coalesce(-F.col("best.neg_n"), F.lit(0).cast("bigint")).alias("n")))


def winners(counts: DataFrame) -> DataFrame:
    """(column, winner, n): most frequent value with NULL a candidate; ties smallest, NULL last."""
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").isNull().alias("is_null"),
                          F.col("value").alias("value")))
    return (counts.groupBy("column").agg(best.alias("best"))
            .select("column", F.col("best.value").alias("winner"), (-F.col("best.neg_n")).alias("n")))


def histogram(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """(column, bin, lower, upper, n): equal-width bin counts over each column's range.

    Pass 1 takes every column's minimum and maximum in one aggregate. Pass 2 assigns
    ``min(bins, floor((x - lo) / w) + 1)`` in double precision and counts (column, bin)
    pairs. A constant column spans its value +- 0.5; the maximum falls in the last bin;
    NULL and NaN are skipped; empty bins are reported with n = 0; a column without values
    gives no rows.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        aggs += [F.min(x).alias(f"lo__{i}"), F.max(x).alias(f"hi__{i}")]
    bounds = df.agg(*aggs).collect()[0]
    ranges = []
    for i, c in enumerate(columns):
        lo, hi = bounds[f"lo__{i}"], bounds[f"hi__{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges.append((c, float(lo), float(hi), (hi - lo) / bins))
    schema = "column string, bin int, lower double, upper double"
    if not ranges:
        return spark.createDataFrame([], schema + ", n bigint")
    entries = []
    for c, lo, hi, w in ranges:
        x = col(c).cast("double")
        b = F.least(F.lit(bins).cast("bigint"), F.floor((x - F.lit(lo)) / F.lit(w)) + 1).cast("int")
        # least() skips NULLs, so missing values are excluded explicitly.
        entries.append(F.struct(F.lit(c).alias("column"), F.when(x.isNotNull() & ~F.isnan(x), b).alias("bin")))
    counts = (df.select(F.inline(F.array(*entries))).filter(F.col("bin").isNotNull())
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("n")))
    frame = spark.createDataFrame(
        [(c, b, lo + (b - 1) * w, hi if b == bins else lo + b * w)
         for c, lo, hi, w in ranges for b in range(1, bins + 1)], schema)
    return (frame.join(counts, ["column", "bin"], "left")
            .select("column", "bin", "lower", "upper", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))


def pairwise_pearson(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> list[float | None]:
    """Pearson correlation of each (a, b) pair over the rows where both are there.

    Two passes over the data, however many pairs: the means, then sums of products for all pairs of
    columns at once. A task takes its rows as matrices, whose products are those sums, and sends one row
    per pair of columns, whatever its number of rows. Undefined correlations (fewer than two rows, or
    a side constant on the pair's rows) are None; values are clamped to [-1, 1]. NaN and infinite values
    count as missing.

    Each column is first shifted by its mean over all rows, which takes a pass of its own and
    keeps the sums of squares free of the cancellation that values far from zero would cause.
    """
    cols = sorted({c for p in pairs for c in p})
    xs = [F.when(F.abs(x) < float("inf"), x) for x in (col(c).cast("double") for c in cols)]
    shifts = np.array([m or 0.0 for m in df.agg(*[F.avg(x) for x in xs]).first()])
    fields = ("n", "sa", "qaa", "qab", "lo_a", "hi_a")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(cols)
        sums, low, high = np.zeros((4, size, size)), np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - shifts
            there = ~np.isnan(x)
            z, m = np.where(there, x, 0.0), there.astype(float)
            sums += [m.T @ m, z.T @ m, (z * z).T @ m, z.T @ z]
            for j in range(size):
                both = there & there[:, [j]]
                low[:, j] = np.minimum(low[:, j], np.where(both, x, np.inf).min(0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(both, x, -np.inf).max(0, initial=-np.inf))
        i, j = np.indices((size, size), np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (i, j, *sums.reshape(4, -1), low.ravel(), high.ravel())], ["a", "b", *fields])

    moments = df.select(*[x.alias(f"x{i}") for i, x in enumerate(xs)]).mapInArrow(products, "a int, b int, " + ", ".join(f"{f} double" for f in fields))
    combined = moments.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in fields[:4]], F.min("lo_a").alias("lo_a"), F.max("hi_a").alias("hi_a"))
    found = {(cols[r["a"]], cols[r["b"]]): r for r in combined.collect()}

    def pearson(a: str, b: str) -> float | None:
        x, y = found.get((a, b)), found.get((b, a))
        if x is None or x["n"] < 2 or x["lo_a"] == x["hi_a"] or y["lo_a"] == y["hi_a"]:
            return None
        if a == b:
            return 1.0
        vxx, vyy = (r["qaa"] - r["sa"] ** 2 / r["n"] for r in (x, y))
        if vxx <= 0 or vyy <= 0:
            return None
        return float(np.clip((x["qab"] - x["sa"] * y["sa"] / x["n"]) / (np.sqrt(vxx) * np.sqrt(vyy)), -1, 1))

    return [pearson(a, b) for a, b in pairs]


def label_correlation(df: DataFrame, features: Sequence[str], label: str = "y") -> DataFrame:
    """(feature, corr): Pearson correlation of each feature with the label."""
    values = pairwise_pearson(df, [(f, label) for f in features])
    return df.sparkSession.createDataFrame(list(zip(features, values)), "feature string, corr double")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_a, column_b, corr) for every ordered pair, on pairwise-complete rows.

    Symmetric by construction; the diagonal is 1 wherever the column varies, else NULL.
    """
    cols = list(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    values = dict(zip(pairs, pairwise_pearson(df, pairs)))
    rows = [(a, b, values[(a, b)] if (a, b) in values else values[(b, a)]) for a in cols for b in cols]
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, corr double")
