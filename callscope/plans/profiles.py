"""Profiles of the contact table: counts, NULLs, placeholders, frequencies, statistics,
histograms and correlations. Stored-contact profiles count every delivered row, repeats
and corrections included, because they describe the data as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.columns import (
    CATEGORICAL, CORRELATED_CODES, LABEL, LABEL_CORRELATION_FEATURES, MATRIX_COLUMNS, NUMERIC, POLICY_ORDER,
    SENTINEL)
from callscope.functions.expressions import col
from callscope.operators import profile as P
from callscope.operators.clean import fit_outlier_replace
from callscope.operators.features import CategoryCodes, fit_category_codes
from callscope.plans.preparation import contacts
from callscope.sources.storage import materialize

PROFILE_DDL = ("profile string, column string, item string, bin int, lower double, upper double, "
               "n bigint, corr double")


def count_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored contact rows."""
    return P.row_count(contacts(spark, folder))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per label value."""
    return P.label_balance(contacts(spark, folder), LABEL)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in every column of the stored contacts."""
    return P.null_counts(contacts(spark, folder))


def numeric_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and count of the non-NULL values of each numeric column."""
    return P.column_means(contacts(spark, folder), NUMERIC)


def numeric_stddevs(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation and count of each numeric column."""
    return P.column_stddevs(contacts(spark, folder), NUMERIC)


def outlier_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, sample deviation and mean -+ 3 deviations per numeric column."""
    return fit_outlier_replace(contacts(spark, folder), NUMERIC).bounds(spark)


def unknown_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact 'unknown' placeholders per string column, in policy order."""
    return P.sentinel_counts(contacts(spark, folder), POLICY_ORDER, SENTINEL)


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of every exact value (NULL included) of the seven categorical columns."""
    return P.value_counts(contacts(spark, folder), CATEGORICAL)


def top_category_values(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent values of each categorical column, ranked."""
    return P.top_values(P.value_counts(contacts(spark, folder), CATEGORICAL), k)


def category_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent non-NULL value of each categorical column."""
    return P.modes(P.value_counts(contacts(spark, folder), CATEGORICAL))


def category_label_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rate per exact value of each categorical column."""
    return P.value_label_rates(contacts(spark, folder), CATEGORICAL, LABEL)


def numeric_histograms(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width bin counts over the range of each numeric column."""
    return P.histogram(contacts(spark, folder), NUMERIC, bins)


def with_codes(df: DataFrame, codes: CategoryCodes | None = None) -> DataFrame:
    """The numeric columns, the label and the frequency-ranked codes of the five correlated categorical
    columns (NULL: no code), written once, since correlations take two passes. ``codes`` may be given
    if they were already learned from ``df``."""
    coded = (codes or fit_category_codes(df, CORRELATED_CODES)).transform(df, CORRELATED_CODES)
    return materialize(coded.select(*map(col, MATRIX_COLUMNS)), "coded-contacts")


def label_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of ten numerics and five category codes with the label."""
    return P.label_correlation(with_codes(contacts(spark, folder)), LABEL_CORRELATION_FEATURES, LABEL)


def feature_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlations of the label and fifteen features, 256 rows."""
    return P.correlation_matrix(with_codes(contacts(spark, folder)), MATRIX_COLUMNS)


def profile_tables(df: DataFrame, codes: CategoryCodes | None = None) -> DataFrame:
    """All profiles of a (cleaned) table in one long table, column ``profile`` naming each:
    'frequency' (column, item = value, n), 'histogram' (column, bin, lower, upper, n),
    'label_correlation' (column = feature, corr) and 'correlation' (column, item, corr)."""
    matrix = P.correlation_matrix(with_codes(df, codes), MATRIX_COLUMNS)
    # Each feature's correlation with the label is a cell of the pairwise matrix (same
    # pairwise-complete rows), so it is read from there instead of computed again.
    label_corr = matrix.filter((F.col("column_b") == LABEL) & F.col("column_a").isin(*LABEL_CORRELATION_FEATURES))
    parts = [
        P.value_counts(df, CATEGORICAL).select(F.lit("frequency").alias("profile"), "column",
                                                F.col("value").alias("item"), "n"),
        P.histogram(df, NUMERIC).select(F.lit("histogram").alias("profile"), "column", "bin", "lower", "upper", "n"),
        label_corr.select(F.lit("label_correlation").alias("profile"), F.col("column_a").alias("column"), "corr"),
        matrix.select(
            F.lit("correlation").alias("profile"), F.col("column_a").alias("column"),
            F.col("column_b").alias("item"), "corr"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*[F.col(f.split()[0]).cast(f.split()[1]) for f in PROFILE_DDL.split(", ")])


def profile_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic flow's profiling side job over cleaned current contacts."""
    from callscope.plans.preparation import clean, current
    return profile_tables(clean(current(spark, folder)).cleaned)
