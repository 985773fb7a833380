"""Binary classification quality: confusion cells, ratios and ROC AUC, as DataFrames.

All counts come from one aggregate; ratios with a zero denominator are NULL, never an
error. The ROC AUC is exact (pairs ordered correctly, ties counting half) and fully
distributed: no group's scores are ever gathered in one task or on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.expressions import col
from callscope.sources.storage import materialize

COUNTS = ("n", "tp", "fp", "tn", "fn", "positives")


def one_row(df: DataFrame) -> DataFrame:
    """The single row of an ungrouped report; without any scored rows, counts are 0 and the rest NULL."""
    return df.agg(*[(F.coalesce(F.max(c), F.lit(0).cast("bigint")) if c in COUNTS else F.max(c)).alias(c) for c in df.columns])


METRIC_COLUMNS = ("n", "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1")


def confusion(df: DataFrame, label: str = "y", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """(by..., n, tp, fp, tn, fn, accuracy, precision, recall, f1) with label 1 as positive.

    accuracy divides by all rows; f1 is the positive class's, not a class-weighted mean.
    """
    y, p = col(label), col(prediction)
    agg = (df.groupBy(*by) if by else df).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 0)).alias("tn"),
        F.count_if((p == 0) & (y == 1)).alias("fn"))
    return with_ratios(agg)


def with_ratios(df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and f1 to a table of counts."""
    def d(name: str):
        return F.col(name).cast("double")

    precision = F.try_divide(d("tp"), d("tp") + d("fp"))
    recall = F.try_divide(d("tp"), d("tp") + d("fn"))
    return (df.withColumn("accuracy", F.try_divide(d("tp") + d("tn"), d("n")))
            .withColumn("precision", precision)
            .withColumn("recall", recall)
            .withColumn("f1", F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                           F.col("precision") + F.col("recall"))))


def roc_auc(df: DataFrame, score: str, label: str = "y", by: Sequence[str] = (),
            bins: int | None = None, partitions: int | None = None) -> DataFrame:
    """(by..., n, positives, auc): area under the ROC curve of ``score`` against ``label``.

    Exact by default: (positive-negative pairs where the positive scores higher + half the
    tied pairs) / (positives * negatives); NULL when a class is absent. With ``bins``,
    consecutive scores are grouped into at most that many bins whose rows count as tied,
    as a binned evaluator does.

    Plan: (1) count positives and negatives per distinct score (map-side partial
    aggregation); (2) range-partition those rows by (group, score), so each partition holds
    a contiguous score range; (3) a running sum of negatives over the partitions of a group
    (a table of one row per partition) plus a running sum inside each partition gives, for
    every score, the negatives scoring lower. No step holds more than one partition's
    scores, however many rows share a group.
    """
    g = list(by) if by else ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    ranged = score_counts(base, score, label, g, bins or partitions)
    out = auc_of_counts(ranged, g, binned=bins is not None)
    return out if by else one_row(out.drop("_all"))


def score_counts(df: DataFrame, score: str, label: str, keys: Sequence[str],
                 partitions: int | None = None) -> DataFrame:
    """(keys..., _s, _n, _pos, _neg, _bucket): rows, positives and negatives per distinct
    score, range-partitioned by (keys, score) into ``_bucket`` and written once."""
    spark = df.sparkSession
    g = list(keys)
    per_score = df.groupBy(*[col(c) for c in g], col(score).alias("_s")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(col(label) == 1).cast("double").alias("_pos"),
        F.count_if(col(label) == 0).cast("double").alias("_neg"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: range bounds come from a sample, so every consumer must see the same
    # assignment of scores to partitions.
    return materialize(per_score.repartitionByRange(n_parts, *[F.col(c) for c in g], F.col("_s"))
                       .withColumn("_bucket", F.spark_partition_id()), "auc-ranges")


def auc_of_counts(ranged: DataFrame, keys: Sequence[str], binned: bool = False) -> DataFrame:
    """(keys..., n, positives, auc) from a ``score_counts`` table; with ``binned`` each
    bucket's scores count as tied."""
    g = list(keys)
    totals = ranged.groupBy(*g, "_bucket").agg(F.sum("_pos").alias("_pb"), F.sum("_neg").alias("_nb"))
    before = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_neg_before", F.coalesce(F.sum("_nb").over(before), F.lit(0.0)))
    if binned:
        pairs = totals.withColumn("_u", F.col("_pb") * (F.col("_neg_before") + F.lit(0.5) * F.col("_nb")))
        u = pairs.groupBy(*g).agg(F.sum("_u").alias("_u"))
    else:
        inside = Window.partitionBy(*g, "_bucket").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
        ranked = (ranged.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(inside), F.lit(0.0)))
                  .join(totals.select(*g, "_bucket", "_neg_before"), [*g, "_bucket"]))
        u = (ranked.withColumn("_u", F.col("_pos") * (F.col("_neg_before") + F.col("_neg_below")
                                                      + F.lit(0.5) * F.col("_neg")))
             .groupBy(*g).agg(F.sum("_u").alias("_u")))
    sizes = ranged.groupBy(*g).agg(F.sum("_n").alias("n"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_q"))
    return (sizes.join(u, g, "left")
            .select(*g, F.col("n").cast("bigint").alias("n"), F.col("_p").cast("bigint").alias("positives"),
                    F.when((F.col("_p") > 0) & (F.col("_q") > 0),
                           F.col("_u") / (F.col("_p") * F.col("_q"))).alias("auc")))


def threshold_report(df: DataFrame, score: str, label: str = "y", threshold: float = 0.5,
                     by: Sequence[str] = ()) -> DataFrame:
    """(by..., n, tp, fp, tn, fn, accuracy, precision, recall, f1, auc, positives,
    mean_score) where the prediction is ``score > threshold``.

    Because the prediction is a function of the score, the confusion cells and the mean
    score are sums over the per-score counts that the AUC needs anyway, so the rows are
    read and aggregated once for everything.
    """
    g = list(by) if by else ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    ranged = score_counts(base, score, label, g)
    # A NULL score predicts 0, as the row-level rule does.
    above = F.coalesce(F.col("_s") > F.lit(threshold), F.lit(False))
    cells = ranged.groupBy(*g).agg(
        F.sum(F.when(above, F.col("_pos")).otherwise(0.0)).cast("bigint").alias("tp"),
        F.sum(F.when(above, F.col("_neg")).otherwise(0.0)).cast("bigint").alias("fp"),
        F.sum(F.when(~above, F.col("_neg")).otherwise(0.0)).cast("bigint").alias("tn"),
        F.sum(F.when(~above, F.col("_pos")).otherwise(0.0)).cast("bigint").alias("fn"),
        F.sum(F.col("_s") * F.col("_n")).alias("_score_sum"))
    auc = auc_of_counts(ranged, g)
    out = (with_ratios(auc.join(cells, g))
           .withColumn("mean_score", F.col("_score_sum") / F.col("n"))
           .select(*g, *METRIC_COLUMNS, "auc", "positives", "mean_score"))
    return out if by else one_row(out.drop("_all"))


def binary_report(df: DataFrame, label: str = "y", prediction: str = "prediction", score: str = "margin",
                  by: Sequence[str] = ()) -> DataFrame:
    """Confusion cells, ratios and exact AUC in one row per group."""
    keys = list(by) or ["_all"]
    base = df if by else df.withColumn("_all", F.lit(0))
    cells = confusion(base, label, prediction, keys)
    auc = roc_auc(base, score, label, keys).select(*keys, "auc")
    out = cells.join(auc, keys, "left").select(*by, *METRIC_COLUMNS, "auc")
    return out if by else one_row(out)
