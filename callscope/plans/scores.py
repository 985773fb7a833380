"""Quality of the bank's existing propensity models, from their stored scores.

A scored row is the latest score of a (contact, model version) pair -- latest scored_at,
ties to the larger score_id -- dropped when that score is NULL or its contact is unknown.
Its label and campaign come from the contact's latest delivered row. Prediction is 1 when
the score exceeds one half.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.columns import KEY, LABEL
from callscope.operators.metrics import METRIC_COLUMNS, confusion, roc_auc, score_counts, threshold_report
from callscope.operators.running import in_ranges, running_before
from callscope.sources.storage import materialize
from callscope.sources.tables import current_contacts, latest_rows, read_table

DEFAULT_VERSION = "resp_v2"
THRESHOLD = 0.5


def scored_rows(scores: DataFrame, contacts: DataFrame, model_version: str | None = None,
                contact_columns: Sequence[str] = ()) -> DataFrame:
    """(contact_id, model_version, score, y, campaign_id, prediction, *contact_columns) per
    scored pair; ``contact_columns`` are further columns of the contact's latest row.

    Both inputs are shuffled once on contact_id: the score side is hash-partitioned on
    contact_id before its per-pair window (a finer grouping that this partitioning already
    satisfies), and the contact side's latest-row window partitions on contact_id too, so
    the join reuses both partitionings instead of shuffling again.
    """
    if model_version is not None:
        scores = scores.filter(F.col("model_version") == F.lit(model_version))
    latest = latest_rows(scores.select(KEY, "model_version", "scored_at", "score_id", "score").repartition(KEY),
                         [KEY, "model_version"], [F.col("scored_at").desc(), F.col("score_id").desc()])
    extra = list(contact_columns)
    labels = (current_contacts(contacts.select(KEY, "loaded_at", LABEL, "campaign_id", *extra))
              .select(KEY, LABEL, "campaign_id", *extra))
    return (latest.filter(F.col("score").isNotNull()).join(labels, KEY)
            .withColumn("prediction", F.when(F.col("score") > F.lit(THRESHOLD), 1).otherwise(0))
            .select(KEY, "model_version", "score", LABEL, "campaign_id", "prediction", *extra))


def _scored(spark: SparkSession, folder: str, model_version: str | None,
            contact_columns: Sequence[str] = ()) -> DataFrame:
    return scored_rows(read_table(spark, folder, "campaign_scores"), read_table(spark, folder, "contacts"),
                       model_version, contact_columns)


def roc_auc_of_scores(spark: SparkSession, folder: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """n, positives and the exact ROC AUC (ties half) of one model version's scores."""
    return roc_auc(_scored(spark, folder, model_version), "score", LABEL)


def roc_auc_binned(spark: SparkSession, folder: str, model_version: str = DEFAULT_VERSION,
                   bins: int = 1000) -> DataFrame:
    """n, positives and the ROC AUC with consecutive scores grouped into at most ``bins`` bins."""
    return roc_auc(_scored(spark, folder, model_version), "score", LABEL, bins=bins)


def confusion_counts(spark: SparkSession, folder: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """tp, fp, tn, fn of one model version at threshold one half."""
    return confusion(_scored(spark, folder, model_version)).select("tp", "fp", "tn", "fn")


def accuracy(spark: SparkSession, folder: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """(tp + tn) / n of one model version."""
    return confusion(_scored(spark, folder, model_version)).select("accuracy")


def precision(spark: SparkSession, folder: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """tp / (tp + fp) of one model version; NULL when nothing is predicted positive."""
    return confusion(_scored(spark, folder, model_version)).select("precision")


def recall(spark: SparkSession, folder: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """tp / (tp + fn) of one model version; NULL without positives."""
    return confusion(_scored(spark, folder, model_version)).select("recall")


def f1_score(spark: SparkSession, folder: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """Positive-class F1 of one model version."""
    return confusion(_scored(spark, folder, model_version)).select("f1")


def classification_metrics(spark: SparkSession, folder: str, model_version: str = DEFAULT_VERSION) -> DataFrame:
    """All quality figures of one model version in one row."""
    return (threshold_report(_scored(spark, folder, model_version), "score", LABEL, THRESHOLD)
            .select(*METRIC_COLUMNS, "auc"))


def evaluate_scores_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """All quality figures of every model version, one row per version."""
    return (threshold_report(_scored(spark, folder, None), "score", LABEL, THRESHOLD, by=["model_version"])
            .select("model_version", *METRIC_COLUMNS, "auc"))


def metrics_by_campaign(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and AUC per (model version, campaign).

    A campaign can hold a large share of all contacts; counts and AUC come from one
    per-score partial aggregate of the scored rows, and the AUC never gathers a group's
    scores in one task, so a hot campaign costs no more than its share of rows.
    """
    keys = ["model_version", "campaign_id"]
    report = threshold_report(_scored(spark, folder, None), "score", LABEL, THRESHOLD, by=keys)
    return report.select(*keys, "n", "positives", "tp", "fp", "tn", "fn", "auc")


def campaign_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking and calibration of every model version per campaign and calendar month.

    One row per (model_version, campaign_id, month) with a scored row, month being the first
    day of the month of the contact's latest ``contacted_at``: n, positives, the mean score,
    the subscription rate, the calibration gap (mean score minus rate; positive when the
    model over-promises) and the exact AUC. Read over the months, it shows when a model
    stops ranking well or drifts away from the observed rate in some campaign.

    Counts, means and AUC all come from one per-score partial aggregate of the scored rows,
    and the AUC is the distributed one, so the campaign holding a large share of contacts
    costs no more than its share of rows.
    """
    rows = (_scored(spark, folder, None, contact_columns=("contacted_at",))
            .withColumn("month", F.trunc(F.col("contacted_at"), "month")))
    keys = ["model_version", "campaign_id", "month"]
    report = threshold_report(rows, "score", LABEL, THRESHOLD, by=keys)
    rate = F.col("positives") / F.col("n")
    return report.select(*keys, "n", "positives", "mean_score", rate.alias("subscription_rate"),
                         (F.col("mean_score") - rate).alias("calibration_gap"), "auc")


def gain_table(scored: DataFrame, group: str, score: str, key: str, label: str = LABEL, parts: int = 10,
               partitions: int | None = None) -> DataFrame:
    """What calling only the best-scored rows of each ``group`` would reach.

    Rows are ranked by descending score, ties by ``key``, and cut into ``parts`` of equal size. Per
    group and part: n, positives, min_score, rate, lift (rate over the group's rate) and captured
    (share of the group's positives in this part and the better ones). A group is ranked over many
    tasks, so it may hold any share of the rows.
    """
    order = [F.col("score").desc(), F.col("key")]
    rows = scored.select(F.col(group).alias("group"), F.col(score).alias("score"), F.col(key).alias("key"),
                         (F.col(label) == 1).cast("long").alias("positives"), F.lit(1).cast("long").alias("n"))
    ranged = in_ranges(rows, ["group"], order, partitions)
    sizes = ranged.groupBy("group").agg(F.sum("n").alias("all_n"), F.sum("positives").alias("all_positives"))
    part = F.expr(f"cast(n_before * {parts} div all_n + 1 as int)")
    table = (running_before(ranged, ["group"], order, ["n"]).join(sizes, "group").withColumn("part", part)
             .groupBy("group", "part", "all_n", "all_positives")
             .agg(F.sum("n").alias("n"), F.sum("positives").alias("positives"), F.min("score").alias("min_score")))
    so_far = F.sum("positives").over(Window.partitionBy("group").orderBy("part"))
    rate = F.col("positives") / F.col("n")
    return table.select(F.col("group").alias(group), "part", "n", "positives", "min_score", rate.alias("rate"),
                        F.try_divide(rate, F.col("all_positives") / F.col("all_n")).alias("lift"),
                        F.try_divide(so_far, "all_positives").alias("captured"))


def score_gain_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version and tenth of its contacts, best scores first: how many subscriptions the
    bank reaches by calling only these, to decide how deep to call."""
    return gain_table(_scored(spark, folder, None), "model_version", "score", KEY).withColumnRenamed("part", "tenth")


def calibration(scored: DataFrame, group: str, score: str, label: str = LABEL, partitions: int | None = None) -> DataFrame:
    """(group, min_score, max_score, n, positives, probability): the rising step function of the
    score that is closest to the labels by squared error, one row per step.

    Each range of scores is pooled by a task of its own, and then what is left of all ranges. N rows
    leave at most about N^(2/3) steps, whose shares all differ, and mostly far fewer.
    """
    ranged = score_counts(scored, score, label, [group], partitions)
    steps = ranged.select(F.col(group).alias("group"), "_bucket", F.col("_s").alias("low"), F.col("_s").alias("high"),
                          F.col("_n").alias("n"), F.col("_pos").cast("long").alias("positives"))
    schema = f"group {scored.schema[group].dataType.simpleString()}, low double, high double, n long, positives long"

    def pool(rows: pd.DataFrame) -> pd.DataFrame:
        """Merge neighbouring ranges, in order, until the share of positives rises from each to the next."""
        kept: list[list] = []
        for group, low, high, n, positives in rows.sort_values("low")[["group", "low", "high", "n", "positives"]].itertuples(index=False):
            kept.append([group, low, high, int(n), int(positives)])
            while len(kept) > 1 and kept[-2][4] * kept[-1][3] >= kept[-1][4] * kept[-2][3]:
                _, _, high, n, positives = kept.pop()
                kept[-1][2:] = [high, kept[-1][3] + n, kept[-1][4] + positives]
        return pd.DataFrame(kept, columns=["group", "low", "high", "n", "positives"])

    steps = steps.groupBy("group", "_bucket").applyInPandas(pool, schema).groupBy("group").applyInPandas(pool, schema)
    return steps.select(F.col("group").alias(group), F.col("low").alias("min_score"), F.col("high").alias("max_score"), "n", "positives",
                        (F.col("positives") / F.col("n")).alias("probability"))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """What each model version's scores mean: the share of subscriptions per range of scores, rising
    from range to range, to forecast how many subscriptions a list of contacts will bring."""
    return calibration(_scored(spark, folder, None), "model_version", "score")


def compare_areas(scored: DataFrame, version: str, score: str, key: str, label: str = LABEL, partitions: int | None = None) -> DataFrame:
    """AUC of every version with a 95% interval, and of every two versions on the rows that both scored.

    Returns (version, other, n, positives, auc, other_auc, value, low, high); ``other`` is NULL where a
    version stands alone. The interval follows from how much the places of single positives among the
    negatives vary, and the other way round. For two versions it is the places' differences that count,
    since both see the same rows. Places come from running counts per distinct score, so no two rows are compared.
    """
    # A version compared with itself stands for the version alone.
    found = scored.groupBy(F.col(key).alias("key"), (F.col(label) == 1).alias("positive")).agg(
        F.collect_list(F.struct(F.col(version).alias("name"), F.col(score).alias("score"))).alias("all"))
    sides = found.selectExpr("key", "positive", """inline(flatten(flatten(transform(all, a -> transform(
        filter(all, b -> b.name >= a.name), b -> filter(array(struct(a.name as one, b.name as two, 0 as side, a.score as score),
                                                             struct(a.name as one, b.name as two, 1 as side, b.score as score)),
                                                       x -> a.name < b.name or x.side = 0))))))""")
    sides = materialize(sides, "compared-scores")
    groups = ["one", "two", "side"]
    counts = sides.groupBy(*groups, "score").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("q"))
    ranged = in_ranges(counts, groups, [F.col("score")], partitions)
    totals = ranged.groupBy(*groups).agg(F.sum("p").alias("all_p"), F.sum("q").alias("all_q"))
    places = running_before(ranged, groups, [F.col("score")], ["p", "q"]).join(totals, groups).select(
        *groups, "score", F.try_divide(F.col("q_before") + F.col("q") / 2, "all_q").alias("of_positive"),
        F.try_divide(F.col("all_p") - F.col("p_before") - F.col("p") / 2, "all_p").alias("of_negative"))
    placed = sides.join(places, [*groups, "score"]).withColumn("place", F.when(F.col("positive"), F.col("of_positive")).otherwise(F.col("of_negative")))
    rows = placed.groupBy("one", "two", "key", "positive").agg(*[F.max(F.when(F.col("side") == side, F.col("place"))).alias(f"place{side}") for side in (0, 1)])
    difference, positive = F.col("place0") - F.coalesce("place1", F.lit(0.0)), F.col("positive")
    report = rows.groupBy("one", "two").agg(
        F.count("*").alias("n"), F.count_if(positive).alias("positives"), F.avg(F.when(positive, F.col("place0"))).alias("auc"),
        F.avg(F.when(positive, F.col("place1"))).alias("other_auc"), F.avg(F.when(positive, difference)).alias("value"),
        F.var_samp(F.when(positive, difference)).alias("vp"), F.var_samp(F.when(~positive, difference)).alias("vq"))
    reach = 1.96 * F.sqrt(F.try_divide("vp", "positives") + F.try_divide("vq", F.col("n") - F.col("positives")))
    return report.select(F.col("one").alias(version), F.when(F.col("one") != F.col("two"), F.col("two")).alias("other"), "n", "positives", "auc",
                         "other_auc", "value", (F.col("value") - reach).alias("low"), (F.col("value") + reach).alias("high"))


def auc_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How sure each model version's AUC is, and whether two versions differ on the contacts that both
    scored, to decide whether one may replace the other."""
    return compare_areas(_scored(spark, folder, None), "model_version", "score", KEY)
