"""Jobs that test how a classifier is chosen and how often it has to be trained again."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.columns import KEY, LABEL, MODEL_FEATURES
from callscope.concurrency import in_parallel
from callscope.functions.expressions import col, long_form
from callscope.operators.known_history import known_periods
from callscope.operators.metrics import binary_report, roc_auc
from callscope.operators.models import LinearModel, fit_logistic, fit_svm
from callscope.operators.running import in_ranges, running_before
from callscope.plans.contacts import read_csv
from callscope.plans.own_tables import CONTACT_ROLES, Roles, compare_on_table, learn
from callscope.plans.preparation import RECIPE_COLUMNS, contacts, current
from callscope.plans.training import model_inputs
from callscope.sources.storage import materialize
from callscope.sources.tables import current_contacts, latest_rows, read_table

QUARTERS = tuple(datetime(2023, month, 1, tzinfo=timezone.utc) for month in (1, 4, 7, 10))
COUNTS = ("n", "tp", "fp", "tn", "fn")
#: Model type and L2 penalty, in the order that decides ties.
CANDIDATES = (("logistic", 0.0), ("logistic", 0.01), ("svm", 0.01), ("svm", 0.1))
FOLDS = 3
SCORE_VERSIONS = ("resp_v1", "resp_v2", "resp_v3_shadow")
SCORE_ROLES = Roles(KEY, LABEL, numeric=SCORE_VERSIONS, categorical=("contact",), answers=("job", "contact"))


def retraining_backtest(spark: SparkSession, folder: str, starts: Sequence[datetime] = QUARTERS, months: int = 3) -> DataFrame:
    """Quality of the logistic model if it is trained anew at each of ``starts`` on what was known by
    then, and used for the calls of the following ``months``.

    One row per start: quarter, train_n and n (training and test rows left after cleaning), the
    confusion cells and the AUC. Rows delivered after a start never change its model.
    """
    rows = contacts(spark, folder).select(*map(col, dict.fromkeys([*CONTACT_ROLES.used(), "contacted_at", "loaded_at"])))
    # One shuffle tells for every row when it was the newest one known; each start then only filters.
    periods = materialize(known_periods(rows, KEY, "contacted_at", "loaded_at"), "known-contacts")

    def test(start: datetime) -> tuple[int, DataFrame]:
        years, month = divmod(start.month - 1 + months, 12)
        at, end = F.lit(start), F.lit(start.replace(year=start.year + years, month=month + 1))
        flow, train_n = learn(periods.filter((F.col("since") < at) & (F.col("until").isNull() | (F.col("until") >= at))), CONTACT_ROLES)
        calls = periods.filter(F.col("until").isNull() & (F.col("contacted_at") >= at) & (F.col("contacted_at") < end))
        return train_n, flow.score(calls, LABEL).withColumn("quarter", F.lit(start.date()))

    tested = in_parallel(*(lambda start=start: test(start) for start in starts))
    scored = materialize(reduce(DataFrame.union, [predictions for _, predictions in tested]), "backtest-predictions")
    trained = spark.createDataFrame([(start.date(), n) for start, (n, _) in zip(starts, tested)], "quarter date, train_n bigint")
    report = trained.join(binary_report(scored, by=["quarter"]), "quarter", "left")
    return report.select("quarter", "train_n", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNTS], "auc")


def select_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Compare model types and penalties by cross-validation and test the best one.

    The training rows fall into three folds by their key. A candidate's auc is the mean over the
    folds, each scored by a model of the other two. The test rows play no part in the choice; only the
    chosen candidate, trained on all training rows, is measured on them.
    """
    def fitted(kind: str, penalty: float, train: DataFrame) -> LinearModel:
        return (fit_logistic if kind == "logistic" else fit_svm)(train, reg_param=penalty)

    rows = {kind: prepared.model_input.withColumn("fold", F.col("bucket") % FOLDS) for kind, prepared in model_inputs(current(spark, folder, RECIPE_COLUMNS)).items()}
    train, test = ({kind: table.filter(F.col("split") == part) for kind, table in rows.items()} for part in ("train", "test"))

    def validated(place: int, fold: int) -> DataFrame:
        kind, penalty = CANDIDATES[place]
        model = fitted(kind, penalty, train[kind].filter(F.col("fold") != fold))
        held_out = train[kind].filter(F.col("fold") == fold)
        return held_out.select(F.lit(place).alias("place"), "fold", LABEL, model.margin(F.col("scaled_features")).alias("margin"))

    runs = in_parallel(*(lambda place=place, fold=fold: validated(place, fold) for place in range(len(CANDIDATES)) for fold in range(FOLDS)))
    areas = roc_auc(reduce(DataFrame.union, runs), "margin", LABEL, ["place", "fold"]).groupBy("place").agg(
        F.sum("n").alias("n"), F.when(F.count("auc") == FOLDS, F.avg("auc")).alias("auc"))
    found = {r["place"]: (r["n"], r["auc"]) for r in areas.collect()}
    table = [(*candidate, *found.get(place, (0, None))) for place, candidate in enumerate(CANDIDATES)]
    best = max(range(len(table)), key=lambda i: (table[i][3] is not None, table[i][3] or 0.0, -i))
    kind, penalty = CANDIDATES[best]
    test_auc = roc_auc(fitted(kind, penalty, train[kind]).score(test[kind]), "margin").first()["auc"]
    return spark.createDataFrame([(*row, i == best, test_auc if i == best else None) for i, row in enumerate(table)],
                                 "model string, penalty double, n bigint, auc double, chosen boolean, test_auc double")


def contact_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current contacts that any model has scored, with each version's latest score as a column of its own."""
    scores = latest_rows(read_table(spark, folder, "campaign_scores").repartition(KEY), [KEY, "model_version"],
                         [F.col("scored_at").desc(), F.col("score_id").desc()])
    wide = scores.groupBy(KEY).agg(*[F.max(F.when(F.col("model_version") == v, F.col("score"))).alias(v) for v in SCORE_VERSIONS])
    people = current_contacts(contacts(spark, folder).select(KEY, "loaded_at", "job", "contact", LABEL)).drop("loaded_at")
    return people.join(wide, KEY)


def table_classifier_workflow(spark: SparkSession, folder: str, rows: DataFrame | str | None = None, roles: Roles = SCORE_ROLES) -> DataFrame:
    """Train and test both classifiers on any table whose column roles are named; one row per model.

    ``rows`` is a table, or the path of CSV files with a header. By default the bank's own model
    scores are the inputs, which shows what blending them would bring.
    """
    if isinstance(rows, str):
        rows = read_csv(spark, rows)
    return compare_on_table(contact_scores(spark, folder) if rows is None else rows, roles)


def month_drift(rows: DataFrame, features: Sequence[str], time: str, start: datetime, partitions: int | None = None) -> DataFrame:
    """How far each month's values from ``start`` on lie from the values before it, per feature.

    Returns (feature, month, n, train_n, null_rate, train_null_rate, distance). The distance is the
    greatest one between the two cumulative distributions (Kolmogorov-Smirnov). A month's distribution
    only changes at its own values, so it is enough to look up there how many earlier values are
    smaller, or not larger: running counts of distinct values, joined by value.
    """
    month = F.when(col(time) >= F.lit(start), F.trunc(time, "month"))
    counts = (long_form(rows.select(month.alias("month"), *map(col, features)), features, ["month"], "feature", cast="double")
              .groupBy("feature", "month", "value").agg(F.count("*").alias("n")))
    counts = materialize(counts, "value-counts")
    sizes = counts.groupBy("feature", "month").agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("n"))
    before = sizes.filter("month is null").select("feature", F.col("rows").alias("train_rows"), F.col("n").alias("train_n"))
    sizes = sizes.filter("month is not null").join(before, "feature", "left").fillna(0, ["train_rows", "train_n"])

    by_value, filled = [F.col("value")], counts.filter("value is not null")
    # Values that only occur in later months have no earlier rows, but a place among them.
    earlier = filled.groupBy("feature", "value").agg(F.sum(F.when(F.col("month").isNull(), F.col("n")).otherwise(0)).alias("train"))
    earlier = running_before(in_ranges(earlier, ["feature"], by_value, partitions), ["feature"], by_value, ["train"])
    months = in_ranges(filled.filter("month is not null"), ["feature", "month"], by_value, partitions)
    met = running_before(months.withColumnRenamed("n", "own"), ["feature", "month"], by_value, ["own"]).join(earlier, ["feature", "value"]).join(sizes, ["feature", "month"])
    below = F.abs(F.col("own_before") / F.col("n") - F.try_divide("train_before", "train_n"))
    reached = F.abs((F.col("own_before") + F.col("own")) / F.col("n") - F.try_divide(F.col("train_before") + F.col("train"), "train_n"))
    furthest = met.groupBy("feature", "month").agg(F.max(F.greatest(below, reached)).alias("distance"))
    null_rate = lambda n, rows: (1 - F.try_divide(n, rows)).alias("train_null_rate" if n.startswith("train") else "null_rate")
    return sizes.join(furthest, ["feature", "month"], "left").select(
        "feature", "month", "n", "train_n", null_rate("n", "rows"), null_rate("train_n", "train_rows"), "distance")


def feature_drift(spark: SparkSession, folder: str, start: datetime = QUARTERS[0]) -> DataFrame:
    """How far each month's model inputs have moved from those of the calls before ``start``, to see
    when the models need training again."""
    rows = current_contacts(contacts(spark, folder).select(KEY, "loaded_at", "contacted_at", *MODEL_FEATURES))
    return month_drift(rows, MODEL_FEATURES, "contacted_at", start)
