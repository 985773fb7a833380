"""The classifiers on any table: name the roles of its columns and keep what was fitted.

    flow, predictions = fit_table(rows, Roles("id", "bought", numeric=("age", "visits"), categorical=("city",)))
    evaluate(predictions).show()
    flow.score(new_rows)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.columns import CATEGORICAL, KEY, LABEL, MODEL_FEATURES, NUMERIC, POLICY_ORDER, SENTINEL, SENTINEL_THRESHOLD
from callscope.concurrency import in_parallel
from callscope.functions.expressions import col
from callscope.operators.clean import Cleaning, fit_cleaning
from callscope.operators.features import MinMaxScaling, fit_min_max, keyed_split
from callscope.operators.metrics import METRIC_COLUMNS
from callscope.operators.models import LinearModel
from callscope.plans.training import evaluate, fit
from callscope.sources.storage import materialize


@dataclass(frozen=True)
class Roles:
    """What the columns of a table are for.

    ``label`` holds 0 or 1. ``numeric`` columns have gaps filled with their mean, ``categorical`` ones
    with their most frequent value. ``features`` are the model's inputs, by default all ``numeric``
    columns. ``sentinel`` marks missing answers in the ``answers`` columns, by default the
    categorical ones: taken in this order, rows with it are dropped where it occurs less than
    ``threshold`` times in a column, else it is replaced by the most frequent value.
    """

    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    features: tuple[str, ...] = ()
    answers: tuple[str, ...] | None = None
    sentinel: str = SENTINEL
    threshold: int = SENTINEL_THRESHOLD

    def inputs(self) -> tuple[str, ...]:
        return self.features or self.numeric

    def used(self) -> list[str]:
        """All columns that have a role, each once."""
        return list(dict.fromkeys([self.key, self.label, *self.numeric, *self.categorical, *self.inputs(), *(self.answers or ())]))


#: The roles of the bank's own contacts.
CONTACT_ROLES = Roles(KEY, LABEL, NUMERIC, CATEGORICAL, MODEL_FEATURES, POLICY_ORDER)


@dataclass(frozen=True)
class FittedFlow:
    """Fitted cleaning, scaling and weights: plain values, so a flow can be pickled and kept."""

    roles: Roles
    cleaning: Cleaning
    scaling: MinMaxScaling
    model: LinearModel

    def score(self, rows: DataFrame, *keep: str) -> DataFrame:
        """Key, the columns to ``keep``, margin, probability (logistic only) and prediction of new rows,
        which need no label. Rows that the cleaning drops have no score."""
        scored = self.model.score(self.scaling.transform(self.cleaning.transform(rows)))
        extra = ["probability"] if self.model.kind == "logistic" else []
        return scored.select(*map(col, (self.roles.key, *keep)), "margin", *extra, "prediction")


def learn_cleaning(rows: DataFrame, roles: Roles, kind: str) -> Cleaning:
    """The cleaning recipe for a table; the SVM has outliers replaced last."""
    if kind not in ("logistic", "svm"):
        raise ValueError(f"kind must be 'logistic' or 'svm', not {kind!r}")
    answers = roles.categorical if roles.answers is None else roles.answers
    return fit_cleaning(rows, kind == "svm", roles.numeric, roles.categorical, answers, roles.sentinel, roles.threshold)


def learn(rows: DataFrame, roles: Roles, kind: str = "logistic") -> tuple[FittedFlow, int]:
    """Learn cleaning, scaling and model from the same rows. Also returns how many are left after cleaning.

    ``rows`` are read several times, so pass a stored table. If none are left, the model has no
    weights and scores all rows alike.
    """
    cleaning = learn_cleaning(rows, roles, kind)
    cleaned = materialize(cleaning.transform(rows).select(*map(col, dict.fromkeys([roles.label, *roles.inputs()]))), "own-cleaned")
    scaling, n = fit_min_max(cleaned, roles.inputs()), cleaned.count()
    labelled = scaling.transform(cleaned).withColumn(LABEL, col(roles.label).cast("int"))
    return FittedFlow(roles, cleaning, scaling, fit(kind, labelled) if n else LinearModel(0.0, (), kind)), n


def labelled_rows(rows: DataFrame, roles: Roles) -> DataFrame:
    """The columns with a role of all rows with a label, written once."""
    return materialize(rows.select(*map(col, roles.used())).where(col(roles.label).isNotNull()), "own-table")


def train_and_test(cleaned: DataFrame, roles: Roles, kind: str) -> tuple[MinMaxScaling, LinearModel, DataFrame]:
    """Scale all rows, train on 70% of the keys and score the others."""
    scaling = fit_min_max(cleaned, roles.inputs())
    split = keyed_split(cleaned, col(roles.key).cast("string")).select(
        col(roles.key), col(roles.label).cast("int").alias(LABEL), scaling.expression().alias("scaled_features"), "split")
    split = materialize(split, "own-model-input")
    model = fit(kind, split.where("split = 'train'"))
    return scaling, model, model.score(split.where("split = 'test'")).drop("scaled_features", "split")


def fit_table(rows: DataFrame, roles: Roles, kind: str = "logistic") -> tuple[FittedFlow, DataFrame]:
    """Clean ``rows``, train on 70% of their keys and score the others.

    ``kind`` is 'logistic' or 'svm'; the SVM has outliers replaced first. Returns the fitted flow
    and the scored test rows (key, y, margin, probability for logistic, prediction), which
    ``training.evaluate`` sums up. Rows without a label are left out.
    """
    rows = labelled_rows(rows, roles)
    cleaning = learn_cleaning(rows, roles, kind)
    scaling, model, scored = train_and_test(cleaning.transform(rows), roles, kind)
    return FittedFlow(roles, cleaning, scaling, model), scored


def compare_on_table(rows: DataFrame, roles: Roles) -> DataFrame:
    """Quality of both classifiers on the same test rows of a table, one row per model.

    The table is cleaned once; the SVM's rows then have their outliers replaced.
    """
    rows = labelled_rows(rows, roles)
    cleaning = learn_cleaning(rows, roles, "svm")
    cleaned = materialize(cleaning.transform(rows, with_outliers=False), "own-cleaned")

    def report(kind: str, table: DataFrame) -> DataFrame:
        scored = train_and_test(table, roles, kind)[2]
        return materialize(evaluate(scored).select(F.lit(kind).alias("model"), *METRIC_COLUMNS, "auc"), f"own-{kind}-report")

    logistic, svm = in_parallel(lambda: report("logistic", cleaned), lambda: report("svm", cleaning.outliers.transform(cleaned)))
    return logistic.union(svm)
