"""Fitted flows as a small table, so that later jobs score contacts without training.

A saved model is one row per term: the intercept's weight, and for each feature what fills a gap,
which values count as outliers and what replaces them, the range it is scaled by, and its weight.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.columns import MODEL_FEATURES
from callscope.concurrency import in_parallel
from callscope.operators.clean import Cleaning, MeanFill, ModeFill, OutlierReplace, SentinelPolicy
from callscope.operators.features import MinMaxScaling
from callscope.operators.models import LinearModel
from callscope.plans.own_tables import CONTACT_ROLES, FittedFlow
from callscope.plans.preparation import RECIPE_COLUMNS, Prepared, contacts, current_of
from callscope.plans.training import fit, model_inputs
from callscope.sources.storage import job_folder, read_or_empty

TERMS_DDL = ("model string, term string, fill double, lower double, upper double, replacement double, "
             "minimum double, maximum double, weight double")
INTERCEPT = "intercept"


def fit_models(rows: DataFrame) -> DataFrame:
    """The terms of both flows, fitted on contact ``rows`` as delivered."""
    def terms(kind: str, prepared: Prepared) -> list[tuple]:
        model = fit(kind, prepared.model_input.filter(F.col("split") == "train"))
        out = [(kind, INTERCEPT, *[None] * 6, model.intercept)]
        for i, c in enumerate(MODEL_FEATURES):
            mean, _, lower, upper = prepared.cleaning.outliers.stats[c] if kind == "svm" else [None] * 4
            out.append((kind, c, prepared.cleaning.mean_fill.means[c], lower, upper, mean,
                        prepared.scaling.minimum[i], prepared.scaling.maximum[i], model.weights[i]))
        return out

    flows = model_inputs(current_of(rows, RECIPE_COLUMNS))
    found = in_parallel(*(lambda item=item: terms(*item) for item in flows.items()))
    return rows.sparkSession.createDataFrame([row for part in found for row in part], TERMS_DDL)


def save_models(terms: DataFrame, path: str) -> None:
    """Keep ``terms`` at ``path``. They are one file, so readers see either all of them or still the
    models saved before."""
    terms.withColumn("saved_ns", F.lit(time.time_ns())).coalesce(1).write.mode("append").parquet(path)


def saved_models(spark: SparkSession, path: str) -> DataFrame:
    """The terms saved last at ``path``; no rows if there are none."""
    saved = read_or_empty(spark, path, f"{TERMS_DDL}, saved_ns long")
    return saved.join(F.broadcast(saved.agg(F.max("saved_ns").alias("saved_ns"))), "saved_ns").drop("saved_ns")


def load_flow(terms: DataFrame, kind: str = "logistic") -> FittedFlow:
    """A flow that scores any contacts from saved ``terms``. It fills gaps but drops no rows."""
    found = {r["term"]: r for r in terms.filter(F.col("model") == kind).collect()}
    if not found:
        raise LookupError(f"no saved model of kind {kind!r}")
    rows = [found[c] for c in MODEL_FEATURES]
    replaced = {r["term"]: (r["replacement"], r["upper"] - r["replacement"], r["lower"], r["upper"]) for r in rows if r["upper"] is not None}
    cleaning = Cleaning(MeanFill({r["term"]: r["fill"] for r in rows}), ModeFill({}), SentinelPolicy([]), OutlierReplace(replaced))
    scaling = MinMaxScaling(MODEL_FEATURES, tuple(r["minimum"] for r in rows), tuple(r["maximum"] for r in rows))
    return FittedFlow(CONTACT_ROLES, cleaning, scaling, LinearModel(found[INTERCEPT]["weight"], tuple(r["weight"] for r in rows), kind))


def models_path(spark: SparkSession, folder: str) -> str:
    """Where the models fitted on the tables of ``folder`` are kept by default."""
    return job_folder(spark, f"fit_reusable_models/{hashlib.md5(folder.encode()).hexdigest()[:12]}")


def fit_reusable_models(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Fit the logistic and the SVM flow, save them and return what was saved."""
    path = output or models_path(spark, folder)
    save_models(fit_models(contacts(spark, folder)), path)
    return saved_models(spark, path)
