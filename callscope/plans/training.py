"""Training, scoring and evaluation flows of the two classifiers.

Both flows share one preparation: current contacts, cleaning, seven min-max scaled
features and the keyed 70/30 split. The logistic flow also profiles the cleaned table and
exports the prepared rows; the SVM flow first replaces outliers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.columns import CATEGORICAL, KEY, LABEL, MODEL_FEATURES
from callscope.functions.expressions import col
from callscope.operators.clean import fit_cleaning
from callscope.operators.features import MinMaxScaling, fit_category_codes, fit_min_max, keyed_split
from callscope.operators.metrics import METRIC_COLUMNS, binary_report
from callscope.operators.models import LinearModel, fit_logistic, fit_svm
from callscope.concurrency import in_parallel
from callscope.plans.preparation import RECIPE_COLUMNS, Prepared, current, export_prepared, model_input, prepare, prepared_contacts
from callscope.sources.storage import job_folder, materialize, publish

DEFAULT_INTERCEPT = -2.0
DEFAULT_WEIGHTS = (10.0, -1.0, 0.5, 0.5, 0.0, -2.0, -1.5)


def fit(kind: str, train: DataFrame) -> LinearModel:
    """Logistic regression (unpenalized) or the linear SVM (hinge, L2 0.1, 10 iterations)."""
    return fit_logistic(train) if kind == "logistic" else fit_svm(train)


def test_predictions(prepared: Prepared, kind: str, keys: Sequence[str] = (KEY,),
                     output: str | None = None) -> tuple[DataFrame, LinearModel]:
    """Fit on the training rows of the model input and score its test rows.

    The scored rows are written once -- as a new version under ``output`` when given, else
    to a fresh workspace folder -- and returned read back, so evaluation never rescores.
    """
    table = prepared.model_input
    model = fit(kind, table.filter(F.col("split") == "train"))
    scored = model.score(table.filter(F.col("split") == "test"))
    extra = ["probability"] if kind == "logistic" else []
    scored = scored.select(*keys, LABEL, "margin", *extra, "prediction")
    if output is None:
        return materialize(scored, f"{kind}-predictions"), model
    return scored.sparkSession.read.parquet(publish(scored, output)), model


def evaluate(predictions: DataFrame) -> DataFrame:
    """One row: n, confusion cells, ratios and the exact AUC of the margin."""
    return binary_report(predictions, LABEL, "prediction", "margin")


def profile_and_export(spark: SparkSession, folder: str, prepared: Prepared, name: str) -> None:
    """The logistic flow's side outputs: profiles of the cleaned rows and the CSV export."""
    from callscope.plans.profiles import profile_tables
    root, codes = job_folder(spark, name), fit_category_codes(prepared.cleaned, CATEGORICAL)
    in_parallel(lambda: publish(profile_tables(prepared.cleaned, codes), f"{root}/profiles"),
                lambda: export_prepared(prepared_contacts(spark, folder, prepared, codes), f"{root}/prepared_csv"))


def run_flow(spark: SparkSession, folder: str, prepared: Prepared, kind: str, name: str, side_outputs: bool) -> DataFrame:
    """Train, score and evaluate; the side outputs (when asked) run alongside."""
    output = f"{job_folder(spark, name)}/test_predictions"

    def model_branch() -> DataFrame:
        predictions, _ = test_predictions(prepared, kind, output=output)
        return materialize(evaluate(predictions), f"{kind}-report")

    tasks = [model_branch] + ([lambda: profile_and_export(spark, folder, prepared, name)] if side_outputs else [])
    return in_parallel(*tasks)[0]


def logistic_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, scale, train logistic regression on the keyed 70% and report test quality.

    Side outputs under the job folder: profiles, the prepared-table CSV export and the
    scored test rows.
    """
    return run_flow(spark, folder, prepare(spark, folder), "logistic", "logistic_workflow", side_outputs=True)


def svm_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, replace outliers, scale, train the linear SVM on the keyed 70%, report test quality."""
    return run_flow(spark, folder, prepare(spark, folder, outliers=True), "svm", "svm_workflow", side_outputs=False)


def model_inputs(rows: DataFrame) -> dict[str, Prepared]:
    """What the 'logistic' and the 'svm' flow train on, from one cleaning of the current contacts ``rows``.

    The cleaned rows are written once. The SVM's differ only in their outliers, which each reader replaces,
    and one pass finds the bounds of both flows' features.
    """
    cleaning = fit_cleaning(rows, outliers=True)
    base = materialize(cleaning.transform(rows, with_outliers=False), "cleaned-contacts")
    kept = {f"{c} with outliers": col(c) for c in MODEL_FEATURES}
    bounds = fit_min_max(cleaning.outliers.transform(base.withColumns(kept)), [*kept, *MODEL_FEATURES])

    def prepared(cleaned: DataFrame, part: slice) -> Prepared:
        scaling = MinMaxScaling(MODEL_FEATURES, bounds.minimum[part], bounds.maximum[part])
        return Prepared(cleaned, cleaning, scaling, model_input(cleaned, scaling=scaling)[0])

    n = len(MODEL_FEATURES)
    return dict(zip(("logistic", "svm"), in_parallel(
        lambda: prepared(base, slice(n)), lambda: prepared(cleaning.outliers.transform(base), slice(n, None)))))


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Both flows on one read of contacts and the same keyed split: one row per model."""
    def flow(kind: str, prepared: Prepared) -> DataFrame:
        predictions, _ = test_predictions(prepared, kind)
        return materialize(evaluate(predictions).select(F.lit(kind).alias("model"), *METRIC_COLUMNS, "auc"),
                           f"{kind}-report")

    logistic, svm = in_parallel(*(lambda item=item: flow(*item) for item in model_inputs(current(spark, folder, RECIPE_COLUMNS)).items()))
    return logistic.unionByName(svm)


def fit_on_train(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """A flow whose every statistic is learned from training rows only, then applied to all.

    The keyed split comes first; means, modes, placeholder decisions and replacements,
    outlier bounds (SVM) and scaling bounds are fitted on the training rows; a dropping
    decision drops rows from both sets; scaled test values may leave [0, 1].
    """
    rows = keyed_split(current(spark, folder, RECIPE_COLUMNS), F.col(KEY).cast("string"))
    train_rows = rows.filter(F.col("split") == "train")
    cleaning = fit_cleaning(train_rows, outliers=(kind == "svm"))
    cleaned = materialize(cleaning.transform(rows), "cleaned-contacts")
    scaling = fit_min_max(cleaned.filter(F.col("split") == "train"), MODEL_FEATURES)
    prepared = Prepared(cleaned, cleaning, scaling)
    prepared.model_input, _ = model_input(cleaned, scaling=scaling)
    predictions, _ = test_predictions(prepared, kind)
    return evaluate(predictions)


def logistic_fit_on_train(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic flow with preparation learned from the training rows only."""
    return fit_on_train(spark, folder, "logistic")


def svm_fit_on_train(spark: SparkSession, folder: str) -> DataFrame:
    """The SVM flow with preparation (outlier bounds included) learned from training rows only."""
    return fit_on_train(spark, folder, "svm")


def train_logistic(spark: SparkSession, folder: str) -> DataFrame:
    """(term, weight) of the logistic regression fitted on the keyed training rows."""
    prepared = prepare(spark, folder)
    model = fit_logistic(prepared.model_input.filter(F.col("split") == "train"))
    return model.terms(spark, MODEL_FEATURES)


def train_svm(spark: SparkSession, folder: str) -> DataFrame:
    """(term, weight) of the linear SVM fitted on the keyed training rows (outliers replaced)."""
    prepared = prepare(spark, folder, outliers=True)
    model = fit_svm(prepared.model_input.filter(F.col("split") == "train"))
    return model.terms(spark, MODEL_FEATURES)


def score_logistic(spark: SparkSession, folder: str, intercept: float = DEFAULT_INTERCEPT,
                   weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Score every model-input row with a given logistic model: margin, probability, class."""
    model = LinearModel(intercept, tuple(weights), "logistic")
    return model.score(prepare(spark, folder).model_input).select(KEY, "margin", "probability", "prediction")


def score_svm(spark: SparkSession, folder: str, intercept: float = DEFAULT_INTERCEPT,
              weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Score every model-input row with a given linear classifier: margin and class."""
    model = LinearModel(intercept, tuple(weights), "svm")
    return model.score(prepare(spark, folder).model_input).select(KEY, "margin", "prediction")


def logistic_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic flow's scored test rows: contact_id, y, margin, probability, prediction."""
    predictions, _ = test_predictions(prepare(spark, folder), "logistic")
    return predictions


def svm_test_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The SVM flow's scored test rows: contact_id, y, margin, prediction."""
    predictions, _ = test_predictions(prepare(spark, folder, outliers=True), "svm")
    return predictions


def svm_prediction_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` SVM test predictions with the smallest contact_id, in that order."""
    return svm_test_predictions(spark, folder).orderBy(KEY).limit(n)


def prediction_preview(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The ``n`` logistic test predictions with the smallest contact_id, in that order."""
    return logistic_test_predictions(spark, folder).orderBy(KEY).limit(n)
