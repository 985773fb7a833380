"""Linear classifiers: MLlib training, scoring as plain column expressions.

Training runs MLlib's distributed optimizers (tree-aggregated gradients). A fitted model is
just an intercept and one weight per feature, so scoring is a projection built from
built-in expressions: it fuses with the rest of the stage and can score a stream or a
table with the same code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.expressions import col


@dataclass
class LinearModel:
    """margin = intercept + sum(weights[i] * features[i]); ``kind`` is 'logistic' or 'svm'."""

    intercept: float
    weights: tuple[float, ...]
    kind: str = "logistic"

    def margin(self, features: Column) -> Column:
        m = F.lit(float(self.intercept))
        for i, w in enumerate(self.weights):
            m = m + F.lit(float(w)) * features.getItem(i)
        return m

    def score(self, df: DataFrame, features: str = "scaled_features") -> DataFrame:
        """Add margin, probability (logistic only) and prediction (1.0 or 0.0).

        Logistic: probability = 1 / (1 + exp(-margin)), class 1 when probability > 0.5.
        SVM: class 1 when margin > 0. Exactly at the threshold the class is 0.
        """
        out = df.withColumn("margin", self.margin(col(features)))
        if self.kind == "logistic":
            out = out.withColumn("probability", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("margin"))))
            return out.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
        return out.withColumn("prediction", F.when(F.col("margin") > 0, 1.0).otherwise(0.0))

    def terms(self, spark, names: Sequence[str]) -> DataFrame:
        """(term, weight): 'intercept' first, then one row per feature name."""
        rows = [("intercept", float(self.intercept))] + [(n, float(w)) for n, w in zip(names, self.weights)]
        return spark.createDataFrame(rows, "term string, weight double")


def _vectors(train: DataFrame, features: str, label: str) -> DataFrame:
    return train.select(array_to_vector(col(features)).alias("features"), col(label).cast("double").alias("label"))


def fit_logistic(train: DataFrame, features: str = "scaled_features", label: str = "y",
                 max_iter: int = 100, reg_param: float = 0.0, tol: float = 1e-6) -> LinearModel:
    """Maximum-likelihood logistic regression with intercept (unpenalized by default)."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                            elasticNetParam=0.0, tol=tol, fitIntercept=True, standardization=True,
                            family="binomial")
    model = lr.fit(_vectors(train, features, label))
    return LinearModel(float(model.intercept), tuple(float(w) for w in model.coefficients.toArray()), "logistic")


def fit_svm(train: DataFrame, features: str = "scaled_features", label: str = "y",
            max_iter: int = 10, reg_param: float = 0.1) -> LinearModel:
    """Linear SVM: hinge loss, L2 penalty, intercept, features standardized inside the fit."""
    svc = LinearSVC(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param,
                    fitIntercept=True, standardization=True)
    model = svc.fit(_vectors(train, features, label))
    return LinearModel(float(model.intercept), tuple(float(w) for w in model.coefficients.toArray()), "svm")
