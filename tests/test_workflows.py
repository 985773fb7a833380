"""Laws of the model flows at sf0.01: exact counts, consistent ratios, AUC floors."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.plans import preparation, training
from callscope.operators.models import fit_logistic
from callscope.sources.storage import job_folder, latest_version
from tests.conftest import data_root


def check_report(row, auc_floor):
    assert row.tp + row.fp + row.tn + row.fn == row.n
    assert row.accuracy == pytest.approx((row.tp + row.tn) / row.n)
    if row.tp + row.fp:
        assert row.precision == pytest.approx(row.tp / (row.tp + row.fp))
    assert row.auc >= auc_floor


def test_compare_classifiers(spark, sf001):
    rows = {r.model: r for r in training.compare_classifiers(spark, sf001).collect()}
    check_report(rows["logistic"], 0.80)
    check_report(rows["svm"], 0.75)
    assert rows["logistic"].n == rows["svm"].n
    test_ids = preparation.prepare_features(spark, sf001).filter(F.col("split") == "test").count()
    assert rows["logistic"].n == test_ids


def test_fit_on_train_flows(spark, sf001):
    lr = training.logistic_fit_on_train(spark, sf001).collect()[0]
    svm = training.svm_fit_on_train(spark, sf001).collect()[0]
    check_report(lr, 0.80)
    check_report(svm, 0.75)
    assert lr.n == svm.n


def test_logistic_fit_is_the_likelihood_optimum(spark, sf001):
    table = preparation.prepare_features(spark, sf001).filter(F.col("split") == "train")
    model = fit_logistic(table)
    rows = table.select("scaled_features", "y").collect()
    x = np.array([[1.0] + list(r.scaled_features) for r in rows])
    y = np.array([r.y for r in rows], dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = x.T @ (y - p)
        hess = x.T @ (x * (p * (1 - p))[:, None])
        beta += np.linalg.solve(hess, grad)
    got = np.array([model.intercept, *model.weights])
    assert np.allclose(got, beta, rtol=0.01, atol=1e-3)
    p = 1 / (1 + np.exp(-x @ got))
    assert p.sum() == pytest.approx(y.sum(), rel=0.01)


def test_predictions_follow_margin(spark, sf001):
    preview = training.prediction_preview(spark, sf001).collect()
    assert len(preview) == 20
    assert [r.contact_id for r in preview] == sorted(r.contact_id for r in preview)
    for r in preview:
        assert r.probability == pytest.approx(1 / (1 + np.exp(-r.margin)))
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def assert_packed(spark, version):
    """The files of a CSV export take less than a third of their text."""
    packed = sum(f.stat().st_size for f in Path(version.removeprefix("file:")).glob("part-*"))
    assert 0 < packed < spark.read.text(version).agg(F.sum(F.length("value"))).first()[0] / 3


def test_export_is_packed_and_reads_back(spark, sf0001, scratch):
    rows = preparation.export_prepared_contacts(spark, sf0001, output=scratch)
    version = latest_version(spark, scratch)
    assert_packed(spark, version)
    back = spark.read.csv(version, header=True, escape='"')
    assert back.columns == rows.columns
    keys = [F.col(c).cast("double") for c in ("row_index", "contact_id", "marital_index")]
    assert sorted(map(tuple, back.select(*keys).collect())) == sorted(map(tuple, rows.select(*keys).collect()))


def test_logistic_workflow_packs_its_export(spark, sf0001):
    training.logistic_workflow(spark, sf0001)
    assert_packed(spark, latest_version(spark, f"{job_folder(spark, 'logistic_workflow')}/prepared_csv"))


def test_export_stores_the_cleaned_rows_once(spark, scratch, monkeypatch):
    """Made-up odd contacts: repeated deliveries, contacts without an id, and missing values."""
    rows = spark.read.parquet(os.path.join(data_root(), "odd", "contacts.parquet")).limit(300)
    odd = rows.withColumns({"contact_id": F.when(F.col("contact_id") % 9 > 0, F.col("contact_id")), "marital": F.lit(None).cast("string")})
    odd.union(odd).write.parquet(f"{scratch}/contacts.parquet")
    want = preparation.clean_contacts(spark, scratch)
    stored, write = [], preparation.materialize
    monkeypatch.setattr(preparation, "materialize", lambda df, name: stored.append(name) or write(df, name))
    got = preparation.export_prepared_contacts(spark, scratch, output=f"{scratch}/out")
    assert stored == ["current-contacts"]
    ids = [r[0] for r in got.orderBy("row_index").select("contact_id").collect()]
    assert ids == [r[0] for r in want.orderBy("contact_id").select("contact_id").collect()] and len(ids) > 100
    assert got.where("marital_index is not null").isEmpty()


def test_both_flows_train_on_one_table_of_cleaned_rows(spark, monkeypatch):
    """Made-up odd contacts: repeated ids, a far outlier, a constant and an empty column, and missing values."""
    rows = spark.read.parquet(os.path.join(data_root(), "odd", "contacts.parquet")).limit(300)
    rows = rows.withColumns({"duration": F.when(F.col("contact_id") % 50 == 0, 10**6).otherwise(F.col("duration")),
                             "previous": F.lit(3), "pdays": F.lit(None).cast("int")})
    rows = preparation.current_of(rows).unionByName(preparation.current_of(rows.limit(20)))
    stored, write = [], training.materialize
    monkeypatch.setattr(training, "materialize", lambda df, name: stored.append(write(df, name)) or stored[-1])
    flows = training.model_inputs(rows)
    assert len(stored) == 1
    for kind, prepared in flows.items():
        cleaned = stored[0] if kind == "logistic" else prepared.cleaning.outliers.transform(stored[0])
        table, scaling = preparation.model_input(cleaned)
        assert prepared.scaling == scaling
        assert sorted(map(repr, prepared.model_input.collect())) == sorted(map(repr, table.collect()))
    assert flows["svm"].scaling.maximum[0] < flows["logistic"].scaling.maximum[0] == 10**6
