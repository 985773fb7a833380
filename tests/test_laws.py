"""Laws of jobs whose exact output is not fixed: splits, binned AUC, CSV flows, predictions."""

import math

import pytest
from pyspark.sql import functions as F

from callscope.plans import contacts, feed, preparation, scores, training
from callscope.operators.metrics import roc_auc


def test_random_split_covers_each_id_once(spark, sf001):
    split = contacts.random_split(spark, sf001)
    n = split.count()
    assert split.select("contact_id").distinct().count() == n
    assert set(r.split for r in split.select("split").distinct().collect()) == {"train", "test"}
    share = split.filter(F.col("split") == "train").count() / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n) + 1 / n


def test_binned_auc_is_close_to_exact(spark, sf001):
    exact = scores.roc_auc_of_scores(spark, sf001).collect()[0]
    binned = scores.roc_auc_binned(spark, sf001).collect()[0]
    assert (exact.n, exact.positives) == (binned.n, binned.positives)
    assert abs(exact.auc - binned.auc) <= 0.002


def test_csv_flows(spark, sf001):
    lr = feed.csv_logistic_workflow(spark, sf001).collect()[0]
    svm = feed.csv_svm_workflow(spark, sf001).collect()[0]
    assert lr.n == svm.n
    for r in (lr, svm):
        assert r.tp + r.fp + r.tn + r.fn == r.n
    if lr.tp + lr.fn >= 100:
        assert lr.auc >= 0.80 and svm.auc >= 0.75


def test_test_predictions_are_the_test_rows(spark, sf001):
    prepared = preparation.prepare_features(spark, sf001)
    test_ids = {r.contact_id: r.y for r in prepared.filter(F.col("split") == "test").select("contact_id", "y").collect()}
    lr = training.logistic_test_predictions(spark, sf001)
    assert {r.contact_id: r.y for r in lr.collect()} == test_ids
    assert roc_auc(lr, "margin").collect()[0].auc >= 0.80
    svm = training.svm_test_predictions(spark, sf001)
    assert svm.columns == ["contact_id", "y", "margin", "prediction"]
    assert svm.filter((F.col("margin") > 0) != (F.col("prediction") == 1.0)).count() == 0
    assert roc_auc(svm, "margin").collect()[0].auc >= 0.75


def test_trained_weights_have_every_term(spark, sf001):
    for frame in (training.train_logistic(spark, sf001), training.train_svm(spark, sf001)):
        terms = [r.term for r in frame.collect()]
        assert terms == ["intercept", "duration", "pdays", "previous", "emp_var_rate", "cons_price_idx",
                         "euribor3m", "nr_employed"]


def test_profile_contacts_is_consistent(spark, sf001):
    prof = preparation.clean_contacts(spark, sf001).count()
    from callscope.plans.profiles import profile_contacts
    table = profile_contacts(spark, sf001)
    freq = table.filter(F.col("profile") == "frequency").groupBy("column").agg(F.sum("n").alias("n")).collect()
    assert {r.n for r in freq} == {prof}
    cells = {(r.column, r.item): r.corr for r in table.filter(F.col("profile") == "correlation").collect()}
    assert all(cells[(a, b)] == cells[(b, a)] for a, b in cells)
    label = {r.column: r.corr for r in table.filter(F.col("profile") == "label_correlation").collect()}
    assert len(label) == 15 and all(label[f] == cells[(f, "y")] for f in label)
    assert pytest.approx(1.0) == cells[("age", "age")]
