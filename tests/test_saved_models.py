"""Saved models, and both classifiers on named tables."""

import pytest
from pyspark.sql import functions as F

from callscope import streaming
from callscope.columns import MODEL_FEATURES
from callscope.operators.metrics import roc_auc
from callscope.plans import model_choice, preparation, saved_models, training
from callscope.plans.contacts import write_csv
from callscope.plans.own_tables import CONTACT_ROLES


@pytest.fixture(scope="module")
def saved(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models") / "saved")
    return path, saved_models.fit_reusable_models(spark, sf001, path)


def test_saved_terms(spark, sf001, saved):
    rows = {(r["model"], r["term"]): r for r in saved[1].collect()}
    assert set(rows) == {(m, t) for m in ("logistic", "svm") for t in ("intercept", *MODEL_FEATURES)}
    cleaned = preparation.clean_contacts(spark, sf001)
    for c in MODEL_FEATURES:
        mean, deviation, least, most = cleaned.agg(F.avg(c), F.stddev(c), F.min(c), F.max(c)).first()
        logistic, svm = rows["logistic", c], rows["svm", c]
        assert (logistic["minimum"], logistic["maximum"], logistic["lower"]) == (least, most, None)
        assert (svm["replacement"], svm["lower"], svm["upper"]) == pytest.approx((mean, mean - 3 * deviation, mean + 3 * deviation))
        assert least <= svm["minimum"] <= svm["maximum"] <= most


@pytest.mark.parametrize("kind, least", [("logistic", 0.80), ("svm", 0.75)])
def test_loaded_flow_scores_without_training(spark, sf001, saved, monkeypatch, kind, least):
    monkeypatch.setattr(training, "fit", None)
    flow = saved_models.load_flow(saved_models.saved_models(spark, saved[0]), kind)
    test = preparation.clean_contacts(spark, sf001).where("conv(substring(md5('42:' || contact_id), 1, 8), 16, 10) % 10000 >= 7000")
    assert roc_auc(flow.score(test, "y"), "margin").first()["auc"] > least


def test_saving_again_replaces_all(spark, scratch, saved):
    terms = saved[1]
    saved_models.save_models(terms, f"{scratch}/m")
    saved_models.save_models(terms.where("model = 'svm'").withColumn("weight", F.lit(7.0)), f"{scratch}/m")
    again = saved_models.saved_models(spark, f"{scratch}/m")
    assert {tuple(r) for r in again.select("model", "weight").collect()} == {("svm", 7.0)}
    with pytest.raises(LookupError):
        saved_models.load_flow(again, "logistic")


def test_stream_scores_with_given_models(spark, sf0001, scratch, saved, monkeypatch):
    """The streaming job loads what is saved and never trains; newer models don't change a running job."""
    monkeypatch.setattr(streaming.jobs, "fit_models", None)
    saved_models.save_models(saved[1], f"{scratch}/m")
    first = streaming.stream_score_contacts(spark, sf0001, f"{scratch}/s", f"{scratch}/m").collect()
    saved_models.save_models(saved[1].withColumn("weight", F.lit(0.0)), f"{scratch}/m")
    assert streaming.jobs.scoring_flow(spark, sf0001, f"{scratch}/s", f"{scratch}/m").model.weights[0] != 0
    assert len(first) == spark.read.parquet(f"{sf0001}/contacts.parquet").count() and {r["prediction"] for r in first} == {0.0, 1.0}


def test_contacts_as_a_named_table_give_the_same_report(spark, sf001, scratch):
    want = training.compare_classifiers(spark, sf001).collect()
    current = preparation.current(spark, sf001)
    got = model_choice.table_classifier_workflow(spark, sf001, current, CONTACT_ROLES).collect()
    for a, b in zip(got, want):
        assert a[:6] == b[:6] and a["auc"] == pytest.approx(b["auc"], abs=1e-6)
    path = write_csv(current.select(*[f"`{c}`" for c in CONTACT_ROLES.used()]), f"{scratch}/csv")
    from_csv = model_choice.table_classifier_workflow(spark, sf001, path, CONTACT_ROLES).collect()
    assert [r["n"] for r in from_csv] == [r["n"] for r in want] and from_csv[0]["auc"] == pytest.approx(want[0]["auc"], abs=1e-6)


def test_model_scores_are_blended_by_default(spark, sf001):
    logistic, svm = model_choice.table_classifier_workflow(spark, sf001).collect()
    assert (logistic["model"], svm["model"]) == ("logistic", "svm") and logistic["n"] == svm["n"]
    assert logistic["tp"] + logistic["fp"] + logistic["tn"] + logistic["fn"] == logistic["n"] and logistic["auc"] > 0.75
