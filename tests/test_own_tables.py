"""The classifiers on a small table made up here, whose columns have names of their own."""

import pickle
import random

import pytest

from callscope.plans.own_tables import Roles, fit_table
from callscope.plans.training import evaluate

SCHEMA = "id string, visits int, `avg.spend` double, city string, bought int, note string"


@pytest.fixture(scope="module")
def rows(spark):
    draw, made = random.Random(5), []
    for i in range(1500):
        visits, spend = draw.randrange(20), draw.gauss(50, 10)
        bought = int(visits + spend / 10 + draw.gauss(0, 2) > 15)
        made.append((f"c{i}", None if i % 50 == 0 else visits, spend, draw.choice(["Oslo", "Rome", "unknown", None]),
                     None if i % 100 == 7 else bought, "not used"))
    return spark.createDataFrame(made, SCHEMA)


@pytest.mark.parametrize("kind", ["logistic", "svm"])
@pytest.mark.parametrize("categorical", [("city",), ()])
def test_fit_keep_and_score(rows, kind, categorical):
    flow, predictions = fit_table(rows, Roles("id", "bought", ("visits", "avg.spend"), categorical), kind)
    report = evaluate(predictions).first()
    assert report.auc > 0.9 and 350 < report.n < 550
    kept = pickle.loads(pickle.dumps(flow))
    scored = {r["id"]: r["margin"] for r in kept.score(rows.drop("bought")).collect()}
    assert len(scored) == 1500
    if kind == "logistic":
        assert all(scored[r["id"]] == pytest.approx(r["margin"]) for r in predictions.collect())


def test_unknown_kind(rows):
    with pytest.raises(ValueError, match="kind"):
        fit_table(rows, Roles("id", "bought", ("visits",)), "forest")
