"""Backtests and the choice of a classifier on the small test tables, with rows changed to see what they affect."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from callscope.plans import model_choice

START = datetime(2023, 7, 1, tzinfo=timezone.utc)


def changed(spark, folder, scratch, rows):
    """A folder with ``rows`` as its contacts."""
    rows.write.parquet(f"{scratch}/changed/contacts.parquet")
    return f"{scratch}/changed"


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return spark.read.parquet(f"{sf001}/contacts.parquet")


def test_backtest_ignores_what_is_delivered_later(spark, sf001, stored, scratch):
    """Every row delivered from the start on gets another label and call length. Test rows are other
    calls now, but the model, seen through the number of training rows and unchanged calls, is not."""
    before = model_choice.retraining_backtest(spark, sf001, [START]).first()
    known = stored.where(F.greatest("contacted_at", "loaded_at") < F.lit(START))
    current = known.groupBy("contact_id").agg(F.max("loaded_at").alias("loaded_at"))
    assert 0 < before["train_n"] <= current.count()
    assert before["tp"] + before["fp"] + before["tn"] + before["fn"] == before["n"] and before["auc"] > 0.75

    late = F.col("loaded_at") >= F.lit(START)
    test_call = F.col("contacted_at") >= F.lit(START)
    other = stored.withColumns({"y": F.when(late & ~test_call, 1 - F.col("y")).otherwise(F.col("y")),
                                "duration": F.when(late & ~test_call, F.col("duration") * 7).otherwise(F.col("duration"))})
    assert model_choice.retraining_backtest(spark, changed(spark, sf001, scratch, other), [START]).first() == before


def test_backtest_without_training_or_test_rows(spark, sf001):
    starts = [datetime(2019, 12, 1, tzinfo=timezone.utc), datetime(2020, 12, 1, tzinfo=timezone.utc), datetime(2030, 1, 1, tzinfo=timezone.utc)]
    none, early, late = model_choice.retraining_backtest(spark, sf001, starts).orderBy("quarter").collect()
    assert (none["train_n"], none["n"], none["auc"]) == (0, 0, None)
    assert early["train_n"] == 0 and early["n"] == early["tn"] + early["fn"] > 0
    assert late["train_n"] > 10_000 and late["n"] == 0


def test_choice_ignores_test_rows(spark, sf001, stored, scratch):
    rows = {(r["model"], r["penalty"]): r for r in model_choice.select_classifier(spark, sf001).collect()}
    assert list(rows) == list(model_choice.CANDIDATES)
    chosen = [r for r in rows.values() if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["auc"] == max(r["auc"] for r in rows.values()) > 0.75
    assert [r["test_auc"] is not None for r in rows.values()] == [r["chosen"] for r in rows.values()]

    # All labels of test rows are turned round; they enter neither cleaning nor scaling.
    is_test = F.conv(F.substring(F.md5(F.concat(F.lit("42:"), F.col("contact_id").cast("string"))), 1, 8), 16, 10).cast("long") % 10000 >= 7000
    other = stored.withColumn("y", F.when(is_test, 1 - F.col("y")).otherwise(F.col("y")))
    again = model_choice.select_classifier(spark, changed(spark, sf001, scratch, other)).collect()
    for r in again:
        before = rows[r["model"], r["penalty"]]
        assert (r["n"], r["chosen"]) == (before["n"], before["chosen"]) and r["auc"] == pytest.approx(before["auc"], abs=1e-6)
        if r["chosen"]:
            assert r["test_auc"] == pytest.approx(1 - before["test_auc"], abs=1e-4)
