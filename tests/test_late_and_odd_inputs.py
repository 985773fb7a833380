"""Late deliveries, tables of many part files, long or unclosed quotes, and reports on nothing."""

import os

import pytest
from pyspark.sql import functions as F

from callscope import streaming
from callscope.columns import CONTACTS_DDL
from callscope.operators.profile import pairwise_pearson
from callscope.operators.upsert import LatestRowTable
from callscope.plans import contacts, scores
from callscope.sources.feed import split_fields
from tests.conftest import data_root


@pytest.fixture()
def odd_contacts(spark):
    return spark.read.parquet(os.path.join(data_root(), "odd", "contacts.parquet"))


def test_rows_added_to_an_applied_quarter_are_merged(spark, odd_contacts, scratch):
    folder, output = f"{scratch}/tables", f"{scratch}/upserted"
    everyone = odd_contacts.select("contact_id").distinct().count()
    odd_contacts.where("contact_id % 2 = 0").write.parquet(f"{folder}/contacts.parquet")
    assert contacts.upsert_contacts(spark, folder, output).count() < everyone
    odd_contacts.where("contact_id % 2 != 0").write.mode("append").parquet(f"{folder}/contacts.parquet")
    for _ in range(2):
        got = contacts.upsert_contacts(spark, folder, output)
        assert got.count() == everyone
        latest = odd_contacts.groupBy("contact_id").agg(F.max("loaded_at").alias("loaded_at"))
        assert got.select("contact_id", "loaded_at").exceptAll(latest).count() == 0


def test_upserts_skip_files_without_rows_of_the_quarter(spark, scratch, monkeypatch, capsys):
    """Made-up deliveries around the turns of quarters, one repeated and one without a time, which is left out."""
    at = [None, "2023-03-31 23:59:59.999999", "2023-04-01 00:00:00", "2023-04-01 00:00:00", "2023-12-31 23:59:59.999999", "2024-01-01 00:00:00"]
    rows = [(i - (i == 3), t) for i, t in enumerate(at)]
    times = spark.createDataFrame(rows, "contact_id long, at string").withColumn("loaded_at", F.col("at").cast("timestamp"))
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in spark.createDataFrame([], CONTACTS_DDL).schema if f.name not in times.columns]
    times.select("contact_id", "loaded_at", *others).write.parquet(f"{scratch}/contacts.parquet")
    merge, filters = LatestRowTable.merge, []

    def watched(table, batch, batch_id):
        batch.explain()
        filters.append(capsys.readouterr().out.partition("FileScan")[0])
        merge(table, batch, batch_id)

    monkeypatch.setattr(LatestRowTable, "merge", watched)
    got = contacts.upsert_contacts(spark, scratch, f"{scratch}/upserted")
    assert sorted(r[0] for r in got.select("contact_id").collect()) == [1, 2, 4, 5]
    assert len([f for f in filters if ">= 2023-04-01 00:00:00)" in f and "< 2023-07-01 00:00:00)" in f]) == 1


def test_streams_read_folders_of_part_files(spark, odd_contacts, scratch):
    odd_contacts.repartition(5).write.parquet(f"{scratch}/many/contacts.parquet")
    got = streaming.stream_quality_counts(spark, f"{scratch}/many", f"{scratch}/many-out")
    one = streaming.stream_quality_counts(spark, os.path.join(data_root(), "odd"), f"{scratch}/one-out")
    assert got.count() > 0 and sorted(got.collect()) == sorted(one.collect())


def test_correlation_of_columns_that_start_with_nulls(spark):
    """Made-up values near a billion, missing in the first rows."""
    rows = spark.range(0, 6000, 1, 1).select(
        F.when(F.col("id") >= 2000, 1e9 + F.col("id") % 7).alias("a"),
        F.when(F.col("id") >= 2000, 1e9 + F.col("id") % 7 + 2 * (F.col("id") % 11)).alias("b"))
    plain = rows.select((F.col("a") - 1e9).alias("a"), (F.col("b") - 1e9).alias("b"))
    assert pairwise_pearson(rows, [("a", "b")])[0] == pytest.approx(plain.select(F.corr("a", "b")).first()[0], rel=1e-6)


def test_quotes_are_read_from_left_to_right(spark):
    """Made-up lines: very many quotes, and one that is never closed."""
    lines = [(0, '""' * 100_000 + ",x"), (1, '"admin.,married,"x"'), (2, 'a,"b,c",d'), (3, '44,"open,x,y')]
    got = [r[0] for r in spark.createDataFrame(lines, "n int, line string").orderBy("n").select(split_fields(F.col("line"))).collect()]
    assert [len(fields) for fields in got] == [2, 1, 3, 2]
    assert got[2] == ["a", "b,c", "d"]


def test_reports_without_scored_rows_have_one_row(spark, monkeypatch):
    folder = os.path.join(data_root(), "odd")
    for job in (scores.roc_auc_of_scores, scores.roc_auc_binned, scores.classification_metrics):
        rows = job(spark, folder, model_version="none such").collect()
        assert len(rows) == 1 and rows[0]["n"] == 0 and rows[0]["auc"] is None
