"""Streaming restarts, idempotent merges and lossless CSV round trips."""

import os

import pytest
from pyspark.sql import functions as F

from callscope import streaming
from callscope.columns import CONTACT_COLUMNS, CONTACTS_DDL
from callscope.operators.upsert import LatestRowTable
from callscope.plans import contacts as contact_jobs
from callscope.plans.contacts import contact_table, read_csv, write_csv
from callscope.sources.storage import latest_version
from callscope.sources.tables import current_contacts
from tests.conftest import data_root


def split_into_files(spark, table, folder, parts):
    """Write ``table`` as ``parts`` Parquet files named contacts-<i>.parquet in ``folder``."""
    rows = table.withColumn("_part", F.abs(F.xxhash64("contact_id", "loaded_at")) % parts)
    for i in range(parts):
        rows.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/tmp-{i}")
        written = [f for f in os.listdir(f"{folder}/tmp-{i}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/tmp-{i}/{written}", f"{folder}/contacts-{i}.parquet")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.select(*[f"`{c}`" for c in CONTACT_COLUMNS]).collect()), key=repr)


def test_stream_upsert_survives_restart(spark, scratch):
    source = spark.read.parquet(os.path.join(data_root(), "odd", "contacts.parquet"))
    split_into_files(spark, source, f"{scratch}/src", 3)
    early = f"{scratch}/early"
    os.makedirs(early)
    for i in range(2):
        os.link(f"{scratch}/src/contacts-{i}.parquet", f"{early}/contacts-{i}.parquet")
    out = f"{scratch}/out"
    streaming.stream_upsert_contacts(spark, early, out)
    os.link(f"{scratch}/src/contacts-2.parquet", f"{early}/contacts-2.parquet")
    final = streaming.stream_upsert_contacts(spark, early, out)
    assert sorted_rows(final) == sorted_rows(current_contacts(source))


def test_stream_counts_do_not_double_on_rerun(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    first = {r.column: tuple(r) for r in streaming.stream_quality_counts(spark, folder, f"{scratch}/q").collect()}
    again = {r.column: tuple(r) for r in streaming.stream_quality_counts(spark, folder, f"{scratch}/q").collect()}
    assert first == again
    n = spark.read.parquet(f"{folder}/contacts.parquet").count()
    assert all(v[1] == n for v in first.values())


def test_merge_is_idempotent_and_order_free(spark, scratch):
    rows = spark.read.parquet(os.path.join(data_root(), "odd", "contacts.parquet"))
    halves = rows.randomSplit([0.5, 0.5], seed=1)
    table = contact_table(spark, f"{scratch}/t")
    table.merge(halves[1], 1)
    table.merge(halves[0], 2)
    assert sorted_rows(table.read()) == sorted_rows(current_contacts(rows))
    table.merge(halves[0], 2)
    table.merge(halves[1], 3)
    assert table.merged() == {i: halves[i % 2].select("contact_id").distinct().count() for i in (1, 2, 3)}
    assert sorted_rows(table.read()) == sorted_rows(current_contacts(rows))


def test_batch_upsert_equals_latest_rows(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    got = contact_jobs.upsert_contacts(spark, folder, f"{scratch}/u")
    assert sorted_rows(got) == sorted_rows(current_contacts(spark.read.parquet(f"{folder}/contacts.parquet")))


def test_upsert_goes_on_after_a_stop(spark, scratch, monkeypatch):
    """The third batch fails; the next run merges that one and those after it only."""
    folder, calls = os.path.join(data_root(), "odd"), []
    merge = LatestRowTable.merge

    def stopped(table, batch, batch_id):
        calls.append(batch_id)
        if len(calls) == 3:
            raise InterruptedError
        merge(table, batch, batch_id)

    monkeypatch.setattr(LatestRowTable, "merge", stopped)
    with pytest.raises(InterruptedError):
        contact_jobs.upsert_contacts(spark, folder, f"{scratch}/u")
    got = contact_jobs.upsert_contacts(spark, folder, f"{scratch}/u")
    assert calls[3] == calls[2] and len(set(calls)) == len(calls) - 1
    assert sorted_rows(got) == sorted_rows(current_contacts(spark.read.parquet(f"{folder}/contacts.parquet")))


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up notes for the test: separators, quotes, line breaks, padding, non-ASCII, empty.
    notes = ['a,b', 'say "hi"', "two\nlines", "  padded  ", "café ü", "", None, "back\\slash", "cr\rend"]
    base = spark.read.parquet(os.path.join(data_root(), "odd", "contacts.parquet")).limit(len(notes)).collect()
    rows = [r.asDict() | {"agent_note": n} for r, n in zip(base, notes)]
    df = spark.createDataFrame(rows, CONTACTS_DDL)
    root = f"{scratch}/csv"
    write_csv(df, root)
    write_csv(df, root)
    back = read_csv(spark, latest_version(spark, root), CONTACTS_DDL)
    assert sorted_rows(back) == sorted_rows(df)


def test_write_contacts_csv_rerun_does_not_duplicate(spark, scratch):
    folder = os.path.join(data_root(), "odd")
    first = contact_jobs.write_contacts_csv(spark, folder, f"{scratch}/w").count()
    assert contact_jobs.write_contacts_csv(spark, folder, f"{scratch}/w").count() == first
