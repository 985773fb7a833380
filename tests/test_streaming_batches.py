"""Streaming jobs over several batches, with rows arriving out of order."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from callscope import streaming
from callscope.columns import FEED_COLUMNS, FEED_LINES_DDL
from callscope.plans import contacts as contact_jobs
from callscope.plans import feed as feed_jobs
from callscope.plans import scores as score_jobs
from callscope.plans.clients import sessions_of
from callscope.sources.feed import parse_lines
from callscope.sources.tables import current_contacts
from tests.conftest import data_root


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(streaming.jobs, "FILES_PER_BATCH", 1)


def write_batches(df, folder, table, order_col, parts):
    """Write ``df`` as ``parts`` files of ``table`` whose names sort in ``order_col`` order."""
    ranked = df.withColumn("_b", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order_col)))
    os.makedirs(folder, exist_ok=True)
    for i in range(1, parts + 1):
        tmp = f"{folder}/_tmp_{table}_{i}"
        ranked.filter(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.link(f"{tmp}/{name}", f"{folder}/{table}-{i:03d}.parquet")


@pytest.fixture(scope="module")
def newest_first(spark, tmp_path_factory):
    """The odd contacts delivered newest first, in four batches, plus campaigns and scores."""
    folder = str(tmp_path_factory.mktemp("newest-first"))
    odd = os.path.join(data_root(), "odd")
    contacts = spark.read.parquet(f"{odd}/contacts.parquet")
    write_batches(contacts, folder, "contacts", F.col("loaded_at").desc(), 4)
    scores = spark.read.parquet(f"{odd}/campaign_scores.parquet")
    write_batches(scores, folder, "campaign_scores", F.col("scored_at").desc(), 3)
    for t in ("campaigns",):
        spark.read.parquet(f"{odd}/{t}.parquet").write.parquet(f"{folder}/_tmp_{t}")
        name = [f for f in os.listdir(f"{folder}/_tmp_{t}") if f.endswith(".parquet")][0]
        os.link(f"{folder}/_tmp_{t}/{name}", f"{folder}/{t}.parquet")
    return folder


def rows_of(df, key):
    return {tuple(r[k] for k in key): tuple(r) for r in df.collect()}


def test_campaign_conversion_with_late_older_rows(spark, newest_first, scratch):
    odd = os.path.join(data_root(), "odd")
    got = rows_of(streaming.stream_campaign_conversion(spark, newest_first, f"{scratch}/c"), ["campaign_id"])
    batch = contact_jobs.campaign_conversion(spark, odd).filter(F.col("contacts") > 0)
    want = rows_of(batch.select("campaign_id", "contacts", "subscribed", "rate"), ["campaign_id"])
    assert got == want


def test_confusion_counts_with_late_older_scores(spark, newest_first, scratch):
    odd = os.path.join(data_root(), "odd")
    got = rows_of(streaming.stream_confusion_counts(spark, newest_first, f"{scratch}/s"), ["model_version"])
    batch = score_jobs.evaluate_scores_by_model(spark, odd).select("model_version", "n", "tp", "fp", "tn", "fn")
    assert got == rows_of(batch, ["model_version"])


def test_feed_header_in_a_later_batch(spark, scratch):
    odd = os.path.join(data_root(), "odd")
    lines = spark.read.parquet(f"{odd}/feed_lines.parquet")
    # Headers last: every file's data lines arrive before its header.
    folder = f"{scratch}/feed"
    write_batches(lines, folder, "feed_lines", F.when(F.col("line_no") == 1, 1).otherwise(0), 3)
    got = streaming.stream_ingest_feed(spark, folder, f"{scratch}/ingest")
    rows, _ = parse_lines(lines)
    key = ["file_name", "line_no"]
    assert rows_of(got, key) == rows_of(rows, key)
    assert got.count() == feed_jobs.read_contact_feed(spark, odd, f"{scratch}/batch").count()


def test_stream_scores_match_batch_scoring(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    scored = streaming.stream_score_contacts(spark, folder, f"{scratch}/score")
    assert scored.count() == spark.read.parquet(f"{folder}/contacts.parquet").count()
    bad = scored.filter((F.abs(F.col("probability") - 1 / (1 + F.exp(-F.col("margin")))) > 1e-12)
                        | (F.col("prediction") != F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)))
    assert bad.count() == 0


def test_feed_rejects_equal_the_batch_job_with_a_headerless_file(spark, scratch):
    """The lines are made up for this test: one file lacks line 1, the other's comes last."""
    header = ",".join(FEED_COLUMNS)
    good = "30,admin.,married,x,no,no,no,cellular,may,mon,10,1,999,0,nonexistent,1.1,93.2,-36.4,4.8,5191.0,0"
    lines = spark.createDataFrame(
        [(1, "a.csv", 2, good), (2, "a.csv", 3, "too,short"), (3, "b.csv", 2, good), (4, "b.csv", 3, ""), (5, "a.csv", 1, header)],
        FEED_LINES_DDL)
    folder = f"{scratch}/headerless"
    write_batches(lines, folder, "feed_lines", "line_id", 3)
    got_rows, got_rejects = streaming.jobs.ingest_feed(spark, folder, f"{scratch}/headerless-out")
    rows, rejects = parse_lines(lines)
    key = ["file_name", "line_no"]
    assert rows_of(got_rows, key) == rows_of(rows, key)
    assert rows_of(got_rejects, key) == rows_of(rejects, key)
    assert {r["reason"] for r in got_rejects.collect()} == {"field count", "no header"}


def test_restart_with_new_files_keeps_totals_and_model(spark, newest_first, scratch):
    """Stop after half of the files, add the rest and run again."""
    folder = f"{scratch}/growing"
    os.makedirs(folder)

    def deliver(*names):
        for name in names:
            os.link(f"{newest_first}/{name}", f"{folder}/{name}")

    def run():
        return (rows_of(streaming.stream_campaign_conversion(spark, folder, f"{scratch}/g-conversion"), ["campaign_id"]),
                rows_of(streaming.stream_confusion_counts(spark, folder, f"{scratch}/g-confusion"), ["model_version"]),
                streaming.stream_score_contacts(spark, folder, f"{scratch}/g-scores"))

    deliver("contacts-001.parquet", "contacts-002.parquet", "campaign_scores-001.parquet")
    _, _, scored = run()
    first = {tuple(r) for r in scored.collect()}
    deliver("contacts-003.parquet", "contacts-004.parquet", "campaign_scores-002.parquet", "campaign_scores-003.parquet")
    conversion, confusion, scored = run()
    assert conversion == rows_of(streaming.stream_campaign_conversion(spark, newest_first, f"{scratch}/g-all-1"), ["campaign_id"])
    assert confusion == rows_of(streaming.stream_confusion_counts(spark, newest_first, f"{scratch}/g-all-2"), ["model_version"])
    assert scored.count() == spark.read.parquet(f"{newest_first}/contacts-*.parquet").count()
    assert first <= {tuple(r) for r in scored.collect()}


def test_call_series_with_late_rows_and_a_restart(spark, newest_first, scratch):
    """The newest rows come first; the rest arrives after a stop and joins series that were apart."""
    folder = f"{scratch}/late"
    os.makedirs(folder)
    for name in ("contacts-001.parquet", "contacts-002.parquet"):
        os.link(f"{newest_first}/{name}", f"{folder}/{name}")
    first = streaming.call_sessions(spark, folder, f"{scratch}/series").agg(F.sum("calls")).first()[0]
    for name in ("contacts-003.parquet", "contacts-004.parquet"):
        os.link(f"{newest_first}/{name}", f"{folder}/{name}")
    got = streaming.call_sessions(spark, folder, f"{scratch}/series")
    everything = current_contacts(spark.read.parquet(os.path.join(data_root(), "odd", "contacts.parquet")))
    key = ["client_id", "first_call"]
    assert rows_of(got, key) == rows_of(sessions_of(everything), key)
    assert first < got.agg(F.sum("calls")).first()[0] == everything.count()


@pytest.mark.parametrize("partitions", [1, 9])
def test_call_series_equal_a_plain_walk(spark, partitions):
    """Made-up calls, most by one client, some at the same moment."""
    rng, start = random.Random(partitions), dt.datetime(2023, 1, 1)
    calls = [(i, rng.choice([1, 1, 1, 2]), start + dt.timedelta(hours=rng.randrange(4000)), int(rng.random() < 0.2)) for i in range(400)]
    frame = spark.createDataFrame(calls, "contact_id long, client_id long, contacted_at timestamp, y int")
    series, last = [], {}
    for _, client, at, y in sorted(calls, key=lambda c: c[2]):
        if client not in last or at - last[client][-1][0] > dt.timedelta(hours=20):
            last[client] = []
            series.append((client, last[client]))
        last[client].append((at, y))
    want = set()
    for client, own in series:
        success = min((at for at, y in own if y), default=None)
        want.add((client, own[0][0], own[-1][0], len(own), sum(y for _, y in own), success and sum(at <= success for at, _ in own)))
    assert {tuple(r) for r in sessions_of(frame, 20 * 3_600_000_000, partitions).collect()} == want
