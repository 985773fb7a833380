"""Streaming jobs. Every job reads its source with Structured Streaming, keeps a checkpoint
next to its output, and counts every row once, so a stop and restart at any point neither
loses nor repeats a row:

* scored rows go to Spark's file sink, whose commit log makes the output exactly-once;
* running totals are kept as one set of partial counts per batch and summed on read, so no
  watermark is needed and rows late by any amount still count; a batch that Spark runs again
  after a stop brings the same counts under the same batch id, which readers count once;
* "latest row wins" jobs keep each batch's latest row per key with the few columns that
  count, and take the latest per key on read, so totals stay exact when a newer row moves a
  contact to another campaign or replaces a score.

The output folders of a job default to a folder named after the job and its input under
the workspace, so running a job again resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.columns import (
    CATEGORICAL, CONTACTS_DDL, FEED_COLUMNS, FEED_DOUBLE, FEED_INTEGER, FEED_LINES_DDL, KEY, LABEL, LOAD_TIME,
    POLICY_ORDER, SCORES_DDL, SENTINEL)
from callscope.functions.expressions import long_form
from callscope.operators.profile import value_counts
from callscope.operators.upsert import LatestRowTable
from callscope.plans.clients import SESSION_GAP, sessions_of
from callscope.plans.contacts import contact_table
from callscope.plans.own_tables import FittedFlow
from callscope.plans.saved_models import fit_models, load_flow, models_path, save_models, saved_models
from callscope.sources.feed import check_attached, layouts, split_checked
from callscope.sources.storage import append_batch, job_folder, read_batches
from callscope.sources.tables import current_contacts


FILES_PER_BATCH = 1000


def source(spark: SparkSession, folder: str, table: str, ddl: str) -> DataFrame:
    """Stream the Parquet tables ``<table>*.parquet`` of ``folder``, single files or folders of
    part files."""
    return (spark.readStream.schema(ddl).option("maxFilesPerTrigger", FILES_PER_BATCH)
            .parquet(f"{folder.rstrip('/')}/{table}*.parquet"))


def static(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The same files as ``source`` would stream, read once as a static table."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def job_root(spark: SparkSession, name: str, folder: str, output: str | None) -> str:
    return output or job_folder(spark, f"{name}/{hashlib.md5(folder.encode()).hexdigest()[:12]}")


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source allows, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --- keyed latest rows ----------------------------------------------------------------

def stream_upsert_contacts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Keep each contact's latest delivered row while contact rows stream in.

    Each batch is merged into the keyed table (``upsert_contacts``' table); no watermark, so
    rows late by any amount still count.
    """
    root = job_root(spark, "stream_upsert_contacts", folder, output)
    table = contact_table(spark, f"{root}/table")
    stream = source(spark, folder, "contacts", CONTACTS_DDL)
    run_available(stream.writeStream.foreachBatch(lambda df, batch_id: table.merge(df, batch_id)),
                  f"{root}/checkpoint")
    return table.read()


# --- running counts -------------------------------------------------------------------

QUALITY_DDL = "column string, rows bigint, nulls bigint, unknowns bigint"
FREQUENCY_DDL = "column string, value string, n bigint"


def stream_quality_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running rows, NULLs and exact 'unknown' values per string column."""
    root = job_root(spark, "stream_quality_counts", folder, output)
    partials = f"{root}/partials"

    def per_batch(df: DataFrame, batch_id: int) -> None:
        counts = (long_form(df, POLICY_ORDER, cast="string").groupBy("column")
                  .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("nulls"),
                       F.count_if(F.col("value") == F.lit(SENTINEL)).alias("unknowns")))
        append_batch(counts, batch_id, partials)

    run_available(source(spark, folder, "contacts", CONTACTS_DDL).writeStream.foreachBatch(per_batch),
                  f"{root}/checkpoint")
    return (read_batches(spark, partials, QUALITY_DDL, "column").groupBy("column")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "nulls", "unknowns")]))


def stream_category_frequencies(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running frequency of every exact value (NULL included) of the categorical columns."""
    root = job_root(spark, "stream_category_frequencies", folder, output)
    partials = f"{root}/partials"
    run_available(source(spark, folder, "contacts", CONTACTS_DDL).writeStream.foreachBatch(
        lambda df, batch_id: append_batch(value_counts(df, CATEGORICAL), batch_id, partials)), f"{root}/checkpoint")
    return read_batches(spark, partials, FREQUENCY_DDL, "column", "value").groupBy("column", "value").agg(F.sum("n").cast("bigint").alias("n"))


# --- scoring with a fitted model ------------------------------------------------------

def scoring_flow(spark: SparkSession, folder: str, root: str, models: str | None = None) -> FittedFlow:
    """The saved logistic flow that scores the job at ``root``.

    A job that starts for the first time takes the models saved last at ``models``, by default those of
    the folder, fitting them if there are none. It keeps a copy, so that a restarted job never
    mixes the scores of two models.
    """
    own = f"{root}/model"
    if saved_models(spark, own).isEmpty():
        shared = models or models_path(spark, folder)
        if saved_models(spark, shared).isEmpty():
            save_models(fit_models(static(spark, folder, "contacts")), shared)
        save_models(saved_models(spark, shared), own)
    return load_flow(saved_models(spark, own))


def stream_score_contacts(spark: SparkSession, folder: str, output: str | None = None, models: str | None = None) -> DataFrame:
    """Score every arriving contact row with the saved preparation and logistic model.

    Each arriving row is filled, scaled (not clipped) and scored with plain expressions and
    appended through the exactly-once file sink.
    """
    root = job_root(spark, "stream_score_contacts", folder, output)
    flow = scoring_flow(spark, folder, root, models)
    out = flow.score(source(spark, folder, "contacts", CONTACTS_DDL), LOAD_TIME)
    run_available(out.writeStream.format("parquet").option("path", f"{root}/scores"), f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/scores")


# --- totals over the latest row per key -----------------------------------------------

CONVERSION_DDL = "contact_id bigint, loaded_at timestamp, campaign_id bigint, y int"
CALL_DDL = "contact_id bigint, loaded_at timestamp, client_id bigint, contacted_at timestamp, y int"
LATEST_SCORE_DDL = "contact_id bigint, model_version string, scored_at timestamp, score_id bigint, score double"


def stream_campaign_conversion(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running contacts, subscriptions and rate per campaign, each contact counted once with
    its latest row: a newer row replaces the older one's contribution, an older row arriving
    later changes nothing."""
    root = job_root(spark, "stream_campaign_conversion", folder, output)
    table = LatestRowTable(spark, f"{root}/contacts", [KEY], [F.col(LOAD_TIME).desc()], CONVERSION_DDL)
    run_available(source(spark, folder, "contacts", CONTACTS_DDL).writeStream.foreachBatch(
        lambda df, batch_id: table.merge(df, batch_id)), f"{root}/checkpoint")
    return (table.read().groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("contacts"), F.sum(LABEL).cast("bigint").alias("subscribed"))
            .withColumn("rate", F.try_divide(F.col("subscribed").cast("double"), F.col("contacts"))))


def stream_confusion_counts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Running confusion counts per model version while scores stream in.

    Only each (contact, version) pair's latest score counts (ties: larger score_id), even
    when it arrives before an older one; a pair whose latest score is NULL is left out. The
    labels are the contacts' latest rows, read as a static table.
    """
    root = job_root(spark, "stream_confusion_counts", folder, output)
    table = LatestRowTable(spark, f"{root}/scores", [KEY, "model_version"],
                           [F.col("scored_at").desc(), F.col("score_id").desc()], LATEST_SCORE_DDL)
    run_available(source(spark, folder, "campaign_scores", SCORES_DDL).writeStream.foreachBatch(
        lambda df, batch_id: table.merge(df, batch_id)), f"{root}/checkpoint")
    labels = current_contacts(static(spark, folder, "contacts").select(KEY, LOAD_TIME, LABEL)).select(KEY, LABEL)
    positive, subscribed = F.col("score") > 0.5, F.col(LABEL) == 1
    return (table.read().where("score is not null").join(labels, KEY).groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(positive & subscribed).alias("tp"),
                 F.count_if(positive & ~subscribed).alias("fp"), F.count_if(~positive & ~subscribed).alias("tn"),
                 F.count_if(~positive & subscribed).alias("fn")))


def call_sessions(spark: SparkSession, folder: str, output: str | None = None, gap: int = SESSION_GAP) -> DataFrame:
    """Each client's series of calls while contact rows stream in, to see how many calls in a row a
    subscription takes.

    The table keeps each call's latest row, so a late or corrected call may join two series or part one.
    """
    root = job_root(spark, "call_sessions", folder, output)
    table = LatestRowTable(spark, f"{root}/calls", [KEY], [F.col(LOAD_TIME).desc()], CALL_DDL)
    run_available(source(spark, folder, "contacts", CONTACTS_DDL).writeStream.foreachBatch(
        lambda df, batch_id: table.merge(df, batch_id)), f"{root}/checkpoint")
    return sessions_of(table.read(), gap)


# --- feed ingestion -------------------------------------------------------------------

def _typed_ddl() -> str:
    kinds = {c: "int" if c in FEED_INTEGER else "double" if c in FEED_DOUBLE else "string" for c in FEED_COLUMNS}
    return ", ".join(f"`{c}` {kind}" for c, kind in kinds.items())


LINE_DDL = "file_name string, line_no int, line string"
HEADER_DDL = "file_name string, header string"
CHECKED_DDL = f"{LINE_DDL}, reason string, {_typed_ddl()}"
LAYOUT = "struct<places: array<int>, size: int>"
LINE_KEY = ("file_name", "line_no")


def ingest_feed(spark: SparkSession, folder: str, output: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse feed lines arriving as a stream; return (accepted rows, rejects) over all batches.

    A line is parsed in the batch that brings the later of the line and its file's header. Lines
    that come before their header wait for it, and only these are read again. Lines whose header
    never came are rejects.
    """
    root = job_root(spark, "stream_ingest_feed", folder, output)
    headers_path, waiting_path, parsed_path = (f"{root}/{name}" for name in ("headers", "waiting", "parsed"))

    def headers() -> DataFrame:
        return read_batches(spark, headers_path, HEADER_DDL, "file_name")

    def waiting() -> DataFrame:
        return read_batches(spark, waiting_path, LINE_DDL, *LINE_KEY)

    def per_batch(df: DataFrame, batch_id: int) -> None:
        append_batch(df.where("line_no = 1").select("file_name", F.col("line").alias("header")), batch_id, headers_path)
        known = headers().where(F.col("batch_id") <= batch_id)
        lines = df.where("line_no > 1")
        append_batch(lines.join(known, "file_name", "left_anti"), batch_id, waiting_path)
        late = waiting().where(F.col("batch_id") < batch_id).drop("batch_id").join(
            layouts(known.where(F.col("batch_id") == batch_id)), "file_name")
        checked = check_attached(lines.join(layouts(known), "file_name").union(late))
        # Accepted rows have their typed columns; only rejects keep the text.
        append_batch(checked.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), batch_id, parsed_path)

    lines = source(spark, folder, "feed_lines", FEED_LINES_DDL).select("file_name", "line_no", "line")
    run_available(lines.writeStream.foreachBatch(per_batch), f"{root}/checkpoint")
    rows, rejects = split_checked(read_batches(spark, parsed_path, CHECKED_DDL, *LINE_KEY))
    orphans = waiting().drop("batch_id").join(headers(), "file_name", "left_anti")
    _, without_header = split_checked(check_attached(orphans.withColumn("layout", F.lit(None).cast(LAYOUT))))
    return rows, rejects.union(without_header)


def stream_ingest_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed contact rows of feed lines that arrive as a stream; see ``ingest_feed``."""
    return ingest_feed(spark, folder, output)[0]
