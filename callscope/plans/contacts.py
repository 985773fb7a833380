"""Row-level jobs on the contact table: projections, filters, fills, the placeholder
policy, outliers, splits, campaign conversion, CSV round trip and keyed upserts."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.columns import (
    CATEGORICAL, CONTACT_COLUMNS, CONTACTS_DDL, KEY, LABEL, LOAD_TIME, NUMERIC, POLICY_ORDER, SENTINEL)
from callscope.functions.expressions import col
from callscope.operators.clean import fit_mean_fill, fit_mode_fill, fit_outlier_replace, fit_sentinel_policy
from callscope.operators.features import keyed_split as add_keyed_split
from callscope.operators.history import field_changes
from callscope.operators.features import random_split as add_random_split
from callscope.operators.profile import value_counts, winners
from callscope.operators.upsert import LatestRowTable
from callscope.plans.preparation import contacts, current
from callscope.sources.storage import job_folder, latest_version, publish
from callscope.sources.tables import current_contacts, read_table

MODEL_INPUT_COLUMNS = ("contact_id", "duration", "campaign", "previous", "pdays", "emp_var_rate",
                       "cons_price_idx", "euribor3m", "nr_employed", "y")
DEFAULT_MATCH = {"poutcome": "success", "y": 1}

# Options that make a CSV folder read back exactly what was written: RFC-style quote
# doubling, no whitespace trimming, multi-line values and microsecond timestamps.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "encoding": "UTF-8",
}
# NULL is written as an unquoted empty field and an empty string as "". Reading with a
# marker that never occurs as the NULL text keeps the two apart: the parser itself turns an
# unquoted empty field into NULL.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001"}


def select_model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """contact_id, the logistic flow's eight raw inputs and the label, values unchanged."""
    return contacts(spark, folder).select(*MODEL_INPUT_COLUMNS)


def filter_contacts_by_values(spark: SparkSession, folder: str,
                              conditions: Mapping[str, object] | None = None) -> DataFrame:
    """Stored rows matching every column = literal condition exactly (NULL never matches)."""
    cond = F.lit(True)
    for c, v in (conditions or DEFAULT_MATCH).items():
        cond = cond & (col(c) == F.lit(v))
    return contacts(spark, folder).filter(cond)


def drop_unknown_rows(spark: SparkSession, folder: str, column: str = "marital") -> DataFrame:
    """Stored rows whose ``column`` is neither exactly 'unknown' nor NULL."""
    return contacts(spark, folder).filter(col(column) != F.lit(SENTINEL))


def fill_numeric_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """contact_id, loaded_at and the ten numerics as double, NULL replaced by the column mean."""
    df = contacts(spark, folder)
    return fit_mean_fill(df, NUMERIC).transform(df).select(KEY, LOAD_TIME, *NUMERIC)


def fill_category_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """contact_id, loaded_at and the seven categoricals, NULL replaced by the column's mode."""
    df = contacts(spark, folder)
    return fit_mode_fill(df, CATEGORICAL).transform(df).select(KEY, LOAD_TIME, *[col(c) for c in CATEGORICAL])


def replace_unknown_with_mode(spark: SparkSession, folder: str, column: str = "education") -> DataFrame:
    """contact_id, loaded_at and ``column`` with 'unknown' replaced by the column's winner.

    The winner is the most frequent value with 'unknown' and NULL as candidates (ties to the
    smallest value, NULL last); a winning 'unknown' changes nothing.
    """
    df = contacts(spark, folder)
    winner = winners(value_counts(df, [column])).collect()[0]["winner"]
    replaced = F.when(col(column) == F.lit(SENTINEL), F.lit(winner).cast("string")).otherwise(col(column))
    return df.select(KEY, LOAD_TIME, replaced.alias(column))


def resolve_unknowns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows after the sequential placeholder policy, all 27 columns."""
    df = contacts(spark, folder)
    return fit_sentinel_policy(df, POLICY_ORDER).transform(df)


def unknown_policy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per policy column: count at its turn, decision, replacement and rows left."""
    return fit_sentinel_policy(contacts(spark, folder), POLICY_ORDER).report(spark)


def replace_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """contact_id, loaded_at and the ten numerics as double, three-sigma outliers set to the mean."""
    df = contacts(spark, folder)
    return fit_outlier_replace(df, NUMERIC).transform(df).select(KEY, LOAD_TIME, *NUMERIC)


def keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct contact_id: its MD5 bucket (0..9999) and 'train' below 7000, else 'test'."""
    ids = contacts(spark, folder).select(KEY).distinct()
    return add_keyed_split(ids, F.col(KEY).cast("string")).select(KEY, "bucket", "split")


def random_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Current contacts split about 70/30 at random from a seeded generator."""
    return add_random_split(current(spark, folder, [KEY, LOAD_TIME]).select(KEY), 0.7, seed).select(KEY, "split")


def campaign_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign (from current contacts or the campaign table): name, contacts,
    subscriptions and rate.

    Current contacts are aggregated per campaign first (map-side partial aggregation keeps
    a hot campaign from reaching one task as raw rows), so the join only meets one row per
    campaign on each side.
    """
    per_campaign = (current_contacts(contacts(spark, folder)).groupBy("campaign_id")
                    .agg(F.count(F.lit(1)).alias("contacts"), F.count_if(col(LABEL) == 1).alias("subscribed")))
    names = read_table(spark, folder, "campaigns").select("campaign_id", "name")
    joined = per_campaign.join(names, "campaign_id", "full_outer")
    return joined.select(
        "campaign_id", "name",
        F.coalesce("contacts", F.lit(0).cast("bigint")).alias("contacts"),
        F.coalesce("subscribed", F.lit(0).cast("bigint")).alias("subscribed"),
        F.try_divide(F.col("subscribed").cast("double"), F.col("contacts")).alias("rate"))


def campaign_budget_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and subscriptions per campaign, per call and per euro of its budget."""
    budgets = read_table(spark, folder, "campaigns").select("campaign_id", "budget")
    counted = campaign_conversion(spark, folder).join(budgets, "campaign_id", "left")
    per_euro = F.when(col("budget") != 0, F.col("subscribed") / col("budget"))
    return counted.select("campaign_id", "name", "budget", F.col("contacts").alias("calls"),
                          F.col("subscribed").alias("subscriptions"), F.col("rate").alias("subscriptions_per_call"),
                          per_euro.alias("subscriptions_per_euro"))


def call_fatigue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Subscription rate by calls made in the campaign and by channel, to see when calls stop paying off."""
    counted = (current_contacts(contacts(spark, folder)).groupBy(F.col("campaign").alias("calls"), "contact")
               .agg(F.count(F.lit(1)).alias("contacts"), F.count_if(col(LABEL) == 1).alias("subscribed")))
    return counted.withColumn("rate", F.col("subscribed") / F.col("contacts"))


def write_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new CSV version under ``root`` (header, lossless quoting)."""
    return publish(df, root, "csv", **CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a CSV folder with a header; with no schema, types are inferred."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", "true")
    return reader.csv(path)


def write_contacts_csv(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write current contacts as a CSV folder and return the folder read back with the schema."""
    root = output or job_folder(spark, "write_contacts_csv")
    write_csv(current_contacts(contacts(spark, folder)).select(*[col(c) for c in CONTACT_COLUMNS]), root)
    return read_csv(spark, latest_version(spark, root), CONTACTS_DDL)


def contact_table(spark: SparkSession, root: str) -> LatestRowTable:
    """Keyed table of each contact's latest delivered row, stored under ``root``."""
    return LatestRowTable(spark, root, [KEY], [F.col(LOAD_TIME).desc()], CONTACTS_DDL)


def upsert_contacts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Merge contacts into the keyed table in batches, one per quarter of loaded_at, oldest first.

    A batch is known by its quarter and a checksum of its rows, so a quarter that has received more
    rows is merged again. Batches that are there with all their contacts are skipped, so a run that
    follows a stopped one goes on where that ended.
    """
    root = output or job_folder(spark, f"upsert_contacts/{hashlib.md5(folder.encode()).hexdigest()[:12]}")
    table = contact_table(spark, root)
    quarter = (F.year(LOAD_TIME) * 10 + F.quarter(LOAD_TIME)).cast("long")
    rows = contacts(spark, folder)

    def of_quarter(number: int | None) -> DataFrame:
        """Its rows. As a plain range of delivery times, it lets Parquet skip files and row groups without any."""
        q = F.lit(number).cast("long")
        first = F.make_date(F.floor(q / 10).cast("int"), (F.pmod(q, F.lit(10)) * 3 - 2).cast("int"), F.lit(1))
        return rows.filter((col(LOAD_TIME) >= first.cast("timestamp")) & (col(LOAD_TIME) < F.add_months(first, 3).cast("timestamp")))

    held = F.sum(F.xxhash64(*[col(c) for c in CONTACT_COLUMNS]).cast("decimal(38,0)"))
    batches = rows.groupBy(quarter.alias("quarter")).agg(held.alias("held"), F.count_distinct(KEY).alias("people"))
    merged = table.merged()
    for batch in batches.withColumn("batch_id", F.xxhash64("quarter", "held")).orderBy("quarter").collect():
        if merged.get(batch["batch_id"]) != batch["people"]:
            table.merge(of_quarter(batch["quarter"]), batch["batch_id"])
    return table.read()


def contact_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each correction changed: one row per contact, delivery and changed field, with
    the previous distinct delivery's value and the new one as text.

    Every contact column except the key and the delivery time is compared, so late
    subscriptions, corrected call lengths and filled-in answers all show up; exact repeated
    deliveries change nothing and give no row.
    """
    fields = [c for c in CONTACT_COLUMNS if c not in (KEY, LOAD_TIME)]
    return field_changes(read_table(spark, folder, "contacts"), KEY, LOAD_TIME, fields)
