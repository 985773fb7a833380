"""Jobs over uploaded CSV files held as lines: parsing with quarantine, and both
classifier flows run from the parsed rows, each row identified by (file_name, line_no)."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.columns import FEED_COLUMNS
from callscope.plans.preparation import clean, export_prepared, model_input, prepared_table
from callscope.plans.training import evaluate, test_predictions
from callscope.sources.feed import check_lines, reject_summary, split_checked
from callscope.sources.storage import job_folder, latest_version, materialize, publish
from callscope.sources.tables import read_table

FEED_KEYS = ("file_name", "line_no")


def _root(spark: SparkSession, name: str, folder: str) -> str:
    return job_folder(spark, f"{name}/{hashlib.md5(folder.encode()).hexdigest()[:12]}")


def parse_feed(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Parse the feed, publish accepted rows and rejects under ``root``; return the accepted rows."""
    # Accepted rows and rejects come from one parse: the checked lines are written once.
    checked = materialize(check_lines(read_table(spark, folder, "feed_lines")), "checked-feed")
    rows, rejects = split_checked(checked)
    rows_path = publish(rows, f"{root}/rows")
    publish(rejects, f"{root}/rejects")
    return spark.read.parquet(rows_path)


def read_contact_feed(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Typed contact rows parsed from the uploaded files; rejected lines go to a quarantine table.

    Both tables are written as new versions under the job folder, so a re-run replaces what
    readers see and duplicates nothing.
    """
    root = output or _root(spark, "read_contact_feed", folder)
    parse_feed(spark, folder, root)
    return spark.read.parquet(latest_version(spark, f"{root}/rows"))


def feed_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per uploaded file and reason, the rejected lines and the share of the file they make,
    so each branch can be told which files to fix and why."""
    return reject_summary(check_lines(read_table(spark, folder, "feed_lines")))


def _split_parts():
    return [F.col("file_name"), F.lit(":"), F.col("line_no").cast("string")]


def csv_workflow(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Parse, clean (outliers too for the SVM), scale, train on the keyed 70%, report test quality."""
    name = f"csv_{kind}_workflow"
    root = _root(spark, name, folder)
    rows = parse_feed(spark, folder, f"{root}/feed")
    prepared = clean(rows, outliers=(kind == "svm"))
    prepared.model_input, prepared.scaling = model_input(prepared.cleaned, keys=FEED_KEYS,
                                                         split_parts=_split_parts())
    predictions, _ = test_predictions(prepared, kind, keys=FEED_KEYS, output=f"{root}/test_predictions")
    if kind == "logistic":
        from callscope.plans.profiles import profile_tables
        publish(profile_tables(prepared.cleaned), f"{root}/profiles")
        export_prepared(prepared_table(prepared.cleaned, prepared.scaling, FEED_KEYS, FEED_KEYS + FEED_COLUMNS),
                        f"{root}/prepared_csv")
    return evaluate(predictions)


def csv_logistic_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """The logistic flow from raw uploaded CSV lines."""
    return csv_workflow(spark, folder, "logistic")


def csv_svm_workflow(spark: SparkSession, folder: str) -> DataFrame:
    """The SVM flow (with outlier replacement) from raw uploaded CSV lines."""
    return csv_workflow(spark, folder, "svm")


