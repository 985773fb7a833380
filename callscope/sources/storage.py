"""Where jobs keep the tables they write.

Intermediate and output tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so they survive the loss of any executor and cut long lineages.
Only when that setting is absent in a local-mode session (a laptop or a test) does the
library pick a fresh local folder and register it as the checkpoint folder; on a cluster a
missing setting is an error, since a machine-local folder would vanish with its executor.

Nothing here deletes data. Re-runnable outputs are *versioned*: every run writes a new
folder and then records it in a small version log; readers take the newest recorded
version, so a re-run replaces what readers see without removing anything, and a run that
dies half-way leaves no visible partial output.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def workspace(spark: SparkSession) -> str:
    """Return the shared folder for job tables, taken from the session's checkpoint setting.

    The configured ``spark.checkpoint.dir`` itself is used (not the per-application folder
    Spark makes inside it), so a restarted application finds its jobs' earlier outputs and
    streaming checkpoints.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) for job tables")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="callscope-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder path no earlier run has used, under the workspace."""
    return f"{workspace(spark)}/callscope/{name}/{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


# Layout version of job folders; a change of stored formats takes a new number, so outputs
# and checkpoints written by an incompatible earlier layout are never resumed.
JOB_LAYOUT = "v3"


def job_folder(spark: SparkSession, name: str) -> str:
    """A stable folder for a named job's versioned outputs and checkpoints, under the workspace."""
    return f"{workspace(spark)}/callscope/jobs/{JOB_LAYOUT}/{name}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh workspace folder and return the table read back.

    Used where a result feeds several later passes: every pass then scans compact columnar
    files instead of recomputing the shuffles that produced them, and the lineage is cut.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def publish(df: DataFrame, root: str, fmt: str = "parquet", **options: str) -> str:
    """Write ``df`` as a new version under ``root`` and record it; return the version folder."""
    spark = df.sparkSession
    version = f"v-{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"
    path = f"{root}/{version}"
    df.write.format(fmt).options(**options).save(path)
    record = spark.createDataFrame(
        [(version, fmt, int(time.time() * 1_000_000))], "version string, format string, written_us long")
    record.coalesce(1).write.mode("append").json(f"{root}/_versions")
    return path


def latest_version(spark: SparkSession, root: str) -> str:
    """Folder of the newest recorded version under ``root``."""
    log = spark.read.schema("version string, format string, written_us long").json(f"{root}/_versions")
    row = log.orderBy(F.col("written_us").desc(), F.col("version").desc()).limit(1).collect()
    if not row:
        raise FileNotFoundError(f"no published version under {root}")
    return f"{root}/{row[0]['version']}"


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """The Parquet table at ``path``, empty before its first write. Any other failure to read is an error."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


def append_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add a stream's batch to the Parquet table at ``path``, with its id in ``batch_id``.

    After a stop, Spark runs the last batch again with the same rows and id. They may then be there
    twice, so readers count each row once (``read_batches``).
    """
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def read_batches(spark: SparkSession, path: str, ddl: str, *keys: str) -> DataFrame:
    """The rows of all batches at ``path``, once each; ``keys`` tell the rows of a batch apart."""
    return read_or_empty(spark, path, f"{ddl}, batch_id long").dropDuplicates(["batch_id", *keys])
