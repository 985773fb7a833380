"""Parquet tables of the contact data and the 'current row' view of a delivered table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[F.Column]) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (e.g. latest delivery first).

    One shuffle on the key. Spark plans the ``row_number() = 1`` filter as a group limit that
    also runs before the shuffle, so repeated deliveries of a key are thinned map-side.
    Rows tied on ``order`` must be identical (true for repeats of a delivery), which makes
    the choice among them irrelevant.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def current_contacts(contacts: DataFrame) -> DataFrame:
    """Each contact's latest delivered row (greatest loaded_at); exact repeats count once.

    Rows are shuffled before they are sorted: few contacts repeat, so thinning them earlier would save
    little and sort, and spill, whole input splits.
    """
    return latest_of_each(contacts.repartition("contact_id"))


def latest_of_each(contacts: DataFrame) -> DataFrame:
    """``current_contacts`` of rows that are already partitioned by contact_id, without a shuffle."""
    return latest_rows(contacts, ["contact_id"], [F.col("loaded_at").desc()])
