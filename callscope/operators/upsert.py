"""Keyed 'latest row' tables fed by batches.

The table keeps, per key, the row that sorts first by the given order (e.g. greatest loaded_at). A
merge appends the batch's own latest rows, so it costs in proportion to the batch and not to the
table; reading takes the latest row per key over all batches. Rows tied on the order are identical,
so a batch that is merged again changes nothing, whatever came in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions.expressions import col
from callscope.sources.storage import append_batch, read_or_empty
from callscope.sources.tables import latest_rows


class LatestRowTable:
    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[Column], ddl: str):
        self.spark, self.path, self.ddl = spark, path, ddl
        self.keys, self.order = list(keys), list(order)
        self.columns = [f.strip().split(" ")[0].strip("`") for f in ddl.split(",")]

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one batch: its latest row per key."""
        append_batch(latest_rows(batch.select(*map(col, self.columns)), self.keys, self.order), batch_id, self.path)

    def merged(self) -> dict[int, int]:
        """Number of keys that each batch has brought so far (one row per batch). A batch whose merge
        was stopped may lack some."""
        stored = read_or_empty(self.spark, self.path, f"{self.ddl}, batch_id long")
        return dict(map(tuple, stored.groupBy("batch_id").agg(F.count_distinct(*map(col, self.keys))).collect()))

    def read(self) -> DataFrame:
        """One row per key: its latest row over all batches."""
        return latest_rows(read_or_empty(self.spark, self.path, self.ddl), self.keys, self.order).select(*map(col, self.columns))
