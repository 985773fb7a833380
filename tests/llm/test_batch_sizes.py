"""Long texts reach Python workers in small batches, whatever their number."""

import pyarrow as pa
from pyspark.sql import functions as F

from callscope.llm.common import table


def test_long_texts_come_in_small_batches(spark, scratch):
    texts = spark.range(0, 240, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    texts.write.parquet(f"{scratch}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    found = table(spark, scratch, "documents").coalesce(1).mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r["rows"] for r in found) == 240
    assert max(r["size"] for r in found) < 6_000_000
