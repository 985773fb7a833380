"""Running totals within groups of any size.

A group's rows are dealt over tasks by their place in the order, so one that holds a third of the
table costs no more than its share. Each task sums its own rows. What comes before a task's first
row is one subtotal per earlier task, and only a group that goes on from one task to the next needs it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.sources.storage import materialize


def in_ranges(df: DataFrame, groups: Sequence[str], order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` dealt by groups and order into ranges, whose number is in ``_range``. Written once,
    because the bounds of the ranges come from a sample."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(n, *map(F.col, groups), *order).withColumn("_range", F.spark_partition_id())
    return materialize(dealt, "ranges")


def running_before(ranged: DataFrame, groups: Sequence[str], order: Sequence[Column], sums: Sequence[str] = (),
                   maxima: Sequence[str] = ()) -> DataFrame:
    """Add ``<column>_before``: the sum, or the maximum, over the rows of the same group that come
    earlier in ``order``; 0, or NULL, without any.

    ``ranged`` is an ``in_ranges`` table of the same groups, which may not be NULL, and order.
    """
    combine = {**{c: F.sum for c in sums}, **{c: F.max for c in maxima}}
    totals = ranged.groupBy(*groups, "_range").agg(*[f(c).alias(c) for c, f in combine.items()])
    by_range = Window.partitionBy(*groups).orderBy("_range")
    earlier = by_range.rowsBetween(Window.unboundedPreceding, -1)
    carried = (totals.select(*groups, "_range", F.lag("_range").over(by_range).isNotNull().alias("_goes_on"),
                             *[f(c).over(earlier).alias(f"_carried_{c}") for c, f in combine.items()])
               .filter("_goes_on").drop("_goes_on"))
    inside = Window.partitionBy(*groups, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *[f(c).over(inside).alias(f"_local_{c}") for c, f in combine.items()])
    # At most one group goes on into a range, so there are fewer carried rows than ranges.
    joined = local.join(F.broadcast(carried), [*groups, "_range"], "left")
    zero = F.lit(0)
    before = {c: F.coalesce(f"_local_{c}", zero) + F.coalesce(f"_carried_{c}", zero) for c in sums}
    before |= {c: F.greatest(f"_local_{c}", f"_carried_{c}") for c in maxima}
    return joined.select(*ranged.drop("_range").columns, *[value.alias(f"{c}_before") for c, value in before.items()])
