"""Field-level differences between consecutive deliveries of the same record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from callscope.functions.expressions import col

def as_text(df: DataFrame, name: str) -> Column:
    """A field's value as text: timestamps with six fraction digits, other types by cast."""
    kind = df.schema[name].dataType
    if isinstance(kind, TimestampType):
        return F.date_format(col(name), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col(name).cast("string")


def field_changes(df: DataFrame, key: str, order: str, fields: Sequence[str]) -> DataFrame:
    """(key, order, previous_<order>, field, old_value, new_value) for every field that
    differs (NULL-safe) between a delivery and the key's previous distinct delivery.

    Deliveries with equal (key, order) must be identical copies: a copy compared with its
    twin changes nothing, and the next delivery's previous values are the same whichever
    twin precedes it, so copies need no separate de-duplication pass. One shuffle on the
    key and one sort feed the window, which only looks one row back; the differences are
    an inline array of the changed fields, all JVM-side.
    """
    prev = Window.partitionBy(key).orderBy(order)
    lagged = df.select(key, order, F.lag(order).over(prev).alias(f"previous_{order}"),
                             *[as_text(df, f).alias(f"_new_{i}") for i, f in enumerate(fields)],
                             *[F.lag(as_text(df, f)).over(prev).alias(f"_old_{i}") for i, f in enumerate(fields)])
    diffs = F.filter(
        F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"_old_{i}").alias("old_value"),
                           F.col(f"_new_{i}").alias("new_value")) for i, f in enumerate(fields)]),
        lambda s: ~s["old_value"].eqNullSafe(s["new_value"]))
    return (lagged.filter(F.col(f"previous_{order}").isNotNull())
            .select(key, order, f"previous_{order}", F.inline(diffs)))
