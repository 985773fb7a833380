"""Reusable column expressions.

Every helper returns a ``Column`` made of built-in Spark functions, so it runs inside
whole-stage code generation with no Python on the row path.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Column reference that tolerates names that are SQL keywords (such as ``default``)."""
    return F.col(f"`{name}`")


def hash_bucket(*parts: Column | str, salt: str = "42:", modulo: int = 10000) -> Column:
    """Repeatable bucket of a key: the first 8 hex digits of MD5(salt + parts), mod ``modulo``.

    The bucket depends only on the key's text, never on partitioning, order or other rows,
    which makes it a split that every engine and every re-run reproduces.
    """
    text = F.concat(F.lit(salt), *[p if isinstance(p, Column) else F.lit(p) for p in parts])
    head = F.substring(F.md5(text), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % F.lit(modulo)).cast("int")


def split_label(bucket: Column, train_below: int = 7000) -> Column:
    """'train' for buckets below ``train_below``, else 'test'."""
    return F.when(bucket < F.lit(train_below), F.lit("train")).otherwise(F.lit("test"))


def is_sentinel(c: Column, sentinel: str) -> Column:
    """True when the value is exactly the placeholder (case and spaces matter); NULL is not."""
    return F.coalesce(c == F.lit(sentinel), F.lit(False))


def long_form(df: DataFrame, columns: Sequence[str], keep: Iterable[str] = (),
              name: str = "column", value: str = "value", cast: str | None = None) -> DataFrame:
    """Unpivot ``columns`` into (``name``, ``value``) rows, one per input row and column."""
    values = [col(c).cast(cast) if cast else col(c) for c in columns]
    pairs = F.array(*[F.struct(F.lit(c).alias(name), v.alias(value)) for c, v in zip(columns, values)])
    return df.select(*[col(k) for k in keep], F.inline(pairs))
