"""Vectors as whole numbers, and sums over all vectors of a table without shuffling them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.top_vectors import usable

#: Scaled components beyond this, either way, count as this, so that sums of squares fit 64 bits.
LARGEST = 1 << 24


def finite_vectors(rows: DataFrame, vector: str, *columns: str) -> DataFrame:
    """``columns`` and ``vector`` (as array<double>) of the rows whose vector is there and holds no
    NULL or non-finite component."""
    return rows.where(usable(F.col(vector))).select(*columns, F.col(vector).cast("array<double>").alias("vector"))


def extent(vectors: DataFrame) -> tuple[int, int]:
    """Number of vectors and length of the longest one."""
    return tuple(vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first())


def scaled(vectors: pa.Array, scale: int, wide: int) -> np.ndarray:
    """floor(scale * x) as rows of ``wide`` whole numbers; shorter vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False))
    rows = np.zeros((len(sizes), wide), np.int64)
    rows[np.arange(wide) < sizes[:, None]] = np.clip(values, -LARGEST, LARGEST)
    return rows


def summed(vectors: DataFrame, part: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """Sum of the arrays of ``shape`` that ``part`` makes of each batch of the column ``vector``.

    A task adds up its batches and sends one number per cell, whatever its number of vectors. Only
    the total, which has the size of one array, comes to the driver. ``kind`` is 'double' or 'long'.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64 if kind == "long" else np.float64)
        for batch in batches:
            if batch.num_rows:
                total += part(batch.column(0))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], ["cell", "value"])

    sums = vectors.select("vector").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape, np.int64 if kind == "long" else np.float64)
    total.ravel()[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total
