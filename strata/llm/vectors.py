"""Embedding vectors as whole numbers."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Extent(NamedTuple):
    """Number of vectors, entries in each, and the largest entry and sum of squares before the offset."""

    rows: int
    width: int
    largest: float
    square: float


def whole_vectors(df: DataFrame, id_column: str, vector_column: str, scale: int, offset: int = 0) -> tuple[DataFrame, Extent]:
    """``id`` and ``x``, the vector with floor(scale * entry) + offset for each entry, and the extent of all.

    Entries are scaled as doubles. Vectors that are null or hold a null or
    non-finite entry are left out. A shorter vector is filled up with zeros to
    the length of the longest.
    """
    entries = df[vector_column].cast("array<double>")
    # NaN counts as larger than every other number, the infinities included.
    finite = F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    usable = df.select(df[id_column].alias("id"), entries.alias("entries")).where(entries.isNotNull() & finite)
    size = F.transform("entries", lambda c: F.abs(c * F.lit(float(scale))) + 1)
    square = F.aggregate(size, F.lit(0.0), lambda total, c: total + c * c)
    extent = usable.agg(F.count(F.lit(1)), F.max(F.size("entries")), F.max(F.array_max(size)), F.max(square)).first()
    rows, width, largest, most = extent[0], extent[1] or 0, extent[2] or 0.0, extent[3] or 0.0
    whole = F.transform("entries", lambda c: F.floor(c * F.lit(float(scale))) + F.lit(offset))
    filled = F.concat(whole, F.array_repeat(F.lit(offset).cast("long"), F.lit(width) - F.size("entries")))
    return usable.select("id", filled.alias("x")), Extent(rows, width, largest, most)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """An array of equally long lists as a matrix with one row for each list."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
