"""Whitening of embeddings, fitted with exact whole-number cross-products.

Entries become whole numbers. Each task packs the bits of every dimension,
plane by plane, across its rows into 64-bit words. The number of ones in the
AND of two planes, weighted by their places, adds up to the exact product of
two dimensions. Sums are centred as whole numbers too, so a large common offset
costs no precision before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, StructField, StructType

from strata.llm.tables import read_table, stored
from strata.llm.vectors import matrix, whole_vectors

SCALE = 64
OFFSET = 1_000_000
MOST_COMPONENTS = 16
#: Rows packed at once. Words are counted exactly in 64 bits up to 2^31 rows.
PACKED_ROWS = 1 << 15
#: Whole numbers may not be larger, so that 64 bits hold the sums of packed rows.
LARGEST = 1 << 40
#: Directions with a smaller share of the largest variance are rounding errors.
LEAST_VARIANCE = 1e-11
EXACT = DecimalType(38, 0)


class Fit(NamedTuple):
    """``rows`` distinct vectors with ``sums`` per dimension, and their main components, by falling variance."""

    rows: int
    sums: list[int]
    components: np.ndarray  # one column for each component, divided by its standard deviation
    explained: np.ndarray


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums over all rows of the products of each two columns, as Python numbers.

    Columns are shifted to start at zero, so few bit planes are needed; the
    shift is taken back at the end.
    """
    rows, width = x.shape
    low = x.min(axis=0)
    shifted = (x - low).astype(np.uint64)
    bits = max(1, int(shifted.max()).bit_length())
    planes = np.zeros((width * bits, -(-rows // 64) * 64), np.uint8)
    for bit in range(bits):
        planes[bit::bits, :rows] = ((shifted >> np.uint64(bit)) & np.uint64(1)).T
    words = np.packbits(planes, axis=1).view(np.uint64)
    ones = np.zeros((len(words), len(words)), np.int64)
    for i, word in enumerate(words):
        ones[i, i:] = np.bitwise_count(words[i:] & word).sum(axis=1, dtype=np.int64)
    ones = np.maximum(ones, ones.T).reshape(width, bits, width, bits)
    # 64 bits hold the weighted counts of some bits at a time; Python numbers hold their sum.
    products = np.zeros((width, width), object)
    for bit in range(bits):
        for other in range(bits):
            products += ones[:, bit, :, other].astype(object) * (1 << bit + other)
    low, sums = low.astype(object), shifted.sum(axis=0).astype(object)
    return products + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


def _in_blocks(batches: Iterator[pa.RecordBatch], column: int, width: int) -> Iterator[np.ndarray]:
    """The vectors of all batches in matrices of bounded size."""
    parts, size = [], 0
    for batch in batches:
        for start in range(0, len(batch), PACKED_ROWS):
            parts.append(matrix(batch.column(column).slice(start, PACKED_ROWS), width))
            size += len(parts[-1])
            if size >= PACKED_ROWS:
                yield np.concatenate(parts)
                parts, size = [], 0
    if size:
        yield np.concatenate(parts)


def _scatter(distinct: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Rows, sums per dimension and cross-products of distinct vectors. The driver gets one number for each pair of dimensions."""
    upper = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums, products = 0, np.zeros(width, object), np.zeros((width, width), object)
        for x in _in_blocks(batches, 0, width):
            rows += len(x)
            sums += x.sum(axis=0).astype(object)
            products += cross_products(x)
        if rows:
            first = np.concatenate([[-1], np.full(width, -1), upper[0]])
            second = np.concatenate([[-1], np.arange(width), upper[1]])
            values = [Decimal(v) for v in (rows, *sums, *products[upper])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(values, pa.decimal128(38, 0))],
                names=["first", "second", "value"],
            )

    schema = StructType([StructField("first", IntegerType()), StructField("second", IntegerType()), StructField("value", EXACT)])
    total = distinct.select("x").mapInArrow(multiply, schema).groupBy("first", "second").agg(F.sum("value").cast(EXACT).alias("value"))
    values = {(r["first"], r["second"]): int(r["value"]) for r in total.collect()}
    products = np.zeros((width, width), object)
    for i, j in zip(*upper):
        products[i, j] = products[j, i] = values[int(i), int(j)]
    return values[-1, -1], [values[-1, j] for j in range(width)], products


def fit(distinct: DataFrame, width: int, most_components: int = MOST_COMPONENTS) -> Fit:
    """Components of the covariance of ``distinct`` vectors ``x`` of ``width`` whole numbers."""
    rows, sums, products = _scatter(distinct, width)
    centred = rows * products - np.outer(np.array(sums, object), np.array(sums, object))
    # Python divides whole numbers of any size with a single rounding.
    covariance = np.array([[value / rows**2 for value in line] for line in centred.tolist()], float)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    used = (variances > LEAST_VARIANCE * max(variances[0], 0)).nonzero()[0][:most_components]
    return Fit(rows, sums, vectors[:, used] / np.sqrt(variances[used]), variances[used] / np.trace(covariance) if len(used) else variances[:0])


def _projected(x: np.ndarray, fitted: Fit) -> np.ndarray:
    """``x`` less its mean, on each component. Whole means are taken off first, so no digits are lost."""
    whole = np.array([s // fitted.rows for s in fitted.sums], np.int64)
    rest = np.array([s % fitted.rows / fitted.rows for s in fitted.sums])
    return ((x - whole) - rest) @ fitted.components


def _identity_error(distinct: DataFrame, width: int, fitted: Fit) -> float:
    """How far the covariance of the whitened ``distinct`` vectors is from the identity, at most."""
    size = fitted.components.shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in _in_blocks(batches, 0, width):
            y = _projected(x, fitted)
            mean = y.mean(axis=0)
            scatter = (y - mean).T @ (y - mean)
            yield pa.RecordBatch.from_arrays(
                [pa.array([len(x)], pa.int64()), pa.array([mean.tolist()]), pa.array([scatter.ravel().tolist()])], names=["rows", "mean", "scatter"]
            )

    blocks = distinct.select("x").mapInArrow(measure, "rows long, mean array<double>, scatter array<double>")
    # Scatter about the common mean: that within the blocks, and that of the blocks' means, which are close to zero.
    means = [F.sum(F.col("rows") * F.col("mean")[i]) / fitted.rows for i in range(size)]
    centre = np.array(blocks.agg(*means).first(), float) if size else np.zeros(0)
    shift = [F.col("mean")[i] - float(centre[i]) for i in range(size)]
    entries = [F.sum(F.col("scatter")[i * size + j] + F.col("rows") * shift[i] * shift[j]) for i in range(size) for j in range(i, size)]
    scatter = np.array(blocks.agg(*entries).first(), float) / fitted.rows
    identity = np.array([float(i == j) for i in range(size) for j in range(i, size)])
    return float(np.abs(scatter - identity).max())


def whitened_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = SCALE,
    offset: int = OFFSET,
    most_components: int = MOST_COMPONENTS,
) -> DataFrame:
    """One row for each vector and component: the vector's whitened coordinate, and the fit's figures.

    Entries become whole numbers x = floor(``scale`` * entry) + ``offset``.
    Mean and covariance are those of the distinct vectors, so copies carry no
    extra weight. ``component`` counts from 1 by falling variance, and
    ``explained`` is its share of all variance. ``n`` is the number of distinct
    vectors, ``deviation`` the squared distance of n * x from their sum, and
    ``identity_error`` the largest entry by which the covariance of the whitened
    distinct vectors misses the identity.

    Vectors that are null or hold null or non-finite entries are left out, and
    shorter ones are filled up with zeros. Directions without variance have no
    component, so a table with fewer than two different vectors, or none, gives
    no rows. Repeated rows and null ids are returned as they are; other columns
    are ignored.
    """
    spark = df.sparkSession
    id_type = df.schema[id_column].dataType
    schema = StructType(
        [
            StructField(id_column, id_type),
            StructField("component", IntegerType()),
            StructField("deviation", EXACT),
            StructField("whitened", DoubleType()),
        ]
    )
    vectors, extent = whole_vectors(df, id_column, vector_column, scale, offset)
    if extent.largest + abs(offset) > LARGEST:
        raise ValueError(f"entries are too large for a scale of {scale}")
    width, fitted = extent.width, None
    if extent.rows and width:
        distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
        fitted = fit(distinct, width, most_components)
    if fitted is None or not len(fitted.explained):
        empty = spark.createDataFrame([], schema)
        return _with_figures(empty, 0, [], 0.0)
    error = _identity_error(distinct, width, fitted)
    size = len(fitted.explained)
    # Squared distances from the sum fit in 64 bits for all but the largest tables.
    number = np.int64 if width * (2 * fitted.rows * (extent.largest + abs(offset))) ** 2 < 2.0**62 else object

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(fitted.sums, object)
        for batch in batches:
            x = matrix(batch.column(1), width)
            if not len(x):
                continue
            off = x.astype(object) * fitted.rows - sums
            squares = [Decimal(v) for v in (off * off).sum(axis=1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), size))),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(squares, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(len(x)), size))),
                    pa.array(_projected(x, fitted).ravel()),
                ],
                names=schema.names,
            )

    return _with_figures(vectors.mapInArrow(whiten, schema), fitted.rows, fitted.explained.tolist(), error)


def _with_figures(df: DataFrame, rows: int, explained: list[float], error: float) -> DataFrame:
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    first, component, deviation, whitened = df.columns
    return df.select(
        first,
        component,
        F.lit(rows).cast("long").alias("n"),
        deviation,
        whitened,
        F.get(shares, F.col(component) - 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, base: str) -> DataFrame:
    """The whitened coordinates of every embedding."""
    rows = whitened_vectors(read_table(spark, base, "embeddings"))
    return rows.withColumn("deviation", F.col("deviation").cast("long"))
