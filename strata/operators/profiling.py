"""Column profiles and sketch-based monitoring aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import normalize_code, trim_spaces, utc_date


def _per_column(df: DataFrame, columns: Sequence[str], stats: dict[str, callable]) -> DataFrame:
    """One aggregation over ``df`` for every (column, statistic), then one row per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        for name, fn in stats.items():
            aggs.append(fn(F.col(c)).alias(f"__{name}_{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("row_count"),
            *[F.col(f"__{name}_{i}").cast("long").alias(name) for name in stats],
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def profile_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact rows, NULLs and distinct non-NULL values of every column.

    Text compares exactly, NaN counts as one value and timestamps compare to
    the microsecond.
    """
    columns = list(columns or df.columns)
    return _per_column(
        df,
        columns,
        {"null_count": lambda c: F.count_if(c.isNull()), "distinct_count": lambda c: F.count_distinct(c)},
    )


#: Columns for least and greatest values, by the type they are shown in.
BOUNDS = {"text": "string", "number": "double", "time": "timestamp"}


def batch_statistics(df: DataFrame, batch_column: str) -> DataFrame:
    """Per batch and column: rows, NULLs, and the least and greatest value.

    The values stand in the pair that fits the column's type (``min_text``,
    ``max_text``, ``min_number`` ...); the other pairs are NULL. Text compares
    by code point and NaN is above every number. Everything merges map-side,
    so a large batch costs one scan and a row per task.
    """
    shown = {"string": "text", "timestamp": "time", "date": "time"}
    columns = [(c, shown.get(dtype, "number")) for c, dtype in df.dtypes if c != batch_column]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, (c, _) in enumerate(columns):
        aggs += [F.count(c).alias(f"__count_{i}"), F.min(c).alias(f"__min_{i}"), F.max(c).alias(f"__max_{i}")]
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("row_count"),
            (F.col("__rows") - F.col(f"__count_{i}")).alias("null_count"),
            *(
                (F.col(f"__{bound}_{i}") if name == kind else F.lit(None)).cast(dtype).alias(f"{bound}_{name}")
                for name, dtype in BOUNDS.items()
                for bound in ("min", "max")
            ),
        )
        for i, (c, kind) in enumerate(columns)
    ]
    return df.groupBy(batch_column).agg(*aggs).select(batch_column, F.inline(F.array(*rows)))


# HyperLogLog sketch size: 2**14 buckets, about 0.8% relative error.
SKETCH_LG_K = 14


def sketch_key(c: Column, dtype: str) -> Column:
    """A value the HLL sketch accepts (integer, string or binary) that is
    equal exactly when the values are: NaN is one value, timestamps compare
    to the microsecond."""
    if dtype in ("double", "float") or dtype.startswith("decimal"):
        return c.cast("string")
    if dtype.startswith("timestamp"):
        return F.unix_micros(c)
    if dtype == "date":
        return F.unix_date(c)
    if dtype in ("boolean", "tinyint", "smallint"):
        return c.cast("int")
    if dtype in ("int", "bigint", "string", "binary"):
        return c
    return F.to_json(F.struct(c))


def approx_distinct(c: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Estimated distinct non-NULL values from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_profile(df: DataFrame, columns: Sequence[str] | None = None, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Exact rows and NULLs with HLL sketch estimates of distinct values.

    Every statistic merges map-side and each sketch is a single compact
    buffer, so the cost is one scan with no per-value shuffle, unlike exact
    distinct counts.
    """
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__null_count_{i}"))
        aggs.append(approx_distinct(sketch_key(F.col(c), types[c]), lg_k).alias(f"__approx_distinct_{i}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("__rows").alias("row_count"),
            F.col(f"__null_count_{i}").cast("long").alias("null_count"),
            F.col(f"__approx_distinct_{i}").cast("long").alias("approx_distinct"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*rows)))


def approx_distinct_by(df: DataFrame, groups: Sequence[Column], value: Column, out: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct ``value`` per group; a hot group merges map-side."""
    return df.groupBy(*groups).agg(approx_distinct(value, lg_k).cast("long").alias(out))


def distinct_customers_daily(bronze: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customers per UTC order day and normalised region."""
    cust = trim_spaces("customer_id")
    rows = bronze.where(F.col("_corrupt_record").isNull() & F.col("order_date").isNotNull())
    counted = F.when(cust != F.lit(""), cust)
    return approx_distinct_by(
        rows,
        [utc_date("order_date").alias("order_date"), normalize_code("region").alias("region")],
        counted,
        "approx_customers",
        lg_k,
    )


def amount_quantiles(
    silver: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of valid amounts per region (Greenwald-Khanna
    summaries, merged map-side; rank error about ``1/accuracy``)."""
    a = F.col("order_amount")
    rows = silver.where(F.col("_dq_amount_valid") & (a > 0) & ~F.isnan(a) & (a != F.lit(float("inf"))))
    q = rows.groupBy("region").agg(F.percentile_approx(a, list(probabilities), accuracy).alias("__q"))
    names = [f"p{int(round(p * 100))}" for p in probabilities]
    return q.select("region", *[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def top_products(silver: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most ordered products among completed orders.

    Counts are combined map-side and only a per-partition top ``k`` reaches
    the final task, so the result is exact at the cost of one small shuffle.
    """
    rows = silver.where((F.col("order_status") == F.lit("COMPLETED")) & F.col("product_id").isNotNull())
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("approx_orders"))
    return counts.orderBy(F.col("approx_orders").desc(), F.col("product_id").asc()).limit(k)
