"""Exact distinct counts of every column, kept current batch by batch.

The store holds each value of a column once, with the first batch that had it,
and per batch the counts that follow from it. A new batch is compared with the
stored values alone; no earlier batch is read again.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import workspace
from strata.operators.profiling import sketch_key
from strata.schemas import BATCH_COLUMN
from strata.sources.sinks import staged
from strata.sources.tables import read_table

VALUES_SCHEMA = "column_name string, value string, batch date, later date"
COUNTS_SCHEMA = "batch date, column_name string, batch_distinct long, new_distinct long"


def _as_text(name: str, dtype: str) -> Column:
    """Text that is equal exactly when the values are; 0 and -0 are one value, and so is NaN."""
    value = F.col(name) + F.lit(0.0) if dtype in ("double", "float") else F.col(name)
    return sketch_key(value, dtype).cast("string")


def _stored(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """One table of all finished runs; what a stopped run left is passed over."""
    paths = [f"{store}/{run}/{table}" for run in workspace.done_labels(spark, store)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def batch_values(rows: DataFrame, batch_column: str, name: str) -> DataFrame:
    """Each value of the column ``name`` once per batch: ``batch, column_name, value``.

    A NULL stays as a row without a value, so that a column without any still gets its counts.
    """
    value = _as_text(name, dict(rows.dtypes)[name]).alias("value")
    return rows.select(F.col(batch_column).alias("batch"), F.lit(name).alias("column_name"), value).distinct()


def add_batches(spark: SparkSession, rows: DataFrame, store: str, batch_column: str = BATCH_COLUMN) -> None:
    """Add the batches of ``rows`` that ``store`` does not hold yet.

    ``batch_column`` is a date. Stored batches are filtered out before they are
    read, so adding one twice changes nothing. Batches may come in any order:
    where an older one has a value already stored, the value moves to it. Rows
    without a date belong to no batch and are left out. Run one call at a time.
    """
    held = [r.batch for r in _stored(spark, store, "counts", COUNTS_SCHEMA).select("batch").distinct().collect()]
    fresh = rows.where(F.col(batch_column).isNotNull() & ~F.col(batch_column).isin(held))
    if fresh.isEmpty():
        return
    run = uuid.uuid4().hex
    # One column after the other, so that no task has to hold the values of all columns.
    per_column = []
    for name in (c for c in rows.columns if c != batch_column):
        found = staged(batch_values(fresh, batch_column, name), "batch-values")
        per_column.append(found)
        firsts = found.where("value IS NOT NULL").groupBy("column_name", "value").agg(F.min("batch").alias("batch"))
        stored = _stored(spark, store, "values", VALUES_SCHEMA).where(F.col("column_name") == name)
        known = stored.groupBy("column_name", "value").agg(F.min("batch").alias("later"))
        moved = firsts.join(known, ["column_name", "value"], "left").where("later IS NULL OR batch < later")
        moved.select("column_name", "value", "batch", "later").write.mode("append").parquet(f"{store}/{run}/values")
    seen = reduce(DataFrame.unionAll, per_column)

    values = spark.read.schema(VALUES_SCHEMA).parquet(f"{store}/{run}/values")
    none = F.lit(0).cast("long")
    counts = seen.groupBy("batch", "column_name").agg(F.count("value").alias("batch_distinct")).withColumn("new_distinct", none)
    for batch, change in (("batch", 1), ("later", -1)):
        gained = values.where(F.col(batch).isNotNull()).groupBy(F.col(batch).alias("batch"), "column_name")
        counts = counts.unionByName(gained.agg(F.sum(F.lit(change)).alias("new_distinct")).withColumn("batch_distinct", none))
    counts.write.parquet(f"{store}/{run}/counts")
    workspace.mark_done(spark, store, [run])


def distinct_growth(spark: SparkSession, store: str, batch_column: str = BATCH_COLUMN) -> DataFrame:
    """Per batch and column: distinct values, those never seen before, and all up to then."""
    counts = _stored(spark, store, "counts", COUNTS_SCHEMA).groupBy("batch", "column_name")
    counts = counts.agg(F.sum("batch_distinct").alias("batch_distinct"), F.sum("new_distinct").alias("new_distinct"))
    so_far = Window.partitionBy("column_name").orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("new_distinct").over(so_far).alias("total_distinct")
    return counts.select(F.col("batch").alias(batch_column), "column_name", "batch_distinct", "new_distinct", total)


def batch_distinct_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many values each Bronze batch brought for the first time, per column."""
    store = workspace.new_folder(spark, "distinct-values")
    add_batches(spark, read_table(spark, base_dir, "bronze_orders"), store)
    return distinct_growth(spark, store)


def _growth_sql(columns: tuple[str, ...]) -> str:
    values = "\nUNION ALL\n".join(f"SELECT _ingestion_date AS d, '{c}' AS c, CAST({c} AS VARCHAR) AS v FROM bronze_orders" for c in columns)
    return f"""
WITH entries AS ({values}),
firsts AS (SELECT c, v, min(d) AS d FROM entries WHERE v IS NOT NULL GROUP BY c, v),
per_batch AS (SELECT d, c, count(DISTINCT v) AS n FROM entries GROUP BY d, c),
news AS (SELECT d, c, count(*) AS n FROM firsts GROUP BY d, c)
SELECT b.d AS _ingestion_date, b.c AS column_name, b.n AS batch_distinct, coalesce(news.n, 0) AS new_distinct,
       (SELECT count(*) FROM firsts f WHERE f.c = b.c AND f.d <= b.d) AS total_distinct
FROM per_batch b LEFT JOIN news USING (d, c)
"""


BATCH_DISTINCT_GROWTH_SQL = _growth_sql(
    (
        "order_id",
        "customer_id",
        "product_id",
        "order_amount",
        "order_status",
        "order_date",
        "region",
        "_corrupt_record",
        "_source_system",
        "_ingestion_timestamp",
        "_source_file",
    )
)
