"""Landing-file queries and the ingestion job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import workspace
from strata.functions.columns import utc_date
from strata.operators import files as FO
from strata.operators import quality as Q
from strata.schemas import BATCH_COLUMN, BRONZE_COLUMNS
from strata.sources import sinks
from strata.sources.splits import read_landed_records
from strata.sources.tables import read_table


def validate_feed_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header status and data lines of every landed file; files that are not
    OK are written to a quarantine list."""
    headers = FO.file_headers(read_table(spark, base_dir, "raw_order_lines"))
    path = workspace.new_folder(spark, "header_check")
    headers.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    stored.where(F.col("header_status") != FO.OK).write.mode("errorifexists").parquet(f"{path}-quarantine")
    return stored


def duplicate_file_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files whose content repeats an earlier file, with the original."""
    return FO.duplicate_deliveries(read_table(spark, base_dir, "raw_order_lines"))


def conform_order_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines of well-headed files typed to the order schema, with failed fields named."""
    return FO.conform_lines(read_table(spark, base_dir, "raw_order_lines"))


def ingest_landing_job(
    spark: SparkSession, landing: str, bronze_path: str, clock: Column, report_path: str, quoted_breaks: bool = False
) -> dict:
    """Ingest every file under ``landing`` into Bronze, appended by ingestion date.

    Large files are read by many tasks. With ``quoted_breaks`` quoted fields may
    hold line ends; see :func:`strata.sources.splits.read_landed_records`. Files
    whose header is not exactly the expected one give no rows; the report lists
    them and counts the data lines of every file.
    """
    landed = read_landed_records(spark, landing, quoted_breaks)
    sinks.append_as_read(FO.bronze_rows(landed.records, clock), bronze_path)
    FO.landing_report(landed.files).write.mode("errorifexists").parquet(report_path)
    return {"bronze": bronze_path, "report": report_path}


def gated_ingest_job(
    spark: SparkSession, landing: str, stored: DataFrame, bronze_path: str, results_path: str, clock: Column, threshold_pct: float = 20.0
) -> None:
    """Ingest landed files, judge every date's batch on its own and append those without a critical failure.

    A batch is a date folder, even if its files give no rows. It must have rows,
    and all of them an order id. Its size is also compared with that of the day
    before, in ``stored`` Bronze rows or among the new ones. All batches are
    judged in one pass over counts. The new rows are staged first, so a batch
    that fails leaves Bronze as it was. One result per batch and check is written
    to ``results_path``.
    """
    landed = read_landed_records(spark, landing)
    staging = workspace.new_folder(spark, "landed_rows")
    sinks.append_as_read(FO.bronze_rows(landed.records, clock), staging)
    # The schema is given, as there may be no rows at all.
    new_rows = spark.read.schema(stored.select(*BRONZE_COLUMNS).schema).parquet(staging)
    folders = landed.files.select(F.coalesce(FO.date_folder("source_file"), utc_date(clock)).alias(BATCH_COLUMN)).distinct()
    results = sinks.staged(batch_verdicts(folders, new_rows, stored, threshold_pct), "verdicts")
    published = [r[0] for r in results.where("published").select(BATCH_COLUMN).distinct().collect()]
    if published:
        sinks.append_as_read(new_rows.where(F.col(BATCH_COLUMN).isin(published)), bronze_path)
    results.write.mode("errorifexists").parquet(results_path)


def batch_verdicts(batches: DataFrame, new_rows: DataFrame, stored: DataFrame, threshold_pct: float) -> DataFrame:
    """Three check results for each of ``batches``, and whether it may be published."""
    counts = new_rows.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("order_id").isNull()).alias("nulls")
    )
    day_before = F.date_add(BATCH_COLUMN, 1).alias(BATCH_COLUMN)
    earlier = counts.select(day_before, "rows").unionByName(
        stored.groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows")).select(day_before, "rows")
    )
    judged = (
        batches.join(counts, BATCH_COLUMN, "left")
        .join(earlier.groupBy(BATCH_COLUMN).agg(F.sum("rows").alias("before")), BATCH_COLUMN, "left")
        .select(BATCH_COLUMN, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "before")])
        .withColumn("change", F.when(F.col("before") > 0, F.abs(F.col("rows") - F.col("before")) / F.col("before") * 100))
    )

    def result(check: str, passed: Column, severity: Column, metric: str) -> Column:
        status = F.when(passed, Q.PASSED).otherwise(Q.FAILED)
        return F.struct(
            F.lit(f"bronze_orders.{check}").alias("check_name"),
            status.alias("status"),
            severity.alias("severity"),
            F.col(metric).cast("double").alias("metric"),
            ((F.col("rows") > 0) & (F.col("nulls") == 0)).alias("published"),
        )

    drift = F.when(F.col("before") > 0, Q.WARNING).otherwise(Q.INFO)
    checks = F.array(
        result("not_empty", F.col("rows") > 0, F.lit(Q.CRITICAL), "rows"),
        result("order_id.no_nulls", F.col("nulls") == 0, F.lit(Q.CRITICAL), "nulls"),
        result("row_count_drift", F.col("change").isNull() | (F.col("change") <= threshold_pct), drift, "change"),
    )
    return judged.select(BATCH_COLUMN, F.inline(checks))


_FIELDS = """
split AS (
  SELECT source_file, line_no, line,
         regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
  FROM data
),
fields AS (
  SELECT *, list_transform(raw, lambda x: nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, ''))
         AS f
  FROM split
)"""

_TYPED = """
SELECT source_file, line_no, len(raw) AS field_count,
       f[1] AS order_id, f[2] AS customer_id, f[3] AS product_id,
       CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') OR f[4] = 'NaN'
            THEN CAST(f[4] AS DOUBLE) END AS order_amount,
       f[5] AS order_status,
       CAST(try_strptime(f[6] || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS TIMESTAMPTZ) AS order_date,
       f[7] AS region,
       list_filter([
         CASE WHEN f[4] IS NOT NULL AND NOT (regexp_full_match(f[4], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') OR f[4] = 'NaN')
              THEN 'order_amount' END,
         CASE WHEN f[6] IS NOT NULL AND try_strptime(f[6] || ' +0000', '%Y-%m-%d %H:%M:%S %z') IS NULL
                   OR (f[6] IS NOT NULL AND NOT regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
              THEN 'order_date' END], lambda x: x IS NOT NULL) AS type_errors
FROM fields
"""

CONFORM_ORDER_TYPES_SQL = (
    """
WITH ok AS (
  SELECT source_file FROM raw_order_lines
  WHERE line_no = 1 AND regexp_replace(line, '^﻿', '')
        = 'order_id,customer_id,product_id,order_amount,order_status,order_date,region'
),
data AS (
  SELECT source_file, line_no, line FROM raw_order_lines
  WHERE line_no > 1 AND line <> '' AND source_file IN (SELECT source_file FROM ok)
),"""
    + _FIELDS
    + _TYPED
)

VALIDATE_FEED_HEADERS_SQL = """
WITH h AS (
  SELECT source_file, min(landed_at) AS landed_at,
         regexp_replace(max(line) FILTER (WHERE line_no = 1), '^﻿', '') AS header,
         count(*) FILTER (WHERE line_no > 1 AND line <> '') AS data_lines
  FROM raw_order_lines GROUP BY source_file
),
n AS (SELECT *, string_split(header, ',') AS names FROM h),
e AS (SELECT ['order_id', 'customer_id', 'product_id', 'order_amount', 'order_status', 'order_date', 'region'] AS exp)
SELECT source_file, landed_at,
  CASE WHEN header = 'order_id,customer_id,product_id,order_amount,order_status,order_date,region' THEN 'OK'
       WHEN len(names) = 7 AND list_sort(names) = list_sort(exp) THEN 'REORDERED'
       WHEN len(names) > 7 AND list_has_all(names, exp) THEN 'WIDENED'
       ELSE 'OTHER' END AS header_status,
  data_lines
FROM n, e
"""

DUPLICATE_FILE_DELIVERIES_SQL = """
WITH c AS (
  SELECT source_file, min(landed_at) AS landed_at, count(*) AS lines,
         string_agg(line_no::VARCHAR || chr(1) || line, chr(2) ORDER BY line_no) AS body
  FROM raw_order_lines GROUP BY source_file
),
r AS (
  SELECT *, first_value(source_file) OVER (PARTITION BY body ORDER BY landed_at, source_file) AS original_file FROM c
)
SELECT source_file, original_file, lines FROM r WHERE source_file <> original_file
"""
