"""Bronze to Silver queries: batch cleaning, backfill, gating, upsert and accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import workspace
from strata.operators import cleaning
from strata.plans import jobs
from strata.plans.common import CLEAN_BATCH_DATE, LATEST_ORDER_SQL, LATEST_SILVER_SQL, RUN_CLOCK, run_clock
from strata.schemas import BATCH_COLUMN, SILVER_COLUMNS
from strata.sources import sinks
from strata.sources.tables import read_table, table_path


def clean_orders_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean Bronze batch 2025-06-02 into a Silver partition; returns the partition as stored."""
    silver = workspace.new_folder(spark, "silver")
    jobs.clean_batch_job(spark, table_path(base_dir, "bronze_orders"), silver, CLEAN_BATCH_DATE, run_clock())
    return spark.read.parquet(silver).where(F.col(BATCH_COLUMN) == F.lit(CLEAN_BATCH_DATE).cast("date")).select(
        *SILVER_COLUMNS
    )


def clean_orders_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean every Bronze batch on its own into Silver; returns the stored table."""
    silver = workspace.new_folder(spark, "silver")
    jobs.backfill_job(spark, table_path(base_dir, "bronze_orders"), silver, run_clock())
    return spark.read.parquet(silver).select(*SILVER_COLUMNS)


def clean_orders_gated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean batch 2025-06-02, check it and publish only on no critical failure;
    returns the stored check results."""
    silver = workspace.new_folder(spark, "silver")
    results = workspace.new_folder(spark, "silver_checks")
    jobs.gated_clean_job(spark, table_path(base_dir, "bronze_orders"), silver, results, CLEAN_BATCH_DATE, run_clock())
    return spark.read.parquet(results)


def silver_upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored Silver plus every cleaned Bronze batch, one latest row per order,
    written as a new table version."""
    base = workspace.new_folder(spark, "silver_latest")
    path = jobs.upsert_latest_job(
        spark, read_table(spark, base_dir, "silver_orders"), read_table(spark, base_dir, "bronze_orders"), base, run_clock()
    )
    return spark.read.parquet(path)


def batch_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Bronze batch: rows read, malformed, incomplete, duplicate, kept, invalid amounts."""
    return cleaning.reconcile_batches(read_table(spark, base_dir, "bronze_orders"))


def quarantine_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every Bronze row cleaning rejects, with the reason, written partitioned by batch."""
    rejected = cleaning.quarantine(cleaning.label_rejects(read_table(spark, base_dir, "bronze_orders")))
    path = workspace.new_folder(spark, "quarantine")
    sinks.append_partitioned(rejected, path)
    return spark.read.parquet(path).select(*rejected.columns)


def latest_per_order_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch, every row tied on the latest order time of its order."""
    return cleaning.latest_ties_per_batch(read_table(spark, base_dir, "bronze_orders"))


_T = f"TIMESTAMPTZ '{RUN_CLOCK}+00'"

_PREPARED = """
prepared AS (
  SELECT trim(order_id, ' ') AS order_id, trim(customer_id, ' ') AS customer_id, product_id, order_amount,
         upper(trim(order_status, ' ')) AS order_status, order_date, upper(trim(region, ' ')) AS region,
         _source_system, _ingestion_timestamp, _ingestion_date, _source_file,
         coalesce(order_amount > 0 AND NOT isnan(order_amount) AND order_amount < CAST('Infinity' AS DOUBLE), false)
           AS _dq_amount_valid
  FROM bronze_orders
  WHERE {where} _corrupt_record IS NULL
    AND coalesce(trim(order_id, ' '), '') <> '' AND coalesce(trim(customer_id, ' '), '') <> ''
)"""

_CLEANED = f"""
cleaned AS (
  SELECT * EXCLUDE (rn), {_T} AS _silver_processed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY _ingestion_date, order_id ORDER BY {LATEST_ORDER_SQL}) AS rn
    FROM prepared
  ) WHERE rn = 1
)"""

CLEAN_ORDERS_BATCH_SQL = (
    "WITH "
    + _PREPARED.format(where=f"_ingestion_date = DATE '{CLEAN_BATCH_DATE}' AND")
    + ","
    + _CLEANED
    + "\nSELECT * FROM cleaned"
)

CLEAN_ORDERS_BACKFILL_SQL = "WITH " + _PREPARED.format(where="") + "," + _CLEANED + "\nSELECT * FROM cleaned"

SILVER_UPSERT_LATEST_SQL = (
    "WITH "
    + _PREPARED.format(where="")
    + ","
    + _CLEANED
    + f""",
candidates AS (
  SELECT order_id, customer_id, product_id, order_amount, order_status, order_date, region, _source_system,
         _ingestion_timestamp, _ingestion_date, _source_file, _dq_amount_valid, _silver_processed_at
  FROM silver_orders
  UNION ALL SELECT * FROM cleaned
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_SILVER_SQL}) AS rn FROM candidates
) WHERE rn = 1
"""
)

CLEAN_ORDERS_GATED_SQL = (
    "WITH "
    + _PREPARED.format(where=f"_ingestion_date = DATE '{CLEAN_BATCH_DATE}' AND")
    + ","
    + _CLEANED
    + """,
m AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE customer_id IS NULL) AS nulls,
         count(*) - count(DISTINCT coalesce(order_id, chr(0))) AS dups,
         count(DISTINCT order_status) FILTER (
           WHERE order_status IS NOT NULL AND order_status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')) AS bad
  FROM cleaned
)
SELECT 'silver_orders.not_empty', CASE WHEN n > 0 THEN 'PASSED' ELSE 'FAILED' END, 'CRITICAL', CAST(n AS DOUBLE) FROM m
UNION ALL SELECT 'silver_orders.customer_id.no_nulls', CASE WHEN nulls = 0 THEN 'PASSED' ELSE 'FAILED' END,
  'CRITICAL', CAST(nulls AS DOUBLE) FROM m
UNION ALL SELECT 'silver_orders.order_id.no_duplicates', CASE WHEN dups = 0 THEN 'PASSED' ELSE 'FAILED' END,
  'CRITICAL', CAST(dups AS DOUBLE) FROM m
UNION ALL SELECT 'silver_orders.order_status.valid_values', CASE WHEN bad = 0 THEN 'PASSED' ELSE 'FAILED' END,
  'WARNING', CAST(bad AS DOUBLE) FROM m
"""
)

_LABELLED = f"""
labelled AS (
  SELECT *,
    CASE WHEN _corrupt_record IS NOT NULL THEN 'corrupt'
         WHEN coalesce(trim(order_id, ' '), '') = '' OR coalesce(trim(customer_id, ' '), '') = '' THEN 'incomplete'
         WHEN row_number() OVER (
           PARTITION BY _ingestion_date,
             CASE WHEN _corrupt_record IS NULL AND coalesce(trim(order_id, ' '), '') <> ''
                   AND coalesce(trim(customer_id, ' '), '') <> '' THEN trim(order_id, ' ') END,
             _corrupt_record IS NULL AND coalesce(trim(order_id, ' '), '') <> ''
               AND coalesce(trim(customer_id, ' '), '') <> ''
           ORDER BY order_date DESC NULLS LAST, _ingestion_timestamp DESC NULLS LAST, order_amount DESC NULLS LAST,
             upper(trim(order_status, ' ')) ASC NULLS LAST, trim(customer_id, ' ') ASC NULLS LAST,
             product_id ASC NULLS LAST, upper(trim(region, ' ')) ASC NULLS LAST,
             _source_system ASC NULLS LAST, _source_file ASC NULLS LAST,
             order_id ASC NULLS LAST, customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
             region ASC NULLS LAST) > 1 THEN 'duplicate'
    END AS reject_reason,
    coalesce(order_amount > 0 AND NOT isnan(order_amount) AND order_amount < CAST('Infinity' AS DOUBLE), false)
      AS _dq_amount_valid
  FROM bronze_orders
)"""

BATCH_RECONCILIATION_SQL = (
    "WITH "
    + _LABELLED
    + """
SELECT _ingestion_date, count(*) AS rows_read,
       count(*) FILTER (WHERE reject_reason = 'corrupt') AS corrupt,
       count(*) FILTER (WHERE reject_reason = 'incomplete') AS incomplete,
       count(*) FILTER (WHERE reject_reason = 'duplicate') AS duplicates,
       count(*) FILTER (WHERE reject_reason IS NULL) AS kept,
       count(*) FILTER (WHERE reject_reason IS NULL AND NOT _dq_amount_valid) AS invalid_amount
FROM labelled GROUP BY _ingestion_date
"""
)

QUARANTINE_REJECTED_ROWS_SQL = (
    "WITH "
    + _LABELLED
    + """
SELECT order_id, customer_id, order_status, order_amount, _corrupt_record, _ingestion_timestamp, _ingestion_date,
       _source_file, reject_reason
FROM labelled WHERE reject_reason IS NOT NULL
"""
)

LATEST_PER_ORDER_TIES_SQL = (
    "WITH "
    + _PREPARED.format(where="")
    + """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, rank() OVER (PARTITION BY _ingestion_date, order_id ORDER BY order_date DESC NULLS LAST) AS rk
  FROM prepared
) WHERE rk = 1
"""
)
