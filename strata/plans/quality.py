"""Quality checks, the rules-driven suite, the gate and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import workspace
from strata.operators import profiling, rules
from strata.operators import quality as Q
from strata.schemas import ORDER_STATUSES
from strata.sources.tables import read_table

CHECKED_TABLES = ("bronze_orders", "silver_orders", "customer_dim", "customer_feed")


def _tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, base_dir, t) for t in CHECKED_TABLES}


def check_not_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critical check that the customer feed has rows."""
    return Q.evaluate(read_table(spark, base_dir, "customer_feed"), [Q.not_empty("customer_feed")])


def check_no_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critical check that Bronze customer ids are never NULL."""
    return Q.evaluate(read_table(spark, base_dir, "bronze_orders"), [Q.no_nulls("bronze_orders", "customer_id")])


def check_unique_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critical check that Bronze order ids are unique, counting surplus rows."""
    return Q.evaluate(read_table(spark, base_dir, "bronze_orders"), [Q.no_duplicates("bronze_orders", "order_id")])


def check_allowed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Warning check of Bronze order statuses, with the first 20 offenders."""
    return Q.check_allowed_values(
        read_table(spark, base_dir, "bronze_orders"), "bronze_orders", "order_status", ORDER_STATUSES
    )


def check_count_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day drift of Bronze batch sizes, 20 percent limit."""
    return Q.count_drift(read_table(spark, base_dir, "bronze_orders"), "_ingestion_date", 20.0)


def quality_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enabled rule of the rules table, with the table it checked."""
    return rules.run_rules(spark, read_table(spark, base_dir, "dq_rules"), _tables(spark, base_dir))


def quality_suite_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the rules table and write the results; returns the stored results."""
    results = quality_suite(spark, base_dir)
    path = workspace.new_folder(spark, "quality_results")
    results.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("rule_id", "check_name", "status", "severity", "metric")


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per checked table: may publishing go on?"""
    return Q.gate(quality_suite(spark, base_dir), by=["table_name"])


def validate_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the rules table that would make a suite run wrong."""
    return rules.validate_rules(spark, read_table(spark, base_dir, "dq_rules"), _tables(spark, base_dir))


def profile_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows, NULLs and distinct values of every Bronze column."""
    return profiling.profile_columns(read_table(spark, base_dir, "bronze_orders"))


def batch_column_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, NULLs, least and greatest value of every column in every Bronze batch."""
    return profiling.batch_statistics(read_table(spark, base_dir, "bronze_orders"), "_ingestion_date")


def approx_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact rows and NULLs, estimated distinct values of every Bronze column."""
    return profiling.approx_profile(read_table(spark, base_dir, "bronze_orders"))


def approx_distinct_customers_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct customers per order day and region over Bronze."""
    return profiling.distinct_customers_daily(read_table(spark, base_dir, "bronze_orders"))


def approx_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of valid amounts per region."""
    return profiling.amount_quantiles(read_table(spark, base_dir, "silver_orders"))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most ordered products among completed Silver orders."""
    return profiling.top_products(read_table(spark, base_dir, "silver_orders"))


CHECK_NOT_EMPTY_SQL = """
SELECT 'customer_feed.not_empty' AS check_name,
       CASE WHEN count(*) > 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       'CRITICAL' AS severity, CAST(count(*) AS DOUBLE) AS metric
FROM customer_feed
"""

CHECK_NO_NULLS_SQL = """
SELECT 'bronze_orders.customer_id.no_nulls' AS check_name,
       CASE WHEN count(*) FILTER (WHERE customer_id IS NULL) = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       'CRITICAL' AS severity, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS DOUBLE) AS metric
FROM bronze_orders
"""

CHECK_UNIQUE_KEY_SQL = """
WITH m AS (SELECT count(*) - count(DISTINCT coalesce(order_id, chr(0) || 'null')) AS s FROM bronze_orders)
SELECT 'bronze_orders.order_id.no_duplicates' AS check_name,
       CASE WHEN s = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       'CRITICAL' AS severity, CAST(s AS DOUBLE) AS metric
FROM m
"""

CHECK_ALLOWED_VALUES_SQL = """
WITH bad AS (
  SELECT DISTINCT order_status AS v FROM bronze_orders
  WHERE order_status IS NOT NULL AND order_status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')
), m AS (
  SELECT count(*) AS n, coalesce(list(v ORDER BY v) FILTER (WHERE v IS NOT NULL), []) AS vs FROM bad
)
SELECT 'bronze_orders.order_status.valid_values' AS check_name,
       CASE WHEN n = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       'WARNING' AS severity, CAST(n AS DOUBLE) AS metric, vs[1:20] AS offenders
FROM m
"""

CHECK_COUNT_DRIFT_SQL = """
WITH c AS (SELECT _ingestion_date AS d, count(*) AS n FROM bronze_orders GROUP BY 1),
days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c
),
f AS (SELECT days.d, coalesce(c.n, 0) AS n FROM days LEFT JOIN c USING (d))
SELECT cur.d AS batch_date, prev.n AS previous_count, cur.n AS current_count,
       CASE WHEN prev.n > 0 THEN abs(cur.n - prev.n) / prev.n * 100 END AS pct_change,
       CASE WHEN prev.n = 0 OR abs(cur.n - prev.n) / prev.n * 100 <= 20.0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       CASE WHEN prev.n = 0 THEN 'INFO' ELSE 'WARNING' END AS severity
FROM f cur JOIN f prev ON cur.d = prev.d + INTERVAL 1 DAY
"""

VALIDATE_QUALITY_RULES_SQL = """
WITH cols AS (
  SELECT 'bronze_orders' AS t, column_name AS c FROM (DESCRIBE bronze_orders)
  UNION ALL SELECT 'silver_orders', column_name FROM (DESCRIBE silver_orders)
  UNION ALL SELECT 'customer_dim', column_name FROM (DESCRIBE customer_dim)
  UNION ALL SELECT 'customer_feed', column_name FROM (DESCRIBE customer_feed)
), r AS (
  SELECT q.*, EXISTS (SELECT 1 FROM cols WHERE cols.t = q.table_name AND cols.c = q.column_name) AS known
  FROM dq_rules q
), p AS (
  SELECT rule_id, 'unknown_table' AS problem FROM r
   WHERE table_name NOT IN ('bronze_orders', 'silver_orders', 'customer_dim', 'customer_feed')
  UNION ALL SELECT rule_id, 'unknown_check' FROM r
   WHERE check_type NOT IN ('not_empty', 'no_nulls', 'no_duplicates', 'valid_values', 'row_count_drift')
  UNION ALL SELECT rule_id, 'unknown_severity' FROM r WHERE severity NOT IN ('CRITICAL', 'WARNING', 'INFO')
  UNION ALL SELECT rule_id, 'missing_column' FROM r
   WHERE check_type IN ('no_nulls', 'no_duplicates', 'valid_values') AND (column_name IS NULL OR NOT known)
  UNION ALL SELECT rule_id, 'missing_allowed_values' FROM r
   WHERE check_type = 'valid_values' AND (allowed_values IS NULL OR len(allowed_values) = 0)
  UNION ALL SELECT rule_id, 'null_in_allowed_values' FROM r
   WHERE check_type = 'valid_values' AND list_count(allowed_values) < len(allowed_values)
  UNION ALL SELECT rule_id, 'missing_threshold' FROM r
   WHERE check_type = 'row_count_drift' AND threshold_pct IS NULL
)
SELECT DISTINCT rule_id, problem FROM p
"""



def _profile_sql(columns: tuple[str, ...]) -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
        f"count(DISTINCT {c}) AS distinct_count FROM bronze_orders"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql(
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
        "_ingestion_date",
        "_source_file",
    )
)



def _statistics_sql(columns: dict[str, str]) -> str:
    def bounds(column: str, kind: str) -> str:
        types = {"text": "VARCHAR", "number": "DOUBLE", "time": "TIMESTAMPTZ"}
        return ", ".join(
            (f"{bound}({column})" if name == kind else f"CAST(NULL AS {dtype})") + f" AS {bound}_{name}"
            for name, dtype in types.items()
            for bound in ("min", "max")
        )

    return "\nUNION ALL\n".join(
        f"SELECT _ingestion_date, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
        f"{bounds(c, kind)} FROM bronze_orders GROUP BY _ingestion_date"
        for c, kind in columns.items()
    )


BATCH_COLUMN_STATISTICS_SQL = _statistics_sql(
    {
        "order_id": "text",
        "customer_id": "text",
        "product_id": "text",
        "order_amount": "number",
        "order_status": "text",
        "order_date": "time",
        "region": "text",
        "_corrupt_record": "text",
        "_source_system": "text",
        "_ingestion_timestamp": "time",
        "_source_file": "text",
    }
)

APPROX_TOP_PRODUCTS_SQL = """
SELECT product_id, count(*) AS approx_orders FROM silver_orders
WHERE order_status = 'COMPLETED' AND product_id IS NOT NULL
GROUP BY product_id ORDER BY approx_orders DESC, product_id ASC LIMIT 20
"""
