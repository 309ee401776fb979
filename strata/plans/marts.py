"""Gold mart queries over Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import marts
from strata.operators.ranking import most_frequent
from strata.plans.common import LATEST_SILVER_SQL, run_clock
from strata.sources.tables import read_table


def daily_revenue_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue, orders and mean order value per order day and region,
    from the latest state of each order."""
    return marts.daily_revenue(read_table(spark, base_dir, "silver_orders"))


def revenue_by_order_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same mart grouped by the exact order time instead of the day."""
    return marts.daily_revenue(read_table(spark, base_dir, "silver_orders"), grain="timestamp")


def customer_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per customer: lifetime completed revenue, counts, first and
    last order time and favourite region."""
    return marts.customer_summary(read_table(spark, base_dir, "silver_orders"), run_clock())


def customer_summary_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer summary with one row per tied favourite region."""
    return marts.customer_summary(read_table(spark, base_dir, "silver_orders"), run_clock(), ties="all")


def customer_summary_valid_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer summary counting only completed orders with a valid amount as revenue."""
    return marts.customer_summary(read_table(spark, base_dir, "silver_orders"), run_clock(), valid_only=True)


_LATEST = f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_SILVER_SQL}) AS rn
    FROM silver_orders
  ) WHERE rn = 1
)"""

_CENTS = "CAST(round(order_amount * 100) AS BIGINT)"

DAILY_REVENUE_BY_REGION_SQL = f"""
WITH {_LATEST},
g AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS order_date, region,
         CAST(sum({_CENTS}) AS BIGINT) AS c, count(*) AS n, max(_silver_processed_at) AS _last_updated
  FROM latest WHERE order_status = 'COMPLETED' AND _dq_amount_valid
  GROUP BY 1, 2
)
SELECT order_date, region, c / 100.0 AS total_revenue, n AS total_orders,
       ((2 * c + n) // (2 * n)) / 100.0 AS avg_order_value, _last_updated
FROM g
"""

REVENUE_BY_ORDER_TIMESTAMP_SQL = f"""
WITH {_LATEST},
g AS (
  SELECT order_date, region,
         CAST(sum({_CENTS}) AS BIGINT) AS c, count(*) AS n, max(_silver_processed_at) AS _last_updated
  FROM latest WHERE order_status = 'COMPLETED' AND _dq_amount_valid
  GROUP BY 1, 2
)
SELECT order_date, region, c / 100.0 AS total_revenue, n AS total_orders,
       ((2 * c + n) // (2 * n)) / 100.0 AS avg_order_value, _last_updated
FROM g
"""


def _summary_sql(revenue_value: str, ties: bool) -> str:
    pick = "WHERE n = top" if ties else "WHERE rk = 1"
    return f"""
WITH {_LATEST},
agg AS (
  SELECT customer_id,
         count(*) AS total_orders,
         count(*) FILTER (WHERE order_status = 'COMPLETED') AS completed_orders,
         count({revenue_value}) AS counted,
         count(*) FILTER (WHERE isnan({revenue_value})) AS nans,
         CAST(sum(CASE WHEN NOT isnan({revenue_value}) THEN CAST(round({revenue_value} * 100) AS BIGINT) END) AS BIGINT) AS c,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM latest GROUP BY customer_id
),
regions AS (
  SELECT customer_id, region, count(*) AS n FROM latest GROUP BY customer_id, region
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, region ASC NULLS LAST) AS rk,
         max(n) OVER (PARTITION BY customer_id) AS top
  FROM regions
)
SELECT a.customer_id,
       CASE WHEN a.nans > 0 THEN CAST('NaN' AS DOUBLE)
            WHEN a.counted = 0 THEN NULL
            ELSE coalesce(a.c, 0) / 100.0 END AS total_lifetime_revenue,
       a.total_orders, a.completed_orders, a.first_order_date, a.last_order_date,
       r.region AS favourite_region,
       TIMESTAMPTZ '2025-07-07 00:00:00+00' AS _last_updated
FROM agg a JOIN (SELECT * FROM ranked {pick}) r ON a.customer_id = r.customer_id
"""


_ALL_COMPLETED = "CASE WHEN order_status = 'COMPLETED' THEN order_amount ELSE 0.0 END"
_VALID_COMPLETED = "CASE WHEN order_status = 'COMPLETED' AND _dq_amount_valid THEN order_amount ELSE 0.0 END"

CUSTOMER_ORDER_SUMMARY_SQL = _summary_sql(_ALL_COMPLETED, ties=False)
CUSTOMER_SUMMARY_TIES_SQL = _summary_sql(_ALL_COMPLETED, ties=True)
CUSTOMER_SUMMARY_VALID_ONLY_SQL = _summary_sql(_VALID_COMPLETED, ties=False)


def latest_order_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest state of every order over all Silver batches."""
    return marts.latest_orders(read_table(spark, base_dir, "silver_orders"))


def favourite_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent region per customer over the latest order states; NULL
    can win, ties go to the smallest region."""
    return most_frequent(marts.latest_orders(read_table(spark, base_dir, "silver_orders")), ["customer_id"], "region")


def favourite_region_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every region tied for most frequent per customer."""
    return most_frequent(
        marts.latest_orders(read_table(spark, base_dir, "silver_orders")), ["customer_id"], "region", ties="all"
    )


LATEST_ORDER_STATE_SQL = f"WITH {_LATEST}\nSELECT * EXCLUDE (rn) FROM latest"

FAVOURITE_REGION_SQL = f"""
WITH {_LATEST},
c AS (SELECT customer_id, region, count(*) AS n FROM latest GROUP BY 1, 2)
SELECT customer_id, region, n FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, region ASC NULLS LAST) AS rk FROM c
) WHERE rk = 1
"""

FAVOURITE_REGION_TIES_SQL = f"""
WITH {_LATEST},
c AS (SELECT customer_id, region, count(*) AS n FROM latest GROUP BY 1, 2)
SELECT customer_id, region, n FROM (
  SELECT *, max(n) OVER (PARTITION BY customer_id) AS top FROM c
) WHERE n = top
"""


def late_order_revenue_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order day, revenue that arrived after the first build of the daily mart."""
    return marts.late_revenue(read_table(spark, base_dir, "silver_orders"))


# Builds the mart anew for every batch.
LATE_ORDER_REVENUE_SHIFT_SQL = """
WITH builds AS (SELECT DISTINCT _ingestion_date AS build FROM silver_orders),
states AS (
  SELECT build, order_id, CAST(timezone('UTC', order_date) AS DATE) AS day, round(order_amount * 100) AS cents,
         order_status = 'COMPLETED' AND _dq_amount_valid AND order_amount > 0 AND order_amount < CAST('Infinity' AS DOUBLE) AS counts,
         row_number() OVER (PARTITION BY build, order_id ORDER BY order_date DESC NULLS LAST, _ingestion_timestamp DESC NULLS LAST,
           order_amount DESC NULLS LAST, order_status ASC NULLS LAST) AS rn
  FROM silver_orders JOIN builds ON _ingestion_date <= build
),
counted AS (SELECT build, order_id, day, CAST(cents AS BIGINT) AS cents FROM states WHERE rn = 1 AND counts),
firsts AS (SELECT day, min(build) AS first_build FROM counted GROUP BY day)
SELECT f.day AS order_date, f.first_build,
       sum(c.cents) FILTER (WHERE c.build = f.first_build) / 100.0 AS first_revenue,
       coalesce(sum(c.cents) FILTER (WHERE c.build = (SELECT max(build) FROM builds)), 0) / 100.0 AS final_revenue,
       coalesce(sum(c.cents) FILTER (WHERE c.build = (SELECT max(build) FROM builds) AND NOT EXISTS (
         SELECT 1 FROM counted o WHERE o.build = f.first_build AND o.order_id = c.order_id AND o.day IS NOT DISTINCT FROM c.day)), 0) / 100.0
         AS late_revenue
FROM firsts f JOIN counted c ON c.day IS NOT DISTINCT FROM f.day GROUP BY 1, 2
"""
