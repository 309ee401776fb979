"""Feed monitoring queries over Bronze and Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import history, monitoring
from strata.sources.tables import read_table


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Bronze batch, rows by days between order time and ingestion."""
    return monitoring.late_arrivals(read_table(spark, base_dir, "bronze_orders"))


def order_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes between successive deliveries of an order, Silver and Bronze together."""
    cols = ["order_id", "order_status", "_ingestion_timestamp"]
    silver = read_table(spark, base_dir, "silver_orders").select(*cols)
    bronze = read_table(spark, base_dir, "bronze_orders").where(F.col("_corrupt_record").isNull()).select(*cols)
    return monitoring.status_transitions(silver.unionByName(bronze))


def repeated_bronze_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source files loaded into Bronze more than once."""
    return monitoring.repeated_loads(read_table(spark, base_dir, "bronze_orders"))


def batch_volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily batch sizes per source system scored against same-weekday medians."""
    volumes = monitoring.daily_volumes(read_table(spark, base_dir, "bronze_orders"))
    return monitoring.volume_anomalies(volumes)


def slow_volume_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source systems whose daily batch size creeps up or down over weeks."""
    return monitoring.volume_drift(monitoring.daily_volumes(read_table(spark, base_dir, "bronze_orders")))


def order_amount_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver orders whose amount is implausible for their product."""
    return monitoring.amount_outliers(read_table(spark, base_dir, "silver_orders"))


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT _ingestion_date, _ingestion_date - CAST(timezone('UTC', order_date) AS DATE) AS d
  FROM bronze_orders WHERE _corrupt_record IS NULL
)
SELECT _ingestion_date,
       CASE WHEN d IS NULL THEN 'null' WHEN d < 0 THEN 'future' WHEN d <= 2 THEN CAST(d AS VARCHAR)
            WHEN d <= 7 THEN '3-7' WHEN d <= 30 THEN '8-30' ELSE '31+' END AS lateness,
       count(*) AS row_count
FROM r GROUP BY 1, 2
"""

ORDER_STATUS_TRANSITIONS_SQL = """
WITH d AS (
  SELECT trim(order_id, ' ') AS order_id, _ingestion_timestamp, upper(trim(order_status, ' ')) AS status
  FROM silver_orders
  UNION ALL
  SELECT trim(order_id, ' '), _ingestion_timestamp, upper(trim(order_status, ' '))
  FROM bronze_orders WHERE _corrupt_record IS NULL
),
s AS (
  SELECT order_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS n
  FROM d WHERE coalesce(order_id, '') <> ''
  WINDOW w AS (PARTITION BY order_id ORDER BY _ingestion_timestamp, status ASC NULLS FIRST)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM s WHERE n > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
"""

REPEATED_BRONZE_LOADS_SQL = """
SELECT _source_file, count(DISTINCT _ingestion_timestamp) AS loads, count(*) AS rows,
       min(_ingestion_timestamp) AS first_load, max(_ingestion_timestamp) AS last_load
FROM bronze_orders GROUP BY _source_file HAVING count(DISTINCT _ingestion_timestamp) > 1
"""


def silver_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Silver batch, delay from loading and from the latest order to processing."""
    return monitoring.batch_freshness(read_table(spark, base_dir, "silver_orders"))


def customer_feed_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed date, the share of restated customers that changed against the
    median of the dates before."""
    feed = read_table(spark, base_dir, "customer_feed")
    _, classified = history.replay_history(read_table(spark, base_dir, "customer_dim"), feed)
    return monitoring.change_share_drift(history.change_counts(feed, classified))


SILVER_FRESHNESS_SQL = """
SELECT _ingestion_date, count(*) AS rows, count(DISTINCT order_id) AS orders,
       max(order_date) AS latest_order_at, max(_silver_processed_at) AS processed_at,
       (epoch_us(max(_silver_processed_at)) - epoch_us(max(_ingestion_timestamp))) / 3600000000.0 AS load_to_process_hours,
       (epoch_us(max(_silver_processed_at)) - epoch_us(max(order_date))) / 3600000000.0 AS order_to_process_hours
FROM silver_orders GROUP BY _ingestion_date
"""

BATCH_VOLUME_ANOMALIES_SQL = """
WITH c AS (SELECT _ingestion_date AS d, _source_system AS s, count(*) AS n FROM bronze_orders GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
systems AS (SELECT DISTINCT s FROM c),
grid AS (SELECT days.d, systems.s FROM days JOIN systems ON true),
v AS (SELECT g.d, g.s, coalesce(c.n, 0) AS n FROM grid g LEFT JOIN c ON g.d = c.d AND g.s = c.s),
m AS (SELECT *, median(n) OVER (PARTITION BY s, dayofweek(d)) AS med FROM v)
SELECT d AS batch_date, s AS _source_system, n AS row_count,
       abs(log2((n + 1.0) / (med + 1.0))) AS score,
       abs(log2((n + 1.0) / (med + 1.0))) > log2(1.5) AS is_anomaly
FROM m
"""

SLOW_VOLUME_DRIFT_SQL = """
WITH RECURSIVE c AS (SELECT _ingestion_date AS d, _source_system AS s, count(*) AS n FROM bronze_orders GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
v AS (
  SELECT days.d, systems.s, coalesce(c.n, 0) AS n
  FROM days JOIN (SELECT DISTINCT s FROM c) systems ON true LEFT JOIN c ON c.d = days.d AND c.s = systems.s
),
w AS (
  SELECT v.d, v.s, v.n, row_number() OVER (PARTITION BY v.s ORDER BY v.d) AS i,
         CASE WHEN v.n > 0 AND b.n > 0 THEN greatest(-0.2::DOUBLE, least(0.2::DOUBLE, v.n / b.n::DOUBLE - 1)) ELSE 0 END AS change
  FROM v LEFT JOIN v b ON b.s = v.s AND b.d = v.d - 7
),
r AS (
  SELECT d, s, n, i, greatest(0::DOUBLE, change - 0.05) AS rise, greatest(0::DOUBLE, -change - 0.05) AS fall FROM w WHERE i = 1
  UNION ALL
  SELECT w.d, w.s, w.n, w.i, greatest(0::DOUBLE, r.rise + w.change - 0.05), greatest(0::DOUBLE, r.fall - w.change - 0.05)
  FROM r JOIN w ON w.s = r.s AND w.i = r.i + 1
)
SELECT d AS batch_date, s AS _source_system, n AS row_count, round(rise, 9) AS rise, round(fall, 9) AS fall,
       round(rise, 9) > 0.5 AS rising, round(fall, 9) > 0.5 AS falling
FROM r
"""
