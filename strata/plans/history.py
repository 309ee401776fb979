"""Customer dimension queries: merge, delta, replay, reads and checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import workspace
from strata.functions.columns import cents, money_from_cents, utc_date
from strata.operators import history, marts
from strata.operators.corrections import apply_backdated, latest_restatement
from strata.plans import jobs
from strata.plans.common import AS_OF_DATE, LATEST_SILVER_SQL, MERGE_DATE, RUN_CLOCK, run_clock
from strata.schemas import DIMENSION_COLUMNS
from strata.sources import sinks
from strata.sources.tables import read_table, table_path


# Day from which corrections of customer history take effect.
CORRECTION_DATE = _dt.date(2024, 10, 1)


def _feed_for(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    return history.clean_feed(history.feed_rows(read_table(spark, base_dir, "customer_feed"), day))


def customer_scd2_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the 2025-04-01 feed to the dimension; returns the new version as stored."""
    out = workspace.new_folder(spark, "customer_dim")
    result = jobs.merge_dimension_job(
        spark,
        read_table(spark, base_dir, "customer_dim"),
        read_table(spark, base_dir, "customer_feed"),
        MERGE_DATE,
        run_clock(),
        out,
    )
    return spark.read.parquet(result["path"]).select(*DIMENSION_COLUMNS)


def customer_scd2_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the closed and opened versions the 2025-04-01 merge writes, applied
    to a copy of the dimension as an upsert; returns the delta as stored."""
    dim = read_table(spark, base_dir, "customer_dim")
    changes = history.delta(dim, _feed_for(spark, base_dir, MERGE_DATE), MERGE_DATE, run_clock())
    base = workspace.new_folder(spark, "customer_dim_delta")
    changes.write.mode("errorifexists").parquet(f"{base}/delta")
    stored = spark.read.parquet(f"{base}/delta")
    history.apply_delta(dim, stored).write.mode("errorifexists").parquet(f"{base}/dimension")
    return stored


def classify_customer_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """NEW, CHANGED or UNCHANGED per customer of the 2025-04-01 feed."""
    dim = read_table(spark, base_dir, "customer_dim")
    return history.classify_changes(dim, _feed_for(spark, base_dir, MERGE_DATE)).select("customer_id", "change_type")


def customer_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension versions valid on 2024-06-30."""
    return history.as_of(read_table(spark, base_dir, "customer_dim"), AS_OF_DATE).select(*DIMENSION_COLUMNS)


def customer_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """The open version of every customer."""
    return history.current(read_table(spark, base_dir, "customer_dim")).select(*DIMENSION_COLUMNS)


def dimension_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose history breaks type-2 rules."""
    return history.integrity(read_table(spark, base_dir, "customer_dim"))


def feed_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers sent more than once on one feed date."""
    return history.duplicate_keys(read_table(spark, base_dir, "customer_feed"))


def customer_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit trail of the dimension: every version in order, with what changed since the one before."""
    return history.version_history(read_table(spark, base_dir, "customer_dim"))


def customer_dim_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dimension without overlapping versions, written as a new version of the table."""
    repaired = history.repair(read_table(spark, base_dir, "customer_dim"))
    path = sinks.write_version(spark, repaired, workspace.new_folder(spark, "customer_dim_repaired"))
    return spark.read.parquet(path).select(*DIMENSION_COLUMNS)


def customer_scd2_backdated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last state of every restated customer, fitted into the dimension's
    history from 2024-10-01 on and written as a new version of the table."""
    corrections = latest_restatement(read_table(spark, base_dir, "customer_feed"))
    dim = read_table(spark, base_dir, "customer_dim").select(*DIMENSION_COLUMNS)
    corrected = apply_backdated(dim, corrections, CORRECTION_DATE, run_clock())
    return spark.read.parquet(sinks.write_version(spark, corrected, workspace.new_folder(spark, "customer_dim")))


def customer_scd2_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply every feed date in order, one stored version per date; returns the last version."""
    out = workspace.new_folder(spark, "customer_dim_replay")
    path = jobs.replay_job(spark, table_path(base_dir, "customer_dim"), read_table(spark, base_dir, "customer_feed"), out)
    return spark.read.parquet(path).select(*DIMENSION_COLUMNS)


def customer_scd2_replay_single_pass(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replayed dimension computed for all feed dates in one pass."""
    final, _ = history.replay_history(read_table(spark, base_dir, "customer_dim"), read_table(spark, base_dir, "customer_feed"))
    return final


def customer_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed date of the replay: NEW, CHANGED, UNCHANGED keys and set-aside rows."""
    feed = read_table(spark, base_dir, "customer_feed")
    _, classified = history.replay_history(read_table(spark, base_dir, "customer_dim"), feed)
    return history.change_counts(feed, classified)


def _revenue_by_attribute_as_of(spark: SparkSession, base_dir: str, attribute: str) -> DataFrame:
    """Completed revenue per order day by a customer attribute on that day.

    Orders are first summed per (customer, day), so the range join against
    dimension history sees at most one row per customer and day, however
    hot a customer is.
    """
    orders = marts.completed_valid(marts.latest_orders(read_table(spark, base_dir, "silver_orders")))
    per_day = orders.groupBy("customer_id", utc_date("order_date").alias("day")).agg(
        F.sum(cents("order_amount")).alias("__cents"), F.count(F.lit(1)).alias("__n")
    )
    tagged = history.attribute_on_day(per_day, read_table(spark, base_dir, "customer_dim"), attribute)
    g = tagged.groupBy(F.col("day").alias("order_date"), attribute).agg(
        F.sum("__cents").alias("__cents"), F.sum("__n").alias("total_orders")
    )
    return g.select(
        "order_date", attribute, money_from_cents("__cents").alias("total_revenue"), F.col("total_orders").cast("long")
    )


def revenue_by_customer_city_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue per order day by the customer's city on that day."""
    return _revenue_by_attribute_as_of(spark, base_dir, "city")


def revenue_by_customer_segment_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue per order day by the customer's segment on that day."""
    return _revenue_by_attribute_as_of(spark, base_dir, "segment")


def customer_orphan_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows whose customer is unknown or had no valid version on the order day.

    The check runs on distinct (customer, day) pairs; only orphan pairs are
    joined back to the order rows, on both columns, which spreads a hot
    customer over its days.
    """
    silver = read_table(spark, base_dir, "silver_orders").withColumn("__day", utc_date("order_date"))
    dim = read_table(spark, base_dir, "customer_dim")
    pairs = silver.select("customer_id", "__day").distinct()
    p, d = pairs.alias("p"), dim.alias("d")
    covered = p.join(
        d,
        (F.col("p.customer_id") == F.col("d.customer_id"))
        & (F.col("d.valid_from") <= F.col("p.__day"))
        & (F.col("p.__day") < F.col("d.valid_to")),
        "left_semi",
    )
    orphans = pairs.alias("a").join(
        covered.alias("c"),
        (F.col("a.customer_id") == F.col("c.customer_id")) & F.col("a.__day").eqNullSafe(F.col("c.__day")),
        "left_anti",
    )
    known = dim.select("customer_id").distinct().withColumn("__known", F.lit(True))
    labelled = orphans.join(known, "customer_id", "left").select(
        "customer_id",
        "__day",
        F.when(F.col("__known").isNull(), F.lit("unknown_customer")).otherwise(F.lit("no_version_at_order_date")).alias("reason"),
    )
    s, o = silver.alias("s"), labelled.alias("o")
    return s.join(
        o, F.col("s.customer_id").eqNullSafe(F.col("o.customer_id")) & F.col("s.__day").eqNullSafe(F.col("o.__day")), "inner"
    ).select("s.order_id", "s.customer_id", "s.order_date", "s._ingestion_date", "o.reason")


_T = f"TIMESTAMPTZ '{RUN_CLOCK}+00'"
_E = f"DATE '{MERGE_DATE}'"

_FEED_E = f"""
f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC NULLS LAST,
      customer_name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST, segment ASC NULLS LAST) AS rn
    FROM customer_feed WHERE feed_date = {_E} AND customer_id IS NOT NULL
  ) WHERE rn = 1
),
cls AS (
  SELECT f.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = f.customer_id AND d.is_current) THEN 'NEW'
         WHEN EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = f.customer_id AND d.is_current
                      AND d.customer_name IS NOT DISTINCT FROM f.customer_name
                      AND d.city IS NOT DISTINCT FROM f.city) THEN 'UNCHANGED'
         ELSE 'CHANGED' END AS change_type
  FROM f
),
chg AS (SELECT customer_id FROM cls WHERE change_type = 'CHANGED')"""

CLASSIFY_CUSTOMER_CHANGES_SQL = f"WITH {_FEED_E}\nSELECT customer_id, change_type FROM cls"

CUSTOMER_SCD2_MERGE_SQL = f"""
WITH {_FEED_E}
SELECT d.customer_id, d.customer_name, d.email, d.city, d.segment, d.valid_from,
       CASE WHEN c.customer_id IS NOT NULL AND d.is_current THEN {_E} ELSE d.valid_to END AS valid_to,
       CASE WHEN c.customer_id IS NOT NULL AND d.is_current THEN false ELSE d.is_current END AS is_current,
       CASE WHEN c.customer_id IS NOT NULL AND d.is_current THEN {_T} ELSE d._scd_updated_at END AS _scd_updated_at
FROM customer_dim d LEFT JOIN chg c ON d.customer_id = c.customer_id
WHERE NOT (c.customer_id IS NOT NULL AND d.is_current AND d.valid_from = {_E})
UNION ALL
SELECT customer_id, customer_name, email, city, segment, {_E}, DATE '9999-12-31', true, {_T}
FROM cls WHERE change_type IN ('NEW', 'CHANGED')
"""

CUSTOMER_SCD2_DELTA_SQL = f"""
WITH {_FEED_E}
SELECT d.customer_id, d.customer_name, d.email, d.city, d.segment, d.valid_from, {_E} AS valid_to,
       false AS is_current, {_T} AS _scd_updated_at, 'close' AS change_kind
FROM customer_dim d JOIN chg c ON d.customer_id = c.customer_id
WHERE d.is_current AND d.valid_from <> {_E}
UNION ALL
SELECT customer_id, customer_name, email, city, segment, {_E}, DATE '9999-12-31', true, {_T}, 'open'
FROM cls WHERE change_type IN ('NEW', 'CHANGED')
"""

CUSTOMER_AS_OF_SQL = f"""
SELECT customer_id, customer_name, email, city, segment, valid_from, valid_to, is_current, _scd_updated_at
FROM customer_dim WHERE valid_from <= DATE '{AS_OF_DATE}' AND DATE '{AS_OF_DATE}' < valid_to
"""

CUSTOMER_CURRENT_SQL = """
SELECT customer_id, customer_name, email, city, segment, valid_from, valid_to, is_current, _scd_updated_at
FROM customer_dim WHERE is_current
"""

DIMENSION_INTEGRITY_CHECK_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS id FROM customer_dim),
pairs AS (
  SELECT a.customer_id, count(*) AS n FROM r a JOIN r b
    ON a.customer_id = b.customer_id AND a.id < b.id
   AND greatest(a.valid_from, b.valid_from) < least(a.valid_to, b.valid_to)
  GROUP BY a.customer_id
),
s AS (
  SELECT customer_id, count(*) AS versions, count(*) FILTER (WHERE is_current) AS current_versions,
         count(*) FILTER (WHERE valid_from >= valid_to) AS bad_intervals,
         count(*) FILTER (WHERE is_current <> (valid_to = DATE '9999-12-31')) AS open_mismatch
  FROM customer_dim GROUP BY customer_id
)
SELECT s.customer_id, s.versions, s.current_versions, coalesce(p.n, 0) AS overlapping_pairs,
       s.bad_intervals, s.open_mismatch
FROM s LEFT JOIN pairs p USING (customer_id)
WHERE s.current_versions > 1 OR coalesce(p.n, 0) > 0 OR s.bad_intervals > 0 OR s.open_mismatch > 0
"""

CUSTOMER_VERSION_HISTORY_SQL = """
SELECT customer_id, row_number() OVER w AS version_no, valid_from, valid_to, is_current,
       customer_name, email, city, segment,
       CASE WHEN row_number() OVER w > 1 THEN list_filter([
         CASE WHEN customer_name IS DISTINCT FROM lag(customer_name) OVER w THEN 'customer_name' END,
         CASE WHEN email IS DISTINCT FROM lag(email) OVER w THEN 'email' END,
         CASE WHEN city IS DISTINCT FROM lag(city) OVER w THEN 'city' END,
         CASE WHEN segment IS DISTINCT FROM lag(segment) OVER w THEN 'segment' END], lambda c: c IS NOT NULL)
       END AS changed_columns
FROM customer_dim
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from ASC NULLS FIRST, valid_to ASC NULLS FIRST,
  is_current ASC NULLS FIRST, customer_name ASC NULLS FIRST, email ASC NULLS FIRST, city ASC NULLS FIRST,
  segment ASC NULLS FIRST)
"""

# Without _scd_updated_at, which the repair takes from the rows it keeps.
CUSTOMER_DIM_REPAIR_SQL = """
WITH v AS (
  SELECT DISTINCT customer_id, customer_name, email, city, segment, valid_from, valid_to
  FROM customer_dim WHERE valid_from < valid_to
),
days AS (SELECT customer_id, valid_from AS a FROM v UNION SELECT customer_id, valid_to FROM v),
stretches AS (SELECT customer_id, a, lead(a) OVER (PARTITION BY customer_id ORDER BY a) AS b FROM days),
owned AS (
  SELECT v.*, s.a, s.b, row_number() OVER (PARTITION BY s.customer_id, s.a ORDER BY v.valid_from DESC, v.valid_to DESC,
    v.city ASC NULLS LAST, v.customer_name ASC NULLS LAST, v.email ASC NULLS LAST, v.segment ASC NULLS LAST) AS choice
  FROM stretches s JOIN v ON s.customer_id = v.customer_id AND v.valid_from <= s.a AND s.a < v.valid_to
  WHERE s.b IS NOT NULL
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY a) - row_number() OVER (
    PARTITION BY customer_id, customer_name, email, city, segment, valid_from, valid_to ORDER BY a) AS run
  FROM owned WHERE choice = 1
)
SELECT customer_id, customer_name, email, city, segment, min(a) AS valid_from, max(b) AS valid_to,
       max(b) = DATE '9999-12-31' AS is_current
FROM runs GROUP BY customer_id, customer_name, email, city, segment, runs.valid_from, runs.valid_to, run
"""

FEED_DUPLICATE_KEYS_SQL = """
SELECT feed_date, customer_id, count(*) AS copies,
       count(DISTINCT (customer_name, email, city, segment)) AS versions,
       max(extracted_at) AS latest_extracted_at
FROM customer_feed WHERE customer_id IS NOT NULL
GROUP BY feed_date, customer_id HAVING count(*) > 1
"""

def _revenue_as_of_sql(attribute: str) -> str:
    return f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_SILVER_SQL}) AS rn FROM silver_orders
  ) WHERE rn = 1 AND order_status = 'COMPLETED' AND _dq_amount_valid
),
o AS (SELECT *, CAST(timezone('UTC', order_date) AS DATE) AS day FROM latest),
m AS (
  SELECT o.order_id, o.day, o.order_amount, d.{attribute} AS attr,
         row_number() OVER (PARTITION BY o.order_id ORDER BY d.valid_from DESC NULLS LAST, d.valid_to DESC NULLS LAST,
                            d.{attribute} ASC NULLS LAST) AS rk
  FROM o LEFT JOIN customer_dim d
    ON d.customer_id = o.customer_id AND d.valid_from <= o.day AND o.day < d.valid_to
)
SELECT day AS order_date, attr AS {attribute},
       CAST(sum(CAST(round(order_amount * 100) AS BIGINT)) AS BIGINT) / 100.0 AS total_revenue,
       count(*) AS total_orders
FROM m WHERE rk = 1 GROUP BY 1, 2
"""


REVENUE_BY_CUSTOMER_CITY_AS_OF_SQL = _revenue_as_of_sql("city")
REVENUE_BY_CUSTOMER_SEGMENT_AS_OF_SQL = _revenue_as_of_sql("segment")

CUSTOMER_ORPHAN_ORDERS_SQL = """
SELECT s.order_id, s.customer_id, s.order_date, s._ingestion_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM customer_dim d WHERE d.customer_id = s.customer_id)
            THEN 'unknown_customer' ELSE 'no_version_at_order_date' END AS reason
FROM silver_orders s
WHERE NOT EXISTS (
  SELECT 1 FROM customer_dim d WHERE d.customer_id = s.customer_id
    AND d.valid_from <= CAST(timezone('UTC', s.order_date) AS DATE)
    AND CAST(timezone('UTC', s.order_date) AS DATE) < d.valid_to
)
"""

CUSTOMER_SCD2_BACKDATED_SQL = f"""
WITH c AS (
  SELECT customer_id, customer_name, email, city, segment FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY feed_date DESC, extracted_at DESC,
      customer_name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST, segment ASC NULLS LAST) AS rn
    FROM customer_feed WHERE customer_id IS NOT NULL
  ) WHERE rn = 1
),
v AS (
  SELECT d.*, DATE '{CORRECTION_DATE}' AS b, valid_from <= DATE '{CORRECTION_DATE}' AND valid_to > DATE '{CORRECTION_DATE}' AS valid
  FROM customer_dim d
),
todo AS (
  SELECT c.*, coalesce(least(
      (SELECT min(valid_from) FROM v WHERE v.customer_id = c.customer_id AND valid_from > b),
      (SELECT max(valid_to) FROM v WHERE v.customer_id = c.customer_id AND valid)), DATE '9999-12-31') AS until
  FROM c WHERE NOT EXISTS (
    SELECT 1 FROM v WHERE v.customer_id = c.customer_id AND valid
      AND v.customer_name IS NOT DISTINCT FROM c.customer_name AND v.city IS NOT DISTINCT FROM c.city)
),
kept AS (SELECT v.*, valid AND customer_id IN (SELECT customer_id FROM todo) AS hit FROM v)
SELECT customer_id, customer_name, email, city, segment, valid_from, CASE WHEN hit THEN b ELSE valid_to END AS valid_to,
       CASE WHEN hit THEN false ELSE is_current END AS is_current,
       CASE WHEN hit THEN TIMESTAMPTZ '{RUN_CLOCK}+00' ELSE _scd_updated_at END AS _scd_updated_at
FROM kept WHERE NOT hit OR valid_from < b
UNION ALL
SELECT customer_id, customer_name, email, city, segment, DATE '{CORRECTION_DATE}', until, until = DATE '9999-12-31',
       TIMESTAMPTZ '{RUN_CLOCK}+00'
FROM todo
"""
