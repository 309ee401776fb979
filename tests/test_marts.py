import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from strata.functions.columns import timestamp_utc
from strata.operators import marts
from strata.plans import marts as Q


@pytest.mark.parametrize(
    "name, sql",
    [
        ("daily_revenue_by_region", Q.DAILY_REVENUE_BY_REGION_SQL),
        ("revenue_by_order_timestamp", Q.REVENUE_BY_ORDER_TIMESTAMP_SQL),
        ("customer_order_summary", Q.CUSTOMER_ORDER_SUMMARY_SQL),
        ("customer_summary_ties", Q.CUSTOMER_SUMMARY_TIES_SQL),
        ("customer_summary_valid_only", Q.CUSTOMER_SUMMARY_VALID_ONLY_SQL),
    ],
)
def test_marts_match_sql(spark, sf01, name, sql):
    assert_same(getattr(Q, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize(
    "name, sql",
    [
        ("daily_revenue_by_region", Q.DAILY_REVENUE_BY_REGION_SQL),
        ("customer_order_summary", Q.CUSTOMER_ORDER_SUMMARY_SQL),
        ("customer_summary_ties", Q.CUSTOMER_SUMMARY_TIES_SQL),
    ],
)
def test_marts_on_odd_rows(spark, odd_dir, name, sql):
    assert_same(getattr(Q, name)(spark, odd_dir), odd_dir, sql)


SILVER = (
    "order_id string, customer_id string, product_id string, order_amount double, order_status string, "
    "order_date timestamp, region string, _source_system string, _ingestion_timestamp timestamp, "
    "_ingestion_date date, _source_file string, _dq_amount_valid boolean, _silver_processed_at timestamp"
)


def _row(oid, cust, amount, status, day, region, load=1, valid=True):
    t = dt.datetime(2025, 1, day, 10, tzinfo=dt.timezone.utc)
    lt = dt.datetime(2025, 1, 20, load, tzinfo=dt.timezone.utc)
    return (oid, cust, "P1", amount, status, t, region, "s", lt, lt.date(), "f", valid, lt)


def test_half_cent_mean_rounds_up(spark):
    rows = [_row("a", "c", 1.00, "COMPLETED", 1, "N"), _row("b", "c", 1.01, "COMPLETED", 1, "N")]
    out = marts.daily_revenue(spark.createDataFrame(rows, SILVER)).collect()
    assert out[0]["total_revenue"] == 2.01
    assert out[0]["avg_order_value"] == 1.01  # 1.005 rounds half-up


def test_latest_state_counts_once(spark):
    rows = [
        _row("a", "c", 5.0, "PENDING", 1, "N", load=1),
        _row("a", "c", 5.0, "COMPLETED", 1, "N", load=2),
    ]
    out = marts.daily_revenue(spark.createDataFrame(rows, SILVER)).collect()
    assert [(r.total_orders, r.total_revenue) for r in out] == [(1, 5.0)]


def test_summary_revenue_nan_null_and_zero(spark):
    rows = [
        _row("a", "nan", float("nan"), "COMPLETED", 1, "N", valid=False),
        _row("b", "null", None, "COMPLETED", 1, "N", valid=False),
        _row("c", "zero", 3.0, "PENDING", 1, None),
    ]
    clock = timestamp_utc("2025-07-07 00:00:00")
    out = {r.customer_id: r for r in marts.customer_summary(spark.createDataFrame(rows, SILVER), clock).collect()}
    assert out["nan"].total_lifetime_revenue != out["nan"].total_lifetime_revenue
    assert out["null"].total_lifetime_revenue is None
    assert out["zero"].total_lifetime_revenue == 0.0
    assert out["zero"].favourite_region is None


def test_favourite_region_ties(spark):
    rows = [_row("a", "c", 1.0, "COMPLETED", 1, "N"), _row("b", "c", 1.0, "COMPLETED", 1, "E"),
            _row("d", "c", 1.0, "COMPLETED", 1, None), _row("e", "c", 1.0, "COMPLETED", 1, None)]
    clock = timestamp_utc("2025-07-07 00:00:00")
    df = spark.createDataFrame(rows, SILVER)
    one = marts.customer_summary(df, clock).collect()
    assert [r.favourite_region for r in one] == [None]  # NULL is the most frequent value
    rows2 = rows[:3]
    df2 = spark.createDataFrame(rows2, SILVER)
    assert [r.favourite_region for r in marts.customer_summary(df2, clock).collect()] == ["E"]
    tied = sorted(r.favourite_region or "~" for r in marts.customer_summary(df2, clock, ties="all").collect())
    assert tied == ["E", "N", "~"]


def test_plan_uses_group_limit_and_no_python(spark, sf01):
    plan = Q.daily_revenue_by_region(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name, sql",
    [
        ("latest_order_state", Q.LATEST_ORDER_STATE_SQL),
        ("favourite_region", Q.FAVOURITE_REGION_SQL),
        ("favourite_region_ties", Q.FAVOURITE_REGION_TIES_SQL),
    ],
)
def test_ranking_queries_match_sql(spark, odd_dir, name, sql):
    assert_same(getattr(Q, name)(spark, odd_dir), odd_dir, sql)


def test_lineage_columns(spark):
    from strata.operators.lineage import add_lineage

    df = spark.createDataFrame([("a",)], "x string")
    out = add_lineage(df, "api", timestamp_utc("2025-01-02 03:04:05"), F.lit(dt.date(2025, 1, 2)), F.lit("f.csv")).first()
    assert (out._source_system, out._ingestion_date, out._source_file) == ("api", dt.date(2025, 1, 2), "f.csv")
    assert out._ingestion_timestamp.replace(tzinfo=None) == dt.datetime(2025, 1, 2, 3, 4, 5)
