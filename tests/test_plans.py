"""Plan shape of the read-only queries: no Python evaluation, no pairwise joins."""

import pytest

from strata.plans import history, marts, monitoring, quality

READ_ONLY = [
    marts.daily_revenue_by_region,
    marts.revenue_by_order_timestamp,
    marts.customer_order_summary,
    marts.customer_summary_ties,
    marts.customer_summary_valid_only,
    marts.latest_order_state,
    marts.favourite_region,
    quality.check_not_empty,
    quality.check_no_nulls,
    quality.check_unique_key,
    quality.check_allowed_values,
    quality.check_count_drift,
    quality.profile_columns,
    quality.approx_column_profile,
    quality.approx_distinct_customers_daily,
    quality.approx_amount_quantiles,
    quality.approx_top_products,
    quality.validate_quality_rules,
    history.classify_customer_changes,
    history.customer_as_of,
    history.customer_current,
    history.dimension_integrity_check,
    history.feed_duplicate_keys,
    history.revenue_by_customer_city_as_of,
    history.customer_orphan_orders,
    history.customer_change_counts,
    monitoring.late_arrival_report,
    monitoring.order_status_transitions,
    monitoring.repeated_bronze_loads,
    monitoring.batch_volume_anomalies,
    monitoring.order_amount_outliers,
    monitoring.silver_freshness,
    monitoring.customer_feed_drift,
]

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("query", READ_ONLY, ids=lambda q: q.__name__)
def test_plan_has_no_python_or_pairwise_join(spark, sf01, query):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = query(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    for op in BANNED:
        assert op not in plan, op


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = marts.daily_revenue_by_region(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan
    assert "_source_file" in plan  # tie-break column
    plan = monitoring.late_arrival_report(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    read = plan.split("ReadSchema: ", 1)[1].split("\n", 1)[0]
    assert "customer_id" not in read and "order_amount" not in read
