"""Results do not depend on the session time zone."""

import pytest

from oracle import assert_same
from strata.plans import cleaning, history, landing, marts, monitoring


@pytest.mark.parametrize(
    "query, sql",
    [
        (marts.daily_revenue_by_region, marts.DAILY_REVENUE_BY_REGION_SQL),
        (monitoring.late_arrival_report, monitoring.LATE_ARRIVAL_REPORT_SQL),
        (landing.conform_order_types, landing.CONFORM_ORDER_TYPES_SQL),
        (history.customer_orphan_orders, history.CUSTOMER_ORPHAN_ORDERS_SQL),
        (cleaning.clean_orders_batch, cleaning.CLEAN_ORDERS_BATCH_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_same_result_in_another_session_time_zone(spark, odd_dir, query, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(query(spark, odd_dir), odd_dir, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
