"""What happens from batch to batch: late revenue, slow drift of batch sizes, and batches that fail a check."""

import datetime as dt
import os

import pytest

from oracle import assert_same
from strata import workspace
from strata.functions.columns import timestamp_utc
from strata.operators.monitoring import volume_drift
from strata.plans import marts, monitoring
from strata.plans.landing import gated_ingest_job
from strata.schemas import EXPECTED_HEADER

MONDAY = dt.date(2025, 1, 6)


def test_late_revenue_and_drift_match_sql(spark, sf01, odd_dir):
    for base in (sf01, odd_dir):
        assert_same(marts.late_order_revenue_shift(spark, base), base, marts.LATE_ORDER_REVENUE_SHIFT_SQL)
        assert_same(monitoring.slow_volume_drift(spark, base), base, monitoring.SLOW_VOLUME_DRIFT_SQL)


def _drift(spark, counts):
    rows = [(MONDAY + dt.timedelta(i), "s", n) for i, n in enumerate(counts)]
    return volume_drift(spark.createDataFrame(rows, "batch_date date, _source_system string, row_count long")).orderBy("batch_date").collect()


@pytest.mark.parametrize("growth, flag", [(1.03, "rising"), (1 / 1.03, "falling")])
def test_steady_growth_is_found_within_ten_days(spark, growth, flag):
    weekly = [1000, 1100, 1050, 990, 1020, 400, 300]
    counts = weekly * 6 + [round(n * growth ** (i + 1)) for i, n in enumerate(weekly * 2)]
    rows = _drift(spark, counts)
    assert not any(r.rising or r.falling for r in rows[:42])
    assert any(r[flag] for r in rows[42:52])


@pytest.mark.parametrize("abnormal", [0, 1, 350, 3000, 10**9])
def test_one_abnormal_batch_is_no_drift(spark, abnormal):
    assert not any(r.rising or r.falling for r in _drift(spark, [1000] * 20 + [abnormal] + [1000] * 20))


def test_failed_batches_stay_out_of_bronze(spark, sf01):
    root, bronze, results = (workspace.new_folder(spark, n) for n in ("landing", "bronze", "results"))
    order = "{},C1,P1,1.00,COMPLETED,2025-06-30 10:00:00,NORTH"
    # Made-up deliveries: a good one, one without an order id, and one of a header alone.
    files = {"2030-07-01": [order.format("O1"), order.format("O2")], "2030-07-02": [order.format("O3"), order.format("")], "2030-07-03": []}
    for day, lines in files.items():
        os.makedirs(f"{root}/orders/{day}")
        with open(f"{root}/orders/{day}/api-1.csv", "w", encoding="utf-8") as out:
            out.write("\n".join([EXPECTED_HEADER, *lines]))
    stored = spark.read.parquet(f"{sf01}/bronze_orders.parquet")
    gated_ingest_job(spark, root, stored, bronze, results, timestamp_utc("2030-07-04 00:00:00"))
    assert sorted(r.order_id for r in spark.read.parquet(bronze).collect()) == ["O1", "O2"]
    got = {(str(r._ingestion_date)[-1], r.check_name.split(".", 1)[1]): (r.status, r.severity, r.metric, r.published) for r in spark.read.parquet(results).collect()}
    assert got == {
        ("1", "not_empty"): ("PASSED", "CRITICAL", 2.0, True),
        ("1", "order_id.no_nulls"): ("PASSED", "CRITICAL", 0.0, True),
        ("1", "row_count_drift"): ("PASSED", "INFO", None, True),
        ("2", "not_empty"): ("PASSED", "CRITICAL", 2.0, False),
        ("2", "order_id.no_nulls"): ("FAILED", "CRITICAL", 1.0, False),
        ("2", "row_count_drift"): ("PASSED", "WARNING", 0.0, False),
        ("3", "not_empty"): ("FAILED", "CRITICAL", 0.0, False),
        ("3", "order_id.no_nulls"): ("PASSED", "CRITICAL", 0.0, False),
        ("3", "row_count_drift"): ("FAILED", "WARNING", 100.0, False),
    }
