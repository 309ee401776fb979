"""History audits and repair, batch statistics, gated marts and retention."""

import datetime as dt

import pytest

from oracle import assert_same, spark_rows
from strata import workspace
from strata.operators import history, marts
from strata.plans import history as H
from strata.plans import  quality
from strata.sources import sinks
from strata.sources.tables import read_table


@pytest.fixture(params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query, sql",
    [
        (H.customer_version_history, H.CUSTOMER_VERSION_HISTORY_SQL),
        (quality.batch_column_statistics, quality.BATCH_COLUMN_STATISTICS_SQL),
    ],
)
def test_queries_match_sql(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql)


def test_version_history_is_delivered_in_order(spark, sf01):
    rows = [(r.customer_id, r.version_no) for r in H.customer_version_history(spark, sf01).collect()]
    assert rows == sorted(rows)


def test_repair_matches_sql_and_is_stable(spark, tables):
    repaired = H.customer_dim_repair(spark, tables)
    assert_same(repaired.drop("_scd_updated_at"), tables, H.CUSTOMER_DIM_REPAIR_SQL)
    assert spark_rows(history.repair(repaired)) == spark_rows(repaired)
    faults = history.integrity(repaired)
    assert faults.count() == 0


def test_version_resumes_after_a_shorter_one(spark):
    day = dt.date
    rows = [
        ("k", "Ada", None, "Oslo", None, day(2024, 1, 1), day(9999, 12, 31), True, None),
        ("k", "Ada", None, "Bergen", None, day(2024, 3, 1), day(2024, 4, 1), False, None),
        ("k", "Ada", None, "Moss", None, day(2024, 5, 1), day(2024, 5, 1), False, None),
    ]
    dim = spark.createDataFrame(
        rows,
        "customer_id string, customer_name string, email string, city string, segment string, "
        "valid_from date, valid_to date, is_current boolean, _scd_updated_at timestamp",
    )
    got = sorted((r.valid_from, r.valid_to, r.city, r.is_current) for r in history.repair(dim).collect())
    assert got == [
        (day(2024, 1, 1), day(2024, 3, 1), "Oslo", False),
        (day(2024, 3, 1), day(2024, 4, 1), "Bergen", False),
        (day(2024, 4, 1), day(9999, 12, 31), "Oslo", True),
    ]
