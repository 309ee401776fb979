import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from strata import workspace
from strata.functions.columns import timestamp_utc
from strata.operators import cleaning
from strata.plans import cleaning as P


@pytest.mark.parametrize(
    "name",
    [
        "clean_orders_batch",
        "clean_orders_backfill",
        "clean_orders_gated",
        "silver_upsert_latest",
        "batch_reconciliation",
        "quarantine_rejected_rows",
        "latest_per_order_ties",
    ],
)
def test_cleaning_matches_sql(spark, sf01, name):
    assert_same(getattr(P, name)(spark, sf01), sf01, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["batch_reconciliation", "quarantine_rejected_rows", "clean_orders_backfill"])
def test_cleaning_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


def test_reconciliation_law(spark, sf01):
    for r in P.batch_reconciliation(spark, sf01).collect():
        assert r.rows_read == r.corrupt + r.incomplete + r.duplicates + r.kept


def test_kept_plus_quarantined_is_input(spark, sf01):
    bronze = P.read_table(spark, sf01, "bronze_orders")
    labelled = cleaning.label_rejects(bronze)
    kept = labelled.where(F.col("reject_reason").isNull()).count()
    assert kept + P.quarantine_rejected_rows(spark, sf01).count() == bronze.count()
    assert kept == P.clean_orders_backfill(spark, sf01).count()


BRONZE = (
    "order_id string, customer_id string, product_id string, order_amount double, order_status string, "
    "order_date timestamp, region string, _corrupt_record string, _source_system string, "
    "_ingestion_timestamp timestamp, _ingestion_date date, _source_file string"
)


def _b(oid, cust, amount=1.0, status="COMPLETED", hour=1, region="NORTH", corrupt=None, load=1, day=2):
    t = None if hour is None else dt.datetime(2025, 6, 1, hour, tzinfo=dt.timezone.utc)
    lt = dt.datetime(2025, 6, day, load, tzinfo=dt.timezone.utc)
    return (oid, cust, "P1", amount, status, t, region, corrupt, "api", lt, lt.date(), "f.csv")


def test_cleaning_rules_on_hand_made_rows(spark):
    rows = [
        _b(" A ", " c1 ", status=" completed\t", region=" north "),
        _b("B", "   "),  # blank customer: incomplete
        _b(None, "c"),
        _b("C", "c", corrupt="C,c,bad"),
        _b("D", "c", amount=float("nan")),
        _b("D", "c", amount=5.0),  # same time: NaN sorts above numbers
        _b("E", "c", hour=None, amount=9.0),
        _b("E", "c", hour=3, amount=1.0),  # a dated row beats a NULL date
        _b("F", "c", amount=0.0),
    ]
    clock = timestamp_utc("2025-07-07 00:00:00")
    out = {r.order_id: r for r in cleaning.clean_orders(spark.createDataFrame(rows, BRONZE), clock).collect()}
    assert sorted(out) == ["A", "D", "E", "F"]
    assert out["A"].customer_id == "c1" and out["A"].order_status == "COMPLETED\t" and out["A"].region == "NORTH"
    assert out["D"].order_amount != out["D"].order_amount and out["D"]._dq_amount_valid is False
    assert out["E"].order_amount == 1.0
    assert out["F"]._dq_amount_valid is False


def test_plan_prunes_batch(spark, sf01):
    plan = cleaning.clean_orders(P.read_table(spark, sf01, "bronze_orders").where(
        F.col("_ingestion_date") == F.lit(dt.date(2025, 6, 2))), timestamp_utc("2025-07-07 00:00:00"))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(_ingestion_date), EqualTo(_ingestion_date" in text


def test_only_repeated_orders_are_compared(spark, sf01, monkeypatch):
    stored = {}

    def staged(df, name):
        stored[name] = df.localCheckpoint()
        return stored[name]

    monkeypatch.setattr(cleaning, "staged", staged)
    bronze = spark.read.parquet(f"{sf01}/bronze_orders.parquet")
    assert cleaning.label_rejects(bronze).count() == bronze.count()
    assert 0 < stored["row_variants"].count() < bronze.count() / 10
