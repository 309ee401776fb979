"""Property tests on small generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import spark_rows
from strata.functions.columns import timestamp_utc
from strata.operators import cleaning, history

BRONZE = (
    "order_id string, customer_id string, product_id string, order_amount double, order_status string, "
    "order_date timestamp, region string, _corrupt_record string, _source_system string, "
    "_ingestion_timestamp timestamp, _ingestion_date date, _source_file string"
)
CLOCK = "2025-07-07 00:00:00"

ids = st.sampled_from(["A", " A", "B", "C ", "", "   ", None])
amounts = st.sampled_from([1.0, 2.5, 0.0, -3.0, float("nan"), None, 10.0])
statuses = st.sampled_from(["COMPLETED", " pending", "CANCELLED\t", None])
hours = st.sampled_from([None, 1, 2, 3])
days = st.sampled_from([1, 2])
corrupt = st.sampled_from([None, None, None, "x,y"])
rows = st.lists(st.tuples(ids, ids, amounts, statuses, hours, days, corrupt), min_size=0, max_size=25)


def _bronze(spark, spec):
    out = []
    for oid, cust, amount, status, hour, day, bad in spec:
        t = None if hour is None else dt.datetime(2025, 5, 1, hour, tzinfo=dt.timezone.utc)
        load = dt.datetime(2025, 5, day, 1, tzinfo=dt.timezone.utc)
        out.append((oid, cust, "P", amount, status, t, "north", bad, "api", load, load.date(), f"f{day}.csv"))
    return spark.createDataFrame(out, BRONZE)


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_kept_plus_rejected_is_input_and_one_row_per_order(spark, spec):
    bronze = _bronze(spark, spec)
    labelled = cleaning.label_rejects(bronze)
    clean = cleaning.clean_orders(bronze, timestamp_utc(CLOCK))
    kept = labelled.where(F.col("reject_reason").isNull())
    assert kept.count() + labelled.where(F.col("reject_reason").isNotNull()).count() == bronze.count()
    assert kept.count() == clean.count()
    assert clean.groupBy("_ingestion_date", "order_id").count().where("count > 1").count() == 0


@SETTINGS
@given(rows)
def test_cleaning_is_idempotent_and_partition_independent(spark, spec):
    bronze = _bronze(spark, spec)
    clock = timestamp_utc(CLOCK)
    once = cleaning.clean_orders(bronze, clock)
    spread = cleaning.clean_orders(bronze.repartition(5), clock)
    assert spark_rows(once) == spark_rows(spread)
    again = cleaning.latest_order_rows(once, ["_ingestion_date", "order_id"])
    assert spark_rows(again) == spark_rows(once)


DIM = (
    "customer_id string, customer_name string, email string, city string, segment string, "
    "valid_from date, valid_to date, is_current boolean, _scd_updated_at timestamp"
)
FEED = "feed_date date, customer_id string, customer_name string, email string, city string, segment string, extracted_at timestamp"
OPEN = dt.date(9999, 12, 31)

cities = st.sampled_from(["Oslo", "Rome", None, "oslo"])
keys = st.sampled_from(["K1", "K2", "K3", "K4", None])
feed_rows = st.lists(st.tuples(st.integers(0, 3), keys, cities, st.integers(0, 2)), min_size=0, max_size=20)


@SETTINGS
@given(feed_rows)
def test_replay_keeps_scd2_laws(spark, spec):
    start = dt.date(2025, 1, 1)
    dim = spark.createDataFrame(
        [
            ("K1", "n", None, "Oslo", None, dt.date(2024, 1, 1), OPEN, True, None),
            ("K2", "n", None, None, None, dt.date(2024, 1, 1), dt.date(2024, 6, 1), False, None),
        ],
        DIM,
    )
    feed = spark.createDataFrame(
        [
            (start + dt.timedelta(days=d), k, "n", None, c, None, dt.datetime(2025, 1, 1, h, tzinfo=dt.timezone.utc))
            for d, k, c, h in spec
        ],
        FEED,
    )
    final, _ = history.replay_history(dim, feed)
    rows = final.collect()
    current = {}
    for r in rows:
        if r.is_current:
            current[r.customer_id] = current.get(r.customer_id, 0) + 1
        assert r.valid_from <= r.valid_to
    assert all(n == 1 for n in current.values())
    by_key = {}
    for r in rows:
        by_key.setdefault(r.customer_id, []).append((r.valid_from, r.valid_to))
    for spans in by_key.values():
        spans.sort()
        for (a0, a1), (b0, b1) in zip(spans, spans[1:]):
            assert a1 <= b0  # no two versions share a day
    # Merging date by date gives the same dimension.
    step = dim
    for d in sorted({start + dt.timedelta(days=x) for x, k, _, _ in spec if k is not None}):
        today = history.clean_feed(history.feed_rows(feed, d))
        step = history.merge(step, today, d, history.midnight_utc(F.lit(d)))
        step = spark.createDataFrame(step.collect(), DIM)
    assert spark_rows(step) == spark_rows(final)
