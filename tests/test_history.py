import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, spark_rows
from strata import workspace
from strata.functions.columns import timestamp_utc
from strata.operators import history
from strata.plans import history as P


@pytest.mark.parametrize(
    "name",
    [
        "classify_customer_changes",
        "customer_scd2_merge",
        "customer_scd2_delta",
        "customer_as_of",
        "customer_current",
        "dimension_integrity_check",
        "feed_duplicate_keys",
        "revenue_by_customer_city_as_of",
        "revenue_by_customer_segment_as_of",
        "customer_orphan_orders",
    ],
)
def test_dimension_queries_match_sql(spark, sf01, name):
    assert_same(getattr(P, name)(spark, sf01), sf01, getattr(P, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["customer_scd2_merge", "dimension_integrity_check", "customer_orphan_orders"])
def test_dimension_queries_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(P, name)(spark, odd_dir), odd_dir, getattr(P, name.upper() + "_SQL"))


DIM = (
    "customer_id string, customer_name string, email string, city string, segment string, "
    "valid_from date, valid_to date, is_current boolean, _scd_updated_at timestamp"
)
FEED = "feed_date date, customer_id string, customer_name string, email string, city string, segment string, extracted_at timestamp"
D = dt.date
OPEN = D(9999, 12, 31)


def _feed(day, rows):
    at = dt.datetime(day.year, day.month, day.day, 1, tzinfo=dt.timezone.utc)
    return [(day, k, n, e, c, s, at) for k, n, e, c, s in rows]


def test_merge_on_one_feed_date(spark):
    """Made-up customers: one moves twice, one returns, one is renamed on the day its version began."""
    day = D(2025, 8, 20)
    dim = spark.createDataFrame(
        [
            ("mover", "Ida", None, "Turin", "SMB", D(2021, 2, 3), D(2025, 1, 9), False, None),
            ("mover", "Ida", None, "Genoa", "SMB", D(2025, 1, 9), OPEN, True, None),
            ("returner", "Kai", None, "Graz", None, D(2020, 6, 1), D(2022, 6, 1), False, None),
            ("renamed", "Lou", None, "Linz", None, day, OPEN, True, None),
        ],
        DIM,
    )
    rows = [("mover", "Ida", None, "Turin", "SMB"), ("returner", "Kai", None, "Graz", None), ("renamed", "Lu", None, "Linz", None)]
    feed = history.clean_feed(spark.createDataFrame(_feed(day, rows), FEED))
    clock = timestamp_utc("2025-08-20 00:00:00")
    out = history.merge(dim, feed, day, clock)
    got = sorted((r.customer_id, r.valid_from, r.valid_to, r.customer_name, r.city) for r in out.collect())
    assert got == [
        ("mover", D(2021, 2, 3), D(2025, 1, 9), "Ida", "Turin"),
        ("mover", D(2025, 1, 9), day, "Ida", "Genoa"),
        ("mover", day, OPEN, "Ida", "Turin"),
        ("renamed", day, OPEN, "Lu", "Linz"),
        ("returner", D(2020, 6, 1), D(2022, 6, 1), "Kai", "Graz"),
        ("returner", day, OPEN, "Kai", "Graz"),
    ]


def test_upsert_keeps_closed_versions_that_began_the_same_day(spark):
    begin, day = D(2025, 3, 1), D(2025, 3, 9)
    dim = spark.createDataFrame(
        [("K", "n", None, "Oslo", None, begin, begin, False, None), ("K", "n", None, "Bonn", None, begin, OPEN, True, None)], DIM
    )
    feed = history.clean_feed(spark.createDataFrame(_feed(day, [("K", "n", None, "Kiel", None)]), FEED))
    clock = timestamp_utc("2025-03-09 00:00:00")
    upserted = history.apply_delta(dim, history.delta(dim, feed, day, clock))
    assert spark_rows(upserted) == spark_rows(history.merge(dim, feed, day, clock)) and upserted.count() == 3


def test_null_safe_change_and_earlier_date_rejected(spark):
    dim = spark.createDataFrame([("K", "n", None, None, None, D(2024, 1, 1), OPEN, True, None)], DIM)
    e = D(2024, 2, 1)
    feed = history.clean_feed(spark.createDataFrame(_feed(e, [("K", "n", None, "Oslo", None)]), FEED))
    cls = history.classify_changes(dim, feed).first()
    assert cls.change_type == "CHANGED"
    assert history.classify_changes(dim, feed, null_safe=False).first().change_type == "UNCHANGED"
    early = history.clean_feed(spark.createDataFrame(_feed(D(2023, 12, 1), [("K", "n", None, "Oslo", None)]), FEED))
    with pytest.raises(Exception, match="precedes"):
        history.merge(dim, early, D(2023, 12, 1), timestamp_utc("2023-12-01 00:00:00")).collect()


def test_delta_upsert_equals_merge(spark, sf01):
    dim = P.read_table(spark, sf01, "customer_dim")
    feed = P._feed_for(spark, sf01, "2025-04-01")
    clock = timestamp_utc("2025-07-07 00:00:00")
    merged = history.merge(dim, feed, "2025-04-01", clock)
    upserted = history.apply_delta(dim, history.delta(dim, feed, "2025-04-01", clock))
    assert spark_rows(merged) == spark_rows(upserted)


def test_replay_laws(spark, sf01):
    final = P.customer_scd2_replay_single_pass(spark, sf01)
    opened = final.where(F.col("valid_from") >= F.lit(D(2025, 4, 1)))
    per_key = opened.where("is_current").groupBy("customer_id").count()
    assert per_key.where("count > 1").count() == 0
    assert final.where(F.col("valid_from") > F.col("valid_to")).count() == 0


def test_change_counts_cover_feed(spark, sf01):
    counts = P.customer_change_counts(spark, sf01)
    feed = P.read_table(spark, sf01, "customer_feed")
    keys = feed.where(F.col("customer_id").isNotNull()).groupBy("feed_date").agg(F.count_distinct("customer_id").alias("k"))
    j = counts.join(keys, "feed_date")
    assert j.where(F.col("new_rows") + F.col("changed_rows") + F.col("unchanged_rows") != F.col("k")).count() == 0
    total = counts.agg(F.sum(F.col("null_keys") + F.col("repeated_rows") + F.col("new_rows") + F.col("changed_rows") + F.col("unchanged_rows"))).first()[0]
    assert total == feed.count()


def test_integrity_sweep_counts_pairs(spark):
    rows = [
        ("A", "n", None, None, None, D(2024, 1, 1), D(2024, 3, 1), False, None),
        ("A", "n", None, None, None, D(2024, 2, 1), OPEN, True, None),
        ("A", "n", None, None, None, D(2024, 2, 15), OPEN, True, None),
        ("B", "n", None, None, None, D(2024, 1, 1), D(2024, 2, 1), False, None),
        ("B", "n", None, None, None, D(2024, 2, 1), D(2024, 2, 1), False, None),
        ("B", "n", None, None, None, D(2024, 2, 1), OPEN, True, None),
    ]
    out = {r.customer_id: r for r in history.integrity(spark.createDataFrame(rows, DIM)).collect()}
    assert out["A"].overlapping_pairs == 3 and out["A"].current_versions == 2
    assert out["B"].overlapping_pairs == 0 and out["B"].bad_intervals == 1


def test_a_version_needs_no_shuffle(spark, sf01):
    from strata.operators import history
    from strata.sources import sinks

    dim, feed = (spark.read.parquet(f"{sf01}/{name}.parquet") for name in ("customer_dim", "customer_feed"))
    last = feed.selectExpr("max(feed_date)").first()[0]
    version = history.version_on(sinks.staged(history.replay_lifecycle(dim, feed), "rows"), last)
    assert "Exchange" not in version._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, version.collect())) == sorted(map(str, history.replay_history(dim, feed)[0].collect()))
