import datetime as dt

from oracle import assert_same, spark_rows
from strata.functions.columns import timestamp_utc
from strata.operators.corrections import apply_backdated, latest_restatement
from strata.plans import history as H

DAY = dt.date(2024, 10, 1)
OPEN = dt.date(9999, 12, 31)
CLOCK = "2025-07-07 00:00:00"
DIM = "customer_id string, customer_name string, email string, city string, segment string, valid_from date, valid_to date, is_current boolean, _scd_updated_at timestamp"


def _row(key, city, start, end):
    return (key, key.lower(), None, city, None, dt.date(*start), OPEN if end is None else dt.date(*end), end is None, None)


def _corrected(spark, dim, corrections):
    rows = spark.createDataFrame([(k, k.lower(), "new@mail", c, "SMB") for k, c in corrections.items()], "customer_id string, customer_name string, email string, city string, segment string")
    return apply_backdated(dim, rows, DAY, timestamp_utc(CLOCK))


def test_corrections_fit_into_history(spark):
    dim = spark.createDataFrame(
        [
            _row("SPLIT", "A", (2024, 1, 1), (2025, 1, 1)),
            _row("SPLIT", "B", (2025, 1, 1), None),
            _row("SAME", "A", (2024, 1, 1), None),
            _row("STARTS", "A", (2024, 10, 1), None),
            _row("LATER", "A", (2025, 2, 1), None),
            _row("GAP", "A", (2024, 1, 1), (2024, 11, 1)),
            _row("GAP", "B", (2025, 1, 1), None),
            _row("OTHER", "A", (2024, 1, 1), None),
        ],
        DIM,
    )
    corrections = {k: "A" if k == "SAME" else "X" for k in ("SPLIT", "SAME", "STARTS", "LATER", "GAP", "NEW")}
    once = _corrected(spark, dim, corrections)
    got = sorted((r.customer_id, r.city, str(r.valid_from), str(r.valid_to), r.is_current, r._scd_updated_at is not None) for r in once.collect())
    assert got == [
        ("GAP", "A", "2024-01-01", "2024-10-01", False, True),
        ("GAP", "B", "2025-01-01", "9999-12-31", True, False),
        ("GAP", "X", "2024-10-01", "2024-11-01", False, True),
        ("LATER", "A", "2025-02-01", "9999-12-31", True, False),
        ("LATER", "X", "2024-10-01", "2025-02-01", False, True),
        ("NEW", "X", "2024-10-01", "9999-12-31", True, True),
        ("OTHER", "A", "2024-01-01", "9999-12-31", True, False),
        ("SAME", "A", "2024-01-01", "9999-12-31", True, False),
        ("SPLIT", "A", "2024-01-01", "2024-10-01", False, True),
        ("SPLIT", "B", "2025-01-01", "9999-12-31", True, False),
        ("SPLIT", "X", "2024-10-01", "2025-01-01", False, True),
        ("STARTS", "X", "2024-10-01", "9999-12-31", True, True),
    ]
    assert spark_rows(_corrected(spark, once, corrections)) == spark_rows(once)


def test_backdated_query_matches_sql_and_repeats_safely(spark, sf01, odd_dir):
    for base in (sf01, odd_dir):
        first = H.customer_scd2_backdated(spark, base)
        assert_same(first, base, H.CUSTOMER_SCD2_BACKDATED_SQL)
    corrections = latest_restatement(spark.read.parquet(f"{odd_dir}/customer_feed.parquet"))
    assert spark_rows(apply_backdated(first, corrections, H.CORRECTION_DATE, timestamp_utc("2026-01-01 00:00:00"))) == spark_rows(first)
