import datetime as dt

import pytest

from oracle import spark_rows
from strata import workspace
from strata.schemas import BRONZE_COLUMNS
from strata.streaming.day_close import close_days, closed_revenue, day_close_stream

SCHEMA = (
    "order_id string, customer_id string, product_id string, order_amount double, order_status string, order_date timestamp, "
    "region string, _corrupt_record string, _source_system string, _ingestion_timestamp timestamp, _ingestion_date date, _source_file string"
)


def _day(number):
    return dt.date(2025, 1, 1) + dt.timedelta(number)


def _row(order, day, batch, amount=10.0, status="completed"):
    """A made-up order row of day number ``day`` that arrives with batch number ``batch``."""
    noon = dt.time(12, tzinfo=dt.timezone.utc)
    time = None if day is None else dt.datetime.combine(_day(day), noon)
    row = dict.fromkeys(BRONZE_COLUMNS)
    row |= {"order_id": order, "customer_id": "C", "order_amount": amount, "order_status": status, "order_date": time}
    return tuple((row | {"_ingestion_timestamp": dt.datetime.combine(_day(batch), noon), "_ingestion_date": _day(batch)}).values())


ROWS = [
    _row("a", 0, 0),
    _row("a", 0, 7, amount=12.345),  # replaces the first, just in time
    _row("a", 0, 8, amount=99.0),  # late
    _row("a", 0, 8, amount=99.0),
    _row("moved", 0, 1),
    _row("moved", 3, 4),  # no longer an order of day 0
    _row("stays", 1, 1, amount=5.0),
    _row("stays", 9, 9, amount=7.0),  # day 1 was closed by then
    _row("open", 2, 3, status="pending"),
    _row("nan", 2, 3, amount=float("nan")),
    _row("none", 2, 3, amount=None),
    _row("early", 6, 5),
    _row("undated", None, 5),
    _row("ancient", -40, 5),
    _row(None, 4, 5),
    _row("last", 5, 12, amount=1.0),
    _row("too new", 6, 12),
]

EXPECTED = [(_day(-40), 0.0, 0, 1), (_day(0), 12.35, 1, 2), (_day(1), 5.0, 1, 0), (_day(2), 0.0, 0, 0), (_day(3), 10.0, 1, 0), (_day(5), 1.0, 1, 0)]


def _release(spark, source, rows):
    """Write a file per batch, each with a later modification time than the one before."""
    for batch in sorted({r[-2] for r in rows}):
        part = spark.createDataFrame([r for r in rows if r[-2] == batch], SCHEMA)
        part.coalesce(1).write.mode("append").parquet(source)


@pytest.mark.parametrize("max_files", [1, None])
def test_days_close_once_and_late_rows_are_set_aside(spark, max_files):
    source, base, checkpoint = (workspace.new_folder(spark, n) for n in ("source", "closed", "checkpoint"))
    _release(spark, source, ROWS[:1])
    day_close_stream(spark, source, base, checkpoint, max_files).awaitTermination()
    assert closed_revenue(spark, base).count() == 0
    _release(spark, source, ROWS[1:])
    day_close_stream(spark, source, base, checkpoint, max_files).awaitTermination()
    close_days(spark, base, _day(12))
    expected = sorted((d.isoformat(), *rest) for d, *rest in EXPECTED)
    assert spark_rows(closed_revenue(spark, base)) == expected
    close_days(spark, base, _day(12))
    assert spark_rows(closed_revenue(spark, base)) == expected
    aside = spark.read.parquet(f"{base}/aside").groupBy("reason").count()
    assert {r.reason: r["count"] for r in aside.collect()} == {"late": 3, "early": 1, "undated": 1}


def test_open_days_alone_are_carried_on(spark):
    source, base, checkpoint = (workspace.new_folder(spark, n) for n in ("source", "closed", "checkpoint"))
    _release(spark, source, [_row(f"o{d}", d, d) for d in range(0, 30, 3)])
    day_close_stream(spark, source, base, checkpoint, max_files=1).awaitTermination()
    assert spark.read.parquet(f"{base}/orders/batch_id=9").count() <= 5
    assert closed_revenue(spark, base).count() == 7
