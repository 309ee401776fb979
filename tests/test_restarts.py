"""Jobs that are cut short or get their input in pieces end as if nothing had happened."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from strata import workspace
from strata.functions import csvline
from strata.functions.columns import cents, money_from_cents, timestamp_utc, utc_date

RUN_TIME = "2025-07-07 00:00:00"


@pytest.mark.parametrize(
    ("line", "count"),
    [("a,b", 2), ('"' + "x," * 500_000 + '",b', 2), ('6" a, 7" b', 2), ('"a ""b"", c",d,', 3), ("", 1)],
)
def test_fields_are_counted_as_they_are_split(spark, line, count):
    row = spark.createDataFrame([(line,)], "line string").select(
        csvline.field_count("line").alias("n"), csvline.split_fields("line", 4).alias("fields")
    )
    got = row.first()
    assert got.n == count and all(f is None for f in got.fields[count:])


def test_far_dates_and_extreme_amounts(spark):
    last = spark.range(1).select(utc_date(timestamp_utc("2999-12-31 23:59:59.999999")).alias("d")).first().d
    assert last == dt.date(2999, 12, 31)
    amounts = spark.createDataFrame([(float("inf"),), (1e18,), (float("nan"),), (0.25,), (None,)], "x double")
    total = amounts.select(money_from_cents(F.sum(cents("x"))).alias("t")).first().t
    assert total == 1e18
    large = spark.createDataFrame([(3e30,), (1e30,)], "x double")
    assert large.select(money_from_cents(F.sum(cents("x"))).alias("t")).first().t == pytest.approx(4e30, rel=1e-12)
    with pytest.raises(Exception, match="too large"):
        spark.createDataFrame([(1e40,)], "x double").select(F.sum(cents("x"))).collect()
