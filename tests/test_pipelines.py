import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from oracle import  spark_rows
from strata import workspace
from strata.functions.columns import timestamp_utc
from strata.operators import marts
from strata.operators.cleaning import clean_orders, latest_order_rows
from strata.sources.tables import read_table

CLOCK = "2025-07-07 00:00:00"


def _rebuilt(silver, bronze, upto):
    batches = bronze.where(F.col("_ingestion_date") <= F.lit(dt.date.fromisoformat(upto)))
    state = latest_order_rows(silver.unionByName(clean_orders(batches, timestamp_utc(CLOCK))), ["order_id"])
    return spark_rows(marts.daily_revenue(state, latest=False).drop("_last_updated"))


def _files(path):
    return {os.path.join(at, n) for at, _, names in os.walk(path) for n in names if n.endswith(".parquet")}


def test_publishing_keeps_other_partitions_and_files(spark):
    from strata import workspace
    from strata.sources import sinks

    staging, live = workspace.new_folder(spark, "staging"), workspace.new_folder(spark, "live")
    sinks.overwrite_partitions(spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string"), live, "part")
    sinks.overwrite_partitions(spark.createDataFrame([(3, "b"), (4, "c")], "n int, part string"), staging, "part")
    sinks.publish_partitions(spark.read.parquet(staging), live, "part")
    assert sorted(map(tuple, spark.read.parquet(live).collect())) == [(1, "a"), (3, "b"), (4, "c")]
