"""Revenue of each order day, closed for good some days later.

The stream brings Bronze in the order of its ingestion dates. What is known of
the days still open is one small table per micro-batch: for each order and day
the latest row, and the first ingestion date that had one. Once a day is closed
it leaves that table, so the table holds a few days of orders however long the
stream runs. Rows that no open day can take are written aside with the reason.

Folders under ``base``: ``orders`` (open days after each micro-batch; only the
last two are still needed), ``closed`` (revenue, written once per day) and
``aside``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata import workspace
from strata.functions.columns import cents, money_from_cents, utc_date
from strata.operators.cleaning import TIE_BREAK, prepare_rows
from strata.operators.ranking import latest_key
from strata.schemas import BATCH_COLUMN
from strata.streaming.streams import bronze_stream, start_stream

#: Days after an order day on which its rows still count.
OPEN_DAYS = 7
#: Stands for the last closed day while there is none.
NONE_CLOSED = dt.date(1600, 1, 1)

CLOSED_SCHEMA = "order_date date, total_revenue double, total_orders long"


def _aside_reason(closed: dt.date) -> Column:
    """Why no open day takes a row; NULL for a row on time."""
    batch, day = F.col(BATCH_COLUMN), F.col("day")
    return (
        F.when(day.isNull(), "undated")
        .when(batch.isNull(), "no batch")
        .when(day > batch, "early")
        .when((day < F.date_sub(batch, OPEN_DAYS)) | (day <= F.lit(closed)), "late")
    )


def _by_order_and_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id", "day").agg(F.min("latest").alias("latest"), F.min("first_batch").alias("first_batch"))


def _position(spark: SparkSession, base: str, before: int | None = None) -> tuple[int | None, dt.date]:
    """The last finished micro-batch (before number ``before``) and the last day closed by then."""
    steps = [label.split("_") for label in workspace.done_labels(spark, f"{base}/steps")]
    steps = [(int(number), dt.date.fromisoformat(day)) for number, day in steps if before is None or int(number) < before]
    return max(steps, default=(None, NONE_CLOSED))


def _finish(spark: SparkSession, base: str, number: int, closed: dt.date, through: dt.date) -> None:
    """Publish the days after ``closed`` up to ``through`` and record the step.

    The folder is named for the last day closed before, so a repeated step
    replaces its own result and no other.
    """
    if through > closed:
        later_days = Window.partitionBy("order_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
        orders = spark.read.parquet(f"{base}/orders/batch_id={number}").where(F.col("day") > F.lit(closed))
        orders = orders.withColumn("moved_on", F.min("first_batch").over(later_days)).where(F.col("day") <= F.lit(through))
        # An order that had moved on to a later day before this one closed no longer belongs to it.
        here = F.col("moved_on").isNull() | (F.col("moved_on") > F.date_add("day", OPEN_DAYS))
        counts = here & F.coalesce(F.col("latest.row.order_status") == "COMPLETED", F.lit(False)) & F.col("latest.row._dq_amount_valid")
        totals = orders.groupBy(F.col("day").alias("order_date")).agg(
            F.coalesce(F.sum(F.when(counts, cents("latest.row.order_amount"))), F.lit(0)).alias("cents"), F.count_if(counts).alias("total_orders")
        )
        result = totals.select("order_date", money_from_cents("cents").alias("total_revenue"), "total_orders")
        result.write.mode("overwrite").parquet(f"{base}/closed/after={closed}")
    workspace.mark_done(spark, f"{base}/steps", [f"{number}_{max(closed, through)}"])


def day_close_stream(
    spark: SparkSession, source: str, base: str, checkpoint: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Close each order day once a row of its eighth following ingestion date arrives.

    A micro-batch reads the open days that the one before it left, so a replayed
    one gives the same result again and a restart neither loses nor repeats rows.
    """

    def write(batch: DataFrame, number: int) -> None:
        previous, closed = _position(spark, base, before=number)
        rows = prepare_rows(batch).withColumn("day", utc_date("order_date")).withColumn("reason", _aside_reason(closed))
        rows.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{base}/aside/batch_id={number}")
        latest = F.struct(latest_key(tie_break=TIE_BREAK).alias("key"), F.struct("order_status", "order_amount", "_dq_amount_valid").alias("row"))
        new = rows.where("reason IS NULL").select("order_id", "day", latest.alias("latest"), F.col(BATCH_COLUMN).alias("first_batch"))
        if previous is not None:
            new = new.unionByName(spark.read.parquet(f"{base}/orders/batch_id={previous}").where(F.col("day") > F.lit(closed)))
        _by_order_and_day(new).write.mode("overwrite").parquet(f"{base}/orders/batch_id={number}")
        newest = batch.agg(F.max(BATCH_COLUMN)).first()[0]
        # The newest ingestion date may go on in the next micro-batch.
        _finish(spark, base, number, closed, newest - dt.timedelta(OPEN_DAYS + 1) if newest else closed)

    return start_stream(bronze_stream(spark, source, max_files).writeStream.foreachBatch(write), checkpoint, available_now)


def close_days(spark: SparkSession, base: str, complete: dt.date) -> None:
    """Close all days that are due when the ingestion date ``complete`` is fully loaded.

    Call it between runs of the stream. Without it, the last of these days
    waits for the first row of the next ingestion date.
    """
    number, closed = _position(spark, base)
    if number is not None:
        _finish(spark, base, number, closed, complete - dt.timedelta(OPEN_DAYS))


def closed_revenue(spark: SparkSession, base: str) -> DataFrame:
    """One row per closed day: completed revenue, its orders, and the rows that came too late for it."""
    _, closed = _position(spark, base)
    if not workspace.exists(spark, f"{base}/closed"):
        return spark.createDataFrame([], f"{CLOSED_SCHEMA}, late_rows long")
    revenue = spark.read.schema(CLOSED_SCHEMA).parquet(f"{base}/closed").select("order_date", "total_revenue", "total_orders")
    aside = spark.read.schema("day date, reason string").parquet(f"{base}/aside")
    late = aside.where("reason = 'late'").groupBy(F.col("day").alias("order_date")).agg(F.count(F.lit(1)).alias("late_rows"))
    return revenue.join(late.where(F.col("order_date") <= F.lit(closed)), "order_date", "full").select(
        "order_date", *(F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("total_revenue", "double"), ("total_orders", "long"), ("late_rows", "long")))
    )
