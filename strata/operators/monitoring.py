"""Monitoring of the order feed: lateness, status flow, reloads and anomalies."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import is_positive_finite, normalize_code, trim_spaces, utc_date
from strata.schemas import BATCH_COLUMN, CORRUPT_COLUMN
from strata.sources.sinks import staged


def late_arrivals(bronze: DataFrame) -> DataFrame:
    """Rows per batch by days between order time and ingestion date.

    Buckets: ``null`` (no order time), ``future`` (ordered after the batch
    date), ``0``, ``1``, ``2``, ``3-7``, ``8-30``, ``31+``.
    """
    rows = bronze.where(F.col(CORRUPT_COLUMN).isNull())
    lateness = F.datediff(F.col(BATCH_COLUMN), utc_date("order_date"))
    bucket = (
        F.when(lateness.isNull(), F.lit("null"))
        .when(lateness < 0, F.lit("future"))
        .when(lateness <= 2, lateness.cast("string"))
        .when(lateness <= 7, F.lit("3-7"))
        .when(lateness <= 30, F.lit("8-30"))
        .otherwise(F.lit("31+"))
    )
    return rows.groupBy(BATCH_COLUMN, bucket.alias("lateness")).agg(F.count(F.lit(1)).alias("row_count"))


def status_transitions(deliveries: DataFrame) -> DataFrame:
    """Counts of status changes between successive deliveries of an order.

    Deliveries of one order are ordered by load time, then status (NULL
    first); a transition is a neighbouring pair with different statuses,
    NULL counting as a value. Returns transitions and distinct orders per
    (from, to).
    """
    oid = trim_spaces("order_id")
    # Identical (order, load time, status) rows are neighbours in the order
    # and never form a transition, so collapsing them first is exact and
    # keeps a pile of copies of one order out of a single window partition.
    rows = (
        deliveries.select(oid.alias("order_id"), "_ingestion_timestamp", normalize_code("order_status").alias("status"))
        .where(oid.isNotNull() & (oid != F.lit("")))
        .distinct()
    )
    w = Window.partitionBy("order_id").orderBy(F.col("_ingestion_timestamp").asc(), F.col("status").asc_nulls_first())
    pairs = rows.select("order_id", F.lag("status").over(w).alias("from_status"), F.col("status").alias("to_status"),
                        F.row_number().over(w).alias("__n"))
    moves = pairs.where((F.col("__n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return moves.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("order_id").alias("orders")
    )


def repeated_loads(bronze: DataFrame) -> DataFrame:
    """Source files loaded more than once (several distinct load times)."""
    g = bronze.groupBy("_source_file").agg(
        F.count_distinct("_ingestion_timestamp").alias("loads"),
        F.count(F.lit(1)).alias("rows"),
        F.min("_ingestion_timestamp").alias("first_load"),
        F.max("_ingestion_timestamp").alias("last_load"),
    )
    return g.where(F.col("loads") > 1)


def daily_volumes(bronze: DataFrame, group: str = "_source_system", day: str = BATCH_COLUMN) -> DataFrame:
    """Rows per (calendar day, group) for every day from the first to the last
    batch and every group present; a missing day counts 0."""
    counts = bronze.groupBy(F.col(day).alias("batch_date"), group).agg(F.count(F.lit(1)).alias("n"))
    bounds = counts.agg(
        F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi"), F.collect_set(group).alias("__groups")
    )
    grid = bounds.select(F.explode("__groups").alias(group), "lo", "hi").select(
        group, F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("batch_date")
    )
    return grid.join(counts, ["batch_date", group], "left").select(
        "batch_date", group, F.coalesce("n", F.lit(0)).cast("long").alias("row_count")
    )


# A batch is anomalous when its size is off by more than this factor from
# the median of the same group and weekday (in either direction).
VOLUME_FACTOR = 1.5


def volume_anomalies(volumes: DataFrame, group: str = "_source_system", factor: float = VOLUME_FACTOR) -> DataFrame:
    """Score each day's count against the median count of its group on the
    same weekday: ``score = |log2((count + 1) / (median + 1))|``; anomalous
    above ``log2(factor)``. The calendar is small (days x groups), so exact
    medians cost nothing."""
    v = volumes.withColumn("__wd", F.dayofweek("batch_date"))
    w = Window.partitionBy(group, "__wd")
    med = F.median("row_count").over(w)
    score = F.abs(F.log2((F.col("row_count") + F.lit(1.0)) / (F.col("__m") + F.lit(1.0))))
    return (
        v.withColumn("__m", med)
        .withColumn("score", score)
        .select("batch_date", group, "row_count", "score", (F.col("score") > F.lit(math.log2(factor))).alias("is_anomaly"))
    )


# Weekly change per day that is still normal, most that one day can add, and
# the sum of what exceeds it that counts as drift.
DRIFT_SLACK, DRIFT_STEP, DRIFT_LIMIT = 0.05, 0.2, 0.5


def volume_drift(volumes: DataFrame, group: str = "_source_system") -> DataFrame:
    """Whether each group's daily count creeps up or down, by cumulative sums of its change against the week before.

    ``rise`` adds up by how much each day's change exceeds the slack and never
    falls below zero; ``fall`` does the same for shrinking counts. One abnormal
    day can add too little to reach the limit. Such a sum equals a plain running
    sum less the lowest value that it has had, so two windows over a group's
    calendar replace the recursion.
    """
    days = Window.partitionBy(group).orderBy("batch_date")
    before = F.lag("row_count", 7).over(days)
    step = F.greatest(F.lit(-DRIFT_STEP), F.least(F.lit(DRIFT_STEP), F.col("row_count") / before - 1))
    out = volumes.withColumn("__change", F.when((F.col("row_count") > 0) & (before > 0), step).otherwise(F.lit(0.0)))
    for name, sign in (("rise", 1), ("fall", -1)):
        out = out.withColumn("__sum", F.sum(sign * F.col("__change") - DRIFT_SLACK).over(days))
        out = out.withColumn(name, F.round(F.col("__sum") - F.least(F.lit(0.0), F.min("__sum").over(days)), 9))
    over = [(F.col(name) > DRIFT_LIMIT).alias(flag) for name, flag in (("rise", "rising"), ("fall", "falling"))]
    return out.select("batch_date", group, "row_count", "rise", "fall", *over)


# An amount is an outlier when it is more than this factor above or below
# the median amount of its product.
AMOUNT_FACTOR = 20.0


def amount_outliers(silver: DataFrame, factor: float = AMOUNT_FACTOR, accuracy: int = 10_000) -> DataFrame:
    """Orders whose amount is implausible for the product.

    The typical amount of a product is its approximate median (a mergeable
    quantile summary, so a hot product is summarised map-side); the score
    is ``|log10(amount / median)|`` and rows beyond ``log10(factor)`` are
    returned. The per-product medians are stored and join back to the orders.
    Spark broadcasts them when they are small and otherwise splits hot products.
    """
    rows = silver.where(is_positive_finite("order_amount"))
    medians = staged(rows.groupBy("product_id").agg(F.percentile_approx("order_amount", 0.5, accuracy).alias("__m")), "median_amounts")
    j = rows.join(medians, "product_id", "inner")
    score = F.abs(F.log10(F.col("order_amount") / F.col("__m")))
    return j.select("order_id", BATCH_COLUMN, "product_id", "order_amount", score.alias("score")).where(
        F.col("score") > F.lit(math.log10(factor))
    )


MICROS_PER_HOUR = 3_600_000_000


def _hours(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(float(MICROS_PER_HOUR))


def batch_freshness(silver: DataFrame, batch_column: str = BATCH_COLUMN) -> DataFrame:
    """Per Silver batch: rows, orders, and how long after loading and after
    the latest order time the batch was processed (hours)."""
    g = silver.groupBy(batch_column).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("order_id").alias("orders"),
        F.max("order_date").alias("latest_order_at"),
        F.max("_ingestion_timestamp").alias("latest_load_at"),
        F.max("_silver_processed_at").alias("processed_at"),
    )
    return g.select(
        batch_column,
        "rows",
        "orders",
        "latest_order_at",
        "processed_at",
        _hours(F.col("processed_at"), F.col("latest_load_at")).alias("load_to_process_hours"),
        _hours(F.col("processed_at"), F.col("latest_order_at")).alias("order_to_process_hours"),
    )


# A feed date is unusual when its share of changed customers is more than
# this factor above the median share of the preceding feed dates.
CHANGE_SHARE_FACTOR = 2.0
TRAILING_DATES = 7


def change_share_drift(counts: DataFrame, factor: float = CHANGE_SHARE_FACTOR, trailing: int = TRAILING_DATES) -> DataFrame:
    """Per feed date: share of restated customers whose tracked columns changed,
    the median share of the ``trailing`` dates before, and a flag when the
    share exceeds ``factor`` times that median. The input has one row per
    feed date, so the window over dates is small."""
    restated = F.col("changed_rows") + F.col("unchanged_rows")
    share = F.when(restated > 0, F.col("changed_rows").cast("double") / restated)
    w = Window.orderBy("feed_date").rowsBetween(-trailing, -1)
    v = counts.withColumn("change_share", share)
    # At most ``trailing`` values per row, so the median is taken from a small sorted list.
    vals = F.array_sort(F.collect_list("change_share").over(w))
    n = F.size(vals)
    lo = F.element_at(vals, ((n + 1) / 2).cast("int"))
    hi = F.element_at(vals, (n / 2 + 1).cast("int"))
    mid = F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, lo).otherwise((F.element_at(vals, (n / 2).cast("int")) + hi) / 2)
    v = v.withColumn("trailing_median", mid)
    return v.select(
        "feed_date",
        restated.cast("long").alias("restated"),
        "changed_rows",
        "change_share",
        "trailing_median",
        F.coalesce(F.col("change_share") > F.lit(factor) * F.col("trailing_median"), F.lit(False)).alias("is_unusual"),
    )
