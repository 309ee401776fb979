"""Gold marts built from Silver.

Both marts start from the latest state of every order across all
batches, so an order delivered in several batches counts once. Money is
summed as whole cents, which keeps totals exact and rounding half-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import cents, half_up_mean_cents, is_positive_finite, money_from_cents, utc_date
from strata.operators.cleaning import ORDER_KEY, latest_order_rows
from strata.operators.ranking import latest_key
from strata.schemas import BATCH_COLUMN

COMPLETED = "COMPLETED"


def latest_orders(silver: DataFrame) -> DataFrame:
    """One row per order over all batches: its latest state."""
    return latest_order_rows(silver, [ORDER_KEY])


def completed_valid(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("order_status") == F.lit(COMPLETED)) & F.col("_dq_amount_valid"))


def revenue_by(orders: DataFrame, groups: list[Column], stamp: bool = True, mean: bool = True) -> DataFrame:
    """Completed revenue, order count and half-up mean per group.

    ``orders`` must already be filtered to the rows that count.
    """
    aggs = [F.sum(cents("order_amount")).alias("__cents"), F.count(F.lit(1)).alias("total_orders")]
    if stamp:
        aggs.append(F.max("_silver_processed_at").alias("_last_updated"))
    g = orders.groupBy(*groups).agg(*aggs)
    names = [c for c in g.columns if not c.startswith("__") and c not in ("total_orders", "_last_updated")]
    out = [*names, money_from_cents("__cents").alias("total_revenue"), "total_orders"]
    if mean:
        out.append(money_from_cents(half_up_mean_cents("__cents", "total_orders")).alias("avg_order_value"))
    if stamp:
        out.append("_last_updated")
    return g.select(*out)


def daily_revenue(silver: DataFrame, grain: str = "day", latest: bool = True) -> DataFrame:
    """Completed, valid revenue per order day (or exact order time) and region.

    ``grain='day'`` groups by the UTC calendar date, ``grain='timestamp'``
    by the full order time. NULL date and NULL region are groups of their
    own. With ``latest=False`` every Silver row counts, as stored.
    """
    if grain not in ("day", "timestamp"):
        raise ValueError("grain must be 'day' or 'timestamp'")
    orders = latest_orders(silver) if latest else silver
    when = utc_date("order_date") if grain == "day" else F.col("order_date")
    return revenue_by(completed_valid(orders), [when.alias("order_date"), F.col("region")])


def retention_cohorts(orders: DataFrame) -> DataFrame:
    """Per month of a customer's first completed order and each month since: customers who bought, and revenue.

    ``orders`` holds one row per order. Orders without a time or without a
    positive finite amount do not count. Orders are summed per customer and
    month first, so that a customer's history has one row per month.
    """
    counted = orders.where(
        (F.col("order_status") == F.lit(COMPLETED)) & is_positive_finite("order_amount") & F.col("order_date").isNotNull()
    )
    month = F.trunc(utc_date("order_date"), "month")
    monthly = counted.groupBy("customer_id", month.alias("month")).agg(F.sum(cents("order_amount")).alias("cents"))
    placed = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    cohorts = placed.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("cents").alias("cents")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select(
        "cohort_month", "months_since", size.alias("cohort_size"), "active_customers", money_from_cents("cents").alias("revenue")
    )


def late_revenue(silver: DataFrame) -> DataFrame:
    """Per order day, how its revenue changed after the first build of the daily mart that held it.

    A build takes the latest state of every order from all batches up to one
    ingestion date. ``first_revenue`` is the day's revenue in the first build that
    counts an order in it, ``final_revenue`` that in the last one, and
    ``late_revenue`` the part of it from orders the first build did not count in
    that day. All builds are traced in one pass: an order's state changes only in
    batches that hold it, so one row per order and batch says all.
    """
    batches = latest_order_rows(silver, [ORDER_KEY, BATCH_COLUMN]).withColumns(
        {
            "__key": latest_key(tie_break=("order_status",)),
            "__state": F.struct(
                utc_date("order_date").alias("day"),
                cents("order_amount").alias("cents"),
                F.coalesce((F.col("order_status") == COMPLETED) & F.col("_dq_amount_valid") & is_positive_finite("order_amount"), F.lit(False)).alias("counts"),
            ),
        }
    )
    builds = Window.partitionBy(ORDER_KEY).orderBy(BATCH_COLUMN)
    latest = F.min(F.struct("__key", "__state")).over(builds.rowsBetween(Window.unboundedPreceding, 0))
    states = batches.select(
        ORDER_KEY, F.col(BATCH_COLUMN).alias("build"), latest["__state"].alias("state"), F.lead(BATCH_COLUMN).over(builds).isNull().alias("last")
    ).select(ORDER_KEY, "build", "last", "state.*")
    # Orders by the day they count in and the build that first counted them there.
    orders = states.where("counts").groupBy(ORDER_KEY, "day").agg(
        F.min("build").alias("build"), F.min_by("cents", "build").alias("first"), F.sum(F.when(F.col("last"), F.col("cents"))).alias("final")
    )
    zero = F.lit(0).cast("decimal(38,0)")
    entered = orders.groupBy("day", "build").agg(F.sum("first").alias("first"), F.coalesce(F.sum("final"), zero).alias("final"))
    days = entered.groupBy("day").agg(
        F.min("build").alias("first_build"),
        F.min_by("first", "build").alias("first"),
        F.sum("final").alias("final"),
        (F.sum("final") - F.min_by("final", "build")).alias("late"),
    )
    return days.select(
        F.col("day").alias("order_date"),
        "first_build",
        *[money_from_cents(c).alias(f"{c}_revenue") for c in ("first", "final", "late")],
    )


def _customer_partials(orders: DataFrame, valid_only: bool) -> DataFrame:
    """Per (customer, region): the pieces the customer summary is made of.

    Aggregating by region first lets one shuffle of small partial rows give
    both the totals and the region counts, with no join back.
    """
    done = F.col("order_status") == F.lit(COMPLETED)
    if valid_only:
        counted = F.when(done & F.col("_dq_amount_valid"), F.col("order_amount")).otherwise(F.lit(0.0))
    else:
        counted = F.when(done, F.col("order_amount")).otherwise(F.lit(0.0))
    return orders.groupBy("customer_id", "region").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(done).alias("__completed"),
        F.count(counted).alias("__counted"),
        F.count_if(F.isnan(counted)).alias("__nan"),
        F.sum(cents(counted)).alias("__cents"),
        F.min("order_date").alias("__first"),
        F.max("order_date").alias("__last"),
    )


def _revenue_column(cents_sum: Column, counted: Column, nan: Column) -> Column:
    return (
        F.when(nan > 0, F.lit(float("nan")))
        .when(counted == 0, F.lit(None).cast("double"))
        .otherwise(money_from_cents(F.coalesce(cents_sum, F.lit(0))))
    )


def customer_summary(
    silver: DataFrame, clock: Column, ties: str = "first", valid_only: bool = False, latest: bool = True
) -> DataFrame:
    """One row per customer (or per customer and tied region with ``ties='all'``).

    Lifetime revenue sums completed amounts (only valid ones with
    ``valid_only``), is 0 without a completed order, NULL when every row is
    completed with no amount and NaN when a counted amount is NaN. Counts,
    first and last order time and the favourite region use every status;
    the favourite region is the most frequent one, NULL included, ties to
    the smallest value with NULL last.
    """
    orders = latest_orders(silver) if latest else silver
    parts = _customer_partials(orders, valid_only)
    if ties == "first":
        rank_key = F.struct(-F.col("__n"), F.col("region").isNull(), F.col("region"))
        g = parts.groupBy("customer_id").agg(
            F.sum("__cents").alias("__cents"),
            F.sum("__counted").alias("__counted"),
            F.sum("__nan").alias("__nan"),
            F.sum("__n").alias("total_orders"),
            F.sum("__completed").alias("completed_orders"),
            F.min("__first").alias("first_order_date"),
            F.max("__last").alias("last_order_date"),
            F.min_by("region", rank_key).alias("favourite_region"),
        )
    elif ties == "all":
        w = Window.partitionBy("customer_id")
        g = (
            parts.withColumns(
                {
                    "__top": F.max("__n").over(w),
                    "__cents_all": F.sum("__cents").over(w),
                    "__counted_all": F.sum("__counted").over(w),
                    "__nan_all": F.sum("__nan").over(w),
                    "total_orders": F.sum("__n").over(w),
                    "completed_orders": F.sum("__completed").over(w),
                    "first_order_date": F.min("__first").over(w),
                    "last_order_date": F.max("__last").over(w),
                }
            )
            .where(F.col("__n") == F.col("__top"))
            .select(
                "customer_id",
                F.col("__cents_all").alias("__cents"),
                F.col("__counted_all").alias("__counted"),
                F.col("__nan_all").alias("__nan"),
                "total_orders",
                "completed_orders",
                "first_order_date",
                "last_order_date",
                F.col("region").alias("favourite_region"),
            )
        )
    else:
        raise ValueError("ties must be 'first' or 'all'")
    return g.select(
        "customer_id",
        _revenue_column(F.col("__cents"), F.col("__counted"), F.col("__nan")).alias("total_lifetime_revenue"),
        F.col("total_orders").cast("long"),
        F.col("completed_orders").cast("long"),
        "first_order_date",
        "last_order_date",
        "favourite_region",
        clock.alias("_last_updated"),
    )
