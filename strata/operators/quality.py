"""Data-quality checks, suites and the publishing gate.

A check is a named aggregate metric with a pass rule. :func:`evaluate`
computes every check of one table in a single aggregation and turns the
result into one row per check, so a suite costs one scan per table rather
than one or two actions per check. Results are DataFrames with
``check_name, status, severity, metric`` and nothing is collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PASSED = "PASSED"
FAILED = "FAILED"
CRITICAL = "CRITICAL"
WARNING = "WARNING"
INFO = "INFO"
SEVERITIES = (CRITICAL, WARNING, INFO)

RESULT_SCHEMA = "check_name string, status string, severity string, metric double"


@dataclass(frozen=True)
class Check:
    """One check: an aggregate ``metric`` and the rule it must meet."""

    name: str
    severity: str
    metric: Column
    passes: Callable[[Column], Column]


def not_empty(table: str) -> Check:
    """Passes when the table has at least one row."""
    return Check(f"{table}.not_empty", CRITICAL, F.count(F.lit(1)).cast("double"), lambda m: m > 0)


def no_nulls(table: str, column: str, severity: str = CRITICAL) -> Check:
    """Passes when no row holds NULL in ``column``; empty strings are not NULL."""
    return Check(
        f"{table}.{column}.no_nulls", severity, F.count_if(F.col(column).isNull()).cast("double"), lambda m: m == 0
    )


def no_duplicates(table: str, column: str) -> Check:
    """Surplus rows over distinct values of ``column``, all NULLs one value."""
    surplus = F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(column)))
    return Check(f"{table}.{column}.no_duplicates", CRITICAL, surplus.cast("double"), lambda m: m == 0)


def offending(column: str, allowed: Sequence[str | None]) -> Column:
    """True for a non-NULL value outside ``allowed``; NULLs in the list are ignored."""
    values = [v for v in allowed if v is not None]
    c = F.col(column)
    return c.isNotNull() & ~c.isin(values) if values else c.isNotNull()


def valid_values(table: str, column: str, allowed: Sequence[str | None], severity: str = WARNING) -> Check:
    """Distinct non-NULL values outside ``allowed`` (exact, case-sensitive)."""
    bad = F.count_distinct(F.when(offending(column, allowed), F.col(column)))
    return Check(f"{table}.{column}.valid_values", severity, bad.cast("double"), lambda m: m == 0)


def evaluate(df: DataFrame, checks: Sequence[Check], tags: Sequence[dict] | None = None) -> DataFrame:
    """All ``checks`` over ``df`` in one aggregation, one result row per check.

    ``tags`` gives extra literal columns per check (for example a rule id).
    """
    if not checks:
        return df.sparkSession.createDataFrame([], RESULT_SCHEMA)
    metrics = df.agg(*[c.metric.alias(f"m{i}") for i, c in enumerate(checks)])
    rows = []
    for i, c in enumerate(checks):
        m = F.col(f"m{i}")
        extra = [F.lit(v).alias(k) for k, v in (tags[i] if tags else {}).items()]
        rows.append(
            F.struct(
                *extra,
                F.lit(c.name).alias("check_name"),
                F.when(c.passes(m), F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status"),
                F.lit(c.severity).alias("severity"),
                m.cast("double").alias("metric"),
            )
        )
    return metrics.select(F.inline(F.array(*rows)))


def offender_sample(df: DataFrame, column: str, allowed: Sequence[str | None], limit: int = 20) -> DataFrame:
    """The first ``limit`` offending values in code-point order, as one array.

    Distinct values are found by a distributed aggregation and only the
    top ``limit`` reach the final task.
    """
    top = (
        df.where(offending(column, allowed))
        .select(F.col(column).alias("v"))
        .distinct()
        .orderBy("v")
        .limit(limit)
    )
    return top.agg(F.array_sort(F.collect_list("v")).alias("offenders"))


def check_allowed_values(
    df: DataFrame, table: str, column: str, allowed: Sequence[str | None], limit: int = 20
) -> DataFrame:
    """Allowed-values result with the sorted sample of offenders."""
    result = evaluate(df, [valid_values(table, column, allowed)])
    sample = offender_sample(df, column, allowed, limit)
    both = result.unionByName(sample, allowMissingColumns=True)
    one = both.agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("check_name", "status", "severity", "metric", "offenders")]
    )
    return one.select(
        "check_name", "status", "severity", "metric", F.coalesce("offenders", F.array().cast("array<string>")).alias("offenders")
    )


def daily_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per day of ``column`` for every calendar day from the first to
    the last day present; a day without rows counts 0."""
    counts = df.groupBy(F.col(column).alias("batch_date")).agg(F.count(F.lit(1)).alias("n"))
    days = counts.agg(F.min("batch_date").alias("lo"), F.max("batch_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("batch_date")
    )
    return days.join(counts, "batch_date", "left").select("batch_date", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def count_drift(df: DataFrame, column: str, threshold_pct: float = 20.0) -> DataFrame:
    """Day-over-day row-count drift for every day after the first.

    ``pct_change = |current - previous| / previous * 100``; passes when at
    most the threshold (two-sided, inclusive). A previous count of 0 passes
    with NULL change and severity INFO.
    """
    counts = daily_counts(df, column)
    prev = counts.select(F.date_add("batch_date", 1).alias("batch_date"), F.col("n").alias("previous_count"))
    cur = counts.select("batch_date", F.col("n").alias("current_count"))
    j = cur.join(prev, "batch_date", "inner")
    p, c = F.col("previous_count"), F.col("current_count")
    pct = F.when(p > 0, F.abs(c - p).cast("double") / p * F.lit(100.0))
    ok = p.eqNullSafe(0) | (pct <= F.lit(float(threshold_pct)))
    return j.select(
        "batch_date",
        "previous_count",
        "current_count",
        pct.alias("pct_change"),
        F.when(ok, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(p == 0, F.lit(INFO)).otherwise(F.lit(WARNING)).alias("severity"),
    )


def latest_drift(df: DataFrame, table: str, column: str, threshold_pct: float, severity: str = WARNING) -> DataFrame:
    """Drift of the latest day against the calendar day before, as a check result."""
    d = count_drift(df, column, threshold_pct)
    last = d.agg(F.max_by(F.struct("previous_count", "pct_change", "status"), "batch_date").alias("r"))
    p = F.coalesce(F.col("r.previous_count"), F.lit(0))
    return last.select(
        F.lit(f"{table}.row_count_drift").alias("check_name"),
        F.coalesce(F.col("r.status"), F.lit(PASSED)).alias("status"),
        F.when(p == 0, F.lit(INFO)).otherwise(F.lit(severity)).alias("severity"),
        F.col("r.pct_change").alias("metric"),
    )


def count_change(table: str, before: int, threshold_pct: float = 20.0) -> Check:
    """Passes when the rows differ from ``before`` by at most ``threshold_pct`` percent.

    With no rows before there is nothing to compare with, and it passes.
    """
    name = f"{table}.row_count_drift"
    if before == 0:
        return Check(name, INFO, F.lit(None).cast("double"), lambda m: F.lit(True))
    change = F.abs(F.count(F.lit(1)) - before) / before * 100
    return Check(name, WARNING, change, lambda m: m <= threshold_pct)


def gate(results: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Publishing verdict: fails only where some CRITICAL check failed."""
    failed = F.col("status") == F.lit(FAILED)
    g = results.groupBy(*by).agg(
        F.count_if(failed & (F.col("severity") == F.lit(CRITICAL))).alias("failed_critical"),
        F.count_if(failed & (F.col("severity") == F.lit(WARNING))).alias("failed_warning"),
    )
    return g.select(*by, (F.col("failed_critical") == 0).alias("passed"), "failed_critical", "failed_warning")


class GateClosed(RuntimeError):
    """A critical check failed, so the checked layer must not be published."""


def enforce(results: DataFrame, what: str = "table") -> None:
    """Raise :class:`GateClosed` when some CRITICAL check in ``results`` failed.

    Call it between writing a layer to staging and publishing it, so a
    failed table blocks everything downstream.
    """
    if not verdict(results):
        raise GateClosed(f"a critical check failed for {what}")


def verdict(results: DataFrame) -> bool:
    """True when no CRITICAL check failed; an empty suite passes."""
    bad = results.where((F.col("status") == F.lit(FAILED)) & (F.col("severity") == F.lit(CRITICAL)))
    return len(bad.limit(1).collect()) == 0


def empty_results(spark) -> DataFrame:
    return spark.createDataFrame([], T.StructType.fromDDL(RESULT_SCHEMA))
