"""Erasing one customer's rows from stored tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import workspace
from strata.functions.columns import trim_spaces
from strata.schemas import CORRUPT_COLUMN
from strata.sources.replacement import NO_VALUE, replace_partitions

class StoredTable(NamedTuple):
    """A table stored at ``path`` in one folder per value of ``partition``."""

    name: str
    path: str
    partition: str


def belongs_to(df: DataFrame, customer: str) -> Column:
    """Whether a row is about ``customer``: by its trimmed customer id, or because raw text in it names the id."""
    tests = []
    if "customer_id" in df.columns:
        tests.append(trim_spaces("customer_id") == customer)
    tests += [F.contains(F.col(c), F.lit(customer)) for c in ("line", CORRUPT_COLUMN) if c in df.columns]
    found = F.lit(False)
    for test in tests:
        found = found | F.coalesce(test, F.lit(False))
    return found


def _erased(spark: SparkSession, table: StoredTable, customer: str, journal: str) -> DataFrame:
    """Rewrite the partitions of ``table`` that hold rows of ``customer``; returns the row counts of every partition."""
    rows = spark.read.parquet(table.path)
    mine, value = belongs_to(rows, customer), F.col(table.partition).cast("string")

    def remaining(values: list[str | None]) -> DataFrame:
        folders = workspace.list_names(spark, table.path)
        if any(f"{table.partition}={NO_VALUE if v is None else v}" not in folders for v in values):
            raise ValueError(f"folders of {table.path} are not named as {table.partition} reads back")
        # A filter on the partition column alone: other folders are not read.
        return rows.where(value.isin([v for v in values if v is not None]) | (value.isNull() & F.lit(None in values))).where(~mine)

    counts = rows.groupBy(value.alias("value")).agg(F.count_if(mine).alias("removed"), F.count_if(~mine).alias("kept"))
    return replace_partitions(spark, table.path, table.partition, journal, lambda: (counts.withColumn("touched", F.col("removed") > 0), remaining))


def erase_job(spark: SparkSession, tables: list[StoredTable], customer: str, journal: str) -> DataFrame:
    """Erase ``customer`` from all ``tables``: ``table_name``, ``rows_removed`` and ``rows_kept`` for each.

    Only partitions that hold rows of the customer are rewritten; all others
    keep their files. ``journal`` is a folder for this request. It holds the
    counts and the rows to be kept before anything is replaced, so a run that
    was stopped at any point is completed by running it again with the same
    journal, with the same counts. A new request with a new journal finds
    nothing left to remove.
    """
    reports = []
    for table in tables:
        totals = _erased(spark, table, customer, f"{journal}/{table.name}").agg(
            F.coalesce(F.sum("removed"), F.lit(0)).cast("long").alias("rows_removed"),
            F.coalesce(F.sum("kept"), F.lit(0)).cast("long").alias("rows_kept"),
        )
        reports.append(totals.select(F.lit(table.name).alias("table_name"), "rows_removed", "rows_kept"))
    report = reports[0]
    for more in reports[1:]:
        report = report.unionByName(more)
    return report
