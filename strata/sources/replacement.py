"""Replacing partitions of a stored table so that a stopped run can be completed."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import workspace
from strata.sources import sinks

#: What Spark calls the folder of rows without a partition value.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def is_planned(spark: SparkSession, journal: str) -> bool:
    """Whether ``journal`` holds all that is needed to replace its partitions."""
    return bool(workspace.done_labels(spark, f"{journal}/planned"))


def _touched(spark: SparkSession, attempt: str) -> list[str | None]:
    return [r.value for r in spark.read.parquet(f"{attempt}/partitions").where("touched").select("value").collect()]


def replace_partitions(
    spark: SparkSession,
    path: str,
    column: str,
    journal: str,
    plan: Callable[[], tuple[DataFrame, Callable[[list], DataFrame]]],
    tasks: int | None = None,
) -> DataFrame:
    """Replace some partitions of the table at ``path``; all others keep their files.

    ``plan`` returns a table of partitions, with the ``value`` of each as text and
    whether it is ``touched``, and a function from the list of touched values to
    all new rows of these partitions. Both are stored in ``journal`` before
    anything is replaced. A run that was stopped is completed by calling this
    again with the same journal; it then does not plan anew. Returns the stored
    table of partitions, with any further columns that ``plan`` gave it. For
    ``tasks`` see :func:`strata.sources.sinks.overwrite_partitions`.
    """
    if not is_planned(spark, journal):
        attempt = uuid.uuid4().hex
        partitions, new_rows = plan()
        partitions.write.parquet(f"{journal}/{attempt}/partitions")
        new_rows(_touched(spark, f"{journal}/{attempt}")).write.parquet(f"{journal}/{attempt}/rows")
        workspace.mark_done(spark, f"{journal}/planned", [attempt])
    attempt = workspace.done_labels(spark, f"{journal}/planned")[0]
    if attempt not in workspace.done_labels(spark, f"{journal}/published"):
        rows = spark.read.parquet(f"{journal}/{attempt}/rows")
        filled = {r.value for r in rows.select(F.col(column).cast("string").alias("value")).distinct().collect()}
        if filled:
            sinks.overwrite_partitions(rows, path, column, tasks)
        for value in _touched(spark, f"{journal}/{attempt}"):
            if value not in filled:
                empty = spark.createDataFrame([], rows.schema)
                sinks.overwrite_batch(empty, path, NO_VALUE if value is None else value, column)
        workspace.mark_done(spark, f"{journal}/published", [attempt])
    return spark.read.parquet(f"{journal}/{attempt}/partitions")
