"""Parquet sinks: partitioned append, partition overwrite, versions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from strata import workspace
from strata.schemas import BATCH_COLUMN


def _balanced(df: DataFrame, column: str) -> DataFrame:
    """Group rows by partition value before a partitioned write.

    With adaptive execution the rebalance splits a large partition value
    over several tasks and merges small ones, so each folder gets a few
    well-sized files instead of one small file per task and value.
    """
    return df.hint("rebalance", column)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    What is read from it is the same however often it is read.
    """
    spark = df.sparkSession
    path = workspace.new_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def append_partitioned(df: DataFrame, path: str, column: str = BATCH_COLUMN) -> None:
    """Append rows to a table partitioned by ``column``. A rerun appends again."""
    _balanced(df, column).write.mode("append").partitionBy(column).parquet(path)


def append_as_read(df: DataFrame, path: str, column: str = BATCH_COLUMN) -> None:
    """Append rows like :func:`append_partitioned`, each written by the task that read it.

    Use it for the rows of files that hold one value of ``column`` each: no
    shuffle then gathers a large file's rows again, and there are at most as many
    new files as splits read.
    """
    df.write.mode("append").partitionBy(column).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, column: str = BATCH_COLUMN, tasks: int | None = None) -> None:
    """Replace only the partitions present in ``df``; all others stay.

    ``tasks`` deals the partitions out to as many writers. Use it for a small
    table with many partitions, which otherwise gets a single writer.

    An empty ``df`` replaces nothing, so a batch that became empty keeps its
    old rows; use :func:`overwrite_batch` when that matters.
    """
    dealt = df.repartition(tasks, column) if tasks else _balanced(df, column)
    (
        dealt.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def publish_partitions(staging: DataFrame, path: str, column: str = BATCH_COLUMN) -> None:
    """Replace the partitions at ``path`` that ``staging`` has, a stored table already partitioned by ``column``.

    Its files hold one partition each, so the rows are copied without a shuffle.
    """
    staging.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def partition_path(path: str, day: str | _dt.date, column: str = BATCH_COLUMN) -> str:
    return f"{path.rstrip('/')}/{column}={day}"


def overwrite_batch(df: DataFrame, path: str, day: str | _dt.date, column: str = BATCH_COLUMN) -> None:
    """Replace the folder of one batch, even with no rows; neighbours stay."""
    df.drop(column).write.mode("overwrite").parquet(partition_path(path, day, column))


def version_names(spark: SparkSession, base: str) -> list[str]:
    """Committed versions under ``base``, oldest first."""
    names = [n for n in workspace.list_names(spark, base) if n.startswith("v")]
    return [n for n in names if workspace.exists(spark, f"{base}/{n}/_SUCCESS")]


def latest_version(spark: SparkSession, base: str) -> str | None:
    names = version_names(spark, base)
    return f"{base}/{names[-1]}" if names else None


def write_version(spark: SparkSession, df: DataFrame, base: str, label: str | None = None) -> str:
    """Write ``df`` as the next version under ``base`` and return its path.

    A table is never overwritten in place, so a plan that still reads the
    previous version stays valid.
    """
    names = [n for n in workspace.list_names(spark, base) if n.startswith("v")]
    number = len(names) + 1
    name = f"v{number:05d}" + (f"-{label}" if label else "")
    path = f"{base}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path
