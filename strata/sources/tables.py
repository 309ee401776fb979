"""Reading stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BATCH_COLUMN


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Full scan of a Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base_dir, name))


def read_partition(
    df: DataFrame, day: str | _dt.date, column: str = BATCH_COLUMN
) -> DataFrame:
    """Rows of one batch. On a table partitioned by ``column`` this is a
    partition filter, so only that folder is listed and read."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return df.where(F.col(column) == F.lit(day))


def read_batches(spark: SparkSession, path: str, days, column: str = BATCH_COLUMN) -> DataFrame:
    """Rows of the given batches of a table partitioned by ``column``."""
    days = [_dt.date.fromisoformat(d) if isinstance(d, str) else d for d in days]
    return spark.read.parquet(path).where(F.col(column).isin(days))
