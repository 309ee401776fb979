"""Lineage columns for ingested rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_lineage(
    df: DataFrame,
    source_system: str | Column,
    clock: Column,
    batch_date: Column,
    source_file: Column | None = None,
) -> DataFrame:
    """Add ``_source_system``, ``_ingestion_timestamp``, ``_ingestion_date``
    and ``_source_file`` in one projection.

    The load time and batch date are passed in (not read from the wall
    clock), so a backfill or a run after midnight files rows under the batch
    it means. ``source_file`` defaults to the scanned file's path.
    """
    system = F.lit(source_system) if isinstance(source_system, str) else source_system
    return df.withColumns(
        {
            "_source_system": system,
            "_ingestion_timestamp": clock,
            "_ingestion_date": batch_date,
            "_source_file": source_file if source_file is not None else F.col("_metadata.file_path"),
        }
    )
