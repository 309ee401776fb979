"""Corrections to a type-2 dimension that take effect in the past."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.history import KEY, PAYLOAD, TRACKED
from strata.schemas import OPEN_END
from strata.sources.sinks import staged


def latest_restatement(feed: DataFrame, key: str = KEY, payload: Sequence[str] = PAYLOAD) -> DataFrame:
    """The last state the feed gives each key: ``key`` and ``payload``. NULL keys are left out; ties go to the lowest values."""
    order = [F.col(c).desc_nulls_last() for c in ("feed_date", "extracted_at")] + [F.col(c).asc_nulls_last() for c in payload]
    ranked = feed.where(F.col(key).isNotNull()).withColumn("__rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where("__rank = 1").select(key, *payload)


def _decisions(dim: DataFrame, corrections: DataFrame, day: Column, key: str, tracked: Sequence[str]) -> DataFrame:
    """The corrections that change something, with ``__until``, the end of the version that each one opens."""
    valid = (F.col("valid_from") <= day) & (F.col("valid_to") > day)
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"__new_{c}"))
    stated = corrections.select(key, *[F.col(c).alias(f"__new_{c}") for c in tracked])
    found = dim.select(key, "valid_from", "valid_to", *tracked).join(stated, key).groupBy(key).agg(
        F.bool_or(valid & same).alias("__known"),
        F.min(F.when(F.col("valid_from") > day, F.col("valid_from"))).alias("__next"),
        F.max(F.when(valid, F.col("valid_to"))).alias("__end"),
    )
    # LEAST skips a NULL, so one date alone decides where only one exists.
    until = F.coalesce(F.least("__next", "__end"), F.lit(_dt.date.fromisoformat(OPEN_END)))
    return corrections.join(found, key, "left").where(~F.coalesce("__known", F.lit(False))).select(*corrections.columns, until.alias("__until"))


def apply_backdated(
    dim: DataFrame,
    corrections: DataFrame,
    effective: _dt.date,
    clock: Column,
    key: str = KEY,
    tracked: Sequence[str] = TRACKED,
    payload: Sequence[str] = PAYLOAD,
) -> DataFrame:
    """The dimension with each correction fitted into its key's history from ``effective`` on.

    ``corrections`` holds one row per key. The version that was valid on that
    day ends there, or is replaced if it began there. The corrected version
    lasts until the key's next version begins or the old one would have ended;
    later versions stay. A key whose valid version already has the corrected
    ``tracked`` values stays as it is, so applying the same corrections again
    changes nothing. A key without history gets an open version.
    """
    day = F.lit(effective)
    decided = staged(_decisions(dim, corrections, day, key, tracked), "corrections")
    marked = dim.join(decided.select(key, F.lit(True).alias("__corrected")), key, "left")
    hit = F.coalesce("__corrected", F.lit(False)) & (F.col("valid_from") <= day) & (F.col("valid_to") > day)
    changed = {"valid_to": day, "is_current": F.lit(False), "_scd_updated_at": clock}
    kept = marked.withColumn("__hit", hit).where(~F.col("__hit") | (F.col("valid_from") < day))
    kept = kept.select(*[F.when(F.col("__hit"), changed[c]).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in dim.columns])
    added = decided.select(
        key,
        *payload,
        day.alias("valid_from"),
        F.col("__until").alias("valid_to"),
        (F.col("__until") == F.lit(_dt.date.fromisoformat(OPEN_END))).alias("is_current"),
        clock.alias("_scd_updated_at"),
    )
    return kept.unionByName(added)
