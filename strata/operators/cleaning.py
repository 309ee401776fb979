"""Bronze to Silver cleaning.

The steps are separate ``DataFrame -> DataFrame`` functions so that a job
can compose them with ``transform``; :func:`clean_orders` is the standard
chain. :func:`label_rejects` applies the same rules but keeps every row
and names why it was rejected, for quarantine; :func:`reconcile_batches`
counts the same outcomes per batch with aggregates alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import is_blank, is_positive_finite, normalize_code, trim_spaces
from strata.operators.ranking import latest_key, latest_order, latest_per_key
from strata.schemas import BATCH_COLUMN, CORRUPT_COLUMN, SILVER_COLUMNS
from strata.sources.sinks import staged

ORDER_KEY = "order_id"
REQUIRED = ("order_id", "customer_id")
CODES = ("order_status", "region")
# Tie-break after time, load time and amount: remaining order fields.
TIE_BREAK = ("order_status", "customer_id", "product_id", "region", "_source_system", "_source_file")

REASON = "reject_reason"
CORRUPT = "corrupt"
INCOMPLETE = "incomplete"
DUPLICATE = "duplicate"


def drop_corrupt(df: DataFrame, column: str = CORRUPT_COLUMN) -> DataFrame:
    """Remove rows the reader marked malformed, then the marker column."""
    return df.where(F.col(column).isNull()).drop(column)


def trim_keys(df: DataFrame, keys: Sequence[str] = REQUIRED) -> DataFrame:
    """Trim spaces from both ends of the key columns."""
    return df.withColumns({k: trim_spaces(k) for k in keys})


def require_fields(df: DataFrame, fields: Sequence[str] = REQUIRED, blank_is_missing: bool = False) -> DataFrame:
    """Keep rows where every field is present.

    By default only NULL is missing; with ``blank_is_missing`` an empty or
    all-space value is missing too.
    """
    cond = F.lit(True)
    for f in fields:
        cond = cond & (~is_blank(f) if blank_is_missing else F.col(f).isNotNull())
    return df.where(cond)


def normalize_strings(df: DataFrame, codes: Sequence[str] = CODES, trims: Sequence[str] = ()) -> DataFrame:
    """Trim and upper-case code columns; only trim ``trims`` columns."""
    changes = {c: normalize_code(c) for c in codes}
    changes.update({c: trim_spaces(c) for c in trims})
    return df.withColumns(changes)


def flag_invalid(df: DataFrame, amount: str = "order_amount", out: str = "_dq_amount_valid") -> DataFrame:
    """Add a validity flag: true only for a positive finite amount. Drops nothing."""
    return df.withColumn(out, is_positive_finite(amount))


def stamp_processed(df: DataFrame, clock: Column, out: str = "_silver_processed_at") -> DataFrame:
    """Add the processing time; the clock is passed in so reruns are reproducible."""
    return df.withColumn(out, clock)


# Columns that break remaining ties when present, later value first.
LATER = ("_ingestion_date", "_silver_processed_at")


def latest_order_rows(df: DataFrame, keys: Sequence[str], ties: str = "first") -> DataFrame:
    """One row per key: latest order time, then load time, then amount.

    Remaining ties fall to the order fields, then to the later batch and
    processing time, so the choice is the same on every run.
    """
    later = [F.col(c).desc_nulls_last() for c in LATER if c in df.columns and c not in keys]
    return latest_per_key(df, keys, latest_order(tie_break=TIE_BREAK) + later, ties=ties)


def prepare_rows(bronze: DataFrame) -> DataFrame:
    """Row-level cleaning: malformed and incomplete rows out, text normalised,
    amount flagged. No deduplication."""
    return (
        bronze.transform(drop_corrupt)
        .transform(trim_keys)
        .transform(require_fields, blank_is_missing=True)
        .transform(normalize_strings)
        .transform(flag_invalid)
    )


def clean_orders(bronze: DataFrame, clock: Column, batch_column: str = BATCH_COLUMN) -> DataFrame:
    """Clean Bronze rows into Silver rows, one row per order per batch."""
    rows = prepare_rows(bronze)
    kept = latest_order_rows(rows, [batch_column, ORDER_KEY])
    return kept.transform(stamp_processed, clock).select(*SILVER_COLUMNS)


# Raw values that break a tie between rows equal after normalisation.
RAW_TIE_BREAK = ("order_id", "customer_id", "order_status", "region")


def label_rejects(bronze: DataFrame, batch_column: str = BATCH_COLUMN) -> DataFrame:
    """Every Bronze row with the reason cleaning rejects it (NULL when kept).

    Reasons in order of precedence: ``corrupt``, ``incomplete``,
    ``duplicate``. Columns keep their values as read; ``_dq_amount_valid``
    is added. The kept row of an order is the one :func:`clean_orders`
    keeps; among rows equal after normalisation the smallest raw values win.

    Most orders come once in a batch. Their rows are kept as they are, and only
    those of repeated orders are compared. No step needs all rows of an order in
    one task: identical rows are first collapsed into counted variants (a map-side aggregate), each
    order's kept variant is a ``min`` aggregate, the variants join back to
    it on the order key (a join adaptive execution can split when one order
    is huge), and rows are expanded again from the counts. Copies are only
    collapsed within one input split (the split id is part of the variant),
    so even a pile of identical rows is expanded again by many tasks. The
    variants are stored, as a second scan might be split in another way.
    """
    cols = bronze.columns
    keys = [batch_column, "__oid"]
    corrupt = F.col(CORRUPT_COLUMN).isNotNull()
    incomplete = is_blank(ORDER_KEY) | is_blank("customer_id")
    usable = bronze.where(~corrupt & ~incomplete).withColumns({"__oid": trim_spaces(ORDER_KEY), "__split": F.spark_partition_id()})
    repeated = staged(usable.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(*keys), "repeated_orders")
    variants = usable.join(repeated, keys, "left_semi").groupBy(*cols, "__oid", "__split").agg(F.count(F.lit(1)).alias("__copies"))
    variants = staged(variants, "row_variants").withColumns(
        {
            "__n_order_status": normalize_code("order_status"),
            "__n_customer_id": trim_spaces("customer_id"),
            "__n_region": normalize_code("region"),
        }
    )
    normalised = {"order_status": "__n_order_status", "customer_id": "__n_customer_id", "region": "__n_region"}
    tie = tuple(normalised.get(c, c) for c in TIE_BREAK) + tuple(RAW_TIE_BREAK)
    order = F.struct(latest_key(tie_break=tie).alias("k"), F.col("__split").alias("s"))
    eligible = variants.withColumn("__key", order)
    # Stored, because adaptive execution splits a hot order only where the join does not follow an aggregate on its key.
    winners = staged(eligible.groupBy(*keys).agg(F.min("__key").alias("__win")), "order_winners")
    ranked = eligible.join(winners, keys, "inner")
    is_winner = F.col("__key").eqNullSafe(F.col("__win"))
    kept = ranked.where(is_winner).select(*cols, F.lit(1).alias("__n"), F.lit(None).cast("string").alias(REASON))
    dup_n = F.col("__copies") - F.when(is_winner, 1).otherwise(0)
    dups = ranked.where(dup_n > 0).select(*cols, dup_n.alias("__n"), F.lit(DUPLICATE).alias(REASON))
    compared = kept.unionByName(dups).withColumn("__rep", F.explode(F.array_repeat(F.lit(1), F.col("__n").cast("int"))))
    single = usable.join(repeated, keys, "left_anti").select(*cols, F.lit(None).cast("string").alias(REASON))
    reason = F.when(corrupt, F.lit(CORRUPT)).otherwise(F.lit(INCOMPLETE)).alias(REASON)
    rejected = bronze.where(corrupt | incomplete).select(*cols, reason)
    return single.unionByName(compared.select(*cols, REASON)).unionByName(rejected).withColumn("_dq_amount_valid", is_positive_finite("order_amount"))


def reconcile_batches(bronze: DataFrame, batch_column: str = BATCH_COLUMN) -> DataFrame:
    """Per batch: rows read, corrupt, incomplete, duplicate, kept, kept with an invalid amount.

    Computed from aggregates only: kept rows are the distinct orders among
    the usable rows, and each order's kept row is found with ``min`` over
    the latest-row ordering key. Everything combines map-side, so one order
    with a huge number of copies costs no more than any other.
    """
    corrupt = F.col(CORRUPT_COLUMN).isNotNull()
    incomplete = ~corrupt & (is_blank(ORDER_KEY) | is_blank("customer_id"))
    usable = prepare_rows(bronze)
    key = latest_key(tie_break=TIE_BREAK)
    per_order = usable.groupBy(batch_column, ORDER_KEY).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min(F.struct(key.alias("k"), F.col("_dq_amount_valid").alias("valid"))).alias("__kept"),
    )
    kept = per_order.groupBy(batch_column).agg(
        F.sum("__rows").alias("__usable"),
        F.count(F.lit(1)).alias("kept"),
        F.count_if(~F.col("__kept.valid")).alias("invalid_amount"),
    )
    read = bronze.groupBy(batch_column).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(corrupt).alias("corrupt"),
        F.count_if(incomplete).alias("incomplete"),
    )
    z = F.lit(0).cast("long")
    return read.join(kept, batch_column, "left").select(
        batch_column,
        "rows_read",
        "corrupt",
        "incomplete",
        (F.coalesce("__usable", z) - F.coalesce("kept", z)).alias("duplicates"),
        F.coalesce("kept", z).alias("kept"),
        F.coalesce("invalid_amount", z).alias("invalid_amount"),
    )


def quarantine(labelled: DataFrame) -> DataFrame:
    """The rejected rows only, with Bronze values as read and the reason."""
    return labelled.where(F.col(REASON).isNotNull()).select(
        "order_id",
        "customer_id",
        "order_status",
        "order_amount",
        CORRUPT_COLUMN,
        "_ingestion_timestamp",
        BATCH_COLUMN,
        "_source_file",
        REASON,
    )


def latest_ties_per_batch(bronze: DataFrame, batch_column: str = BATCH_COLUMN) -> DataFrame:
    """Row-level cleaning, then every row tied on the latest order time per
    (batch, order); if every order time of the group is NULL, all its rows.
    Repeated rows stay repeated.

    The latest time per group is a map-side aggregate joined back on the
    group key, so a group holding a large share of the rows becomes a
    skewed join partition that adaptive execution can split, rather than a
    window partition that has to sit in one task. It is stored first, as a join
    right after an aggregate on the same key is never split.
    """
    rows = prepare_rows(bronze)
    keys = [batch_column, ORDER_KEY]
    latest = staged(rows.groupBy(*keys).agg(F.max("order_date").alias("__latest")), "latest_times")
    joined = rows.join(latest, keys, "inner")
    keep = F.col("__latest").isNull() | (F.col("order_date") == F.col("__latest"))
    return joined.where(keep).select(*rows.columns)
