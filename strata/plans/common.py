"""Settings shared by the named queries."""

from __future__ import annotations

from pyspark.sql import Column

from strata.functions.columns import timestamp_utc

# Processing clock of a reproducible run (UTC).
RUN_CLOCK = "2025-07-07 00:00:00"

# Batch the single-batch cleaning jobs work on.
CLEAN_BATCH_DATE = "2025-06-02"

# Effective date of a single dimension merge.
MERGE_DATE = "2025-04-01"

# Point-in-time date of the dimension read.
AS_OF_DATE = "2024-06-30"


def run_clock() -> Column:
    return timestamp_utc(RUN_CLOCK)


# Latest-state ranking of orders in DuckDB SQL, the same order the
# Spark operators use.
LATEST_ORDER_SQL = (
    "order_date DESC NULLS LAST, _ingestion_timestamp DESC NULLS LAST, order_amount DESC NULLS LAST, "
    "order_status ASC NULLS LAST, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, "
    "region ASC NULLS LAST, _source_system ASC NULLS LAST, _source_file ASC NULLS LAST, "
    "_ingestion_date DESC NULLS LAST"
)

# The same order over stored Silver rows, which also carry a processing time.
LATEST_SILVER_SQL = LATEST_ORDER_SQL + ", _silver_processed_at DESC NULLS LAST"
