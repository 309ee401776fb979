"""Column layouts of the order tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Order fields of the landed CSV files, in file order.
ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_amount",
    "order_status",
    "order_date",
    "region",
)

# Header line a landed order file must carry.
EXPECTED_HEADER = ",".join(ORDER_FIELDS)

# Column an evolved layout may add to the seven order fields.
OPTIONAL_FIELDS = ("coupon_code",)

ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("order_amount", T.DoubleType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_date", T.TimestampType()),
        T.StructField("region", T.StringType()),
    ]
)

CORRUPT_COLUMN = "_corrupt_record"

LINEAGE_COLUMNS = ("_source_system", "_ingestion_timestamp", "_ingestion_date", "_source_file")

BRONZE_COLUMNS = ORDER_FIELDS + (CORRUPT_COLUMN,) + LINEAGE_COLUMNS

SILVER_COLUMNS = ORDER_FIELDS + LINEAGE_COLUMNS + ("_dq_amount_valid", "_silver_processed_at")

BATCH_COLUMN = "_ingestion_date"

# Order status values of the feed.
ORDER_STATUSES = ("COMPLETED", "PENDING", "CANCELLED")

# Sales regions of the feed.
REGIONS = ("NORTH", "SOUTH", "EAST", "WEST")

DIMENSION_COLUMNS = (
    "customer_id",
    "customer_name",
    "email",
    "city",
    "segment",
    "valid_from",
    "valid_to",
    "is_current",
    "_scd_updated_at",
)

# Open end of a dimension version.
OPEN_END = "9999-12-31"
