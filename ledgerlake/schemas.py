"""Column layouts of the raw feeds and of every layer's tables."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# The nine order fields as exported, in file order. Every one is read as a string.
ORDER_FIELDS = (
    "order_id",
    "customer_id",
    "order_date",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "shipping_address",
    "status",
)

# Old export names of the same nine fields (exports before 2022).
LEGACY_ORDER_NAMES = {
    "ord_ref": "order_id",
    "cust_ref": "customer_id",
    "placed": "order_date",
    "sku": "product_id",
    "qty": "quantity",
    "price_each": "unit_price",
    "disc": "discount_pct",
    "ship_to": "shipping_address",
    "ord_state": "status",
}

# The ten customer fields as the CRM delivers them, all strings.
CUSTOMER_FIELDS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "segment",
    "street",
    "city",
    "country",
    "registration_date",
    "last_updated",
)

PRODUCT_FIELDS = (
    "product_id",
    "product_name",
    "category",
    "brand",
    "list_price",
    "cost_price",
    "is_active",
    "created_at",
    "updated_at",
    "extracted_at",
)

# Customer columns whose change opens a new dimension version.
TRACKED_CUSTOMER_COLUMNS = ("email", "segment", "city", "country")
# Columns a name correction may overwrite in place.
NAME_COLUMNS = ("first_name", "last_name", "full_name")

CORRUPT_RECORD_COLUMN = "_corrupt_record"

ORDER_CSV_SCHEMA = StructType([StructField(c, StringType(), True) for c in ORDER_FIELDS])
ORDER_CSV_SCHEMA_WITH_CORRUPT = StructType(
    list(ORDER_CSV_SCHEMA.fields) + [StructField(CORRUPT_RECORD_COLUMN, StringType(), True)]
)
CUSTOMER_JSON_SCHEMA = StructType([StructField(c, StringType(), True) for c in CUSTOMER_FIELDS])

LINEAGE_COLUMNS = ("_source_system", "_ingested_at", "_ingestion_date", "_file_name", "_batch_id", "_row_hash")

SILVER_ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "order_date_key",
    "order_year",
    "order_month",
    "order_day",
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "gross_amount",
    "net_amount",
    "shipping_address",
    "status",
    "_ingested_at",
    "_source_system",
    "_row_hash",
    "_batch_id",
    "_processed_at",
    "_silver_batch_id",
)

SILVER_CUSTOMER_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "segment",
    "street",
    "city",
    "country",
    "full_address",
    "registration_date",
    "last_updated",
    "_ingested_at",
    "_source_system",
    "_row_hash",
    "_batch_id",
    "_processed_at",
    "_silver_batch_id",
)

DIM_CUSTOMER_COLUMNS = (
    "customer_key",
    "customer_id",
    "first_name",
    "last_name",
    "full_name",
    "email",
    "segment",
    "city",
    "country",
    "full_address",
    "registration_date",
    "effective_date",
    "expiry_date",
    "is_current",
    "version",
    "_tracking_hash",
    "_updated_at",
)

DIM_PRODUCT_COLUMNS = (
    "product_key",
    "product_id",
    "product_name",
    "category",
    "brand",
    "list_price",
    "cost_price",
    "is_active",
)

FACT_SALES_COLUMNS = (
    "customer_key",
    "product_key",
    "date_key",
    "order_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "discount_amount",
    "gross_amount",
    "net_amount",
    "tax_amount",
    "order_date",
    "order_year",
    "order_month",
    "status",
    "created_at",
    "batch_id",
)

# Key given to facts whose customer or product has no dimension row.
UNKNOWN_KEY = -1
# Open end of a current dimension version.
OPEN_END_DATE = "2099-12-31"
# Sales tax on net amounts.
TAX_RATE = "0.08"
