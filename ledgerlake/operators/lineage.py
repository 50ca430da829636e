"""Lineage (audit) columns and row hashes stamped on landed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_customer_timestamp, parse_exact_date
from ledgerlake.functions.text import sha256_hex
from ledgerlake.schemas import CUSTOMER_FIELDS, ORDER_FIELDS

ORDERS_SOURCE = "orders_csv"
CUSTOMERS_SOURCE = "customers_api"
PRODUCTS_SOURCE = "products_db"


def delivery_batch_id(ingested_at: Column, source_name: Column) -> Column:
    """Batch id of one delivery: its landing time plus the delivered name.

    Equal for every row of a delivery and different between deliveries, and
    the same on every rerun, so replays land under the same id.
    """
    return F.concat(
        F.date_format(ingested_at, "yyyyMMdd_HHmmss"),
        F.lit("_"),
        F.regexp_replace(source_name, r"\.[A-Za-z0-9]+$", ""),
    )


def add_audit_columns(
    df: DataFrame,
    source_system: str,
    ingested_at: Column,
    ingestion_date: Column,
    batch_id: Column,
) -> DataFrame:
    return df.withColumns(
        {
            "_source_system": F.lit(source_system),
            "_ingested_at": ingested_at,
            "_ingestion_date": ingestion_date,
            "_batch_id": batch_id,
        }
    )


def order_row_hash(fields: Sequence[str] = ORDER_FIELDS) -> Column:
    """SHA-256 of the nine raw order fields, in file order, NULL as ''."""
    return sha256_hex(fields, null_as_empty=True)


def customer_row_hash() -> Column:
    """SHA-256 of the delivered key and tracked fields; NULL fields are left out entirely."""
    return sha256_hex(["customer_id", "email", "segment", "city", "country"], null_as_empty=False)


def stamp_order_rows(
    rows: DataFrame,
    file_col: str = "file_name",
    delivered_col: str = "delivered_at",
    extra: Sequence[str] = (),
) -> DataFrame:
    """Nine raw order fields plus lineage (and any ``extra`` columns), for rows of delivered files."""
    delivered = F.col(delivered_col).cast("timestamp")
    return rows.select(
        *[F.col(c) for c in ORDER_FIELDS],
        F.lit(ORDERS_SOURCE).alias("_source_system"),
        delivered.alias("_ingested_at"),
        F.to_date(delivered).alias("_ingestion_date"),
        F.col(file_col).alias("_file_name"),
        delivery_batch_id(delivered, F.col(file_col)).alias("_batch_id"),
        order_row_hash().alias("_row_hash"),
        *[F.col(c) for c in extra],
    )


def stamp_customer_rows(rows: DataFrame) -> DataFrame:
    fetched = F.col("fetched_at").cast("timestamp")
    return rows.select(
        *[
            parse_exact_date(c).alias(c)
            if c == "registration_date"
            else parse_customer_timestamp(c).alias(c)
            if c == "last_updated"
            else F.col(c)
            for c in CUSTOMER_FIELDS
        ],
        F.col("snapshot_date").cast("date").alias("snapshot_date"),
        F.col("delivery"),
        F.lit(CUSTOMERS_SOURCE).alias("_source_system"),
        fetched.alias("_ingested_at"),
        F.col("snapshot_date").cast("date").alias("_ingestion_date"),
        F.concat(F.lit("customers_"), F.date_format(fetched, "yyyyMMdd_HHmmss")).alias("_batch_id"),
        customer_row_hash().alias("_row_hash"),
    )


def stamp_product_rows(rows: DataFrame) -> DataFrame:
    extracted = F.col("extracted_at").cast("timestamp")
    return rows.select(
        F.col("product_id"),
        F.col("product_name"),
        F.col("category"),
        F.col("brand"),
        F.col("list_price").cast("decimal(10,2)"),
        F.col("cost_price").cast("decimal(10,2)"),
        F.col("is_active").cast("boolean"),
        F.col("created_at").cast("timestamp"),
        F.col("updated_at").cast("timestamp"),
        extracted.alias("extracted_at"),
        F.lit(PRODUCTS_SOURCE).alias("_source_system"),
        extracted.alias("_ingested_at"),
        F.to_date(extracted).alias("_ingestion_date"),
        F.concat(F.lit("products_"), F.date_format(extracted, "yyyyMMdd_HHmmss")).alias("_batch_id"),
    )
