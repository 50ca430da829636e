"""Cleaning of landed rows into the clean (silver) layer, and latest-row selection.

Each step is one ``select`` so Catalyst collapses the projections into a
single code-generated stage. Latest-row selection is ``row_number() == 1``
over a window; Spark plans it with a partial group limit before the shuffle,
so a key repeated many times is reduced map-side instead of landing whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import date_key
from ledgerlake.functions.parsing import (
    RATE_TYPE,
    parse_discount_rate,
    parse_order_timestamp,
    parse_price,
    parse_quantity,
)
from ledgerlake.functions.text import clean_email, normalize_status, strip, title_case, validate_segment
from ledgerlake.schemas import CUSTOMER_FIELDS, SILVER_CUSTOMER_COLUMNS, SILVER_ORDER_COLUMNS
from ledgerlake.session import RunContext


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under ``order`` (the latest version)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Orders: the latest delivery wins, then the greatest row hash, so the winner
# is the same on any partitioning.
def order_version_order() -> list[Column]:
    return [F.col("_ingested_at").desc(), F.col("_row_hash").desc()]


def parse_order_rows(landed: DataFrame) -> DataFrame:
    """Trim keys, parse types and normalise status."""
    return landed.select(
        strip("order_id").alias("order_id"),
        strip("customer_id").alias("customer_id"),
        strip("product_id").alias("product_id"),
        parse_order_timestamp("order_date").alias("order_date"),
        parse_quantity("quantity").alias("quantity"),
        parse_price("unit_price").alias("unit_price"),
        parse_discount_rate("discount_pct").alias("discount_pct"),
        F.col("shipping_address"),
        normalize_status("status").alias("status"),
        F.col("_ingested_at"),
        F.col("_source_system"),
        F.col("_row_hash"),
        F.col("_batch_id"),
    )


def with_date_parts(parsed: DataFrame) -> DataFrame:
    ts = F.col("order_date")
    return parsed.withColumns(
        {
            "order_date_key": date_key(ts),
            "order_year": F.year(ts),
            "order_month": F.month(ts),
            "order_day": F.dayofmonth(ts),
        }
    )


def with_amounts(parsed: DataFrame) -> DataFrame:
    gross = F.col("quantity") * F.col("unit_price")
    discount = gross * F.coalesce(F.col("discount_pct"), F.lit(0).cast(RATE_TYPE))
    amounts = parsed.withColumns({"gross_amount": gross, "discount_amount": discount})
    return amounts.withColumn("net_amount", F.col("gross_amount") - F.col("discount_amount"))


def derive_order_values(parsed: DataFrame) -> DataFrame:
    """Amounts and date parts of parsed order rows."""
    return with_amounts(with_date_parts(parsed)).select(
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
    )


def type_order_rows(landed: DataFrame) -> DataFrame:
    """Parsed order rows with their amounts and date parts."""
    return derive_order_values(parse_order_rows(landed))


def stamp_silver(df: DataFrame, ctx: RunContext) -> DataFrame:
    return df.withColumns({"_processed_at": ctx.ts(), "_silver_batch_id": ctx.batch()})


def clean_orders(landed: DataFrame, ctx: RunContext) -> DataFrame:
    """Clean order table: one row per trimmed order id, latest delivery winning.

    Amounts and date parts are derived after the choice, so that they are not
    shuffled with the rows. Few orders are delivered twice, so the rows are
    dealt by order id before they are sorted: thinning them out first would
    sort each input split whole, which spills to disk and saves no row.
    """
    dealt = parse_order_rows(landed).repartition("order_id")
    latest = latest_per_key(dealt, ["order_id"], order_version_order())
    return stamp_silver(derive_order_values(latest), ctx).select(*SILVER_ORDER_COLUMNS)


def latest_orders(landed: DataFrame) -> DataFrame:
    """The version of each order that :func:`clean_orders` keeps, parsed, without amounts, date parts and row hash.

    For steps that move the orders again before they need those. The row hash
    only settles ties: it travels as bytes, which sort as its digits do.
    """
    parsed = parse_order_rows(landed).withColumn("_row_hash", F.unhex("_row_hash"))
    return latest_per_key(parsed.repartition("order_id"), ["order_id"], order_version_order()).drop("_row_hash")


# Customers: latest last_updated (NULL last), then latest landing, then the
# greatest remaining delivered fields in table order (NULL lowest).
def customer_version_order(full: bool = True) -> list[Column]:
    order = [F.col("last_updated").desc_nulls_last(), F.col("_ingested_at").desc_nulls_last()]
    if full:
        order += [F.col(c).desc_nulls_last() for c in CUSTOMER_FIELDS if c not in ("customer_id", "last_updated")]
    return order


def standardize_customers(df: DataFrame) -> DataFrame:
    first = title_case("first_name")
    last = title_case("last_name")
    city = title_case("city")
    country = title_case("country")
    return df.select(
        F.col("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        F.concat_ws(" ", first, last).alias("full_name"),
        clean_email("email").alias("email"),
        validate_segment("segment").alias("segment"),
        F.col("street"),
        city.alias("city"),
        country.alias("country"),
        F.concat_ws(", ", F.col("street"), city, country).alias("full_address"),
        F.col("registration_date"),
        F.col("last_updated"),
        F.col("_ingested_at"),
        F.col("_source_system"),
        F.col("_row_hash"),
        F.col("_batch_id"),
        *[F.col(c) for c in ("snapshot_date", "delivery") if c in df.columns],
    )


def clean_customers(landed: DataFrame, ctx: RunContext, per_snapshot: bool = False) -> DataFrame:
    """Clean customer table: latest record per customer id, standardised.

    With ``per_snapshot`` the latest record is chosen within each delivery
    date instead (the input of that day's dimension merge) and
    ``snapshot_date`` and ``delivery`` are kept. All dates of a customer then
    lie together, as the history of its versions needs them.
    """
    keys = ["customer_id", "snapshot_date"] if per_snapshot else ["customer_id"]
    if per_snapshot:
        landed = landed.repartition("customer_id")
    latest = latest_per_key(landed, keys, customer_version_order())
    out = stamp_silver(standardize_customers(latest), ctx)
    extra = ["snapshot_date", "delivery"] if per_snapshot else []
    return out.select(*SILVER_CUSTOMER_COLUMNS, *extra)


def product_version_order() -> list[Column]:
    return [F.col("extracted_at").desc(), F.col("updated_at").desc_nulls_last(), F.col("list_price").desc_nulls_last()]

SILVER_PRODUCT_COLUMNS = (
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


def clean_products(landed: DataFrame) -> DataFrame:
    """Clean product table: trimmed id, latest extract per product; inactive and uncategorised kept."""
    trimmed = landed.withColumn("product_id", strip("product_id"))
    return latest_per_key(trimmed, ["product_id"], product_version_order()).select(*SILVER_PRODUCT_COLUMNS)
