"""Sales fact: clean orders with dimension keys and exact decimal measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import FACT_SALES_COLUMNS, TAX_RATE, UNKNOWN_KEY
from ledgerlake.session import RunContext

# The product dimension is bounded by the catalog (tens of thousands of rows),
# so it is broadcast below this row count; above it the join shuffles.
PRODUCT_BROADCAST_MAX_ROWS = 2_000_000

# What the fact takes from the clean orders.
ORDER_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "order_date_key", "order_year", "order_month", "quantity",
    "unit_price", "discount_pct", "discount_amount", "gross_amount", "net_amount", "status",
)


# Clean orders with dimension keys, from which the amounts of the fact follow row by row.
KEYED_ORDER_COLUMNS = (
    "order_id", "customer_id", "customer_key", "customer_key_as_of", "product_key", "order_date", "order_date_key",
    "order_year", "order_month", "quantity", "unit_price", "discount_pct", "status",
)


def tax_amount(net: Column) -> Column:
    """Tax on the exact net amount: decimal(28,6) x 0.08 gives decimal(31,8), unrounded."""
    return net * F.lit(TAX_RATE).cast("decimal(2,2)")


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only when the frame's row count is proven below ``max_rows``."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def current_customer_keys(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.where("is_current").select("customer_id", "customer_key")


def with_customer_keys(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add ``customer_key`` (current version) and ``customer_key_as_of`` (version valid on the order day).

    ``effective_date <= day < expiry_date``; orders before version 1 take
    version 1; orders without a date take the current version. An empty
    interval (effective equal to expiry) matches nothing. A customer's
    versions (at most one per CRM delivery) travel as one array, so the join
    meets one row per customer. Guests have no customer to look up: they stay
    out of the join, where they would all meet in one partition.
    """
    v = F.struct("version", "effective_date", "expiry_date", "customer_key")
    customers = dim_customer.groupBy("customer_id").agg(
        F.max(F.when(F.col("is_current"), F.col("customer_key"))).alias("customer_key"),
        F.sort_array(F.collect_list(v)).alias("_versions"),
    )
    known = orders.where(F.col("customer_id").isNotNull()).join(customers, "customer_id", "left")
    day = F.to_date("order_date")
    valid = F.filter(
        "_versions",
        lambda x: (day < x["expiry_date"]) & (day >= x["effective_date"])
        | (x["version"] == 1) & (day < x["effective_date"]),
    )
    as_of = F.when(day.isNull(), F.col("customer_key")).otherwise(F.get(valid, F.lit(0))["customer_key"])
    no_key = F.lit(None).cast("bigint")
    guests = orders.where(F.col("customer_id").isNull()).withColumns(
        {"customer_key": no_key, "customer_key_as_of": no_key}
    )
    return known.withColumn("customer_key_as_of", as_of).drop("_versions").unionByName(guests)


def as_of_customer_keys(orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customer key of the version valid on the order day, per order id of a known customer."""
    keyed = with_customer_keys(orders, dim_customer).where(F.col("customer_key_as_of").isNotNull())
    return keyed.select("order_id", F.col("customer_key_as_of").alias("customer_key"))


def with_dimension_keys(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    product_broadcast_max_rows: int = PRODUCT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Orders with both customer keys and the product key; unknown or guest customers and unknown products get key -1."""
    products = bounded_broadcast(dim_product.select("product_id", "product_key"), product_broadcast_max_rows)
    joined = with_customer_keys(orders, dim_customer).join(products, "product_id", "left")
    unknown = F.lit(UNKNOWN_KEY).cast("bigint")
    return joined.withColumns(
        {c: F.coalesce(F.col(c), unknown) for c in ("customer_key", "customer_key_as_of", "product_key")}
    )


def sales_of(keyed_orders: DataFrame, ctx: RunContext) -> DataFrame:
    """The fact with the order's ``customer_id`` and ``customer_key_as_of`` beside it, for reports that need them."""
    return keyed_orders.withColumns(
        {
            "date_key": F.col("order_date_key"),
            "tax_amount": tax_amount(F.col("net_amount")),
            "created_at": ctx.ts(),
            "batch_id": ctx.batch(),
        }
    ).select(*FACT_SALES_COLUMNS, "customer_id", "customer_key_as_of")


def build_sales(silver_orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, ctx: RunContext) -> DataFrame:
    """One row per clean order, every status kept, with its dimension keys."""
    return sales_of(with_dimension_keys(silver_orders, dim_customer, dim_product), ctx)


def fact_of(sales: DataFrame, as_of: bool = False) -> DataFrame:
    """The fact's columns; with ``as_of`` its customer key is that of the version valid on the order day."""
    if as_of:
        sales = sales.withColumn("customer_key", F.col("customer_key_as_of"))
    return sales.select(*FACT_SALES_COLUMNS)


def build_fact(
    silver_orders: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, ctx: RunContext, as_of: bool = False
) -> DataFrame:
    return fact_of(build_sales(silver_orders, dim_customer, dim_product, ctx), as_of)
