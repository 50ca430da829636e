"""Export of the star schema to the serving warehouse.

The warehouse keeps narrower columns than the lake: amounts in cents,
category as level one, and a -1 member in each dimension so every fact key
resolves. :mod:`ledgerlake.plans.warehouse` loads the tables into a database.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ledgerlake.operators.changes import table_changes
from ledgerlake.operators.dimensions import CALENDAR_START
from ledgerlake.operators.keys import dense_keys
from ledgerlake.schemas import OPEN_END_DATE, UNKNOWN_KEY

UNKNOWN_ID = "UNKNOWN"
UNKNOWN_NAME = "Unknown"


def warehouse_sales(fact: DataFrame) -> DataFrame:
    """Fact rows the warehouse accepts, without sale keys: dated rows, amounts rounded half up to cents."""
    return fact.where(F.col("date_key").isNotNull()).select(
        "date_key",
        "customer_key",
        "product_key",
        "order_id",
        "quantity",
        "unit_price",
        F.round("discount_amount", 2).cast("decimal(10,2)").alias("discount_amount"),
        F.round("gross_amount", 2).cast("decimal(12,2)").alias("gross_amount"),
        F.round("net_amount", 2).cast("decimal(12,2)").alias("net_amount"),
        "created_at",
        "batch_id",
    )


def export_fact_rows(fact: DataFrame) -> DataFrame:
    """The warehouse's sales rows with sale keys 1..n in the order of their order ids."""
    rows = warehouse_sales(fact)
    return dense_keys(rows, ["order_id"], "sale_key").select(F.col("sale_key").cast("bigint"), *rows.columns)


def sales_changes(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Sales rows to insert, update or delete in a warehouse that holds ``old_fact``; run values do not count as changes."""
    old, new = (warehouse_sales(fact).drop("created_at", "batch_id") for fact in (old_fact, new_fact))
    return table_changes(old, new, "order_id")


def _with_unknown_member(dim: DataFrame, values: dict[str, object]) -> DataFrame:
    """Add the one row that fact rows with key -1 point at; attributes not in ``values`` are NULL."""
    nullable = StructType([StructField(f.name, f.dataType, True) for f in dim.schema.fields])
    row = tuple(values.get(f.name) for f in nullable.fields)
    return dim.unionByName(dim.sparkSession.createDataFrame([row], nullable))


def export_dim_customer(dim_customer: DataFrame) -> DataFrame:
    cols = dim_customer.select(
        "customer_key", "customer_id", "first_name", "last_name", "email", "segment", "city", "country",
        "registration_date", "effective_date", "expiry_date", "is_current", "version",
    )
    return _with_unknown_member(cols, {
        "customer_key": UNKNOWN_KEY, "customer_id": UNKNOWN_ID, "first_name": UNKNOWN_NAME,
        "effective_date": CALENDAR_START, "expiry_date": dt.date.fromisoformat(OPEN_END_DATE),
        "is_current": True, "version": 1,
    })


def export_dim_product(dim_product: DataFrame) -> DataFrame:
    cols = dim_product.select(
        "product_key",
        "product_id",
        "product_name",
        "brand",
        F.col("category").alias("category_11"),
        F.lit(None).cast("string").alias("category_12"),
        F.lit(None).cast("string").alias("category_13"),
        "list_price",
        "cost_price",
        "is_active",
        F.lit(None).cast("date").alias("launch_date"),
    )
    return _with_unknown_member(
        cols, {"product_key": UNKNOWN_KEY, "product_id": UNKNOWN_ID, "product_name": UNKNOWN_NAME}
    )


def unknown_members(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The members with key -1 of both dimensions, with the exported sales rows that rely on each."""
    counts = fact.where(F.col("date_key").isNotNull()).agg(
        F.count_if(F.col("customer_key") == UNKNOWN_KEY).alias("dim_customer"),
        F.count_if(F.col("product_key") == UNKNOWN_KEY).alias("dim_product"),
    ).select(F.expr("stack(2, 'dim_customer', dim_customer, 'dim_product', dim_product) AS (table_name, sales_rows)"))
    customer = export_dim_customer(dim_customer.limit(0)).withColumn("table_name", F.lit("dim_customer"))
    product = export_dim_product(dim_product.limit(0)).withColumn("table_name", F.lit("dim_product"))
    members = customer.unionByName(product, allowMissingColumns=True)
    return counts.join(F.broadcast(members), "table_name")


def write_parquet(tables: dict[str, DataFrame], path: str) -> dict[str, int]:
    """Write the export tables in the given order (dimensions first) under ``path``; returns the rows per table."""
    counts: dict[str, int] = {}
    for name, df in tables.items():
        written = Observation(name)
        df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")
        counts[name] = written.get["rows"]
    return counts
