"""Named jobs and reports over a folder of raw feeds.

Every function takes a Spark session and ``root``, the folder holding the
raw feeds (``order_rows``, ``legacy_order_rows``, ``crm_customers``,
``product_catalog``), and returns the result as a DataFrame over the whole
input. Run parameters that a scheduler would pass (a delivery day, a cutoff)
default to values read from the data, so each call is reproducible. Calls in
one Spark application share one materialised model per feed folder
(:meth:`Lake.open`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip
from ledgerlake.operators import clean, facts, quality, scd2
from ledgerlake.operators.dimensions import merge_product_dimension, product_dimension
from ledgerlake.operators.upsert import refresh_fact, upsert_latest
from ledgerlake.plans import audits, reports, sketches, summaries
from ledgerlake.plans.export import export_fact_rows, sales_changes, unknown_members
from ledgerlake.plans.lake import Lake, align_legacy
from ledgerlake.schemas import ORDER_FIELDS, SILVER_CUSTOMER_COLUMNS
from ledgerlake.session import configure
from ledgerlake.sources import feeds

# When the warehouse was last loaded, unless the caller says otherwise.
LAST_WAREHOUSE_LOAD = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
WAREHOUSE_SALES_VALUES = (
    "date_key", "customer_key", "product_key", "quantity", "unit_price", "discount_amount", "gross_amount", "net_amount",
)

# Raw layer ---------------------------------------------------------------------------


def land_orders(spark: SparkSession, root: str) -> DataFrame:
    """Valid order rows with lineage and row hash, as the raw orders table holds them."""
    return Lake.open(spark, root).raw_orders.select(*ORDER_FIELDS, *_order_lineage())


def validation_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row: order rows read, valid and rejected, with their percentages (NULL on empty input)."""
    return quality.validation_profile(Lake.open(spark, root).tagged_orders)


def rejected_orders(spark: SparkSession, root: str) -> DataFrame:
    """The dead-letter rows of order landing, each with the first rule it failed."""
    return Lake.open(spark, root).rejected_orders.select(*ORDER_FIELDS, *_order_lineage(), "reason")


def _order_lineage() -> list[str]:
    return ["_source_system", "_ingested_at", "_ingestion_date", "_file_name", "_batch_id", "_row_hash"]


def land_customers(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).raw_customers


def land_products(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).raw_products


def raw_orders_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.raw_orders_gate(Lake.open(spark, root).raw_orders)


def strict_order_validation(spark: SparkSession, root: str) -> DataFrame:
    return audits.strict_order_validation(Lake.open(spark, root).order_rows)


def align_legacy_orders(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).all_order_rows


def delivery_manifest(spark: SparkSession, root: str) -> DataFrame:
    return audits.delivery_manifest(Lake.open(spark, root).tagged_orders)


def reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    return audits.reject_reasons(Lake.open(spark, root).rejected_orders)


def daily_quality_report(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return audits.daily_quality_report(lake.tagged_orders, lake.silver_products)


def late_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_order_arrivals(Lake.open(spark, root).raw_orders)


def order_corrections(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return audits.order_corrections(lake.raw_orders, lake.silver_orders)


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return audits.status_transitions(Lake.open(spark, root).raw_orders)


def discount_rates(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    spellings = lake.order_rows.select("discount_pct").unionByName(
        align_legacy(lake.legacy_order_rows).select("discount_pct")
    )
    return audits.discount_rates(spellings)


def status_values(spark: SparkSession, root: str) -> DataFrame:
    return audits.status_values(Lake.open(spark, root).order_rows)


# Clean layer -------------------------------------------------------------------------


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).silver_orders


def silver_orders_full_history(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).silver_orders_full_history


def last_delivery_day(lake: Lake) -> dt.date:
    return lake.order_rows.agg(F.max(F.to_date("delivered_at")).alias("d")).first()["d"]


def silver_orders_incremental(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Clean orders after merging delivery day ``day`` (default: the last one) into the table of earlier days."""
    lake = Lake.open(spark, root)
    day = day or last_delivery_day(lake)
    raw = lake.raw_orders
    existing = clean.clean_orders(raw.where(F.col("_ingestion_date") < F.lit(day)), lake.ctx)
    batch = clean.clean_orders(raw.where(F.col("_ingestion_date") == F.lit(day)), lake.ctx)
    merged, _ = upsert_latest(existing, batch)
    return merged


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).silver_customers


def last_full_delivery(lake: Lake) -> dt.date:
    row = lake.crm_customers.where(F.col("delivery") == "full").agg(F.max("snapshot_date").alias("d")).first()
    return row["d"]


def silver_customers_daily(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Clean customers of one delivery date (default: the last full delivery)."""
    lake = Lake.open(spark, root)
    return lake.silver_customers_on(day or last_full_delivery(lake))


def silver_customers_upsert(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Clean customer table after merging delivery ``day`` (default: the last one) into earlier ones."""
    lake = Lake.open(spark, root)
    day = day or lake.crm_customers.agg(F.max("snapshot_date").alias("d")).first()["d"]
    raw = lake.raw_customers
    existing = clean.clean_customers(raw.where(F.col("_ingestion_date") < F.lit(day)), lake.ctx)
    incoming = lake.silver_customers_on(day)
    merged, _ = upsert_latest(
        existing,
        incoming,
        key="customer_id",
        order=clean.customer_version_order(full=False),
        columns=SILVER_CUSTOMER_COLUMNS,
        prefer_incoming_on_tie=False,
    )
    return merged


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).silver_products


def email_format_flag(spark: SparkSession, root: str) -> DataFrame:
    return audits.email_format_flag(Lake.open(spark, root).silver_customers)


def crm_full_delivery_diff(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    b = lake.crm_customers.where(F.col("delivery") == "full").agg(
        F.min("snapshot_date").alias("lo"), F.max("snapshot_date").alias("hi")
    ).first()
    return audits.crm_full_delivery_diff(lake.silver_customers_on(b["lo"]), lake.silver_customers_on(b["hi"]))


# Modelled layer ----------------------------------------------------------------------


def dim_customer_initial(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).dim_customer_initial


def dim_customer_merge(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The first-load dimension merged with one later delivery (default: the next delivery date)."""
    lake = Lake.open(spark, root)
    first = lake.first_full_delivery
    if day is None:
        day = (
            lake.crm_customers.where(F.col("snapshot_date") > F.lit(first))
            .agg(F.min("snapshot_date").alias("d"))
            .first()["d"]
        ) or first
    merged, _ = scd2.merge_dimension(lake.dim_customer_initial, lake.silver_customers_on(day), day, lake.ctx)
    return merged


def dim_customer_history(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).dim_customer


def late_customer_delivery(
    spark: SparkSession, root: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2023, 3, 31)
) -> DataFrame:
    """The customer dimension once the deliveries dated ``first`` to ``last`` have come in after all others."""
    lake = Lake.open(spark, root)
    in_time = lake.history_input().where(~F.col("snapshot_date").between(first, last))
    existing = scd2.rebuild_history(in_time, lake.ctx)
    return scd2.apply_late_deliveries(existing, lake.history_input().where(F.col("snapshot_date") >= first), lake.ctx)


def dim_customer_name_corrections(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return scd2.rebuild_history(lake.history_input(), lake.ctx, overwrite_names=True)


def dim_customer_expire_missing(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return scd2.rebuild_history(lake.history_input(), lake.ctx, expire_missing=True)


def scd2_change_profile(spark: SparkSession, root: str) -> DataFrame:
    return scd2.change_profile(Lake.open(spark, root).history_input())


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).dim_product


def dim_product_merge(spark: SparkSession, root: str, cutoff: dt.datetime | None = None) -> DataFrame:
    """Product dimension of extracts before ``cutoff`` (default: the last extract) updated from all extracts."""
    lake = Lake.open(spark, root)
    cutoff = cutoff or lake.product_catalog.agg(F.max("extracted_at").alias("c")).first()["c"]
    older = lake.raw_products.where(F.col("extracted_at") < F.lit(cutoff))
    existing = product_dimension(clean.clean_products(older))
    return merge_product_dimension(existing, lake.silver_products)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).dim_date


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).fact_sales


def fact_sales_as_of(spark: SparkSession, root: str) -> DataFrame:
    return Lake.open(spark, root).fact_sales_as_of


def fact_sales_incremental(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Fact after refreshing with delivery day ``day`` (default: the last one).

    Only months that held or now hold an order delivered that day, or hold
    orders of a customer or product whose key changed, are rebuilt.
    """
    lake = Lake.open(spark, root)
    day = day or last_delivery_day(lake)
    before = _lake_as_of(lake, day, inclusive=False)
    now = _lake_as_of(lake, day, inclusive=True)
    existing = lake.stored(facts.build_fact(before["silver"], before["dim_customer"], before["dim_product"], lake.ctx))
    orders = lake.stored(now["silver"].select(*facts.ORDER_COLUMNS))
    touched = lake.raw_orders.where(F.col("_ingestion_date") == F.lit(day)).select(
        strip("order_id").alias("order_id")
    )
    refreshed, _ = refresh_fact(
        existing,
        orders,
        before["dim_customer"],
        now["dim_customer"],
        before["dim_product"],
        now["dim_product"],
        touched,
        lake.ctx,
    )
    return refreshed


def _lake_as_of(lake: Lake, day: dt.date, inclusive: bool) -> dict[str, DataFrame]:
    """Clean orders and dimensions over the data delivered before (or up to) ``day``."""

    def within(c):
        return c <= F.lit(day) if inclusive else c < F.lit(day)

    silver = clean.clean_orders(lake.raw_orders.where(within(F.col("_ingestion_date"))), lake.ctx)
    dim_c = scd2.rebuild_history(lake.history_input().where(within(F.col("snapshot_date"))), lake.ctx)
    prods = clean.clean_products(lake.raw_products.where(within(F.col("_ingestion_date"))))
    return {"silver": silver, "dim_customer": dim_c, "dim_product": product_dimension(prods)}


def warehouse_export(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return export_fact_rows(lake.fact_sales)


def warehouse_delta_export(spark: SparkSession, root: str, last_load: dt.datetime = LAST_WAREHOUSE_LOAD) -> DataFrame:
    """Sales rows to insert, update or delete in a warehouse loaded with all that had arrived before ``last_load``.

    Products known by then keep their keys; a new current version of a
    customer gives all of the customer's sales a new key.
    """
    lake = Lake.open(spark, root)
    since = F.lit(last_load).cast("timestamp")
    customers = scd2.rebuild_history(lake.history_input().where(F.col("_ingested_at") < since), lake.ctx)
    products = product_dimension(clean.clean_products(lake.raw_products.where(F.col("extracted_at") < since)))
    old = lake.fact_from(lake.raw_orders.where(F.col("_ingested_at") < since), customers, products)
    products_now = merge_product_dimension(products, lake.silver_products)
    new = lake.fact_from(lake.raw_orders, lake.dim_customer, products_now)
    return sales_changes(old, new).select("change", "order_id", *WAREHOUSE_SALES_VALUES)


def fact_load_report(spark: SparkSession, root: str) -> DataFrame:
    """One row on the built fact: rows, rows with an unknown customer or product key, rows without a date key."""
    fact = Lake.open(spark, root).fact_sales
    return fact.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_key") == -1).alias("unknown_customer_rows"),
        F.count_if(F.col("product_key") == -1).alias("unknown_product_rows"),
        F.count_if(F.col("date_key").isNull()).alias("undated_rows"),
    )


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return audits.constraint_violations(lake.fact_sales, lake.dim_customer, lake.dim_product, lake.dim_date)


def load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Row counts read, written and rejected at each stage, computed in one job over a union."""
    lake = Lake.open(spark, root)

    def side(stage: str, df: DataFrame, read: int, written: int, rejected: Column | int = 0) -> DataFrame:
        rej = rejected if isinstance(rejected, Column) else F.lit(rejected)
        return df.select(
            F.lit(stage).alias("stage"),
            F.lit(read).alias("r"),
            F.lit(written).alias("w"),
            rej.cast("int").alias("j"),
        )

    tagged = lake.tagged_orders
    rejected = F.col("reason").isNotNull()
    parts = [
        tagged.select(
            F.lit("raw_orders").alias("stage"),
            F.lit(1).alias("r"),
            F.when(rejected, 0).otherwise(1).alias("w"),
            F.when(rejected, 1).otherwise(0).alias("j"),
        ),
        side("silver_orders", lake.raw_orders, 1, 0),
        side("silver_orders", lake.silver_orders, 0, 1),
        side("raw_customers", lake.crm_customers, 1, 0),
        side("raw_customers", lake.raw_customers, 0, 1),
        side("silver_customers", lake.raw_customers, 1, 0),
        side("silver_customers", lake.silver_customers, 0, 1),
        side("raw_products", lake.product_catalog, 1, 0),
        side("raw_products", lake.raw_products, 0, 1),
        side("silver_products", lake.raw_products, 1, 0),
        side("silver_products", lake.silver_products, 0, 1),
        side("fact_sales", lake.silver_orders, 1, 0),
        side("fact_sales", lake.fact_sales, 0, 1),
    ]
    stages = [
        "raw_orders", "silver_orders", "raw_customers", "silver_customers", "raw_products", "silver_products", "fact_sales"
    ]
    return audits.load_reconciliation(parts, stages)


# Reports -----------------------------------------------------------------------------


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_sales(Lake.open(spark, root).fact_sales)


def weekly_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_sales(Lake.open(spark, root).fact_sales)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales(Lake.open(spark, root).fact_sales)


def history_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.history_monthly_sales(Lake.open(spark, root).silver_orders_full_history)


def status_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.status_mix_monthly(Lake.open(spark, root).fact_sales)


def weekend_sales(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.weekend_sales(lake.fact_sales, lake.dim_date)


def quarterly_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.quarterly_growth(Lake.open(spark, root).fact_sales)


def discount_depth(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_depth(Lake.open(spark, root).fact_sales)


def top_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.top_customers(lake.fact_sales, lake.dim_customer, k)


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.product_performance(lake.fact_sales, lake.dim_product)


def monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.monthly_retention(lake.fact_sales, lake.dim_customer)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.cohort_retention(lake.fact_sales, lake.dim_customer)


def new_buyers_monthly(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.new_buyers_monthly(lake.fact_sales, lake.dim_customer)


def order_value_by_segment(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.order_value_by_segment(lake.fact_sales, lake.dim_customer)


def lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.lifetime_value(lake.fact_sales, lake.dim_customer)


def segment_sales_as_of(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.segment_sales_as_of(lake.sales, lake.dim_customer)


def sales_by_country_month(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.sales_by_country_month(lake.fact_sales_as_of, lake.dim_customer)


def repeat_purchase_rate(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.repeat_purchase_rate(lake.fact_sales, lake.dim_customer)


def customer_concentration(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.customer_concentration(lake.fact_sales, lake.dim_customer)


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.customer_order_summary(lake.fact_sales, lake.dim_customer)


def guest_share_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.guest_share_daily(Lake.open(spark, root).sales)


def segment_migration(spark: SparkSession, root: str) -> DataFrame:
    return reports.segment_migration(Lake.open(spark, root).dim_customer)


def customer_moves(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_moves(Lake.open(spark, root).dim_customer)


def category_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.category_monthly_sales(lake.fact_sales, lake.dim_product)


def brand_margin(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.brand_margin(lake.fact_sales, lake.dim_product)


def inactive_product_sales(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.inactive_product_sales(lake.fact_sales, lake.dim_product, lake.silver_products)


def unknown_product_orders(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.unknown_product_orders(lake.silver_orders, lake.silver_products)


def price_deviation(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return audits.price_deviation(lake.order_prices, lake.product_catalog)


def returning_buyers(spark: SparkSession, root: str) -> DataFrame:
    return sketches.returning_buyers(Lake.open(spark, root).buyer_sketches)


def quarterly_order_values(spark: SparkSession, root: str) -> DataFrame:
    return sketches.order_value_quantiles(Lake.open(spark, root).order_value_sketches)


def approx_daily_buyers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_buyers(Lake.open(spark, root).sales)


def approx_product_reach(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_product_reach(Lake.open(spark, root).sales)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return reports.approx_order_value_quantiles(lake.fact_sales, lake.dim_customer)


# Summaries ---------------------------------------------------------------------------


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return summaries.sales_cube(lake.sales, lake.dim_customer, lake.dim_product)


def kpi_scorecard(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return summaries.kpi_scorecard(lake.fact_sales, lake.dim_customer, lake.dim_product)


def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return summaries.customer_rfm(lake.fact_sales, lake.dim_customer)


def lost_orders(spark: SparkSession, root: str) -> DataFrame:
    return summaries.lost_orders(Lake.open(spark, root).tagged_orders)


def sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    return summaries.sales_restatement(Lake.open(spark, root).raw_orders)


def clickstream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of website users, from the click events beside the feeds."""
    return summaries.clickstream_sessions(feeds.read_table(configure(spark), root, "events"))


def warehouse_misfits(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return summaries.warehouse_misfits(lake.fact_sales, lake.dim_customer, lake.dim_product)


def export_unknown_members(spark: SparkSession, root: str) -> DataFrame:
    lake = Lake.open(spark, root)
    return unknown_members(lake.fact_sales, lake.dim_customer, lake.dim_product)


def dim_date_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The calendar of order days, completed with the days it lacks."""
    return summaries.refreshed_calendar(summaries.order_day_calendar(Lake.open(spark, root).silver_orders))


def dim_customer_batch_merge(spark: SparkSession, root: str, start: dt.date = dt.date(2022, 1, 1)) -> DataFrame:
    """The customer dimension of deliveries before ``start``, with all later ones applied in one run."""
    lake = Lake.open(spark, root)
    day = F.col("snapshot_date")
    existing = scd2.rebuild_history(lake.history_input().where(day < F.lit(start)), lake.ctx)
    return scd2.apply_deliveries(existing, lake.history_input().where(day >= F.lit(start)), lake.ctx)
