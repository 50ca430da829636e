"""Wider summaries for self-service, executives and marketing, and reports on late or lost orders.

Facts are first reduced by key, then joined to the dimensions, as in
:mod:`ledgerlake.plans.reports`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import month_start
from ledgerlake.functions.text import strip
from ledgerlake.operators import clean
from ledgerlake.operators.dimensions import calendar_rows, date_dimension, insert_missing_dates
from ledgerlake.operators.facts import PRODUCT_BROADCAST_MAX_ROWS, bounded_broadcast
from ledgerlake.operators.keys import dense_keys
from ledgerlake.plans.reports import UNKNOWN, buyer_months, cents, ratio
from ledgerlake.schemas import UNKNOWN_KEY
from ledgerlake.session import checkpoint_dir

CUBE = ("month", "country", "category")


def sales_cube(sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales by month, customer country and product category, with every subtotal.

    ``level`` names the columns a row is grouped by (``total`` for the grand
    total, present even without sales); the country is that of the customer
    version valid on the order day.
    """
    products = bounded_broadcast(dim_product.select("product_key", "category"), PRODUCT_BROADCAST_MAX_ROWS)
    category = F.when(F.col("product_key") == UNKNOWN_KEY, F.lit(UNKNOWN)).otherwise(F.col("category"))
    per_customer = (
        sales.join(products, "product_key", "left")
        .groupBy(F.col("customer_key_as_of").alias("customer_key"), month_start("order_date").alias("month"),
                 category.alias("category"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"), F.sum("net_amount").alias("net"))
    )
    customers = dim_customer.select("customer_key", "customer_id", "country")
    country = F.when(F.col("customer_key") == UNKNOWN_KEY, F.lit(UNKNOWN)).otherwise(F.col("country"))
    base = per_customer.join(customers, "customer_key", "left").withColumn("country", country)
    measures = [
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        cents(F.coalesce(F.sum("net"), F.lit(0))).alias("net"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    ]
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    groups = base.cube(*CUBE).agg(level.alias("level"), *measures).where(F.col("level") != "")
    total = base.agg(*measures).select(
        F.lit("total").alias("level"), *[F.lit(None).cast(base.schema[c].dataType).alias(c) for c in CUBE],
        "orders", "units", "net", "customers",
    )
    return groups.select(*total.columns).unionByName(total)


LOST_STATUSES = ("cancelled", "returned")


def kpi_scorecard(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row per month with orders: sales, order value, buyers, margin, lost orders and growth."""
    costs = bounded_broadcast(dim_product.select("product_key", "cost_price"), PRODUCT_BROADCAST_MAX_ROWS)
    per_product = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(month_start("order_date").alias("month"), "product_key")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").alias("units"),
            F.sum("net_amount").alias("net"),
            F.count_if(F.col("status").isin(*LOST_STATUSES)).alias("lost"),
        )
    )
    has_cost = F.col("cost_price").isNotNull()
    monthly = per_product.join(costs, "product_key", "left").groupBy("month").agg(
        F.sum("orders").alias("orders"),
        F.sum("net").alias("net"),
        F.sum("lost").alias("lost"),
        F.sum(F.when(has_cost, F.col("net"))).alias("costed_net"),
        F.sum(F.when(has_cost, F.col("net") - F.col("units") * F.col("cost_price"))).alias("margin"),
    )
    months = buyer_months(fact, dim_customer).select(
        "month", (F.col("month") == F.min("month").over(Window.partitionBy("customer_id"))).alias("is_new")
    )
    buyers = months.groupBy("month").agg(F.count(F.lit(1)).alias("buyers"), F.count_if("is_new").alias("new_buyers"))
    before = monthly.select(F.add_months("month", 1).alias("month"), F.col("net").alias("before"))
    j = monthly.join(buyers, "month", "left").join(before, "month", "left")
    return j.select(
        F.year("month").alias("order_year"),
        F.month("month").alias("order_month"),
        F.col("orders").cast("bigint").alias("orders"),
        cents(F.col("net")).alias("net"),
        ratio(F.col("net"), F.col("orders")).alias("avg_order_value"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("new_buyers", F.lit(0)).cast("bigint").alias("new_buyers"),
        ratio(F.col("margin"), F.col("costed_net")).alias("margin_share"),
        ratio(F.col("lost"), F.col("orders")).alias("lost_share"),
        ratio(F.col("net") - F.col("before"), F.col("before")).alias("growth"),
    )


def _with_score(customers: DataFrame, value: str, worst_first: Column, n: int, score: str) -> DataFrame:
    """Add a score of 1 to 5 by the share of customers with a strictly worse ``value``; equal values share it."""
    placed = dense_keys(customers.select("customer_id", value), [worst_first, F.col("customer_id")], "_place")
    worse = placed.groupBy(value).agg((F.min("_place") - 1).alias("_worse"))
    scored = customers.join(worse, value)
    return scored.withColumn(score, (1 + F.floor(5 * F.col("_worse") / F.lit(n))).cast("int")).drop("_worse")


def customer_rfm(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Recency, frequency and value of every customer's dated orders, each scored from 1 to 5 (best)."""
    known = fact.where((F.col("customer_key") != UNKNOWN_KEY) & F.col("order_date").isNotNull())
    per_key = known.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("exact_net"),
        F.to_date(F.max("order_date")).alias("last_day"),
    )
    per_id = per_key.join(dim_customer.select("customer_key", "customer_id"), "customer_key").groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("exact_net").alias("exact_net"), F.max("last_day").alias("last_day")
    )
    # Each score reads the customers twice; they are kept, so that the fact is read once.
    checkpoint_dir(fact.sparkSession)
    per_id = per_id.checkpoint()
    bounds = per_id.agg(F.max("last_day").alias("latest"), F.count(F.lit(1)).alias("n")).first()
    out = per_id.withColumn("recency_days", F.datediff(F.lit(bounds["latest"]).cast("date"), "last_day"))
    out = _with_score(out, "recency_days", F.col("recency_days").desc(), bounds["n"], "r_score")
    out = _with_score(out, "orders", F.col("orders").asc(), bounds["n"], "f_score")
    out = _with_score(out, "exact_net", F.col("exact_net").asc(), bounds["n"], "m_score")
    return out.select(
        "customer_id", "recency_days", F.col("orders").cast("bigint").alias("orders"), cents(F.col("exact_net")).alias("net"),
        "r_score", "f_score", "m_score",
    )


def lost_orders(tagged_orders: DataFrame) -> DataFrame:
    """Orders of which no delivery was ever valid, with the rules their rows failed."""
    rejected = F.col("reason").isNotNull()
    per_order = (
        tagged_orders.select(strip("order_id").alias("order_id"), "reason", "_ingested_at")
        .where(F.col("order_id") != "")
        .groupBy("order_id")
        .agg(
            F.count_if(~rejected).alias("valid_rows"),
            F.count_if(rejected).cast("bigint").alias("rejected_rows"),
            F.concat_ws(",", F.sort_array(F.collect_set("reason"))).alias("reasons"),
            F.min("_ingested_at").alias("first_delivered"),
            F.max("_ingested_at").alias("last_delivered"),
        )
    )
    return per_order.where(F.col("valid_rows") == 0).drop("valid_rows")


def sales_restatement(raw_orders: DataFrame) -> DataFrame:
    """Each month's sales as first reported, at 02:00 on the first day after it, against today's.

    A version of an order stood at its month's close when it had arrived by
    then and the next version had not; the last version is the final one.
    """
    order = Window.partitionBy("order_id").orderBy("_ingested_at", "_row_hash")
    following = F.lead("_ingested_at").over(order)
    versions = clean.type_order_rows(raw_orders).select(
        "order_id", "order_date", "order_year", "order_month", "net_amount", "status", "_ingested_at",
        following.alias("_replaced_at"),
    )
    close = F.add_months(month_start("order_date"), 1).cast("timestamp") + F.expr("interval 2 hours")
    state = F.struct("net_amount", "status")
    at_close = (F.col("_ingested_at") <= close) & (F.col("_replaced_at").isNull() | (F.col("_replaced_at") > close))
    per_order = (
        versions.where(F.col("order_date").isNotNull())
        .groupBy("order_year", "order_month", "order_id")
        .agg(
            F.max(F.when(at_close, state)).alias("old"),
            F.max(F.when(F.col("_replaced_at").isNull(), state)).alias("new"),
        )
    )
    had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
    agg = per_order.where(had | has).groupBy("order_year", "order_month").agg(
        F.count_if(had).cast("bigint").alias("orders_at_close"),
        F.count_if(has).cast("bigint").alias("orders_final"),
        F.count_if(has & ~had).cast("bigint").alias("late_orders"),
        F.count_if(has & had & (F.col("old") != F.col("new"))).cast("bigint").alias("changed_orders"),
        F.coalesce(F.sum("old.net_amount"), F.lit(0)).alias("_old"),
        F.coalesce(F.sum("new.net_amount"), F.lit(0)).alias("_new"),
    )
    return agg.select(
        "order_year", "order_month", "orders_at_close", "orders_final", "late_orders", "changed_orders",
        cents(F.col("_old")).alias("net_at_close"), cents(F.col("_new")).alias("net_final"),
        cents(F.col("_new") - F.col("_old")).alias("net_change"),
    )


VISIT_GAP = "interval 30 minutes"


def _joined_visits(parts: DataFrame, *keys: str) -> DataFrame:
    """Join parts of visits that lie at most the gap apart, within each group of ``keys``."""
    w = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    gap = F.col("session_start") > F.lag("session_end").over(w) + F.expr(VISIT_GAP)
    numbered = parts.withColumn("_opens", F.coalesce(gap, F.lit(False)).cast("int"))
    numbered = numbered.withColumn("_visit", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "_visit").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    ).drop("_visit")


def clickstream_sessions(events: DataFrame) -> DataFrame:
    """Visits of website users: a pause of more than 30 minutes starts a new one; repeated events count once.

    Visits are built within each hour first and joined across hours after
    that, so a very busy user's events spread over many tasks.
    """
    distinct = events.select("event_id", "ts", "user_id", "event_type").dropna(subset=["user_id", "ts"]).distinct()
    ts = F.col("ts").cast("timestamp")
    single = distinct.groupBy("user_id", ts.alias("session_start")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("event_type") == "purchase").alias("purchases")
    ).withColumns({"session_end": F.col("session_start"), "_hour": F.date_trunc("hour", "session_start")})
    visits = _joined_visits(_joined_visits(single, "user_id", "_hour"), "user_id")
    return visits.select(
        "user_id", "session_start", "session_end", F.col("events").cast("bigint"), F.col("purchases").cast("bigint")
    )


def refreshed_calendar(existing: DataFrame) -> DataFrame:
    """The calendar with its missing days added; days it has, holidays entered by hand included, stay as they are."""
    return insert_missing_dates(existing, date_dimension(existing.sparkSession))


def order_day_calendar(silver_orders: DataFrame) -> DataFrame:
    """A calendar of the days with orders, New Year's Day and Christmas Day marked as holidays."""
    days = silver_orders.select(F.to_date("order_date").alias("full_date")).where(F.col("full_date").isNotNull())
    return calendar_rows(days.distinct()).withColumn(
        "is_holiday", F.date_format("full_date", "MM-dd").isin("01-01", "12-25")
    )


# Widths of the warehouse's text columns, in characters.
CUSTOMER_WIDTHS = {
    "customer_id": 50, "segment": 50, "first_name": 100, "last_name": 100, "city": 100, "country": 100, "email": 255
}
PRODUCT_WIDTHS = {"product_id": 50, "brand": 100, "category": 100, "product_name": 255}
SALES_WIDTHS = {"order_id": 50}
# Amounts from these up do not fit after rounding to cents.
SALES_LIMITS = {"discount_amount": 10**8, "gross_amount": 10**10, "net_amount": 10**10}


def warehouse_misfits(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every value that the warehouse's columns cannot hold, found in one pass over each table."""

    def misfits(df: DataFrame, table: str, key: str, widths: dict[str, int], limits: dict[str, int]) -> DataFrame:
        checks = [(c, F.char_length(c) > n, "too_long") for c, n in widths.items()]
        checks += [(c, F.abs(F.round(c, 2)) >= F.lit(n), "too_large") for c, n in limits.items()]
        found = [
            F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(problem).alias("problem")))
            for c, bad, problem in checks
        ]
        return df.select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"),
            F.explode(F.array_compact(F.array(*found))).alias("m"),
        ).select("table_name", "row_key", "m.column_name", "m.problem")

    return (
        misfits(dim_customer, "dim_customer", "customer_key", CUSTOMER_WIDTHS, {})
        .unionByName(misfits(dim_product, "dim_product", "product_key", PRODUCT_WIDTHS, {}))
        .unionByName(
            misfits(fact.where(F.col("date_key").isNotNull()), "fact_sales", "order_id", SALES_WIDTHS, SALES_LIMITS)
        )
    )

