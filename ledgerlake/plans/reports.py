"""Sales, customer and product reports over the star schema.

Every report sums exact decimals and rounds to cents only at the end. Where
a report needs dimension attributes it first aggregates the fact by the
surrogate key (partial aggregation runs map-side, so a customer or product
holding a large share of the orders is reduced before any shuffle), then
joins the much smaller per-key result to the dimension.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import iso_week, iso_year, month_start, months_between_starts, week_start
from ledgerlake.operators.facts import bounded_broadcast, tax_amount
from ledgerlake.operators.keys import dense_keys
from ledgerlake.schemas import UNKNOWN_KEY

MONEY = "decimal(38,2)"
UNKNOWN = "Unknown"


def cents(c: Column) -> Column:
    """Round an exact sum half up to cents."""
    return F.round(c, 2).cast(MONEY)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _sums(prefix: str = "") -> list[Column]:
    """Exact partial sums of the sales measures (to be finished with :func:`_finish`)."""
    return [
        F.count(F.lit(1)).alias(prefix + "orders"),
        F.sum("quantity").alias(prefix + "units"),
        F.sum("gross_amount").alias(prefix + "gross"),
        F.sum("discount_amount").alias(prefix + "discount"),
        F.sum("net_amount").alias(prefix + "net"),
        F.sum("tax_amount").alias(prefix + "tax"),
    ]


def _finish() -> list[Column]:
    return [
        F.col("orders").cast("bigint").alias("orders"),
        F.col("units").cast("bigint").alias("units"),
        cents(F.col("gross")).alias("gross"),
        cents(F.col("discount")).alias("discount"),
        cents(F.col("net")).alias("net"),
        cents(F.col("tax")).alias("tax"),
    ]


def sales_by(fact: DataFrame, *keys: str) -> DataFrame:
    """Orders, units, gross, discount, net and tax per group, rounded after summing."""
    return fact.groupBy(*keys).agg(*_sums()).select(*keys, *_finish())


# Period sales ------------------------------------------------------------------


def daily_sales(fact: DataFrame) -> DataFrame:
    return sales_by(fact, "date_key")


def weekly_sales(fact: DataFrame) -> DataFrame:
    day = F.to_date("order_date")
    keyed = fact.withColumns(
        {
            "iso_year": iso_year(day).cast("int"),
            "iso_week": iso_week(day).cast("int"),
            "week_start": week_start(day),
        }
    )
    return sales_by(keyed, "iso_year", "iso_week", "week_start")


def monthly_sales(fact: DataFrame) -> DataFrame:
    return sales_by(fact, "order_year", "order_month")


def history_monthly_sales(silver_orders: DataFrame) -> DataFrame:
    """Monthly sales from clean orders (tax computed from net)."""
    with_tax = silver_orders.withColumn("tax_amount", tax_amount(F.col("net_amount")))
    return sales_by(with_tax, "order_year", "order_month")


def status_mix_monthly(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("order_date").isNotNull())
    agg = dated.groupBy("order_year", "order_month", "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("net")
    )
    month = Window.partitionBy("order_year", "order_month")
    return agg.select(
        "order_year",
        "order_month",
        "status",
        F.col("orders").cast("bigint").alias("orders"),
        cents(F.col("net")).alias("net"),
        ratio(F.col("orders"), F.sum("orders").over(month)).alias("order_share"),
    )


def weekend_sales(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    per_day = fact.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("net")
    )
    cal = F.broadcast(dim_date.select("date_key", "year", "is_weekend"))
    agg = per_day.join(cal, "date_key").groupBy("year", "is_weekend").agg(
        F.count(F.lit(1)).alias("days"), F.sum("orders").alias("orders"), F.sum("net").alias("net")
    )
    return agg.select(
        F.col("year").cast("int").alias("year"),
        "is_weekend",
        F.col("days").cast("bigint").alias("days"),
        F.col("orders").cast("bigint").alias("orders"),
        cents(F.col("net")).alias("net"),
        ratio(F.col("net"), F.col("days")).alias("net_per_day"),
    )


def quarterly_growth(fact: DataFrame) -> DataFrame:
    dated = fact.where(F.col("order_date").isNotNull())
    q = dated.groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter")).agg(
        F.sum("net_amount").alias("net")
    )
    prior = q.select((F.col("year") + 1).alias("year"), "quarter", F.col("net").alias("prior"))
    j = q.join(prior, ["year", "quarter"], "left")
    return j.select(
        F.col("year").cast("int").alias("year"),
        F.col("quarter").cast("int").alias("quarter"),
        cents(F.col("net")).alias("net"),
        cents(F.col("prior")).alias("prior_net"),
        ratio(F.col("net") - F.col("prior"), F.col("prior")).alias("growth"),
    )


def discount_depth(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_amount").alias("gross"),
        F.sum("discount_amount").alias("discount"),
    )
    return agg.select(
        "discount_pct",
        F.col("orders").cast("bigint").alias("orders"),
        cents(F.col("gross")).alias("gross"),
        cents(F.col("discount")).alias("discount"),
        ratio(F.col("discount"), F.col("gross")).alias("discount_share"),
    )


# Customer reports ----------------------------------------------------------------


def _customer_of_key(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.select("customer_key", "customer_id")


def _per_customer_key(fact: DataFrame, *extra: Column | str) -> DataFrame:
    """Fact rows of known customers pre-aggregated by key (and extra keys)."""
    known = fact.where(F.col("customer_key") != UNKNOWN_KEY)
    return known.groupBy("customer_key", *extra).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("net_amount").alias("net"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def buyer_months(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Distinct (customer_id, month start) of known customers with dated orders, plus net and orders."""
    dated = fact.where((F.col("customer_key") != UNKNOWN_KEY) & F.col("order_date").isNotNull())
    per_key = dated.groupBy("customer_key", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("net")
    )
    return (
        per_key.join(_customer_of_key(dim_customer), "customer_key")
        .groupBy("customer_id", "month")
        .agg(F.sum("orders").alias("orders"), F.sum("net").alias("net"))
    )


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    per_key = _per_customer_key(fact)
    per_id = (
        per_key.join(_customer_of_key(dim_customer), "customer_key")
        .groupBy("customer_id")
        .agg(F.sum("orders").alias("orders"), F.sum("net").alias("net"))
    )
    top = per_id.orderBy(F.col("net").desc(), F.col("customer_id").asc()).limit(k)
    names = dim_customer.where("is_current").select("customer_id", "full_name")
    ranked = top.join(names, "customer_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("net").desc(), F.col("customer_id").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "customer_id",
        "full_name",
        F.col("orders").cast("bigint").alias("orders"),
        cents(F.col("net")).alias("net"),
    )


def monthly_retention(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    bm = buyer_months(fact, dim_customer).select("customer_id", "month")
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    flagged = bm.select("month", (following == F.add_months("month", 1)).alias("again"))
    per_month = flagged.groupBy("month").agg(F.count(F.lit(1)).alias("buyers"), F.count_if("again").alias("retained"))
    bounds = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    last = F.add_months("hi", -1)
    span = F.when(F.col("lo") <= last, F.sequence("lo", last, F.expr("interval 1 month")))
    months = bounds.select(F.explode(span).alias("month"))
    j = months.join(per_month, "month", "left")
    buyers = F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint")
    retained = F.coalesce(F.col("retained"), F.lit(0)).cast("bigint")
    return j.select(
        F.year("month").alias("order_year"),
        F.month("month").alias("order_month"),
        buyers.alias("buyers"),
        retained.alias("retained"),
        ratio(retained, buyers).alias("retention_rate"),
    )


def cohort_retention(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    bm = buyer_months(fact, dim_customer).select("customer_id", "month")
    active = (
        bm.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
        .withColumn("months_since", months_between_starts("month", "cohort_month"))
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    # Every customer is active in the first month, so that month's count is the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month",
        F.col("months_since").cast("int").alias("months_since"),
        F.col("cohort_size").cast("bigint").alias("cohort_size"),
        F.col("active").cast("bigint").alias("active"),
        ratio(F.col("active"), F.col("cohort_size")).alias("active_share"),
    )


def new_buyers_monthly(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    bm = buyer_months(fact, dim_customer)
    j = bm.withColumn("is_new", F.col("month") == F.min("month").over(Window.partitionBy("customer_id")))
    is_new = F.col("is_new")
    agg = j.groupBy("month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(is_new).alias("new_buyers"),
        F.sum(F.when(is_new, F.col("net"))).alias("new_net"),
    )
    return agg.select(
        F.year("month").alias("order_year"),
        F.month("month").alias("order_month"),
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("new_buyers").cast("bigint").alias("new_buyers"),
        (F.col("buyers") - F.col("new_buyers")).cast("bigint").alias("returning_buyers"),
        cents(F.coalesce(F.col("new_net"), F.lit(0))).alias("new_net"),
    )


def lifetime_value(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    bm = buyer_months(fact, dim_customer)
    upto = Window.partitionBy("customer_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return bm.select(
        "customer_id",
        F.year("month").alias("order_year"),
        F.month("month").alias("order_month"),
        cents(F.col("net")).alias("month_net"),
        cents(F.sum("net").over(upto)).alias("cumulative_net"),
        F.sum("orders").over(upto).cast("bigint").alias("orders_to_date"),
    )


def _segment_of_key(dim_customer: DataFrame, col: str = "segment") -> DataFrame:
    return dim_customer.select("customer_key", F.col(col).alias("_attr"))


def order_value_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_key = fact.groupBy("customer_key").agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("net"))
    j = per_key.join(_segment_of_key(dim_customer), "customer_key", "left")
    seg = F.when(F.col("customer_key") == UNKNOWN_KEY, F.lit(UNKNOWN)).otherwise(F.col("_attr"))
    agg = j.groupBy(seg.alias("segment")).agg(F.sum("orders").alias("orders"), F.sum("net").alias("net"))
    return agg.select(
        "segment",
        F.col("orders").cast("bigint").alias("orders"),
        cents(F.col("net")).alias("net"),
        ratio(F.col("net"), F.col("orders")).alias("avg_order_value"),
    )


def segment_sales_as_of(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """``sales`` is the fact with both customer keys."""
    dated = sales.where(F.col("order_date").isNotNull())
    pairs = dated.groupBy(
        "order_year", F.col("customer_key").alias("key_now"), F.col("customer_key_as_of").alias("key_then")
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("net"))
    seg = _segment_of_key(dim_customer)
    j = pairs.join(
        seg.select(F.col("customer_key").alias("key_now"), F.col("_attr").alias("seg_now")), "key_now", "left"
    ).join(seg.select(F.col("customer_key").alias("key_then"), F.col("_attr").alias("seg_then")), "key_then", "left")
    then_c = F.when(F.col("key_then") == UNKNOWN_KEY, F.lit(UNKNOWN)).otherwise(F.col("seg_then"))
    now_c = F.when(F.col("key_now") == UNKNOWN_KEY, F.lit(UNKNOWN)).otherwise(F.col("seg_now"))
    agg = j.groupBy("order_year", then_c.alias("segment_then"), now_c.alias("segment_now")).agg(
        F.sum("orders").alias("orders"), F.sum("net").alias("net")
    )
    return agg.select(
        "order_year",
        "segment_then",
        "segment_now",
        F.col("orders").cast("bigint").alias("orders"),
        cents(F.col("net")).alias("net"),
    )


def sales_by_country_month(fact_as_of: DataFrame, dim_customer: DataFrame) -> DataFrame:
    dated = fact_as_of.where(F.col("order_date").isNotNull())
    per_key = dated.groupBy("customer_key", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("net_amount").alias("net")
    )
    dim = dim_customer.select("customer_key", "customer_id", "country")
    j = per_key.join(dim, "customer_key", "left")
    unknown = F.col("customer_key") == UNKNOWN_KEY
    country = F.when(unknown, F.lit(UNKNOWN)).otherwise(F.col("country"))
    cid = F.when(~unknown, F.col("customer_id"))
    agg = j.groupBy(country.alias("country"), "order_year", "order_month").agg(
        F.sum("orders").alias("orders"), F.count_distinct(cid).alias("customers"), F.sum("net").alias("net")
    )
    return agg.select(
        "country",
        "order_year",
        "order_month",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("customers").cast("bigint").alias("customers"),
        cents(F.col("net")).alias("net"),
    )


def _orders_per_customer_id(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_key = _per_customer_key(fact)
    return (
        per_key.join(_customer_of_key(dim_customer), "customer_key")
        .groupBy("customer_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("units").alias("units"),
            F.sum("net").alias("net"),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        )
    )


def repeat_purchase_rate(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_id = _orders_per_customer_id(fact, dim_customer).select("customer_id", "orders")
    cur = dim_customer.where("is_current").select("customer_id", F.year("registration_date").alias("registration_year"))
    j = cur.join(per_id, "customer_id", "left")
    orders = F.coalesce(F.col("orders"), F.lit(0))
    agg = j.groupBy("registration_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(orders >= 1).alias("buyers"),
        F.count_if(orders >= 2).alias("repeat_buyers"),
    )
    return agg.select(
        F.col("registration_year").cast("int").alias("registration_year"),
        F.col("customers").cast("bigint").alias("customers"),
        F.col("buyers").cast("bigint").alias("buyers"),
        F.col("repeat_buyers").cast("bigint").alias("repeat_buyers"),
        ratio(F.col("repeat_buyers"), F.col("buyers")).alias("repeat_rate"),
    )


CONCENTRATION_LEVELS = (1, 10, 50)


def customer_concentration(
    fact: DataFrame, dim_customer: DataFrame, levels: tuple[int, ...] = CONCENTRATION_LEVELS
) -> DataFrame:
    """Share of net taken by the top p% of customers (ranked by exact net, ties by id).

    Ranks come from the dense key operator, so no single task orders all customers.
    """
    per_id = _orders_per_customer_id(fact, dim_customer).select("customer_id", "net")
    ranked = dense_keys(per_id, [F.col("net").desc(), F.col("customer_id").asc()], "_rank")
    n = ranked.count()
    cut = {p: math.ceil(p * n / 100) for p in levels}
    aggs = [F.sum("net").alias("_all")]
    for p in levels:
        aggs.append(F.sum(F.when(F.col("_rank") <= cut[p], F.col("net"))).alias(f"_top{p}"))
    totals = ranked.agg(*aggs)
    rows = [
        F.struct(
            F.lit(p).cast("int").alias("top_pct"),
            F.lit(cut[p]).cast("bigint").alias("customers"),
            cents(F.coalesce(F.col(f"_top{p}"), F.lit(0))).alias("net"),
            ratio(F.col(f"_top{p}"), F.col("_all")).alias("net_share"),
        )
        for p in levels
    ]
    return totals.select(F.inline(F.array(*rows)))


def customer_order_summary(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    per_id = _orders_per_customer_id(fact, dim_customer)
    versions = dim_customer.groupBy("customer_id").agg(F.count(F.lit(1)).alias("versions"))
    cur = dim_customer.where("is_current").select("customer_id", "full_name", "email", "segment", "city", "country")
    j = cur.join(versions, "customer_id", "left").join(per_id, "customer_id", "left")
    return j.select(
        "customer_id",
        "full_name",
        "email",
        "segment",
        "city",
        "country",
        F.col("versions").cast("int").alias("versions"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        cents(F.coalesce(F.col("net"), F.lit(0))).alias("net"),
        "first_order",
        "last_order",
    )


def guest_share_daily(sales: DataFrame) -> DataFrame:
    """``sales`` is the fact with the clean order's customer_id kept."""
    dated = sales.where(F.col("date_key").isNotNull())
    guest = F.col("customer_id").isNull()
    unknown = F.col("customer_id").isNotNull() & (F.col("customer_key") == UNKNOWN_KEY)
    agg = dated.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(guest).alias("guest_orders"),
        F.count_if(unknown).alias("unknown_orders"),
        F.sum(F.when(guest, F.col("net_amount"))).alias("guest_net"),
    )
    return agg.select(
        "date_key",
        F.col("orders").cast("bigint").alias("orders"),
        F.col("guest_orders").cast("bigint").alias("guest_orders"),
        F.col("unknown_orders").cast("bigint").alias("unknown_orders"),
        ratio(F.col("guest_orders"), F.col("orders")).alias("guest_share"),
        ratio(F.col("unknown_orders"), F.col("orders")).alias("unknown_share"),
        cents(F.coalesce(F.col("guest_net"), F.lit(0))).alias("guest_net"),
    )


# Dimension history reports ---------------------------------------------------------


def _with_previous_version(dim_customer: DataFrame) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy("version")
    return dim_customer.select(
        "*",
        F.lag("segment").over(w).alias("prev_segment"),
        F.lag("city").over(w).alias("prev_city"),
        F.lag("country").over(w).alias("prev_country"),
    ).where(F.col("version") > 1)


def segment_migration(dim_customer: DataFrame) -> DataFrame:
    v = _with_previous_version(dim_customer).where(~F.col("prev_segment").eqNullSafe(F.col("segment")))
    agg = v.groupBy(
        month_start("effective_date").alias("change_month"),
        F.col("prev_segment").alias("from_segment"),
        F.col("segment").alias("to_segment"),
    ).agg(F.count(F.lit(1)).alias("customers"))
    return agg.select("change_month", "from_segment", "to_segment", F.col("customers").cast("bigint"))


def customer_moves(dim_customer: DataFrame) -> DataFrame:
    v = _with_previous_version(dim_customer)
    same_city = F.coalesce(F.col("prev_city"), F.lit("")) == F.coalesce(F.col("city"), F.lit(""))
    same_country = F.coalesce(F.col("prev_country"), F.lit("")) == F.coalesce(F.col("country"), F.lit(""))
    moved = v.where(~(same_city & same_country))
    agg = moved.groupBy(
        month_start("effective_date").alias("move_month"),
        F.col("prev_country").alias("from_country"),
        F.col("country").alias("to_country"),
    ).agg(F.count(F.lit(1)).alias("moves"), F.count_if(same_country).alias("city_only"))
    return agg.select(
        "move_month", "from_country", "to_country", F.col("moves").cast("bigint"), F.col("city_only").cast("bigint")
    )


# Product reports -------------------------------------------------------------------


def _per_product(fact: DataFrame, *extra: Column | str) -> DataFrame:
    return fact.groupBy("product_key", *extra).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("gross_amount").alias("gross"),
        F.sum("discount_amount").alias("discount"),
        F.sum("net_amount").alias("net"),
        F.sum("tax_amount").alias("tax"),
        F.max("order_date").alias("last_order"),
    )


def product_performance(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    per = _per_product(fact.where(F.col("product_key") != UNKNOWN_KEY))
    dim = bounded_broadcast(dim_product.select("product_key", "product_id", "category", "cost_price"), 2_000_000)
    j = per.join(dim, "product_key")
    margin = F.col("net") - F.col("units") * F.col("cost_price")
    w = Window.partitionBy("category").orderBy(F.col("net").desc())
    return j.select(
        "product_key",
        "product_id",
        "category",
        F.col("units").cast("bigint").alias("units"),
        cents(F.col("net")).alias("net"),
        cents(margin).alias("margin"),
        F.rank().over(w).cast("int").alias("category_rank"),
    )


def category_monthly_sales(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    per = _per_product(fact.where(F.col("order_date").isNotNull()), "order_year", "order_month")
    dim = bounded_broadcast(dim_product.select("product_key", "category"), 2_000_000)
    j = per.join(dim, "product_key", "left")
    cat = F.when(F.col("product_key") == UNKNOWN_KEY, F.lit(UNKNOWN)).otherwise(F.col("category"))
    agg = j.groupBy(cat.alias("category"), "order_year", "order_month").agg(
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("gross").alias("gross"),
        F.sum("discount").alias("discount"),
        F.sum("net").alias("net"),
        F.sum("tax").alias("tax"),
        F.count_distinct("product_key").alias("products"),
    )
    return agg.select("category", "order_year", "order_month", *_finish(), F.col("products").cast("bigint"))


def brand_margin(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    per = _per_product(fact.where(F.col("product_key") != UNKNOWN_KEY))
    dim = bounded_broadcast(dim_product.select("product_key", "brand", "cost_price"), 2_000_000)
    j = per.join(dim, "product_key").where(F.col("cost_price").isNotNull())
    agg = j.groupBy("brand").agg(
        F.sum("units").alias("units"),
        F.sum("net").alias("net"),
        F.sum(F.col("units") * F.col("cost_price")).alias("cost"),
    )
    margin = F.col("net") - F.col("cost")
    return agg.select(
        "brand",
        F.col("units").cast("bigint").alias("units"),
        cents(F.col("net")).alias("net"),
        cents(F.col("cost")).alias("cost"),
        cents(margin).alias("margin"),
        ratio(margin, F.col("net")).alias("margin_share"),
    )


def inactive_product_sales(fact: DataFrame, dim_product: DataFrame, silver_products: DataFrame) -> DataFrame:
    inactive = dim_product.where(F.col("is_active") == F.lit(False)).select("product_key", "product_id", "product_name")
    updated = silver_products.select("product_id", "updated_at")
    prods = inactive.join(updated, "product_id", "left")
    rows = fact.join(bounded_broadcast(prods.select("product_key", "updated_at"), 2_000_000), "product_key")
    per = rows.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_amount").alias("net"),
        F.count_if(F.col("order_date") > F.col("updated_at")).alias("after_update"),
        F.max("order_date").alias("last_order"),
    )
    j = per.join(prods, "product_key")
    return j.select(
        "product_id",
        "product_name",
        F.col("orders").cast("bigint").alias("orders"),
        cents(F.col("net")).alias("net"),
        F.col("after_update").cast("bigint").alias("after_update"),
        "last_order",
    )


def unknown_product_orders(silver_orders: DataFrame, silver_products: DataFrame) -> DataFrame:
    known = silver_products.select("product_id")
    unknown = silver_orders.join(known, "product_id", "left_anti")
    agg = unknown.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("quantity").alias("units"),
        F.sum("net_amount").alias("net"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return agg.select(
        "product_id",
        F.col("orders").cast("bigint"),
        F.col("units").cast("bigint"),
        cents(F.col("net")).alias("net"),
        "first_order",
        "last_order",
    )


# Approximate reports -----------------------------------------------------------------

# Relative standard deviation of the distinct-count sketch: well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Percentile sketch accuracy: rank error about 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_daily_buyers(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("customer_id").isNotNull() & F.col("date_key").isNotNull())
    day = F.to_date("order_date")
    daily = rows.groupBy(F.lit("day").alias("grain"), day.alias("period")).agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("b")
    )
    monthly = rows.groupBy(F.lit("month").alias("grain"), month_start(day).alias("period")).agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("b")
    )
    return daily.unionByName(monthly).select(
        "grain", "period", F.col("orders").cast("bigint"), F.col("b").cast("double").alias("buyers_estimate")
    )


def approx_product_reach(sales: DataFrame) -> DataFrame:
    rows = sales.where(F.col("customer_id").isNotNull() & (F.col("product_key") != UNKNOWN_KEY))
    agg = rows.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("orders"), F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("b")
    )
    return agg.select("product_key", F.col("orders").cast("bigint"), F.col("b").cast("double").alias("buyers_estimate"))


def net_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Net value of every dated order with its customer's segment and its month."""
    dated = fact.where(F.col("order_date").isNotNull())
    cols = ["segment", "order_year", "order_month", "net_amount"]
    is_known = F.col("customer_key") != UNKNOWN_KEY
    known = dated.where(is_known).join(dim_customer.select("customer_key", "segment"), "customer_key", "left")
    # Guests and unknown customers share one key and stay out of the join.
    others = dated.where(~is_known).withColumn("segment", F.lit(UNKNOWN))
    return known.select(*cols).unionByName(others.select(*cols))


def approx_order_value_quantiles(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    j = net_by_segment(fact, dim_customer)
    value = F.col("net_amount").cast("double")
    agg = j.groupBy("segment", "order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx(value, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    return agg.select(
        "segment",
        "order_year",
        "order_month",
        F.col("orders").cast("bigint"),
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )
