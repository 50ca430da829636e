"""Data-quality audits of the deliveries and of the built star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import parse_discount_rate, parse_order_timestamp, parse_quantity, yyyymmdd_to_date
from ledgerlake.functions.text import email_is_valid, normalize_status, strip
from ledgerlake.operators.asof import as_of_join
from ledgerlake.operators.clean import latest_per_key
from ledgerlake.operators.facts import bounded_broadcast
from ledgerlake.operators.quality import order_reject_reason
from ledgerlake.schemas import ORDER_FIELDS, TRACKED_CUSTOMER_COLUMNS, UNKNOWN_KEY

PRODUCT_LOOKUP_MAX_ROWS = 2_000_000


def export_date(file_col: str = "file_name") -> Column:
    return yyyymmdd_to_date(F.col(file_col))


def delivery_manifest(tagged: DataFrame) -> DataFrame:
    """Per delivered file: landing time, rows, valid and rejected rows, distinct trimmed order ids."""
    valid = F.col("reason").isNull()
    agg = tagged.groupBy(F.col("_file_name").alias("file_name")).agg(
        F.min("_ingested_at").alias("delivered_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("rejected_rows"),
        F.count_distinct(strip("order_id")).alias("order_ids"),
    )
    return agg.select(
        "file_name",
        export_date().alias("export_date"),
        "delivered_at",
        *[F.col(c).cast("bigint").alias(c) for c in ("rows", "valid_rows", "rejected_rows", "order_ids")],
    )


def reject_reasons(rejected: DataFrame) -> DataFrame:
    agg = rejected.groupBy(export_date("_file_name").alias("export_date"), "reason").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_distinct("_file_name").alias("files")
    )
    return agg.select("export_date", "reason", F.col("rejected").cast("bigint"), F.col("files").cast("bigint"))


def daily_quality_report(tagged: DataFrame, silver_products: DataFrame) -> DataFrame:
    known = bounded_broadcast(
        silver_products.select(F.col("product_id").alias("_pid"), F.lit(True).alias("_known")),
        PRODUCT_LOOKUP_MAX_ROWS,
    )
    rows = tagged.join(known, strip("product_id") == F.col("_pid"), "left")
    valid = F.col("reason").isNull()
    ts = parse_order_timestamp("order_date")
    day = export_date("_file_name")
    agg = rows.groupBy(day.alias("export_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("rejected"),
        F.count_if(valid & F.col("customer_id").isNull()).alias("guests"),
        F.count_if(valid & F.col("_known").isNull()).alias("unknown_products"),
        F.count_if(valid & ts.isNull()).alias("bad_dates"),
        F.count_if(valid & F.col("discount_pct").contains("%")).alias("percent_discounts"),
        F.count_if(valid & ts.isNotNull() & (F.to_date(ts) < day)).alias("late_rows"),
    )
    return agg.select("export_date", *[F.col(c).cast("bigint") for c in agg.columns if c != "export_date"])


def late_order_arrivals(raw_orders: DataFrame) -> DataFrame:
    ts = parse_order_timestamp("order_date")
    rows = raw_orders.where(ts.isNotNull()).select(
        F.datediff(export_date("_file_name"), F.to_date(ts)).alias("lag_days"), strip("order_id").alias("oid")
    )
    agg = rows.groupBy("lag_days").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("oid").alias("orders"))
    return agg.select(
        F.col("lag_days").cast("int"),
        F.col("rows").cast("bigint"),
        F.col("orders").cast("bigint"),
        (F.col("rows").cast("double") / F.sum("rows").over(Window.partitionBy()).cast("double")).alias("share"),
    )


def _versions(raw_orders: DataFrame) -> DataFrame:
    """One row per (trimmed order id, delivery time): the row the clean-layer rule picks there."""
    trimmed = raw_orders.withColumns(
        {"order_id": strip("order_id"), "status_n": normalize_status("status"), "qty": parse_quantity("quantity")}
    )
    return latest_per_key(trimmed, ["order_id", "_ingested_at"], [F.col("_row_hash").desc()])


def order_corrections(raw_orders: DataFrame, silver_orders: DataFrame) -> DataFrame:
    trimmed = raw_orders.withColumn("order_id", strip("order_id"))
    stats = trimmed.groupBy("order_id").agg(
        F.count_distinct("_row_hash").alias("versions"),
        F.min("_ingested_at").alias("first_delivered"),
        F.max("_ingested_at").alias("last_delivered"),
    ).where(F.col("versions") >= 2)
    v = _versions(raw_orders)
    first = v.join(stats.select("order_id", F.col("first_delivered").alias("_ingested_at")), ["order_id", "_ingested_at"])
    final = silver_orders.select("order_id", F.col("status").alias("final_status"), F.col("quantity").alias("final_qty"))
    j = stats.join(first.select("order_id", "status_n", "qty"), "order_id").join(final, "order_id", "left")
    return j.select(
        "order_id",
        F.col("versions").cast("bigint"),
        "first_delivered",
        "last_delivered",
        F.col("status_n").alias("first_status"),
        "final_status",
        (~F.col("qty").eqNullSafe(F.col("final_qty"))).alias("quantity_changed"),
    )


def status_transitions(raw_orders: DataFrame) -> DataFrame:
    v = _versions(raw_orders)
    w = Window.partitionBy("order_id").orderBy("_ingested_at")
    pairs = v.select(
        "order_id",
        F.lag("status_n").over(w).alias("from_status"),
        F.col("status_n").alias("to_status"),
        F.lag("_ingested_at").over(w).alias("prev_at"),
        "_ingested_at",
    ).where(F.col("prev_at").isNotNull() & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    gap_days = (F.unix_micros("_ingested_at") - F.unix_micros("prev_at")) / F.lit(86_400_000_000.0)
    agg = pairs.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("order_id").alias("orders"),
        F.avg(gap_days).alias("avg_days"),
    )
    return agg.select(
        "from_status", "to_status", F.col("transitions").cast("bigint"), F.col("orders").cast("bigint"),
        F.col("avg_days").cast("double"),
    )


def discount_rates(raw_discounts: DataFrame) -> DataFrame:
    """One row per distinct raw discount spelling (NULL is one value) with its parsed rate and row count."""
    agg = raw_discounts.groupBy(F.col("discount_pct").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return agg.select("raw", parse_discount_rate("raw").alias("rate"), F.col("rows").cast("bigint"))


def status_values(order_rows: DataFrame) -> DataFrame:
    agg = order_rows.groupBy(F.col("status").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return agg.select("raw", normalize_status("raw").alias("status"), F.col("rows").cast("bigint"))


def email_format_flag(silver_customers: DataFrame) -> DataFrame:
    return silver_customers.select("customer_id", "email", email_is_valid("email").alias("email_valid"))


def strict_order_validation(order_rows: DataFrame) -> DataFrame:
    return order_rows.select(*ORDER_FIELDS, "file_name", order_reject_reason(strict=True).alias("reason"))


def crm_full_delivery_diff(first: DataFrame, last: DataFrame) -> DataFrame:
    a = first.select("customer_id", *[F.col(c).alias("a_" + c) for c in TRACKED_CUSTOMER_COLUMNS], F.lit(True).alias("in_a"))
    b = last.select("customer_id", *[F.col(c).alias("b_" + c) for c in TRACKED_CUSTOMER_COLUMNS], F.lit(True).alias("in_b"))
    j = a.join(b, "customer_id", "full_outer")
    diffs = [
        F.when(F.coalesce(F.col("a_" + c), F.lit("")) != F.coalesce(F.col("b_" + c), F.lit("")), F.lit(c))
        for c in TRACKED_CUSTOMER_COLUMNS
    ]
    changed_cols = F.concat_ws(",", *diffs)
    change = (
        F.when(F.col("in_a").isNull(), F.lit("added"))
        .when(F.col("in_b").isNull(), F.lit("gone"))
        .when(changed_cols != "", F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        "customer_id",
        change.alias("change"),
        F.when(change == "changed", changed_cols).otherwise(F.lit("")).alias("changed_columns"),
    )


def load_reconciliation(parts: list[DataFrame], stages: list[str]) -> DataFrame:
    """Stages with read, written and rejected counts; dropped = read - written - rejected.

    Each part tags rows with ``stage`` and 0/1 columns ``r`` (read), ``w``
    (written) and ``j`` (rejected); the union is summed per stage in one job.
    Every one of ``stages`` gets a row, in that order, also when nothing went through it.
    """
    spark = parts[0].sparkSession
    out = spark.createDataFrame([(s, 0, 0, 0) for s in stages], "stage string, r int, w int, j int")
    for p in parts:
        out = out.unionByName(p)
    out = out.withColumn("_i", F.array_position(F.lit(stages), F.col("stage")))
    agg = out.groupBy("stage").agg(
        F.min("_i").alias("_i"), F.sum("r").alias("read"), F.sum("w").alias("written"), F.sum("j").alias("rejected")
    )
    return agg.orderBy("_i").select(
        "stage",
        F.col("read").cast("bigint"),
        F.col("written").cast("bigint"),
        F.col("rejected").cast("bigint"),
        (F.col("read") - F.col("written") - F.col("rejected")).cast("bigint").alias("dropped"),
    )


def constraint_violations(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Violation counts per rule; all rules always present."""

    def dup_rows(df: DataFrame, key: str) -> DataFrame:
        per = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        return per.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))

    one_current = (
        dim_customer.groupBy("customer_id")
        .agg(F.count_if("is_current").alias("c"))
        .agg(F.count_if(F.col("c") != 1).alias("v"))
    )

    def unknown_keys(key: str, dim: DataFrame) -> DataFrame:
        keys = fact.where(F.col(key) != UNKNOWN_KEY).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = keys.join(dim.select(key).distinct(), key, "left_anti")
        return missing.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v"))

    date_keys = fact.where(F.col("date_key").isNotNull()).groupBy("date_key").agg(F.count(F.lit(1)).alias("n"))
    date_missing = date_keys.join(F.broadcast(dim_date.select("date_key")), "date_key", "left_anti").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("v")
    )
    rules = {
        "dim_customer_key_unique": dup_rows(dim_customer, "customer_key"),
        "dim_customer_one_current": one_current,
        "dim_product_key_unique": dup_rows(dim_product, "product_key"),
        "dim_product_id_unique": dup_rows(dim_product, "product_id"),
        "fact_order_id_unique": dup_rows(fact, "order_id"),
        "fact_date_key_not_null": fact.agg(F.count_if(F.col("date_key").isNull()).alias("v")),
        "fact_customer_key_known": unknown_keys("customer_key", dim_customer),
        "fact_product_key_known": unknown_keys("product_key", dim_product),
        "fact_date_key_known": date_missing,
    }
    parts = [df.select(F.lit(rule).alias("rule"), F.col("v").cast("bigint").alias("violations")) for rule, df in rules.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("violations") == 0)


def price_deviation(silver_orders: DataFrame, product_catalog: DataFrame, max_rows: int = PRODUCT_LOOKUP_MAX_ROWS) -> DataFrame:
    """Orders sold below, at or above the list price in force when they were placed.

    The catalog is collapsed to one row per (product, extract) by the clean
    product rule; each extract is in force from its extraction time until
    the next one, and orders before the first extract take the product's
    latest row.
    """
    cat = product_catalog.withColumn("product_id", strip("product_id"))
    newest = [F.col("updated_at").desc_nulls_last(), F.col("list_price").desc_nulls_last()]
    extracts = latest_per_key(cat, ["product_id", "extracted_at"], newest).select("product_id", "extracted_at", "list_price")
    latest = extracts.groupBy("product_id").agg(F.max_by("list_price", "extracted_at").alias("_latest"))
    orders = silver_orders.where(F.col("order_date").isNotNull()).select("product_id", "order_date", "unit_price")
    priced = as_of_join(orders, extracts, ["product_id"], "order_date", "extracted_at", ["list_price"], into="_extract")
    in_force = F.when(F.col("_extract").isNull(), F.col("_latest")).otherwise(F.col("_extract.list_price"))
    j = priced.join(bounded_broadcast(latest, max_rows), "product_id").withColumn("_list", in_force).where("_list is not null")
    agg = j.groupBy("product_id").agg(
        F.count_if(F.col("unit_price") < F.col("_list")).alias("below"),
        F.count_if(F.col("unit_price") == F.col("_list")).alias("at"),
        F.count_if(F.col("unit_price") > F.col("_list")).alias("above"),
        F.avg(F.try_divide(F.col("unit_price"), F.col("_list")).cast("double")).alias("avg_ratio"),
    )
    return agg.select("product_id", *[F.col(c).cast("bigint") for c in ("below", "at", "above")], "avg_ratio")
