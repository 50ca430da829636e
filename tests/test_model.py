"""Fact, keys, calendar, export and incremental refresh on sample tables and hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators import facts, keys
from ledgerlake.operators.dimensions import date_dimension, insert_missing_dates
from ledgerlake.plans import export, queries, reports
from ledgerlake.plans.lake import Lake


@pytest.fixture(scope="module")
def lake(spark, data_dir):
    return Lake(spark, f"{data_dir}/sf0.001")


def test_fact_has_one_row_per_clean_order_and_same_totals(lake):
    fact, silver = lake.fact_sales, lake.silver_orders
    f = fact.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("order_id").alias("ids"), F.sum("net_amount").alias("net")).first()
    s = silver.agg(F.count(F.lit(1)).alias("n"), F.sum("net_amount").alias("net")).first()
    assert f["n"] == f["ids"] == s["n"]
    assert f["net"] == s["net"]


def test_guests_and_unknown_products_get_minus_one(lake):
    joined = lake.fact_sales.join(lake.silver_orders.select("order_id", "customer_id"), "order_id")
    assert joined.where(F.col("customer_id").isNull() & (F.col("customer_key") != -1)).count() == 0
    known = lake.dim_product.select("product_id")
    unknown = lake.silver_orders.join(known, "product_id", "left_anti").select("order_id")
    assert lake.fact_sales.join(unknown, "order_id").where(F.col("product_key") != -1).count() == 0


def test_one_current_row_per_customer_and_versions_abut(lake):
    dim = lake.dim_customer
    assert dim.groupBy("customer_id").agg(F.count_if("is_current").alias("c")).where("c <> 1").count() == 0
    w = Window.partitionBy("customer_id").orderBy("version")
    gaps = dim.withColumn("next_eff", F.lead("effective_date").over(w)).where(
        F.col("next_eff").isNotNull() & (F.col("next_eff") != F.col("expiry_date"))
    )
    assert gaps.count() == 0
    assert dim.select("customer_key").distinct().count() == dim.count()


def test_constraints_pass_on_sample(spark, data_dir):
    rows = {r["rule"]: r for r in queries.constraint_violations(spark, f"{data_dir}/sf0.001").collect()}
    assert len(rows) == 9
    assert all(r["passed"] for name, r in rows.items() if name != "fact_date_key_not_null")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ09 -", min_size=0, max_size=6), min_size=1, max_size=60, unique=True),
       st.integers(min_value=1, max_value=7))
def test_dense_keys_equal_row_number(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "id string").repartition(parts)
    got = {r["id"]: r["k"] for r in keys.dense_keys(df, ["id"], "k", start=100, num_partitions=parts).collect()}
    want = {v: 101 + i for i, v in enumerate(sorted(ids, key=lambda s: s.encode()))}
    assert got == want


def test_date_dimension(spark):
    dim = date_dimension(spark)
    assert dim.count() == 4018
    r = {x["date_key"]: x for x in dim.where(F.col("date_key").isin(20240107, 20210101)).collect()}
    assert (r[20240107]["day_of_week"], r[20240107]["is_weekend"], r[20240107]["day_name"]) == (7, True, "Sunday")
    assert (r[20210101]["week_of_year"], r[20210101]["month_name"], r[20210101]["quarter"]) == (53, "January", 1)
    old = dim.where("date_key = 20240107").withColumn("is_holiday", F.lit(True))
    merged = insert_missing_dates(old, dim)
    assert merged.count() == 4018 and merged.where("date_key = 20240107").first()["is_holiday"]


def test_export_adds_unknown_members_and_unique_sale_keys(lake):
    rows = export.export_fact_rows(lake.fact_sales)
    assert rows.select("sale_key").distinct().count() == rows.count() == lake.fact_sales.where("date_key IS NOT NULL").count()
    assert rows.where("sale_key <= 0").count() == 0
    assert str(rows.schema["net_amount"].dataType) == "DecimalType(12,2)"
    cust = export.export_dim_customer(lake.dim_customer)
    assert cust.where("customer_key = -1 AND customer_id = 'UNKNOWN'").count() == 1
    prod = export.export_dim_product(lake.dim_product)
    assert prod.where("product_key = -1 AND product_name = 'Unknown'").count() == 1


def test_incremental_fact_equals_rebuild(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lk = Lake(spark, root)
    days = sorted(r[0] for r in lk.order_rows.select(F.to_date("delivered_at")).distinct().collect())
    day = days[len(days) // 2]
    got = queries.fact_sales_incremental(spark, root, day)
    cutoff = queries._lake_as_of(lk, day, inclusive=True)
    want = facts.build_fact(cutoff["silver"], cutoff["dim_customer"], cutoff["dim_product"], lk.ctx)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_plans_have_no_python_and_no_global_window(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for name in ("fact_sales", "dim_customer_history", "daily_sales", "top_customers", "lifetime_value"):
        plan = getattr(queries, name)(spark, root)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "ArrowEvalPython" not in plan, name
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                # Only the per-partition offsets of dense key numbering (one row per partition),
                # Spark's fixed-size runtime bloom filters, or a top-k result may meet in one task.
                below = " ".join(lines[i + 1 : i + 4])
                bounded = ("_key_pid" in below or "bloom_filter_agg" in below or "TakeOrderedAndProject" in below)
                assert bounded or name == "top_customers", (name, line)


def test_single_delivery_read_prunes_partitions(spark, scratch):
    from ledgerlake.plans import jobs

    lake = jobs.LakePaths(scratch)
    rows = [("C1", dt.date(2024, 1, d), "delta", dt.datetime(2024, 1, d, 1)) for d in (1, 2)]
    df = spark.createDataFrame(rows, "customer_id string, snapshot_date date, delivery string, fetched_at timestamp")
    for c in ("first_name", "last_name", "email", "segment", "street", "city", "country", "registration_date", "last_updated"):
        df = df.withColumn(c, F.lit(None).cast("string"))
    jobs.land_customer_rows(df, lake)
    plan = jobs.raw_customers_on(spark, lake, dt.date(2024, 1, 2))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_ingestion_date" in plan


def _tiny_fact(spark, rows):
    """A few made-up fact rows: (order_id, customer_key, order_date, net)."""
    df = spark.createDataFrame(
        [(o, k, d, Decimal(n)) for o, k, d, n in rows],
        "order_id string, customer_key bigint, order_date timestamp, net_amount decimal(28,6)",
    )
    return df.withColumns({"quantity": F.lit(1), "order_year": F.year("order_date"), "order_month": F.month("order_date")})


def test_retention_edges(spark):
    dim = spark.createDataFrame([(1, "A"), (2, "B")], "customer_key bigint, customer_id string")
    one_month = _tiny_fact(spark, [("O1", 1, dt.datetime(2024, 1, 5), "10"), ("O2", -1, dt.datetime(2024, 1, 6), "5")])
    assert reports.monthly_retention(one_month, dim).count() == 0
    gap = _tiny_fact(spark, [("O1", 1, dt.datetime(2024, 1, 5), "10"), ("O2", 1, dt.datetime(2024, 2, 1), "1"),
                             ("O3", 2, dt.datetime(2024, 4, 1), "2")])
    got = {(r["order_year"], r["order_month"]): (r["buyers"], r["retained"], r["retention_rate"])
           for r in reports.monthly_retention(gap, dim).collect()}
    assert got == {(2024, 1): (1, 1, 1.0), (2024, 2): (1, 0, 0.0), (2024, 3): (0, 0, None)}
    cohorts = {(r["cohort_month"], r["months_since"]): r["active"] for r in reports.cohort_retention(gap, dim).collect()}
    assert cohorts == {(dt.date(2024, 1, 1), 0): 1, (dt.date(2024, 1, 1), 1): 1, (dt.date(2024, 4, 1), 0): 1}


def test_reports_read_only_their_columns_and_months(spark, data_dir):
    fact = queries.fact_sales(spark, f"{data_dir}/sf0.001")
    plan = reports.daily_sales(fact.where("order_year = 2023"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert "net_amount" in plan and "batch_id" not in plan and "customer_id" not in plan


def test_a_fact_build_stores_no_copy_of_the_orders(spark, data_dir):
    from pathlib import Path

    from ledgerlake.plans.lake import Lake

    lake = Lake(spark, f"{data_dir}/sf0.001", shared=True)
    assert lake.fact_sales.count() == lake.silver_orders.count()
    stored = {p.name for p in Path(lake._folder.removeprefix("file:")).iterdir()}
    lake.close()
    assert "sales" in stored and not {n for n in stored if n.endswith("orders")}
