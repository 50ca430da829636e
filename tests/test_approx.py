"""Approximate reports stay within their stated error of exact brute-force answers; results ignore partitioning."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import clean
from ledgerlake.plans import queries
from ledgerlake.plans.lake import Lake
from ledgerlake.session import RunContext


@pytest.fixture(scope="module")
def root(data_dir) -> str:
    return f"{data_dir}/sf0.01"


def within(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= max(1.0, 0.05 * exact)


def test_daily_buyers_estimates(spark, root):
    lake = Lake.open(spark, root)
    rows = lake.fact_sales.join(lake.silver_orders.select("order_id", "customer_id"), "order_id").where(
        F.col("customer_id").isNotNull() & F.col("date_key").isNotNull()
    )
    day = rows.groupBy(F.to_date("order_date").alias("period")).agg(F.count_distinct("customer_id").alias("exact"))
    month = rows.groupBy(F.trunc(F.to_date("order_date"), "month").alias("period")).agg(F.count_distinct("customer_id").alias("exact"))
    exact = {("day", r["period"]): r["exact"] for r in day.collect()} | {("month", r["period"]): r["exact"] for r in month.collect()}
    got = {(r["grain"], r["period"]): r["buyers_estimate"] for r in queries.approx_daily_buyers(spark, root).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[k], exact[k]) for k in exact)


def test_product_reach_estimates(spark, root):
    lake = Lake.open(spark, root)
    rows = lake.fact_sales.join(lake.silver_orders.select("order_id", "customer_id"), "order_id").where(
        F.col("customer_id").isNotNull() & (F.col("product_key") != -1)
    )
    exact = {r["product_key"]: r["n"] for r in rows.groupBy("product_key").agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r["product_key"]: r["buyers_estimate"] for r in queries.approx_product_reach(spark, root).collect()}
    assert got.keys() == exact.keys() and all(within(got[k], exact[k]) for k in exact)


def test_order_value_quantile_ranks(spark, root):
    lake = Lake.open(spark, root)
    seg = lake.dim_customer.select("customer_key", F.col("segment").alias("s"))
    rows = lake.fact_sales.where(F.col("order_date").isNotNull()).join(seg, "customer_key", "left").select(
        F.when(F.col("customer_key") == -1, "Unknown").otherwise(F.col("s")).alias("segment"),
        "order_year", "order_month", F.col("net_amount").cast("double").alias("v"),
    )
    groups: dict = {}
    for r in rows.collect():
        groups.setdefault((r["segment"], r["order_year"], r["order_month"]), []).append(r["v"])
    for r in queries.approx_order_value_quantiles(spark, root).collect():
        values = sorted(groups[(r["segment"], r["order_year"], r["order_month"])])
        n = len(values)
        assert r["orders"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_clean_orders_do_not_depend_on_partitioning(spark, data_dir, parts):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    ctx = RunContext.at(dt.datetime(2024, 7, 1))
    base = sorted(map(tuple, clean.clean_orders(lake.raw_orders, ctx).collect()), key=str)
    shuffled = clean.clean_orders(lake.raw_orders.repartition(parts, F.rand(parts)), ctx)
    assert sorted(map(tuple, shuffled.collect()), key=str) == base
