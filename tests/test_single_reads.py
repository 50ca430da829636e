"""Large inputs are sorted and read no more often than a query needs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import clean, scd2
from ledgerlake.plans import queries, summaries
from ledgerlake.plans.lake import Lake


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_orders_are_sorted_only_after_they_are_dealt_by_order_id(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    plan = plan_of(clean.clean_orders(lake.raw_orders, lake.ctx))
    assert plan.count("Sort [") == 1
    assert plan.index("Sort [") < plan.index("Exchange hashpartitioning(order_id")


def test_customer_scores_read_the_fact_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counting(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [(i % 4 + 1, dt.datetime(2024, 1, 1 + i), i) for i in range(12)]
    fact = spark.createDataFrame(rows, "customer_key bigint, order_date timestamp, net_amount int")
    fact = fact.withColumn("net_amount", F.col("net_amount").cast("decimal(28,6)"))
    dim = spark.createDataFrame([(k, f"C{k}") for k in range(1, 5)], "customer_key bigint, customer_id string")
    scores = summaries.customer_rfm(fact.mapInArrow(counting, fact.schema), dim).collect()
    assert {(r["customer_id"], r["orders"], r["r_score"]) for r in scores} == {("C1", 3, 1), ("C2", 3, 2), ("C3", 3, 3), ("C4", 3, 4)}
    assert seen.value == 12


@pytest.mark.parametrize("name", ["price_deviation", "fact_sales_incremental"])
def test_orders_are_cleaned_once_and_read_again_from_storage(spark, data_dir, name):
    plan = plan_of(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert "windowspecdefinition(order_id" not in plan


def test_amounts_of_the_fact_are_derived_after_its_last_shuffle(spark, data_dir):
    lake = Lake(spark, f"{data_dir}/sf0.001")
    plan = plan_of(lake.sales)
    assert "gross_amount" in plan and "gross_amount" not in plan[plan.index("Exchange") :]


def test_customer_deliveries_are_dealt_once_for_the_history(spark, data_dir):
    plan = plan_of(scd2.classify_deliveries(Lake(spark, f"{data_dir}/sf0.001").history_input()))
    assert plan.count("Exchange hashpartitioning(customer_id") == 1
