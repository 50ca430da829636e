"""Answers for any period from small monthly sketches, without reading the sales fact again.

A month's sketches are built once, when its orders are; periods are answered by
merging or intersecting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import month_start
from ledgerlake.plans.reports import net_by_segment

# 2^13 kept hashes: a distinct count is off by about 1.1 % (one standard deviation).
BUYER_SKETCH_LOG_SIZE = 13
# Ranks of merged quantiles are off by about 0.7 %.
VALUE_SKETCH_SIZE = 400
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Per order month, a theta sketch of the customers who ordered; guests and undated orders are left out."""
    rows = sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    month = month_start(F.to_date("order_date"))
    return rows.groupBy(month.alias("month")).agg(F.theta_sketch_agg("customer_id", BUYER_SKETCH_LOG_SIZE).alias("buyers"))


def returning_buyers(sketches: DataFrame) -> DataFrame:
    """For every month and every later one: estimated buyers of the first, and how many of them bought in the other too.

    The error of ``returning_estimate`` is relative to the buyers of both months together.
    """
    # One row a month, so even a century of months is small.
    later = F.broadcast(sketches.select(F.col("month").alias("later_month"), F.col("buyers").alias("later_buyers")))
    pairs = sketches.join(later, F.col("month") < F.col("later_month"))
    buyers = F.theta_sketch_estimate("buyers")
    both = F.theta_sketch_estimate(F.theta_intersection("buyers", "later_buyers"))
    pairs = pairs.select("month", "later_month", buyers.alias("buyers_estimate"), both.alias("returning_estimate"))
    return pairs.withColumn("retention_estimate", F.try_divide("returning_estimate", "buyers_estimate"))


def order_value_sketches(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer segment and order month, a KLL sketch of the orders' net values."""
    rows = net_by_segment(fact, dim_customer)
    month = F.make_date("order_year", "order_month", F.lit(1))
    value = F.col("net_amount").cast("double")
    return rows.groupBy("segment", month.alias("month")).agg(F.kll_sketch_agg_double(value, VALUE_SKETCH_SIZE).alias("values"))


def order_value_quantiles(sketches: DataFrame, period: str = "quarter") -> DataFrame:
    """Median, 90th and 99th percentile of order values per segment and period (a ``trunc`` unit)."""
    merged = sketches.groupBy("segment", F.trunc("month", period).alias("period_start")).agg(
        F.kll_merge_agg_double("values", VALUE_SKETCH_SIZE).alias("values")
    )
    quantiles = [F.kll_sketch_get_quantile_double("values", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("segment", "period_start", F.kll_sketch_get_n_double("values").alias("orders"), *quantiles)
