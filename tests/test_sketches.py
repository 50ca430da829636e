"""Answers from monthly sketches stay close to exact counts and ranks, and merging months equals one sketch over all."""

from __future__ import annotations

import datetime as dt

from ledgerlake.plans import sketches

SALES = "customer_id string, order_date timestamp, order_year int, order_month int, customer_key long, net_amount double"


def sales(spark):
    rows = []
    for month in range(1, 7):
        at = dt.datetime(2024, month, 5)
        rows += [(f"c{i}", at, 2024, month, i % 2, float(i)) for i in range(month * 3000, month * 3000 + 12_000)]
    rows += [(None, dt.datetime(2024, 1, 1), 2024, 1, -1, 5.0), ("c1", None, None, None, 1, 5.0)]
    return spark.createDataFrame(rows, SALES)


def test_buyers_that_return_in_any_later_month(spark):
    found = sketches.returning_buyers(sketches.buyer_sketches(sales(spark))).collect()
    assert len(found) == 15
    for r in found:
        apart = r["later_month"].month - r["month"].month
        assert abs(r["buyers_estimate"] - 12_000) < 600
        assert abs(r["returning_estimate"] - max(0, 12_000 - 3000 * apart)) < 1000
    assert sketches.returning_buyers(sketches.buyer_sketches(sales(spark).limit(0))).count() == 0


def test_order_values_of_merged_months(spark):
    dim = spark.createDataFrame([(0, "Gold"), (1, "Basic")], "customer_key long, segment string")
    monthly = sketches.order_value_sketches(sales(spark), dim)
    found = {(r["segment"], r["period_start"].month): r for r in sketches.order_value_quantiles(monthly).collect()}
    assert {k: r["orders"] for k, r in found.items()} == {("Gold", 1): 18_000, ("Basic", 1): 18_000, ("Gold", 4): 18_000, ("Basic", 4): 18_000, ("Unknown", 1): 1}
    for first, segment in ((1, 0), (4, 1)):
        values = sorted(i for m in range(first, first + 3) for i in range(m * 3000, m * 3000 + 12_000) if i % 2 == segment)
        row = found[("Gold", "Basic")[segment], first]
        for name, q in sketches.QUANTILES.items():
            rank = sum(v <= row[name] for v in values) / len(values)
            assert abs(rank - q) < 0.015
