"""Summaries against brute-force answers on hand-built rows, and their totals on the sample tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.plans import queries, summaries


@pytest.fixture(scope="module")
def root(data_dir) -> str:
    return f"{data_dir}/sf0.001"


def test_cube_levels_add_up(spark, root):
    fact = queries.fact_sales(spark, root)
    rows = queries.sales_cube(spark, root).groupBy("level").agg(F.sum("orders").alias("n")).collect()
    assert len(rows) == 8
    assert {r["n"] for r in rows} == {fact.count()}


def test_cube_of_no_sales_is_a_zero_total(spark, root):
    from ledgerlake.plans.lake import Lake

    lake = Lake.open(spark, root)
    rows = summaries.sales_cube(lake.sales.limit(0), lake.dim_customer, lake.dim_product).collect()
    assert [tuple(r) for r in rows] == [("total", None, None, None, 0, 0, Decimal("0.00"), 0)]


def test_scorecard_agrees_with_monthly_sales(spark, root):
    cols = ["order_year", "order_month", "orders", "net"]
    want = queries.monthly_sales(spark, root).where("order_year IS NOT NULL").select(*cols)
    assert sorted(queries.kpi_scorecard(spark, root).select(*cols).collect()) == sorted(want.collect())


def test_batch_merge_equals_full_history(spark, root):
    got = queries.dim_customer_batch_merge(spark, root, dt.date(2022, 9, 1))
    want = queries.dim_customer_history(spark, root)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_scores_count_strictly_worse_customers(spark):
    dim = spark.createDataFrame([(i, f"C{i // 2}") for i in range(16)], "customer_key bigint, customer_id string")
    rnd = random.Random(5)
    orders = [(rnd.randrange(-1, 16), dt.datetime(2024, 1, rnd.randrange(1, 6)), Decimal(rnd.randrange(4))) for _ in range(40)]
    fact = spark.createDataFrame(orders, "customer_key bigint, order_date timestamp, net_amount decimal(28,6)")
    per = {}
    for key, day, net in orders:
        if key >= 0:
            per.setdefault(f"C{key // 2}", []).append((day, net))
    last = max(d for rows in per.values() for d, _ in rows)
    facts = {c: ((last - max(d for d, _ in rows)).days, len(rows), sum(n for _, n in rows)) for c, rows in per.items()}

    def score(i, value, sign):
        return 1 + 5 * sum(sign * f[i] < sign * value for f in facts.values()) // len(facts)

    want = {c: (*f, score(0, f[0], -1), score(1, f[1], 1), score(2, f[2], 1)) for c, f in facts.items()}
    assert {r[0]: tuple(r)[1:] for r in summaries.customer_rfm(fact, dim).collect()} == want


def test_visits_split_after_more_than_thirty_minutes(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 3, 1, 22, 0)
    rows = [(i, base + dt.timedelta(minutes=rnd.choice([0, 10, 30]) + 30 * rnd.randrange(40)), rnd.choice([1, 2, None]),
             rnd.choice(["purchase", "view", None])) for i in range(60)]
    rows += rows[:10] + [(99, None, 1, "view")]
    events = spark.createDataFrame(rows, "event_id bigint, ts timestamp, user_id bigint, event_type string")
    want = []
    for user in (1, 2):
        open_visit = None
        for _, ts, _, kind in sorted({r for r in rows if r[2] == user and r[1]}, key=lambda r: r[1]):
            if open_visit is None or ts - open_visit[2] > dt.timedelta(minutes=30):
                open_visit = [user, ts, ts, 0, 0]
                want.append(open_visit)
            open_visit[2:] = [ts, open_visit[3] + 1, open_visit[4] + (kind == "purchase")]
    assert sorted(map(list, summaries.clickstream_sessions(events).collect())) == sorted(want)


def _landed(spark, rows):
    """Landed order rows, made up for the test: (order id, order date, quantity, status, arrival)."""
    df = spark.createDataFrame(rows, "order_id string, order_date string, quantity string, status string, _ingested_at timestamp")
    text = ("customer_id", "product_id", "discount_pct", "shipping_address", "_source_system", "_batch_id")
    return df.withColumns({**{c: F.lit(None).cast("string") for c in text}, "unit_price": F.lit("10"),
                           "_row_hash": F.concat_ws("|", "order_id", "quantity")})


def test_restatement_compares_close_with_today(spark):
    january = "2024-01-10 10:00:00"
    rows = [
        ("kept", january, "1", "shipped", dt.datetime(2024, 1, 11)),
        ("changed", january, "1", "shipped", dt.datetime(2024, 1, 11)),
        ("changed", january, "3", "shipped", dt.datetime(2024, 2, 2)),
        ("late", january, "2", None, dt.datetime(2024, 2, 1, 2, 0, 1)),
        ("moved", january, "1", None, dt.datetime(2024, 2, 1, 2)),
        ("moved", "2024-02-03 10:00:00", "1", None, dt.datetime(2024, 2, 5)),
    ]
    got = {r["order_month"]: tuple(r)[2:] for r in summaries.sales_restatement(_landed(spark, rows)).collect()}
    assert got == {
        1: (3, 3, 1, 1, Decimal("30.00"), Decimal("60.00"), Decimal("30.00")),
        2: (1, 1, 0, 0, Decimal("10.00"), Decimal("10.00"), Decimal("0.00")),
    }


def test_lost_orders_have_no_valid_delivery(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [("A", "bad_quantity", t1), (" A", "bad_price", t2), ("A", "bad_price", t2), ("B", "bad_price", t1),
            ("B ", None, t2), (None, "null_order_id", t1), ("  ", "bad_price", t1)]
    tagged = spark.createDataFrame(rows, "order_id string, reason string, _ingested_at timestamp")
    assert [tuple(r) for r in summaries.lost_orders(tagged).collect()] == [("A", 3, "bad_price,bad_quantity", t1, t2)]


def test_hand_entered_holidays_survive_a_refresh(spark, root):
    once = queries.dim_date_refresh(spark, root)
    assert once.count() == 4018 and once.where("is_holiday").count() > 0
    assert summaries.refreshed_calendar(once).exceptAll(once).count() == 0


def test_values_too_wide_for_the_warehouse_are_listed(spark):
    text = "customer_id", "segment", "first_name", "last_name", "city", "country", "email"
    customers = spark.range(1, 3).withColumnRenamed("id", "customer_key").withColumns({c: F.lit("x" * 50) for c in text})
    customers = customers.withColumn("city", F.when(F.col("customer_key") == 2, F.lit("é" * 101)))
    products = spark.range(0).select(F.lit(1).alias("product_key"), *[F.lit("").alias(c) for c in summaries.PRODUCT_WIDTHS])
    fact = spark.createDataFrame([("O1", 20240101, Decimal("99999999.995"), Decimal(1)), ("O2", None, Decimal(10**9), Decimal(1))],
                                 "order_id string, date_key int, discount_amount decimal(27,6), gross_amount decimal(21,2)")
    fact = fact.withColumn("net_amount", F.lit(None).cast("decimal(28,6)"))
    got = sorted(map(tuple, summaries.warehouse_misfits(fact, customers, products).collect()))
    assert got == [("dim_customer", "2", "city", "too_long"), ("fact_sales", "O1", "discount_amount", "too_large")]
