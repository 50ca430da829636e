"""The latest-earlier-match join against a plain search, and against the customer key lookup."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.operators.asof import as_of_join
from ledgerlake.operators.facts import as_of_customer_keys

START = dt.datetime(2024, 1, 30)


def test_every_row_meets_the_last_value_before_it(spark):
    rng = random.Random(3)
    time = lambda: rng.choice([None, *(START + dt.timedelta(hours=12 * rng.randrange(300)) for _ in range(20))])
    key = lambda: rng.choice(["hot", "hot", "a", "b", None])
    left = [(i % 390, key(), time(), "x") for i in range(400)]
    right = [(key(), time(), rng.choice([None, 1, 2, 3]), "clash") for _ in range(60)]
    asked = spark.createDataFrame(left, "id int, k string, at timestamp, _bucket string").repartition(5)
    given = spark.createDataFrame(right, "k string, seen timestamp, v int, id string")
    found = as_of_join(asked, given, ["k"], "at", "seen", ["v"])
    assert found.columns == [*asked.columns, "matched"]

    def match(k, at):
        earlier = [(s, -1 if v is None else v) for g, s, v, _ in right if k and at and s and g == k and s <= at]
        return max(earlier, default=None)

    got = Counter((r["id"], r["k"], r["at"], r["matched"] and (r["matched"][0], -1 if r["matched"][1] is None else r["matched"][1])) for r in found.collect())
    assert got == Counter((i, k, at, match(k, at)) for i, k, at, _ in left)
    assert as_of_join(asked.limit(0), given, ["k"], "at", "seen", ["v"]).count() == 0
    assert as_of_join(asked, given.limit(0), ["k"], "at", "seen", ["v"]).where("matched is null").count() == 400


def test_equals_the_customer_key_lookup(spark):
    day = START.date()
    versions = [(1, "c1", 1, 0, 40, False), (2, "c1", 2, 40, 75, False), (3, "c1", 3, 75, 9999, True), (4, "c2", 1, 10, 9999, True)]
    dim = spark.createDataFrame(
        [(k, c, v, day + dt.timedelta(a), day + dt.timedelta(b), now) for k, c, v, a, b, now in versions],
        "customer_key long, customer_id string, version int, effective_date date, expiry_date date, is_current boolean",
    )
    orders = spark.createDataFrame(
        [(f"{c}-{n}", c, START + dt.timedelta(n, 3600)) for c in ("c1", "c2", "c3") for n in range(10, 120)],
        "order_id string, customer_id string, order_date timestamp",
    )
    found = as_of_join(orders, dim, ["customer_id"], "order_date", "effective_date", ["customer_key"]).where("matched is not null")
    pairs = lambda df: sorted(map(tuple, df.collect()))
    assert pairs(found.select("order_id", F.col("matched.customer_key"))) == pairs(as_of_customer_keys(orders, dim))
