"""Change sets between two states of a table, and the queries that build on them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlake.operators.changes import apply_changes, table_changes
from ledgerlake.plans import queries


def test_changes_turn_the_old_state_into_the_new_one(spark):
    schema = "id string, amount int, note string"
    old = spark.createDataFrame([("same", 1, None), ("gone", 2, "x"), ("more", 3, None), ("less", 4, "y")], schema)
    new = spark.createDataFrame([("same", 1, None), ("more", 3, "z"), ("less", 4, None), ("fresh", None, None)], schema)
    changes = table_changes(old, new, "id")
    assert {tuple(r) for r in changes.collect()} == {
        ("delete", "gone", None, None),
        ("update", "more", 3, "z"),
        ("update", "less", 4, None),
        ("insert", "fresh", None, None),
    }
    assert set(apply_changes(old, changes, "id").collect()) == set(new.collect())
    assert table_changes(new, new, "id").isEmpty()


def test_warehouse_delta_leads_to_the_full_export(spark, data_dir):
    """What a first load sends and what a later one adds are together the whole export."""
    root = os.path.join(data_dir, "sf0.001")
    first = queries.warehouse_delta_export(spark, root, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    full = {r["order_id"]: r["net_amount"] for r in queries.warehouse_export(spark, root).collect()}
    assert {r["order_id"]: r["net_amount"] for r in first.where("change = 'insert'").collect()} == full
    assert first.count() == len(full)
    assert queries.warehouse_delta_export(spark, root, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).isEmpty()
    later = {r["order_id"]: r for r in queries.warehouse_delta_export(spark, root).collect()}
    assert later and all(r["net_amount"] == full.get(i) for i, r in later.items())


def test_late_deliveries_give_the_whole_history(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    late, full = queries.late_customer_delivery(spark, root), queries.dim_customer_history(spark, root)
    values = [c for c in full.columns if c not in ("customer_key", "_updated_at")]
    assert sorted(map(str, late.select(values).collect())) == sorted(map(str, full.select(values).collect()))
    assert late.agg(F.count_distinct("customer_key")).first()[0] == full.count()
