"""Order landing: reasons, repeats kept, lineage, and the quality gate."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import lineage, quality
from ledgerlake.schemas import ORDER_FIELDS

T0 = dt.datetime(2024, 1, 2, 0, 30, tzinfo=dt.timezone.utc)


def order_row(**kw):
    base = dict(
        order_id="ORD-1", customer_id="CUST-1", order_date="2024-01-01 10:00:00", product_id="PROD-1",
        quantity="2", unit_price="10.00", discount_pct="0.10", shipping_address="1 Main St", status="completed",
        file_name="orders_20240101_s000.csv", delivered_at=T0,
    )
    base.update(kw)
    return base


def frame(spark, rows):
    cols = list(ORDER_FIELDS) + ["file_name", "delivered_at"]
    schema = ", ".join(f"{c} string" for c in ORDER_FIELDS) + ", file_name string, delivered_at timestamp"
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)


def test_first_failed_rule_is_the_reason(spark):
    rows = [
        order_row(order_id=None, quantity="0"),
        order_row(order_date=None),
        order_row(product_id=None),
        order_row(quantity=None),
        order_row(unit_price=None),
        order_row(quantity="2.7"),
        order_row(unit_price="$19.99"),
        order_row(customer_id=None, unit_price="0"),
        order_row(order_id="  ", order_date="not-a-date"),
    ]
    tagged = quality.with_order_reason(frame(spark, rows))
    assert [r["reason"] for r in tagged.collect()] == [
        "missing_order_id", "missing_order_date", "missing_product_id", "missing_quantity",
        "missing_unit_price", "bad_quantity", "bad_unit_price", None, None,
    ]


def test_strict_rules(spark):
    rows = [
        order_row(order_id="  "),
        order_row(product_id=""),
        order_row(order_date="2023-02-30 10:00:00"),
        order_row(discount_pct="1.50"),
        order_row(discount_pct="n/a"),
        order_row(discount_pct=None),
        order_row(discount_pct="100%"),
    ]
    tagged = quality.with_order_reason(frame(spark, rows), strict=True)
    assert [r["reason"] for r in tagged.collect()] == [
        "blank_order_id", "blank_product_id", "bad_order_date", "bad_discount", "bad_discount", None, None,
    ]


def test_repeats_are_kept_and_counts_add_up(spark):
    bad = order_row(quantity="abc")
    rows = [order_row(), order_row(), bad, bad]
    valid, rejected = quality.split_orders(lineage.stamp_order_rows(frame(spark, rows)))
    assert valid.count() == 2 and rejected.count() == 2
    prof = quality.validation_profile(quality.with_order_reason(frame(spark, rows))).first()
    assert (prof["read"], prof["valid"], prof["rejected"]) == (4, 2, 2)


def test_lineage_columns(spark):
    rows = [order_row(), order_row(file_name="orders_20240101_s001.csv")]
    out = lineage.stamp_order_rows(frame(spark, rows)).collect()
    assert out[0]["_source_system"] == "orders_csv"
    assert out[0]["_ingestion_date"] == dt.date(2024, 1, 2)
    assert out[0]["_batch_id"] != out[1]["_batch_id"]
    assert len(out[0]["_row_hash"]) == 64 and out[0]["_row_hash"] == out[1]["_row_hash"]


def test_row_hash_treats_null_as_empty(spark):
    a = lineage.stamp_order_rows(frame(spark, [order_row(customer_id=None)])).first()["_row_hash"]
    b = lineage.stamp_order_rows(frame(spark, [order_row(customer_id="")])).first()["_row_hash"]
    assert a == b
    expected = hashlib.sha256("|".join(["ORD-1", "", "2024-01-01 10:00:00", "PROD-1", "2", "10.00", "0.10", "1 Main St", "completed"]).encode()).hexdigest()
    assert a == expected


def test_gate(spark):
    empty = frame(spark, [order_row()]).where(F.lit(False))
    rows = {r["check"]: (r["observed"], r["passed"]) for r in quality.raw_orders_gate(empty).collect()}
    assert rows == {"not_empty": (0, False), "no_null_order_id": (0, True)}
    with pytest.raises(quality.QualityGateError):
        quality.enforce_gate(quality.raw_orders_gate(empty))
    ok = quality.enforce_gate(quality.raw_orders_gate(frame(spark, [order_row()])))
    assert ok["not_empty"] == 1
