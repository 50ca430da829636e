"""Row validation with reasons, quality gates and star-schema constraint checks.

Validation never splits a frame with EXCEPT (which shuffles and collapses
duplicate rejects): each row gets one ``reason`` expression, NULL when it
passes, and valid and rejected rows are two filters over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import (
    is_valid_price,
    is_valid_quantity,
    parse_discount_rate,
    parse_order_timestamp,
)
from ledgerlake.functions.text import strip


class QualityGateError(RuntimeError):
    """Raised when a gate fails; downstream jobs must not start."""


def _first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition holds, else NULL."""
    out = F.lit(None).cast("string")
    for name, failed in reversed(rules):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def order_rules(strict: bool = False) -> list[tuple[str, Column]]:
    """Failure conditions of an order row, in the order reasons are reported.

    The default rules are those of landing: required fields present, an
    integer quantity of at least 1 and a non-negative price that fits
    decimal(10,2). Strict rules add blank ids, unparseable order dates and
    discounts outside 0..1.
    """
    rules: list[tuple[str, Column]] = [
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_order_date", F.col("order_date").isNull()),
        ("missing_product_id", F.col("product_id").isNull()),
        ("missing_quantity", F.col("quantity").isNull()),
        ("missing_unit_price", F.col("unit_price").isNull()),
        ("bad_quantity", ~is_valid_quantity("quantity")),
        ("bad_unit_price", ~is_valid_price("unit_price")),
    ]
    if strict:
        rate = parse_discount_rate("discount_pct")
        rules += [
            ("blank_order_id", strip("order_id") == ""),
            ("blank_product_id", strip("product_id") == ""),
            ("bad_order_date", parse_order_timestamp("order_date").isNull()),
            (
                "bad_discount",
                F.col("discount_pct").isNotNull() & (rate.isNull() | (rate < 0) | (rate > 1)),
            ),
        ]
    return rules


def order_reject_reason(strict: bool = False) -> Column:
    return _first_failure(order_rules(strict))


def with_order_reason(df: DataFrame, strict: bool = False, reason_col: str = "reason") -> DataFrame:
    return df.withColumn(reason_col, order_reject_reason(strict))


def split_orders(df: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``); repeats are kept on both sides."""
    tagged = with_order_reason(df, strict)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def validation_profile(tagged: DataFrame, reason_col: str = "reason") -> DataFrame:
    """One row: read, valid and rejected counts and percentages (NULL on empty input)."""
    read = F.count(F.lit(1))
    valid = F.count_if(F.col(reason_col).isNull())
    rejected = F.count_if(F.col(reason_col).isNotNull())
    return tagged.agg(
        read.alias("read"),
        valid.alias("valid"),
        rejected.alias("rejected"),
        F.try_divide(valid * 100.0, read).alias("valid_pct"),
        F.try_divide(rejected * 100.0, read).alias("rejected_pct"),
    )


def raw_orders_gate(landed: DataFrame) -> DataFrame:
    """Gate on landed orders: non-empty and no NULL order id. One aggregate, two result rows."""
    stats = landed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("order_id").isNull()).alias("null_ids"),
    )
    return stats.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("not_empty").alias("check"),
                    F.col("rows").cast("bigint").alias("observed"),
                    (F.col("rows") > 0).alias("passed"),
                ),
                F.struct(
                    F.lit("no_null_order_id").alias("check"),
                    F.col("null_ids").cast("bigint").alias("observed"),
                    (F.col("null_ids") == 0).alias("passed"),
                ),
            )
        )
    )


def enforce_gate(gate: DataFrame) -> dict[str, int]:
    """Collect a gate's few result rows; raise when any check failed. Returns observed values."""
    rows = gate.collect()
    failed = [r["check"] for r in rows if not r["passed"]]
    if failed:
        raise QualityGateError(f"quality gate failed: {', '.join(failed)}")
    return {r["check"]: int(r["observed"]) for r in rows}
