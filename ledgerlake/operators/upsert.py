"""Incremental merges: latest-version upserts and month-scoped fact refreshes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.clean import latest_per_key, order_version_order
from ledgerlake.operators.facts import build_fact
from ledgerlake.schemas import FACT_SALES_COLUMNS, SILVER_ORDER_COLUMNS
from ledgerlake.session import RunContext

MONTH = ("order_year", "order_month")


def upsert_latest(
    existing: DataFrame,
    incoming: DataFrame,
    key: str = "order_id",
    order: Sequence[Column] | None = None,
    columns: Sequence[str] = SILVER_ORDER_COLUMNS,
    prefer_incoming_on_tie: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Merge ``incoming`` into ``existing`` keeping the latest version per key.

    Returns (merged table, one-row stats with ``inserted`` and ``replaced``).
    Merging the same batch twice changes nothing: the second copy ties with
    the first and either may stay, as they are equal.
    """
    src_in, src_ex = (1, 0) if prefer_incoming_on_tie else (0, 1)
    both = existing.select(*columns, F.lit(src_ex).alias("_src")).unionByName(
        incoming.select(*columns, F.lit(src_in).alias("_src"))
    )
    order = list(order) if order is not None else order_version_order()
    merged = latest_per_key(both, [key], [*order, F.col("_src").desc()])
    ex_keys = existing.select(key, F.lit(True).alias("_had"))
    won = merged.where(F.col("_src") == src_in).join(ex_keys, key, "left")
    stats = won.agg(
        F.count_if(F.col("_had").isNull()).alias("inserted"),
        F.count_if(F.col("_had").isNotNull()).alias("replaced"),
    )
    return merged.drop("_src"), stats


def affected_months(
    existing_fact: DataFrame,
    silver_now: DataFrame,
    touched_order_ids: DataFrame,
    rekeyed_customer_ids: DataFrame,
    rekeyed_product_ids: DataFrame,
) -> DataFrame:
    """Distinct (order_year, order_month) a refresh must rebuild (NULL month included).

    A month is affected when it held or now holds a touched order, or holds
    an order of a customer or product whose surrogate key changed.
    """
    ids = touched_order_ids.select("order_id").distinct()
    old = existing_fact.join(ids, "order_id").select(*MONTH)
    new = silver_now.join(ids, "order_id").select(*MONTH)
    by_c = silver_now.join(rekeyed_customer_ids.select("customer_id"), "customer_id").select(*MONTH)
    by_p = silver_now.join(rekeyed_product_ids.select("product_id"), "product_id").select(*MONTH)
    return old.unionByName(new).unionByName(by_c).unionByName(by_p).distinct()


def changed_keys(old_dim: DataFrame, new_dim: DataFrame, id_col: str, key_col: str, current_only: bool) -> DataFrame:
    """Natural ids whose (current) surrogate key differs between two dimension states."""
    if current_only:
        old_dim, new_dim = old_dim.where("is_current"), new_dim.where("is_current")
    a = old_dim.select(id_col, F.col(key_col).alias("_old"))
    b = new_dim.select(id_col, F.col(key_col).alias("_new"))
    return a.join(b, id_col, "full_outer").where(~F.col("_old").eqNullSafe(F.col("_new"))).select(id_col)


def refresh_fact(
    existing_fact: DataFrame,
    silver_now: DataFrame,
    dim_customer_old: DataFrame,
    dim_customer_now: DataFrame,
    dim_product_old: DataFrame,
    dim_product_now: DataFrame,
    touched_order_ids: DataFrame,
    ctx: RunContext,
) -> tuple[DataFrame, DataFrame]:
    """Fact after a refresh that rebuilds only affected months; returns (fact, affected months).

    Rows of unaffected months are kept as they are; affected months are
    rebuilt from the clean orders and current dimensions, so an order that
    moved month leaves its old month and lands in its new one.
    """
    months = affected_months(
        existing_fact,
        silver_now,
        touched_order_ids,
        changed_keys(dim_customer_old, dim_customer_now, "customer_id", "customer_key", current_only=True),
        changed_keys(dim_product_old, dim_product_now, "product_id", "product_key", current_only=False),
    )
    flag = months.withColumn("_hit", F.lit(True))

    def in_months(df: DataFrame) -> Column:
        return (df["order_year"].eqNullSafe(flag["order_year"])) & (df["order_month"].eqNullSafe(flag["order_month"]))

    kept = existing_fact.join(F.broadcast(flag), in_months(existing_fact), "left_anti")
    scope = silver_now.join(F.broadcast(flag), in_months(silver_now), "left_semi")
    rebuilt = build_fact(scope, dim_customer_now, dim_product_now, ctx)
    return kept.select(*FACT_SALES_COLUMNS).unionByName(rebuilt.select(*FACT_SALES_COLUMNS)), months
