"""Keyed change sets: what turns one state of a table into another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows to insert, update or delete so that ``old`` becomes ``new``, with the kind in ``change``.

    ``key`` identifies a row in both and is never NULL. An update differs in
    any other column of ``new``; NULL equals NULL. Inserts and updates carry
    the new values, deletes only the key. Equal tables give no rows.
    """
    values = [c for c in new.columns if c != key]
    before = old.select(key, F.struct(*values).alias("_old"))
    after = new.select(key, F.struct(*values).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), INSERT)
        .when(F.col("_new").isNull(), DELETE)
        .when(~F.col("_old").eqNullSafe(F.col("_new")), UPDATE)
    )
    both = before.join(after, key, "full_outer").withColumn("change", change).where("change IS NOT NULL")
    return both.select("change", key, *(F.col("_new")[c].alias(c) for c in values))


def apply_changes(old: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``old`` with a change set applied."""
    kept = old.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.where(F.col("change") != DELETE).select(*old.columns))
