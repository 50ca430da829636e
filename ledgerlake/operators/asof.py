"""Latest earlier match: each row of one table with the last row of another at or before its time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    values: Sequence[str],
    into: str = "matched",
    bucket: str = "month",
) -> DataFrame:
    """All rows of ``left`` with the struct ``into``: time and ``values`` of the key's latest ``right`` row up to ``left_time``.

    Both sides are dealt by key and time bucket (a ``date_trunc`` unit) and
    sorted by time there, so no row meets more than its one match, and a key
    with very many rows spreads over as many tasks as it has buckets. What was
    valid when a bucket began is worked out from one row per key and bucket.

    ``into`` is NULL where nothing came before, or where a key or the time is
    NULL. Of several ``right`` rows at one time the greatest ``values`` count.
    Repeated ``left`` rows all stay.
    """
    names = [f"_key{i}" for i in range(len(keys))]
    group = [*names, "_bucket"]

    def placed(df: DataFrame, time: str, content: str, *columns: str) -> DataFrame:
        at = F.col(time).cast("timestamp")
        df = df.select(*(F.col(k).alias(n) for k, n in zip(keys, names)), at.alias("_at"), F.struct(*columns).alias(content))
        return df.withColumn("_bucket", F.date_trunc(bucket, "_at"))

    def complete(time: str):
        return reduce(and_, (F.col(c).isNotNull() for c in (*keys, time)))

    asked = placed(left.where(complete(left_time)), left_time, "_row", *left.columns)
    given = placed(right.where(complete(right_time)), right_time, "_match", right_time, *values)

    last = given.groupBy(*group).agg(F.max("_match").alias("_match"), F.lit(False).alias("_asked"))
    buckets = asked.select(*group, F.lit(True).alias("_asked")).distinct().unionByName(last, allowMissingColumns=True)
    buckets = buckets.groupBy(*group).agg(F.max("_match").alias("_match"), F.max("_asked").alias("_asked"))
    before = Window.partitionBy(*names).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.withColumn("_match", F.max("_match").over(before)).where("_asked and _match is not null")
    carried = carried.withColumn("_at", F.col("_bucket")).drop("_asked")

    rows = asked.unionByName(given, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    # The match starts with its time, so the greatest so far is the latest; rows at the same time count as earlier.
    rows = rows.withColumn("_match", F.max("_match").over(Window.partitionBy(*group).orderBy("_at")))
    found = rows.where("_row is not null").select("_row.*", F.col("_match").alias(into))
    return found.unionByName(left.where(~complete(left_time)), allowMissingColumns=True)
