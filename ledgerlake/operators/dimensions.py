"""Product and date dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import date_key, iso_day_of_week, iso_week
from ledgerlake.operators.keys import dense_keys
from ledgerlake.schemas import DIM_PRODUCT_COLUMNS

# Default span of the calendar dimension.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def product_dimension(clean_products: DataFrame) -> DataFrame:
    """Products keyed 1..n in ascending product id order; inactive and uncategorised included."""
    keyed = dense_keys(clean_products, ["product_id"], "product_key")
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def merge_product_dimension(existing: DataFrame, incoming_clean: DataFrame) -> DataFrame:
    """Type-1 update: known products keep their key and take new attributes; new ones follow the max key."""
    max_key = existing.agg(F.coalesce(F.max("product_key"), F.lit(0)).alias("m")).first()["m"]
    inc = incoming_clean.select(*[c for c in DIM_PRODUCT_COLUMNS if c != "product_key"])
    keys = existing.select("product_id", "product_key")
    matched = inc.join(keys, "product_id", "left")
    known = matched.where(F.col("product_key").isNotNull())
    fresh = dense_keys(
        matched.where(F.col("product_key").isNull()).drop("product_key"),
        ["product_id"],
        "product_key",
        start=int(max_key),
    )
    kept = existing.join(inc.select("product_id"), "product_id", "left_anti")
    return (
        known.select(*DIM_PRODUCT_COLUMNS)
        .unionByName(fresh.select(*DIM_PRODUCT_COLUMNS))
        .unionByName(kept.select(*DIM_PRODUCT_COLUMNS))
    )


def date_dimension(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """One calendar row per day from ``start`` to ``end``."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return calendar_rows(spark.range(days).select(d.alias("full_date")))


def calendar_rows(days: DataFrame) -> DataFrame:
    """Calendar columns of each ``full_date``: ISO weekday (Monday 1) and week, weekend 6-7.

    Day and month names are unpadded; there are no holidays yet and the
    fiscal year equals the calendar year.
    """
    dow = iso_day_of_week("full_date")
    return days.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofyear("full_date").alias("day_of_year"),
        iso_week("full_date").alias("week_of_year"),
        F.month("full_date").alias("month_number"),
        F.date_format("full_date", "MMMM").alias("month_name"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        dow.isin(6, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
        F.quarter("full_date").alias("fiscal_quarter"),
        F.year("full_date").alias("fiscal_year"),
    )


def insert_missing_dates(existing: DataFrame, candidate: DataFrame) -> DataFrame:
    """Insert-if-absent on date_key: existing rows win."""
    return existing.unionByName(candidate.join(existing.select("date_key"), "date_key", "left_anti"))
