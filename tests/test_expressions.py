"""Parsing and standardisation rules on hand-built values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.calendar import iso_day_of_week, iso_week, iso_year, week_start
from ledgerlake.functions.parsing import (
    is_valid_price,
    is_valid_quantity,
    parse_discount_rate,
    parse_order_timestamp,
    parse_price,
    yyyymmdd_to_date,
)
from ledgerlake.functions.text import email_is_valid, normalize_status, strip, title_case, validate_segment


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_discount_spellings(spark):
    raw = ["0.10", "10%", "7.5%", "15 %", "100%", "1.50", "-0.05", "n/a", "", None, "12.345%", "10.5"]
    want = ["0.1000", "0.1000", "0.0750", "0.1500", "1.0000", "1.5000", "-0.0500", None, None, None, "0.1235", None]
    got = one_col(spark, raw, parse_discount_rate)
    assert [None if g is None else str(g) for g in got] == want


def test_quantity_rule(spark):
    raw = ["1", " 3", "+4", "0", "-1", "abc", "2.7", "1e2", "99999999999", "2147483647", None]
    assert one_col(spark, raw, is_valid_quantity) == [True, True, True, False, False, False, False, False, False, True, False]


def test_price_rule(spark):
    raw = ["0", "12.345", "-1.00", "abc", "1,299.99", "$19.99", "99999999.99", "99999999.995", " 5.5 ", None]
    assert one_col(spark, raw, is_valid_price) == [True, True, False, False, False, False, True, False, True, False]
    assert one_col(spark, ["12.345", "12.344"], parse_price) == [Decimal("12.35"), Decimal("12.34")]


def test_order_timestamp_is_exact(spark):
    raw = ["2023-01-15 10:30:00", "2023-02-30 10:00:00", "15-01-2023 10:30", "2023/01/15 10:30:00", "not-a-date", ""]
    got = one_col(spark, raw, parse_order_timestamp)
    assert got[0] == dt.datetime(2023, 1, 15, 10, 30)
    assert got[1:] == [None] * 5


def test_status_mapping(spark):
    raw = [" DONE ", "In Transit", "Pending", "SHIPPED ", "finished", "ship", "Cancelled", None]
    assert one_col(spark, raw, normalize_status) == [
        "completed", "shipped", "pending", "shipped", "completed", "shipped", "cancelled", None,
    ]


def test_title_case_and_segments(spark):
    assert one_col(spark, [" o'NEIL ", "mary-jane", "USA", None], title_case) == ["O'neil", "Mary-jane", "Usa", None]
    assert one_col(spark, ["Gold", "gold", "VIP", " Silver", None, "New"], validate_segment) == [
        "Gold", "New", "New", "New", "New", "New",
    ]


def test_email_flag(spark):
    raw = ["a@b.com", "ab.com", "a@@b.com", "@b.com", "a@.b.com", "a@b.com.", "a b@c.com", "a@bcom", "x@sub-d.example.org", None]
    assert one_col(spark, raw, email_is_valid) == [True, False, False, False, False, False, False, False, True, None]


def test_export_date_from_file_name(spark):
    got = one_col(spark, ["orders_20240115_s000.csv", "ordexp_20211231_s001.csv", "junk.csv"], yyyymmdd_to_date)
    assert got == [dt.date(2024, 1, 15), dt.date(2021, 12, 31), None]


@pytest.mark.parametrize(
    "day,dow,week,year,monday",
    [
        (dt.date(2024, 1, 7), 7, 1, 2024, dt.date(2024, 1, 1)),
        (dt.date(2021, 1, 1), 5, 53, 2020, dt.date(2020, 12, 28)),
        (dt.date(2024, 12, 30), 1, 1, 2025, dt.date(2024, 12, 30)),
    ],
)
def test_iso_calendar(spark, day, dow, week, year, monday):
    df = spark.createDataFrame([(day,)], "d date")
    r = df.select(iso_day_of_week("d"), iso_week("d"), iso_year("d"), week_start("d")).first()
    assert tuple(r) == (dow, week, year, monday)


def test_white_space_around_ids_and_states(spark):
    row = spark.createDataFrame([("\t O1\r\n", " Done\t", None)], "id string, state string, none string")
    assert tuple(row.select(strip("id"), normalize_status("state"), strip("none")).first()) == ("O1", "completed", None)
