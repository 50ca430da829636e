"""Column expressions that turn raw feed strings into typed values.

Every rule is a built-in Spark expression, so it stays inside whole-stage
code generation and never raises under ANSI mode: text that does not parse
gives NULL (``try_cast`` / ``try_to_timestamp``), never an exception.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact layouts of the raw feeds. A value must match the whole pattern before
# it is parsed, so other layouts (``15-01-2023 10:30``) are rejected instead
# of being read leniently.
ORDER_TS_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ORDER_TS_FORMAT = "yyyy-MM-dd HH:mm:ss"
CUSTOMER_TS_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
CUSTOMER_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_FORMAT = "yyyy-MM-dd"

# Integer quantity: optional sign and base-10 digits only (no '2.7', '1e2').
INTEGER_REGEX = r"^[+-]?[0-9]+$"
# Plain decimal: optional sign, digits, optional fraction (no '1,299.99', '$19.99', '1e2').
PLAIN_DECIMAL_REGEX = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# First unsigned number inside a percent spelling such as '15 %' or '7.5%'.
PERCENT_NUMBER_REGEX = r"([0-9]+(\.[0-9]+)?)"

PRICE_TYPE = "decimal(10,2)"
RATE_TYPE = "decimal(5,4)"
# Wide enough to hold any discount spelling exactly before it is narrowed.
WIDE_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_exact_timestamp(c: Column | str, regex: str, fmt: str) -> Column:
    """Timestamp from text of exactly one layout; anything else (or an impossible date) is NULL."""
    c = _col(c)
    return F.when(c.rlike(regex), F.try_to_timestamp(c, F.lit(fmt)))


def parse_order_timestamp(c: Column | str) -> Column:
    return parse_exact_timestamp(c, ORDER_TS_REGEX, ORDER_TS_FORMAT)


def parse_customer_timestamp(c: Column | str) -> Column:
    return parse_exact_timestamp(c, CUSTOMER_TS_REGEX, CUSTOMER_TS_FORMAT)


def parse_exact_date(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.rlike(DATE_REGEX), F.try_to_date(c, DATE_FORMAT))


def parse_quantity(c: Column | str) -> Column:
    """Positive-or-not integer from trimmed text; NULL unless it is a plain base-10 int32."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_REGEX), t.try_cast("int"))


def parse_price(c: Column | str) -> Column:
    """decimal(10,2) from a trimmed plain decimal, rounded half up; NULL if it does not fit."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL_REGEX), t.try_cast(PRICE_TYPE))


def is_valid_quantity(c: Column | str) -> Column:
    q = parse_quantity(c)
    return q.isNotNull() & (q >= 1)


def is_valid_price(c: Column | str) -> Column:
    p = parse_price(c)
    return p.isNotNull() & (p >= 0)


def parse_discount_rate(c: Column | str) -> Column:
    """Discount rate as decimal(5,4).

    A spelling containing '%' takes the first unsigned number in it divided by
    100; anything else is the trimmed text read as a number. The value is
    divided while still wide and only then narrowed (half up), so percent
    forms of 10 or more survive. Unparseable or too wide gives NULL; there is
    no range check here.
    """
    c = _col(c)
    percent = F.regexp_extract(c, PERCENT_NUMBER_REGEX, 1).try_cast(WIDE_DECIMAL) / F.lit(100)
    plain = F.trim(c).try_cast(WIDE_DECIMAL)
    wide = F.when(c.contains("%"), percent).otherwise(plain)
    return F.round(wide, 4).try_cast(RATE_TYPE)


def yyyymmdd_to_date(c: Column | str) -> Column:
    """Date from the first run of eight digits, as in a file name like orders_20240115_s000.csv."""
    digits = F.regexp_extract(_col(c), r"([0-9]{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")
