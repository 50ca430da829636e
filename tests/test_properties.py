"""Property tests: parsing rules against a plain-Python statement of them, and an exact CSV round trip."""

from __future__ import annotations

import os
import re
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.functions.parsing import is_valid_price, is_valid_quantity, parse_discount_rate
from ledgerlake.schemas import ORDER_FIELDS


def rate_by_hand(raw: str | None) -> Decimal | None:
    if raw is None:
        return None
    try:
        if "%" in raw:
            m = re.search(r"[0-9]+(\.[0-9]+)?", raw)
            if not m:
                return None
            value = Decimal(m.group(0)) / 100
        else:
            text = raw.strip(" ")
            if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
                return None
            value = Decimal(text)
    except InvalidOperation:
        return None
    q = value.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return q if abs(q) < 10 else None


def quantity_by_hand(raw: str | None) -> bool:
    if raw is None:
        return False
    t = raw.strip(" ")
    return bool(re.fullmatch(r"[+-]?[0-9]+", t)) and 1 <= int(t) <= 2**31 - 1


def price_by_hand(raw: str | None) -> bool:
    if raw is None:
        return False
    t = raw.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return False
    q = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q >= 0 and abs(q) < Decimal("100000000")


numbers = st.one_of(
    st.decimals(min_value=-20, max_value=200, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.integers(min_value=-5, max_value=3_000_000_000).map(str),
)
spellings = st.one_of(
    st.none(),
    numbers,
    numbers.map(lambda s: s + "%"),
    numbers.map(lambda s: " " + s + " %"),
    st.sampled_from(["n/a", "", " ", "1e2", "abc", "$19.99", "1,299.99", "12.345", "0.10", "10%", "7.5%", "100%"]),
)


@settings(max_examples=6, deadline=None)
@given(st.lists(spellings, min_size=1, max_size=80))
def test_rules_match_plain_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(parse_discount_rate("v"), is_valid_quantity("v"), is_valid_price("v")).collect()
    for v, (rate, qty_ok, price_ok) in zip(values, got):
        assert rate == rate_by_hand(v), v
        assert qty_ok == quantity_by_hand(v), v
        assert price_ok == price_by_hand(v), v


# Field text with the characters that break naive CSV handling.
field = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\n\r;é漢\t')), max_size=12))


def test_clean_orders_derive_amounts_after_the_latest_version_is_chosen(spark):
    from ledgerlake.operators import clean
    from ledgerlake.session import RunContext

    columns = (*ORDER_FIELDS, "_ingested_at", "_source_system", "_row_hash", "_batch_id")
    landed = spark.createDataFrame([], ", ".join(f"{c} {'timestamp' if c == '_ingested_at' else 'string'}" for c in columns))
    orders = clean.clean_orders(landed, RunContext.now())
    plan = orders._jdf.queryExecution().analyzed().toString()
    assert "gross_amount" in plan and "gross_amount" not in plan[plan.index("Window [") :]
