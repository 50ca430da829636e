"""Customer dimension history: single-day merges, the set-based rebuild, and their agreement."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import facts, scd2
from ledgerlake.session import RunContext

CTX = RunContext.at(dt.datetime(2024, 3, 3, 2, 0))
D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
SCHEMA = (
    "customer_id string, first_name string, last_name string, full_name string, email string, segment string, "
    "city string, country string, full_address string, registration_date date, snapshot_date date, delivery string"
)


def rec(cid, day, city="Oslo", last="Smith", email=None, segment="Gold", country="Norway", delivery="delta"):
    email = email if email is not None else f"{cid.lower()}@shop.example"
    return (cid, "Ann", last, f"Ann {last}", email, segment, city, country, f"{city}, {country}", dt.date(2020, 1, 1), day, delivery)


def clean_frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def scenario(spark):
    day1 = [rec("A", D1, delivery="full"), rec("B", D1, delivery="full"), rec("C", D1, delivery="full")]
    day2 = [rec("A", D2, city="Bergen"), rec("B", D2, last="Jones"), rec("D", D2)]
    return clean_frame(spark, day1), clean_frame(spark, day2)


def as_table(dim):
    return sorted(
        (r["customer_key"], r["customer_id"], r["version"], r["effective_date"], r["expiry_date"], r["is_current"], r["last_name"])
        for r in dim.collect()
    )


EXPECTED = [
    (1, "A", 1, D1, D2, False, "Smith"),
    (2, "B", 1, D1, dt.date(2099, 12, 31), True, "Smith"),
    (3, "C", 1, D1, dt.date(2099, 12, 31), True, "Smith"),
    (4, "D", 1, D2, dt.date(2099, 12, 31), True, "Smith"),
    (5, "A", 2, D2, dt.date(2099, 12, 31), True, "Smith"),
]


def test_merge_scenario(spark):
    day1, day2 = scenario(spark)
    dim1 = scd2.initial_dimension(day1, D1, CTX)
    dim2, profile = scd2.merge_dimension(dim1, day2, D2, CTX)
    assert as_table(dim2) == EXPECTED
    assert {r["change"]: r["customers"] for r in profile.collect()} == {"new": 1, "changed": 1, "unchanged": 1}
    again, _ = scd2.merge_dimension(dim2, day2, D2, CTX)
    assert as_table(again) == EXPECTED


def test_rebuild_scenario(spark):
    day1, day2 = scenario(spark)
    assert as_table(scd2.rebuild_history(day1.unionByName(day2), CTX)) == EXPECTED


def test_merge_refuses_bad_input(spark):
    day1, day2 = scenario(spark)
    dim1 = scd2.initial_dimension(day1, D1, CTX)
    with pytest.raises(scd2.MergeError):
        scd2.merge_dimension(dim1, day2, dt.date(2024, 2, 1), CTX)
    with pytest.raises(scd2.MergeError):
        scd2.merge_dimension(dim1, day2.unionByName(day2), D2, CTX)


def test_point_in_time_lookup(spark):
    day1, day2 = scenario(spark)
    dim = scd2.rebuild_history(day1.unionByName(day2), CTX)
    orders = spark.createDataFrame(
        [("O1", "A", dt.datetime(2024, 3, 1, 12, 0)), ("O2", "A", dt.datetime(2024, 2, 1, 9, 0)), ("O3", "A", None),
         ("O4", "A", dt.datetime(2024, 3, 2, 0, 0))],
        "order_id string, customer_id string, order_date timestamp",
    )
    got = {r["order_id"]: r["customer_key"] for r in facts.as_of_customer_keys(orders, dim).collect()}
    assert got == {"O1": 1, "O2": 1, "O3": 5, "O4": 5}
    current = {r["customer_id"]: r["customer_key"] for r in facts.current_customer_keys(dim).collect()}
    assert current["A"] == 5


def random_deliveries(seed: int, ids: int = 12, days: int = 6):
    """Deliveries over several days with changes, name-only changes, absences and returns (made up for the test)."""
    rnd = random.Random(seed)
    out = []
    start = dt.date(2024, 1, 1)
    state = {}
    for d in range(days):
        day = start + dt.timedelta(days=d)
        full = d in (0, 3)
        for i in range(ids):
            cid = f"C{i:02d}"
            if not full and rnd.random() < 0.5:
                continue
            if full and d > 0 and rnd.random() < 0.2:
                continue
            city, last, seg, email = state.get(cid, ("Oslo", "Smith", "Gold", None))
            r = rnd.random()
            if r < 0.25:
                city = rnd.choice(["Oslo", "Bergen", None, ""])
            elif r < 0.4:
                last = rnd.choice(["Smith", "Jones", None, ""])
            elif r < 0.5:
                seg = rnd.choice(["Gold", "New"])
            state[cid] = (city, last, seg, email)
            out.append(rec(cid, day, city=city, last=last, segment=seg, email=email or f"{cid}@x.example",
                           delivery="full" if full else "delta"))
    return out


def full_table(dim):
    cols = ["customer_key", "customer_id", "version", "effective_date", "expiry_date", "is_current",
            "first_name", "last_name", "full_name", "city", "_tracking_hash"]
    return sorted(tuple(r[c] for c in cols) for r in dim.collect())


def replay(spark, rows, **opts):
    df = clean_frame(spark, rows)
    days = sorted({r[10] for r in rows})
    first = days[0]
    dim = scd2.initial_dimension(df.where(F.col("snapshot_date") == first), first, CTX)
    for d in days[1:]:
        day_rows = df.where(F.col("snapshot_date") == d)
        full = any(r[10] == d and r[11] == "full" for r in rows)
        dim, _ = scd2.merge_dimension(
            dim, day_rows, d, CTX, overwrite_names=opts.get("overwrite_names", False),
            expire_missing=opts.get("expire_missing", False), full_delivery=full,
        )
        dim = dim.checkpoint()
    return dim


@pytest.mark.parametrize("opts", [{}, {"overwrite_names": True}, {"expire_missing": True}])
@pytest.mark.parametrize("seed", [1, 2])
def test_rebuild_equals_replayed_merges(spark, opts, seed):
    rows = random_deliveries(seed)
    replayed = replay(spark, rows, **opts)
    rebuilt = scd2.rebuild_history(clean_frame(spark, rows), CTX, **opts)
    assert full_table(rebuilt) == full_table(replayed)


def test_change_profile_matches_replay(spark):
    rows = random_deliveries(3)
    df = clean_frame(spark, rows)
    prof = {r["snapshot_date"]: r for r in scd2.change_profile(df).collect()}
    dim = scd2.rebuild_history(df, CTX)
    last = max(prof)
    assert prof[last]["total_rows"] == dim.count()
    assert prof[last]["current_rows"] == dim.where("is_current").count()
    for r in prof.values():
        ids = {x[0] for x in rows if x[10] == r["snapshot_date"]}
        assert r["new"] + r["changed"] + r["unchanged"] == len(ids)


@pytest.mark.parametrize("seed", [4, 5])
def test_batched_deliveries_equal_replayed_merges(spark, seed):
    rows = random_deliveries(seed, days=7)
    df = clean_frame(spark, rows)
    days = sorted({r[10] for r in rows})
    dim = scd2.initial_dimension(df.where(F.col("snapshot_date") == days[0]), days[0], CTX)
    # Two batches of several deliveries each.
    mid = days[3]
    dim = scd2.apply_deliveries(dim, df.where((F.col("snapshot_date") > days[0]) & (F.col("snapshot_date") <= mid)), CTX).checkpoint()
    dim = scd2.apply_deliveries(dim, df.where(F.col("snapshot_date") > mid), CTX)
    assert full_table(dim) == full_table(replay(spark, rows))
