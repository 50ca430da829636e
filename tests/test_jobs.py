"""Landing and table jobs on disk over two delivery days, with reruns and a stopped run."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import glob
import json
import os


from pyspark.sql import functions as F

from ledgerlake.operators import clean, facts
from ledgerlake.operators.dimensions import product_dimension
from ledgerlake.plans import jobs
from ledgerlake.session import RunContext

HEADER = '"order_id","customer_id","order_date","product_id","quantity","unit_price","discount_pct","shipping_address","status"\n'
CTX = RunContext.at(dt.datetime(2024, 2, 3, 2, 0))


def q(v):
    return "" if v is None else '"' + v.replace('"', '""') + '"'


def write_delivery(folder, name, rows, extra_lines=()):
    """Writes one export file; the orders, customers and addresses are made up for the test."""
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(HEADER)
        for r in rows:
            f.write(",".join(q(v) for v in r) + "\n")
        for line in extra_lines:
            f.write(line + "\n")


def order(oid, date="2024-01-31 10:00:00", qty="1", price="10.00", status="completed", addr="1 Main St", cust="CUST-1"):
    return [oid, cust, date, "PROD-1", qty, price, "10%", addr, status]


DAY1_FILE = "orders_20240131_s000.csv"
DAY2_FILE = "orders_20240201_s000.csv"


def deliveries(spark):
    return spark.createDataFrame(
        [(DAY1_FILE, dt.datetime(2024, 2, 1, 0, 30)), (DAY2_FILE, dt.datetime(2024, 2, 2, 0, 30))],
        "file_name string, delivered_at timestamp",
    )


def day1_rows():
    return [
        order("ORD-1", addr='12 "Oak" Rd, Flat 3\nBack door'),
        order("ORD-2", qty="abc"),
        order("ORD-3", cust=None, price="0"),
        order("ORD-4", addr=""),
        order("ORD-4", addr=""),
    ]


def test_customers_and_dimension_jobs(spark, scratch):
    lake = jobs.LakePaths(os.path.join(scratch, "lake"))
    folder = os.path.join(scratch, "crm")

    def deliver(day, records):
        d = os.path.join(folder, f"snapshot_date={day.isoformat()}")
        os.makedirs(d, exist_ok=True)
        with open(os.path.join(d, "part-0.json"), "w", encoding="utf-8") as f:
            for r in records:
                f.write(json.dumps({k: v for k, v in r.items() if v is not None}) + "\n")

    def cust(cid, city, last="Smith"):
        # Made-up customer records.
        return {"customer_id": cid, "first_name": "ann", "last_name": last, "email": f"{cid}@x.example",
                "segment": "Gold", "street": None, "city": city, "country": "norway",
                "registration_date": "2020-01-01", "last_updated": "2024-01-01T00:00:00", "extra_key": "ignored"}

    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    deliver(d1, [cust("A", "oslo"), cust("B", "oslo"), cust("C", "oslo")])
    deliver(d2, [cust("A", "bergen") | {"last_updated": "2024-03-02T00:00:00"}, cust("B", "oslo", "Jones"), cust("D", "oslo")])
    log = spark.createDataFrame(
        [(d1, "full", dt.datetime(2024, 3, 1, 1, 0)), (d2, "delta", dt.datetime(2024, 3, 2, 1, 0))],
        "snapshot_date date, delivery string, fetched_at timestamp",
    )
    assert jobs.land_customer_files(spark, folder, lake, log) == 6
    raw = spark.read.parquet(lake.raw_customers)
    assert raw.where("customer_id = 'A'").first()["street"] is None
    applied = jobs.replay_customer_history(spark, lake, CTX, stop_after=1)
    assert applied == [d1]
    assert jobs.replay_customer_history(spark, lake, CTX) == [d2]
    assert jobs.replay_customer_history(spark, lake, CTX) == []
    dim = jobs.LakePaths.table(lake, spark, "gold/dim_customer").read()
    rows = sorted((r["customer_key"], r["customer_id"], r["version"], r["is_current"]) for r in dim.collect())
    assert rows == [(1, "A", 1, False), (2, "B", 1, True), (3, "C", 1, True), (4, "D", 1, True), (5, "A", 2, True)]
    assert dim.where("customer_id = 'A' AND version = 2").first()["city"] == "Bergen"


def test_backfill_resumes_and_matches_rebuild(spark, scratch):
    landing = os.path.join(scratch, "landing")
    lake = jobs.LakePaths(os.path.join(scratch, "lake"))
    days = [dt.date(2024, 2, 1), dt.date(2024, 2, 2)]
    write_delivery(landing, DAY1_FILE, day1_rows())
    write_delivery(landing, DAY2_FILE, [order("ORD-1", date="2024-02-01 09:00:00", qty="3"), order("ORD-5")])
    files = {days[0]: [os.path.join(landing, DAY1_FILE)], days[1]: [os.path.join(landing, DAY2_FILE)]}
    # Made-up CRM and catalog rows.
    crm = spark.createDataFrame(
        [("CUST-1", "Ann", "Lee", "ann@x.example", "Gold", None, "Oslo", "Norway", "2020-01-01", "2024-01-01T00:00:00",
          days[0], "full", dt.datetime(2024, 2, 1, 1, 0))],
        "customer_id string, first_name string, last_name string, email string, segment string, street string, city string, "
        "country string, registration_date string, last_updated string, snapshot_date date, delivery string, fetched_at timestamp",
    )
    catalog = spark.createDataFrame(
        [("PROD-1", "Kettle", "Home", "Acme", "10.00", "6.00", True, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1))],
        "product_id string, product_name string, category string, brand string, list_price string, cost_price string, "
        "is_active boolean, created_at timestamp, updated_at timestamp, extracted_at timestamp",
    ).withColumns({"list_price": F.col("list_price").cast("decimal(10,2)"), "cost_price": F.col("cost_price").cast("decimal(10,2)")})
    # The delivery times come from the files; set them to the delivery log.
    for d, name in zip(days, (DAY1_FILE, DAY2_FILE)):
        t = dt.datetime(d.year, d.month, d.day, 0, 30, tzinfo=dt.timezone.utc).timestamp()
        os.utime(os.path.join(landing, name), (t, t))
    args = (lambda d: files[d], lambda d: crm if d == days[0] else None, lambda d: catalog, CTX)
    assert jobs.backfill(spark, lake, days[:1], *args) == days[:1]
    assert jobs.backfill(spark, lake, days, *args) == days[1:]
    assert jobs.backfill(spark, lake, days, *args) == []
    fact = jobs.LakePaths.table(lake, spark, "gold/fact_sales").read()
    silver = clean.clean_orders(jobs.read_raw_orders(spark, lake), CTX)
    dim_c = jobs.LakePaths.table(lake, spark, "gold/dim_customer").read()
    want = facts.build_fact(silver, dim_c, product_dimension(clean.clean_products(spark.read.parquet(lake.raw_products))), CTX)
    assert sorted(map(tuple, fact.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert fact.where("order_id = 'ORD-1'").first()["quantity"] == 3


def test_month_scoped_fact_refresh_and_stable_product_keys(spark, scratch):
    landing = os.path.join(scratch, "landing")
    lake = jobs.LakePaths(os.path.join(scratch, "lake"))
    write_delivery(landing, DAY1_FILE, day1_rows())
    jobs.land_order_files(spark, os.path.join(landing, DAY1_FILE), lake, deliveries(spark))
    # Made-up CRM and catalog rows.
    crm = spark.createDataFrame(
        [("CUST-1", "Ann", "Lee", "ann@x.example", "Gold", None, "Oslo", "Norway", "2020-01-01", "2024-01-01T00:00:00",
          dt.date(2024, 2, 1), "full", dt.datetime(2024, 2, 1, 1, 0))],
        "customer_id string, first_name string, last_name string, email string, segment string, street string, city string, "
        "country string, registration_date string, last_updated string, snapshot_date date, delivery string, fetched_at timestamp",
    )
    cat_schema = ("product_id string, product_name string, category string, brand string, list_price decimal(10,2), "
                  "cost_price decimal(10,2), is_active boolean, created_at timestamp, updated_at timestamp, extracted_at timestamp")
    def product(pid, when):
        return (pid, "Kettle", "Home", "Acme", Decimal("10.00"), Decimal("6.00"), True, when, when, when)

    jobs.land_customer_rows(crm, lake)
    jobs.land_products(spark.createDataFrame([product("PROD-2", dt.datetime(2024, 1, 1))], cat_schema), lake)
    jobs.merge_silver_orders(spark, lake, dt.date(2024, 2, 1), CTX)
    jobs.rebuild_silver_products(spark, lake)
    jobs.merge_customer_dimension(spark, lake, dt.date(2024, 2, 1), CTX)
    jobs.merge_product_dimension_job(spark, lake)
    jobs.rebuild_fact(spark, lake, CTX)

    # Day 2: ORD-1 moves to February; PROD-1 joins the catalog and is numbered after PROD-2.
    write_delivery(landing, DAY2_FILE, [order("ORD-1", date="2024-02-01 09:00:00", qty="3"), order("ORD-5")])
    jobs.land_order_files(spark, os.path.join(landing, DAY2_FILE), lake, deliveries(spark))
    jobs.land_products(spark.createDataFrame(
        [product("PROD-2", dt.datetime(2024, 1, 1)), product("PROD-1", dt.datetime(2024, 2, 1))], cat_schema), lake)
    jobs.merge_silver_orders(spark, lake, dt.date(2024, 2, 2), CTX)
    jobs.rebuild_silver_products(spark, lake)
    jobs.merge_product_dimension_job(spark, lake)
    keys = {r["product_id"]: r["product_key"] for r in jobs.LakePaths.table(lake, spark, "gold/dim_product").read().collect()}
    assert keys == {"PROD-2": 1, "PROD-1": 2}
    out = jobs.refresh_fact_months(spark, lake, dt.date(2024, 2, 2), CTX)
    fact = jobs.LakePaths.table(lake, spark, "gold/fact_sales").read()
    want = facts.build_fact(
        jobs.LakePaths.table(lake, spark, "silver/orders").read(),
        jobs.LakePaths.table(lake, spark, "gold/dim_customer").read(),
        jobs.LakePaths.table(lake, spark, "gold/dim_product").read(), CTX,
    )
    assert sorted(map(tuple, fact.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert out["months"] >= 2


def test_nightly_run_with_stable_keys_and_month_scoped_fact(spark, scratch):
    landing = os.path.join(scratch, "landing")
    lake = jobs.LakePaths(os.path.join(scratch, "lake"))
    crm_folder = os.path.join(scratch, "crm", "snapshot_date=2024-02-01")
    os.makedirs(crm_folder)
    with open(os.path.join(crm_folder, "part-0.json"), "w", encoding="utf-8") as f:
        # A made-up CRM record.
        f.write(json.dumps({"customer_id": "CUST-1", "first_name": "ann", "email": "ann@x.example", "segment": "Gold",
                            "city": "oslo", "country": "norway"}) + "\n")
    cat_schema = ("product_id string, product_name string, category string, brand string, list_price decimal(10,2), "
                  "cost_price decimal(10,2), is_active boolean, created_at timestamp, updated_at timestamp, extracted_at timestamp")
    t0 = dt.datetime(2024, 1, 1)
    catalog = spark.createDataFrame([("PROD-1", "Kettle", "Home", "Acme", Decimal("10.00"), Decimal("6.00"), True, t0, t0, t0)], cat_schema)
    write_delivery(landing, DAY1_FILE, day1_rows())
    opts = dict(stable_product_keys=True, month_scoped_fact=True, order_deliveries=deliveries(spark))
    jobs.nightly_run(spark, lake, dt.date(2024, 2, 1), [os.path.join(landing, DAY1_FILE)], os.path.join(scratch, "crm"),
                     catalog, CTX, **opts)
    write_delivery(landing, DAY2_FILE, [order("ORD-1", date="2024-02-01 09:00:00", qty="3"), order("ORD-5")])
    report = jobs.nightly_run(spark, lake, dt.date(2024, 2, 2), [os.path.join(landing, DAY2_FILE)], None, catalog, CTX, **opts)
    assert report["fact_sales"]["months"] >= 2
    fact = jobs.LakePaths.table(lake, spark, "gold/fact_sales").read()
    want = facts.build_fact(
        jobs.LakePaths.table(lake, spark, "silver/orders").read(),
        jobs.LakePaths.table(lake, spark, "gold/dim_customer").read(),
        jobs.LakePaths.table(lake, spark, "gold/dim_product").read(), CTX,
    )
    assert sorted(map(tuple, fact.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert jobs.LakePaths.table(lake, spark, "reports/daily_sales").read().count() == 2


def test_a_skipped_night_is_carried_along(spark, scratch):
    landing, lake = os.path.join(scratch, "landing"), jobs.LakePaths(os.path.join(scratch, "lake"))
    t0 = dt.datetime(2024, 1, 1)
    # Made-up CRM records, delivered on the first and on the skipped night.
    crm = spark.createDataFrame(
        [("CUST-1", dt.date(2024, 2, 1), t0), ("CUST-2", dt.date(2024, 2, 2), t0)],
        "customer_id string, snapshot_date date, fetched_at timestamp",
    )
    text = ["first_name", "last_name", "email", "segment", "street", "city", "country", "registration_date", "last_updated"]
    crm = crm.withColumns({c: F.lit(None).cast("string") for c in text}).withColumn("delivery", F.lit("delta"))
    catalog = spark.createDataFrame(
        [("PROD-1", "Kettle", "Home", "Acme", Decimal("10.00"), Decimal("6.00"), True, t0, t0, t0)],
        "product_id string, product_name string, category string, brand string, list_price decimal(10,2), "
        "cost_price decimal(10,2), is_active boolean, created_at timestamp, updated_at timestamp, extracted_at timestamp",
    )
    write_delivery(landing, DAY1_FILE, [order("ORD-1")])
    jobs.land_customer_rows(crm.where("customer_id = 'CUST-1'"), lake)
    opts = dict(order_deliveries=deliveries(spark), month_scoped_fact=True)
    jobs.nightly_run(spark, lake, dt.date(2024, 2, 1), os.path.join(landing, "*.csv"), None, catalog, CTX, **opts)
    # The night of 2 February has deliveries but no run.
    write_delivery(landing, DAY2_FILE, [order("ORD-2", date="2023-12-05 10:00:00", cust="CUST-2")])
    jobs.land_customer_rows(crm.where("customer_id = 'CUST-2'"), lake)
    jobs.nightly_run(spark, lake, dt.date(2024, 2, 3), os.path.join(landing, "*.csv"), None, catalog, CTX, **opts)
    rows = lake.table(spark, "gold/fact_sales").read().select("order_id", F.col("customer_key") > 0).collect()
    assert {tuple(r) for r in rows} == {("ORD-1", True), ("ORD-2", True)}


def test_a_replaced_delivery_with_a_later_file_time_stands_once(spark, scratch):
    landing, lake = os.path.join(scratch, "landing"), jobs.LakePaths(os.path.join(scratch, "lake"))
    log = deliveries(spark)
    write_delivery(landing, DAY1_FILE, [order("ORD-1"), order("ORD-2", qty="abc")])
    jobs.land_order_files(spark, os.path.join(landing, "*.csv"), lake, log)
    write_delivery(landing, DAY1_FILE, [order("ORD-1", qty="2")])
    later = log.withColumn("delivered_at", F.col("delivered_at") + F.expr("interval 1 day"))
    jobs.land_order_files(spark, os.path.join(landing, "*.csv"), lake, later, skip_landed=False)
    assert [r["quantity"] for r in jobs.read_raw_orders(spark, lake).collect()] == ["2"]
    assert jobs.read_rejected_orders(spark, lake).count() == 0


def test_every_core_writes_delivery_records(spark, scratch):
    landing, lake = os.path.join(scratch, "landing"), jobs.LakePaths(os.path.join(scratch, "lake"))
    for n in range(24):
        write_delivery(landing, f"orders_20240101_s{n:03d}.csv", [order(f"ORD-{n}")])
    jobs.land_order_files(spark, os.path.join(landing, "*.csv"), lake)
    written = glob.glob(os.path.join(lake.raw_orders_landed, "*", "part-*.parquet"))
    tasks = {os.path.basename(f).split("-")[1] for f in written}
    assert len(written) == 24 and len(tasks) > 1


def test_merging_evaluates_a_batch_once(spark, scratch):
    table = jobs.LakePaths(scratch).table(spark, "silver/orders")
    seen = spark.sparkContext.accumulator(0)

    def rows(*orders):
        stamped = [(i, qty, dt.datetime(2024, 1, day), f"hash-{i}-{day}") for i, qty, day in orders]
        landed = spark.createDataFrame(stamped, "order_id string, quantity string, _ingested_at timestamp, _row_hash string")
        fixed = {
            "customer_id": "CUST-1", "order_date": "2024-01-01 10:00:00", "product_id": "PROD-1", "unit_price": "1.00",
            "discount_pct": "0", "shipping_address": "1 Main St", "status": "completed", "_source_system": "s", "_batch_id": "b",
        }
        return clean.clean_orders(landed.withColumns({k: F.lit(v) for k, v in fixed.items()}), CTX)

    def counting(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    jobs.merge_clean_orders(table, rows(("A", "1", 2), ("B", "1", 5)))
    batch = rows(("A", "2", 3), ("B", "2", 4), ("C", "2", 4))
    report = jobs.merge_clean_orders(table, batch.mapInArrow(counting, batch.schema))
    assert report == {"inserted": 1, "replaced": 1, "months": 1}
    assert {(r["order_id"], r["quantity"]) for r in table.read().collect()} == {("A", 2), ("B", 1), ("C", 2)}
    assert seen.value == 3
