"""Nightly runs that meet late deliveries, stopped runs and rebuilt tables end like a full rebuild."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import clean, facts, scd2
from ledgerlake.operators.changes import apply_changes
from ledgerlake.plans import jobs
from ledgerlake.plans.export import warehouse_sales
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.session import RunContext
from tests.test_jobs import DAY1_FILE, DAY2_FILE, deliveries, order, write_delivery

CTX = RunContext.at(dt.datetime(2024, 2, 3, 2, 0))
DAYS = [dt.date(2024, 2, d) for d in (1, 2, 3, 4)]
TEXT = ["first_name", "last_name", "email", "street", "country", "registration_date", "last_updated", "segment"]


class Night:
    """A lake with made-up deliveries, and the nightly run over it."""

    def __init__(self, spark, folder):
        self.spark, self.landing = spark, os.path.join(folder, "landing")
        self.lake = jobs.LakePaths(os.path.join(folder, "lake"))
        t = dt.datetime(2024, 1, 1)
        self.catalog = spark.createDataFrame(
            [("PROD-1", "Kettle", "Home", "Acme", Decimal("10.00"), Decimal("6.00"), True, t, t, t)],
            "product_id string, product_name string, category string, brand string, list_price decimal(10,2), "
            "cost_price decimal(10,2), is_active boolean, created_at timestamp, updated_at timestamp, extracted_at timestamp",
        )

    def customers(self, day, *cities):
        rows = [(f"CUST-{i}", city, day, dt.datetime(2024, 2, 9)) for i, city in enumerate(cities, 1) if city]
        crm = self.spark.createDataFrame(rows, "customer_id string, city string, snapshot_date date, fetched_at timestamp")
        jobs.land_customer_rows(crm.withColumns({c: F.lit(None).cast("string") for c in TEXT}).withColumn("delivery", F.lit("delta")), self.lake)

    def run(self, day, **options):
        files = os.path.join(self.landing, "*.csv")
        options = {"order_deliveries": deliveries(self.spark), "month_scoped_fact": True, "stable_product_keys": True} | options
        return jobs.nightly_run(self.spark, self.lake, day, files, None, self.catalog, CTX, **options)

    def table(self, name):
        return self.lake.table(self.spark, name).read()

    def check_fact(self):
        orders = clean.clean_orders(jobs.read_raw_orders(self.spark, self.lake), CTX)
        want = facts.build_fact(orders, self.table("gold/dim_customer"), self.table("gold/dim_product"), CTX)
        assert sorted(map(str, self.table("gold/fact_sales").collect())) == sorted(map(str, want.collect()))


@pytest.fixture
def night(spark, scratch):
    night = Night(spark, scratch)
    write_delivery(night.landing, DAY1_FILE, [order("ORD-1"), order("ORD-3", date="2023-11-05 10:00:00", cust="CUST-2")])
    return night


def test_a_late_customer_delivery_corrects_the_history(night):
    night.customers(DAYS[0], "Oslo", "Rome")
    night.run(DAYS[0])
    night.customers(DAYS[2], "Bergen", None, "Lima")
    night.run(DAYS[2])
    before = {(r["customer_id"], r["effective_date"]): r["customer_key"] for r in night.table("gold/dim_customer").collect()}
    night.customers(DAYS[1], "Bergen", "Pisa")
    report = night.run(DAYS[3])["dim_customer"]
    # Bergen now begins a day earlier, so that its later version goes; Pisa is new.
    assert report == {"added": 2, "changed": 2, "removed": 1, "late_deliveries": 1}
    dim = night.table("gold/dim_customer")
    raw = night.spark.read.parquet(night.lake.raw_customers)
    want = scd2.rebuild_history(clean.clean_customers(raw, CTX, per_snapshot=True), CTX)
    assert sorted(map(str, dim.drop("customer_key").collect())) == sorted(map(str, want.drop("customer_key").collect()))
    keys = {(r["customer_id"], r["effective_date"]): r["customer_key"] for r in dim.collect()}
    assert all(keys[version] == key for version, key in before.items() if version in keys)
    assert len(set(keys.values())) == len(keys) and not (set(keys.values()) - set(before.values())) & set(range(max(before.values())))
    night.check_fact()
    assert jobs.pending_customer_dates(night.spark, night.lake, DAYS[3]) == []


def test_a_stop_between_dimension_and_fact_leaves_no_old_keys(night, monkeypatch):
    night.customers(DAYS[0], "Oslo", "Rome")
    night.run(DAYS[0])
    night.customers(DAYS[1], "Bergen")
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "refresh_fact_months", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            night.run(DAYS[1])
    night.run(DAYS[1])
    night.check_fact()


def test_a_rebuilt_clean_table_loses_no_orders(night):
    night.run(DAYS[0])
    assert night.table("gold/fact_sales").where("customer_key = -1").count() == 2
    night.customers(DAYS[1], "Oslo")
    write_delivery(night.landing, DAY2_FILE, [order("ORD-2")])
    jobs.land_order_files(night.spark, os.path.join(night.landing, "*.csv"), night.lake, deliveries(night.spark))
    jobs.rebuild_silver_orders(night.spark, night.lake, CTX)
    night.run(DAYS[1])
    assert night.table("gold/fact_sales").count() == 3
    night.check_fact()


class Recorder:
    """Stands for a database connection: keeps the statements of finished transactions."""

    def __init__(self, fail_on=None):
        self.open, self.done, self.fail_on = [], [], fail_on

    def setAutoCommit(self, on):
        assert on is False

    def createStatement(self):
        return self

    def executeUpdate(self, sql):
        if self.fail_on and self.fail_on in sql:
            raise RuntimeError("refused")
        self.open.append(sql)
        return 5

    def commit(self):
        self.done, self.open = [*self.done, self.open], []

    def rollback(self):
        self.open = []

    def close(self):
        self.closed = True


class RecordedWarehouse(Warehouse):
    def __init__(self, spark, fail_on=None):
        super().__init__(spark, "jdbc:made-up")
        self.fail_on, self.staged = fail_on, {}

    def connect(self):
        self.connection = Recorder(self.fail_on)
        return self.connection

    def stage(self, df, table):
        self.staged[table.split(".")[1].split("_load_")[0]] = df.cache()


def test_warehouse_takes_all_tables_over_in_one_transaction(night):
    night.customers(DAYS[0], "Oslo", "Rome")
    warehouse = RecordedWarehouse(night.spark)
    report = night.run(DAYS[0], warehouse=warehouse)["warehouse"]
    assert report == {"dim_date": 5, "dim_customer": 5, "dim_product": 5, "fact_sales": 5, "withheld": 0}
    load, cleanup = warehouse.connection.done
    assert [s.split(" (")[0].split(" SELECT")[0] for s in load] == [
        *(f"DELETE FROM gold.{t}" for t in ("fact_sales", "dim_customer", "dim_product")),
        *(f"INSERT INTO gold.{t}" for t in ("dim_date", "dim_customer", "dim_product", "fact_sales")),
    ]
    assert load[3].endswith("ON CONFLICT (date_key) DO NOTHING") and "sale_key" not in load[-1]
    assert len(cleanup) == 4 and all(s.startswith("DROP TABLE IF EXISTS gold.") and "_load_" in s for s in cleanup)
    held = warehouse_sales(night.table("gold/fact_sales")).drop("created_at", "batch_id").cache()
    assert held.count() == 2

    # The next load sends what changed: one order is new, and one customer has a new current version.
    write_delivery(night.landing, DAY2_FILE, [order("ORD-2", cust="CUST-2")])
    night.customers(DAYS[1], "Bergen")
    warehouse = RecordedWarehouse(night.spark)
    report = night.run(DAYS[1], warehouse=warehouse)["warehouse"]
    assert {"fact_sales insert", "fact_sales update", "fact_sales delete", "dim_customer"} < set(report)
    changes = warehouse.staged["fact_sales"]
    assert {(r["order_id"], r["change"]) for r in changes.collect()} == {("ORD-1", "update"), ("ORD-2", "insert")}
    now = warehouse_sales(night.table("gold/fact_sales")).drop("created_at", "batch_id")
    assert set(map(tuple, apply_changes(held, changes, "order_id").select(now.columns).collect())) == set(map(tuple, now.collect()))
    assert {r["change"] for r in warehouse.staged["dim_customer"].collect()} == {"insert", "update"}
    assert warehouse.staged["dim_product"].isEmpty() and warehouse.staged["dim_date"].isEmpty()

    warehouse = RecordedWarehouse(night.spark)
    night.run(DAYS[2], warehouse=warehouse)
    assert all(df.isEmpty() for df in warehouse.staged.values())


def test_a_refused_load_changes_nothing(night):
    night.customers(DAYS[0], "Oslo")
    night.run(DAYS[0])
    warehouse = RecordedWarehouse(night.spark, fail_on="INSERT INTO gold.fact_sales")
    with pytest.raises(RuntimeError, match="refused"):
        jobs.export_to_warehouse(night.spark, night.lake, warehouse)
    assert [s for s in sum(warehouse.connection.done, []) if not s.startswith("DROP")] == []
    assert jobs.read_or_none(night.spark, night.lake.path("runs", "warehouse_loads")) is None


def test_holidays_entered_by_hand_survive(night):
    days = night.lake.table(night.spark, "gold/dim_date")
    assert jobs.refresh_calendar(night.spark, night.lake) == {"added": 4018}
    marked = days.read().where("year < 2030").withColumn("is_holiday", F.col("date_key") == 20241225)
    days.commit(marked)
    assert jobs.refresh_calendar(night.spark, night.lake) == {"added": 365}
    assert [r["date_key"] for r in days.read().where("is_holiday").collect()] == [20241225]
    assert jobs.refresh_calendar(night.spark, night.lake) == {"added": 0}
