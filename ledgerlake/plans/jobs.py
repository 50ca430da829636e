"""Jobs that land deliveries and maintain the lake's tables on storage.

Layout under a lake root::

    raw/orders/_ingestion_date=<d>/_file_name=<f>/            valid order rows
    raw/orders_rejected/_ingestion_date=<d>/_file_name=<f>/   dead-letter rows with a reason
    raw/orders_landed/_file_name=<f>/                          one row per landed delivery
    raw/customers/_ingestion_date=<d>/                         CRM deliveries
    raw/products/                                              product extracts (full refresh)
    silver/orders, gold/fact_sales                             snapshot tables by order_year, order_month
    silver/customers, silver/products, gold/dim_*              snapshot tables

Raw writes replace exactly the partitions of the deliveries being landed
(dynamic partition overwrite), so landing a delivery again, or after a run
that stopped part-way, leaves each delivery in the table once; staging files
of a failed write never become visible. A delivery is recorded as landed
only after both of its outputs are written. Clean and modelled tables are
snapshot tables: a job reads the current snapshot and commits a new one, so
it never overwrites what it reads.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import strip
from ledgerlake.operators import clean, facts, lineage, quality, scd2
from ledgerlake.operators.clean import latest_per_key
from ledgerlake.operators.changes import table_changes
from ledgerlake.operators.dimensions import (
    date_dimension,
    insert_missing_dates,
    merge_product_dimension,
    product_dimension,
)
from ledgerlake.operators.upsert import refresh_fact, upsert_latest
from ledgerlake.plans import reports
from ledgerlake.plans.export import (
    export_dim_customer,
    export_dim_product,
    export_fact_rows,
    sales_changes,
    warehouse_sales,
    write_parquet,
)
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import CORRUPT_RECORD_COLUMN, CUSTOMER_FIELDS, ORDER_FIELDS, SILVER_CUSTOMER_COLUMNS
from ledgerlake.functions.parsing import yyyymmdd_to_date
from ledgerlake.session import RunContext, configure
from ledgerlake.sources.deliveries import read_customer_json, read_order_csv
from ledgerlake.sources.snapshots import SnapshotTable

MONTH = ["order_year", "order_month"]
# The dimensions that the fact takes its keys from, as they are before their first delivery.
NO_DIMENSION = {
    "gold/dim_customer": (
        "customer_key bigint, customer_id string, effective_date date, expiry_date date, is_current boolean, version int"
    ),
    "gold/dim_product": "product_key bigint, product_id string",
}
FACT_DIMENSIONS = tuple(NO_DIMENSION)
RAW_ORDER_COLUMNS = [
    *ORDER_FIELDS, "_source_system", "_ingested_at", "_ingestion_date", "_file_name", "_batch_id", "_row_hash",
]
CORRUPT_REASON = "corrupt_record"
# The delivery log has one row per delivered file; below this size it is broadcast to the parsed rows.
DELIVERY_LOG_BROADCAST_MAX_ROWS = 1_000_000
# Up to so many landed files are left out of a landing before they are opened; beyond, their rows are dropped after parsing.
SKIPPED_FILES_MAX = 10_000
# Order ids of a merged batch are broadcast below this row count (some tens of MB); a larger batch is shuffled.
MERGE_BROADCAST_MAX_ROWS = 1_000_000


@dataclass(frozen=True)
class LakePaths:
    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_orders(self) -> str:
        return self.path("raw", "orders")

    @property
    def raw_orders_rejected(self) -> str:
        return self.path("raw", "orders_rejected")

    @property
    def raw_orders_landed(self) -> str:
        return self.path("raw", "orders_landed")

    @property
    def raw_customers(self) -> str:
        return self.path("raw", "customers")

    @property
    def raw_products(self) -> str:
        return self.path("raw", "products")

    def table(self, spark: SparkSession, name: str) -> SnapshotTable:
        partitioned = name in ("silver/orders", "gold/fact_sales")
        return SnapshotTable(spark, self.path(*name.split("/")), MONTH if partitioned else ())


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None only when the path does not exist; other errors propagate."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return None
        raise


# Raw layer -------------------------------------------------------------------------


def tag_order_records(parsed: DataFrame, deliveries: DataFrame | None = None) -> DataFrame:
    """Parsed export records with lineage and a reject reason (NULL when valid).

    A record without exactly nine fields is rejected as ``corrupt_record``
    before any other rule. ``deliveries`` (file_name, delivered_at) is the
    delivery log; without it a file's modification time is its landing time.
    """
    if deliveries is not None:
        log = facts.bounded_broadcast(
            deliveries.select("file_name", F.col("delivered_at").alias("_logged_at")), DELIVERY_LOG_BROADCAST_MAX_ROWS
        )
        parsed = parsed.join(log, "file_name", "left")
        delivered = F.coalesce(F.col("_logged_at"), F.col("file_modified_at"))
    else:
        delivered = F.col("file_modified_at")
    rows = parsed.withColumns(
        {"delivered_at": delivered.cast("timestamp"), "_corrupt": F.col(CORRUPT_RECORD_COLUMN).isNotNull()}
    )
    stamped = lineage.stamp_order_rows(rows, extra=["_corrupt"])
    reason = F.when(F.col("_corrupt"), F.lit(CORRUPT_REASON)).otherwise(quality.order_reject_reason())
    return stamped.withColumn("reason", reason).drop("_corrupt")


def delivery_records(tagged: DataFrame) -> DataFrame:
    """One row per delivered file: landing time, rows, valid, rejected and corrupt rows, distinct order ids."""
    return tagged.groupBy("_file_name").agg(
        yyyymmdd_to_date(F.first("_file_name")).alias("export_date"),
        F.min("_ingested_at").alias("delivered_at"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("valid_rows"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected_rows"),
        F.count_if(F.col("reason") == CORRUPT_REASON).cast("bigint").alias("corrupt_rows"),
        F.count_distinct(strip("order_id")).cast("bigint").alias("order_ids"),
    )


def read_delivery_records(spark: SparkSession, lake: LakePaths) -> DataFrame:
    return spark.read.parquet(lake.raw_orders_landed).select(
        F.col("_file_name").alias("file_name"), "export_date", "delivered_at", "rows", "valid_rows",
        "rejected_rows", "order_ids",
    )


def write_landed(
    tagged: DataFrame, lake: LakePaths, inspect: Callable[[DataFrame], None] | None = None
) -> dict[str, int]:
    """Write valid rows, rejects and the per-delivery records; returns the load report.

    ``inspect`` is called with the delivery records once everything is written.
    """
    tagged = tagged.persist(StorageLevel.MEMORY_AND_DISK)
    # Each delivery has its own record file: the records are few bytes but many files, so all cores write them.
    records = delivery_records(tagged).repartition(tagged.sparkSession.sparkContext.defaultParallelism, "_file_name").persist()
    try:
        valid = tagged.where(F.col("reason").isNull()).select(*RAW_ORDER_COLUMNS)
        rejected = tagged.where(F.col("reason").isNotNull()).select(*RAW_ORDER_COLUMNS, "reason")
        overwrite_partitions(valid, lake.raw_orders, ["_ingestion_date", "_file_name"])
        overwrite_partitions(rejected, lake.raw_orders_rejected, ["_ingestion_date", "_file_name"])
        overwrite_partitions(records, lake.raw_orders_landed, ["_file_name"])
        if inspect is not None:
            inspect(records)
        report = records.agg(
            F.sum("rows").alias("read"),
            F.sum("valid_rows").alias("valid"),
            F.sum("rejected_rows").alias("rejected"),
            F.sum("corrupt_rows").alias("corrupt"),
            F.count(F.lit(1)).alias("deliveries"),
        ).first()
        return {k: int(report[k] or 0) for k in ("read", "valid", "rejected", "corrupt", "deliveries")}
    finally:
        records.unpersist()
        tagged.unpersist()


def land_order_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    lake: LakePaths,
    deliveries: DataFrame | None = None,
    skip_landed: bool = True,
) -> dict[str, int]:
    """Land order export files (a glob or list): valid rows to the raw table, rejects to the dead-letter table.

    Deliveries already recorded as landed are skipped with ``skip_landed``,
    otherwise replaced; a delivery whose earlier run stopped part-way is not
    recorded and is landed again, replacing its partial output.
    """
    configure(spark)
    parsed = read_order_csv(spark, paths)
    done = read_or_none(spark, lake.raw_orders_landed)
    if skip_landed and done is not None:
        parsed = without_landed(parsed, done.select(F.col("_file_name").alias("file_name")))
    return write_landed(tag_order_records(parsed, deliveries), lake)


def without_landed(parsed: DataFrame, landed: DataFrame) -> DataFrame:
    """Records of the files that are not among the ``landed`` ones, which are not even opened.

    A landing folder keeps its old files, so a run would otherwise parse the
    whole history again every night.
    """
    names = [r["file_name"] for r in landed.limit(SKIPPED_FILES_MAX + 1).collect()]
    if len(names) <= SKIPPED_FILES_MAX:
        return parsed.where(~F.col("file_name").isin(names)) if names else parsed
    return parsed.join(facts.bounded_broadcast(landed, DELIVERY_LOG_BROADCAST_MAX_ROWS), "file_name", "left_anti")


def _as_landed(spark: SparkSession, lake: LakePaths, rows: DataFrame) -> DataFrame:
    """Rows of each file's recorded landing only.

    What a stopped run left, or an earlier upload of a file since replaced,
    may lie in partitions of another date; it has no record and is passed over.
    """
    landed = spark.read.parquet(lake.raw_orders_landed).select("_file_name", F.col("delivered_at").alias("_ingested_at"))
    log = facts.bounded_broadcast(landed, DELIVERY_LOG_BROADCAST_MAX_ROWS)
    return rows.join(log, ["_file_name", "_ingested_at"], "left_semi")


def read_raw_orders(spark: SparkSession, lake: LakePaths) -> DataFrame:
    return _as_landed(spark, lake, spark.read.parquet(lake.raw_orders)).select(*RAW_ORDER_COLUMNS)


def read_rejected_orders(spark: SparkSession, lake: LakePaths) -> DataFrame:
    rejected = spark.read.parquet(lake.raw_orders_rejected)
    return _as_landed(spark, lake, rejected).select(*RAW_ORDER_COLUMNS, "reason")


def land_customer_files(
    spark: SparkSession, folder: str, lake: LakePaths, deliveries: DataFrame | None = None
) -> int:
    """Land CRM JSON deliveries (``snapshot_date=<d>/`` folders); each date replaces its own partition.

    ``deliveries`` (snapshot_date, delivery, fetched_at) is the delivery log;
    without it a delivery counts as a delta fetched at its file's time.
    """
    configure(spark)
    rows = read_customer_json(spark, folder).withColumn("_mtime", F.col("_metadata.file_modification_time"))
    if deliveries is not None:
        rows = rows.join(F.broadcast(deliveries), "snapshot_date", "left")
    else:
        rows = rows.withColumns({"delivery": F.lit(None).cast("string"), "fetched_at": F.lit(None).cast("timestamp")})
    rows = rows.withColumns(
        {
            "delivery": F.coalesce(F.col("delivery"), F.lit("delta")),
            "fetched_at": F.coalesce(F.col("fetched_at"), F.col("_mtime")),
        }
    )
    return land_customer_rows(rows, lake)


def land_customer_rows(rows: DataFrame, lake: LakePaths) -> int:
    landed = lineage.stamp_customer_rows(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        overwrite_partitions(landed, lake.raw_customers, ["_ingestion_date"])
        return landed.count()
    finally:
        landed.unpersist()


def unlanded_customer_rows(stamped: DataFrame, landed: DataFrame) -> DataFrame:
    """Stamped CRM rows that the landed rows of their delivery date do not hold yet."""
    record = F.sha2(F.to_json(F.struct("_ingestion_date", *CUSTOMER_FIELDS)), 256)
    dates = stamped.select("_ingestion_date").distinct()
    held = landed.join(F.broadcast(dates), "_ingestion_date", "left_semi").select(record.alias("_record"))
    return stamped.withColumn("_record", record).join(held, "_record", "left_anti").drop("_record")


def add_customer_rows(spark: SparkSession, rows: DataFrame, lake: LakePaths) -> None:
    """Land CRM rows beside those their delivery date already holds, for deliveries that arrive in parts.

    Landing a part again adds nothing.
    """
    fresh = lineage.stamp_customer_rows(rows)
    landed = read_or_none(spark, lake.raw_customers)
    if landed is not None:
        fresh = unlanded_customer_rows(fresh, landed)
    fresh.write.mode("append").partitionBy("_ingestion_date").parquet(lake.raw_customers)


def land_products(catalog: DataFrame, lake: LakePaths) -> int:
    """Full refresh of the raw product table from the product database extract."""
    landed = lineage.stamp_product_rows(catalog)
    landed.write.mode("overwrite").parquet(lake.raw_products)
    return landed.sparkSession.read.parquet(lake.raw_products).count()


def gate_raw_orders(spark: SparkSession, lake: LakePaths) -> dict[str, int]:
    """Raise QualityGateError unless the raw orders are non-empty with no NULL order id."""
    if read_or_none(spark, lake.raw_orders) is None or read_or_none(spark, lake.raw_orders_landed) is None:
        raise quality.QualityGateError("quality gate failed: not_empty (no raw orders table)")
    return quality.enforce_gate(quality.raw_orders_gate(read_raw_orders(spark, lake)))


# Clean layer ---------------------------------------------------------------------------


def pending_deliveries(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """Landed order deliveries (_file_name, delivered_at) that no finished run has carried into the fact yet.

    A night without a run, or a run that stopped half-way, leaves its
    deliveries pending for the next one, whatever their dates are.
    """
    landed = spark.read.parquet(lake.raw_orders_landed).select("_file_name", "delivered_at")
    done = read_or_none(spark, lake.path("runs", "merged_orders"))
    return landed if done is None else landed.join(done, ["_file_name", "delivered_at"], "left_anti")


def mark_merged(lake: LakePaths, deliveries: DataFrame) -> None:
    deliveries.write.mode("append").parquet(lake.path("runs", "merged_orders"))


def applied_customer_dates(table: SnapshotTable, landed: Sequence[dt.date]) -> set[dt.date]:
    """Dates of the CRM deliveries that the customer dimension holds.

    Each snapshot lists them. One without a list was written by jobs that only
    ever went forward, and holds what was landed up to its run date.
    """
    props = table.props() if table.exists() else {}
    if "applied" in props:
        return {dt.date.fromisoformat(d) for d in props["applied"].split(",") if d}
    return {d for d in landed if d.isoformat() <= props.get("run_date", "")}


def pending_customer_dates(spark: SparkSession, lake: LakePaths, run_date: dt.date) -> list[dt.date]:
    """Dates of landed CRM deliveries up to the run date that the customer dimension does not hold yet, in order."""
    raw = read_or_none(spark, lake.raw_customers)
    if raw is None:
        return []
    landed = [r[0] for r in raw.select("_ingestion_date").distinct().collect()]
    applied = applied_customer_dates(lake.table(spark, "gold/dim_customer"), landed)
    return sorted(d for d in landed if d <= run_date and d not in applied)


def rebuild_silver_orders(spark: SparkSession, lake: LakePaths, ctx: RunContext) -> dict[str, int]:
    """Full rebuild of the clean order table as a new snapshot."""
    raw = read_raw_orders(spark, lake)
    silver = clean.clean_orders(raw, ctx)
    lake.table(spark, "silver/orders").commit(silver, props={"batch_id": ctx.batch_id})
    read = raw.count()
    written = lake.table(spark, "silver/orders").read().count()
    return {"read": read, "written": written, "dropped": read - written}


def merge_clean_orders(table: SnapshotTable, batch: DataFrame, props: dict[str, str] | None = None) -> dict[str, int]:
    """Merge clean order rows into a clean order table, rewriting only the months touched or vacated.

    Per order id the later delivery wins (ties by row hash), so rows that
    arrive out of order never replace a newer version, and merging the same
    rows again changes nothing.
    """
    batch = latest_per_key(batch, ["order_id"], clean.order_version_order()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not table.exists():
            table.commit(batch, props=props)
            return {"inserted": batch.count(), "replaced": 0, "months": -1}
        return _merge_into_months(table, batch, props)
    finally:
        batch.unpersist()


def _merge_into_months(table: SnapshotTable, batch: DataFrame, props: dict[str, str] | None) -> dict[str, int]:
    """Put the batch's newer versions in place of the table's; both hold an order id once.

    The batch is small beside the table: its ids go to the table's rows, which
    stay where they are.
    """
    existing = table.read()
    ids = facts.bounded_broadcast(batch.select("order_id"), MERGE_BROADCAST_MAX_ROWS)
    old_months = existing.join(ids, "order_id", "left_semi").select(*MONTH)
    months = old_months.unionByName(batch.select(*MONTH)).distinct().persist()
    flag = F.broadcast(months.select(*[F.col(c).alias("_m_" + c) for c in MONTH]))
    on = F.col("order_year").eqNullSafe(F.col("_m_order_year")) & F.col("order_month").eqNullSafe(
        F.col("_m_order_month")
    )
    scope = existing.join(flag, on, "left_semi")
    version = F.struct("_ingested_at", "_row_hash")
    held = scope.join(ids, "order_id", "left_semi").select("order_id", version.alias("_held"))
    newer = F.col("_held").isNull() | (version >= F.col("_held"))
    won = batch.join(held, "order_id", "left").where(newer).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        replaced = facts.bounded_broadcast(won.where("_held is not null").select("order_id"), MERGE_BROADCAST_MAX_ROWS)
        merged = scope.join(replaced, "order_id", "left_anti").unionByName(won.drop("_held"))
        table.commit(merged.select(*existing.columns), replace=months, props=props)
        stats = won.agg(
            F.count_if(F.col("_held").isNull()).alias("inserted"), F.count_if(F.col("_held").isNotNull()).alias("replaced")
        ).first()
        return {"inserted": int(stats["inserted"]), "replaced": int(stats["replaced"]), "months": months.count()}
    finally:
        won.unpersist()
        months.unpersist()


def merge_silver_orders(spark: SparkSession, lake: LakePaths, day: dt.date, ctx: RunContext) -> dict[str, int]:
    """Merge the orders landed on ``day`` into the clean table, rewriting only the months touched or vacated."""
    raw = read_raw_orders(spark, lake).where(F.col("_ingestion_date") == F.lit(day))
    return merge_clean_orders(lake.table(spark, "silver/orders"), clean.clean_orders(raw, ctx), {"day": day.isoformat()})


def raw_customers_on(spark: SparkSession, lake: LakePaths, day: dt.date) -> DataFrame:
    """One CRM delivery, read from its own raw partition only."""
    return spark.read.parquet(lake.raw_customers).where(F.col("_ingestion_date") == F.lit(day))


def rebuild_silver_customers(spark: SparkSession, lake: LakePaths, ctx: RunContext) -> dict[str, int]:
    raw = spark.read.parquet(lake.raw_customers)
    lake.table(spark, "silver/customers").commit(clean.clean_customers(raw, ctx))
    read, written = raw.count(), lake.table(spark, "silver/customers").read().count()
    return {"read": read, "written": written, "dropped": read - written}


def upsert_silver_customers(spark: SparkSession, lake: LakePaths, day: dt.date, ctx: RunContext) -> dict[str, int]:
    """Merge one CRM delivery into the clean customer table; the latest record per customer wins."""
    table = lake.table(spark, "silver/customers")
    incoming = clean.clean_customers(raw_customers_on(spark, lake, day), ctx)
    if not table.exists():
        table.commit(incoming, props={"day": day.isoformat()})
        return {"inserted": table.read().count(), "replaced": 0}
    merged, stats = upsert_latest(
        table.read(),
        incoming,
        key="customer_id",
        order=clean.customer_version_order(full=False),
        columns=SILVER_CUSTOMER_COLUMNS,
        prefer_incoming_on_tie=False,
    )
    s = stats.first()
    table.commit(merged, props={"day": day.isoformat()})
    return {"inserted": int(s["inserted"]), "replaced": int(s["replaced"])}


def rebuild_silver_products(spark: SparkSession, lake: LakePaths) -> int:
    table = lake.table(spark, "silver/products")
    table.commit(clean.clean_products(spark.read.parquet(lake.raw_products)))
    return table.read().count()


# Modelled layer --------------------------------------------------------------------------


def merge_customer_dimension(
    spark: SparkSession,
    lake: LakePaths,
    day: dt.date,
    ctx: RunContext,
    overwrite_names: bool = False,
    expire_missing: bool = False,
    props: dict[str, str] | None = None,
) -> dict[str, int]:
    """Apply the CRM delivery of ``day`` to the customer dimension (first load when there is none)."""
    table = lake.table(spark, "gold/dim_customer")
    commit_props = {**_with_applied(spark, lake, table, [day]), **(props or {})}
    raw_day = raw_customers_on(spark, lake, day)
    incoming = clean.clean_customers(raw_day, ctx)
    full = raw_day.where(F.col("delivery") == "full").limit(1).count() > 0
    if not table.exists():
        dim = scd2.initial_dimension(incoming, day, ctx)
        table.commit(dim, props=commit_props)
        n = table.read().count()
        return {"new": n, "changed": 0, "unchanged": 0, "rows": n}
    dim, profile = scd2.merge_dimension(
        table.read(), incoming, day, ctx, overwrite_names=overwrite_names,
        expire_missing=expire_missing, full_delivery=full,
    )
    counts = {r["change"]: int(r["customers"]) for r in profile.collect()}
    table.commit(dim, props=commit_props)
    out = {k: counts.get(k, 0) for k in (scd2.NEW, scd2.CHANGED, scd2.UNCHANGED)}
    out["rows"] = table.read().count()
    return out


def _with_applied(spark: SparkSession, lake: LakePaths, table: SnapshotTable, days: Sequence[dt.date]) -> dict[str, str]:
    """Properties of a dimension snapshot that adds the deliveries of ``days``."""
    landed = spark.read.parquet(lake.raw_customers).select("_ingestion_date").distinct().collect()
    applied = applied_customer_dates(table, [r[0] for r in landed]) | set(days)
    return {"run_date": max(applied).isoformat(), "applied": ",".join(sorted(d.isoformat() for d in applied))}


def apply_customer_deliveries(
    spark: SparkSession, lake: LakePaths, days: Sequence[dt.date], ctx: RunContext
) -> dict[str, int]:
    """Apply landed CRM deliveries to the customer dimension, late ones as if they had come in time.

    Returns the versions added, changed and removed.
    """
    table = lake.table(spark, "gold/dim_customer")
    last = table.props().get("run_date", "") if table.exists() else ""
    late = [d for d in days if d.isoformat() <= last]
    before = table.read() if table.exists() else None
    if late:
        props = _with_applied(spark, lake, table, late)
        held = [dt.date.fromisoformat(d) for d in props["applied"].split(",") if d >= late[0].isoformat()]
        raw = spark.read.parquet(lake.raw_customers).where(F.col("_ingestion_date").isin(held))
        daily = clean.clean_customers(raw, ctx, per_snapshot=True)
        table.commit(scd2.apply_late_deliveries(before, daily, ctx), props=props)
    for day in days:
        if day not in late:
            merge_customer_dimension(spark, lake, day, ctx)
    now = table.read()
    changes = table_changes(now.limit(0) if before is None else before, now.drop("_updated_at"), "customer_key")
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    report = {name: counts.get(kind, 0) for name, kind in (("added", "insert"), ("changed", "update"), ("removed", "delete"))}
    return {**report, "late_deliveries": len(late)}


def replay_customer_history(
    spark: SparkSession, lake: LakePaths, ctx: RunContext, stop_after: int | None = None, **options
) -> list[dt.date]:
    """Apply every landed CRM delivery after the last applied date, in date order.

    Each date commits its own snapshot with the run date recorded, so a
    stopped replay resumes at the first date not yet applied. Returns the
    dates applied by this call.
    """
    table = lake.table(spark, "gold/dim_customer")
    last = table.props().get("run_date")
    dates_df = spark.read.parquet(lake.raw_customers).select("_ingestion_date").distinct()
    if last:
        dates_df = dates_df.where(F.col("_ingestion_date") > F.lit(dt.date.fromisoformat(last)))
    dates = sorted(r[0] for r in dates_df.collect())
    applied = []
    for d in dates[: stop_after if stop_after is not None else len(dates)]:
        merge_customer_dimension(spark, lake, d, ctx, **options)
        applied.append(d)
    return applied


def rebuild_product_dimension(spark: SparkSession, lake: LakePaths) -> int:
    table = lake.table(spark, "gold/dim_product")
    table.commit(product_dimension(lake.table(spark, "silver/products").read()))
    return table.read().count()


def merge_product_dimension_job(spark: SparkSession, lake: LakePaths) -> dict[str, int]:
    """Type-1 update of the product dimension from the clean products, keeping every existing key.

    Reads the current snapshot and commits a new one; new products are
    numbered after the largest existing key.
    """
    table = lake.table(spark, "gold/dim_product")
    incoming = lake.table(spark, "silver/products").read()
    if not table.exists():
        table.commit(product_dimension(incoming))
    else:
        table.commit(merge_product_dimension(table.read(), incoming))
    return {"rows": table.read().count()}


def read_dimension(spark: SparkSession, lake: LakePaths, name: str, seq: int | None = None) -> DataFrame:
    """A snapshot of a dimension, by default the latest; without any, what the fact needs of it, with no rows."""
    table = lake.table(spark, name)
    if seq == 0 or not table.exists():
        return spark.createDataFrame([], NO_DIMENSION[name])
    return table.read(seq)


def dimension_snapshots(spark: SparkSession, lake: LakePaths) -> dict[str, str]:
    """Numbers of the dimension snapshots that a fact built now reads."""
    return {name: str(lake.table(spark, name).latest_seq()) for name in FACT_DIMENSIONS}


def refresh_fact_months(
    spark: SparkSession,
    lake: LakePaths,
    day: dt.date,
    ctx: RunContext,
    landed: DataFrame | None = None,
) -> dict[str, int]:
    """Rebuild only the fact months touched by the orders landed on ``day`` or by re-keyed customers and products.

    ``landed`` gives the raw orders to refresh for instead of those of ``day``.
    Each fact snapshot records the dimension snapshots it was built from, and
    keys are compared with those, whatever runs have stopped in between. A fact
    without that record is rebuilt.
    """
    table = lake.table(spark, "gold/fact_sales")
    used = table.props() if table.exists() else {}
    if not all(name in used for name in FACT_DIMENSIONS):
        return rebuild_fact(spark, lake, ctx)
    dim_customer_before, dim_product_before = (read_dimension(spark, lake, name, int(used[name])) for name in FACT_DIMENSIONS)
    built_from = dimension_snapshots(spark, lake)
    silver = lake.table(spark, "silver/orders").read()
    dim_c, dim_p = (read_dimension(spark, lake, name) for name in FACT_DIMENSIONS)
    if landed is None:
        landed = read_raw_orders(spark, lake).where(F.col("_ingestion_date") == F.lit(day))
    touched = landed.select(strip("order_id").alias("order_id"))
    refreshed, months = refresh_fact(
        table.read(), silver, dim_customer_before, dim_c, dim_product_before, dim_p, touched, ctx
    )
    months = months.checkpoint()
    flag = F.broadcast(months.select(*[F.col(c).alias("_m_" + c) for c in MONTH]))
    on = F.col("order_year").eqNullSafe(F.col("_m_order_year")) & F.col("order_month").eqNullSafe(
        F.col("_m_order_month")
    )
    rebuilt_months = refreshed.join(flag, on, "left_semi")
    table.commit(rebuilt_months, replace=months, props={"day": day.isoformat(), "batch_id": ctx.batch_id, **built_from})
    return {"months": months.count(), "rows": table.read().count()}


def rebuild_fact(spark: SparkSession, lake: LakePaths, ctx: RunContext) -> dict[str, int]:
    """Full rebuild of the sales fact from the current clean orders and dimensions."""
    built_from = dimension_snapshots(spark, lake)
    dimensions = (read_dimension(spark, lake, name) for name in FACT_DIMENSIONS)
    fact = facts.build_fact(lake.table(spark, "silver/orders").read(), *dimensions, ctx)
    table = lake.table(spark, "gold/fact_sales")
    table.commit(fact, props={"batch_id": ctx.batch_id, **built_from})
    r = table.read().agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("customer_key") == -1).alias("unknown_customer"),
        F.count_if(F.col("product_key") == -1).alias("unknown_product"),
    ).first()
    return {k: int(r[k]) for k in ("rows", "unknown_customer", "unknown_product")}


def refresh_calendar(spark: SparkSession, lake: LakePaths) -> dict[str, int]:
    """Add missing days to the stored calendar; days it has stay as they are, holidays entered by hand included."""
    table = lake.table(spark, "gold/dim_date")
    days = date_dimension(spark)
    before = table.read().count() if table.exists() else 0
    if table.exists():
        days = insert_missing_dates(table.read(), days)
    added = days.count() - before
    if added:
        table.commit(days)
    return {"added": added}


def export_tables(spark: SparkSession, lake: LakePaths) -> dict[str, DataFrame]:
    """The warehouse's tables without sale keys, dimensions first."""
    return {
        "dim_date": lake.table(spark, "gold/dim_date").read(),
        "dim_customer": export_dim_customer(lake.table(spark, "gold/dim_customer").read()),
        "dim_product": export_dim_product(lake.table(spark, "gold/dim_product").read()),
        "fact_sales": warehouse_sales(lake.table(spark, "gold/fact_sales").read()),
    }


def withheld_rows(spark: SparkSession, lake: LakePaths) -> int:
    return lake.table(spark, "gold/fact_sales").read().where(F.col("date_key").isNull()).count()


def export_to_path(spark: SparkSession, lake: LakePaths, path: str) -> dict[str, int]:
    """Write the warehouse's tables as Parquet; rows without a date key are withheld and counted."""
    refresh_calendar(spark, lake)
    fact = export_fact_rows(lake.table(spark, "gold/fact_sales").read())
    counts = write_parquet({**export_tables(spark, lake), "fact_sales": fact}, path)
    return {**counts, "withheld": withheld_rows(spark, lake)}


def export_to_warehouse(
    spark: SparkSession, lake: LakePaths, warehouse: Warehouse, changes_only: bool = False
) -> dict[str, int]:
    """Load the serving warehouse in one transaction; rows without a date key are withheld and counted.

    With ``changes_only`` only what changed since this warehouse's last load is
    compared and sent: months whose files are the same are not read. It needs
    product keys that never change. The snapshots a load was made from are
    recorded after it; a load repeated for want of that record changes nothing.
    """
    refresh_calendar(spark, lake)
    names = ("gold/dim_date", *FACT_DIMENSIONS, "gold/fact_sales")
    loaded = {name: lake.table(spark, name).latest_seq() for name in names}
    log = lake.path("runs", "warehouse_loads")
    done = read_or_none(spark, log) if changes_only else None
    last = done and done.where(F.col("warehouse") == warehouse.url).orderBy(F.desc("load")).first()
    if last:
        counts = warehouse.apply(_warehouse_changes(spark, lake, last["snapshots"]))
    else:
        counts = warehouse.replace(export_tables(spark, lake))
    record = [(warehouse.url, dt.datetime.now(dt.timezone.utc), loaded)]
    spark.createDataFrame(record, "warehouse string, load timestamp, snapshots map<string, int>").write.mode("append").parquet(log)
    return {**counts, "withheld": withheld_rows(spark, lake)}


def _warehouse_changes(spark: SparkSession, lake: LakePaths, loaded: dict[str, int]) -> dict[str, DataFrame]:
    """Change sets between the snapshots of the last load and the current ones."""
    views = {
        "gold/dim_date": (lambda days: days, "date_key"),
        "gold/dim_customer": (export_dim_customer, "customer_key"),
        "gold/dim_product": (export_dim_product, "product_key"),
    }
    changes = {}
    for name, (view, key) in views.items():
        old, new = lake.table(spark, name).changed_since(loaded[name])
        changes[name.split("/")[1]] = table_changes(view(old), view(new), key)
    return {**changes, "fact_sales": sales_changes(*lake.table(spark, "gold/fact_sales").changed_since(loaded["gold/fact_sales"]))}


def nightly_run(
    spark: SparkSession,
    lake: LakePaths,
    run_date: dt.date,
    order_files: str | Sequence[str],
    customer_folder: str | None,
    catalog: DataFrame,
    ctx: RunContext,
    order_deliveries: DataFrame | None = None,
    customer_deliveries: DataFrame | None = None,
    warehouse_path: str | None = None,
    warehouse: Warehouse | None = None,
    stable_product_keys: bool = False,
    month_scoped_fact: bool = False,
) -> dict[str, dict[str, int]]:
    """The scheduled run: land all feeds, gate, clean, merge dimensions, rebuild the fact, export, report.

    A failed gate raises before anything downstream of landing runs. With
    ``stable_product_keys`` existing product keys never change (new products
    follow the largest key); with ``month_scoped_fact`` only the fact months
    touched by the new orders or by re-keyed customers and products are
    rebuilt. Orders and CRM deliveries that earlier nights left behind are
    carried along, and a CRM delivery that comes after later-dated ones
    corrects the history. ``warehouse`` is loaded in one transaction, with
    stable product keys only by what changed.
    """
    report: dict[str, dict[str, int]] = {}
    report["land_orders"] = land_order_files(spark, order_files, lake, order_deliveries)
    if customer_folder:
        report["land_customers"] = {"rows": land_customer_files(spark, customer_folder, lake, customer_deliveries)}
    report["land_products"] = {"rows": land_products(catalog, lake)}
    report["gate"] = gate_raw_orders(spark, lake)
    pending = pending_deliveries(spark, lake).checkpoint()
    landed = read_raw_orders(spark, lake).join(pending.select("_file_name"), "_file_name", "left_semi")
    report["silver_orders"] = merge_clean_orders(
        lake.table(spark, "silver/orders"), clean.clean_orders(landed, ctx), {"day": run_date.isoformat()}
    )
    report["silver_products"] = {"rows": rebuild_silver_products(spark, lake)}
    arrived = pending_customer_dates(spark, lake, run_date)
    for day in arrived:
        report["silver_customers"] = upsert_silver_customers(spark, lake, day, ctx)
    if arrived:
        report["dim_customer"] = apply_customer_deliveries(spark, lake, arrived, ctx)
    if stable_product_keys:
        report["dim_product"] = merge_product_dimension_job(spark, lake)
    else:
        report["dim_product"] = {"rows": rebuild_product_dimension(spark, lake)}
    if month_scoped_fact:
        report["fact_sales"] = refresh_fact_months(spark, lake, run_date, ctx, landed=landed)
    else:
        report["fact_sales"] = rebuild_fact(spark, lake, ctx)
    mark_merged(lake, pending)
    if warehouse_path:
        report["export"] = export_to_path(spark, lake, warehouse_path)
    if warehouse:
        report["warehouse"] = export_to_warehouse(spark, lake, warehouse, changes_only=stable_product_keys)
    daily = reports.daily_sales(lake.table(spark, "gold/fact_sales").read())
    lake.table(spark, "reports/daily_sales").commit(daily, props={"run_date": run_date.isoformat()})
    report["daily_sales"] = {"rows": lake.table(spark, "reports/daily_sales").read().count()}
    return report


def finished_days(spark: SparkSession, lake: LakePaths) -> set[dt.date]:
    done = read_or_none(spark, lake.path("runs", "finished"))
    return set() if done is None else {r[0] for r in done.select("run_date").distinct().collect()}


def backfill(
    spark: SparkSession,
    lake: LakePaths,
    days: Sequence[dt.date],
    order_files_of: Callable[[dt.date], Sequence[str]],
    customers_of: Callable[[dt.date], DataFrame | None],
    catalog_of: Callable[[dt.date], DataFrame],
    ctx: RunContext,
) -> list[dt.date]:
    """Replay the nightly run for each day in order; returns the days run by this call.

    Each finished day is recorded under ``runs/finished``; a stopped
    backfill resumes at the first unfinished day, and a day whose gate fails
    raises there, leaving the following days unrun. ``order_files_of``,
    ``customers_of`` and ``catalog_of`` give a day's delivered order files,
    CRM rows (with snapshot_date, delivery, fetched_at) and catalog extract.
    """
    done = finished_days(spark, lake)
    ran = []
    for day in sorted(days):
        if day in done:
            continue
        files = list(order_files_of(day))
        if files:
            land_order_files(spark, files, lake)
        crm = customers_of(day)
        if crm is not None:
            land_customer_rows(crm, lake)
        land_products(catalog_of(day), lake)
        gate_raw_orders(spark, lake)
        merge_silver_orders(spark, lake, day, ctx)
        rebuild_silver_products(spark, lake)
        if crm is not None:
            upsert_silver_customers(spark, lake, day, ctx)
            merge_customer_dimension(spark, lake, day, ctx)
        rebuild_product_dimension(spark, lake)
        rebuild_fact(spark, lake, ctx)
        marker = spark.createDataFrame([(day, ctx.run_ts)], "run_date date, finished_at timestamp")
        overwrite_partitions(marker, lake.path("runs", "finished"), ["run_date"])
        ran.append(day)
    return ran
