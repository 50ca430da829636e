"""The layers of the retail lake, built lazily from the four raw feeds.

``Lake(spark, root)`` declares every table of the raw, clean and modelled
layers as a DataFrame over the feeds under ``root``. Nothing is computed
until a caller acts on a frame, except the dense key numbering of the
dimensions, which materialises its ordered input once in the checkpoint
folder.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import clean, facts, lineage, quality, scd2
from ledgerlake.operators.dimensions import date_dimension, product_dimension
from ledgerlake.plans import sketches
from ledgerlake.schemas import LEGACY_ORDER_NAMES, ORDER_FIELDS
from ledgerlake.session import RunContext, checkpoint_dir, configure
from ledgerlake.sources import feeds


def align_legacy(legacy: DataFrame, mapping: dict[str, str] = LEGACY_ORDER_NAMES) -> DataFrame:
    """Old export names to the current nine-column layout; a missing old column gives NULL."""
    cols = []
    for old, new in mapping.items():
        cols.append((F.col(old) if old in legacy.columns else F.lit(None).cast("string")).alias(new))
    keep = [c for c in ("file_name", "delivered_at") if c in legacy.columns]
    return legacy.select(*cols, *keep).select(*ORDER_FIELDS, *keep)


MONTH = ("order_year", "order_month")

_WATERMARKS: dict[tuple, RunContext] = {}
_OPEN: dict[tuple, "Lake"] = {}


def feed_signature(spark: SparkSession, root: str) -> tuple:
    """Modification time and size of each feed, so a changed feed gives a new signature."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sig = []
    for name in (feeds.ORDER_ROWS, feeds.LEGACY_ORDER_ROWS, feeds.CRM_CUSTOMERS, feeds.PRODUCT_CATALOG):
        path = jvm.org.apache.hadoop.fs.Path(feeds.table_path(root, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            summary = fs.getContentSummary(path)
            sig.append((name, fs.getFileStatus(path).getModificationTime(), summary.getLength(), summary.getFileCount()))
    return tuple(sig)


class Lake:
    """Every table of the lake as a lazily built DataFrame.

    ``Lake(spark, root)`` rebuilds from the feeds on every action.
    ``Lake.open(spark, root)`` returns the model shared by one Spark
    application for a feed folder: the fact (by month) and the dimensions are
    written once as Parquet on the shared checkpoint storage, and every report
    reads only the columns and months it needs, as reports read the built star
    schema in a deployed lake. ``close`` deletes them. The fact's amounts are
    not stored: they follow from the columns that are.
    Landed and clean orders are not stored: few reports read them, each only
    some of their columns, and writing them takes more than making them anew.
    """

    def __init__(self, spark: SparkSession, root: str, ctx: RunContext | None = None, shared: bool = False):
        self.spark = configure(spark)
        self.root = root
        self._ctx = ctx
        self.shared = shared

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Lake":
        try:
            sig = feed_signature(spark, root)
        except (AttributeError, TypeError):
            return cls(spark, root, shared=True)
        key = (spark.sparkContext.applicationId, root, sig)
        if key not in _OPEN:
            _OPEN[key] = cls(spark, root, shared=True)
        return _OPEN[key]

    @cached_property
    def _folder(self) -> str:
        return f"{checkpoint_dir(self.spark).rstrip('/')}/lake-{uuid.uuid4().hex}"

    def _keep(self, df: DataFrame, name: str, by: tuple[str, ...] = ()) -> DataFrame:
        """Write a table of the shared model once and read it back; ``by`` names its partition columns."""
        if not self.shared:
            return df
        path = f"{self._folder}/{name}"
        if by:
            # Groups each partition's rows into few files; a large one is split over several tasks.
            df.hint("rebalance", *by).write.partitionBy(*by).parquet(path)
        else:
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def stored(self, df: DataFrame) -> DataFrame:
        """A table that one query reads several times, written once beside the shared model's own tables."""
        return self._keep(df, f"read-again-{uuid.uuid4().hex}")

    def close(self) -> None:
        """Delete the tables that this shared model wrote; its frames cannot be read afterwards."""
        for key in [k for k, lake in _OPEN.items() if lake is self]:
            del _OPEN[key]
        if "_folder" in self.__dict__:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._folder)
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    # Raw feeds -------------------------------------------------------------
    @cached_property
    def order_rows(self) -> DataFrame:
        return feeds.order_rows(self.spark, self.root)

    @cached_property
    def legacy_order_rows(self) -> DataFrame:
        return feeds.legacy_order_rows(self.spark, self.root)

    @cached_property
    def crm_customers(self) -> DataFrame:
        return feeds.crm_customers(self.spark, self.root)

    @cached_property
    def product_catalog(self) -> DataFrame:
        return feeds.product_catalog(self.spark, self.root)

    @cached_property
    def ctx(self) -> RunContext:
        """Run values of a rebuild: stamped with the latest landing time across the feeds.

        Computed once per Spark application and feed folder.
        """
        if self._ctx is not None:
            return self._ctx
        memo_key = (self.spark.sparkContext.applicationId, self.root, feed_signature(self.spark, self.root))
        if memo_key in _WATERMARKS:
            return _WATERMARKS[memo_key]
        marks = (
            self.order_rows.select(F.col("delivered_at").cast("timestamp").alias("t"))
            .unionByName(self.crm_customers.select(F.col("fetched_at").cast("timestamp").alias("t")))
            .unionByName(self.product_catalog.select(F.col("extracted_at").cast("timestamp").alias("t")))
        )
        ctx = RunContext.from_watermark(marks, "t")
        _WATERMARKS[memo_key] = ctx
        return ctx

    # Raw layer ---------------------------------------------------------------
    @cached_property
    def tagged_orders(self) -> DataFrame:
        """Every landed order row with lineage and its reject reason (NULL when valid)."""
        stamped = lineage.stamp_order_rows(self.order_rows)
        return quality.with_order_reason(stamped)

    @cached_property
    def raw_orders(self) -> DataFrame:
        return self.tagged_orders.where(F.col("reason").isNull()).drop("reason")

    @cached_property
    def rejected_orders(self) -> DataFrame:
        return self.tagged_orders.where(F.col("reason").isNotNull())

    @cached_property
    def all_order_rows(self) -> DataFrame:
        """Current and pre-2022 exports together, in the current layout."""
        return self.order_rows.select(*ORDER_FIELDS, "file_name", "delivered_at").unionByName(
            align_legacy(self.legacy_order_rows)
        )

    @cached_property
    def raw_customers(self) -> DataFrame:
        return lineage.stamp_customer_rows(self.crm_customers)

    @cached_property
    def raw_products(self) -> DataFrame:
        return lineage.stamp_product_rows(self.product_catalog)

    # Clean layer -------------------------------------------------------------
    @cached_property
    def silver_orders(self) -> DataFrame:
        return clean.clean_orders(self.raw_orders, self.ctx)

    @cached_property
    def order_prices(self) -> DataFrame:
        """Product, time and price of every dated clean order."""
        dated = self.silver_orders.where(F.col("order_date").isNotNull())
        return self._keep(dated.select("product_id", "order_date", "unit_price"), "order_prices")

    @cached_property
    def silver_orders_full_history(self) -> DataFrame:
        stamped = lineage.stamp_order_rows(self.all_order_rows)
        valid = quality.with_order_reason(stamped).where(F.col("reason").isNull()).drop("reason")
        return clean.clean_orders(valid, self.ctx)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return self._keep(clean.clean_customers(self.raw_customers, self.ctx), "silver_customers")

    @cached_property
    def daily_customers(self) -> DataFrame:
        """Clean customers per delivery date: one record per id and date (merge inputs)."""
        return clean.clean_customers(self.raw_customers, self.ctx, per_snapshot=True)

    def silver_customers_on(self, day: dt.date) -> DataFrame:
        landed = self.raw_customers.where(F.col("_ingestion_date") == F.lit(day))
        return clean.clean_customers(landed, self.ctx)

    @cached_property
    def silver_products(self) -> DataFrame:
        return self._keep(clean.clean_products(self.raw_products), "silver_products")

    # Modelled layer ----------------------------------------------------------
    @cached_property
    def first_full_delivery(self) -> dt.date:
        row = (
            self.crm_customers.where(F.col("delivery") == "full")
            .agg(F.min("snapshot_date").alias("d"))
            .first()
        )
        if row["d"] is None:
            row = self.crm_customers.agg(F.min("snapshot_date").alias("d")).first()
        return row["d"]

    def history_input(self) -> DataFrame:
        return self.daily_customers.where(F.col("snapshot_date") >= F.lit(self.first_full_delivery))

    @cached_property
    def dim_customer_initial(self) -> DataFrame:
        d = self.first_full_delivery
        return scd2.initial_dimension(self.silver_customers_on(d), d, self.ctx)

    @cached_property
    def dim_customer(self) -> DataFrame:
        """The customer dimension after every CRM delivery."""
        return self._keep(scd2.rebuild_history(self.history_input(), self.ctx), "dim_customer")

    @cached_property
    def dim_product(self) -> DataFrame:
        return self._keep(product_dimension(self.silver_products), "dim_product")

    @cached_property
    def dim_date(self) -> DataFrame:
        return date_dimension(self.spark)

    @cached_property
    def sales(self) -> DataFrame:
        """The fact with the order's customer id and both customer keys."""
        keyed = self._keep(self.keyed_orders(self.raw_orders, self.dim_customer, self.dim_product), "sales", MONTH)
        return facts.sales_of(clean.with_amounts(keyed), self.ctx)

    def keyed_orders(self, landed: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
        """The latest version of each landed order with its dimension keys, without the amounts."""
        keyed = facts.with_dimension_keys(clean.latest_orders(landed), dim_customer, dim_product)
        return clean.with_date_parts(keyed).select(*facts.KEYED_ORDER_COLUMNS)

    def fact_from(self, landed: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
        """The sales fact over some of the landed orders and other states of the dimensions."""
        keyed = self.keyed_orders(landed, dim_customer, dim_product)
        return facts.fact_of(facts.sales_of(clean.with_amounts(keyed), self.ctx))

    @property
    def fact_sales(self) -> DataFrame:
        return facts.fact_of(self.sales)

    @property
    def fact_sales_as_of(self) -> DataFrame:
        return facts.fact_of(self.sales, as_of=True)

    @cached_property
    def buyer_sketches(self) -> DataFrame:
        return self._keep(sketches.buyer_sketches(self.sales), "buyer_sketches")

    @cached_property
    def order_value_sketches(self) -> DataFrame:
        return self._keep(sketches.order_value_sketches(self.fact_sales, self.dim_customer), "order_value_sketches")
