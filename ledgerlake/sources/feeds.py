"""Readers of the four raw feeds as landed Parquet tables under one folder.

``root`` is a folder holding ``order_rows``, ``legacy_order_rows``,
``crm_customers`` and ``product_catalog`` (one Parquet dataset each). The
readers only declare scans; Catalyst prunes columns and pushes filters into
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_ROWS = "order_rows"
LEGACY_ORDER_ROWS = "legacy_order_rows"
CRM_CUSTOMERS = "crm_customers"
PRODUCT_CATALOG = "product_catalog"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer splits than the cluster has cores over all of them.

    A feed stored as one large row group is read by a single task, and every
    per-row parse and hash before the first shuffle would then run on one
    core. Large inputs have many splits already and are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(root, name)))


def order_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDER_ROWS)


def legacy_order_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LEGACY_ORDER_ROWS)


def crm_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CRM_CUSTOMERS)


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRODUCT_CATALOG)
