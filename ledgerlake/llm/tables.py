"""Small helpers the text operators share: named tables and work folders on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as no column of ``df`` has; case does not tell names apart."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused path below the shared checkpoint folder; executors and driver both reach it."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new work folder and read it back.

    Later steps then start from files on shared storage, so a lost executor
    costs a re-read and not a recomputation, and no step runs twice.
    """
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def some_documents(docs: DataFrame, number: int) -> DataFrame:
    """The ``number`` rows with the smallest hashed ids, or fewer if ids repeat a lot; always the same ones.

    Rows that cannot be among them are left out first, so that about twice the
    number meet in one task, however many parts the table has.
    """
    place = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 62) - 1))
    most = int(min(1.0, (2 * number + 100) / max(docs.count(), 1)) * ((1 << 62) - 1))
    return docs.where(place <= most).orderBy(place, "doc_id").limit(number)
