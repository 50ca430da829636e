"""Exact deduplication as a stateful stream over a folder of documents.

The stream keeps one entry per distinct text, on disk and without expiry: the
digest, the smallest document id seen and where that document's content lies
(file and row), with the number of copies. A run picks up only files it has not
seen, so a corpus that grows is deduplicated against everything before it.

A digest that occurs twice is only a candidate: the full text of every copy is
compared with that of the entry's document, and texts that differ become groups
of their own.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import unused_name, work_folder, written

# State on disk; without preallocated files, as each partition's share may be small.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
COPIES_PER_COMPARISON = 1000


def normalized(text: Column) -> Column:
    """A text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _place(docs: DataFrame) -> Column:
    """Identity of a row: its id, nulls last, then where its content lies."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


@contextmanager
def _disk_backed_state(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def track_texts(spark: SparkSession, path: str, folder: str, digest_bytes: int = 32) -> DataFrame:
    """Run the stream over the files of ``path`` not yet seen and return all entries: digest, first, copies.

    ``folder`` holds the stream's progress and state and the log of changed
    entries. Entries only ever get more copies and a smaller first document, so
    the latest version of each is found by maximum and minimum, and a batch
    that is replayed after a failure changes nothing.
    """
    # As a pattern the path may name one file as well as a folder of files.
    at, name = path.rstrip("/").rsplit("/", 1)
    schema = spark.read.parquet(path).schema
    arriving = spark.readStream.schema(schema).parquet(f"{at}/{{{name}}}")
    entries = (
        arriving.select(_digest(arriving, digest_bytes).alias("digest"), _place(arriving).alias("place"))
        .groupBy("digest")
        .agg(F.min("place").alias("first"), F.count("*").alias("copies"))
    )
    log = f"{folder}/entries"
    with _disk_backed_state(spark):
        query = (
            entries.writeStream.outputMode("update")
            .foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{log}/batch={number}"))
            .option("checkpointLocation", f"{folder}/progress")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    changes = spark.read.schema(entries.schema).parquet(log)
    return changes.groupBy("digest").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))


def _digest(docs: DataFrame, size: int) -> Column:
    return F.substring(F.unhex(F.sha2(normalized(docs["text"]), 256)), 1, size)


def deduplicate(spark: SparkSession, path: str, folder: str | None = None, digest_bytes: int = 32) -> DataFrame:
    """Decide for every document below ``path`` (Parquet, with doc_id and text) whether it stays.

    Returns one row per document: doc_id, keep_id (the document of its group
    that stays: the smallest id), group_size, kept, text_sha256 of the
    normalised text, and file and row, which identify the row. Null and empty
    texts form one group. Of rows that repeat an id and its text, the first in
    file order stays; a row without id stays only if all of its group lack one.
    Without ``folder`` the state is new; with one, it is carried on.
    ``digest_bytes`` shortens the digests in the state; the result stays exact.
    """
    entries = track_texts(spark, path, folder or work_folder(spark, "seen-texts"), digest_bytes)
    docs = spark.read.parquet(path)
    rows = docs.select(
        _place(docs).alias("place"),
        F.unhex(F.sha2(normalized(docs["text"]), 256)).alias("sha"),
    ).withColumn("digest", F.substring("sha", 1, digest_bytes))
    found = written(rows.join(entries, "digest"), "text-groups")

    hits = found.where("copies > 1").select("place", "digest", "first", "copies")
    texts = docs.select(_place(docs).alias("place"), normalized(docs["text"]).alias("text"))
    texts = written(texts.join(hits, "place"), "repeated-texts")
    # A large group is compared in portions, each with its own copy of the first text.
    portions = F.ceil(F.col("copies") / COPIES_PER_COMPARISON).cast("int")
    firsts = texts.where("place = first").select(
        "digest", F.col("text").alias("first_text"), F.explode(F.sequence(F.lit(0), portions - 1)).alias("portion")
    )
    copies = texts.where("place <> first").withColumn("portion", F.pmod(F.xxhash64("place"), portions).cast("int"))
    others = written(
        copies.join(firsts, ["digest", "portion"]).where("text <> first_text").select("place", "digest", "text"),
        "digest-collisions",
    )
    if not others.isEmpty():
        found = _regroup(found, others)
    return found.select(
        F.col("place.doc_id").alias("doc_id"),
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place") == F.col("first")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
        F.col("place.file").alias("file"),
        F.col("place.row").alias("row"),
    )


def _regroup(found: DataFrame, others: DataFrame) -> DataFrame:
    """Give texts that share a digest but not their bytes groups of their own."""
    own = others.groupBy("digest", "text").agg(F.min("place").alias("own_first"), F.count("*").alias("own_copies"))
    own = others.join(own, ["digest", "text"]).select("place", "own_first", "own_copies")
    strangers = others.groupBy("digest").agg(F.count("*").alias("strangers"))
    return (
        found.join(own, "place", "left")
        .join(strangers, "digest", "left")
        .withColumn("first", F.coalesce("own_first", "first"))
        .withColumn("copies", F.coalesce("own_copies", F.col("copies") - F.coalesce("strangers", F.lit(0))))
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns. ``docs`` is stored first, as the stream reads files."""
    spark = docs.sparkSession
    path = work_folder(spark, "arrived")
    docs.write.parquet(path)
    stored = spark.read.schema(docs.schema).parquet(path)
    leave = deduplicate(spark, path).where(~F.col("kept")).select("file", "row")
    file, row = (unused_name(stored, name) for name in ("_file", "_row"))
    at = stored.withColumns({file: F.col("_metadata.file_path"), row: F.col("_metadata.row_index")})
    return at.join(leave, (at[file] == leave["file"]) & (at[row] == leave["row"]), "left_anti").select(docs.columns)
