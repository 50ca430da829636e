"""Named queries of the text operators over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    bpe_codec,
    byte_transducer,
    decontamination,
    exact_dedup,
    license_scan,
    lm_scoring,
    periodic_runs,
    simhash,
    toxicity,
    warc,
)
from ledgerlake.llm.tables import read_table, work_folder


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which one of its equal texts stays."""
    found = exact_dedup.deduplicate(spark, f"{folder}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    tokenizer = bpe_codec.tokenizer_path("word_bpe_49k.json")
    return bpe_codec.encode_documents(read_table(spark, folder, "documents"), tokenizer, keep_ids=False)


def multilingual_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The same for the vocabulary for many languages."""
    ranks = bpe_codec.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    return byte_transducer.encode_documents(read_table(spark, folder, "documents"), ranks, keep_ids=False)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how much of them."""
    docs, items = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return decontamination.find_contamination(docs, items)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never sees a third of them."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels, ~held_out)
    return toxicity.score_documents(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out of the model."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lm_scoring.score_corpus(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the web archives written from the pages table."""
    path = work_folder(spark, "archives")
    warc.write_archive(read_table(spark, folder, "pages"), path)
    return warc.read_archive(spark, path)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document."""
    docs = read_table(spark, folder, "documents")
    return license_scan.find_licenses(docs, license_scan.train(docs))


def run_digests(docs: DataFrame) -> DataFrame:
    """The strongest periodic run of every document, with digests of all its runs and of its text without repeats."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    best = F.col("strongest")
    return periodic_runs.detect_runs(docs).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )
