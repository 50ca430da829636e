"""Web archives (WARC 1.0): writing pages as records, and reading archives of any size in parallel.

A reader that starts in the middle of an archive cannot tell a record from a
payload that quotes one. So every place with the start of a record is only a
candidate, linked to the place where it says the next record begins. Candidates
that follow one another directly form chains; from the start of each file,
pointer jumping over the links between chains finds the ones that are reached,
and all others are parts of payloads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
LEAST_REVISIT_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))


def _urn(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, written_at: dt.datetime | None = None) -> None:
    """Write one record per page (page_id, url, html) to WARC files below ``path``.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes the page with
    the smallest id is stored; the others become revisit records that refer to
    it and hold its HTTP header only. A null html is an empty payload. Rows
    that repeat the smallest id, and pages without an id, are stored in full.
    """
    at = (written_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
    )
    digest = F.sha2("payload", 256)
    digests = written(pages.select("page_id", digest.alias("digest"), F.octet_length("payload").alias("bytes")), "digests")
    digests = digests.where((F.col("bytes") >= LEAST_REVISIT_BYTES) & F.col("page_id").isNotNull())
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    # An id may occur with several payloads, of which only some repeat an earlier page.
    pages = pages.withColumn("digest", digest).join(written(revisits, "revisits"), ["page_id", "digest"], "left")

    again = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _line("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    head = F.concat(
        F.lit(MAGIC),
        _line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _urn("page_id")),
        _line("WARC-Target-URI", F.col("url")),
        _line("WARC-Date", at),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(_line("WARC-Refers-To", _urn("first")), _line("WARC-Profile", SAME_PAYLOAD))).otherwise(""),
        _line("Content-Type", "application/http; msgtype=response"),
    )
    record = F.concat(head, _line("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), "block")
    pages.withColumn("block", block).select(record).write.option("lineSep", BREAK).text(path)


def _pieces(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """What stands between one record start and the next, with file, split and order within the split."""
    return spark.read.option("lineSep", MAGIC).text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )


def _with_offsets(pieces: DataFrame) -> DataFrame:
    """Add the offset of the record start before each piece; the one before the first piece of a file is not there.

    ``pieces`` has sizes and no contents, so the window over a file is light.
    """
    before = Window.partitionBy("file").orderBy("split", "place").rowsBetween(Window.unboundedPreceding, -1)
    sizes = F.coalesce(F.sum(F.col("size") + len(MAGIC)).over(before), F.lit(0))
    return pieces.withColumn("offset", sizes - len(MAGIC)).where("offset >= 0")


def _fields(value: str) -> list[Column]:
    """Header fields of a record and the size and digest of its payload."""
    head = F.substring_index(value, BREAK, 1)
    block = F.expr(f"substring(cast({value} as binary), octet_length(head) + {len(BREAK) + 1}, length)")
    http = F.substring_index(F.col("block").cast("string"), BREAK, 1)

    def field(name: str, pattern: str) -> Column:
        return F.regexp_extract("head", rf"(?im)^{name}: *{pattern}", 1)

    return [
        {"head": head},
        {"length": field("Content-Length", r"(\d+)").try_cast("bigint")},
        {"block": block},
        {"http": http},
        {
            "type": field("WARC-Type", r"(\w+)"),
            "page_id": field("WARC-Record-ID", r"<urn:page:(-?\d+)>").try_cast("bigint"),
            "refers_to": field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("bigint"),
            "stated_digest": field("WARC-Payload-Digest", r"sha256:(\w+)"),
            "stated_bytes": F.regexp_extract("http", r"(?im)^Content-Length: *(\d+)", 1).try_cast("bigint"),
            "digest": F.sha2(F.expr(f"substring(block, octet_length(http) + {len(BREAK) + 1})"), 256),
            "bytes": F.octet_length("block") - F.octet_length("http") - len(BREAK),
        },
    ]


RECORD = ["type", "page_id", "refers_to", "stated_digest", "stated_bytes", "digest", "bytes"]


def _parsed(pieces: DataFrame) -> DataFrame:
    for columns in _fields("value"):
        pieces = pieces.withColumns(columns)
    return pieces


def reached_records(candidates: DataFrame) -> DataFrame:
    """Candidates (file, offset, successor) on the path that starts at offset 0 of each file, with all their columns."""
    order = Window.partitionBy("file").orderBy("offset")
    breaks = F.coalesce((F.lag("successor").over(order) != F.col("offset")).cast("int"), F.lit(1))
    linked = candidates.withColumn("broken", breaks)
    linked = linked.withColumn("chain", F.sum("broken").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    linked = written(linked.drop("broken"), "chains")
    ends = linked.groupBy("file", "chain").agg(F.max_by("successor", "offset").alias("target"))
    entries = linked.select("file", "chain", "offset")
    # From each chain to the one its last record points into, and where that is entered.
    jumps = ends.withColumnRenamed("target", "offset").join(entries.withColumnRenamed("chain", "to"), ["file", "offset"])
    jumps = jumps.select("file", "chain", "to", F.col("offset").alias("entry"))
    jumps = written(jumps, "jumps")
    reached = linked.where("offset = 0").select("file", "chain", F.col("offset").alias("entry"))
    while not jumps.isEmpty():
        further = reached.join(jumps.withColumnRenamed("entry", "next"), ["file", "chain"])
        reached = written(reached.union(further.select("file", "to", "next")), "reached")
        onward = jumps.select("file", F.col("chain").alias("to"), F.col("to").alias("last"), F.col("entry").alias("end"))
        jumps = written(jumps.join(onward, ["file", "to"]).select("file", "chain", F.col("last").alias("to"), F.col("end").alias("entry")), "jumps")
    return linked.join(reached, ["file", "chain"]).where("offset >= entry").drop("chain", "entry")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the records below ``path`` (uncompressed WARC 1.0 files), in parallel within each file.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    Digests of stored payloads are computed from their bytes; a revisit has the
    size and digest of the payload it stands for. Record starts quoted inside
    payloads are parts of these. An empty folder gives no rows.
    """
    found = _parsed(_pieces(spark, path).withColumn("size", F.octet_length("value")))
    spent = len(MAGIC) + F.octet_length("head") + F.col("length") + 2 * len(BREAK)
    found = written(found.select("file", "split", "place", "size", spent.alias("spent"), *RECORD), "candidates")
    candidates = _with_offsets(found).withColumn("successor", F.col("offset") + F.col("spent"))
    records = reached_records(candidates)
    whole = F.col("spent") == F.col("size") + len(MAGIC)
    cut = written(records.where(~whole).select("file", "offset", "successor"), "quoting-records")
    out = records.where(whole).select(RECORD)
    if not cut.isEmpty():
        out = out.union(_joined_records(spark, cut).select(RECORD))
    revisit = F.col("type") == "revisit"
    return out.select(
        "page_id",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("bytes")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        "refers_to",
    )


def _joined_records(spark: SparkSession, cut: DataFrame) -> DataFrame:
    """Records whose payload quotes record starts, put together again from their pieces."""
    files = [r["file"] for r in cut.select("file").distinct().toLocalIterator()]
    pieces = written(_pieces(spark, files), "quoting-files")
    sizes = pieces.select("file", "split", "place", F.octet_length("value").alias("size"))
    places = _with_offsets(sizes).select("file", "split", "place", F.col("offset").alias("at"))
    inside = places.join(cut, "file").where("at >= offset and at < successor")
    parts = pieces.join(inside, ["file", "split", "place"]).groupBy("file", "offset")
    ordered = F.array_sort(F.collect_list(F.struct("at", "value")))
    return _parsed(parts.agg(F.array_join(F.transform(ordered, lambda p: p["value"]), MAGIC).alias("value")))
