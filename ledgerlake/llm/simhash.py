"""SimHash near-duplicate groups found through Golay-code keys.

The perfect binary Golay code has one codeword within three bits of every
23-bit word. Two words one bit apart therefore share a codeword as soon as one
side also decodes its one-bit neighbours, which gives each word one key or a
few. A 64-bit fingerprint is cut into three segments. Of three differing bits,
some two segments hold at most one each (the segment with the most errors is
left out), so joining on the keys of two segments finds every linked pair.

Fingerprints are reduced to distinct values first. Within a key, blocks of
bounded size are compared, and each reports links that connect the same
fingerprints and not every pair, so a large group of near copies stays linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.components import smallest_reachable
from ledgerlake.llm.tables import written

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))
GOLAY_POLYNOMIAL = 0b101011100011
BLOCK = 2048
SHINGLES_AT_ONCE = 1 << 16
WORDS_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, size: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the word shingles of a text, ASCII lower-cased; zero without words.

    A bit is set when more than half of the shingle hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - size + 1, 1)
    pieces = map(joined.__getitem__, map(slice, starts[:n].tolist(), ends[len(ends) - n :].tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        block = hashes[at : at + SHINGLES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@lru_cache(1)
def golay_decoder() -> np.ndarray:
    """Index of the codeword nearest to every 23-bit word.

    Every syndrome belongs to exactly one error pattern of up to three bits.
    A codeword is named by its upper 12 bits.
    """
    error = np.zeros(1 << 11, np.int32)
    single = 1 << np.arange(23, dtype=np.int32)
    pairs = (single[:, None] | single)[np.triu_indices(23, 1)]
    triples = (pairs[:, None] | single).ravel()
    triples = triples[np.bitwise_count(triples) == 3]
    for pattern in (single, pairs, triples):
        error[_golay_remainder(pattern)] = pattern
    nearest = np.empty(1 << 23, np.int16)
    for at in range(0, 1 << 23, WORDS_AT_ONCE):
        words = np.arange(at, at + WORDS_AT_ONCE, dtype=np.int32)
        nearest[at : at + WORDS_AT_ONCE] = (words ^ error[_golay_remainder(words)]) >> 11
    return nearest


def _golay_remainder(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * np.int32(GOLAY_POLYNOMIAL << (bit - 11))
    return rest


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of distinct fingerprints: the positions they belong to, and the keys as integers."""
    decode, rows, keys = golay_decoder(), [], []
    at = np.arange(len(prints))
    exact, near = [], []
    for start, width in SEGMENTS:
        part = (prints >> np.uint64(start) & np.uint64((1 << width) - 1)).astype(np.int64)
        exact.append(decode[part].astype(np.int64))
        around = np.concatenate((part[:, None], part[:, None] ^ (1 << np.arange(width))), axis=1)
        near.append(decode[around].astype(np.int64))
    for number, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        for found in (near[a] << 12 | exact[b][:, None], exact[a][:, None] << 12 | near[b]):
            rows.append(np.repeat(at, found.shape[1]))
            keys.append((found | number << 24).ravel())
    both = np.unique(np.stack((np.concatenate(rows), np.concatenate(keys)), axis=1), axis=0)
    return both[:, 0], both[:, 1]


def connecting_links(prints: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all pairs within ``most_bits`` do: one fewer than each group has."""
    links, left = [], prints
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            close = np.bitwise_count(left ^ at) <= most_bits
            for other in left[close]:
                links.append((int(at), int(other)))
                reached.append(other)
            left = left[~close]
    return links


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit integer, one row per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), size) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "print": pa.array(prints.view(np.int64), pa.int64())}
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, print bigint")


def close_prints(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) among distinct fingerprints such that linked groups equal those of all close pairs.

    Rows of a key are dealt into blocks by hash once it holds more than
    ``BLOCK`` of them, and every two blocks are compared, so no task gathers a
    key of unbounded size.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys find pairs of up to {MOST_BITS} differing bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("print").to_numpy()
            rows, keys = golay_keys(values.view(np.uint64))
            yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int32()), "print": pa.array(values[rows])})

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for group in batch.column("prints"):
                links += connecting_links(np.sort(group.values.to_numpy()).view(np.uint64), most_bits)
            pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({"a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})

    keys = written(prints.mapInArrow(keyed, "key int, print bigint"), "golay-keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1")
    crowded = sizes.where(F.col("rows") > BLOCK).select("key", F.ceil(F.col("rows") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")),
    )
    split = keys.join(crowded, "key").select("key", "print", F.explode(others).alias("pair"))
    few = keys.join(crowded, "key", "left_anti").select("key", "print", F.lit(None).cast(split.schema["pair"].dataType).alias("pair"))
    groups = few.unionByName(split).groupBy("key", "pair").agg(F.collect_list("print").alias("prints"))
    return groups.where(F.size("prints") > 1).select("prints").mapInArrow(linked, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by chains of at most ``most_bits`` differing bits.

    Returns one row per document: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group. Null and empty texts have
    fingerprint zero and are linked like any other. Repeated rows share a
    group. A row without doc_id has the group of its text but never names it;
    where no row of a group has an id, component_id is null.
    """
    marked = written(fingerprints(docs, size), "fingerprints")
    firsts = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    firsts = written(firsts, "distinct-fingerprints")
    links = close_prints(firsts.select("print"), most_bits)
    reach = smallest_reachable(links)
    groups = firsts.join(reach, firsts["print"] == reach["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    named = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(named, "root").select("print", "component_id")
    return marked.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all its columns.

    Rows that repeat an id are one document and stay or go together; rows
    without an id stay.
    """
    groups = near_duplicates(docs, size, most_bits)
    leave = written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(leave, "doc_id", "left_anti").select(docs.columns)
