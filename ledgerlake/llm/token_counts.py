"""Token counts that follow edits without encoding a document again.

A text is cut into segments at places where no pre-token can reach across: a
single space between two other characters. Each document keeps a segment tree,
whose nodes hold the characters and tokens below them. An edit re-encodes the
segments it touches, and a neighbour only if their common border is no longer
such a place, then updates the sums on the way to the root.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

SEGMENT_CHARS = 1000
BORDER = re.compile(r"(?<=\S) (?=\S)")
# How the vocabulary's texts are split before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def load_counter(path: str) -> Callable[[str], int]:
    """Function from a text to its number of tokens, for a file of base64 tokens and ranks."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    coder = tiktoken.Encoding(os.path.basename(path), pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(coder.encode_ordinary(text))


class SegmentTree:
    """Characters and tokens per segment, summed up to the root at position 1; leaves start at ``width``."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.width, self.chars, self.tokens = len(chars) // 2, chars, tokens

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> SegmentTree:
        pieces, at = [], 0
        while at < len(text):
            border = BORDER.search(text, at + SEGMENT_CHARS)
            end = border.start() if border else len(text)
            pieces.append(text[at:end])
            at = end
        width = max(2, 1 << (len(pieces) - 1).bit_length())
        tree = cls([0] * (2 * width), [0] * (2 * width))
        for i, piece in enumerate(pieces, width):
            tree.chars[i], tree.tokens[i] = len(piece), count(piece)
        for i in range(width - 1, 0, -1):
            tree._sum(i)
        return tree

    def _sum(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, at: int) -> tuple[int, int]:
        """The leaf holding character ``at``, and where that leaf starts."""
        i, start = 1, 0
        while i < self.width:
            i *= 2
            if at - start >= self.chars[i]:
                start += self.chars[i]
                i += 1
        return i, start

    def edit(self, text: str, at: int, removed: int, inserted: str, count: Callable[[str], int]) -> tuple[str, int]:
        """Replace characters; returns the new text and how many characters were encoded again."""
        at = min(max(at, 0), len(text))
        removed = min(max(removed, 0), len(text) - at)
        first, start = self.find(max(min(at, len(text) - 1), 0))
        last, last_start = self.find(max(min(at + removed, len(text) - 1), 0))
        end = last_start + self.chars[last]
        new = text[:at] + inserted + text[at + removed :]
        grown = len(inserted) - removed
        while first > self.width and start > 0 and not BORDER.match(new, start):
            first -= 1
            start -= self.chars[first]
        while last < 2 * self.width - 1 and end < len(text) and not BORDER.match(new, end + grown):
            last += 1
            end += self.chars[last]
        piece = new[start : end + grown]
        for i in range(first, last + 1):
            self.chars[i] = self.tokens[i] = 0
        self.chars[first], self.tokens[first] = len(piece), count(piece)
        low, high = first // 2, last // 2
        while low:
            for i in range(low, high + 1):
                self._sum(i)
            low, high = low // 2, high // 2
        return new, len(piece)


TREE = StructType([StructField("chars", ArrayType(LongType())), StructField("tokens", ArrayType(LongType()))])


def add_trees(docs: DataFrame, ranks: str) -> DataFrame:
    """All columns of ``docs`` plus ``tree``, the segment tree of the text; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(ranks)
        for batch in batches:
            trees = [SegmentTree.of(t.as_py() or "", count) for t in batch.column("text")]
            kind = pa.struct([("chars", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])
            column = pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "tree"])

    docs = docs.drop("tree")
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("tree", TREE)]))


def recount(docs: DataFrame, ranks: str) -> DataFrame:
    """Token counts after edits, from rows with doc_id, text, tree and edits.

    ``edits`` is an array of (at, removed, inserted): at that character, so
    many characters give way to the inserted text. Edits apply in order, each
    to the text the one before it left. Places beyond the text are moved to
    its end, and null edits or a null array change nothing. Returns doc_id,
    tokens_before, tokens_after, chars_after and chars_encoded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(ranks)
        for batch in batches:
            rows = []
            for text, tree, edits in zip(*(batch.column(c) for c in ("text", "tree", "edits"))):
                text, held, encoded = text.as_py() or "", SegmentTree(**tree.as_py()), 0
                before = held.tokens[1]
                for e in edits.as_py() or []:
                    if e is not None:
                        text, n = held.edit(text, e["at"] or 0, e["removed"] or 0, e["inserted"] or "", count)
                        encoded += n
                rows.append((before, held.tokens[1], len(text), encoded))
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", "tokens_before", "tokens_after", "chars_after", "chars_encoded"]
    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text", "tree", "edits").mapInArrow(
        run, ", ".join(f"{n} bigint" for n in names)
    )
