"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of words of the normalised items. Streaming a
document's words through it gives, at each word, the length of the longest run
ending there that some item contains. Words covered by a run of ``window``
words, or by a whole item shorter than that, are contaminated.

Items are broadcast in shards of at most ``SHARD_WORDS`` words and a worker
holds the automaton of one shard at a time, so a larger benchmark costs more
time per batch of documents, never more memory. Documents are not shuffled.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 10
SHARD_WORDS = 200_000

# Digits, ASCII letters (lower-cased) and every byte of a non-ASCII character belong to words.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() or b >= 128 else 32 for b in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | bytes | None) -> list[bytes]:
    """Normalised words of a text in order; a null text has none."""
    data = text.encode() if isinstance(text, str) else text or b""
    return data.translate(WORD_BYTES).split()


def _stretches(mask: np.ndarray) -> list[list[int]]:
    """Start and end of every unbroken run of true values."""
    return np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])))).reshape(-1, 2).tolist()


class ItemAutomaton:
    """Suffix automaton over the word sequences of many items, with the items each window occurs in."""

    def __init__(self, items: Iterable[tuple[int, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(i, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in ws]) for i, ws in items if ws]
        self.shortest = min((min(window, len(ws)) for _, ws in items), default=window)
        for _, ws in items:
            state = 0
            for w in ws:
                state = self._extend(state, w)
        pairs = {a * len(self.vocabulary) + b for _, ws in items for a, b in zip(ws, ws[1:])}
        self.pairs = np.array(sorted(pairs), np.int64)
        # Where each window ends: the state holding that run of words, and the items it occurs in.
        self.found: list[dict[int, set[int]]] = [{} for _ in self.next]
        for item, ws in items:
            for state, matched in self.walk(ws):
                size = min(window, len(ws))
                if matched >= size:
                    self.found[self._shorten(state, size)].setdefault(size, set()).add(item)
        self.sizes = sorted({size for held in self.found for size in held})

    def _extend(self, last: int, word: int) -> int:
        """Append a word after state ``last``, reusing what earlier items have built."""
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        state = self._add(self.length[last] + 1, {}, 0)
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = state
            p = self.link[p]
        if p >= 0:
            q = self.next[p][word]
            self.link[state] = q if self.length[q] == self.length[p] + 1 else self._split(p, word, q)
        return state

    def _add(self, length: int, following: dict[int, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: int, q: int) -> int:
        """Give the shorter runs of state ``q`` a state of their own."""
        short = self._add(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = short
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = short
            p = self.link[p]
        return short

    def _shorten(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a run that has at least so many."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def walk(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """State and longest matching length after each word; unknown words are -1."""
        state = matched = 0
        for w in words:
            while state and w not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if w in self.next[state]:
                state = self.next[state][w]
                matched += 1
            yield state, matched

    def _runs(self, ids: np.ndarray) -> list[list[int]]:
        """Stretches that can hold a window: every word and every pair of neighbours stands in some item."""
        if self.shortest == 1:
            return _stretches(ids >= 0)
        first = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        codes = ids[first].astype(np.int64) * len(self.vocabulary) + ids[first + 1]
        linked = np.zeros(max(len(ids) - 1, 0), bool)
        if len(self.pairs):
            linked[first] = self.pairs[np.searchsorted(self.pairs, codes).clip(max=len(self.pairs) - 1)] == codes
        return [[start, end + 1] for start, end in _stretches(linked) if end - start >= self.shortest - 1]

    def match(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words of a document are hit, and the items with a window in it."""
        n, least = len(words), self.shortest
        hit, items = np.zeros(n, bool), set()
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, n)
        for start, end in self._runs(ids):
            for at, (state, matched) in enumerate(self.walk(ids[start:end].tolist()), start + 1):
                if matched < least:
                    continue
                for size in self.sizes:
                    if size > matched:
                        break
                    if found := self.found[self._shorten(state, size)].get(size):
                        hit[at - size : at] = True
                        items |= found
        return hit, items


@lru_cache(1)
def _automaton(shard: Broadcast, window: int) -> ItemAutomaton:
    return ItemAutomaton(shard.value, window)


def item_shards(benchmark: DataFrame, window: int, most_words: int) -> list[Broadcast]:
    """Test items with their words, broadcast in groups of at most ``most_words`` words or one item."""
    context = benchmark.sparkSession.sparkContext
    shards, shard, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        words = words_of(row["text"])
        if shard and size + len(words) > most_words:
            shards.append(context.broadcast(shard))
            shard, size = [], 0
        shard.append((row["item_id"], words))
        size += len(words)
    return [*shards, context.broadcast(shard)]


def _match_all(texts: list[list[bytes]], shards: list[Broadcast], window: int) -> list[tuple[np.ndarray, set[int]]]:
    """Hits of each text over all shards; a worker holds the automaton of one shard at a time."""
    found = [(np.zeros(len(words), bool), set()) for words in texts]
    for shard in shards:
        automaton = _automaton(shard, window)
        for words, (hit, items) in zip(texts, found):
            more_hit, more_items = automaton.match(words)
            hit |= more_hit
            items |= more_items
    return found


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Match every document against every test item.

    Returns one row per document: doc_id, n_words, n_hit, n_items,
    items_sha256 (SHA-256 of the matching item ids, sorted as strings and
    joined by commas) and contaminated. Null and empty texts have no words;
    an empty benchmark matches nothing; items without words are ignored;
    repeated items count once by their id, repeated documents are matched each.
    """
    shards = item_shards(benchmark, window, shard_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [words_of(t.as_py()) for t in batch.column("text")]
            found = _match_all(texts, shards, window)
            named = [",".join(sorted(map(str, items))) for _, items in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "n_words": pa.array(map(len, texts), pa.int64()),
                    "n_hit": pa.array([int(hit.sum()) for hit, _ in found], pa.int64()),
                    "n_items": pa.array([len(items) for _, items in found], pa.int64()),
                    "items_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in named], pa.string()),
                }
            )

    out = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string"
    )
    return out.withColumn("contaminated", F.col("n_hit") > 0)


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.8,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Cut benchmark passages out of the documents; drop those made up of little else.

    Every span of words matching ``window`` or more consecutive item words (or
    a whole shorter item) is cut from the text, until none is left. A document
    in which such spans cover more than ``max_coverage`` of the words is
    dropped. All other documents, those with null or empty texts included,
    come back unchanged, with all their columns; an ``n_chars`` column follows
    the text.
    """
    shards = item_shards(benchmark, window, shard_words)

    def cut(text: str, hit: np.ndarray) -> str | None:
        if hit.mean() > max_coverage:
            return None
        while hit.any():
            places = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for first, after in _stretches(hit):
                kept.append(text[at : places[first][0]])
                at = places[after - 1][1]
            text = "".join([*kept, text[at:]])
            # What stood around a passage may itself form one now.
            hit = _match_all([words_of(text)], shards, window)[0][0]
        return text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = batch.column(place).to_pylist()
            found = _match_all([words_of(t) for t in texts], shards, window)
            changed = {i: cut(texts[i], hit) for i, (hit, _) in enumerate(found) if hit.any()}
            if changed:
                texts = [changed.get(i, t) for i, t in enumerate(texts)]
                batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
                batch = batch.filter(pa.array([changed.get(i, "") is not None for i in range(len(texts))]))
            yield batch

    out = docs.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out
