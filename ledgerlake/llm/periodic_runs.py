"""Periodic runs of words, such as a line repeated over and over, found through a grammar.

A run has a smallest period, and holds it at least ``LEAST_REPEATS`` times and
over at least ``LEAST_WORDS`` words. Every pair of words inside a run comes back,
so a text is first cut where a pair of neighbours does not occur often enough;
most texts fall apart completely. What is left is compressed by Re-Pair: the
most frequent pair becomes a symbol of its own until no pair repeats, and the
rest is paired up to a single root. Every run crosses the border between the
two halves of some symbol and lies within it. So the runs across that border are
computed once per symbol and carried to every place where the symbol stands;
runs that touched a symbol's end go on in a larger one, and the largest wins.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_REPEATS = 4
LEAST_WORDS = 6

Run = tuple[int, int, int]  # start, length, period


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of an array of word ids, by start and period."""
    found: set[Run] = set()
    waiting = [(0, words)]
    while waiting:
        offset, part = waiting.pop()
        pieces = repetitive_parts(part)
        if len(pieces) == 1 and len(pieces[0][1]) == len(part):
            found.update((start + offset, length, period) for start, length, period in grammar_runs(part))
        else:
            waiting.extend((offset + start, piece) for start, piece in pieces)
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_parts(words: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The stretches of words that can hold a run: each pair of neighbours occurs in at least all repeats but one."""
    if len(words) < LEAST_WORDS:
        return []
    _, words = np.unique(words, return_inverse=True)
    pairs = words[:-1] * (int(words.max()) + 1) + words[1:]
    _, group, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    often = np.concatenate([[False], counts[group] >= LEAST_REPEATS - 1, [False]])
    borders = np.flatnonzero(often[1:] != often[:-1]).reshape(-1, 2)
    return [(start, words[start : end + 1]) for start, end in borders.tolist() if end + 1 - start >= LEAST_WORDS]


def grammar_runs(words: np.ndarray) -> set[Run]:
    """Runs of a text, through the symbols of its grammar."""
    pairs = words[:-1].astype(np.int64) * (int(words.max()) + 1) + words[1:]
    order = np.argsort(pairs, kind="stable")
    first = np.searchsorted(pairs[order], pairs)
    behind = np.searchsorted(pairs[order], pairs, side="right")
    best: dict[tuple[int, int], int] = {}
    for places, border, end in symbols(words.tolist()):
        at = places[0]
        pair = at + border - 1
        again = order[first[pair] : behind[pair]]
        for start, length, period in runs_across(words, at, at + border, at + end, again):
            for place in places:
                # Runs of one period that end together are parts of the longest one, as are those that start together.
                begin = start - at + place
                best[begin, period] = max(best.get((begin, period), 0), length)
    return maximal(best)


def maximal(found: dict[tuple[int, int], int]) -> set[Run]:
    """Runs that lie in no longer run of the same period."""
    reach: dict[int, int] = defaultdict(lambda: -1)
    kept = set()
    for (start, period), length in sorted(found.items()):
        if start + length > reach[period]:
            reach[period] = start + length
            kept.add((start, length, period))
    return kept


def runs_across(words: np.ndarray, low: int, border: int, high: int, again: np.ndarray) -> list[Run]:
    """Runs within words[low:high] that hold the words on both sides of ``border``.

    A run goes on for two periods on one side of the border at least, so the
    pair of words at the border comes back one period away: ``again`` lists the
    places of that pair, in order.
    """
    longest = (high - low) // LEAST_REPEATS
    at = border - 1
    near = again[np.searchsorted(again, max(low, at - longest)) : np.searchsorted(again, min(high - 1, at + longest + 1))]
    near = near[near != at]
    # Of each place that comes into question the words further on agree as well, up to a period.
    periods, step = np.abs(near - at), 1
    while len(near) > 8 and step < longest:
        there = np.where(near > at, near + step, near - step)
        inside = (there >= low) & (there < high)
        here = np.where(near > at, at + step, at - step)
        stays = (step >= periods) | inside & (words[np.where(inside, there, at)] == words[np.where(inside, here, at)])
        near, periods = near[stays], periods[stays]
        step *= 2
    found: list[Run] = []
    for period in sorted(set(periods.tolist())):
        if any(period % p == 0 and _covers(start, start + length, period, low, border, high) for start, length, p in found):
            continue
        for probe in {border, border + period - 1}:
            if not low + period <= probe < high or words[probe] != words[probe - period]:
                continue
            end = probe + same_ahead(words, probe, probe - period, high)
            start = probe - period - same_behind(words, probe, probe - period, low)
            if not start < border < end or end - start < max(LEAST_WORDS, LEAST_REPEATS * period):
                continue
            if not any(period % p == 0 and s <= start and end <= s + length for s, length, p in found):
                found.append((start, end - start, period))
    return found


def _covers(start: int, end: int, period: int, low: int, border: int, high: int) -> bool:
    """Whether a run with a divisor of ``period`` must hold all runs of ``period`` at its border.

    Another one could overlap it by less than a period only, and has to find room beyond it.
    """
    ahead = period > end - border + 1 and end + (LEAST_REPEATS - 1) * period <= high
    behind = period > border - start + 1 and start - (LEAST_REPEATS - 1) * period >= low
    return end - start >= period and not ahead and not behind


def same_ahead(words: np.ndarray, a: int, b: int, high: int) -> int:
    """How many words agree from a and from b < a on, up to ``high``."""
    done, step = 0, 16
    while a + done < high:
        size = min(step, high - a - done)
        differs = words[a + done : a + done + size] != words[b + done : b + done + size]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + size, step * 4
    return done


def same_behind(words: np.ndarray, a: int, b: int, low: int) -> int:
    """How many words agree before a and before b < a, down to ``low``."""
    done, step = 0, 16
    while b - done > low:
        size = min(step, b - done - low)
        differs = (words[a - done - size : a - done] != words[b - done - size : b - done])[::-1]
        if differs.any():
            return done + int(differs.argmax())
        done, step = done + size, step * 4
    return done


def symbols(text: list[int]) -> Iterator[tuple[list[int], int, int]]:
    """The symbols of a Re-Pair grammar: all places of each, the length of its left half, and its length.

    Of equally frequent pairs the one seen first is replaced first, which
    keeps the halves of a symbol alike in length and the grammar flat.
    """
    n = len(text)
    symbol, size = text[:], [1] * (max(text) + 1)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    places: dict[tuple[int, int], set[int]] = defaultdict(set)
    for i in range(n - 1):
        places[symbol[i], symbol[i + 1]].add(i)
    # Pairs by how often they occur; a pair may wait under an older count and is then moved on.
    by_count: dict[int, deque] = defaultdict(deque)
    for pair, at in places.items():
        by_count[len(at)].append(pair)
    count = max(by_count, default=0)
    while count > 1:
        if not by_count[count]:
            count -= 1
            continue
        pair = by_count[count].popleft()
        at = places.get(pair, ())
        if len(at) != count:
            if 1 < len(at) < count:
                by_count[len(at)].append(pair)
            continue
        del places[pair]
        left, right = pair
        new = len(size)
        size.append(size[left] + size[right])
        replaced, touched = [], {}
        for i in sorted(at):
            j = after[i]
            if symbol[i] != left or j >= n or symbol[j] != right:
                continue  # overlaps the place before, as in a row of equal words
            replaced.append(i)
            h, k = before[i], after[j]
            if h >= 0:
                places[symbol[h], left].discard(h)
            if k < n:
                places[right, symbol[k]].discard(j)
                before[k] = i
            symbol[i], symbol[j], after[i] = new, -1, k
            for spot, follower in ((h, i), (i, k)):
                if spot >= 0 and follower < n:
                    key = symbol[spot], symbol[follower]
                    places[key].add(spot)
                    touched[key] = None
        for key in touched:
            by_count[min(len(places[key]), count)].append(key)
        if replaced:
            yield replaced, size[left], size[new]
    # No pair repeats: join neighbours until one symbol is left.
    row, i = [], 0
    while i < n:
        row.append((i, size[symbol[i]]))
        i = after[i]
    while len(row) > 1:
        joined = []
        for (start, left_size), (_, right_size) in zip(row[::2], row[1::2]):
            yield [start], left_size, left_size + right_size
            joined.append((start, left_size + right_size))
        row = joined + row[len(row) & ~1 :]


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without the repeats of any run after its first period."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]


def strongest(runs: list[Run]) -> Run | None:
    """The run with the most repeats; of equal ones the first, then the one with the shorter period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def detect_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document, and its text without their repeats.

    Words are what white space of ASCII separates, numbered from 0. Returns one
    row per document: doc_id, runs (start, length and period each, by start,
    then period), strongest (the run with the most repeats, null without runs)
    and collapsed_text. Null and empty texts have no words and no runs;
    repeated rows are handled each; other columns are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_runs, best, texts = [], [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").encode().split()
                known: dict[bytes, int] = {}
                ids = np.frombuffer(array("q", [known.setdefault(w, len(known)) for w in words]), np.int64)
                runs = find_runs(ids)
                top = strongest(runs)
                all_runs.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                best.append(top and dict(zip(("start", "length", "period"), top)))
                texts.append(b" ".join(collapsed(words, runs)).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(all_runs, pa.list_(run)), pa.array(best, run), pa.array(texts, pa.string())],
                ["doc_id", "runs", "strongest", "collapsed_text"],
            )

    kind = "struct<start: bigint, length: bigint, period: bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        work, f"doc_id bigint, runs array<{kind}>, strongest {kind}, collapsed_text string"
    )
