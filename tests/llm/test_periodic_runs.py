"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.periodic_runs import LEAST_REPEATS, LEAST_WORDS, detect_runs, find_runs

units = st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=7), st.integers(1, 9), st.integers(0, 4))


def every_run(words):
    found = set()
    for period in range(1, len(words) // LEAST_REPEATS + 1):
        i = period
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - period]:
                i += 1
            length = i - start + period
            run = words[start - period : i]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if length >= max(LEAST_WORDS, LEAST_REPEATS * period) and not smaller:
                found.add((start - period, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@given(parts=st.lists(units, max_size=6))
@settings(max_examples=500, deadline=None)
def test_equals_trying_every_period(parts):
    words = [w for unit, repeats, cut in parts for w in (unit * repeats)[cut:]]
    assert find_runs(np.array(words, np.int64)) == every_run(words)


def test_long_texts_take_seconds():
    """One word, a long repeated passage, a random text of two words, and one that repeats without ever reaching four times."""
    dice = np.random.default_rng(1)
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert find_runs(np.tile(dice.integers(0, 900, 20_000), 6)) == [(0, 120_000, 20_000)]
    assert len(find_runs(dice.integers(0, 2, 100_000))) > 1000
    a, b = [0], [0, 1]
    while len(b) < 100_000:
        a, b = b, b + a
    assert find_runs(np.array(b)) == []


def test_documents(spark):
    texts = {
        1: None,
        2: " \n",
        3: "x " + "a b " * 5 + "a y",
        4: "no repeats here",
        5: "z " * 6,
        6: "a a a a a",
        7: "t u " * 6 + "é " * 12,
    }
    rows = [(i, t, "clash", 1) for i, t in texts.items()] + [(5, texts[5], None, None), (None, "q " * 7, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    found = {r["doc_id"]: r for r in detect_runs(docs).collect()}
    runs = {i: [tuple(run) for run in r["runs"]] for i, r in found.items()}
    assert runs == {1: [], 2: [], 3: [(1, 11, 2)], 4: [], 5: [(0, 6, 1)], 6: [], 7: [(0, 6, 1), (6, 12, 1)], None: [(0, 7, 1)]}
    assert tuple(found[7]["strongest"]) == (6, 12, 1)
    assert found[4]["strongest"] is None
    assert [found[i]["collapsed_text"] for i in (1, 2, 3, 5)] == ["", "", "x a b y", "z"]
    assert detect_runs(docs).count() == len(rows)
    assert detect_runs(docs.limit(0)).count() == 0
