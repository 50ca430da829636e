"""Algorithms of the text operators on small random inputs, against plain statements of what they compute."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm import decontamination, license_scan, lm_scoring, simhash, token_counts, toxicity
from ledgerlake.llm.bpe_codec import load_codec, tokenizer_path


@pytest.fixture(scope="module")
def rng() -> random.Random:
    return random.Random(5)


def test_codec_equals_the_tokenizers_library(rng):
    path = tokenizer_path("word_bpe_49k.json")
    codec, library = load_codec(path), Tokenizer.from_file(path)
    letters = "abcdeiorstnhl'ßéÉΣσςİıǅ  \x1c\x1f\x85\xa0　̧́한中١½😀👍🏽\x00,.!_"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    texts += ["a<|endoftext|>b <|STARTOFTEXT|><|startoftext|>", "", " \n"]
    # Unbroken runs longer than the encoder's window.
    texts += ["".join(rng.choice("etaoin"[: rng.choice([2, 6])]) for _ in range(4 * codec.window)) for _ in range(8)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids, repr(text[:80])
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_readable_text_waits_for_whole_characters():
    codec = load_codec(tokenizer_path("word_bpe_49k.json"))
    assert "".join(codec.readable(codec.encode("Wörld 😀 한"))) == "wörld 😀 한 "


def test_item_automaton_equals_window_search(rng):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return word.findall("".join(c.lower() if c.isascii() else c for c in text))

    for _ in range(1500):
        letters, window = rng.choice(["a b", "a b c é Ü", "A B c d e"]).split(), rng.choice([2, 3, 4])

        def text(most):
            return "".join(rng.choice(letters) + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(0, most)))

        items, doc = [(i, text(9)) for i in range(rng.randint(0, 5))], text(25)
        automaton = decontamination.ItemAutomaton([(i, decontamination.words_of(t)) for i, t in items], window)
        found, there = automaton.match(decontamination.words_of(doc))
        ws, hit, ids = words(doc), [False] * len(words(doc)), set()
        for i, item in items:
            size = min(window, len(words(item)))
            runs = {tuple(words(item)[k : k + size]) for k in range(len(words(item)) - size + 1)} if size else set()
            for k in range(len(ws) - size + 1):
                if tuple(ws[k : k + size]) in runs:
                    ids.add(i)
                    hit[k : k + size] = [True] * size
        assert found.tolist() == hit and there == ids


def test_golay_keys_meet_within_three_bits():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    close = prints.copy()
    for i in range(len(close)):
        for bit in rng.choice(64, rng.integers(0, 4), replace=False):
            close[i] ^= np.uint64(1 << int(bit))
    keys = [set() for _ in range(3000)]
    for row, key in zip(*simhash.golay_keys(np.concatenate([prints, close]))):
        keys[row].add(key)
    assert all(keys[i] & keys[i + 1500] for i in range(1500))


def test_edits_keep_exact_token_counts(rng, monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 8)
    count = token_counts.load_counter(tokenizer_path("byte_bpe_50k.tiktoken"))

    def text(n):
        return "".join(rng.choice("ab 'st  \n\t1é, .我") for _ in range(n))

    for _ in range(1500):
        now = text(rng.choice([0, 1, 5, 40, 120]))
        tree = token_counts.SegmentTree.of(now, count)
        for _ in range(4):
            at, removed, new = rng.randint(-2, len(now) + 3), rng.choice([0, 1, 3, 30]), text(rng.choice([0, 1, 20]))
            place = min(max(at, 0), len(now))
            want = now[:place] + new + now[place + removed :]
            now, _ = tree.edit(now, at, removed, new, count)
            assert now == want and tree.tokens[1] == count(now)


def test_mixture_weights_favour_what_predicts_held_out_text():
    # Two words that always follow each other, then contexts followed by words never seen.
    bucket, uniform = np.array([1, 1]), np.full(2, 1 / 1022)
    pair, _ = lm_scoring.learn_weights(np.array([500, 500]), bucket, np.stack([np.ones(2), np.full(2, 0.5), uniform]))
    assert pair[1] > 0.9
    pair, word = lm_scoring.learn_weights(np.array([2550, 2550]), bucket, np.stack([np.zeros(2), np.zeros(2), uniform]))
    assert (1 - pair[1]) * (1 - word) > 0.9


def test_toxicity_finds_words_that_only_confirmed_texts_have():
    rng = np.random.default_rng(0)
    plain = [f"word{chr(97 + i)}x" for i in range(26)]

    def doc(*more):
        return " ".join([*set(rng.choice(plain, 12)), *more])

    toxic = [doc(f"vile{chr(97 + i % 5)}") for i in range(100)]
    model = toxicity.fit(toxic, [*toxic[:30], *(doc() for _ in range(270))], 0.1)
    assert model.score("wordax vilea wordbx") > 0.7 > 0.3 > model.score("wordax wordbx")
    # A form never seen still has the beginning of the abusive word.
    assert model.score("wordax vilezz wordbx") > 0.5
    assert model.score(None) == model.score("") < 0.3
    assert toxicity.fit([], [], 0.1).score("any") == pytest.approx(0.1)


def test_license_model_tells_families_and_other_uses_apart():
    model = license_scan.fit([["the", "road", "was", "long"], ["we", "sell", "fresh", "bread"]] * 50)
    text = "Intro.\nLicensed under the Apache License, Version 2.0.\n\nReleased under the MIT License.\n"
    assert [(n["paragraph"], n["family"]) for n in model.notices(text)] == [(1, "Apache-2.0"), (3, "MIT")]
    for other in ("A driver's license is required.", "the terms of the contract", "", None):
        assert model.notices(other) == []


def test_license_notices_need_no_keyword():
    model = license_scan.fit([["the", "road", "was", "long"], ["we", "sell", "fresh", "bread"]] * 50)
    text = "Text available under CC BY 4.0\nText available under CC BY-SA 4.0"
    assert [n["family"] for n in model.notices(text)] == ["CC-BY-4.0", "CC-BY-SA-4.0"]


def test_license_notices_wrapped_over_lines():
    model = license_scan.fit([["the", "road", "was", "long"], ["we", "sell", "fresh", "bread"]] * 50)
    text = """# A tool for roads.
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# Released under the
# MIT License.
# Licensed under CC BY 4.0.
"""
    assert [(n["paragraph"], n["family"]) for n in model.notices(text)] == [(2, "GPL-3.0"), (7, "MIT"), (9, "CC-BY-4.0")]


def test_short_license_notices_and_several_on_a_line():
    model = license_scan.fit([["the", "road", "was", "long"], ["we", "sell", "fresh", "bread"]] * 50)
    for text, families in (
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
        ("SPDX-License-Identifier: (Apache-2.0 OR MIT) AND ISC", ["Apache-2.0", "ISC", "MIT"]),
        ("SPDX-License-Identifier: Unheard-Of", []),
        ("MIT License", ["MIT"]),
        ("License: MIT", ["MIT"]),
        ("Licensed under GPLv3", ["GPL-3.0"]),
        ("This is distributed under the MIT licence", ["MIT"]),
        ("It uses the BSD license", ["BSD"]),
        ("Dual licensed under the MIT License and the Apache License, Version 2.0", ["Apache-2.0", "MIT"]),
    ):
        assert sorted(n["family"] for n in model.notices(text)) == families, text


def test_close_relatives_among_licenses_are_told_apart():
    model = license_scan.fit([["the", "road", "was", "long"], ["we", "sell", "fresh", "bread"]] * 50)
    for family, notices in license_scan.TEMPLATES.items():
        assert {model.classify(notice)[0] for notice in notices} == {family}
    gnu = """it under the terms of the GNU {} as published by the
Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
    for text, family in (
        (gnu.format("Affero General Public License", "3"), "AGPL-3.0"),
        (gnu.format("General Public License", "3"), "GPL-3.0"),
        (gnu.format("General Public License", "2"), "GPL-2.0"),
        (gnu.format("Lesser General Public License", "2.1"), "LGPL-2.1"),
        ("Photos are licensed under CC BY 3.0.", "CC-BY-3.0"),
        ("Photos are licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Text released under CC0 1.0.", "CC0-1.0"),
        ("Released under the 2-clause BSD license", "BSD-2-Clause"),
        ("Code licensed under the ISC license", "ISC"),
    ):
        assert [n["family"] for n in model.notices(text)] == [family]


def test_tokenizer_folder_can_be_named():
    assert tokenizer_path("x.json", "/models") == os.path.join("/models", "x.json")
