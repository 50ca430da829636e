"""Licence notices found by a paragraph classifier and confirmed against templates.

A multinomial logistic regression over word uni- and bigrams tells the licence
families apart, with one more class for paragraphs that name none. It is trained
on varied copies of the template notices and on paragraphs of the corpus. Its
confidence is calibrated on paragraphs it was not trained on, and a prediction
counts only if the paragraph also shares enough word pairs with a template of
the predicted family.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import some_documents


def _gnu(name: str, short: str, *versions: str) -> tuple[str, ...]:
    """Short notices and the file header of a GNU licence; versions as they are written."""
    return tuple(
        notice
        for version in versions
        for notice in (
            f"GNU {name}, version {version}",
            f"under {short}v{version}",
            f"under the {short} version {version}",
            f"Licensed under the GNU {name}, version {version}.",
            f"This work is licensed under the GNU {name}, version {version}.",
            f"redistribute it and/or modify it under the terms of the GNU {name} version {version}",
            f"redistribute it and/or modify it under the terms of the GNU {name} as published by the "
            f"Free Software Foundation, either version {version} of the License, or (at your option) any later version",
        )
    )


def _creative_commons() -> dict[str, tuple[str, ...]]:
    terms = {"": "", "-NC": "-NonCommercial", "-SA": "-ShareAlike", "-ND": "-NoDerivatives"}
    terms |= {"-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
    ports = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}
    return {
        f"CC-BY{short}-{version}": (
            f"Licensed under CC BY{short} {version}.",
            f"This work is licensed under a Creative Commons Attribution{long} {version} {port} License",
        )
        for short, long in terms.items()
        for version, port in ports.items()
    }


# Common short notices by SPDX identifier of the licence.
TEMPLATES = {
    "0BSD": ("Released under the Zero-Clause BSD License", "Licensed under the BSD Zero Clause License"),
    "AGPL-3.0": _gnu("Affero General Public License", "AGPL", "3"),
    "Apache-1.1": ("Licensed under the Apache Software License, Version 1.1",),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance",
        "This project is released under the Apache 2.0 license",
    ),
    "Artistic-2.0": ("Licensed under the Artistic License 2.0", "under the terms of the Artistic License, version 2.0"),
    # Notices that leave open which BSD licence they mean.
    "BSD": ("BSD License", "BSD-style license"),
    "BSD-2-Clause": (
        "2-clause BSD License",
        "BSD 2-Clause",
        "Released under the 2-clause BSD License",
        "Licensed under the BSD 2-Clause License",
        "Licensed under the Simplified BSD License",
    ),
    "BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "3-clause BSD License",
        "BSD 3-Clause",
        "Released under the 3-clause BSD License",
        "Licensed under the BSD 3-Clause License",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    **_creative_commons(),
    "CC0-1.0": (
        "Released under CC0 1.0.",
        "Licensed under the CC0 1.0 Universal Public Domain Dedication",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    "CDDL-1.0": ("subject to the terms of the Common Development and Distribution License, Version 1.0",),
    "CDDL-1.1": ("subject to the terms of the Common Development and Distribution License, Version 1.1",),
    "ECL-2.0": ("Licensed under the Educational Community License, Version 2.0",),
    "EPL-1.0": ("made available under the terms of the Eclipse Public License v1.0",),
    "EPL-2.0": ("made available under the terms of the Eclipse Public License v. 2.0",),
    "EUPL-1.1": ("Licensed under the European Union Public Licence, Version 1.1",),
    "EUPL-1.2": ("Licensed under the European Union Public Licence, Version 1.2",),
    "GFDL-1.2": ("under the terms of the GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("under the terms of the GNU Free Documentation License, Version 1.3",),
    "GPL-2.0": _gnu("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu("General Public License", "GPL", "3"),
    "ISC": (
        "ISC License",
        "Released under the ISC License",
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "LGPL-2.0": _gnu("Library General Public License", "LGPL", "2"),
    "LGPL-2.1": _gnu("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu("Lesser General Public License", "LGPL", "3"),
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "MPL-1.1": ("The contents of this file are subject to the Mozilla Public License Version 1.1",),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0",
    ),
    "MS-PL": ("Licensed under the Microsoft Public License",),
    "ODbL-1.0": ("made available under the Open Database License",),
    "OFL-1.1": ("This Font Software is licensed under the SIL Open Font License, Version 1.1.",),
    "PostgreSQL": ("PostgreSQL License", "Released under the PostgreSQL License"),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "WTFPL": ("under the terms of the Do What The Fuck You Want To Public License",),
    "Zlib": (
        "zlib License",
        "Released under the zlib License",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications",
    ),
}
# Package metadata and "SPDX-License-Identifier:" lines give the identifier itself.
TEMPLATES = {family: (*notices, f"Identifier: {family}", f"License: {family}") for family, notices in TEMPLATES.items()}
UNKNOWN = ""
WORD = re.compile(r"[a-z]+|\d+")
SPDX_LINE = re.compile("spdx-license-identifier:[^\n]*")
# So many words may stand between two parts of a wrapped notice.
NEAR = 8
COPIES = 40
BACKGROUND = 4000


def words_of(paragraph: str) -> list[str]:
    """Lower-cased words and numbers; the two spellings of licence, and GPLv3 and GPL version 3, come out alike."""
    text = paragraph.lower().replace("licence", "license").replace("gplv", "gpl v").replace("version", "v")
    # Each part of "SPDX-License-Identifier: A OR B" is an identifier.
    text = SPDX_LINE.sub(lambda line: line[0].replace(" or ", " identifier ").replace(" and ", " identifier "), text)
    return WORD.findall(text)


def pairs_of(words: list[str]) -> set[tuple[str, ...]]:
    return set(zip(words, words[1:]))


def places_of(words: list[str]) -> dict[tuple[str, ...], int]:
    """Word pairs of a template with their order."""
    return {pair: i for i, pair in enumerate(zip(words, words[1:]))}


@dataclass
class LicenseModel:
    features: dict[tuple[str, ...], int]
    weights: np.ndarray
    families: list[str]
    temperature: float
    least_probability: float = 0.8
    least_overlap: float = 0.6

    def __post_init__(self) -> None:
        self.templates = {k: [places_of(words_of(t)) for t in v] for k, v in TEMPLATES.items()}
        self.pairs = frozenset().union(*(t for ts in self.templates.values() for t in ts))

    def fitting(self, words: list[str]) -> list[dict[tuple[str, ...], int]]:
        """Templates of which the words hold enough pairs; without one, no part of them can be a notice."""
        held = self.pairs.intersection(zip(words, words[1:]))
        return [t for ts in self.templates.values() for t in ts if held and len(t.keys() & held) >= self.least_overlap * len(t)]

    def probabilities(self, words: list[str]) -> np.ndarray:
        held = {self.features[f] for f in [*((w,) for w in words), *zip(words, words[1:])] if f in self.features}
        logits = (self.weights[-1] + self.weights[sorted(held)].sum(axis=0)) / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def classify(self, paragraph: str) -> tuple[str, float, float]:
        """Family (empty if none), its probability, and the best share of a template's word pairs found."""
        words = words_of(paragraph)
        odds = self.probabilities(words)
        best = int(odds.argmax())
        family = self.families[best]
        pairs = pairs_of(words)
        fit = {k: max(len(t.keys() & pairs) / len(t) for t in ts) for k, ts in self.templates.items()}
        overlap = fit.get(family, 0.0)
        # A paragraph that fits another family's template better does not confirm the prediction.
        if odds[best] < self.least_probability or overlap < max(self.least_overlap, *fit.values()):
            family = UNKNOWN
        return family, float(odds[best]), overlap

    def _runs(self, words: list[str], template: dict[tuple[str, ...], int]) -> Iterator[tuple[int, ...]]:
        """Shortest runs of words that hold enough of a template, with what follows closely: where its pairs stand."""
        hits = [(i, p) for i, p in enumerate(zip(words, words[1:])) if p in template]
        held: Counter[tuple[str, ...]] = Counter()
        first = 0

        def follows(a: int, b: int) -> bool:
            return hits[b][0] - hits[a][0] <= NEAR and template[hits[a][1]] < template[hits[b][1]]

        for last, (_, pair) in enumerate(hits):
            held[pair] += 1
            while held[hits[first][1]] > 1:
                held[hits[first][1]] -= 1
                first += 1
            if len(+held) < self.least_overlap * len(template):
                continue
            # The rest of the notice may stand around it, in the template's order.
            start, end, seen = first, last, set(+held)
            while end + 1 < len(hits) and follows(end, end + 1) and hits[end + 1][1] not in seen:
                end += 1
                seen.add(hits[end][1])
            while start and follows(start - 1, start) and hits[start - 1][1] not in seen:
                start -= 1
                seen.add(hits[start][1])
            yield tuple(place for place, _ in hits[start : end + 1])
            held[hits[first][1]] -= 1
            first += 1

    def notices(self, text: str | None) -> list[dict]:
        """Confirmed notices of a text, each with the number of its first line, from zero.

        A notice may be wrapped over neighbouring lines; a line without words,
        such as an empty comment, ends it. Of notices that share words the one
        closest to its template counts, so one line can hold several.
        """
        if not self.fitting(words_of(text or "")):
            return []
        of_line = [words_of(line) for line in text.split("\n")]
        found = []
        for wordy, block in groupby(range(len(of_line)), lambda i: bool(of_line[i])):
            if wordy:
                lines = [i for i in block for _ in of_line[i]]
                words = [w for i in range(lines[0], lines[-1] + 1) for w in of_line[i]]
                found += self._notices_of_block(words, lines)
        return found

    def _notices_of_block(self, words: list[str], lines: list[int]) -> list[dict]:
        runs = set()
        for template in self.fitting(words):
            runs |= {(-len(run) / len(template), -len(run), run[-1] - run[0], run) for run in self._runs(words, template)}
        found, taken = [], set()
        for *_, run in sorted(runs):
            held = {place + i for place in run for i in (0, 1)}
            if taken.isdisjoint(held):
                # Another notice may stand between the parts of this one; then its own words decide.
                for part in (range(run[0], run[-1] + 2), sorted(held)):
                    family, probability, overlap = self.classify(" ".join(words[i] for i in part))
                    if family:
                        notice = {"paragraph": lines[run[0]], "family": family, "probability": probability, "overlap": overlap}
                        found.append((run[0], notice))
                        taken |= held
                        break
        return [notice for _, notice in sorted(found, key=lambda n: n[0])]


def varied(notice: str, rng: np.random.Generator, filler: np.ndarray) -> list[str]:
    """The words of a notice with a few lost or foreign ones and some text around it."""
    words = [w for w in words_of(notice) if rng.random() > 0.05]
    around = [str(w) for w in rng.choice(filler, rng.integers(0, 12))] if len(filler) else []
    cut = int(rng.integers(0, len(around) + 1))
    return around[:cut] + words + around[cut:]


def fit(background: list[list[str]], steps: int = 200, seed: int = 7) -> LicenseModel:
    """Train on varied templates and on background paragraphs; a fifth of both calibrates the confidence."""
    rng = np.random.default_rng(seed)
    families = [UNKNOWN, *TEMPLATES]
    filler = np.array(sorted({w for p in background for w in p}))
    rows = [(p, 0) for p in background]
    templates = [(label, pairs_of(words_of(t))) for label, ts in enumerate(TEMPLATES.values(), 1) for t in ts]

    def closest(words: list[str]) -> set[int]:
        held = pairs_of(words)
        # Of templates held whole, the longest says most.
        fits = [((len(t & held) / len(t), len(t)), label) for label, t in templates]
        best = max(fits)[0]
        return {label for fit, label in fits if fit == best}

    for label, notices in enumerate(TEMPLATES.values(), 1):
        copies = [varied(n, rng, filler) for n in notices for _ in range(COPIES)]
        # A copy that lost what sets it apart from a close relative, such as the version, teaches nothing.
        rows += [(words, label) for words in copies if closest(words) == {label}]
    vocabulary = sorted({w for n in TEMPLATES.values() for t in n for w in words_of(t)})
    # Words of licences in no order name none.
    rows += [([str(w) for w in rng.choice(vocabulary, rng.integers(1, 12))], 0) for _ in range(10 * COPIES)]
    known = {(w,) for w in vocabulary} | {p for n in TEMPLATES.values() for t in n for p in pairs_of(words_of(t))}
    features = {f: i for i, f in enumerate(sorted(known))}
    inputs = np.zeros((len(rows), len(features) + 1), np.float32)
    inputs[:, -1] = 1
    for i, (words, _) in enumerate(rows):
        for f in [*((w,) for w in words), *zip(words, words[1:])]:
            if f in features:
                inputs[i, features[f]] = 1
    wanted = np.eye(len(families), dtype=np.float32)[[label for _, label in rows]]
    held = rng.random(len(rows)) < 0.2
    weights = np.zeros((inputs.shape[1], len(families)), np.float32)

    def shares(logits: np.ndarray) -> np.ndarray:
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    x, y = inputs[~held], wanted[~held]
    # With this momentum a step goes as far as ten plain ones.
    change = np.zeros_like(weights)
    for _ in range(steps):
        change = 0.9 * change - 2.0 * (x.T @ (shares(x @ weights) - y) / len(x) + 1e-5 * weights)
        weights += change
    logits = inputs[held] @ weights

    def surprise(temperature: float) -> float:
        return -np.log((shares(logits / temperature) * wanted[held]).sum(axis=1) + 1e-12).mean()

    return LicenseModel(features, weights, families, min((0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 2.8), key=surprise))


def train(docs: DataFrame, background: int = BACKGROUND) -> LicenseModel:
    """Train with the first paragraphs of a bounded sample of documents as background.

    The sample is the ``background`` documents with the smallest hashed ids, and
    the first 500 characters of their first paragraphs. One that holds a notice
    itself is left out.
    """
    firsts = docs.where("text is not null").select("doc_id", F.substring(F.substring_index("text", "\n", 1), 1, 500).alias("line"))
    firsts = some_documents(firsts, background)
    lines = [words_of(r["line"]) for r in firsts.collect()]
    notices = [pairs_of(words_of(t)) for n in TEMPLATES.values() for t in n]
    return fit([ws for ws in lines if not any(len(t & pairs_of(ws)) > len(t) / 2 for t in notices)])


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Licence notices of every document.

    Returns doc_id, families (distinct and sorted, empty if none) and notices:
    number of the first line (paragraph), family, probability and overlap with the template. Null
    and empty texts have none; repeated rows are scanned each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    notice = pa.struct(
        [("paragraph", pa.int64()), ("family", pa.string()), ("probability", pa.float64()), ("overlap", pa.float64())]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.notices(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id"),
                    "families": pa.array([sorted({n["family"] for n in ns}) for ns in found], pa.list_(pa.string())),
                    "notices": pa.array(found, pa.list_(notice)),
                }
            )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        run,
        "doc_id bigint, families array<string>, "
        "notices array<struct<paragraph: bigint, family: string, probability: double, overlap: double>>",
    )
