"""Toxicity scores from non-negative positive-unlabelled learning.

Only confirmed toxic documents count as labelled; everything else is an
unlabelled mixture holding toxic documents at the rate of the class prior. The
risk of calling a text clean is therefore estimated on the unlabelled texts
minus the share that toxic texts contribute, and kept from going below zero
(otherwise the model would memorise the positives).

The classifier is linear over the distinct words of a text: each word adds the
weights of itself and of its beginnings, so inflected and compound forms of an
abusive word count too. It is trained with numpy on a bounded sample and then
applied to every text where it lies.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

TOXIC_FROM = 0.7
# Words whose weight a worker remembers at most, about 130 bytes each.
REMEMBERED_WORDS = 400_000
WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (3, 4, 5, 6, 7)


def features_of(word: str) -> list[str]:
    """A word, marked as whole, and its beginnings."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Linear model; the score is the logistic function of bias plus the weights of the distinct words."""

    features: dict[str, float]
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.heads = {f[:3] for f in self.features}

    def score(self, text: str | None) -> float:
        known, words = self.known, words_of(text)
        get, heads = self.features.get, self.heads
        for w in words.difference(known):
            known[w] = sum(get(f, 0.0) for f in features_of(w)) if (w + "$")[:3] in heads else 0.0
        total = self.bias + math.fsum(map(known.__getitem__, words))
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))


@dataclass(frozen=True)
class Training:
    """Settings of the fit; the two sample sizes bound what the driver receives."""

    positives: int = 2500
    unlabelled: int = 5000
    least_documents: int = 5
    enrichment: float = 3.0
    steps: int = 200
    rate: float = 0.1
    sparsity: float = 5e-4


class _Rows:
    """Sparse feature counts of a list of documents, each an array of columns with repeats."""

    def __init__(self, docs: list[np.ndarray], width: int):
        cells, count = np.unique(
            np.concatenate([d + np.int64(i) * width for i, d in enumerate(docs)]), return_counts=True
        )
        self.row, self.column, self.value = cells // width, cells % width, count.astype(float)
        self.shape = len(docs), width

    def documents_with(self) -> np.ndarray:
        return np.bincount(self.column, minlength=self.shape[1])

    def keep(self, columns: np.ndarray) -> None:
        to = np.full(self.shape[1], -1)
        to[columns] = np.arange(len(columns))
        held = to[self.column] >= 0
        self.row, self.column, self.value = self.row[held], to[self.column[held]], self.value[held]
        self.shape = self.shape[0], len(columns)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.shape[0])

    def gradient(self, slope: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, self.value * slope[self.row], self.shape[1])


def fit(positive: list[str], unlabelled: list[str], prior: float, how: Training = Training()) -> ToxicityModel:
    """Minimise the non-negative risk estimate over documents given as their distinct words, separated by spaces.

    Features are those found in ``least_documents`` toxic texts and at least
    ``enrichment`` times as often there as in unlabelled ones. Without toxic or
    without unlabelled texts every score equals the prior.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    start = math.log(prior / (1 - prior))
    if not positive or not unlabelled:
        return ToxicityModel({}, start)
    index: dict[str, int] = {}
    for words in positive:
        for w in words.split():
            for f in features_of(w):
                index.setdefault(f, len(index))
    held: dict[str, list[int]] = {}

    def columns(doc: str) -> np.ndarray:
        words = doc.split()
        for w in set(words).difference(held):
            held[w] = [index[f] for f in features_of(w) if f in index]
        return np.fromiter(chain.from_iterable(map(held.__getitem__, words)), np.int64)

    p, u = (_Rows([columns(d) for d in docs], max(len(index), 1)) for docs in (positive, unlabelled))
    in_p, in_u = p.documents_with(), u.documents_with()
    told = np.flatnonzero(
        (in_p >= how.least_documents) & (in_p / len(positive) >= how.enrichment * in_u / len(unlabelled))
    )
    p.keep(told)
    u.keep(told)
    weights = np.append(np.zeros(len(told)), start)
    first, second = np.zeros(len(weights)), np.zeros(len(weights))
    for step in range(1, how.steps + 1):
        of_p, of_u = (1 / (1 + np.exp(-np.clip(r.times(weights[:-1]) + weights[-1], -30, 30))) for r in (p, u))
        # Logistic loss: -log(s) for toxic, -log(1 - s) for clean.
        clean_risk = prior * np.log1p(-of_p).mean() - np.log1p(-of_u).mean()
        slope_p, slope_u = prior * (of_p - 1) / len(of_p), np.zeros(len(of_u))
        if clean_risk >= 0:
            slope_p, slope_u = slope_p - prior * of_p / len(of_p), of_u / len(of_u)
        slope = np.append(p.gradient(slope_p) + u.gradient(slope_u), slope_p.sum() + slope_u.sum())
        slope[:-1] += how.sparsity * np.sign(weights[:-1])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        weights = weights - how.rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    names = list(index)
    return ToxicityModel({names[c]: float(w) for c, w in zip(told, weights)}, float(weights[-1]))


def _distinct_words(docs: DataFrame, ids: DataFrame) -> list[str]:
    """Distinct words of the chosen documents; only they and not the texts reach the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [" ".join(sorted(words_of(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"words": pa.array(words, pa.string())})

    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text").mapInArrow(run, "words string")
    return [r["words"] for r in chosen.toLocalIterator()]


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None, how: Training = Training()) -> ToxicityModel:
    """Learn from rows of ``labels`` with ``toxic`` 1 and from unlabelled texts.

    ``usable`` is a condition on ``doc_id`` that says which documents may be
    learnt from. Both samples are the rows with the smallest hashed ids, so a
    rerun picks the same ones. The class prior is the share of toxic rows among
    all usable labels; null labels are ignored.
    """
    usable = F.lit(True) if usable is None else usable
    labels = labels.where(usable & F.col("toxic").isNotNull()).select("doc_id", "toxic")

    def sample(rows: DataFrame, most: int) -> DataFrame:
        ids = rows.where(F.col("doc_id").isNotNull()).select("doc_id")
        return ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct()

    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    positive = _distinct_words(docs, sample(labels.where("toxic = 1"), how.positives))
    unlabelled = _distinct_words(docs, sample(docs.where(usable), how.unlabelled))
    return fit(positive, unlabelled, prior, how)


def score_documents(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """All columns of ``docs`` plus ``column``, from 0 to 1; higher means likelier toxic.

    A null or empty text has no words and gets the model's base rate. A column
    that already has that name is replaced.
    """
    shared: Broadcast = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, column])
        # The worker goes on to other tasks; what it remembers of these texts must not stay with it.
        model.known.clear()

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))
