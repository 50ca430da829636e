"""Language-model scores by deleted interpolation of n-gram estimates.

Every word and every pair of neighbouring words of all training texts is
counted:

    P(word | before) = k * n(before, word) / n(before) + (1 - k) * P(word)
    P(word)          = s * n(word) / tokens            + (1 - s) / (distinct words + 1)

``k`` depends on how frequent the context is. ``k`` and ``s`` are learned by
expectation-maximisation on the counts of training texts that were held out of
the estimates.

Texts are handled in blocks. A block sends each of its words and pairs once, as
a 64-bit hash, to the shard that adds up the counts of all blocks, and gets the
totals back in the same order. So only hashes and small numbers are shuffled,
no table of pairs is stored, and no word is hot, however frequent. (Two of four
billion different pairs share a hash with a chance of about one in three.)
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written

END = b""
# Word hashes that a task remembers; the most recently used ones are mostly those of frequent words.
FREQUENT = 1 << 16
BUCKETS = 32
ROUNDS = 30
TOKENS_AT_ONCE = 1 << 20
TOKENS_PER_SHARD = 1 << 21
# What a text is for: only to be scored, to give the estimates, or to set their weights.
SCORED, KEPT, HELD = range(3)
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(text: bytes | None) -> list[bytes]:
    """Words of a text, ASCII lower-cased, and one end."""
    return [*(text or b"").lower().split(), END]


class Vocabulary(dict):
    """Code of each word of a block, in the order of their first places; the end comes first."""

    def __init__(self):
        super().__init__({END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code

    def codes(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))


def contexts_of(codes: np.ndarray) -> np.ndarray:
    """The word before each word of whole texts in a row; as every text closes with an end, each also starts after one."""
    return np.concatenate(([0], codes[:-1]))


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers with as many bytes each as the largest needs, after that number of bytes."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    digits = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], (len(data) - 1) // data[0])
    numbers = np.zeros((digits.shape[1], 8), np.uint8)
    numbers[:, : data[0]] = digits.T
    return numbers.view("<u8").ravel()


@dataclass
class LanguageModel:
    """Training texts; their words and pairs are counted together with the words and pairs of the texts to score."""

    texts: DataFrame


def _texts(docs: DataFrame, purpose: Column, scored: bool) -> DataFrame:
    text, doc_id = F.col("text").cast("binary").alias("text"), F.col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(text, doc_id, purpose.alias("purpose"), F.lit(scored).alias("scored"))


def _training_purpose() -> Column:
    """A fifth of the training texts, by hashed id, sets the weights."""
    return F.when(F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0, HELD).otherwise(KEPT)


def train(docs: DataFrame) -> LanguageModel:
    """A model that learns from all rows of ``docs``; null texts count as empty."""
    return LanguageModel(_texts(docs, _training_purpose(), False))


BLOCKS = pa.schema(
    [
        ("purpose", pa.int32()),
        ("scored", pa.bool_()),
        ("tokens", pa.int64()),
        ("codes", pa.binary()),
        ("hashes", pa.binary()),
        ("lengths", pa.binary()),
        ("doc_ids", pa.list_(pa.int64())),
    ]
)


def text_blocks(texts: DataFrame) -> DataFrame:
    """Texts of one purpose in a row, as codes of their words, with the hash of each code's word."""
    remembered = FREQUENT

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hash = lru_cache(remembered)(lambda word: hashlib.blake2b(word, digest_size=8).digest())
        started: dict[tuple[int, bool], tuple[Vocabulary, list, list]] = {}

        def flush(kind: tuple[int, bool]) -> pa.RecordBatch:
            vocabulary, texts, ids = started.pop(kind)
            codes, lengths = np.concatenate(texts), np.array([len(t) for t in texts])
            hashes = b"\x08" + np.frombuffer(b"".join(map(word_hash, vocabulary)), np.uint8).reshape(-1, 8).T.tobytes()
            row = (*kind, len(codes), packed(codes), hashes, packed(lengths), ids)
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, BLOCKS)], schema=BLOCKS)

        sizes: dict[tuple[int, bool], int] = {}
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "purpose", "scored"))
            for text, doc_id, *kind in zip(batch.column("text"), *columns):
                kind = tuple(kind)
                vocabulary, texts, ids = started.setdefault(kind, (Vocabulary(), [], []))
                texts.append(vocabulary.codes(tokens_of(text.as_py())))
                ids.append(doc_id)
                sizes[kind] = sizes.get(kind, 0) + len(texts[-1])
                if sizes[kind] > TOKENS_AT_ONCE:
                    yield flush(kind)
                    sizes[kind] = 0
        for kind in list(started):
            yield flush(kind)

    schema = "purpose int, scored boolean, tokens bigint, codes binary, hashes binary, lengths binary, doc_ids array<bigint>"
    return texts.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())


class BlockPairs:
    """Distinct pairs of a block, and the keys of its words and then its pairs, in the order of their shards."""

    def __init__(self, codes: bytes, hashes: bytes, shards: int):
        self.codes, words = unpacked(codes).astype(np.int64), unpacked(hashes)
        pairs, self.place, self.n = np.unique(contexts_of(self.codes) << 32 | self.codes, return_inverse=True, return_counts=True)
        self.before, self.word, self.words = pairs >> 32, pairs & 0xFFFFFFFF, len(words)
        keys = np.concatenate([words, words[self.before] * PAIR_FACTOR + words[self.word]])
        # Words have the even shards, pairs the odd ones.
        shard = (keys % np.uint64(shards)).astype(np.int64) * 2 + (np.arange(len(keys)) >= len(words))
        self.order = np.argsort(shard, kind="stable")
        self.keys, self.shard = keys[self.order], shard[self.order]

    def counts(self) -> np.ndarray:
        """How often the block has each key."""
        return np.concatenate([np.bincount(self.codes, minlength=self.words), self.n])[self.order]

    def totals(self, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Totals of the words and of the pairs, from the answers of all shards."""
        found = np.empty(len(self.order))
        found[self.order] = np.concatenate([unpacked(x) for x in answers.sort_by("shard")[column].to_pylist()])
        return found[: self.words], found[self.words :]


def shard_totals(blocks: DataFrame, shards: int) -> DataFrame:
    """For each block and shard, how often all training texts (``n``) and those not held out (``kept``) have its keys.

    ``n`` is given for blocks to score, ``kept`` for held-out ones. A row
    without a block gives the distinct training words of a shard.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                pairs = BlockPairs(block["codes"], block["hashes"], shards)
                counts = pairs.counts()
                found, starts = np.unique(pairs.shard, return_index=True)
                parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(counts)])]
                kinds = (("block", pa.int64()), ("purpose", pa.int32()), ("scored", pa.bool_()))
                same = [pa.array([block[c]] * len(found), t) for c, t in kinds]
                sent = [pa.array([packed(x[part]) for part in parts], pa.binary()) for x in (pairs.keys, counts)]
                yield pa.RecordBatch.from_arrays([pa.array(found), *same, *sent], ["shard", "block", "purpose", "scored", "keys", "counts"])

    def answer(asked: pa.Table) -> pa.Table:
        keys, counts = ([unpacked(x) for x in asked[c].to_pylist()] for c in ("keys", "counts"))
        purpose, shard = asked["purpose"].to_numpy(), asked["shard"][0].as_py()
        ends = np.cumsum([len(k) for k in keys])
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        uses, counts = np.repeat(purpose, [len(k) for k in keys]), np.concatenate(counts)
        kept, n = (np.bincount(place, counts * use, len(distinct)) for use in (uses == KEPT, uses != SCORED))
        rows = [(None, shard, None, None, int(np.count_nonzero(n)) if shard % 2 == 0 else 0)]
        for block, use, scored, end, own in zip(asked["block"].to_pylist(), purpose, asked["scored"].to_pylist(), ends, keys):
            if scored or use == HELD:
                at = place[end - len(own) : end]
                rows.append((block, shard, packed(n[at]) if scored else None, packed(kept[at]) if use == HELD else None, 0))
        types = (pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["block", "shard", "n", "kept", "words"])

    asked = blocks.select("block", "purpose", "scored", "codes", "hashes").mapInArrow(
        ask, "shard bigint, block bigint, purpose int, scored boolean, keys binary, counts binary"
    )
    return asked.groupBy("shard").applyInArrow(answer, "block bigint, shard bigint, n binary, kept binary, words bigint")


def _with_totals(blocks: DataFrame, totals: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``run`` on every block with the totals of its keys."""
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(run, schema)


def learn_weights(n: np.ndarray, bucket: np.ndarray, parts: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, float]:
    """Weight of the pair estimate for each bucket of context frequency, and of the word estimate in what is left.

    ``parts`` holds the pair, word and uniform estimates of held-out pairs seen ``n`` times.
    """
    pair, word = np.full(BUCKETS, 0.5), 0.5
    for _ in range(rounds):
        k = pair[bucket]
        shares = np.stack([k, (1 - k) * word, (1 - k) * (1 - word)]) * parts
        shares *= n / shares.sum(axis=0)
        # One made-up count per estimate keeps buckets without held-out counts even, and every weight above zero.
        mass = np.bincount(bucket, shares[0], BUCKETS) + 1
        pair = mass / (mass + np.bincount(bucket, shares[1] + shares[2], BUCKETS) + 1)
        word = (shares[1].sum() + 1) / (shares[1:].sum() + 2)
    return pair, float(word)


def _bucket(n: np.ndarray) -> np.ndarray:
    """Number of binary digits of a context's count; zero for contexts never seen."""
    return np.minimum(np.ceil(np.log2(n + 1)), BUCKETS - 1).astype(np.int64)


def _held_out_estimates(
    blocks: DataFrame, totals: DataFrame, shards: int, kept: int, distinct: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What ``learn_weights`` takes: held-out pairs with estimates less than a fifth apart are one entry with their mean."""

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = BlockPairs(block["codes"][0].as_py(), block["hashes"][0].as_py(), shards)
        words, both = pairs.totals(answers, "kept")
        before = words[pairs.before]
        estimates = both / np.maximum(before, 1), words[pairs.word] / max(kept, 1)
        near = [np.where(p > 0, np.round(4 * np.log2(np.where(p > 0, p, 1))), 1).astype(np.int64) for p in estimates]
        groups, place = np.unique(np.stack([_bucket(before), *near]), axis=1, return_inverse=True)
        sums = [np.bincount(place.ravel(), pairs.n * x) for x in (1, *estimates)]
        return pa.table([*map(pa.array, groups), *map(pa.array, sums)], ["bucket", "p", "w", "n", "pair", "word"])

    schema = "bucket bigint, p bigint, w bigint, n double, pair double, word double"
    found = _with_totals(blocks.where(F.col("purpose") == HELD), totals.where("kept is not null"), run, schema)
    rows = found.groupBy("bucket", "p", "w").agg(*(F.sum(c) for c in ("n", "pair", "word"))).collect()
    table = np.array([(r[0], *r[3:]) for r in rows], float).reshape(-1, 4).T
    return table[1], table[0].astype(int), np.stack([table[2] / table[1], table[3] / table[1], np.full(len(rows), 1 / (distinct + 1))])


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of every text: ``score`` by the model, ``base_score`` by add-one unigrams.

    Also returns doc_id, n_tokens, n_known (tokens seen in training) and
    train_tokens (all tokens of the training texts). A null or empty text is a
    single end; repeated rows are scored each.
    """
    return _scores(model.texts.union(_texts(docs, F.lit(SCORED), True)))


def score_corpus(docs: DataFrame, learned: Column) -> DataFrame:
    """Scores of all ``docs`` by a model of those with the condition ``learned``, reading each text once."""
    return _scores(_texts(docs, F.when(learned, _training_purpose()).otherwise(SCORED), True))


def _scores(texts: DataFrame) -> DataFrame:
    blocks = written(text_blocks(texts), "text-blocks")
    every, tokens, kept = blocks.agg(
        *(F.coalesce(F.sum(F.when(F.col("purpose").isin(p), F.col("tokens"))), F.lit(0)) for p in ([0, 1, 2], [KEPT, HELD], [KEPT]))
    ).first()
    shards = 1 + every // TOKENS_PER_SHARD
    totals = written(shard_totals(blocks, shards), "shard-totals")
    distinct = totals.agg(F.coalesce(F.sum("words"), F.lit(0))).first()[0]
    pair_weights, word_weight = learn_weights(*_held_out_estimates(blocks, totals, shards, kept, distinct))
    unseen, spread = (1 - word_weight) / (distinct + 1), np.log10(tokens + distinct + 1)

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        pairs = BlockPairs(block["codes"][0].as_py(), block["hashes"][0].as_py(), shards)
        lengths = unpacked(block["lengths"][0].as_py()).astype(np.int64)
        words, both = pairs.totals(answers, "n")
        before, alone = words[pairs.before], words * (word_weight / max(tokens, 1)) + unseen
        # Nothing is known of what follows a word that was never seen.
        k = np.where(before > 0, pair_weights[_bucket(before)], 0)
        value = np.log10(k * both / np.maximum(before, 1) + (1 - k) * alone[pairs.word])
        each = (words > 0).astype(np.int64)[pairs.codes], np.log10(words + 1)[pairs.codes], value[pairs.place]
        known, base, score = (np.add.reduceat(x, np.cumsum(lengths) - lengths) for x in each)
        ids = block["doc_ids"].combine_chunks().flatten()
        columns = [ids, *map(pa.array, (lengths, known, np.full(len(lengths), tokens), base - lengths * spread, score))]
        return pa.table(columns, ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return _with_totals(blocks.where("scored"), totals.where("n is not null"), run, schema)
