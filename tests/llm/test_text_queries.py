"""Text operators run by Spark on small made-up tables with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import (
    decontamination,
    exact_dedup,
    license_scan,
    lm_scoring,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from ledgerlake.llm.bpe_codec import encode_documents, tokenizer_path
from ledgerlake.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key int"
WORDS = "the river ran past old stone mills while children watched boats drift toward the quiet harbour".split()


def row(i, text):
    return (i, text, None, "src", len(text or ""), None, 1)


@pytest.fixture(scope="module")
def docs(spark):
    long = " ".join(WORDS * 400)
    texts = [None, "", "A  b\tc", "a b c", "A b c", "A b\n c", long, long + " end", "x" * 5000, *(" ".join(WORDS[i:]) for i in range(8))]
    rows = [row(i, t) for i, t in enumerate(texts)] + [row(2, "A  b\tc"), row(None, "a b c"), row(50, "a b c")]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def stored(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    docs.write.parquet(path)
    return path


@pytest.mark.parametrize("digest_bytes", [32, 1])
def test_exact_dedup_equals_grouping_by_text(spark, stored, digest_bytes):
    """With one-byte digests different texts meet in the state and only their bytes tell them apart."""
    groups = defaultdict(list)
    source = [(r["doc_id"], re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "")) for r in spark.read.parquet(stored).collect()]
    for i, text in source:
        groups[text].append(i)
    want = Counter(
        (i, min(x for x in groups[t] if x is not None), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in source
    )
    found = exact_dedup.deduplicate(spark, stored, digest_bytes=digest_bytes).collect()
    assert Counter((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == want
    assert sum(r["kept"] for r in found) == len(groups)


def test_exact_dedup_remembers_earlier_runs(spark, tmp_path):
    path, state = str(tmp_path / "in"), str(tmp_path / "state")
    spark.createDataFrame([row(5, "same")], SCHEMA).write.parquet(path)
    exact_dedup.deduplicate(spark, path, state).collect()
    spark.createDataFrame([row(3, "same"), row(9, "new")], SCHEMA).write.mode("append").parquet(path)
    again = exact_dedup.deduplicate(spark, path, state).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in again} == {(5, 3, 2), (3, 3, 2), (9, 9, 1)}


def test_near_duplicates_equal_pairwise_comparison(spark, docs, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 2)

    def fingerprint(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = [(r["doc_id"], fingerprint(r["text"])) for r in docs.collect()]
    reach = {p: {p} for _, p in marks}
    for _ in reach:
        for p in reach:
            reach[p] = {q for q in reach if any((q ^ m).bit_count() <= 3 for m in reach[p])}
    want = Counter((i, f"{p:016x}", min(j for j, q in marks if q in reach[p] and j is not None)) for i, p in marks)
    assert Counter(tuple(r) for r in simhash.near_duplicates(docs).collect()) == want


def test_close_prints_connect_a_dense_group_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 16)
    prints = [0, *(1 << a | 1 << b for a in range(16) for b in range(a))]
    links = simhash.close_prints(spark.createDataFrame([(p,) for p in prints], "print long"))
    assert smallest_reachable(links).select("root").distinct().count() == 1


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in smallest_reachable(links).collect()}
    assert roots == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_contamination_is_cut_and_clean_text_stays(spark, docs):
    passage = " ".join(f"item{chr(97 + i)}" for i in range(14))
    items = spark.createDataFrame([(1, passage), (2, None), (3, passage), (4, "?!")], "item_id long, text string")
    clean = " ".join(WORDS)
    leaks = spark.createDataFrame([row(90, f"{clean} {passage.upper()}, {clean}"), row(91, passage)], SCHEMA)
    both = docs.union(leaks)
    for shard in (200_000, 5):
        found = decontamination.find_contamination(both, items, shard_words=shard).where("contaminated").collect()
        assert {(r["doc_id"], r["n_hit"], r["n_items"]) for r in found} == {(90, 14, 2), (91, 14, 2)}
    left = decontamination.remove_contamination(both, items)
    assert left.columns == docs.columns and left.count() == docs.count() + 1
    assert left.where("doc_id = 90").first()["text"].split() == [*WORDS, *", ".split(), *WORDS]


def test_language_scores_equal_plain_counts(spark, docs):
    train = docs.where("doc_id % 2 = 0")
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in ((r["doc_id"], r["text"]) for r in docs.collect())}
    counts = Counter(w for r in train.collect() for w in tokens[r["doc_id"]])
    spread = math.log10(counts.total() + len(counts) + 1)
    for r in lm_scoring.score_documents(docs, lm_scoring.train(train)).where("doc_id is not null").collect():
        ws = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (len(ws), sum(w in counts for w in ws))
        assert r["base_score"] == pytest.approx(sum(math.log10(counts[w] + 1) - spread for w in ws))
        assert r["score"] <= 0


def test_language_scores_know_every_pair_of_words(spark, monkeypatch):
    """Rare words in the order of the training texts are likelier than the same words in another order."""
    rows = [row(i, " ".join(f"{chr(97 + (i + j) % 26)}{i}x{j}end" for j in range(40))) for i in range(100)]
    train = spark.createDataFrame([*rows, *(row(1000 + i, r[1]) for i, r in enumerate(rows))], SCHEMA)
    words = rows[7][1].split()
    texts = spark.createDataFrame([row(1, " ".join(words)), row(2, " ".join([*words[1::2], *words[::2]]))], SCHEMA)
    found = []
    for frequent in (1 << 16, 10):
        # With few remembered hashes nearly all words are hashed anew in every block.
        monkeypatch.setattr(lm_scoring, "FREQUENT", frequent)
        scores = {r["doc_id"]: r for r in lm_scoring.score_documents(texts, lm_scoring.train(train)).collect()}
        assert scores[1]["base_score"] == pytest.approx(scores[2]["base_score"])
        assert scores[1]["score"] > scores[2]["score"] + len(words)
        found.append([scores[i]["score"] for i in (1, 2)])
    assert found[0] == pytest.approx(found[1])


def test_language_scores_of_a_corpus_store_less_than_its_texts(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 3000, 1000)) for _ in range(150)]
    docs = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], SCHEMA)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = set(folder.iterdir())
    scores = {r["doc_id"]: r for r in lm_scoring.score_corpus(docs, F.col("doc_id") % 3 > 0).collect()}
    stored = sum(f.stat().st_size for made in set(folder.iterdir()) - before for f in made.rglob("*.parquet"))
    assert 0 < stored < sum(map(len, texts))
    apart = lm_scoring.score_documents(docs, lm_scoring.train(docs.where("doc_id % 3 > 0"))).collect()
    assert {r["doc_id"]: r["score"] for r in apart} == pytest.approx({i: r["score"] for i, r in scores.items()})
    assert {r["train_tokens"] for r in apart} == {100 * 1001}


def test_archives_round_trip_payloads_that_quote_records(spark, tmp_path):
    quoted = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = [None, "", "é" * 200, "é" * 200, quoted, quoted * 40, "x" + "WARC/1.0\r\n" * 30, quoted * 40, "\r\n\r\n", "z" * 99, "z" * 99]
    pages = spark.createDataFrame([(i, None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        warc.write_archive(pages.coalesce(1), str(tmp_path / "a"))
        found = {r["page_id"]: tuple(r)[1:] for r in warc.read_archive(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    first = {h: i for i, h in reversed(list(enumerate(html)))}
    for i, h in enumerate(html):
        data, again = (h or "").encode(), first[h] != i and len((h or "").encode()) >= 100
        assert found[i] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[h] if again else None)
    assert len(found) == len(html)


def test_archives_store_every_payload_of_a_repeated_id(spark, tmp_path):
    rows = [(1, None, "a" * 200), (2, None, "a" * 200), (2, None, "b" * 200)]
    warc.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    stored = "".join(r["value"] for r in spark.read.text(str(tmp_path / "a")).collect())
    assert stored.count("a" * 200) == stored.count("b" * 200) == 1


def test_secret_forest_keeps_keys_and_drops_lookalikes(spark):
    # All keys and hashes here are made up for the test.
    def findings(before, label, upper=False):
        values = [hashlib.sha1(f"{before}{i}".encode()).hexdigest() for i in range(60)]
        return [(v, before, "of", "src", label) for v in values]

    rows = findings('token = "', 1) + findings("see commit ", 0)
    findings = spark.createDataFrame(rows, "candidate string, before string, after string, path string, label int")
    model = secret_scan.train(findings, spark.createDataFrame([(1, " ".join(WORDS))], "doc_id long, text string"))
    a, b = (hashlib.sha1(x).hexdigest() for x in (b"a", b"b"))
    docs = spark.createDataFrame([(1, f'the token = "{a}" of it'), (2, f"see commit {b} of it"), (3, None), (4, "")], "doc_id long, text string")
    found = secret_scan.find_secrets(docs, model).collect()
    assert [(r["doc_id"], r["secret_sha256"]) for r in found] == [(1, hashlib.sha256(a.encode()).hexdigest())]


def test_secret_candidates_include_given_credentials(spark):
    # All passwords here are made up for the test.
    text = 'so password = "Tr0ub4dor&3" and\npostgres://app:pw12345@host then pwd: \'two words\' end'
    docs = spark.createDataFrame([(1, text), (2, "a plain text"), (3, None)], "doc_id long, text string")
    found = {(r["position"], r["candidate"], r["before"], r["after"]) for r in secret_scan.candidates(docs).collect()}
    assert {
        (3, "Tr0ub4dor&3", 'password = "', "and"),
        (5, "pw12345", '"Tr0ub4dor&3" and postgres://app:', "then"),
        (8, "two words", "then pwd: '", "end"),
    } <= found


def test_secret_candidates_of_a_long_configuration_dump(spark):
    # Made up for the test: 60,000 short tokens in one text, and as many in one unbroken line.
    lines = "".join(f"token: v{i}\n" for i in range(60_000))
    line = ",".join(f'"token":"v{i}"' for i in range(60_000))
    found = secret_scan.candidates(spark.createDataFrame([(1, lines), (2, line)], "doc_id long, text string"))
    rows = found.groupBy("doc_id").agg(F.count_distinct("candidate"), F.max("position")).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(1, 60_000, 119_999), (2, 60_000, 0)]


def test_secret_spelling_tells_words_from_random_letters(spark):
    spelling = secret_scan.learn_spelling(spark.createDataFrame([(1, " ".join(WORDS * 3)), (2, None)], "doc_id long, text string"))
    seen = secret_scan.features(spelling)
    rows = spark.createDataFrame([("quietHarbour_stone",), ("xqzvkwjxqkzvbnxqzk",)], "candidate string")
    (words, usual), (none, odd) = rows.select(seen["covered"], seen["usual"]).collect()
    assert words == 17 / 18 and none == 0 and usual > odd + 0.5


def test_every_text_operator_takes_an_empty_table(spark, docs, tmp_path):
    none, items = docs.limit(0), spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    ranks = tokenizer_path("byte_bpe_50k.tiktoken")
    edits = none.selectExpr("doc_id", "text", "cast(null as array<struct<at: int, removed: int, inserted: string>>) edits")
    none.write.parquet(str(tmp_path / "none"))
    findings = spark.createDataFrame([], "candidate string, before string, after string, path string, label int")
    for found in (
        exact_dedup.deduplicate(spark, str(tmp_path / "none")),
        encode_documents(none, tokenizer_path("word_bpe_49k.json")),
        simhash.near_duplicates(none),
        decontamination.find_contamination(none, items),
        lm_scoring.score_documents(none, lm_scoring.train(none)),
        toxicity.score_documents(none, toxicity.train(none, labels)),
        license_scan.find_licenses(none, license_scan.train(none)),
        token_counts.recount(token_counts.add_trees(edits, ranks), ranks),
        secret_scan.find_secrets(none, secret_scan.train(findings, none)),
    ):
        assert found.count() == 0


def test_pipeline_stages_follow_each_other(spark, docs, tmp_path):
    labels = spark.createDataFrame([(7, 1, 0), (8, 1, None)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, " ".join(f"item{chr(97 + i)}" for i in range(14)))], "item_id long, text string")
    for name, table in (("documents", docs), ("labels", labels), ("benchmark", items)):
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {"doc_id", "n_tokens", "ids"} <= set(out.columns)
    assert np.array_equal([len(r["ids"]) for r in out.collect()], [r["n_tokens"] for r in out.collect()])
    assert 0 < out.count() < docs.count()


def test_exact_dedup_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(1, "a", "mine", 5), (2, "a", "mine", 6)], "doc_id long, text string, _file string, _row int")
    assert [tuple(r) for r in exact_dedup.drop_repeats(docs).collect()] == [(1, "a", "mine", 5)]
