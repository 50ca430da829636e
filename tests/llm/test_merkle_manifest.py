"""The distributed manifest against one tree built in memory."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm.merkle_manifest import GrowingTree, fold, verify_documents

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, copy string, node int, part string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    fields = [*row[:4], text]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def whole_tree(nodes):
    """Root and, for each node, its siblings before and after it on every level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, gathered = [], []
        for i in range(0, len(nodes), 16):
            run = nodes[i : i + 16]
            for j, members in enumerate(below[i : i + 16]):
                for m in members:
                    paths[m].append(("".join(run[:j]), "".join(run[j + 1 :])))
            parents.append(sha("".join(run)))
            gathered.append([m for members in below[i : i + 16] for m in members])
        nodes, below = parents, gathered
    return nodes[0], paths


def expected(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row[1]].append((row[0] is not None, row[0] or 0, leaf(row, row[4]), row))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: whole_tree([found[2] for found in sorted(by_source[s], key=lambda f: f[:3])]) for s in names}
    root, tops = whole_tree([trees[s][0] for s in names])
    out = Counter()
    for s, top in zip(names, tops):
        for (_, _, own, row), path in zip(sorted(by_source[s], key=lambda f: f[:3]), trees[s][1]):
            folded = fold(leaf(row, row[5]), path + top)
            proof = sha("".join(before + after for before, after in path + top))
            out[row[0], own, trees[s][0], root, proof, folded, folded == root] += 1
    return out


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_one_tree_in_memory(spark, levels):
    """With blocks of one level the roots of blocks are appended to further blocks several times over."""
    sizes = {"large": 600, "sixteen": 16, "seventeen": 17, "é": 1, "": 2, None: 3, **{f"s{i}": 1 for i in range(20)}}
    rows = []
    for source, size in sizes.items():
        for i in range(size):
            text = None if i % 7 == 1 else f"Text {i}"
            copy = text and (text.lower() if i % 3 == 0 else text)
            rows.append((len(rows) * 5 % 811, source, None if i % 2 else "en", i, text, copy, 1, "x"))
    # Repeated rows, an id with two texts, and rows without an id.
    rows += [rows[0], (*rows[1][:4], "other", "other", 1, "x"), *[(None, "large", None, None, "a", "b", 1, "x")] * 2]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert Counter(map(tuple, verify_documents(docs, "copy", levels).collect())) == expected(rows)


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, None, 1, "x")], SCHEMA)
    (only,) = verify_documents(docs).collect()
    assert only["verified"] and only["leaf"] == only["subroot"] == only["root"]
    assert only["proof_sha256"] == sha("")
    assert verify_documents(docs.limit(0)).count() == 0


def test_witnesses_grow_with_later_siblings():
    tree = GrowingTree()
    for i in range(17):
        tree.append(sha(str(i)))
    assert [len(w) for w in tree.witnesses] == [1] * 16 + [0]
    root = tree.finish(alone=True)
    assert all(fold(sha(str(i)), w) == root for i, w in enumerate(tree.witnesses))
