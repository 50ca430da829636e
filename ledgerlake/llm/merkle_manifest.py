"""Merkle manifest of a document table: one root that vouches for every document, and a witness for each.

Documents of a source are leaves in the order of their ids; every 16 neighbours
get a common parent, level by level, up to the source's root, and the roots of
the sources are joined in the same way. A witness is what a document's holder
needs besides the document to arrive at the root: its siblings on every level.

Nodes are appended in order (:class:`GrowingTree`). A subtree that is still
open keeps the witnesses of its leaves so far, and each time a level is
completed they grow by their new siblings. One task grows an aligned block of
16^3 nodes at a time; the roots of all blocks are then appended to further blocks, until
one is left per source. Blocks have a bounded size whatever a source holds, and
no task or the driver ever sees all nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written

FAN = 16
# Levels that one task builds over a block of nodes.
LEVELS = 3
RECORDED = ("doc_id", "source", "lang", "n_chars", "text")
# monotonically_increasing_id() holds the task above these bits, and the row within it below.
ROW_BITS = 33
PATH = "array<struct<before: string, after: string>>"

Path = list[tuple[str, str]]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def record_digest(values: Sequence[Column]) -> Column:
    """SHA-256 over values with their lengths in front, so that no two records give the same bytes; null is a dash."""
    fields = []
    for value in values:
        text = value.cast("string")
        fields.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*fields), 256)


class GrowingTree:
    """An append-only tree of a number of levels, with the witness of each node."""

    def __init__(self, levels: int = LEVELS) -> None:
        self.levels = levels
        self.open: list[list[tuple[str, list[Path]]]] = [[] for _ in range(levels + 1)]
        self.seen = [0] * (levels + 1)
        self.witnesses: list[Path] = []

    def append(self, node: str) -> None:
        self.witnesses.append([])
        self._add(0, node, self.witnesses[-1:])

    def _add(self, level: int, node: str, below: list[Path]) -> None:
        self.open[level].append((node, below))
        self.seen[level] += 1
        if len(self.open[level]) == FAN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        """Join the open nodes of a level; each becomes a sibling in the witnesses below the others."""
        nodes, self.open[level] = self.open[level], []
        joined, size = "".join(node for node, _ in nodes), len(nodes[0][0])
        for i, (_, below) in enumerate(nodes):
            siblings = joined[: i * size], joined[(i + 1) * size :]
            for witness in below:
                witness.append(siblings)
        self._add(level + 1, digest(joined), [witness for _, below in nodes for witness in below])

    def finish(self, alone: bool) -> str:
        """Complete what is open. A block that is ``alone`` ends at its first single node, others at full height."""
        for level in range(self.levels):
            if alone and self.seen[level] == 1:
                return self.open[level][0][0]
            if self.open[level]:
                self._complete(level)
        return self.open[self.levels][0][0]


def fold(leaf: str, witness: Path) -> str:
    """The root that a leaf and its witness lead to."""
    for before, after in witness:
        leaf = digest(before + leaf + after)
    return leaf


def _grown(table: pa.Table, levels: int) -> tuple[pa.Table, GrowingTree, str]:
    table = table.sort_by("position")
    tree = GrowingTree(levels)
    for node in table.column("node").to_pylist():
        tree.append(node)
    return table, tree, tree.finish(alone=table.column("nodes")[0].as_py() <= FAN**levels)


def _block_root(table: pa.Table, levels: int) -> pa.Table:
    first = table.slice(0, 1)
    position, nodes = (first.column(c)[0].as_py() for c in ("position", "nodes"))
    columns = {"part": first.column("part"), "position": [position // FAN**levels], "nodes": [-(-nodes // FAN**levels)]}
    return pa.table(columns | {"node": [_grown(table, levels)[2]]})


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``position`` within its part, from 0 by ``order``, and the part's number of ``nodes``.

    Rows are dealt by ranges of part and order, so a large part spreads over
    many tasks; only counts per task and part are added up.
    """
    keys = ["part", *order]
    dealt = nodes.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    dealt = written(dealt, "ordered-nodes").withColumn("task", F.shiftright("at", ROW_BITS))
    by_task = Window.partitionBy("part").orderBy("task")
    spans = dealt.groupBy("part", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    spans = spans.select(
        "part",
        "task",
        (F.sum("rows").over(by_task) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("part")).alias("nodes"),
    )
    return dealt.join(spans, ["part", "task"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def block_trees(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of blocks of those, and so on up to one node per part."""
    nodes = nodes.select("part", "position", "nodes", "node")
    found = [nodes]
    most = nodes.agg(F.max("nodes")).first()[0] or 1
    while most > 1:
        blocks = found[-1].groupBy("part", _block(levels))
        roots = blocks.applyInArrow(lambda table: _block_root(table, levels), nodes.schema)
        found.append(written(roots, "block-roots"))
        most = -(-most // FAN**levels)
    return found


def _block(levels: int) -> Column:
    return F.expr(f"position div {FAN**levels}")


def _with_witness(table: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Witness of every node of a block: its own, then that of the block's root."""
    table, tree, _ = _grown(table, levels)
    top = above.slice(0, 1).to_pylist()[0]
    paths = [[{"before": b, "after": a} for b, a in own] + top["path"] for own in tree.witnesses]
    n = len(table)
    columns = {"part": table.column("part"), "position": table.column("position"), "path": pa.array(paths, above.schema.field("path").type)}
    return pa.table(columns | {c: pa.array([top[c]] * n, pa.string()) for c in ("subroot", "root")})


def beside_roots(nodes: DataFrame, above: DataFrame, work: Callable, levels: int, schema: str) -> DataFrame:
    """Apply ``work`` to each block of nodes together with the row of its root."""
    blocks = nodes.groupBy("part", _block(levels)).cogroup(above.groupBy("part", "position"))
    return blocks.applyInArrow(lambda table, root: work(table, root, levels), schema)


def witnesses(trees: Sequence[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Hand the witnesses of the topmost nodes down to the lowest table of ``trees``."""
    schema = f"part string, position bigint, path {PATH}, subroot string, root string"
    for nodes in reversed(trees):
        above = beside_roots(nodes, above, _with_witness, levels, schema)
    return above


def _vouched(table: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    table, tree, _ = _grown(table, levels)
    top = above.slice(0, 1).to_pylist()[0]
    path = [(step["before"], step["after"]) for step in top["path"]]
    shared = "".join(before + after for before, after in path)
    proofs, folded = [], []
    for own, received in zip(tree.witnesses, table.column("received").to_pylist()):
        proofs.append(digest("".join(before + after for before, after in own) + shared))
        folded.append(fold(received, own + path))
    n = len(table)
    columns = {"doc_id": table.column("doc_id"), "leaf": table.column("node")}
    columns |= {c: pa.array([top[c]] * n, pa.string()) for c in ("subroot", "root")}
    columns |= {"proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(folded, pa.string())}
    return pa.table(columns | {"verified": pa.array([f == top["root"] for f in folded], pa.bool_())})


def verify_documents(docs: DataFrame, received: str = "text", levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and check a copy of every text against it.

    ``received`` names the column with the text as a copy of the table holds
    it. Returns per row: doc_id, leaf, subroot (of its source), root,
    proof_sha256 (over all siblings of the witness, joined), folded_root (what
    the copy and the witness lead to) and verified (whether that is the root).
    A null source is a source of its own and comes first, and null ids come
    first in their source. Rows that share an id are ordered by their digest.
    An empty table gives an empty result. Other columns are ignored.
    ``levels`` sets the size of the blocks, not the result.
    """
    values = [F.col(c) for c in RECORDED]
    leaves = docs.select(
        # A mark in front keeps the null source apart, and first.
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("part"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
        record_digest(values).alias("node"),
        record_digest([*values[:-1], F.col(received)]).alias("received"),
    )
    leaves = written(numbered(written(leaves, "leaves"), ["doc_id", "node"]), "numbered-leaves")
    trees = block_trees(leaves, levels)
    sources = trees[-1].select(F.lit("").alias("part"), F.col("part").alias("source"), "node")
    sources = written(numbered(sources, ["source"]), "sources")
    source_trees = block_trees(sources, levels)
    root = source_trees[-1].select(
        "part", "position", F.expr(f"cast(array() as {PATH})").alias("path"), F.lit("").alias("subroot"), F.col("node").alias("root")
    )
    above = witnesses(source_trees[:-1], root, levels).join(sources.select("position", "source", "node"), "position")
    above = above.select(
        F.col("source").alias("part"), F.lit(0).cast("bigint").alias("position"), "path", F.col("node").alias("subroot"), "root"
    )
    schema = (
        "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    )
    return beside_roots(leaves, witnesses(trees[1:-1], above, levels), _vouched, levels, schema)
