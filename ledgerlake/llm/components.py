"""Connected components of a graph given as a table of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b), the smallest node it can reach: columns node and root.

    Alternates two steps until nothing changes. First every node hands its
    larger neighbours to its smallest one, then its smaller ones; each step
    keeps the groups connected, and the links shrink to stars around the
    smallest nodes in a number of rounds logarithmic in the longest chain.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    down = written(down.distinct(), "links")
    state = _checksum(down)
    while state[0]:
        both = down.union(down.select(F.col("root"), F.col("node"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        up = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        joined = up.join(least, "node")
        moved = joined.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        down = written(least.select("node", F.col("least").alias("root")).union(moved).distinct(), "links")
        before, state = state, _checksum(down)
        if state == before:
            break
    roots = down.select("root").distinct()
    return down.union(roots.select("root", "root")).toDF("node", "root")


def _checksum(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
    return row[0], row[1] or 0
