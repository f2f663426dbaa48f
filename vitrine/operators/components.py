"""Connected components of an edge list in logarithmically many rounds.

Each round contracts stars twice: every node first hands its larger neighbours to the smallest node
of its neighbourhood, then its smaller ones. Long chains halve from round to round, so the number of
rounds follows the logarithm of the longest chain. A round is a grouped minimum plus a join on the
node, both of which Spark splits over tasks however many neighbours one node has; its edges are
written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import new_run_dir, written


def _stars(pairs: DataFrame) -> DataFrame:
    """``a, b, low``: every pair with the smallest member of ``a``'s neighbourhood (``a`` included)."""
    lows = pairs.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return pairs.join(lows, "a")


def _contract(edges: DataFrame) -> DataFrame:
    """One round over edges ``a > b``."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = _stars(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    small = _stars(large).select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
    return small.select("e.a", F.col("e.low").alias("b")).filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the two-column edge list ``edges``.

    ``component`` is the smallest node reachable, the node itself included. Edges have no direction;
    repeated edges and loops are allowed, edges with a null end are ignored. Runs until a round
    changes nothing.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    work = new_run_dir(edges.sparkSession, "components")
    edges = edges.select(a.alias("a"), b.alias("b")).filter("a is not null and b is not null")
    nodes = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, before, turn = written(nodes, f"{work}/0"), None, 0
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or state[0] == 0:
            break
        before, turn = state, turn + 1
        current = written(_contract(current.filter("a != b")), f"{work}/{turn}")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    alone = nodes.filter("a = b").select(F.col("a").alias("node"), F.col("b").alias("component"))
    linked = members.unionByName(roots)
    return linked.unionByName(alone.join(linked, "node", "left_anti")).distinct()
