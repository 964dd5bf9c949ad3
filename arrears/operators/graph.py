"""Connected components of large graphs by alternating star contraction.

Every edge points from a node to a smaller one. A *large star* moves the larger
neighbours of each node to the smallest node it knows; a *small star* does so
with the smaller neighbours. Alternating them turns every component into one
star around its smallest node, in a number of rounds that grows with the
logarithm of the component's size. The loop ends when a round changes nothing,
which is the case only when the components are complete.

Minima come from aggregates with map-side combine. Joined back, they are broadcast
if there are few edges. Otherwise they are stored first, so that both sides of the
join are shuffled anew and adaptive execution can split the rows of a node with
very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from arrears.session import BROADCAST_MAX_ROWS, stored

# Edges that one task of a contraction writes.
EDGES_PER_TASK = 500_000


def _star(edges: DataFrame, large: bool, rows: int) -> DataFrame:
    """One contraction of ``edges`` (hi, lo), hi > lo, of which there are ``rows``."""
    if large:
        edges = edges.unionByName(edges.select(F.col("hi").alias("lo"), F.col("lo").alias("hi")))
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    smallest = F.broadcast(smallest) if rows <= BROADCAST_MAX_ROWS else stored(smallest, "star-minima")
    # In a large star a node may itself be the smallest it knows.
    joined = edges.join(smallest, "hi").withColumn("root", F.least("root", "hi"))
    if large:
        moved = joined.where("lo > hi").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    else:
        moved = joined.select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("root").alias("lo")).where("hi <> lo")
    return moved.distinct()


def _kept(edges: DataFrame, parts: int | None = None) -> tuple[DataFrame, tuple]:
    """The edges stored, with their number and a digest of all of them, in one pass."""
    seen = Observation()
    digest = F.expr("bit_xor(xxhash64(hi, lo))").alias("digest")
    table = stored((edges.coalesce(parts) if parts else edges).observe(seen, F.count(F.lit(1)).alias("rows"), digest), "star-edges")
    return table, (seen.get["rows"], seen.get["digest"])


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every node that has an edge: (node, label), the label being the smallest node.

    ``left`` and ``right`` name columns of one type; edges with a NULL end and
    loops on one node connect nothing.
    """
    a, b = F.col(left), F.col(right)
    current, state = _kept(edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    before = None
    while state != before and state[0]:
        before, parts = state, 1 + state[0] // EDGES_PER_TASK
        current, (rows, _) = _kept(_star(current, True, state[0]), parts)
        current, state = _kept(_star(current, False, rows), parts)
    roots = current.select(F.col("lo").alias("node"), F.col("lo").alias("label")).distinct()
    return current.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Components of a graph between two kinds of nodes: (right labels, left labels), each (node, label).

    The label of a component is its smallest right node. Every left node is
    replaced by links from its right neighbours to the smallest of them.
    """
    e = stored(edges.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l IS NOT NULL AND r IS NOT NULL").distinct(), "edges")
    hubs = stored(e.groupBy("l").agg(F.min("r").alias("hub")), "hubs")
    joined = connected_components(e.join(hubs, "l"), "r", "hub")
    nodes = e.select(F.col("r").alias("node")).distinct()
    right_labels = stored(nodes.join(joined, "node", "left").select("node", F.coalesce("label", "node").alias("label")), "components")
    left_labels = hubs.join(right_labels, F.col("hub") == F.col("node")).select(F.col("l").alias("node"), "label")
    return right_labels, left_labels
