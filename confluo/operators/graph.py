"""Connected components of records linked through shared keys.

Records sharing a key value (an e-mail address, a phone number) are linked,
and links are transitive.  Linking every pair of records of a key would be
quadratic in the size of a popular key, so each record is linked only to
the smallest record id of each key it holds (a star per key).

Components are found by contracting the edges towards their smallest node
(alternating "large-star" and "small-star" steps, Kiveris et al. 2014):

* large star: every neighbour greater than a node is linked to the smallest
  node that the node knows;
* small star: the remaining, smaller neighbours are linked to that node too.

When nothing changes, every edge links a node to the smallest node of its
component.  Chains shrink by a constant factor per round, so the number of
rounds follows the logarithm of their length and needs no cap.  The driver
sees one count and one checksum per round.  Edges are checkpointed every
round, so a lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_edges(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Edges ``(src, dst)`` linking each member of a key to the key's smallest member."""
    m = memberships.select(F.col(node).alias("node"), F.col(key).alias("key")).where(
        F.col("key").isNotNull()).distinct()
    centre = m.groupBy("key").agg(F.min("node").alias("centre"))
    return (m.join(centre, "key").where(F.col("node") != F.col("centre"))
            .select(F.col("node").alias("src"), F.col("centre").alias("dst")).distinct())


def _to_smallest(edges: DataFrame) -> DataFrame:
    """One round on edges ``(src, dst)`` with ``src > dst``; returns edges of the same form."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("_m")).select("src", F.least("src", "_m").alias("_m"))
    large = (both.where(F.col("dst") > F.col("src")).join(smallest, "src")
             .select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct())
    centre = large.groupBy("src").agg(F.min("dst").alias("_m"))
    moved = (large.join(centre, "src").where(F.col("dst") != F.col("_m"))
             .select(F.col("dst").alias("src"), F.col("_m").alias("dst")))
    return moved.unionByName(centre.select("src", F.col("_m").alias("dst"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst"))).first())


def components_of_edges(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge, except the smallest node of each component.

    ``edges`` has ``src, dst`` in any direction; loops and repeats do no harm.
    Requires a checkpoint directory on the session.
    """
    edges = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    before = _state(edges)
    while before[0]:
        edges = _to_smallest(edges).checkpoint()
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node id reachable from each node.

    ``nodes`` has a ``node`` column; ``edges`` has ``src, dst`` in any
    direction.  A node without edges is its own component.
    """
    return (nodes.select("node").distinct().join(components_of_edges(edges), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
