"""Connected components of place graphs, as DataFrame rounds.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouped min and a join over the edge list, the edge count never grows, and
the number of rounds is logarithmic in the component size.  Each round's
edges are checkpointed to the session's checkpoint folder, so lineage stays
short and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.config import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest of u's neighbourhood."""
    e = _both_ways(edges)
    m = e.groupBy("u").agg(F.min("v").alias("mn"))
    j = e.join(m, "u").withColumn("mu", F.least("mn", "u"))
    return j.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("mu").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    e = _both_ways(edges).where(F.col("v") <= F.col("u"))
    m = e.groupBy("u").agg(F.min("v").alias("mu"))
    j = e.join(m, "u")
    to_min = j.select(F.col("v").alias("a"), F.col("mu").alias("b"))
    self_ = m.select(F.col("u").alias("a"), F.col("mu").alias("b"))
    return to_min.unionByName(self_).distinct()


def _edge_digest(edges: DataFrame) -> tuple:
    """Number of edges and two sums of their hashes: equal only for equal edge sets."""
    h = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.sum(h.cast("decimal(38,0)")),
                           F.sum(F.xxhash64(h, "a").cast("decimal(38,0)"))).first())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b`` of
    the same (orderable) type.  Isolated nodes form their own component.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    loops = nodes.select(F.col("node").alias("a"), F.col("node").alias("b"))
    e = edges.select("a", "b").unionByName(loops).distinct().checkpoint()
    before = _edge_digest(e)
    while True:
        e = _small_star(_large_star(e)).checkpoint()
        after = _edge_digest(e)
        if after == before:
            break
        before = after
    label = _both_ways(e).groupBy("u").agg(F.min("v").alias("mn"))
    label = label.select(F.col("u").alias("node"), F.least("mn", "u").alias("component"))
    return nodes.join(label, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def star_edges(members: DataFrame, group_cols: list[str], node_col: str = "node") -> DataFrame:
    """Edges linking each member of a group to the group's smallest member:
    enough for connectivity, and linear in the group size (never all pairs)."""
    g = members.groupBy(*group_cols).agg(F.min(node_col).alias("__hub"))
    return members.join(g, group_cols).select(F.col(node_col).alias("a"), F.col("__hub").alias("b")).where(
        F.col("a") != F.col("b"))
