"""Connected components of "shares an attribute" graphs.

Entities (customers, feed accounts) are linked when they share an attribute
value (a phone, an e-mail, a device, an address).  Linking every pair inside a
shared value would emit n^2 edges for a value used n times, so each value
instead becomes a star: every member is linked to the value's smallest member,
found with a map-side-combined ``min``.

Components are then found with the alternating large-star / small-star
algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond",
SoCC 2014): each round is a few joins and aggregations over the edge list, the
number of rounds grows with the logarithm of the component size, and the
lineage is cut after every round.  The result maps each node to the smallest
node of its component.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.joins import salted_join
from tellerlake.operators.lineage import cut_lineage


def attribute_edges(df: DataFrame, node: str, attributes: Sequence[str]) -> DataFrame:
    """Edges (src, dst) linking each node to the smallest node sharing any of ``attributes`` with it."""
    frames = []
    for attr in attributes:
        pairs = df.where(F.col(node).isNotNull() & F.col(attr).isNotNull()).select(
            F.col(node).alias("src"), F.col(attr).alias("_value")).distinct()
        hub = pairs.groupBy("_value").agg(F.min("src").alias("dst"))
        frames.append(salted_join(pairs, hub, "_value", "src").select("src", "dst"))
    edges = frames[0]
    for f in frames[1:]:
        edges = edges.unionByName(f)
    return edges.where(F.col("src") != F.col("dst")).distinct()


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    m = both.groupBy("src").agg(F.min("dst").alias("_m"))
    m = m.select("src", F.least("src", "_m").alias("_m"))
    out = salted_join(both.where(F.col("dst") > F.col("src")), m, "src", "dst").select(F.col("dst").alias("src"),
                                                                      F.col("_m").alias("dst"))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger to the smaller node.
    lo = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    m = lo.groupBy("src").agg(F.min("dst").alias("_m"))
    linked = lo.join(m, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
    own = m.select("src", F.col("_m").alias("dst"))
    return linked.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free sum of hashes: equal for equal edge sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node in its component."""
    current = cut_lineage(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    before = _fingerprint(current)
    for _ in range(max_rounds):
        current = cut_lineage(_small_star(_large_star(current)))
        after = _fingerprint(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: a star around each component's minimum.
    nodes = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return nodes.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))


def components_of(df: DataFrame, node: str, attributes: Sequence[str], min_size: int) -> DataFrame:
    """Members of components with at least ``min_size`` nodes: (node, component, size)."""
    comp = connected_components(attribute_edges(df, node, attributes))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes.where(F.col("size") >= min_size), "component").select(
        F.col("node"), F.col("component"), F.col("size").cast("bigint"))
