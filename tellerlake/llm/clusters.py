"""Linking items that meet in hash buckets, without emitting all pairs of a bucket.

Items (documents, lines) that may be alike share buckets.  A bucket with few
unlinked members has its remaining pairs compared at once.  In a larger one
every member is first compared with a single hub, which joins most of a big
group of near copies in one linear step; the hub is then finished in that
bucket and leaves it.  Members that are already in one component need no
comparison, so after a few rounds only pairs that could still join two
components are left, and those are all compared: pair by pair, or, where the
caller can, bucket by bucket, which sends each member once instead of once for
every partner.  No pair that could change the components is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.components import components
from tellerlake.llm.storage import saved

#: A bucket with at most so many members outside its largest component has its remaining pairs compared.
FEW = 2


def _summary(members: DataFrame, first: bool) -> DataFrame:
    """Per bucket that holds several components: its hub and how many members are outside its largest component."""
    if first:  # every member is a component of its own
        found = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).select(
            "bucket", "hub", F.col("hub").alias("main"), F.col("hub").alias("hub_component"), (F.col("n") - 1).alias("outside"))
    else:
        sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("node"))
        found = sizes.groupBy("bucket").agg(
            F.max(F.struct("n", "component", "node")).alias("top"), F.sum("n").alias("n")).select(
            "bucket", F.col("top.node").alias("hub"), F.col("top.component").alias("main"),
            F.col("top.component").alias("hub_component"), (F.col("n") - F.col("top.n")).alias("outside"))
    return found.where("outside > 0")


def _pairs(live: DataFrame, compare_all: bool) -> DataFrame:
    few = F.lit(True) if compare_all else F.col("outside") <= FEW
    hubs = live.where(~few & (F.col("component") != F.col("hub_component"))).select(
        F.col("hub").alias("a"), F.col("node").alias("b"))
    left = live.where(few & (F.col("component") != F.col("main"))).select(
        "bucket", F.col("node").alias("a"), F.col("component").alias("of_a"))
    right = live.where(few).select("bucket", F.col("node").alias("b"), F.col("component").alias("of_b"))
    rest = left.join(right, "bucket").where("of_a != of_b").select("a", "b")
    return hubs.unionByName(rest).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def clusters(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], hub_rounds: int = 2,
             finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame | None:
    """(node, component) of every linked node; component is its smallest node.  None if nothing is linked.

    ``members`` has (bucket, node), both bigint, each row once.  ``confirm``
    takes pairs (a, b) and returns those that are links.  ``finish`` may take
    over the last comparison: it gets the members left (bucket, node, component,
    main) and returns links (a, b) that join every member outside its bucket's
    ``main`` component with all components it has links to.
    """
    members = members.select("bucket", "node", F.col("node").alias("component"))
    links: DataFrame | None = None
    joined: DataFrame | None = None
    for turn in range(hub_rounds + 1):
        live = saved(members.join(_summary(members, turn == 0), "bucket"), "members")
        if live.isEmpty():
            break
        last = turn == hub_rounds
        fresh = finish(live) if last and finish else confirm(_pairs(live, last))
        found = saved(fresh.select("a", "b"), "links")
        links = found if links is None else links.unionByName(found)
        if not found.isEmpty():
            joined = components(links)
        if last:
            break
        rest = live.where((F.col("outside") > FEW) & (F.col("node") != F.col("hub"))).select("bucket", "node")
        if rest.isEmpty():
            break
        members = rest.withColumn("component", F.col("node")) if joined is None else rest.join(joined, "node", "left").select(
            "bucket", "node", F.coalesce("component", "node").alias("component"))
    return joined
