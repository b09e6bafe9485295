"""Connected components by distributed union-find.

Every task joins the links it happens to hold and names each of its nodes after
the smallest node it can reach.  Names of the same node from different tasks
meet in one shuffle; where they differ, they belong together.  These links
between names form a graph of their own, whose components rename the names.  It
is joined in one task if it is small enough for any task, and by rounds of
large and small stars otherwise; both end for every graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.storage import saved
from tellerlake.operators.graph import connected_components
from tellerlake.operators.joins import salted_join

#: Links between names that one task may join; more are joined by rounds over all tasks.
ONE_TASK = 1 << 20


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links (a, b), and for each the smallest node it is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[:len(a)], at[len(a):]
    name = np.arange(len(nodes))
    while True:
        low = np.minimum(name[a], name[b])
        new = name.copy()
        for ends in (a, b, name[a], name[b]):
            np.minimum.at(new, ends, low)
        new = new[new]
        if np.array_equal(new, name):
            return nodes, nodes[name]
        name = new


def _join_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if parts:
        nodes, names = smallest_reachable(*(np.concatenate(x) for x in zip(*parts, strict=True)))
        for k in range(0, len(nodes), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(nodes[k:k + 100_000]), pa.array(names[k:k + 100_000])], ["node", "name"])


def components(links: DataFrame, one_task: int = ONE_TASK) -> DataFrame:
    """(node, component) for every node of the links (a, b), both bigint; component is the smallest node reachable."""
    names = links.select("a", "b").mapInArrow(_join_locally, "node bigint, name bigint")
    met = saved(names.groupBy("node").agg(F.collect_set("name").alias("names")), "names").withColumn("name", F.array_min("names"))
    between = saved(met.where(F.size("names") > 1).select(F.explode("names").alias("a"), F.col("name").alias("b")).where(
        "a != b").distinct(), "between")
    n = between.count()
    if not n:
        return met.select("node", F.col("name").alias("component"))
    joined = (between.coalesce(1).mapInArrow(_join_locally, "node bigint, name bigint").toDF("name", "component") if n <= one_task
              else connected_components(between.toDF("src", "dst")).withColumnRenamed("node", "name"))
    return salted_join(met.select("node", "name"), joined, "name", "node", "left").select(
        "node", F.coalesce("component", "name").alias("component"))
