"""Exact near-duplicate pairs of embeddings by dual traversal of cover trees.

Vectors are scaled to length 1, where a cosine bound is a distance bound.
Every vector goes to its nearest pivot; a large cell is cut into blocks that
fit a task.  Each block gets a cover tree, once: balls whose radii halve from
level to level, down to balls so small that all their members are links.

Pairs of blocks are then compared by walking both trees from the top.  Two
balls whose distance exceeds the threshold plus both covering radii hold no
link and leave; two that are close enough link all their members at once; only
what is left between the smallest balls is compared vector by vector.  Most
smallest balls are told apart by their centres' first components alone, whose
distance never exceeds the full one.  A crowd
of near copies is therefore counted without listing its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.components import components, smallest_reachable
from tellerlake.llm.storage import saved, tidy

#: Vectors in a block, and those that pivots are chosen from.
BLOCK, SAMPLE = 8192, 4096
LEVELS = 4
#: First components that tell most balls apart, and the slack for their single precision.
HEAD, HEAD_SLACK = 32, 1e-5
#: Slack for rounding where whole balls are linked or left out.
SLACK = 1e-9


def unit_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of usable vectors of ``size`` components, and the vectors scaled to length 1."""
    at = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    x = pc.list_flatten(column.take(pa.array(at))).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    with np.errstate(all="ignore"):
        x = x / np.abs(x).max(1, initial=0, keepdims=True)
        x = x / np.sqrt((x * x).sum(1, keepdims=True))
    good = np.isfinite(x).all(1)
    return at[good], x[good]


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, 2 - 2 * (a @ b.T)))


def heads(x: np.ndarray) -> np.ndarray:
    """The first components and the length of the rest: of length 1 like the vectors, and never farther apart than they are."""
    rest = np.sqrt(np.maximum(0, 1 - (x[:, :HEAD]**2).sum(1)))
    return np.concatenate([x[:, :HEAD], rest[:, None]], axis=1).astype(np.float32)


def close(a: np.ndarray, head_a: np.ndarray, b: np.ndarray, head_b: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows at most ``limit`` (one value for each row of ``a``) apart, and their distances."""
    i, j = np.divmod(np.flatnonzero(head_a @ head_b.T >= (1 - limit**2 / 2 - HEAD_SLACK).astype(np.float32)[:, None]), max(1, len(b)))
    distance = apart(a, b)[i, j] if len(i) > 0.02 * len(a) * len(b) else np.sqrt(((a[i] - b[j])**2).sum(1))
    near = distance <= limit[i]
    return i[near], j[near], distance[near]


def cover(x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres such that every row is within ``radius`` of one and no centre of another; and each row's centre."""
    centres: list[int] = []
    of, left, head = np.full(len(x), -1), np.arange(len(x)), heads(x)
    while len(left):
        some = left[:256]
        near = apart(x[some], x[some]) <= radius
        new = near.sum(1) == 1          # rows near no other
        for k in np.flatnonzero(~new):
            new[k] = not (near[k] & new).any()
        own = some[new]
        i, j, distance = close(x[left], head[left], x[own], head[own], np.full(len(left), radius))
        order = np.lexsort((distance, i))           # each row's nearest centre comes first
        i, first = np.unique(i[order], return_index=True)
        of[left[i]] = j[order][first] + len(centres)
        of[own] = np.arange(len(own)) + len(centres)
        centres += own.tolist()
        left = left[of[left] < 0]
    return np.array(centres, np.int64), of


def nested(x: np.ndarray, reach: float) -> np.ndarray:
    """For each row of ``x``, the rows at the centres of the nested balls it lies in, the smallest ball first."""
    centre, of = cover(x, reach / 2 - SLACK)
    balls = [centre[of]]
    for level in range(LEVELS):
        above, parent = cover(x[centre], reach * 2**level)
        centre, of = centre[above], parent[of]
        balls.append(centre[of])
    return np.stack(balls, axis=1)


class Tree:
    """The nested ``balls`` over the rows of ``x``, the smallest first; ``levels`` holds centres, radii and the parent of each ball."""

    def __init__(self, x: np.ndarray, balls: np.ndarray):
        self.x = x
        centre, self.leaf = np.unique(balls[:, 0], return_inverse=True)
        self.size = np.bincount(self.leaf, minlength=len(centre))
        self.levels = []
        member = self.leaf
        for level in range(LEVELS + 1):
            far = np.zeros(len(centre))
            np.maximum.at(far, member, np.sqrt(np.maximum(0, ((x - x[centre[member]])**2).sum(1))))
            if level == LEVELS:
                self.levels.append((x[centre], far, None))
                break
            above, parent = np.unique(balls[centre, level + 1], return_inverse=True)
            self.levels.append((x[centre], far, parent))
            centre, member = above, parent[member]
        self.heads = heads(self.levels[0][0])


def walk(a: Tree, b: Tree, reach: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each smallest ball of ``a`` with any: the balls of ``b`` that are linked as a whole, and those still open."""
    allowed = apart(a.levels[-1][0], b.levels[-1][0]) <= a.levels[-1][1][:, None] + b.levels[-1][1] + reach + SLACK
    above_a, above_b = np.arange(len(a.levels[-1][0])), np.arange(len(b.levels[-1][0]))      # where a level's balls lie in ``allowed``
    for level in range(LEVELS - 1, 0, -1):
        (of_a, far_a, up_a), (of_b, far_b, up_b) = a.levels[level], b.levels[level]
        up_a, up_b = above_a[up_a], above_b[up_b]
        if len(of_a) * len(of_b) > 0.5 * len(a.levels[0][0]) * len(b.levels[0][0]):
            above_a, above_b = up_a, up_b         # hardly fewer balls than below: nothing to gain here
            continue
        below = np.zeros((len(of_a), len(of_b)), bool)
        for rows, open_b in _families(allowed, up_a, up_b):
            below[rows[:, None], open_b] = apart(of_a[rows], of_b[open_b]) <= far_a[rows, None] + far_b[open_b] + reach + SLACK
        allowed, above_a, above_b = below, np.arange(len(of_a)), np.arange(len(of_b))
    (of_a, far_a, up_a), (of_b, far_b, up_b) = a.levels[0], b.levels[0]
    for rows, open_b in _families(allowed, above_a[up_a], above_b[up_b]):
        found = [(rows[:0], rows[:0], rows[:0] > 0)]
        for some in (open_b[far_b[open_b] == 0], open_b[far_b[open_b] > 0]):       # single vectors allow the closest bound
            if len(some):
                i, j, distance = close(of_a[rows], a.heads[rows], of_b[some], b.heads[some], far_a[rows] + far_b[some].max() + reach + SLACK)
                both = far_a[rows[i]] + far_b[some[j]]
                near = distance <= both + reach + SLACK
                found.append((i[near], some[j[near]], (distance + both <= reach - SLACK)[near]))
        i, j, whole = (np.concatenate(f) for f in zip(*found, strict=True))
        order = np.argsort(i, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(i[order])) + 1):
            if len(own):
                yield int(rows[i[own[0]]]), j[own[whole[own]]], j[own[~whole[own]]]


def _families(allowed: np.ndarray, up_a: np.ndarray, up_b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of balls whose parents lie together, with the other side's balls that their parents left open."""
    order = np.argsort(up_a, kind="stable")
    for k in range(0, len(order), 512):
        rows = order[k:k + 512]
        yield rows, np.flatnonzero(allowed[np.unique(up_a[rows])].any(0)[up_b])


def compare(a: Tree, ids_a: np.ndarray, b: Tree, ids_b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors with links between the two blocks: id, number of links, smallest id connected here."""
    reach, same = math.sqrt(2 - 2 * cosine), a is b
    count_a, count_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
    if same:        # members of one smallest ball are all links
        count_a += a.size[a.leaf]
    least = lambda tree, ids: np.minimum.reduceat(ids[np.argsort(tree.leaf, kind="stable")], np.cumsum(tree.size) - tree.size)
    name_a, name_b = least(a, ids_a), least(b, ids_b)
    rows_a, rows_b = (np.split(np.argsort(t.leaf, kind="stable"), np.cumsum(t.size)[:-1]) for t in (a, b))
    edges: list[tuple[np.ndarray, np.ndarray]] = [(ids_a, name_a[a.leaf]), (ids_b, name_b[b.leaf])]
    for ball, whole, some in walk(a, b, reach):
        own = rows_a[ball]
        if same:
            whole, some = whole[whole != ball], some[some != ball]
        if len(whole):
            count_a[own] += b.size[whole].sum()
            for other in whole:
                count_b[rows_b[other]] += len(own)
            edges.append((np.full(len(whole), name_a[ball]), name_b[whole]))
        if len(some):
            other = np.concatenate([rows_b[s] for s in some])
            for part in np.split(own, range(1024, len(own), 1024)):
                near = a.x[part] @ b.x[other].T >= cosine
                if near.any():
                    count_a[part] += near.sum(1)
                    count_b[other] += near.sum(0)
                    i, j = np.nonzero(near)
                    link = np.unique(np.stack([ids_a[part[i]], name_b[b.leaf[other[j]]]]), axis=1)
                    edges.append((link[0], link[1]))
    if same:
        ids, count = ids_a, count_a - 1
    else:
        ids, count = np.concatenate([ids_a, ids_b]), np.concatenate([count_a, count_b])
    nodes, names = smallest_reachable(*(np.concatenate(e) for e in zip(*edges, strict=True)))
    linked = count > 0
    return ids[linked], count[linked], names[np.searchsorted(nodes, ids[linked])]


def _place(pivots: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = unit_rows(batch.column("embedding"), pivots.shape[1])
            if len(at):
                distance = apart(x, pivots)
                cell = distance.argmin(1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("vec_id").take(pa.array(at)), pa.array(cell, pa.int32()), pa.array(distance[np.arange(len(at)), cell]),
                    batch.column("embedding").take(pa.array(at))], ["vec_id", "cell", "distance", "embedding"])
    return run


def _placed_units(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors that have a place, scaled anew: they travel as they came, which is shorter for single precision."""
    whole = column.combine_chunks()
    return unit_rows(whole, len(whole[0]))[1]


def _add_balls(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        balls = nested(_placed_units(table.column("embedding")), math.sqrt(2 - 2 * cosine))
        return table.append_column("balls", pa.ListArray.from_arrays(
            pa.array(np.arange(len(balls) + 1) * balls.shape[1], pa.int32()), pa.array(balls.reshape(-1), pa.int32())))
    return run


def _compare_blocks(cosine: float):
    def run(table: pa.Table) -> pa.Table:
        sides = []
        for side in (0, 1):
            own = table.filter(pc.equal(table.column("side"), side)).sort_by("vec_id")
            if own.num_rows:
                balls = pc.list_flatten(own.column("balls").combine_chunks()).to_numpy().reshape(own.num_rows, -1)
                sides.append((Tree(_placed_units(own.column("embedding")), balls), own.column("vec_id").to_numpy()))
        found = compare(*sides[0], *sides[-1], cosine)
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["vec_id", "n_links", "name"])
    return run


@tidy
def near_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors``: vec_id, n_links, component_id, kept.

    Two vectors are linked when their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable, and ``kept`` marks the
    vector that has it.  A vector that is NULL, zero, of another length than
    most, or with NULL or non-finite components is linked with nothing.  Rows
    that share a vec_id count as one vector, the largest; a row without
    vec_id is linked with nothing and kept.
    """
    one = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.max("embedding").alias("embedding"))
    alone = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"))
    none = alone.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    usual = one.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return none
    # Pivots come from a bounded sample; every vector is placed and compared.
    sample = one.where(F.size("embedding") == usual["size"]).orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow()
    x = unit_rows(sample.column(0).combine_chunks(), usual["size"])[1]
    if not len(x):
        return none
    pivots = [0]
    nearest = apart(x, x[:1])[:, 0]
    while len(pivots) < min(256, usual["count"] // BLOCK + 1, len(x)):
        pivots.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, apart(x, x[pivots[-1:]])[:, 0])
    kind = one.schema["embedding"].dataType.simpleString()
    placed = saved(one.mapInArrow(_place(x[pivots]), f"vec_id bigint, cell int, distance double, embedding {kind}"), "vectors")

    # Cells are as few as the pivots; they are cut into blocks, which grow with the vectors.
    cells = placed.groupBy("cell").agg(F.max("distance").alias("far"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).withColumn(
        "before", F.coalesce(F.sum("blocks").over(Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    cells = saved(cells, "cells")
    many = cells.agg(F.sum("blocks")).first()[0] or 0
    blocks = cells.select("cell", "far", (F.explode(F.sequence(F.col("before"), F.col("before") + F.col("blocks") - 1))).alias("block"))
    between = apart(x[pivots], x[pivots])
    apart_by = vectors.sparkSession.createDataFrame(
        [(i, j, float(between[i, j])) for i in range(len(pivots)) for j in range(len(pivots))], "cell int, cell_b int, apart double")     # 256 * 256 rows at most
    close = (F.col("cell") == F.col("cell_b")) | (F.col("apart") <= F.col("far") + F.col("far_b") + math.sqrt(2 - 2 * cosine) + SLACK)
    pairs = blocks.withColumn("block_b", F.explode(F.sequence(F.col("block"), F.lit(many - 1)))).join(
        blocks.toDF("cell_b", "far_b", "block_b"), "block_b").join(F.broadcast(apart_by), ["cell", "cell_b"]).where(close)
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("block")), F.struct(F.lit(1).alias("side"), F.col("block_b").alias("block")))
    wanted = pairs.select((F.col("block") * F.lit(many) + F.col("block_b")).alias("pair"), F.explode(
        F.when(F.col("block") == F.col("block_b"), F.slice(sides, 1, 1)).otherwise(sides)).alias("s")).select("pair", "s.side", "s.block")
    dealt = placed.join(F.broadcast(cells.select("cell", "before", "blocks")), "cell").withColumn(
        "block", F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
    # A block meets many others, so its balls are found before it is copied to its pairs.
    covered = dealt.select("block", "vec_id", "embedding").groupBy("block").applyInArrow(
        _add_balls(cosine), f"block bigint, vec_id bigint, embedding {kind}, balls array<int>")
    found = saved(covered.join(wanted, "block").select("pair", "side", "vec_id", "embedding", "balls").groupBy("pair").applyInArrow(
        _compare_blocks(cosine), "vec_id bigint, n_links bigint, name bigint"), "links")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("name").alias("b"))).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return alone.join(counts.join(joined, "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
