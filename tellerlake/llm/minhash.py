"""Near-duplicate documents by MinHash with sequential Bayesian verification.

1. One pass over the texts gives each document its number of distinct word
   shingles, a fingerprint of the whole set, and a MinHash signature.
   Documents with equal sets become one class at once.
2. Bands of the signature put classes that may be alike into common buckets.
3. For each candidate pair the signatures are compared a batch at a time.
   With m of n hashes equal and a uniform prior, the similarity's posterior is
   Beta(m + 1, n - m + 1); a pair leaves as soon as the chance that it reaches
   the threshold falls below the chosen miss probability.
4. Survivors are confirmed on their full shingle sets, and links become
   components.

Bucket groups are resolved by ``clusters``, which never emits all pairs of a
large group; what hubs leave open in one is compared inside tasks, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.clusters import clusters
from tellerlake.llm.storage import saved, tidy
from tellerlake.llm.text import mixed, shingles, slices

BANDS, ROWS = 32, 5
#: Signature hashes compared before each look at the posterior.
BATCH = 32
MISS = 1e-5
#: Members of a crowded bucket, and shingles of theirs, that one side of a block comparison holds on average.
SIDE_MEMBERS, SIDE_SHINGLES = 2000, 1 << 20

_rng = np.random.default_rng(11)
_FLIP = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_FACTOR = _rng.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)


def least_matches(hashes: int, threshold: float, miss: float) -> int:
    """Fewest equal hashes of ``hashes`` with which P(similarity >= threshold) is still at least ``miss``."""
    total = 0.0
    for m in range(hashes + 1):
        # P(Beta(m + 1, n - m + 1) >= t) equals P(Binomial(n + 1, t) <= m)
        total += comb(hashes + 1, m) * threshold**m * (1 - threshold)**(hashes + 1 - m)
        if total >= miss:
            return m
    return hashes


def signature(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash signatures of non-empty sets of 64-bit hashes, one row each."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(_FLIP)), np.uint32)
    for k, (flip, factor) in enumerate(zip(_FLIP, _FACTOR, strict=True)):
        out[:, k] = np.minimum.reduceat((values ^ flip) * factor, starts)
    return out


def _sketch(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                sets = shingles(part, size)
                full = [k for k, s in enumerate(sets) if len(s)]
                a, b = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
                signed: list[bytes | None] = [None] * len(sets)
                if full:
                    some = [sets[k] for k in full]
                    starts, joined = np.cumsum([0, *map(len, some[:-1])]), np.concatenate(some)
                    a[full] = np.add.reduceat(mixed(joined), starts)
                    b[full] = np.add.reduceat(mixed(joined ^ np.uint64(0x5851F42D4C957F2D)), starts)
                    for k, row in zip(full, signature(some), strict=True):
                        signed[k] = row.tobytes()
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(part.first, part.last - part.first).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                    pa.array(signed, pa.binary())], schema=schema)
    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                sets = shingles(part, size)
                items = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()), pa.array(np.concatenate(sets).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, part.last - part.first).cast(pa.int64()), items], ["node", "items"])
    return run


def _band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, BANDS, ROWS)
            key = np.zeros(rows.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                key = mixed(key * np.uint64(3) + rows[:, :, k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.reshape(-1).view(np.int64)), pa.array(np.repeat(batch.column("node").to_numpy(), BANDS))], ["bucket", "node"])


def _looks(threshold: float, miss: float) -> list[tuple[int, int]]:
    """After how many hashes the posterior is looked at, and the equal hashes that a pair needs by then."""
    return [(n, least_matches(n, threshold, miss)) for n in range(BATCH, BANDS * ROWS + 1, BATCH)]


def _likely(threshold: float, miss: float):
    """Keep pairs whose posterior still allows the threshold after every batch of hashes."""
    looks = _looks(threshold, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for c in ("of_a", "of_b"))
            alive, same = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for n, least in looks:
                same[alive] += (one[alive, n - BATCH:n] == two[alive, n - BATCH:n]).sum(1)
                alive = alive[same[alive] >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def _compare_block(percent: int, looks: list[tuple[int, int]], kind: type, read: Callable[[pa.Array], pa.Array]):
    """Links between members outside a bucket's main component (side 0) and any members (side 1), one for each component met."""
    def run(table: pa.Table) -> pa.Table:
        sides = []
        for side in (0, 1):
            own = table.filter(pc.equal(table.column("side"), side))
            signed = np.frombuffer(b"".join(own.column("signature").to_pylist()), kind).reshape(own.num_rows, looks[-1][0])
            sides.append((own.column("node").to_numpy(), own.column("component").to_numpy(), signed, own.column("items").combine_chunks()))
        (few, of_few, signed_few, items_few), (many, of_many, signed_many, items_many) = sides
        links: list[tuple[np.ndarray, np.ndarray]] = [(few[:0], few[:0])]
        likely = []         # rows of side 0, each with those of side 1 whose signatures are like its own
        for k in range(len(few)):
            alive = np.flatnonzero(of_many != of_few[k])
            same = np.zeros(len(alive), np.int64)
            for (before, _), (n, least) in pairwise([(0, 0), *looks]):
                same += (signed_many[alive, before:n] == signed_few[k, before:n]).sum(1)
                alive, same = alive[same >= least], same[same >= least]
            if len(alive):
                likely.append((k, alive))
        if likely:
            # Full sets are read of these rows only.
            used = np.unique(np.concatenate([alive for _, alive in likely]))
            ours, theirs = read(items_few.take(pa.array([k for k, _ in likely]))), read(items_many.take(pa.array(used)))
            size, (known, code) = pc.list_value_length(theirs).to_numpy(), np.unique(pc.list_flatten(theirs).to_numpy(), return_inverse=True)
            begin, held = np.cumsum(size) - size, np.zeros(len(known), np.int32)
            for row, (k, alive) in enumerate(likely):
                own, at = ours[row].values.to_numpy(), np.searchsorted(used, alive)
                first = np.cumsum(size[at]) - size[at]
                place = np.minimum(np.searchsorted(known, own), len(known) - 1)
                place = place[known[place] == own]
                held[place] = 1
                both = np.add.reduceat(held[code[np.arange(size[at].sum()) + np.repeat(begin[at] - first, size[at])]], first).astype(np.int64)
                held[place] = 0
                linked = alive[both * 100 >= (size[at] + len(own) - both) * percent]
                other = many[linked[np.unique(of_many[linked], return_index=True)[1]]]
                links.append((np.full(len(other), few[k]), other))
        return pa.table([pa.array(np.concatenate(c), pa.int64()) for c in zip(*links, strict=True)], names=["a", "b"])
    return run


def links_in_blocks(live: DataFrame, signed: DataFrame, sets: DataFrame, percent: int, looks: list[tuple[int, int]], kind: type,
                    read: Callable[[pa.Array], pa.Array] = lambda items: items) -> DataFrame:
    """Links (a, b) inside crowded buckets, for ``clusters`` to finish with.

    ``signed`` has (node, n_shingles, signature) with hashes of the numpy type
    ``kind``, ``sets`` the full sets (node, items), or something smaller that
    ``read`` makes lists of distinct items from; ``looks`` says how many of the
    first hashes have to be equal for a pair to stay.  Members are dealt to
    blocks of bounded size, and every block of a bucket meets every other in a
    task of its own, so a member is sent once for each block, not each partner.
    """
    sizes = live.join(signed.select("node", "n_shingles"), "node").groupBy("bucket").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / SIDE_MEMBERS, F.sum("n_shingles") / SIDE_SHINGLES)).cast("int").alias("blocks"))
    dealt = live.join(sizes, "bucket").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    outside = dealt.where("component != main").select("bucket", F.col("own").alias("row"), others.alias("column"), F.lit(0).alias("side"), "node", "component")
    whole = dealt.select("bucket", others.alias("row"), F.col("own").alias("column"), F.lit(1).alias("side"), "node", "component")
    full = outside.unionByName(whole).join(signed.select("node", "signature"), "node").join(sets, "node")
    return full.groupBy("bucket", "row", "column").applyInArrow(_compare_block(percent, looks, kind, read), "a bigint, b bigint")


@tidy
def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss: float = MISS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Texts count with A-Z in lower case.  Two documents are linked when their
    sets of ``shingle_words``-word shingles share at least ``percent`` % of
    their union; component_id is the smallest doc_id reachable over links and
    ``kept`` marks the document that has it.  A text with fewer words is one
    shingle; one without words (or NULL) has none and is linked with nothing.
    Rows that share a doc_id count as one document.  A row without doc_id is
    kept, with a NULL component unless others have its set.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    each = saved(texts.mapInArrow(_sketch(shingle_words), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary"), "sketches")
    classes = saved(each.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node")), "classes")
    heads = each.where("signature is not null").join(
        classes.where("node is not null").select("set_a", "set_b", "n_shingles", F.col("node").alias("doc_id")),
        ["set_a", "set_b", "n_shingles", "doc_id"], "left_semi").select(F.col("doc_id").alias("node"), "n_shingles", "signature").dropDuplicates(["node"])
    heads = saved(heads, "heads")
    buckets = heads.mapInArrow(_band_keys, "bucket bigint, node bigint")
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = saved(buckets.join(crowded, "bucket", "left_semi"), "members")
    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = saved(texts.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(shingle_words), "node bigint, items array<bigint>")
                 .dropDuplicates(["node"]), "sets")

    def confirm(pairs: DataFrame) -> DataFrame:
        signed = pairs.join(heads.select(F.col("node").alias("a"), F.col("signature").alias("of_a")), "a").join(
            heads.select(F.col("node").alias("b"), F.col("signature").alias("of_b")), "b")
        likely = signed.select("a", "b", "of_a", "of_b").mapInArrow(_likely(percent / 100, miss), "a bigint, b bigint")
        full = likely.join(sets.select(F.col("node").alias("a"), F.col("items").alias("in_a")), "a").join(
            sets.select(F.col("node").alias("b"), F.col("items").alias("in_b")), "b")
        both = F.size(F.array_intersect("in_a", "in_b"))
        return full.select("a", "b", both.alias("both"), (F.size("in_a") + F.size("in_b") - both).alias("either")).where(
            F.col("both") * 100 >= F.col("either") * percent)

    def finish(live: DataFrame) -> DataFrame:
        return links_in_blocks(live, heads, sets, percent, _looks(percent / 100, miss), np.uint32)

    found = clusters(members, confirm, hub_rounds=1, finish=finish)
    classes = classes.withColumn("component_id", F.col("node")) if found is None else classes.join(found, "node", "left").withColumn(
        "component_id", F.coalesce("component", "node"))
    result = each.select("doc_id", "n_shingles", "set_a", "set_b").join(
        saved(classes.select("set_a", "set_b", "n_shingles", "component_id"), "components"), ["set_a", "set_b", "n_shingles"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(component == F.col("doc_id"), component.isNull()).alias("kept"))
