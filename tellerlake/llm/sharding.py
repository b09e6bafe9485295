"""Even shards that keep linked documents together.

Documents that share a link value (by default: equal texts) are a group and
should lie in one shard, while all shards hold the same number of documents.
The few groups that take a good part of a shard are placed one by one, largest
first.  All others are placed by balanced label propagation: every document
starts with a shard of its own, and in each round members move to the shard that
holds most of their neighbours, as far as its quota has room for the whole
group.  Groups that every round turned away fill what is left in hash order, and
those that would cross the end of a shard go where they fit whole.  Documents
without neighbours then fill every shard up to its exact size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.ranks import running_total, unit_hash
from tellerlake.llm.storage import saved

#: Rounds in which members may move to their neighbours; what is left then has no shard of a neighbour with room.
ROUNDS = 3


def _pick(values: list, index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(int(v)) for v in values]), index + 1)


def _ends(sizes: Sequence[int]) -> Column:
    """The first of consecutive ranges of these sizes that ends after ``before``."""
    ends, end = [], 0
    for size in sizes:
        end += size
        ends.append(end)
    return F.size(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e <= F.col("before")))


def propagate(groups: DataFrame, labels: DataFrame, free: list[int]) -> tuple[list[DataFrame], DataFrame]:
    """Move groups to the shards where most of their members are: the moves (link, shard, n), and the groups that found no room.

    ``labels`` counts the members (link, shard, n) by the shard they start with.
    ``free`` is the room of each shard, from which the moves are taken.
    """
    moves = []
    for _ in range(ROUNDS):
        room = _pick(free, F.col("shard"))
        # Equal counts are decided by hash, so no shard is preferred.
        best = F.max(F.struct("n", F.xxhash64("link", "shard").alias("draw"), "shard"))["shard"]
        wishes = saved(groups.join(labels, "link").where(room >= F.col("members")).groupBy("link", "members", "at").agg(best.alias("shard")), "wishes")
        queue = running_total(wishes, ["shard"], "at", ["link"], F.col("members"), wishes.count())
        moved = saved(queue.where(F.col("before") + F.col("members") <= room).select("link", "shard", F.col("members").alias("n")), "moves")
        taken = moved.groupBy("shard").agg(F.sum("n")).collect()      # one row per shard
        if not taken:
            break
        for shard, n in taken:
            free[shard] -= n
        moves.append(moved)
        groups = saved(groups.join(moved.select("link"), "link", "left_anti"), "small-groups")
    return moves, groups


def place_groups(groups: DataFrame, labels: DataFrame, wanted: Sequence[int]) -> DataFrame:
    """How many members of each group go to which shard: (link, shard, n).

    ``groups`` is a stored table of (link, members), ``labels`` one of the shards
    that members start with, ``wanted`` the size of each shard, together at
    least all members.  Groups larger than a shard fill whole
    shards; of the others fewer than there are shards can be cut, where no shard
    has room left for all their members.
    """
    free, cells = list(wanted), []

    def place(rows: list) -> None:
        for link, left in sorted(rows, key=lambda r: (-r[1], r[0])):
            while left:
                whole = [s for s, room in enumerate(free) if room >= left]
                shard = min(whole, key=free.__getitem__) if whole else free.index(max(free))
                n = min(left, free[shard])
                cells.append((link, shard, n))
                free[shard] -= n
                left -= n

    large = F.col("members") * (8 * len(free)) > sum(free)
    place([tuple(r) for r in groups.where(large).select("link", "members").collect()])      # fewer than 8 for each shard
    small = saved(groups.where(~large).withColumn("at", unit_hash("link")), "small-groups")
    moves, small = propagate(small, labels, free)
    starts = [sum(free[:s]) for s in range(len(free))]
    ranged = running_total(small, [], "at", ["link"], F.col("members"), small.count()).withColumn("shard", _ends(free))
    fits = F.col("before") + F.col("members") <= _pick(starts, F.col("shard")) + _pick(free, F.col("shard"))
    ranged = saved(ranged.select("link", "shard", F.col("members").alias("n"), fits.alias("fits")), "packed")
    for shard, n in ranged.where("fits").groupBy("shard").agg(F.sum("n")).collect():      # one row per shard
        free[shard] -= n
    place([tuple(r) for r in ranged.where("not fits").select("link", "n").collect()])     # at most one for each end of a shard
    for moved in moves:
        ranged = ranged.unionByName(moved.withColumn("fits", F.lit(True)))
    return ranged.where("fits").select("link", "shard", "n").unionByName(
        groups.sparkSession.createDataFrame(cells, "link string, shard int, n bigint"))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per row of ``docs``: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    The law is ``rows``: document counts of any two shards differ by at most
    one.  ``size`` is the text's UTF-8 bytes plus 8; a NULL text counts as empty
    and has no neighbours.  ``slot`` numbers a shard's documents from 0.
    """
    text = F.col("text")
    rows = saved(docs.select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("link"),
        unit_hash("doc_id", "text").alias("at")), "sizes")
    total = rows.count()
    wanted = [total // shards + (s < total % shards) for s in range(shards)]
    groups = saved(rows.where("link is not null").groupBy("link").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "groups")
    linked = saved(rows.join(groups.select("link"), "link"), "linked")
    labels = saved(linked.groupBy("link", F.floor(F.col("at") * shards).cast("int").alias("shard")).agg(F.count(F.lit(1)).alias("n")), "labels")
    cells = place_groups(groups, labels, wanted)

    # Each group's members, in hash order, go to its cells in turn.
    cells = cells.groupBy("link").agg(F.sort_array(F.collect_list(F.struct("shard", "n"))).alias("cells"))   # at most one per shard
    placed = running_total(linked, ["link"], "at", ["doc_id"], F.lit(1), total).join(cells, "link")
    shard = F.aggregate("cells", F.struct(F.col("before").alias("left"), F.lit(-1).alias("shard")), lambda done, cell: F.struct(
        (done["left"] - cell["n"]).alias("left"),
        F.when((done["shard"] < 0) & (done["left"] < cell["n"]), cell["shard"]).otherwise(done["shard"]).alias("shard")))["shard"]
    placed = saved(placed.withColumn("shard", shard).drop("before", "cells"), "placed")
    placed = saved(running_total(placed, ["shard"], "at", ["doc_id"], F.lit(1), total), "placed")

    # Documents without neighbours fill up all shards.
    stay = placed.select("doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot"))
    taken = dict(stay.groupBy("shard").count().collect())
    taken, columns = [taken.get(s, 0) for s in range(shards)], ["doc_id", "size", "text_crc32"]
    room = [w - t for w, t in zip(wanted, taken, strict=True)]
    single = saved(rows.join(groups, "link", "left_anti").select(*columns, "at"), "single")
    filled = running_total(single, [], "at", ["doc_id"], F.lit(1), total).withColumn("shard", _ends(room))
    filled = filled.select(*columns, "shard", (
        F.col("before") - _pick([sum(room[:s]) for s in range(shards)], F.col("shard")) + _pick(taken, F.col("shard"))).alias("slot"))
    return stay.unionByName(filled).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
