"""Source budgets, epochs and shard laws on small rows built here."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from tellerlake.llm.mixing import mix_sources
from tellerlake.llm.sharding import propagate, shard_documents


def targets(sizes: dict) -> dict:
    """Shares by repeated resharing, source by source."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    capped: set = set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        total = sum(weight[s] for s in order if s not in capped)
        out = {s: 3 * sizes[s] if s in capped else left * weight[s] / total for s in order}
        over = {s for s in order if s not in capped and out[s] > 3 * sizes[s]}
        if not over:
            return out
        capped |= over


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 17 + 1), ["a", "b", "é", None, "c"][i % 5] if i % 3 else "b") for i in range(600)]
    rows += [(1000, None, "void"), (1001, " \t", "void"), (1002, "x\x0by z", "tiny"), (1002, "x\x0by z", "tiny")]
    docs = spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id bigint, text string, source string, target double")
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 600, 2)] + [(0, 1), (None, 1)], "doc_id bigint, quality int")
    got = mix_sources(docs, labels).collect()
    assert sorted(got) == sorted(mix_sources(docs.repartition(7), labels).collect())
    words = {i: len((t or "").replace("\x0b", " ").split()) for i, t, _ in rows}
    sizes: Counter = Counter()
    for i, _, s in rows:
        sizes[s] += words[i]
    source, want = {i: s for i, _, s in rows}, targets(sizes)
    taken: Counter = Counter()
    cut: Counter = Counter()
    assert len(got) == len(rows)
    for r in got:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[s]) and r.target == pytest.approx(want[s])
        assert r.taken <= 3 * r.size
        cut[s] += bool(r.size and r.taken % r.size)
        taken[s] += r.taken
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 and cut[s] <= 1 for s in sizes)


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id bigint, text string, source string")).collect() == []


def test_shards_are_even_and_keep_groups(spark):
    texts = {i: f"text {i}" for i in range(700)}
    texts |= {1000 + i: f"copy {i // 4}" for i in range(200)} | {2000 + i: "very common é" for i in range(500)} | {3000: None, 3001: None, 3002: ""}
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id bigint, text string, shard int")
    got = shard_documents(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    slots, where = defaultdict(list), defaultdict(set)
    for r in got:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "rows", None)
        slots[r.shard].append(r.slot)
        where[texts[r.doc_id]].add(r.shard)
    assert sorted(slots) == list(range(24)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sum(len(where[f"copy {k}"]) > 1 for k in range(50)) <= 5 and len(where["very common é"]) <= 12


def test_groups_stay_whole_without_free_room(spark):
    texts = {i: f"pair {i // 2}" for i in range(1600)} | {2000 + i: "very common" for i in range(800)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    where, sizes = defaultdict(set), Counter()
    for r in shard_documents(docs).collect():
        where[texts[r.doc_id]].add(r.shard)
        sizes[r.shard] += 1
    assert set(sizes.values()) == {100} and len(where.pop("very common")) == 8
    assert all(len(shards) == 1 for shards in where.values())


def test_members_move_to_most_neighbours_within_quotas(spark):
    groups = {"a": 4, "b": 3, "c": 3, "d": 5}
    labels = {"a": {0: 3, 1: 1}, "b": {1: 2, 2: 1}, "c": {1: 3}, "d": {0: 2, 1: 2, 2: 1}}
    small = spark.createDataFrame([(g, n, k / 10) for k, (g, n) in enumerate(groups.items())], "link string, members bigint, at double")
    held = spark.createDataFrame([(g, s, n) for g, x in labels.items() for s, n in x.items()], "link string, shard int, n bigint")
    free = [4, 3, 4]
    moves, rest = propagate(small, held, free)
    where = {r.link: (r.shard, r.n) for m in moves for r in m.collect()}
    assert where == {"a": (0, 4), "b": (1, 3)} and free == [0, 0, 4]        # c knows no shard with room left, d none at all
    assert sorted(r.link for r in rest.collect()) == ["c", "d"]


def test_shards_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id bigint, text string")
    assert sorted((r.shard, r.slot) for r in shard_documents(docs).collect()) == [(0, 0), (1, 0), (2, 0)]
    assert shard_documents(docs.limit(0)).collect() == []
