"""Ranked search equals scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tellerlake.llm.search import PASS_TERMS, search, share

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def ranked(docs: list[tuple], items: dict) -> set[tuple]:
    held = [(i, Counter(terms(t))) for i, t in docs]
    documents, length = sum(bool(h) for _, h in held), sum(h.total() for _, h in held)
    df = Counter(t for _, h in held for t in h)
    out = set()
    for item, query in items.items():
        scores = []
        for i, h in held:
            if i is not None and h:
                m = 100 - 75 + (75 * h.total() * documents) // length
                weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                scores.append((-sum(weight(t) * (10**9 * h[t] // (1000 * h[t] + 8 * m)) for t in query), i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:10])}
    return out


def test_shared_nodes_add_up_to_the_queries():
    r = random.Random(1)
    queries = [[r.randint(0, 12) for _ in range(r.randint(0, 30))] for _ in range(40)]
    plan = share(queries, 13)
    held = [Counter({k: 1}) for k in range(13)]
    for a, b in plan.levels:
        held += [held[x] + held[y] for x, y in zip(a, b, strict=True)]
    ends = [*plan.begin[1:], len(plan.nodes)]
    assert [sum((held[n] for n in plan.nodes[a:b]), Counter()) for a, b in zip(plan.begin, ends, strict=True)] == [Counter(q) for q in queries]
    assert len(plan.nodes) + len(held) - 13 < sum(map(len, queries)) * 2 / 3      # additions with and without sharing


@pytest.mark.parametrize("pass_terms", [PASS_TERMS, 150])
def test_search_equals_brute_force(spark, pass_terms):
    r = random.Random(2)
    pool = ["the", "The", "a", "x1", "é", "Élan", "𝒳y", "of", "river", "42", *[f"w{k}" for k in range(40)]]
    text = lambda n: "".join(r.choice(pool) + r.choice([" ", ", ", "\n", "_", "-"]) for _ in range(n))
    docs = [(k, text(r.randint(0, 60))) for k in range(400)] + [(500, None), (501, "..."), (None, text(9)), (502, text(20_000))]
    docs += docs[:30]
    items = [(k, text(r.randint(1, 25))) for k in range(20)] + [(30, None), (31, "nothing-here?"), (32, "river"), (32, "of"), (32, "of"), (None, "w1 w1")]
    queries = {i: terms(t) for i, t in items} | {32: ["river", "of"]}
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int").repartition(6)
    got = search(table, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, term int"), pass_terms=pass_terms).collect()
    assert len(got) == len(set(got)) and {tuple(g) for g in got} == ranked(docs, queries)


def test_nothing_to_search(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search(docs.limit(0), items).collect() == [] and search(docs, items.limit(0)).collect() == []
