"""Near-duplicate groups equal a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re
from itertools import combinations

from tellerlake.llm import minhash
from tellerlake.llm.minhash import near_duplicates


def shingle_set(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]+", lambda m: m[0].lower(), (text or "").encode()))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()


def brute(rows: list[tuple], size: int) -> dict:
    sets = {i: shingle_set(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {i: (i, len(sets[i]), find(i), find(i) == i) for i in sets}


def made_up_texts() -> list[tuple]:
    """Invented texts: copies, near copies in chains and crowds, short, blank and missing ones."""
    r = random.Random(5)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(2, 6)))
    texts: list = [None, "", " \t\n", "one", "ONE", "one two", "one two three four", "One Two three\x0bfour", "one two three four five"]
    for _ in range(12):
        base = [word() for _ in range(r.randint(30, 200))]
        texts.append(" ".join(base))
        for _ in range(r.randint(0, 5)):
            base = list(base)
            base[r.randrange(len(base))] = word()
            texts.append(" ".join(base))
    crowd = [word() for _ in range(120)]
    for _ in range(40):
        texts.append(" ".join(w if r.random() > 0.01 else word() for w in crowd))
    texts += texts[9:14]
    r.shuffle(texts)
    return list(enumerate(texts, 100))


def test_groups_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, component string, node int")
    got = {r.doc_id: tuple(r) for r in near_duplicates(docs, shingle_words=4).collect()}
    assert got == brute(rows, 4)


def test_loose_crowd_compared_in_blocks(spark, monkeypatch):
    """Invented variants of one text, many of which are linked only through others, over several blocks."""
    monkeypatch.setattr(minhash, "SIDE_MEMBERS", 25)
    r = random.Random(8)
    base = [f"w{k}" for k in range(150)]
    rows = [(i, " ".join(w if r.random() > r.choice((0.01, 0.04)) else f"x{r.random()}" for w in base)) for i in range(160)]
    want = brute(rows, 4)
    assert 1 < len({v[2] for v in want.values()}) < 160
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {x.doc_id: tuple(x) for x in near_duplicates(docs, shingle_words=4).collect()} == want


def test_empty_table_and_odd_ids(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c"), (None, "z")], "doc_id bigint, text string")
    got = sorted(map(str, (tuple(r) for r in near_duplicates(docs).collect())))
    assert got == ["(3, 1, 3, True)", "(3, 1, 3, True)", "(None, 1, 3, False)", "(None, 1, None, True)"]
