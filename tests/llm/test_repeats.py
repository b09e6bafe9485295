"""Removed bytes equal a brute-force search of all 100-byte strings."""

from __future__ import annotations

import random

from tellerlake.llm import repeats


def brute(rows: list[tuple]) -> dict:
    first: dict = {}
    out = {}
    for doc, text in sorted(rows):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if first.setdefault(raw[k:k + 100], (doc, k)) != (doc, k):
                gone[k:k + 100] = b"\1" * 100
        runs = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(raw)))
        out[doc] = (len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone, strict=True) if not g))
    return out


def test_removed_bytes_equal_brute_force(spark, monkeypatch):
    r = random.Random(8)
    text = lambda n: "".join(r.choice("abcdefghijklmnopé \n") for _ in range(n))
    shared = [text(r.randint(90, 400)) for _ in range(8)]
    rows = [(i, "".join(r.choice(shared) if r.random() < 0.4 else text(r.randint(1, 150)) for _ in range(r.randint(1, 6)))) for i in range(60)]
    rows += [(100, rows[3][1]), (101, rows[3][1]), (102, None), (103, ""), (104, "a" * 450), (105, "b" + "a" * 150), (106, shared[0][:-1] + "#"), (107, text(99))]
    docs = spark.createDataFrame([(*x, 1) for x in rows], "doc_id bigint, text string, begin int").repartition(5)
    for together in (repeats.TOGETHER, 3):          # also with most anchors counted as crowded
        monkeypatch.setattr(repeats, "TOGETHER", together)
        got = {x.doc_id: (x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in repeats.remove_repeats(docs).collect()}
        assert got == brute(rows)
    assert repeats.remove_repeats(docs.limit(0)).collect() == []
    odd = spark.createDataFrame([(None, "x" * 300), (1, "y" * 99), (1, "y" * 99)], "doc_id bigint, text string")
    assert sorted(x.n_removed for x in repeats.remove_repeats(odd).collect()) == [0, 0, 0]


def test_texts_that_share_an_id_are_texts_of_their_own(spark):
    r = random.Random(5)
    text = lambda n: "".join(r.choice("abcdefghijklmnop") for _ in range(n))
    one, two = text(150), text(150)
    rows = [(1, one + text(50)), (2, text(300)), (2, two), (3, one), (3, text(40) + two), (None, one), (4, None), (4, "a")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(got) == len(rows)
    assert sorted((x.doc_id or 0, x.n_bytes, x.n_removed) for x in got) == [
        (0, 150, 0), (1, 200, 0), (2, 150, 0), (2, 300, 0), (3, 150, 150), (3, 190, 150), (4, 0, 0), (4, 1, 0)]
