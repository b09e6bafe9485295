"""Language and quality scores: sums over all segmentations, and accuracy on rows not learned from."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tellerlake.llm import language
from tellerlake.llm.language import Model, _score, forward, identify_language, lattice, log_chances, vocabulary
from tellerlake.llm.lm_scoring import cross_entropy_difference


def test_all_segmentations_are_summed():
    pieces = ["a", "b", "ab", "aba", "ba", "bab"]
    known = vocabulary(pieces)
    chances = np.random.default_rng(1).random((len(known.hashes) + 1, 2))
    own = {p: chances[lattice([p], known)[1][0, 0, len(p) - 1]] for p in pieces}
    word = "ababxbab"
    want = np.zeros(2)
    for n in range(len(word)):
        for cuts in combinations(range(1, len(word)), n):
            parts = [word[a:b] for a, b in zip((0, *cuts), (*cuts, len(word)), strict=True)]
            if all(p in own or p == "x" for p in parts):
                want += np.prod([own.get(p, chances[-1]) for p in parts], axis=0)
    length, found = lattice([word, "a"], known)
    assert forward(length, found, chances)[0, len(word)] == pytest.approx(want)
    assert log_chances([word], Model(["x", "y"], known, chances))[0] == pytest.approx(np.log(want))


def invented(syllables: str, r: random.Random, words: int) -> str:
    return " ".join("".join(r.choice(syllables.split()) for _ in range(r.randint(1, 3))) for _ in range(words)).capitalize()


def test_language_of_held_out_rows(spark):
    r = random.Random(2)
    kinds = {"en": "the ing and ther sh ow", "de": "der und sch ein ung ü", "fr": "le eau que é oui ux"}
    rows = [(i, invented(kinds[lang], r, 20), lang) for i, lang in enumerate(list(kinds) * 60)]
    rows += [(900, None, "en"), (901, " 12 -- —", "de"), (902, invented(kinds["de"], r, 9000), None), (None, "the the", None)]
    docs = spark.createDataFrame([(*x, 0.5) for x in rows], "doc_id bigint, text string, lang string, score double")
    got = {x.doc_id: x for x in identify_language(docs).collect()}
    assert len(got) == len(rows)
    for i, _, lang in rows[:180]:
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and got[i].lang_pred == lang and 0.5 < got[i].score <= 1
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "de"]
    assert {x.lang_pred for x in identify_language(docs.selectExpr("doc_id", "text", "cast(null as string) as lang")).collect()} == {"und"}
    assert identify_language(docs.limit(0)).collect() == []


def test_rare_languages_are_learned(spark):
    r = random.Random(8)
    kinds = {"en": "the ing and ther sh ow", "de": "der und sch ein ung ü", "fr": "le eau que é oui ux"}
    rows = [(i, invented(kinds[lang], r, 20), lang) for i, lang in enumerate((["en", "de"] * 400) + ["fr"] * 12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = {x.doc_id: x.lang_pred for x in identify_language(docs, sample=20).collect()}
    assert all(got[i] == "fr" for i in range(800, 812))


@pytest.mark.parametrize("carried", [[], ["whole"]])
def test_more_words_than_a_task_remembers(carried, monkeypatch):
    monkeypatch.setattr(language, "REMEMBERED", 50)
    r = random.Random(6)
    texts = [invented("ka lo mi ra zu pe", r, 40) for _ in range(20)]
    known = vocabulary(list("aeiouklmnprz"))
    model = Model(["x", "y"], known, np.random.default_rng(4).random((len(known.hashes) + 1, 2)))
    rows = pa.table({"doc_id": range(len(texts)), "text": texts, "held_out": [False] * len(texts), "letters": [True] * len(texts)}
                    | {c: texts for c in carried}).to_batches(max_chunksize=1)
    got = pa.Table.from_batches(_score(model)(iter(rows)))
    assert got.column_names == ["doc_id", "held_out", "lang_pred", "score", *carried] and got["doc_id"].to_pylist() == list(range(len(texts)))
    assert got.slice(len(texts) - 1) == pa.Table.from_batches(_score(model)(iter(rows[-1:])))


def test_good_documents_score_lower(spark):
    r = random.Random(3)
    rows = [(i, invented("ka lo mi ra" if i % 2 else "ka lo zu pe", r, 60)) for i in range(300)] + [(900, None), (901, ""), (901, "")]
    docs = spark.createDataFrame([(*x, "x") for x in rows], "doc_id bigint, text string, target string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(150)] + [(None, 1), (1, 1)], "doc_id bigint, quality int")
    got = cross_entropy_difference(docs, labels).collect()
    score = {x.doc_id: x.score for x in got}
    assert len(got) == len(rows) and score[900] is None and score[901] is None
    unlabelled = [(score[a] < score[b]) for a in range(151, 300, 2) for b in range(150, 300, 2)]
    assert np.mean(unlabelled) > 0.95
    assert cross_entropy_difference(docs.limit(0), labels).collect() == []


def test_scores_use_exact_counts(spark):
    r = random.Random(5)
    texts = {i: "".join(r.choice("abcdefghijklmnopé") for _ in range(400)) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 3)], "doc_id bigint, quality int")
    half = {x.doc_id: x.half for x in docs.selectExpr("doc_id", "pmod(xxhash64(doc_id), 2) as half").collect()}
    single, before, whole = Counter(), Counter(), Counter()
    tokens = {i: [(t.encode()[max(0, k - 4):k], b) for k, b in enumerate(t.encode())] for i, t in texts.items()}
    for i, own in tokens.items():
        for context, byte in own:
            kind = half[i], i % 3 == 0
            single[kind, byte] += 1
            single[kind] += 1
            before[kind, len(context), context] += 1
            whole[kind, len(context), context, byte] += 1
    for row in cross_entropy_difference(docs, labels).collect():
        for target, got in ((True, row.target_loss), (False, row.background_loss)):
            kind = 1 - half[row.doc_id], target
            scale = 1 if target else single[kind[0], True] / single[kind]
            want = [-math.log((whole[kind, len(c), c, b] * scale + 2 * (single[kind, b] * scale + 1) / (single[kind] * scale + 256))
                              / (before[kind, len(c), c] * scale + 2)) for c, b in tokens[row.doc_id]]
            assert got == pytest.approx(sum(want) / len(want), rel=1e-5)
