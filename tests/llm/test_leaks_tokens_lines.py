"""Benchmark leaks, token shards read back byte by byte, and repeated lines against brute force."""

from __future__ import annotations

import glob
import os
import random
import tempfile
import time
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tellerlake.llm import lines, token_shards
from tellerlake.llm.decontamination import find_leaks
from tellerlake.llm.lines import BANDS, ROWS, _signed, repeated_lines
from tellerlake.llm.storage import saved
from tellerlake.llm.token_shards import Encoder, permuted, write_shards


def test_leaks_are_found_with_other_numbers_and_names(spark):
    item = "A shop sells bread to Anna for 3 dollars and milk to Anna for 4 dollars, so what does she pay on the way home?"
    other = "Which river runs through the old town before it meets the wide grey sea beyond the hills?"
    filler = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300))
    rows = [(1, f"{filler}. {item} {filler}"), (2, f"{filler}. {item.replace('Anna', 'Bob').replace('3', '1,250').replace('4', '7')} {filler}"),
            (3, f"{filler}. {item.replace('to Anna', 'to Bob', 1)}"), (4, filler), (5, None), (6, ""), (7, "12 13. 14 15! 16 17"), (8, other), (8, other), (None, item)]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame([(10, item), (11, other), (11, other), (12, None), (13, "too short"), (None, item)], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in find_leaks(docs, benchmark).collect()}
    assert got == {(1, 10): False, (2, 10): True, (8, 11): False}
    assert find_leaks(docs.limit(0), benchmark).collect() == find_leaks(docs, benchmark.limit(0)).collect() == []


def leaks(spark, items: list[str], texts: list[str]) -> dict:
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"),
                       spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"))
    return {(r.doc_id, r.item_id): r.changed for r in found.collect()}


def test_names_that_open_sentences_may_change(spark):
    items = ["Tom has 5 apples. Tom gives 2 apples to Mary. Mary eats 1 apple. How many apples does Tom have now?",
             "Sara keeps 9 hens in the yard. Foxes take 3 hens at night. Count the hens that are left in the morning."]
    other = [items[0].replace("Tom", "Ali").replace("Mary", "Eve").replace("5", "8").replace("2", "4"),
             items[1].replace("Sara", "Omar").replace("Foxes", "Wolves").replace("9", "7"), items[1].lower()]
    assert leaks(spark, items, other) == {(0, 0): True, (1, 1): True, (2, 1): False}


def test_names_with_accents_may_change(spark):
    item = "The tall man sells bread to Anna for 3 dollars and milk to Anna for 4 dollars, so what does she pay on the way home?"
    texts = [item.replace("Anna", name) for name in ("Bertha", "Élodie", "Öznur", "Ольга")] + [item.replace("Anna", "élodie")]
    assert set(leaks(spark, [item], texts)) == {(k, 0) for k in range(4)}


def test_a_token_more_or_less_hides_no_leak(spark):
    item = ("the baker puts 3 loaves on the long shelf near the door and then waits until 10 before she sells "
            "the first warm one to a child that has come down from its small house on a hill with nothing but an old coin in its hand")
    texts = [item.replace("near the door", "very near the door"), item.replace("long shelf", "long oak shelf").replace("she sells", "she gladly sells"),
             item.replace("3", "3.5").replace("10", "10:30")]
    assert leaks(spark, [item], texts) == {(0, 0): False, (1, 0): False, (2, 0): True}


def test_short_items_are_found_with_their_own_values(spark):
    texts = ["They asked: What is the capital of France? Nobody knew.", "They asked: What is the capital of Norway? Nobody knew.", "Name it!", "Name it! Or not."]
    assert leaks(spark, ["What is the capital of France?", "Name it", ""], texts) == {(0, 0): False, (2, 1): False}


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 5, 64, 1000, 4097):
        assert sorted(permuted(np.arange(n), n, 3)) == list(range(n))
    assert list(permuted(np.arange(1000), 1000, 3)) != list(permuted(np.arange(1000), 1000, 4))


def test_shards_hold_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(token_shards, "SHARD", 50)
    shard = 50
    r = random.Random(4)
    texts = [" ".join(r.choice(["the", "Élan", "can't", "x1,", "a\nb", "", "\t"]) for _ in range(r.randint(0, 90))) for _ in range(80)] + [None, "", " end "]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, part int").repartition(3)
    folder = tempfile.mkdtemp(prefix="run-") + "/shards"
    index = write_shards(docs, folder, length=16).collect()
    assert sorted(x.slot for x in index) == list(range(len(index)))
    records = []
    for k in range(-(-len(index) // shard)):
        (name,) = glob.glob(f"{folder}/shard={k}/part-*")
        records.append(np.fromfile(name, "<u2").reshape(-1, 17))
    records = np.concatenate(records)
    assert len(records) == len(index) > 2 * shard and (records[:, 16] == 0x0A0A).all()
    for x in index:         # every record lies in its slot
        assert (x.shard, x.position) == divmod(x.slot, shard) and zlib.crc32(records[x.slot, :16].tobytes()) == x.tokens_crc32
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    want = sorted(t for x in texts if x is not None for t in encoder.encode(x))
    assert sorted(t for t in records[:, :16].reshape(-1).tolist() if t != encoder.end) == want
    assert all(encoder(x) == np.array(encoder.encode(x), "<u2").tobytes() for x in texts if x is not None)
    assert write_shards(docs.limit(0), folder + "-none").collect() == []


def test_repeated_lines_equal_brute_force(spark):
    r = random.Random(6)
    line = lambda: "".join(r.choice("abcdefgh é") for _ in range(r.randint(30, 90)))
    pool = [line() for _ in range(25)] + ["ab", "AB", "é", "abcde"]
    near = lambda s: s if r.random() < 0.4 or len(s) < 9 else s[:7] + r.choice("xyz") + s[8:]
    rows = [(i, "\n".join(near(r.choice(pool)) if r.random() < 0.5 else line() for _ in range(r.randint(0, 6)))) for i in range(60)]
    rows += [(98, None), (99, "\n\r\n\n")]
    docs = spark.createDataFrame([(*x, 0) for x in rows], "doc_id bigint, text string, line int")
    own = [(i, k, s.lower().replace("É", "é")) for i, t in rows for k, s in enumerate(x for x in (t or "").replace("\r", "\n").split("\n") if x)]
    sets = [{s[k:k + 5] for k in range(max(1, len(s) - 4))} for _, _, s in own]
    root = list(range(len(own)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in combinations(range(len(own)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    want = sorted((*own[k][:2], *own[find(k)][:2]) for k in range(len(own)) if find(k) != k)
    got = sorted(map(tuple, repeated_lines(docs).collect()))
    assert len(set(want) ^ set(got)) <= 0.03 * len(want)
    assert repeated_lines(docs.limit(0)).collect() == []


def test_only_lines_with_a_likely_partner_are_handed_on(spark):
    wanted = np.random.default_rng(5).integers(-2**63, 2**63, 3000)
    others = np.random.default_rng(6).integers(-2**63, 2**63, 30_000)
    marks = lines._bitmap(spark.createDataFrame([(int(x),) for x in wanted], "node bigint"))
    assert lines._marked(wanted, marks).all() and lines._marked(others, marks).mean() < 0.1
    texts = pa.table({"doc_id": [1, 2], "text": ["a line of its own\nthe line that is wanted", "another one"]}).to_batches()
    (sketch,) = lines._sketch(iter(texts))
    one = np.zeros(1 << 12, np.uint8)
    slot = int(sketch["line"].to_numpy().view(np.uint64)[1]) % (1 << 15)
    one[slot >> 3] = 1 << (slot & 7)
    assert [x for b in lines._line_texts(one)(iter(texts)) for x in b["text"].to_pylist()] == ["the line that is wanted"]


def test_only_lines_of_like_size_are_compared(spark):
    rows = [(1, 10, 50), (1, 11, 80), (1, 12, 100), (1, 12, 100), (1, 13, 126),     # 80 and 100 may be linked at 80 %
            (2, 20, 70), (2, 20, 70), (2, 21, 90),                                 # a node is no partner of itself
            (3, 30, 7), (3, 31, 7), (3, 31, 7), (3, 32, 7)]
    members = spark.createDataFrame(rows, "bucket bigint, node bigint, size int")
    left = lines._of_like_size(members, 80).select("bucket", "node").distinct()
    assert sorted(map(tuple, left.collect())) == [(1, 11), (1, 12), (3, 30), (3, 31), (3, 32)]
    (sketch,) = lines._sketch(iter(pa.table({"doc_id": [1], "text": ["abababababab\nabcdefgh\nabababababab\nab"]}).to_batches()))
    assert sketch["size"].to_pylist() == [2, 4, 0, 1]      # distinct shingles, where a line is signed


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {str(x) for x in disk.getAllFiles().mkString("|").split("|") if "shuffle_" in x}
    before = shuffles()
    numbers = saved(spark.range(1000).repartition(3), "numbers")
    for _ in range(50):     # they are removed in the background
        if not (left := {x for x in shuffles() - before if x.endswith(".data")}):
            break
        time.sleep(0.2)
    assert not left
    assert numbers.count() == 1000


@pytest.mark.parametrize("size", [20, 60, 500])
def test_alike_lines_meet_and_others_rarely_do(size):
    r = np.random.default_rng(size)

    def meeting(percent: int) -> float:
        """How many of 2,000 pairs of sets that share ``percent`` % of their union have a band in common."""
        shared, sets = size * percent // 100, []
        for _ in range(2000):
            union = r.integers(0, 2**32, size, dtype=np.uint32)
            half = (size + shared) // 2
            sets += [union[:half], np.r_[union[:shared], union[half:]]]
        signed, sizes = _signed(np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])]))
        assert list(sizes) == [len(set(x.tolist())) for x in sets]
        bands = signed.reshape(2000, 2, BANDS, ROWS)
        return (bands[:, 0] == bands[:, 1]).all(2).any(1).mean()
    assert meeting(80) > 0.985 and meeting(30) < 0.04
