"""Removing passages that repeat earlier ones, anywhere in the corpus.

A byte goes when a string of WINDOW bytes covers it that also starts earlier.

* Anchors chosen by content alone (the smallest hash of any stretch of
  WINDOW bytes) lie in every such string and are the same in all its copies,
  so only anchors that occur twice matter.  An anchor's context is the bytes of
  the windows that it is the smallest stretch of.
* Anchors with equal contexts are copies as a whole: all but the first lose
  every window, without looking at the text.
* Contexts that differ, at the edges of copied passages, have their suffixes
  sorted by the first WINDOW bytes and then by position, so of equal windows
  the earliest comes first and all others go.
* An anchor with very many different contexts is not gathered in one task; its
  windows are compared by fingerprint across the cluster instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.storage import saved
from tellerlake.llm.text import INVERSE, Texts, mixed, powers, running, slices, span_hash

WINDOW, GRAM = 100, 32
REACH = WINDOW - GRAM          # bytes before an anchor that a window with it can begin
_PLACE = np.uint64(2**24 - 1)
#: Contexts of one anchor that a task sorts; beyond, fingerprints are compared.
TOGETHER = 10_000


def _slide(x: np.ndarray, size: int, of) -> np.ndarray:
    """``of`` (np.minimum or np.maximum) over each run of ``size`` values."""
    have = 1
    while have * 2 <= size:
        x = of(x[:-have], x[have:])
        have *= 2
    return of(x[:len(x) - (size - have)], x[size - have:]) if size > have else x


def anchors(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, context, begin, end and text of each anchor.

    Every window belongs to one anchor, the first of its smallest stretches;
    the windows of an anchor follow each other, and its context is their bytes.
    """
    sums, n = running(part.data), len(part.data)
    if n < WINDOW:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    grams = sums[GRAM:] - sums[:-GRAM]
    grams *= powers(INVERSE, n)[:len(grams)]
    grams = mixed(grams + np.uint64(GRAM))
    # The low bits tell the place, and so decide between equal hashes.
    least = _slide((grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE), REACH + 1, np.minimum)
    edges = np.cumsum(np.bincount(part.bounds, minlength=n + 1), dtype=np.int32)
    window = np.flatnonzero(edges[WINDOW - 1:n] == edges[:len(least)])         # those inside their text
    least = least[window]
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]][:len(least)])
    begin, end = window[first], np.append(window[first[1:] - 1], window[-1:]) + WINDOW
    place = begin + (((least[first] & _PLACE).astype(np.int64) - begin) & int(_PLACE))
    context = mixed(span_hash(sums, begin, end) + (place - begin).astype(np.uint64))
    return grams[place], context, begin, end, np.searchsorted(part.bounds, begin, "right") - 1


def _only_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(anchors(part)[0].view(np.int64))], ["anchor"])


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column("text")):
            anchor, context, begin, end, text = anchors(part)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(context.view(np.int64)), batch.column("doc_id").take(pa.array(text + part.first)),
                *(pa.array(x - part.bounds[text], pa.int64()) for x in (begin, end))], ["anchor", "context", "doc_id", "begin", "end"])


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the contexts listed for each text."""
    names = ["anchor", "crowded", "doc_id", "begin", "bytes"]
    for batch in batches:
        made: list[tuple] = []
        for doc, text, wanted in zip(*(batch.column(c) for c in ("doc_id", "text", "wanted")), strict=True):
            raw, doc = text.as_py().encode(), doc.as_py()
            made += [(w["anchor"], w["crowded"], doc, w["begin"], raw[w["begin"]:w["end"]]) for w in wanted.as_py()]
            if len(made) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made, strict=True)], names)
                made = []
        if made:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*made, strict=True)], names)


def previous_factors(doc: np.ndarray, begin: np.ndarray, parts: list[bytes]) -> list[tuple[int, int, int]]:
    """(doc, from, to) of windows of some contexts that start earlier in another one."""
    size = np.fromiter(map(len, parts), np.int64, len(parts))
    data = np.frombuffer(b"".join(parts), np.uint8)
    n = np.maximum(0, size - WINDOW + 1)
    of = np.repeat(np.arange(len(parts)), n)
    step = np.arange(len(of)) - (np.cumsum(n) - n)[of]
    at = (np.cumsum(size) - size)[of] + step
    # A suffix whose first WINDOW bytes occur once has no previous factor; only the others are sorted.
    _, one, same, times = np.unique(span_hash(running(data), at, at + WINDOW), return_index=True, return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times > 1)
    if not len(twice):
        return []
    heads = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at[one[twice]]]
    rank = np.full(len(times), -1)
    rank[twice[np.argsort(np.ascontiguousarray(heads).view(f"S{WINDOW}")[:, 0])]] = np.arange(len(twice))
    again = np.flatnonzero(rank[same] >= 0)
    of, place, rank = of[again], begin[of[again]] + step[again], rank[same[again]]
    order = np.lexsort((place, doc[of], rank))
    of, place, rank = of[order], place[order], rank[order]
    head = np.maximum.accumulate(np.where(np.r_[True, rank[1:] != rank[:-1]], np.arange(len(of)), 0))
    later = (doc[of] != doc[of[head]]) | (place != place[head])
    of, place = of[later], place[later]
    order = np.lexsort((place, of))
    of, place = of[order], place[order]
    cut = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (place[1:] != place[:-1] + 1)][:len(of)])
    last = np.append(cut[1:], len(of)) - 1
    return list(zip(doc[of[cut]].tolist(), place[cut].tolist(), (place[last] + WINDOW).tolist(), strict=True)) if len(of) else []


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor; whole anchors are searched together, a few megabytes at a time."""
    waiting: list[pa.RecordBatch] = []

    def found(table: pa.Table) -> pa.RecordBatch:
        spans = previous_factors(*(table.column(c).to_numpy() for c in ("doc_id", "begin")), table.column("bytes").to_pylist())
        return pa.RecordBatch.from_arrays([pa.array([s[k] for s in spans], pa.int64()) for k in range(3)], ["doc_id", "begin", "end"])
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) >= TOGETHER:
            table = pa.Table.from_batches(waiting)
            anchor = table.column("anchor").to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))        # the last anchor may go on
            if whole:
                yield found(table.slice(0, whole))
            waiting = table.slice(whole).to_batches()
    if waiting and sum(b.num_rows for b in waiting):
        yield found(pa.Table.from_batches(waiting))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 5000):
            some = batch.slice(k, 5000)
            parts = some.column("bytes").to_pylist()
            size = np.fromiter(map(len, parts), np.int64, len(parts))
            n = np.maximum(0, size - WINDOW + 1)
            of = np.repeat(np.arange(len(parts)), n)
            step = np.arange(len(of)) - (np.cumsum(n) - n)[of]
            at = (np.cumsum(size) - size)[of] + step
            sums = running(np.frombuffer(b"".join(parts), np.uint8))
            yield pa.RecordBatch.from_arrays([
                pa.array(span_hash(sums, at, at + WINDOW).view(np.int64)), some.column("doc_id").take(pa.array(of)),
                pa.array(some.column("begin").to_numpy()[of] + step)], ["window", "doc_id", "begin"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made, held = [], 0
        for doc, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans")), strict=True):
            raw = (text.as_py() or "").encode()
            keep, at, runs = [], 0, 0
            for span in sorted((s["begin"], s["end"]) for s in spans.as_py() or ()):
                if span[0] > at or not runs:
                    keep.append(raw[at:span[0]])
                    runs += 1
                at = max(at, span[1])
            kept = b"".join([*keep, raw[at:]])
            made.append((doc.as_py(), len(raw), len(raw) - len(kept), runs, kept))
            held += len(kept)
            if held > 1 << 23:
                yield _kept(made)
                made, held = [], 0
        if made:
            yield _kept(made)


def _kept(made: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*made, strict=True))
    return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                      ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, begin, end): byte spans covered by windows that start earlier elsewhere; spans may overlap."""
    texts = docs.where("doc_id is not null and octet_length(text) >= %d" % WINDOW).select("doc_id", "text")
    twice = saved(texts.select("text").mapInArrow(_only_hashes, "anchor bigint").groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(
        "n > 1").select("anchor"), "anchors")
    seen = saved(texts.mapInArrow(_occurrences, "anchor bigint, context bigint, doc_id bigint, begin bigint, end bigint").join(
        twice, "anchor", "left_semi"), "occurrences")
    classes = saved(seen.groupBy("anchor", "context").agg(F.min(F.struct("doc_id", "begin", "end")).alias("first")), "contexts")
    copies = seen.join(classes, ["anchor", "context"]).where(F.struct("doc_id", "begin") != F.struct("first.doc_id", "first.begin"))
    mixed_anchors = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor", (F.col("n") > TOGETHER).alias("crowded"))
    # At most one entry for each anchor in the document.
    wanted = classes.join(mixed_anchors, "anchor").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("anchor", "crowded", "first.begin", "first.end")).alias("wanted"))
    contexts = saved(texts.join(wanted, "doc_id").mapInArrow(
        _contexts, "anchor bigint, crowded boolean, doc_id bigint, begin bigint, bytes binary"), "differing")
    spans = "doc_id bigint, begin bigint, end bigint"
    edges = contexts.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search, spans)
    windows = contexts.where("crowded").mapInArrow(_fingerprints, "window bigint, doc_id bigint, begin bigint")
    earliest = windows.groupBy("window").agg(F.min(F.struct("doc_id", "begin")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    crowd = windows.join(earliest, "window").where(F.struct("doc_id", "begin") != F.col("first")).select(
        "doc_id", "begin", (F.col("begin") + WINDOW).alias("end"))
    return copies.select("doc_id", "begin", "end").unionByName(edges).unionByName(crowd)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept.

    Each byte covered by a string of 100 bytes that also starts earlier (in a
    smaller doc_id, or earlier in the same text) is removed; ``kept`` joins the
    rest, which may cut a character.  ``n_spans`` counts removed runs.  NULL
    texts count as empty.  A row without doc_id is left whole and removes
    nothing; rows that share a doc_id and text are the same place, and those
    that share a doc_id only are texts of their own, in an order that depends
    on the text.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    hashed = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("of"))
    shared = hashed.groupBy("doc_id").agg(F.min("of").alias("low"), F.max("of").alias("high"))
    if shared.where("low != high").isEmpty():
        return _without_repeats(docs)
    # Range partitions number the texts in the order of their ids.
    texts = docs.where("doc_id is not null").distinct()
    own = saved(texts.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text")).withColumn(
        "place", F.monotonically_increasing_id()), "places")
    left = _without_repeats(own.select(F.col("place").alias("doc_id"), "text")).withColumnRenamed("doc_id", "place")
    rows = docs.withColumn("of", F.xxhash64("text")).drop("text")
    named = own.select("place", "doc_id", F.xxhash64("text").alias("of")).join(left, "place")
    every = rows.where("doc_id is not null").join(named, ["doc_id", "of"]).select("doc_id", *left.columns[1:])
    return every.unionByName(_without_repeats(docs.where("doc_id is null")))


def _without_repeats(docs: DataFrame) -> DataFrame:
    spans = repeated_spans(docs).distinct().groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    return docs.join(spans, "doc_id", "left").mapInArrow(_remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
