"""Scoring documents by cross-entropy difference.

Two n-gram models with the same vocabulary, order and smoothing, one of good
documents (the target) and one of the rest (the background), give every token
two losses; the mean difference is the document's score.  Low scores read like
the target.  Tokens are the bytes of the text, so no language, spelling or
noise is outside the vocabulary.

Every n-gram of the corpus has its own exact count, however many there are.
Texts are gathered into chunks; each chunk lists its distinct n-grams, which are
dealt to shares by their context, summed over all chunks, and answered with
their losses, so no task needs the whole table.  Two halves of the corpus have
counts of their own, and a document is scored by the half it is not part of, so
no document is judged by a model that has read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.storage import saved
from tellerlake.llm.text import Texts, mixed, slices

#: Bytes before a token that its chance depends on.
CONTEXT = 4
#: A chunk ends with this many bytes of text or listed n-grams; a text is never cut.
CHUNK, LISTED = 1 << 25, 1 << 22
#: Least number of shares, and the bytes of text for each on a larger corpus.
LEAST_SHARES, SHARE = 256, 1 << 25
#: Weight of the unigram model against an n-gram's own count.
BACKOFF = 2.0

_CHUNKS = pa.schema([("chunk", pa.int64()), ("singles", pa.list_(pa.int64())), ("share", pa.int32()), ("ngrams", pa.binary()), ("counts", pa.binary()),
                     ("ids", pa.list_(pa.int64())), ("halves", pa.list_(pa.int32())), ("bounds", pa.list_(pa.int64())), ("texts", pa.binary())])
_KIND = np.uint64(8 * (CONTEXT + 1) + 3)     # bits of an n-gram


def _ngrams(part: Texts) -> np.ndarray:
    """The n-gram ending at each byte: how many bytes its context has, the context, and the byte."""
    data, bounds = part.data, part.bounds
    out = data.astype(np.uint64)
    for k in range(1, CONTEXT + 1):
        out[k:] |= data[:-k].astype(np.uint64) << np.uint64(8 * k)
    out |= np.uint64(CONTEXT << 8 * (CONTEXT + 1))
    for k in range(CONTEXT):             # the first bytes of a text have fewer before them
        at = bounds[:-1][np.diff(bounds) > k] + k
        out[at] = out[at] & np.uint64((1 << 8 * (k + 1)) - 1) | np.uint64(k << 8 * (CONTEXT + 1))
    return out


def _packed(values: np.ndarray) -> bytes:
    """Compressed with the bytes of equal weight side by side, which suits sorted and small numbers."""
    flat = np.ascontiguousarray(values).reshape(-1)
    return pa.compress(flat.view(np.uint8).reshape(-1, flat.itemsize).T.tobytes(), "zstd", asbytes=True) + len(flat).to_bytes(8, "little")


def _unpacked(raw: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(raw[-8:], "little"), np.dtype(kind).itemsize
    flat = np.frombuffer(pa.decompress(raw[:-8], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(width, n).T).reshape(-1).view(kind)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the rows of ``counts`` for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.add.reduceat(counts[order], first, axis=0, dtype=counts.dtype)


def _listed(chunk: int, found: list[tuple[np.ndarray, np.ndarray]], shares: int) -> pa.RecordBatch:
    """A chunk's counts of single tokens, and of its distinct n-grams by share."""
    keys, counts = _summed(*map(np.concatenate, zip(*found, strict=True)))
    singles = [np.bincount((keys & np.uint64(255)).astype(np.int64), c, 256).astype(np.int64) for c in counts.T]
    share = (mixed(keys >> np.uint64(8)) % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    keys, counts, share = keys[order], counts[order], share[order]
    cuts = np.flatnonzero(np.r_[True, share[1:] != share[:-1], True])
    return pa.RecordBatch.from_pylist([{"chunk": chunk, "singles": np.concatenate(singles).tolist()}, *(
        {"chunk": chunk, "share": int(share[a]), "ngrams": _packed(keys[a:b]), "counts": _packed(counts[a:b])}
        for a, b in zip(cuts[:-1], cuts[1:], strict=True))], _CHUNKS)


def _gather(shares: int):
    """Texts in chunks, and what each chunk counts (by half of the corpus x target or not)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, listed, found = uuid.uuid4().int >> 65, 0, 0, []
        for batch in batches:
            halves = batch.column("half").to_numpy().astype(np.int64)
            kinds = (halves * 2 + batch.column("target").to_numpy()).astype(np.uint64)
            for part in slices(batch.column("text")):
                yield pa.RecordBatch.from_pylist([{
                    "chunk": chunk, "ids": batch.column("doc_id").slice(part.first, part.last - part.first).to_pylist(),
                    "halves": halves[part.first:part.last].tolist(), "bounds": part.bounds.tolist(),
                    "texts": pa.compress(part.data.tobytes(), "zstd", asbytes=True)}], _CHUNKS)
                if not len(part.data):
                    continue
                keys, times = np.unique(_ngrams(part) | np.repeat(kinds[part.first:part.last], np.diff(part.bounds)) << _KIND, return_counts=True)
                counts = np.zeros((len(keys), 4), np.uint32)
                counts[np.arange(len(keys)), (keys >> _KIND).astype(np.int64)] = times
                found.append((keys & ((np.uint64(1) << _KIND) - np.uint64(1)), counts))
                size, listed = size + len(part.data), listed + len(keys)
                if size >= CHUNK or listed >= LISTED:
                    yield _listed(chunk, found, shares)
                    chunk, size, listed, found = uuid.uuid4().int >> 65, 0, 0, []
        if found:
            yield _listed(chunk, found, shares)
    return run


def _answer(singles: np.ndarray):
    """Losses of each chunk's n-grams, from the sums over all chunks: by the text's half x target or not."""
    totals = singles.sum(1)
    # The background counts as if it were as large as the target.
    scale = np.array([totals[1] / max(totals[0], 1), 1.0, totals[3] / max(totals[2], 1), 1.0])
    single = (singles * scale[:, None] + 1) / (totals * scale + 256)[:, None] * BACKOFF

    def run(table: pa.Table) -> pa.Table:
        keys = [_unpacked(x, np.uint64) for x in table.column("ngrams").to_pylist()]
        counts = [_unpacked(x, np.uint32).reshape(-1, 4) for x in table.column("counts").to_pylist()]
        every, total = _summed(np.concatenate(keys), np.concatenate(counts).astype(np.float64))
        context = every >> np.uint64(8)
        first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]])
        before = np.repeat(np.add.reduceat(total, first, axis=0), np.diff(np.r_[first, len(every)]), axis=0)
        loss = -np.log((total * scale + single.T[(every & np.uint64(255)).astype(np.int64)]) / (before * scale + BACKOFF))
        loss = loss[:, [2, 3, 0, 1]].astype(np.float32)      # a text is scored by the other half
        answers = []
        for own, n in zip(keys, counts, strict=True):
            asked = np.repeat(n[:, ::2] + n[:, 1::2] > 0, 2, axis=1)
            answers.append(_packed(np.where(asked, loss[np.searchsorted(every, own)], np.float32(0))))
        return pa.table({"chunk": table.column("chunk"), "ngrams": table.column("ngrams"), "losses": pa.array(answers, pa.binary())})
    return run


def _score(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Mean losses of a chunk's texts."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(_unpacked(x, np.uint64) for x in answers.column("ngrams").to_pylist())])
    losses = np.concatenate([np.zeros(0, np.float32), *(_unpacked(x, np.float32) for x in answers.column("losses").to_pylist())]).reshape(-1, 2)
    order = np.argsort(keys)
    keys, out = keys[order], []
    for row in texts.to_pylist():
        bounds = np.array(row["bounds"])
        part = Texts(0, len(bounds) - 1, np.frombuffer(pa.decompress(row["texts"], int(bounds[-1]), "zstd", asbytes=True), np.uint8), bounds)
        n = np.diff(bounds)
        each, at = np.unique(_ngrams(part), return_inverse=True)
        place = order[np.searchsorted(keys, each)][at] * 2 + np.repeat(np.array(row["halves"], np.int64), n)
        sums = np.zeros((2, len(at) + 1))
        for target in (0, 1):
            np.cumsum(losses[:, target][place], dtype=np.float64, out=sums[target, 1:])
        with np.errstate(invalid="ignore"):
            mean = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]) / np.where(n, n, np.nan)
        out.append(pa.table({"doc_id": pa.array(row["ids"], pa.int64()), "n_tokens": pa.array(n, pa.int64())} | {
            name: pa.array(x, pa.float64(), from_pandas=True) for name, x in (
                ("target_loss", mean[1]), ("background_loss", mean[0]), ("score", mean[1] - mean[0]))}))
    return pa.concat_tables(out)


def cross_entropy_difference(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, target_loss, background_loss, score (their difference, per token).

    The target is the documents that ``labels`` (doc_id, quality) gives quality
    1 at least once; all others are the background.  ``n_tokens`` is the text's
    length in bytes.  Empty and NULL texts have NULL losses and score.  Without
    any target document all scores follow from smoothing alone.
    """
    good = labels.where("quality = 1").select("doc_id").distinct().withColumn("target", F.lit(1))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Labels grow with the corpus, so they are dealt like the texts at every size; hashing them spares sorting the texts.
    marked = rows.join(good.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "half", F.coalesce("target", F.lit(0)).alias("target"))
    chunks = saved(marked.mapInArrow(_gather(max(LEAST_SHARES, size // SHARE)), (
        "chunk bigint, singles array<bigint>, share int, ngrams binary, counts binary, "
        "ids array<bigint>, halves array<int>, bounds array<bigint>, texts binary")), "chunks")
    singles = np.zeros(4 * 256)
    for place, n in chunks.select(F.posexplode("singles")).groupBy("pos").agg(F.sum("col")).collect():    # one row per kind and byte
        singles[place] = n
    answers = chunks.where("share is not null").select("chunk", "share", "ngrams", "counts").groupBy("share").applyInArrow(
        _answer(singles.reshape(4, 256)), "chunk bigint, ngrams binary, losses binary")
    texts = chunks.where("texts is not null").select("chunk", "ids", "halves", "bounds", "texts")
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score, "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double")
