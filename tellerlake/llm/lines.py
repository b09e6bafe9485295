"""Dropping lines that repeat, exactly or nearly, anywhere in the corpus.

Equal lines collapse to one by hash.  MinHash signatures over character
shingles put similar lines into common buckets, which lines leave that are too
long or too short for every other one there.  Candidate pairs whose
signatures differ too much leave, the others are confirmed by the exact Jaccard
similarity of their shingles, and distributed union-find joins them.  The first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.clusters import clusters
from tellerlake.llm.minhash import least_matches, links_in_blocks
from tellerlake.llm.storage import saved, tidy
from tellerlake.llm.text import FOLDED, Texts, running, slices, span_hash, words

SHINGLE = 5
#: Of two lines with similarity 0.8, a band of 6 hashes agrees with chance 0.26 and one of 18 bands with 0.996.  Long
#: lines about different things share 0.3 of their shingles; with 6 hashes few of them meet, however many there are.
BANDS, ROWS = 18, 6
HASHES = BANDS * ROWS
#: Bits kept of each hash, so that a band fits into 64.
BITS = 10
#: Chance that a pair with the wanted similarity leaves because of its signatures.
MISS = 1e-5
_BREAK = np.zeros(256, bool)
_BREAK[[0x0A, 0x0D]] = True
#: Other places that a place without shingles looks at before all shingles are hashed for it.
PROBES = 16
#: A bitmap of lines has at most so many bits (32 MB), however many lines it marks.
MOST_BITS = 1 << 28
_SALT = np.random.default_rng(14).integers(0, 2**64, BANDS, dtype=np.uint64)
_FACTOR = np.random.default_rng(13).integers(0, 2**32, (2, HASHES), dtype=np.uint32) | np.uint32(1)
_PROBE = np.random.default_rng(15).integers(0, HASHES, (PROBES, HASHES))
_SHIFT = np.arange(ROWS, dtype=np.uint64) * np.uint64(BITS)


def _lines(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each line that is not empty, and the first line of each text."""
    starts, ends, first = words(part, _BREAK)
    return starts, ends, span_hash(running(part.data, FOLDED), starts, ends), first


def _shingles(part: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of the character shingles of some lines, and where each line's begin; a shorter line is one shingle."""
    codes = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
    index = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    starts, ends = index[starts], index[ends]
    n = np.maximum(1, ends - starts - SHINGLE + 1)
    begin = np.cumsum(n) - n
    at = np.arange(n.sum()) + np.repeat(starts - begin, n)
    codes = np.concatenate([codes, np.zeros(SHINGLE, np.uint32)])
    hashed = np.zeros(len(at), np.uint32)
    short = np.flatnonzero(ends - starts < SHINGLE)
    for k in range(SHINGLE):
        code = codes[at + k]
        code[begin[short]] = np.where(starts[short] + k < ends[short], codes[starts[short] + k], 0)
        hashed = (hashed ^ code) * np.uint32(0x9E3779B1)
        hashed ^= hashed >> np.uint32(15)
    return hashed, begin


def _signed(hashed: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """MinHash signatures of lines, and how many distinct shingles each has.

    The range of hashes is cut into as many places as a signature has, and each
    place takes the smallest hash in it, so one pass serves all.  A place without
    any takes the value of the first other one in a fixed random order that has
    one.  Lines of very few shingles may find none soon; these are hashed for
    the place itself.  Either way two lines agree in a place with a chance equal
    to their similarity.
    """
    n = np.diff(np.append(begin, len(hashed)))
    both = np.sort(np.repeat(np.arange(len(begin), dtype=np.uint64) << np.uint64(32), n) | hashed)
    both = both[np.r_[True, both[1:] != both[:-1]]]
    row, value = (both >> np.uint64(32)).astype(np.int64), both.astype(np.uint32)
    size = np.bincount(row, minlength=len(begin))
    place = row * HASHES + (value.astype(np.uint64) * np.uint64(HASHES) >> np.uint64(32)).astype(np.int64)
    lowest = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    signed, full = np.zeros(len(begin) * HASHES, np.uint32), np.zeros(len(begin) * HASHES, bool)
    signed[place[lowest]], full[place[lowest]] = value[lowest], True
    empty = np.flatnonzero(~full)
    for probe in _PROBE:
        other = empty - empty % HASHES + probe[empty % HASHES]
        found = full[other]
        signed[empty[found]] = signed[other[found]]
        empty = empty[~found]
    if len(empty):
        rows, at = np.unique(empty // HASHES, return_inverse=True)
        some, starts = value[np.isin(row, rows)], np.cumsum(size[rows]) - size[rows]
        own = np.stack([np.minimum.reduceat((some ^ flip) * factor, starts) for flip, factor in _FACTOR.T])
        signed[empty] = own[empty % HASHES, at]
    return signed.reshape(-1, HASHES) & np.uint32((1 << BITS) - 1), size


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("doc_id").cast(pa.int64())
        for part in slices(batch.column("text")):
            starts, ends, line, first = _lines(part)
            if not len(line):
                continue
            one = np.unique(line, return_index=True)[1]         # equal lines of this slice are signed once
            hashed, begin = _shingles(part, starts[one], ends[one])
            signed, size = _signed(hashed, begin)
            # The hashes of a band side by side are its key; the salt keeps bands apart and leaves equal places equal.
            key = (signed.reshape(-1, BANDS, ROWS).astype(np.uint64) << _SHIFT).sum(2, dtype=np.uint64) ^ _SALT
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            new, sizes = np.zeros(len(line) + 1, np.int32), np.zeros(len(line), np.int32)
            sizes[one] = size
            new[one + 1] = 1
            new, order = np.cumsum(new, dtype=np.int32), np.argsort(one)
            yield pa.RecordBatch.from_arrays([
                pa.array(line.view(np.int64)), ids.take(pa.array(text + part.first)), pa.array(np.arange(len(line)) - first[text], pa.int64()),
                pa.ListArray.from_arrays(pa.array(new * np.int32(BANDS)), pa.array(key[order].reshape(-1).view(np.int64))), pa.array(sizes)],
                ["line", "doc_id", "line_no", "bands", "size"])


def _bitmap(nodes: DataFrame) -> np.ndarray:
    """A bitmap that marks all of ``nodes`` (distinct, stored) and few other lines.

    It only spares shuffling lines that a join would drop, so it may stay small:
    with very many nodes it marks more of the others.
    """
    bits = min(MOST_BITS, 1 << max(15, (16 * nodes.count()).bit_length()))
    slot = F.pmod("node", F.lit(bits)) + 1
    rows = nodes.select(F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("bit")).repartition("part")
    marks = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, bitmap in rows.groupBy("part").agg(F.bitmap_construct_agg("bit")).toLocalIterator():
        marks[part - 1] = np.frombuffer(bitmap, np.uint8)
    return marks.reshape(-1)


def _marked(line: np.ndarray, marks: np.ndarray) -> np.ndarray:
    slot = line.view(np.uint64) & np.uint64(8 * len(marks) - 1)
    return (marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _signatures(marks: np.ndarray):
    """The signatures of marked lines."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(_marked(batch.column("node").to_numpy(), marks)))
            keys = batch.column("bands").flatten().to_numpy().view(np.uint64).reshape(-1, BANDS) ^ _SALT
            signed = (keys[:, :, None] >> _SHIFT & np.uint64((1 << BITS) - 1)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([x.tobytes() for x in signed], pa.binary())], ["node", "signature"])
    return run


def _line_texts(marks: np.ndarray):
    """Hash and text of each marked line; equal lines of a slice once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                starts, ends, line, _ = _lines(part)
                line, one = np.unique(line, return_index=True)
                kept = _marked(line, marks)
                line, one, raw = line[kept], one[kept], part.data.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array(line.view(np.int64)), pa.array(
                    [raw[a:b].decode() for a, b in zip(starts[one], ends[one], strict=True)], pa.string())], ["node", "text"])
    return run


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of texts that are one line each, as (row << 32 | hash) in ascending order, and the size of each set."""
    out = [np.zeros(0, np.uint64)]
    for part in slices(column):
        starts, ends, _, _ = _lines(part)
        hashed, begin = _shingles(part, starts, ends)
        row = np.repeat(np.arange(part.first, part.last, dtype=np.uint64), np.diff(np.append(begin, len(hashed))))
        both = np.sort(row << np.uint64(32) | hashed)
        out.append(both[np.r_[True, both[1:] != both[:-1]]])
    joined = np.concatenate(out)
    return joined, np.bincount((joined >> np.uint64(32)).astype(np.int64), minlength=len(column))


def _likely(percent: int):
    """Keep pairs of lines whose signatures agree in as many places as the similarity lets expect."""
    least = least_matches(HASHES, percent / 100, MISS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(batch.num_rows, -1) for c in ("of_a", "of_b"))
                yield batch.select(["a", "b"]).filter(pa.array((one == two).sum(1) >= least))
    return run


def _alike(percent: int):
    """Keep pairs of lines by the exact similarity of their shingle sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 2000):
                batch = whole.slice(k, 2000)
                (one, size_one), (two, size_two) = _sets(batch.column("in_a")), _sets(batch.column("in_b"))
                joined = np.sort(np.concatenate([one, two]))
                shared = joined[1:][joined[1:] == joined[:-1]]
                both = np.bincount((shared >> np.uint64(32)).astype(np.int64), minlength=batch.num_rows)
                yield batch.select(["a", "b"]).filter(pa.array(both * 100 >= (size_one + size_two - both) * percent))
    return run


def _shingle_lists(column: pa.Array) -> pa.Array:
    """The distinct shingles of each text, texts being one line each."""
    joined, size = _sets(column)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *size]), pa.int32()), pa.array(joined.astype(np.uint32).view(np.int32)))


def _of_like_size(members: DataFrame, percent: int) -> DataFrame:
    """Members (bucket, node, size) whose bucket has another node that is large and small enough to be linked.

    The shared part of two sets is at most the smaller one and their union at
    least the larger.  In order of size the nearest other node is a neighbour of
    a node's first or last row, so each node with a partner keeps a row.
    """
    order = Window.partitionBy("bucket").orderBy("size", "node")
    smaller, larger = (f(F.struct("node", "size")).over(order) for f in (F.lag, F.lead))
    return members.withColumns({"smaller": smaller, "larger": larger}).where(
        (F.col("smaller.node") != F.col("node")) & (F.col("smaller.size") * 100 >= F.col("size") * percent)
        | (F.col("larger.node") != F.col("node")) & (F.col("size") * 100 >= F.col("larger.size") * percent)).drop("smaller", "larger")


@tidy
def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Every line to drop: doc_id, line_no (of the lines that are not empty, from 0), kept_doc_id, kept_line_no.

    Two lines are linked when their sets of five-character shingles, with A-Z in
    lower case, share at least ``percent`` % of their union.  Of lines linked
    directly or through others the first stays, by doc_id and place.  NULL and
    empty texts have no lines; a NULL doc_id comes first.  Rows that share a
    doc_id share their line numbers, and equal places stay together.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    each = saved(texts.mapInArrow(_sketch, "line bigint, doc_id bigint, line_no bigint, bands array<bigint>, size int"), "lines")
    signed = each.where(F.size("bands") > 0).select(F.col("line").alias("node"), "bands", "size")
    # A line signed by several tasks is still one member, so a crowded bucket is one with two different lines.
    whole = Window.partitionBy("bucket")
    members = signed.select(F.explode("bands").alias("bucket"), "node", "size").withColumns({"low": F.min("node").over(whole), "high": F.max("node").over(whole)})
    members = saved(_of_like_size(members.where("low < high"), percent).select("bucket", "node").distinct(), "members")
    wanted = saved(members.select("node").distinct(), "wanted")
    marks = _bitmap(wanted)
    signed = saved(signed.select("node", "bands").mapInArrow(_signatures(marks), "node bigint, signature binary").join(
        wanted, "node", "left_semi").dropDuplicates(["node"]), "signatures")
    # Pairs carry the candidates' text; shingles, several times its size, are made where they are compared.
    candidates = saved(texts.mapInArrow(_line_texts(marks), "node bigint, text string").join(
        wanted, "node", "left_semi").dropDuplicates(["node"]), "candidates")

    def confirm(pairs: DataFrame) -> DataFrame:
        both = pairs.join(signed.select(F.col("node").alias("a"), F.col("signature").alias("of_a")), "a").join(
            signed.select(F.col("node").alias("b"), F.col("signature").alias("of_b")), "b")
        likely = both.select("a", "b", "of_a", "of_b").mapInArrow(_likely(percent), "a bigint, b bigint")
        full = likely.join(candidates.select(F.col("node").alias("a"), F.col("text").alias("in_a")), "a").join(
            candidates.select(F.col("node").alias("b"), F.col("text").alias("in_b")), "b")
        return full.select("a", "b", "in_a", "in_b").mapInArrow(_alike(percent), "a bigint, b bigint")

    def finish(live: DataFrame) -> DataFrame:
        sized = signed.join(candidates.select("node", F.length("text").alias("n_shingles")), "node")         # at most so many
        return links_in_blocks(live, sized, candidates.withColumnRenamed("text", "items"), percent,
                               [(HASHES, least_matches(HASHES, percent / 100, MISS))], np.uint16, _shingle_lists)

    found = clusters(members, confirm, finish=finish)
    own = each.select("line", "doc_id", "line_no")
    own = own.withColumn("component", F.col("line")) if found is None else own.join(
        found.withColumnRenamed("node", "line"), "line", "left").withColumn("component", F.coalesce("component", "line"))
    own = saved(own, "placed")
    kept = saved(own.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("kept"), F.count(F.lit(1)).alias("n")).where(
        "n > 1").select("component", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line_no").alias("kept_line_no")), "kept")
    return own.join(kept, "component").where(~(F.col("doc_id").eqNullSafe(F.col("kept_doc_id")) & (F.col("line_no") == F.col("kept_line_no")))).select(
        "doc_id", "line_no", "kept_doc_id", "kept_line_no")
