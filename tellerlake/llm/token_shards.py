"""Token sequences in training order, as binary shards.

Documents are tokenised and packed into sequences of equal length.  A keyed
Feistel permutation gives each sequence its global slot: it maps 0 .. n-1 onto
itself without a table, walking on from values outside that range.  Slots are
range-partitioned into shards and written in order.

A shard holds fixed-stride records: ``length`` token ids of two bytes each,
little-endian, and one closing pair of newline bytes.  The record of slot s is
in shard s // SHARD at byte (s % SHARD) * 2 * (length + 1), so a reader resumes
anywhere with one seek.  Spark's own writer commits the files, so a lost or
repeated task leaves no partial shard.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.storage import saved

LENGTH, SHARD = 2048, 4096
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Text to token ids with a public byte-pair vocabulary of fewer than 65,536 ranks.

    No token crosses from a word into the space before the next, so a text whose
    spaces stand alone is encoded word by word, and each word only once.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.end = len(ranks)       # the free id after the vocabulary closes a document
        self.encode = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def _bytes(self, text: str) -> bytes:
        return np.array(self.encode(text), "<u2").tobytes()

    def __call__(self, text: str) -> bytes:
        if re.search(r" \s| $", text):
            return self._bytes(text)
        known, out = self.known, []
        if len(known) > 300_000:
            known.clear()
        first, *rest = text.split(" ")
        out.append(self._bytes(first))
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self._bytes(" " + word)
            out.append(ids)
        return b"".join(out)


def _pack(path: str, length: int):
    stride = 2 * length

    def rows(part: int, at: int, doc: int | None, ids: bytes, end: bytes) -> tuple:
        return part, at, doc, len(ids) // 2, ids + end * ((stride - len(ids)) // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(path)
        end = np.array([encoder.end], "<u2").tobytes()
        left, owner, part, at = b"", None, 0, 0
        emit = lambda made: pa.RecordBatch.from_arrays([
            *(pa.array(c, pa.int64()) for c in list(zip(*made, strict=True))[:4]), pa.array([m[4] for m in made], pa.binary()),
            pa.array([zlib.crc32(m[4]) for m in made], pa.int64())], ["part", "at", "doc_id", "n_tokens", "tokens", "tokens_crc32"])
        for batch in batches:
            made = []
            for doc, text, part in zip(*(batch.column(c) for c in ("doc_id", "text", "part")), strict=True):
                part = part.as_py()
                if text.is_valid:
                    owner = owner if left else doc.as_py()
                    ids = left + encoder(text.as_py()) + end
                    whole = len(ids) // stride * stride
                    for k in range(0, whole, stride):
                        made.append(rows(part, at, owner if k == 0 else doc.as_py(), ids[k:k + stride], end))
                        at += 1
                    left = ids[whole:]
                    owner = doc.as_py() if whole else owner
                if len(made) >= 1000:
                    yield emit(made)
                    made = []
            if made:
                yield emit(made)
        if left:
            yield emit([rows(part, at, owner, left, end)])
    return run


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of each index below ``n``: a permutation of 0 .. n-1 that depends on ``key``."""
    bits = max(2, int(n - 1).bit_length())
    low = bits // 2
    value, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        x, sizes = value[todo], (bits - low, low)
        for turn in range(6):
            a, b = sizes
            left, right = x >> np.uint64(b), x & np.uint64((1 << b) - 1)
            mix = (right + np.uint64((key * 2654435761 + turn * 40503 + 1) % 2**64)) * np.uint64(0x9E3779B97F4A7C15)
            mix = (mix ^ (mix >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left = (left ^ (mix >> np.uint64(40))) & np.uint64((1 << a) - 1)
            x, sizes = (right << np.uint64(a)) | left, (b, a)
        value[todo] = x
        todo = todo[x >= n]          # outside: permute again until inside
    return value.astype(np.int64)


def write_shards(docs: DataFrame, folder: str, ranks: str | None = None, length: int = LENGTH, key: int = 1) -> DataFrame:
    """Write ``docs`` to ``folder``/shard=K and return one row per sequence.

    Columns: slot, shard, position (in the shard), doc_id (of the first token),
    n_tokens (without padding), tokens_crc32.  ``ranks`` is a tiktoken rank
    file, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR.  Each
    document is followed by an end mark; a NULL text is left out, an empty one
    is its mark alone.  The last sequence of an input partition is padded with
    marks.  An empty table writes nothing.
    """
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.spark_partition_id().alias("part"))
    packed = saved(rows.mapInArrow(_pack(path, length), "part bigint, at bigint, doc_id bigint, n_tokens bigint, tokens binary, tokens_crc32 bigint"), "sequences")
    parts = packed.groupBy("part").agg(F.count(F.lit(1)).alias("n")).withColumn("offset", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))      # one row per input partition
    total = packed.count()
    slot = F.pandas_udf(lambda index: pd.Series(permuted(index.to_numpy(), total, key)), "bigint")
    placed = packed.join(saved(parts.select("part", "offset"), "offsets"), "part").withColumn("slot", slot(F.col("offset") + F.col("at")))
    placed = placed.withColumns({"shard": F.floor(F.col("slot") / SHARD), "position": F.col("slot") % SHARD})
    if total:
        placed.select("shard", "slot", F.concat("tokens", F.lit(b"\n")).cast("string").alias("record")).repartitionByRange(
            -(-total // SHARD), "shard").sortWithinPartitions("shard", "slot").select("shard", "record").write.partitionBy("shard").option("lineSep", "\n").text(folder)
    return placed.select("slot", "shard", "position", "doc_id", "n_tokens", "tokens_crc32")
