"""Ranked search of many queries at once, sharing what they have in common.

Queries are sets of terms, and many of them share some.  Shared sets are mined
step by step: nodes that stand together in several queries become a node of
their own, whose score is the sum of its two parts.  The nodes form a graph
from terms to queries.  A document's score for a shared node is computed once
and serves every query above it.

Documents are cut into terms once; what is kept of each is its number of terms
and how often it holds those of the queries.  Every task then scores its own
documents against all queries and hands on only the best of each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.storage import saved, tidy
from tellerlake.llm.text import FOLDED, running, slices, span_hash, words

#: Terms of the queries that are searched in one pass over the documents; more queries take more passes.
PASS_TERMS = 1 << 16
#: The most shared nodes of a query, from which pairs are made.
PAIRED = 32
#: Scores that a task holds at once.
CELLS = 1 << 23
SHARP = 10**9

_GAP = np.ones(256, bool)
_GAP[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = False


class Sharing(NamedTuple):
    """Nodes after the terms are sums of two earlier ones, level by level; every query is the sum of its nodes."""
    levels: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray
    begin: np.ndarray


def share(queries: list[list[int]], terms: int) -> Sharing:
    """Mine what the queries, lists of terms 0 to ``terms`` - 1 with repeats, have in common."""
    # A repeated term is a symbol of its own, so that queries are sets.
    known: dict[tuple[int, int], int] = {}
    left = []
    for query in queries:
        times: Counter[int] = Counter()
        symbols = set()
        for term in query:
            times[term] += 1
            symbols.add(known.setdefault((term, times[term]), len(known)))
        left.append(symbols)
    node = [term for term, _ in known]          # the graph's node behind each symbol
    levels, size = [], terms
    while True:
        common = Counter(s for symbols in left for s in symbols)
        tops = [sorted((s for s in symbols if common[s] > 1), key=lambda s: (-common[s], s))[:PAIRED] for symbols in left]
        pairs = Counter(p for top in tops for p in combinations(sorted(top), 2))
        made: dict[tuple[int, int], int] = {}
        for symbols, top in zip(left, tops, strict=True):
            for a, b in sorted((p for p in combinations(sorted(top), 2) if pairs[p] > 1), key=lambda p: (-pairs[p], p)):
                if a in symbols and b in symbols:
                    symbols -= {a, b}
                    symbols.add(made.setdefault((a, b), len(node) + len(made)))
        if not made:
            break
        levels.append((np.array([node[a] for a, _ in made]), np.array([node[b] for _, b in made])))
        node += range(size, size + len(made))
        size += len(made)
    flat = [sorted(node[s] for s in symbols) for symbols in left]
    return Sharing(levels, np.array([n for f in flat for n in f], np.int64), np.cumsum([0, *map(len, flat[:-1])]))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every term of the queries, as often as it stands there."""
    for batch in batches:
        for part in slices(batch.column("text")):
            starts, ends, first = words(part, _GAP)
            item = batch.column("item_id").slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays([item.take(pa.array(np.repeat(np.arange(len(item)), np.diff(first)))), pa.array(
                span_hash(running(part.data, FOLDED), starts, ends).view(np.int64))], ["item_id", "term"])


def _postings(known: np.ndarray):
    """Each document's number of terms, the known ones it holds, and how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                starts, ends, first = words(part, _GAP)
                each = span_hash(running(part.data, FOLDED), starts, ends)
                at = np.minimum(np.searchsorted(known, each), len(known) - 1)
                hit = known[at] == each
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                cell, times = np.unique(doc[hit] * len(known) + at[hit], return_counts=True)
                ends = pa.array(np.searchsorted(cell, np.arange(len(first)) * len(known)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(part.first, part.last - part.first), pa.array(np.diff(first), pa.int64()),
                    pa.ListArray.from_arrays(ends, pa.array(cell % len(known), pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
                    ["doc_id", "n", "terms", "times"])
    return run


def _frequencies(size: int):
    """How many documents hold each term, per task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, np.int64)
        for batch in batches:
            df += np.bincount(pc.list_flatten(batch.column("terms")).to_numpy(), minlength=size)
        some = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(df[some])], ["term", "df"])
    return run


def _best(plan: Sharing, weight: np.ndarray, documents: int, length: int, most: int):
    """The ``most`` best documents of each query, per task."""
    size = len(weight) + sum(len(a) for a, _ in plan.levels)
    queries, empty = len(plan.begin), np.diff(np.append(plan.begin, len(plan.nodes))) == 0

    def scores(n: np.ndarray, ends: np.ndarray, terms: np.ndarray, times: np.ndarray) -> np.ndarray:
        doc = np.repeat(np.arange(len(n)), np.diff(ends))
        m = 100 - 75 + (75 * n * documents) // length
        sums = np.zeros((size, len(n)), np.int64)
        sums[terms, doc] = weight[terms] * ((SHARP * times) // (1000 * times + 8 * m[doc]))
        at = len(weight)
        for a, b in plan.levels:
            np.add(sums[a], sums[b], out=sums[at:at + len(a)])
            at += len(a)
        out = np.add.reduceat(sums[plan.nodes], np.minimum(plan.begin, len(plan.nodes) - 1), axis=0)
        out[empty] = 0
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3         # query, score, doc_id
        enough = np.zeros(queries, np.int64)       # a score has to reach this to matter
        step = max(1, CELLS // size)
        for whole in batches:
            for k in range(0, whole.num_rows, step):
                batch = whole.slice(k, step)
                ends = np.cumsum([0, *pc.list_value_length(batch.column("terms")).to_pylist()])
                found = scores(batch.column("n").to_numpy(), ends, *(pc.list_flatten(batch.column(c)).to_numpy().astype(np.int64) for c in ("terms", "times")))
                query, doc = np.nonzero((found > 0) & (found >= enough[:, None]))
                both = [np.concatenate(x) for x in zip(best, (query, found[query, doc], batch.column("doc_id").to_numpy()[doc]), strict=True)]
                order = np.lexsort((both[2], -both[1], both[0]))
                both = [x[order] for x in both]
                begin = np.searchsorted(both[0], np.arange(queries + 1))
                rank = np.arange(len(order)) - begin[both[0]]
                best = [x[rank < most] for x in both]
                last = best[0][(full := np.flatnonzero(rank[rank < most] == most - 1))]
                enough[last] = best[1][full]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best], ["query", "score", "doc_id"])
    return run


@tidy
def search(docs: DataFrame, items: DataFrame, most: int = 10, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``most`` best documents of each item: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII,
    with A-Z in lower case.  A term weighs 1000 * ln((2 N + 2) / (2 df + 1)),
    and counts less the longer a document is and the more often it holds the
    term.  Documents that share no term with an item are not listed; equal
    scores go by doc_id.  NULL and empty texts have no terms.  Rows that share
    an item_id are one query with the terms of all different texts; each row of
    ``docs`` with a doc_id is ranked by itself.  Rows without doc_id cannot be
    named: they count for the weights only.
    """
    schema = "item_id bigint, rank int, doc_id bigint, score bigint"
    asked = items.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    asked = saved(asked.mapInArrow(_terms, "item_id bigint, term bigint"), "queries")
    passes = -(-asked.count() // pass_terms)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = None
    for k in range(passes):
        own: dict[int | None, list[int]] = {}
        for item, term in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect():       # about pass_terms rows
            own.setdefault(item, []).append(term)
        if not own:
            continue
        known, at = np.unique(np.array([t for q in own.values() for t in q], np.int64).view(np.uint64), return_inverse=True)
        ends = np.cumsum([0, *map(len, own.values())])
        plan = share([at[a:b].tolist() for a, b in zip(ends[:-1], ends[1:], strict=True)], len(known))
        held = saved(texts.mapInArrow(_postings(known), "doc_id bigint, n bigint, terms array<int>, times array<int>"), "postings")
        documents, length = held.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = np.zeros(len(known))
        for term, n in held.mapInArrow(_frequencies(len(known)), "term int, df bigint").groupBy("term").agg(F.sum("df")).collect():     # one row per term
            df[term] = n
        weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1))).astype(np.int64)
        best = held.where("doc_id is not null and size(terms) > 0").mapInArrow(
            _best(plan, weight, documents, length, most), "query bigint, score bigint, doc_id bigint")
        names = docs.sparkSession.createDataFrame(list(enumerate(own)), "query bigint, item_id bigint")
        best = saved(best.join(F.broadcast(names), "query").select("item_id", "doc_id", "score"), "best")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], schema)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
