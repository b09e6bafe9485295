"""Language identification by segmentation-marginalised unigrams.

A fixed public vocabulary gives the pieces; each language has its own piece
probabilities.  A word's probability in a language is the sum over all ways to
cut it into pieces, found by a forward algorithm over all words of a batch at
once; a text's is the product over its words.  The probabilities are fitted by
expectation maximisation on the word counts of a bounded sample of labelled
documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.ranks import unit_hash
from tellerlake.llm.text import running, slices, span_hash, words

#: Labelled documents that the piece probabilities are fitted on, about, and how many of them each language has at least, if there are so many.
SAMPLE, LEAST_SAMPLE = 4000, 200
#: A word is scored in stretches of so many characters; pieces are at most LONGEST long.
STRETCH, LONGEST = 24, 8
#: Probability of a character that no piece covers, in every language.
UNKNOWN = 1e-6
#: A task that has scored more words than this forgets those that its current texts do not use.
REMEMBERED = 400_000
START = "▁"
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Words are runs of letters; bytes above ASCII count as letters.
NOT_LETTER = np.ones(256, bool)
NOT_LETTER[ord("a"):ord("z") + 1] = False
NOT_LETTER[128:] = False


class Vocabulary(NamedTuple):
    hashes: np.ndarray     # of the pieces, ascending
    seen: np.ndarray       # which 20-bit prefixes of a hash occur


class Model(NamedTuple):
    languages: list[str]
    vocabulary: Vocabulary
    chances: np.ndarray    # pieces (one more for unknown characters) x languages


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Lower-case pieces of a SentencePiece model; the default is piece_bpe_32k.model in the folder TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [model.id_to_piece(k) for k in range(model.get_piece_size())]
    return vocabulary([p for p in pieces if p == p.lower() and len(p) <= LONGEST and any(c.isalpha() for c in p)])


def vocabulary(pieces: list[str]) -> Vocabulary:
    codes = np.array(pieces, f"U{LONGEST}").view(np.uint32).reshape(len(pieces), -1)
    hashes = np.unique(_prefix_hashes(codes)[np.arange(len(pieces)), [len(p) - 1 for p in pieces]])
    seen = np.zeros(1 << 20, bool)
    seen[hashes >> np.uint64(44)] = True
    return Vocabulary(hashes, seen)


def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash of the first 1, 2, .. characters of each row."""
    out, h = np.empty(codes.shape, np.uint64), np.zeros(len(codes), np.uint64)
    for k in range(codes.shape[1]):
        h = (h + codes[:, k] + np.uint64(k + 1)) * _MIX
        h ^= h >> np.uint64(29)
        out[:, k] = h * _MIX
    return out


def lattice(stretches: list[str], known: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Length of each stretch, and the piece that begins at each character with each length (0 length first); -1: none."""
    width = STRETCH + LONGEST
    codes = np.array(stretches, f"U{width}").view(np.uint32).reshape(len(stretches), width)
    length = np.fromiter(map(len, stretches), np.int64, len(stretches))
    found = np.full((len(stretches), STRETCH, LONGEST), -1, np.int32)
    for at in range(min(STRETCH, int(length.max(initial=0)))):
        hashes = _prefix_hashes(codes[:, at:at + LONGEST])
        fits = known.seen[hashes >> np.uint64(44)] & (at + np.arange(1, LONGEST + 1) <= length[:, None])
        row, size = np.nonzero(fits)
        place = np.minimum(np.searchsorted(known.hashes, hashes[row, size]), len(known.hashes) - 1)
        hit = known.hashes[place] == hashes[row, size]
        found[row[hit], at, size[hit]] = place[hit]
        alone = (found[:, at, 0] < 0) & (at < length)
        found[alone, at, 0] = len(known.hashes)
    return length, found


def forward(length: np.ndarray, found: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Sums over all segmentations up to each character: stretches x (characters + 1) x languages."""
    total = np.zeros((len(length), STRETCH + 1, chances.shape[1]))
    total[:, 0] = 1
    for at in range(int(length.max(initial=0))):
        for size in range(min(LONGEST, STRETCH - at)):
            rows = np.flatnonzero(found[:, at, size] >= 0)
            total[rows, at + size + 1] += total[rows, at] * chances[found[rows, at, size]]
    return total


def log_chances(stretches: list[str], model: Model) -> np.ndarray:
    """Log probability of each stretch in each language."""
    out = [np.zeros((0, len(model.languages)))]
    for k in range(0, len(stretches), 20_000):
        length, found = lattice(stretches[k:k + 20_000], model.vocabulary)
        out.append(np.log(np.maximum(forward(length, found, model.chances)[np.arange(len(length)), length], 1e-300)))
    return np.concatenate(out)


def cut(word: str) -> list[str]:
    word = START + word
    return [word[k:k + STRETCH] for k in range(0, len(word), STRETCH)]


def fit(counts: dict[str, dict[str, int]], known: Vocabulary, turns: int = 4) -> Model:
    """Piece probabilities from word counts by language."""
    languages = sorted(counts)
    chances = np.full((len(known.hashes) + 1, len(languages)), 1 / len(known.hashes))
    chances[-1] = UNKNOWN
    for _ in range(turns):
        expected = np.zeros_like(chances)
        for k, language in enumerate(languages):
            parts = [(s, n) for w, n in counts[language].items() for s in cut(w)]
            own = chances[:, k:k + 1]
            for b in range(0, len(parts), 20_000):
                block = parts[b:b + 20_000]
                length, found = lattice([s for s, _ in block], known)
                ahead = forward(length, found, own)[:, :, 0]
                behind = np.zeros_like(ahead)
                behind[np.arange(len(length)), length] = 1
                times = np.array([n for _, n in block]) / np.maximum(ahead[np.arange(len(length)), length], 1e-300)
                for at in range(STRETCH - 1, -1, -1):
                    for size in range(min(LONGEST, STRETCH - at)):
                        rows = np.flatnonzero(found[:, at, size] >= 0)
                        piece = found[rows, at, size]
                        share = own[piece, 0] * behind[rows, at + size + 1]
                        behind[rows, at] += share
                        expected[:, k] += np.bincount(piece, times[rows] * ahead[rows, at] * share, len(expected))
        common = expected.sum(1, keepdims=True) + 0.01
        chances = expected + 100 * common / common.sum()
        chances /= chances.sum(0)
        chances[-1] = UNKNOWN
    return Model(languages, known, chances)


def _words_of(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(column.cast(pa.large_string()), ""))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of each text of the sample with their language."""
    for batch in batches:
        for part in slices(_words_of(batch.column("text"))):
            starts, ends, first = words(part, NOT_LETTER)
            raw, langs = part.data.tobytes(), batch.column("lang").slice(part.first, part.last - part.first)
            yield pa.RecordBatch.from_arrays([
                langs.take(pa.array(np.repeat(np.arange(part.last - part.first), np.diff(first)))),
                pa.array([raw[a:b].decode(errors="replace") for a, b in zip(starts, ends, strict=True)], pa.string())], ["lang", "word"])


def _score(model: Model):
    names = ["doc_id", "held_out", "lang_pred", "score"]
    width = len(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, scores = np.zeros(0, np.uint64), np.zeros((0, width))     # words scored by this task so far
        for batch in batches:
            carried = ["whole"] if "whole" in batch.schema.names else []
            for part in slices(_words_of(batch.column("text"))):
                starts, ends, first = words(part, NOT_LETTER)
                each, one, at = np.unique(span_hash(running(part.data), starts, ends), return_index=True, return_inverse=True)
                new = np.flatnonzero(~np.isin(each, known))
                if len(new):
                    raw = part.data.tobytes()
                    parts = [cut(raw[starts[k]:ends[k]].decode(errors="replace")) for k in one[new]]
                    made = np.add.reduceat(log_chances([s for p in parts for s in p], model), np.cumsum([0, *map(len, parts[:-1])]))
                    if len(known) > REMEMBERED:     # memory stays bounded; forgotten words are scored again
                        keep = np.isin(known, each)
                        known, scores = known[keep], scores[keep]
                    order = np.argsort(joined := np.concatenate([known, each[new]]), kind="stable")
                    known, scores = joined[order], np.concatenate([scores, made])[order]
                sums = np.zeros((len(at) + 1, width))
                np.cumsum(scores[np.searchsorted(known, each)][at], axis=0, out=sums[1:])
                total = sums[first[1:]] - sums[first[:-1]]
                chance = np.exp(total - total.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
                own = lambda c: batch.column(c).slice(part.first, part.last - part.first)
                letters = own("letters").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([
                    own("doc_id").cast(pa.int64()), own("held_out"),
                    pa.array(np.where(letters, np.array(model.languages, object)[total.argmax(1)], "und"), pa.string()),
                    pa.array(np.where(letters, chance.max(1), 0.0)), *map(own, carried)], [*names, *carried])
    return run


def identify_language(docs: DataFrame, vocabulary_path: str | None = None, sample: int = SAMPLE,
                      whole: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, lang_pred, score, and the row itself as ``whole`` if asked for.

    ``lang_pred`` is one of the values of ``lang`` in the training rows, those
    whose crc32 of doc_id (as text) does not divide by 5; about ``sample`` of
    them, chosen by hash, are used, and of each language at least about
    LEAST_SAMPLE or all it has, so none is left out for being rare.  ``score`` is its posterior probability
    with equal priors.  A text that is NULL or has no letter is ``und`` with
    score 0, and so is every text if no row is labelled.  ``held_out`` marks
    rows never learned from because of their remainder or a missing doc_id.
    """
    learn = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang", (~learn).alias("held_out"),
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"),
                       *([F.struct(*docs.columns).alias("whole")] if whole else []))
    labelled = rows.where("not held_out and lang is not null and letters")
    sizes = dict(labelled.groupBy("lang").count().collect())      # one row per language
    none = rows.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), *(["whole"] if whole else []))
    if not sizes:
        return none
    part = sample / max(sample, sum(sizes.values()))
    parts = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, max(part, LEAST_SAMPLE / n))])
    chosen = labelled.where(unit_hash("doc_id") < parts[F.col("lang")])
    counts: dict[str, dict[str, int]] = {}
    # Bounded by the words of the sample.
    for lang, word, n in chosen.select("text", "lang").mapInArrow(_count, "lang string, word string").groupBy("lang", "word").count().toLocalIterator():
        counts.setdefault(lang, {})[word] = n
    if not counts:
        return none
    model = fit(counts, read_vocabulary(vocabulary_path))
    rows = rows.drop("lang")
    result = none.schema
    return rows.mapInArrow(_score(model), result)
