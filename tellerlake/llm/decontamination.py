"""Finding benchmark items in documents, also re-parameterised ones.

Texts are reduced to templates: numbers, names and units become typed
placeholders, other words are lower-cased.  A capitalised word that opens a
sentence may be a name or not, so its windows are read both ways.  Windows of a few template tokens
are hashed and joined with those of the benchmark.  Matches count where they
line up (about the same distance between the places in document and item, so
that a token more or less does no harm) and where the
placeholders are filled consistently: one value of the item always stands for
one value of the document.  Items shorter than a window have one of their own
length, and count only with their own values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.text import FOLDED, Texts, mixed, running, slices, span_hash, words

#: Template tokens in a window, and how many of them have to be words.
WINDOW, LEAST_WORDS = 8, 4
#: Share of an item's windows that a document has to hold.
COVERED = 0.5
#: Words that are a unit where they follow a number.
UNITS = ("mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec second seconds min minute minutes h hour hours day days week weeks "
         "month months year years dollar dollars euro euros cent cents pound pounds percent mph kmh w kw v a hz meter meters metre metres "
         "kilometer kilometers mile miles gram grams kilogram kilograms liter liters litre litres inch inches foot feet").split()
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)
_BITS = 22

_GAP = np.ones(256, bool)
_GAP[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = False
_STOP = np.zeros(256, bool)
_STOP[[ord(c) for c in ".!?:;\n"]] = True

#: Whether a word that begins with these two bytes begins with a capital letter (of Latin, Greek, Cyrillic and so on).
_CAPITAL = np.zeros(1 << 16, bool)
for _letter in map(chr, range(0x800)):
    if _letter.isupper():
        _first, *_second = _letter.encode()
        _CAPITAL[[_first << 8 | k for k in _second or range(256)]] = True


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
    starts, ends, _ = words(Texts(0, 1, data, np.array([0, len(data)])))
    return span_hash(running(data, FOLDED), starts, ends)


def templates(part: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template tokens, the value behind each possible placeholder (0 for others), words that may be names, and the first token of each text."""
    starts, ends, first = words(part, _GAP)
    value = span_hash(running(part.data, FOLDED), starts, ends)
    initial = part.data[starts]
    number = (initial >= ord("0")) & (initial <= ord("9"))
    stops = np.concatenate([[0], np.cumsum(_STOP[part.data])])
    opens = np.ones(len(starts), bool)
    opens[1:] = stops[starts[1:]] > stops[ends[:-1]]
    opens[1:] &= ~(number[1:] & number[:-1] & (starts[1:] == ends[:-1] + 1))      # 3.5 and 10:30 are one number
    opens[first[:-1][np.diff(first) > 0]] = True
    capital = _CAPITAL[initial.astype(np.uint16) << 8 | np.append(part.data, np.uint8(0))[starts + 1]]
    # A word that opens a sentence is a name if the same text has it capitalised inside a sentence; else it may be one.
    own = mixed(value + np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64))
    name = capital & ~opens
    name[capital & opens] = np.isin(own[capital & opens], own[name])
    maybe = capital & ~name
    unit = np.isin(value, _unit_hashes()) & np.r_[False, number[:-1]][:len(number)]
    token = np.select([number, unit, name], [NUMBER, UNIT, NAME], value)
    # several numbers or names in a row (1,200 or a full name) are one placeholder
    again = np.zeros(len(token), bool)
    again[1:] = (token[1:] == token[:-1]) & (token[1:] <= NAME) & ~opens[1:]
    keep = ~again
    value = np.add.reduceat(value, np.flatnonzero(keep)) if len(value) else value
    token, maybe = token[keep], maybe[keep]
    return token, np.where((token <= NAME) | maybe, value, np.uint64(0)), maybe, np.concatenate([[0], np.cumsum(keep)])[first]


def _windows(size: int, wanted: np.ndarray | None, lengths: Sequence[int]):
    """Windows of each text: hash, place, and placeholder values; only those that ``wanted`` may hold.

    Of the ``lengths``, those below ``size`` are for shorter items: without
    ``wanted`` they apply to whole texts only, and so do the shortest always.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for part in slices(batch.column(1)):
                token, value, maybe, first = templates(part)
                as_name = np.where(maybe, NAME, token)
                every = np.repeat(np.arange(len(first) - 1), np.diff(first))
                for length in lengths:
                    n = max(0, len(token) - length + 1)
                    hashed, plain, either = np.full(n, size - length, np.uint64), np.zeros(n, np.int64), np.zeros(n, bool)
                    for k in range(length):
                        hashed = mixed(hashed * np.uint64(5) + token[k:k + n])
                        plain += token[k:k + n] > NAME
                        either |= maybe[k:k + n]
                    text = every[:n]
                    good = np.arange(n) + length <= first[text + 1]
                    if length == size:
                        good &= plain >= min(LEAST_WORDS, size)
                    elif wanted is None or length < LEAST_WORDS:
                        good &= np.diff(first)[text] == length
                    total = np.bincount(text[good], minlength=len(first) - 1)
                    for names in (False, True):          # words that may be names as words, then as names
                        at = np.flatnonzero(good & either if names else good)
                        found = hashed[at]
                        if names:
                            found = np.full(len(at), size - length, np.uint64)
                            for k in range(length):
                                found = mixed(found * np.uint64(5) + as_name[at + k])
                        if wanted is not None:
                            held = wanted[found >> np.uint64(64 - _BITS)]
                            at, found = at[held], found[held]
                        slots = (value if names else np.where(maybe, np.uint64(0), value))[at[:, None] + np.arange(length)].view(np.int64)
                        yield pa.RecordBatch.from_arrays([
                            pa.array(found.view(np.int64)), ids.take(pa.array(text[at] + part.first)), pa.array(at - first[text[at]], pa.int64()),
                            pa.array(total[text[at]], pa.int64()),
                            pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * length, pa.int32()), pa.array(slots.reshape(-1)))],
                            ["window", "id", "place", "windows", "slots"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, covered: float = COVERED) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id, found_windows, item_windows, changed.

    ``changed`` tells that placeholders are filled differently than in the
    item.  Documents without a leak have no row.  Items with fewer than
    ``window`` template tokens are common with other values, so they match
    unchanged only, and those with fewer than LEAST_WORDS only a whole document.
    NULL texts or ids match nothing.
    """
    schema = "window bigint, id bigint, place bigint, windows bigint, slots array<bigint>"
    text = lambda df, key: df.where(F.col(key).isNotNull()).select(F.col(key), F.col("text").cast("string").alias("text"))
    items = text(benchmark, "item_id").mapInArrow(_windows(window, None, range(1, window + 1)), schema).dropDuplicates(["window", "id", "place"])
    # A filter of fixed size: at most 2**_BITS prefixes, however large the benchmark.
    wanted = np.zeros(1 << _BITS, bool)
    prefixes = items.select(F.shiftrightunsigned("window", 64 - _BITS).alias("p"), F.size("slots").alias("length")).distinct().toArrow()
    wanted[prefixes.column("p").to_numpy()] = True
    lengths = np.unique(prefixes.column("length").to_numpy()).tolist()
    seen = text(docs, "doc_id").mapInArrow(_windows(window, wanted, lengths), schema)
    both = seen.select("window", F.col("id").alias("doc_id"), "place", "slots").join(items.select(
        "window", F.col("id").alias("item_id"), F.col("place").alias("item_place"), "windows", F.col("slots").alias("item_slots")), "window")
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda x: x["item_slots"] != 0)
    # Matches count together at one exact shift, and where shifts differ by at most a quarter of the item: those share one of two overlapping bands.
    shift, band = F.col("place") - F.col("item_place"), F.greatest(F.lit(4), F.ceil(F.col("windows") / 2))
    lined = both.withColumn("shift", F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), shift.alias("at")), F.struct(F.lit(1).alias("kind"), F.floor(shift / band).alias("at")),
        F.struct(F.lit(2).alias("kind"), F.floor(shift / band + 0.5).alias("at"))))).groupBy("doc_id", "item_id", "shift").agg(
        F.count_distinct("item_place").alias("found_windows"), F.max(F.size("item_slots")).alias("length"), F.max("windows").alias("item_windows"),
        F.array_distinct(F.flatten(F.collect_set(pairs))).alias("filled"))          # bounded by the item's length
    consistent = F.size(F.array_distinct(F.transform("filled", lambda x: x["item_slots"]))) == F.size("filled")
    leaks = lined.where(consistent & (F.col("found_windows") >= F.col("item_windows") * covered)).withColumn(
        "changed", F.exists("filled", lambda x: x["item_slots"] != x["slots"])).where(
        (F.col("length") == window) | ~F.col("changed"))
    return leaks.groupBy("doc_id", "item_id").agg(F.max("found_windows").alias("found_windows"), F.max("item_windows").alias("item_windows"),
                                                  F.min("changed").alias("changed"))
