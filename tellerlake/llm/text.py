"""Words of whole Arrow columns at once.

Texts arrive in Arrow batches; their UTF-8 bytes lie in one buffer, so numpy
finds and hashes every word of many documents in a few passes.  Words are runs
of bytes other than ASCII white space (space and 0x09 to 0x0D).  A word's hash
is a polynomial over its bytes modulo 2**64, taken from running sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 2**64)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: One random 64-bit value for each byte; the second table gives A-Z the values of a-z.
EXACT = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[ord("A"):ord("Z") + 1] = EXACT[ord("a"):ord("z") + 1]

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64; kept up to a million, longer texts compute their own."""
    have = _powers.get(base)
    if have is not None and len(have) > n:
        return have[:n + 1]
    made = np.full(max(n, 1 << 20) + 1, base, np.uint64)
    made[0] = 1
    np.cumprod(made, out=made)
    if len(made) <= (1 << 20) + 1:
        _powers[base] = made
    return made[:n + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts(NamedTuple):
    """Some consecutive texts: rows first..last of the batch, their bytes, and where each begins (one more than texts)."""
    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def slices(column: pa.Array, most: int = 1 << 20) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``most`` bytes; NULL counts as empty.

    A text is never cut: one longer than ``most`` comes alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    filled = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = filled.buffers()
    ends = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    everything = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(filled):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield Texts(first, last, everything[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def running(data: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """Running polynomial sums of the bytes; ``span_hash`` takes any span's hash from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(BASE, len(data))[:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def words(texts: Texts, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the first word of each text (one more than texts).

    ``gaps`` marks the bytes that belong to no word.
    """
    inside = ~gaps[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.bounds] = True
    before, after = np.r_[False, inside[:-1]] if len(inside) else inside, np.r_[inside[1:], False] if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, texts.bounds)


def shingles(texts: Texts, size: int, table: np.ndarray = FOLDED) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    starts, ends, first = words(texts)
    each = span_hash(running(texts.data, table), starts, ends)
    joined = np.zeros(len(each), np.uint64)
    for k in range(size):
        joined[:max(0, len(each) - k)] += each[k:] * np.uint64(pow(INVERSE ^ 0x55, k + 1, 2**64) | 1)
    joined = mixed(joined)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            out.append(np.unique(joined[a:b - size + 1]))
        elif b > a:
            whole = sum(int(x) * pow(BASE, k + 3, 2**64) for k, x in enumerate(each[a:b]))
            out.append(mixed(np.array([(whole + int(b - a)) % 2**64], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
