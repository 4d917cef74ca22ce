"""Word shingles of whole texts and their SuperMinHash signatures, in numpy.

Words are the runs of non-blank characters after lower-casing A-Z (blanks are
space and U+0009 to U+000D).  A document's set holds the 64-bit fingerprints
of its distinct five-word shingles; a text of fewer words is one shingle, and
a text without words has an empty set.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_RANK_BITS = np.uint64(48)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingle fingerprints of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)
    width = min(width, len(words))
    last = len(words) - width + 1
    rolled = hashes[:last] * _ODD
    for i in range(1, width):
        rolled = (rolled + hashes[i:i + last]) * _ODD
    rolled = np.sort(_mixed(rolled + np.uint64(width)))
    return rolled[np.append(True, rolled[1:] != rolled[:-1])]


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` components per set.

    Every element visits the components in an order of its own (a random
    permutation of them) and offers at its j-th visit the rank ``j + r`` with
    a fresh fraction ``r``; a component keeps the smallest rank offered.  All
    first visits come before all second ones, so a set stops as soon as each
    of its components holds a rank below the next round.  ``size`` must be
    prime: an element's order is then a start and a step modulo ``size``.
    Rows of empty sets hold only the largest value.
    """
    out = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    lengths = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    elements = np.concatenate(sets) if len(sets) else np.empty(0, np.uint64)
    seeds = _mixed(elements + _ODD)
    start = (seeds >> np.uint64(33)).astype(np.int64) % size
    step = (_mixed(seeds + _ODD) >> np.uint64(33)).astype(np.int64) % (size - 1) + 1
    flat = out.reshape(-1)
    for visit in range(size):
        if not len(elements):
            break
        fraction = _mixed(elements * _ODD + np.uint64(visit)) >> (np.uint64(64) - _RANK_BITS)
        np.minimum.at(flat, owner * size + (start + visit * step) % size,
                      (np.uint64(visit) << _RANK_BITS) | fraction)
        full = out.max(axis=1) < (np.uint64(visit + 1) << _RANK_BITS)
        going = ~full[owner]
        owner, elements, start, step = owner[going], elements[going], start[going], step[going]
    return out


def slices(sets: list[np.ndarray], elements: int = 1 << 20) -> Iterable[slice]:
    """Consecutive runs of sets with about ``elements`` fingerprints each."""
    first = total = 0
    for i, s in enumerate(sets):
        total += len(s)
        if total >= elements:
            yield slice(first, i + 1)
            first, total = i + 1, 0
    if first < len(sets):
        yield slice(first, len(sets))
