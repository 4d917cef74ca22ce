"""Splitting whole batches of texts into words, and sets of hashes of a fixed size, in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_MIX = np.uint64(0x9E3779B97F4A7C15)
SET_BITS = 28  # a set of hashes is a bitmap of 2^28 bits, 32 MB


def byte_kinds(ends_word: bytes, ends_piece: bytes = b"") -> np.ndarray:
    """For ``split_texts``: 0 for bytes of words, 1 for those between words, 2 for those between pieces."""
    kinds = np.zeros(256, np.uint8)
    kinds[list(ends_word)], kinds[list(ends_piece)] = 1, 2
    return kinds


@dataclass
class SplitTexts:
    """Words of several texts in order, with the numbers of their pieces and texts.

    Pieces are numbered from 0 through all texts; a text has one more than
    bytes that end pieces.  ``data`` are all bytes, ``piece_at`` their pieces.
    """

    words: pa.DictionaryArray
    piece: np.ndarray
    text: np.ndarray
    data: np.ndarray
    piece_at: np.ndarray
    piece_text: np.ndarray

    @property
    def codes(self) -> np.ndarray:
        return self.words.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """64-bit hash of every word."""
        each = [xxhash.xxh3_64_intdigest(w) for w in self.words.dictionary.cast(pa.binary()).to_pylist()]
        return np.array(each, np.uint64)[self.codes]


def few_texts(batch: pa.RecordBatch, size: int, most: int = 1024) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most ``most`` rows and ``size`` bytes of ``text``; a longer text is a part of its own.

    Splitting takes many times the memory of the texts that are split at once.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        end = np.searchsorted(ends, size + (ends[at - 1] if at else 0), "right")
        end = int(min(max(end, at + 1), at + most))
        yield batch.slice(at, end - at)
        at = end


def small_parts(batches: Iterator[pa.RecordBatch], size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """All batches in parts as ``few_texts`` makes them, for tasks whose memory must not grow with a batch.

    Arrow keeps freed memory for later batches, and Spark keeps the process for
    later tasks, so it is given back before and after every batch.
    """
    pool = pa.default_memory_pool()
    pool.release_unused()
    for batch in batches:
        yield from few_texts(batch, size)
        del batch
        pool.release_unused()


def split_texts(texts: pa.Array, kinds: np.ndarray) -> SplitTexts:
    """Split texts, with A-Z in lower case, at the bytes that ``kinds`` says.  Null texts are empty."""
    texts = texts.cast(pa.string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = _LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    offsets -= offsets[0]
    kind = kinds[data]
    inside = kind == 0
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    at = np.flatnonzero(starts)
    ends = np.append((np.cumsum(inside, dtype=np.int32) - 1)[at], inside.sum()).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])])
    # A byte belongs to the piece that starts after all ends before it.
    ended = np.zeros(len(data) + 1, np.int32)
    np.cumsum(kind == 2, out=ended[1:])
    text_at = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))
    piece_at = ended[:-1] + text_at
    pieces = np.diff(ended[offsets]) + 1
    return SplitTexts(words.dictionary_encode(), piece_at[at].astype(np.int64), text_at[at].astype(np.int64), data, piece_at,
                      np.repeat(np.arange(len(texts)), pieces))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def buckets(hashes: np.ndarray) -> np.ndarray:
    """The places of hashes in a set."""
    return (mixed(hashes) >> np.uint64(64 - SET_BITS)).astype(np.int32)


def hash_set(rows: DataFrame) -> np.ndarray:
    """A set of the places in the column ``bucket``, of the same size for any number of rows."""
    found = (rows.groupBy(F.shiftright("bucket", 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, bucket & 63)")).alias("bits")).toArrow())
    bits = np.zeros(1 << SET_BITS - 6, np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint8)


def contained(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which places are in a set.  Different values can share a place, so this can also hold for others."""
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)
