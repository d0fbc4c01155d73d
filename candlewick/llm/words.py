"""Vectorised word splitting and hashing over Arrow batches of texts.

A batch of UTF-8 texts is one byte buffer with offsets.  Words are found and
hashed with a handful of NumPy passes over that buffer, so no Python object is
made per word and memory stays a small multiple of the batch.  All word rules
used here separate words by ASCII characters only; every byte of a multi-byte
character belongs to a word, so working on bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
SEGMENT = 1 << 16  # bytes hashed at a time, so the working arrays stay in cache


def utf8(text: Column) -> Column:
    """The text's bytes, empty for null, so that tasks never decode it."""
    return F.coalesce(text, F.lit("")).cast("binary")


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordRule:
    """Which bytes form words.

    ``kinds`` gives each byte a kind: 0 separates, and a word is a longest run
    of bytes of one other kind.  With ``fold`` the letters A-Z equal a-z.
    """

    def __init__(self, kinds: np.ndarray, fold: bool):
        self.kinds = kinds.astype(np.uint8)
        self.codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
        if fold:
            self.codes[65:91] = self.codes[97:123]


def spaced_words(fold: bool) -> WordRule:
    """Words between ASCII white space (space and the controls 9 to 13)."""
    kinds = np.ones(256)
    kinds[[32, 9, 10, 11, 12, 13]] = 0
    return WordRule(kinds, fold)


def alphanumeric_words() -> WordRule:
    """Case-folded runs of ASCII letters, digits and non-ASCII characters."""
    kinds = np.zeros(256)
    kinds[48:58] = kinds[65:91] = kinds[97:123] = kinds[128:] = 1
    return WordRule(kinds, fold=True)


@dataclass
class Words:
    """The words of a batch: hash, byte range, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has words first[i] .. first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets behind an Arrow binary column without nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    large = pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if large else np.int32)
    bounds = bounds[column.offset : column.offset + len(column) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def sliced(batches: Iterator[pa.RecordBatch], name: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows that hold at most ``size`` bytes of text, or one longer text.

    Arrays built from the words of a batch are many times its size; slices bound them.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(name))
        wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
        bounds = np.frombuffer(column.buffers()[1] or b"", np.int64 if wide else np.int32)[column.offset :]
        low = 0
        while low < len(batch):
            fitting = int(np.searchsorted(bounds[: len(batch) + 1], int(bounds[low]) + size, "right")) - 1
            high = max(low + 1, fitting)
            yield batch.slice(low, high - low)
            low = high


class WordHasher:
    """Splits and hashes words; keeps its power tables between batches."""

    def __init__(self, rule: WordRule):
        self.rule = rule
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            for name, base in (("powers", MULTIPLIER), ("inverses", pow(MULTIPLIER, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def split(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        kinds = np.frombuffer(data.tobytes().translate(self.rule.kinds.tobytes()), np.uint8)
        change = np.ones(len(data) + 1, bool)
        np.not_equal(kinds[1:], kinds[:-1], out=change[1:-1])
        change[bounds] = True
        inside = kinds != 0
        starts = np.flatnonzero(change[:-1] & inside)
        ends = np.flatnonzero(change[1:] & inside) + 1
        hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            low = starts[at]
            stop = max(at + 1, int(np.searchsorted(ends, low + SEGMENT, "right")))
            high = ends[stop - 1]
            self._grow(max(SEGMENT, int(high - low)) + 1)
            sums = np.zeros(high - low + 1, np.uint64)
            terms = self.rule.codes.take(data[low:high], mode="clip")
            terms *= self.powers[: high - low]
            np.cumsum(terms, out=sums[1:])
            s, e = starts[at:stop] - low, ends[at:stop] - low
            hashes[at:stop] = (sums[e] - sums[s]) * self.inverses[s]
            at = stop
        return Words(mix(hashes), starts, ends, np.searchsorted(starts, bounds))

    def words(self, column: pa.Array) -> Words:
        return self.split(*text_buffer(column))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, by doubling."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    part, size, out, done, left = hashes, 1, None, 0, length
    while left:
        if left & 1:
            n = len(hashes) - done - size + 1
            if out is None:
                out = part[:n]
            else:
                out = out[:n] + np.uint64(pow(MULTIPLIER, done, 1 << 64)) * part[done : done + n]
            done += size
        left >>= 1
        if left:
            part = part[: len(part) - size] + np.uint64(pow(MULTIPLIER, size, 1 << 64)) * part[size:]
            size *= 2
    return mix(out + np.uint64(length))


def run_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start positions of the runs that stay inside one text, and their text."""
    counts = np.maximum(np.diff(first) - length + 1, 0)
    texts = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(texts)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[:-1][texts] + within, texts
