"""Search of documents for passages of benchmark texts.

The search is Wu-Manber's over words.  A shift table tells, from the last few
words at a position, how far no pattern can end, so most words are never looked
at; where the shift is zero, a bucket of patterns with that ending is compared
word by word.  All texts of a batch are searched in step, one cursor for every
few hundred words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import MULTIPLIER, WordHasher, alphanumeric_words, mix, utf8

BLOCK = 3  # words a shift looks at
STRETCH = 256  # words searched by one cursor
SEARCH = "doc_id long, n_words long, hits array<struct<start:int,stop:int>>, items array<long>"


class WordSearch:
    """Wu-Manber tables for patterns of one length, given as rows of word hashes."""

    def __init__(self, patterns: np.ndarray):
        self.size = patterns.shape[1]
        self.block = min(BLOCK, self.size)
        endings = [self._blocks(patterns, end) for end in range(self.block - 1, self.size)]
        bits = max(12, int(16 * patterns.size).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.shifts = np.full(1 << bits, self.size - self.block + 1, np.int32)
        for back, blocks in enumerate(reversed(endings)):
            np.minimum.at(self.shifts, blocks & self.mask, back)
        self.order = np.argsort(endings[-1], kind="stable")
        self.endings = endings[-1][self.order]
        self.patterns = patterns

    def _blocks(self, words: np.ndarray, end: np.ndarray | int) -> np.ndarray:
        """The hash of the block of words that ends at ``end``."""
        out = words[..., end]
        for back in range(1, self.block):
            out = out * np.uint64(MULTIPLIER) + words[..., end - back]
        return mix(out)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (last word, pattern) where a pattern occurs inside one text."""
        low, high = first[:-1] + self.size - 1, first[1:]
        cursors = np.maximum((high - low + STRETCH - 1) // STRETCH, 0)
        text = np.repeat(np.arange(len(low)), cursors)
        step = np.arange(len(text)) - np.repeat(np.cumsum(cursors) - cursors, cursors)
        at = low[text] + step * STRETCH
        stop = np.minimum(at + STRETCH, high[text])
        found = [np.zeros((2, 0), np.int64)]
        while len(at):
            blocks = self._blocks(words, at)
            shift = self.shifts[blocks & self.mask]
            here = np.flatnonzero(shift == 0)
            if len(here):
                found.append(self._confirm(words, at[here], blocks[here]))
            at = at + np.maximum(shift, 1)
            left = at < stop
            at, stop = at[left], stop[left]
        ends, patterns = np.concatenate(found, axis=1)
        return ends, patterns

    def _confirm(self, words: np.ndarray, ends: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        low = np.searchsorted(self.endings, blocks, "left")
        sizes = np.searchsorted(self.endings, blocks, "right") - low
        ends = np.repeat(ends, sizes)
        bucket = np.arange(len(ends)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        patterns = self.order[bucket]
        for back in range(self.size):
            same = words[ends - back] == self.patterns[patterns, self.size - 1 - back]
            ends, patterns = ends[same], patterns[same]
        return np.stack([ends, patterns])


def _windows(texts: list[bytes], window: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: distinct windows, and (window, text) pairs saying whose they are."""
    words = WordHasher(alphanumeric_words()).words(pa.array(texts, pa.binary()))
    rows: dict[int, list[tuple[np.ndarray, int]]] = {}
    for i, count in enumerate(words.counts.tolist()):
        own = words.hashes[words.first[i] : words.first[i + 1]]
        if count:
            size = min(count, window)
            rows.setdefault(size, []).extend((own[k : k + size], i) for k in range(count - size + 1))
    out = {}
    for size, found in rows.items():
        patterns, which = np.unique(np.array([p for p, _ in found]), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), [i for _, i in found]], axis=1), axis=0)
        out[size] = patterns, pairs
    return out


def _search(docs: DataFrame, items: list[tuple[int | None, bytes]], window: int) -> DataFrame:
    windows = list(_windows([t for _, t in items], window).values())
    shared = docs.sparkSession.sparkContext.broadcast((windows, [i for i, _ in items]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows, ids = shared.value
        tables = [(WordSearch(patterns), pairs) for patterns, pairs in windows]
        hasher = WordHasher(alphanumeric_words())
        for batch in batches:
            words = hasher.words(batch.column("text"))
            edge = np.zeros(len(words.hashes) + 1, np.int64)
            whose: dict[int, set[int]] = {}
            for search, pairs in tables:
                ends, patterns = search.find(words.hashes, words.first)
                np.add.at(edge, ends - search.size + 1, 1)
                np.add.at(edge, ends + 1, -1)
                texts = np.searchsorted(words.first, ends, "right") - 1
                for text, pattern in np.unique(np.stack([texts, patterns], axis=1), axis=0).tolist():
                    low, high = np.searchsorted(pairs[:, 0], [pattern, pattern + 1])
                    whose.setdefault(text, set()).update(pairs[low:high, 1].tolist())
            covered = np.concatenate([[0], np.cumsum(edge[:-1]) > 0, [0]]).astype(np.int8)
            hits: list[list[dict[str, int]]] = [[] for _ in range(len(batch))]
            for text in whose:
                low, high = words.first[text], words.first[text + 1]
                inside = np.concatenate([[0], covered[low + 1 : high + 1], [0]])
                turns = np.flatnonzero(np.diff(inside)).tolist()
                hits[text] = [{"start": a, "stop": b} for a, b in zip(turns[::2], turns[1::2])]
            found = [sorted({ids[i] for i in whose.get(t, ())} - {None}) for t in range(len(batch))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array(hits, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
                    pa.array(found, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_words", "hits", "items"],
            )

    return docs.select("doc_id", utf8(F.col("text")).alias("text")).mapInArrow(scan, SEARCH)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, table_bytes: int = 32 << 20) -> DataFrame:
    """Which words of each document belong to passages of benchmark items.

    ``docs`` has ``doc_id`` (long) and ``text``; ``benchmark`` has ``item_id``
    (long) and ``text``.  A passage is ``window`` consecutive words of an item,
    or a whole shorter item; words are runs of letters, digits and non-ASCII
    characters, with A-Z lower-cased.  Returns one row per document: ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any passage), ``hits`` (their ranges of
    word positions) and ``items`` (the ids of the items found).

    Null texts have no words; items without words match nothing; items without
    an id count as hits but are not listed; equal items are all listed.  Search
    tables hold at most about ``table_bytes`` of benchmark text: a larger
    benchmark is searched in several passes whose hits are merged.
    """
    items = benchmark.select("item_id", utf8(F.col("text")).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-total // table_bytes) or 1
    turn = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    parts = []
    for k in range(passes):
        rows = [(r["item_id"], bytes(r["text"])) for r in items.where(turn == k).collect()]
        parts.append(_search(docs, rows, window))
    found = parts[0]
    if passes > 1:
        for part in parts[1:]:
            found = found.union(part)
        found = found.groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    length = F.aggregate(
        "hits",
        none,
        lambda a, x: F.struct(
            (a["words"] + F.greatest(F.lit(0), x["stop"] - F.greatest(x["start"], a["reach"]))).alias("words"),
            F.greatest(a["reach"], x["stop"]).alias("reach"),
        ),
        lambda a: a["words"],
    )
    return found.select("doc_id", "n_words", length.alias("n_hit"), "hits", "items")
