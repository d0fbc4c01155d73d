"""Collocations: word sequences that occur far more often than their parts suggest.

Counts go through sorted streams instead of lookup tables.  Spark counts every
phrase exactly; the frequent ones are kept twice, in prefix order and in suffix
order.  In prefix order a phrase follows all of its own beginnings, so one pass knows
the count of each; in suffix order it follows its endings.  Merging the two
streams gives every phrase the counts of both parts of each cut, and a longer phrase
right after an equally frequent beginning or ending stands for that one too.

Most sequences are rare.  Before phrases are written out, hashed counts of words
and word pairs, which never fall below the true ones, tell which can still
be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.words import WordHasher, WordRule, mix, run_hashes, sliced, text_buffer, utf8
from candlewick.session import stored

STOPS = b".,;:!?\n\v\f\r"  # end a piece
FILTER_BITS = 27  # log2 of the bits that tell frequent words and pairs
SHORT = 24  # low bits of a hash that its count goes without
WAITING = 1_000_000  # counts that a task merges before it sends them on
SLICE = 4 << 20  # bytes of text that a task works on at once

ENDS = np.isin(np.arange(256), list(STOPS)).astype(np.int32)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def piece_words() -> WordRule:
    """Case-folded words between blanks, tabs and the marks that end a piece."""
    kinds = np.ones(256)
    kinds[[32, 9, *STOPS]] = 0
    return WordRule(kinds, fold=True)


class _Pieces:
    """The words of a batch of texts, and which of them are followed by a word of the same piece."""

    def __init__(self, hasher: WordHasher, batch: pa.RecordBatch):
        data, bounds = text_buffer(batch.column("text"))
        words = hasher.split(data, bounds)
        self.data, self.hashes, self.starts, self.stops = data, words.hashes, words.starts, words.ends
        self.text = np.repeat(np.arange(len(batch)), words.counts)
        self.kind = batch.column("kind").to_numpy().view(np.uint64)[self.text]
        marks = np.concatenate([[0], np.cumsum(ENDS[data], dtype=np.int32)])
        self.followed = np.zeros(len(self.hashes), bool)
        self.followed[:-1] = (marks[self.starts[1:]] == marks[self.stops[:-1]]) & (self.text[1:] == self.text[:-1])
        self.clean = None

    def grams(self, size: int) -> np.ndarray:
        """For each word, a hash of the language and of the ``size`` words from there on."""
        runs = run_hashes(self.hashes, size)
        return mix(runs ^ self.kind[: len(runs)])

    def phrases(self, first: np.ndarray, size: int) -> pa.Array:
        """The ``size`` words from each of these on, lower-cased, with single blanks."""
        if self.clean is None:
            change = np.zeros(len(self.data) + 1, np.int8)
            change[self.starts] += 1
            change[self.stops] -= 1
            inside = np.cumsum(change[:-1], dtype=np.int8) > 0
            kept = inside.copy()
            kept[self.stops[self.stops < len(kept)]] = True
            self.clean = np.where(inside, LOWER[self.data], np.uint8(32))[kept]
            self.place = np.concatenate([[0], np.cumsum(kept)])
        low, high = self.place[self.starts[first]], self.place[self.stops[first + size - 1]]
        offsets = np.concatenate([[0], np.cumsum(high - low)])
        cells = np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.clean[cells])]
        return pa.Array.from_buffers(pa.binary(), len(first), buffers)


def _added_up(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with their summed counts."""
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _possible(texts: DataFrame, least: int) -> np.ndarray:
    """Bits that are set for every word and word pair found ``least`` times in a language.

    They have a fixed size.  Other bits can be set too: more of them as more
    distinct phrases are frequent, which costs time but changes no count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, keys, counts, waiting = WordHasher(piece_words()), [], [], 0

        def send() -> pa.RecordBatch:
            found, times = _added_up(keys, counts)
            return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times)], ["gram", "n"])

        for batch in sliced(batches, size=SLICE):
            pieces = _Pieces(hasher, batch)
            if not len(pieces.hashes):
                continue
            grams = np.concatenate([pieces.grams(1), pieces.grams(2)[pieces.followed[:-1]]]) >> np.uint64(SHORT)
            found, times = np.unique(grams, return_counts=True)
            keys.append(found)
            counts.append(times)
            waiting += len(found)
            if waiting > WAITING:
                yield send()
                keys, counts, waiting = [], [], 0
        if keys:
            yield send()

    often = texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    cell = F.shiftright("gram", 64 - SHORT - FILTER_BITS)
    page, bit = F.shiftright(cell, 15), F.col("cell").bitwiseAND(F.lit((1 << 15) - 1))
    pages = often.select(page.alias("page"), cell.alias("cell")).groupBy("page").agg(F.bitmap_construct_agg(bit).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8)
    for row in pages.toLocalIterator():
        bits[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _phrase_counts(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase found ``least`` times.

    The empty phrase stands before each word, so it counts all words of its language.
    """
    shared = texts.sparkSession.sparkContext.broadcast(_possible(texts, least))
    names = ["lang", "phrase", "n"]

    def listed(grams: np.ndarray) -> np.ndarray:
        cells = (grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        return shared.value[cells >> 3] >> (cells & 7).astype(np.uint8) & 1 > 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(piece_words())
        for batch in sliced(batches, size=SLICE):
            pieces = _Pieces(hasher, batch)
            words = np.bincount(pieces.text, minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array([b""] * len(batch)), pa.array(words)], names)
            if not len(words) or not words.any():
                continue
            pairs = np.zeros(len(pieces.hashes), bool)
            pairs[:-1] = pieces.followed[:-1] & listed(pieces.grams(2))
            possible = listed(pieces.grams(1))
            for size in range(1, longest + 1):
                if size == 2:
                    possible = pairs
                elif size > 2:
                    possible = possible[:-1] & pairs[size - 2 :]
                at = np.flatnonzero(possible)
                if not len(at):
                    break
                _, first, times = np.unique(pieces.grams(size)[at], return_index=True, return_counts=True)
                first = at[first]
                langs = batch.column("lang").take(pa.array(pieces.text[first]))
                yield pa.RecordBatch.from_arrays([langs, pieces.phrases(first, size), pa.array(times)], names)

    found = texts.mapInArrow(count, "lang string, phrase binary, n long")
    found = found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    return found.where((F.col("n") >= least) | (F.col("phrase") == ""))


def _in_order(phrases: DataFrame, words: str, parts: str, longest: int) -> DataFrame:
    """``phrases`` with the array ``parts``: the counts of the first 1, 2, ... of ``words``.

    Sorted by ``words``, a phrase comes after its own beginnings, and the last one
    of each length up to there is the phrase's own.
    """
    stream = Window.partitionBy("lang", F.col(words)[0]).orderBy(words).rowsBetween(Window.unboundedPreceding, 0)
    latest = [F.last(F.when(F.size(words) == k, F.col("n")), ignorenulls=True).over(stream) for k in range(1, longest)]
    return phrases.withColumn(parts, F.array(*latest))


def lowest_cut() -> Column:
    """Score, place and part counts of a phrase's lowest-scoring cut, from the counts of its starts and ends.

    A decimal holds 38 digits, so the products are exact.
    """
    return F.expr("""
        array_min(transform(sequence(1, size(words) - 1), k -> struct(
            (cast(1000 * n as decimal(19, 0)) * cast(total as decimal(18, 0)))
                div (cast(starts[k - 1] as decimal(18, 0)) * cast(ends[size(words) - k - 1] as decimal(18, 0))) as score,
            k, starts[k - 1] as l, ends[size(words) - k - 1] as r)))
    """)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together.

    ``docs`` has ``text`` and ``lang``; a null language is called ``und``.  Texts
    fall into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at blanks and
    tabs, with A-Z lower-cased.  Candidates are phrases of 2 to ``longest`` words of
    one piece that occur ``least`` times or more.  A cut splits a phrase in two; its score is
    how many thousandths of the number expected by chance the phrase reaches,
    rounded down, and a phrase has the score of its lowest cut, the earliest of equal ones.  A phrase
    that never occurs outside a longer one is left out.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r``
    of the parts, the number ``n`` of words in the language, and ``score``.  Null and
    empty texts have no words; repeated rows count again.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("kind"), utf8(F.col("text")).alias("text"))
    counts = stored(_phrase_counts(texts, least, longest), "phrase-counts")
    totals = counts.where("phrase = ''").select("lang", F.col("n").alias("total"))
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))

    by_prefix = stored(_in_order(phrases, "words", "starts", longest), "prefix-order")
    backwards = phrases.select("lang", "phrase", "n", F.reverse("words").alias("words"))
    by_suffix = stored(_in_order(backwards, "words", "ends", longest), "suffix-order")

    size = F.size("words")
    alike = lambda parts: (size > 2) & (F.get(parts, size - 2) == F.col("n"))
    longer = [
        by_prefix.where(alike("starts")).select("lang", F.array_join(F.slice("words", 1, size - 1), " ").alias("phrase")),
        by_suffix.where(alike("ends")).select("lang", F.array_join(F.reverse(F.slice("words", 1, size - 1)), " ").alias("phrase")),
    ]
    merged = by_prefix.where(size > 1).join(by_suffix.select("lang", "phrase", "ends").hint("merge"), ["lang", "phrase"])
    merged = merged.join(longer[0].union(longer[1]).hint("merge"), ["lang", "phrase"], "left_anti").join(totals, "lang")
    scored = merged.withColumn("cut", lowest_cut()).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    ranked = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
