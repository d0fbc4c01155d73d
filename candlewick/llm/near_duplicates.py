"""Similarity join of documents on their word n-grams.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join looks only at each document's rarest shingles: two linked
documents must share one of them.  The steps, each over all documents:

1. Documents with equal sets become one class, so exact copies cost nothing.
2. Every class learns how many of its shingles occur in another class, counted over a
   fixed part of all shingles.  If more are its own than linked sets may differ in, it
   links with nothing and leaves the join.
3. The rest are joined on their rare-first prefixes, after filters on length,
   position and a signature of the remaining shingles, and every surviving pair
   is verified once on the full sets.

Groups of near copies never become all their pairs: in each round every prefix shingle
compares its documents with one of them, another for every shingle and round, until few
pairs are left or a round links nothing new.  The last join then compares all documents that are not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.components import connected_components
from candlewick.llm.words import WordHasher, Words, mix, run_hashes, run_starts, sliced, spaced_words, utf8
from candlewick.session import fresh_path

SIGNATURE_WORDS = 8  # 64-bit words of the signature
COUNTED = 1.6  # shingles that are counted, as a multiple of those in which linked sets may differ
SPLIT_AT_ONCE = 1 << 20  # bytes of text whose words are held at once


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, and their bounds.

    A text of fewer words is one shingle of all of them.
    """
    counts = words.counts
    starts, owner = run_starts(words.first, size)
    values = run_hashes(words.hashes, size)[starts] if len(starts) else np.zeros(0, np.uint64)
    for short in range(1, size):
        texts = np.flatnonzero(counts == short)
        if len(texts):
            own = run_hashes(words.hashes, short)[words.first[texts]]
            owner, values = np.concatenate([owner, texts]), np.concatenate([values, own])
    order = np.argsort(owner, kind="stable")
    owner, values = owner[order], values[order]
    bounds = np.searchsorted(owner, np.arange(len(counts) + 1))
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[low:high].sort()
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _digests(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """An order-free hash of every set; 0 for an empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)))])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _measured_sets(hasher: WordHasher, batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest and number of shingles of every set, and all their shingles in a row.

    Words take far more memory than shingles, so only a part of the texts is split at once.
    """
    parts = [shingle_sets(hasher.words(part.column("text")), size) for part in sliced([batch], size=SPLIT_AT_ONCE)]
    digests = np.concatenate([_digests(*part) for part in parts])
    counts = np.concatenate([np.diff(bounds) for _, bounds in parts])
    return digests, counts, np.concatenate([values for values, _ in parts])


def _rarest(n: Column, percent: int) -> Column:
    """Length of the prefix in which two linked documents must share a shingle."""
    return n - F.ceil(n * percent / 100) + 1


def _counted(values: np.ndarray, percent: int) -> np.ndarray:
    """Which shingles are counted: a fixed part of the hash space, wider than the part in which linked sets may differ."""
    part = min(100.0, COUNTED * (100 - percent)) / 100
    return values <= np.uint64(int(part * 0xFFFFFFFF) << 32 | 0xFFFFFFFF)


def _classes(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, the set's ``digest`` and how many of its shingles are ``counted``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(spaced_words(fold=True))
        for batch in sliced(batches):
            digests, counts, values = _measured_sets(hasher, batch, size)
            sums = np.concatenate([[0], np.cumsum(_counted(values, percent))])
            counted = np.diff(sums[np.concatenate([[0], np.cumsum(counts)])])
            made = [counts.astype(np.int64), digests.view(np.int64), counted.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, made)], ["doc_id", "n_shingles", "digest", "counted"])

    return texts.mapInArrow(measure, "doc_id long, n_shingles long, digest long, counted long")


def _shared_counts(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc`` and ``shared``, how many of its counted shingles a different set has too."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(spaced_words(fold=True))
        for batch in sliced(batches):
            digests, counts, values = _measured_sets(hasher, batch, size)
            counted = _counted(values, percent)
            owner = np.repeat(np.arange(len(batch)), counts)[counted]
            made = [digests.view(np.int64)[owner], values[counted].view(np.int64)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), *map(pa.array, made)], ["doc", "digest", "shingle"])

    same = Window.partitionBy("shingle")
    rows = texts.mapInArrow(explode, "doc long, digest long, shingle long")
    rows = rows.select("doc", (F.min("digest").over(same) < F.max("digest").over(same)).alias("elsewhere"))
    return rows.where("elsewhere").groupBy("doc").agg(F.count("*").alias("shared"))


def _shingle_rows(texts: DataFrame, size: int) -> DataFrame:
    """One row for each shingle of each document."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(spaced_words(fold=True))
        for batch in sliced(batches, size=SPLIT_AT_ONCE):
            values, bounds = shingle_sets(hasher.words(batch.column("text")), size)
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(values.view(np.int64))], ["doc_id", "shingle"]
            )

    return texts.mapInArrow(explode, "doc_id long, shingle long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _signature(shingles: str) -> Column:
    """Parity bits of the shingles: sets with few differences differ in few bits."""

    def bit(x: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(x, 8), F.lit(64)).cast("int"))

    def word(k: int) -> Column:
        own = F.filter(shingles, lambda x: F.pmod(x, F.lit(SIGNATURE_WORDS)) == k)
        return F.aggregate(own, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(bit(x)))

    return F.array(*[word(k) for k in range(SIGNATURE_WORDS)])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose similarity, on their full sets, reaches the threshold."""
    side = lambda x: sets.select(F.col("doc").alias(x), F.col("n").alias(f"n_{x}"), F.col("shingles").alias(f"set_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    total = F.col("n_a") + F.col("n_b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(common * 100 >= (total - common) * percent).select("a", "b")


def _overlap_possible(a: str, b: str, percent: int) -> Column:
    """Length, positional and suffix filters of two prefix entries of the same shingle.

    The suffix filter counts the shingles that the two sets surely do not share:
    those found in no other set, and one for each differing bit of the signatures.
    """
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n - F.col(f"{a}.place"), m - F.col(f"{b}.place"))
    bits = [F.bit_count(F.col(f"{a}.signature")[k].bitwiseXOR(F.col(f"{b}.signature")[k])) for k in range(SIGNATURE_WORDS)]
    apart = reduce(lambda x, y: x + y, bits, F.col(f"{a}.own") + F.col(f"{b}.own"))
    return (
        (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        & (rest * (100 + percent) >= (n + m) * percent)
        & (apart * (100 + percent) <= (n + m) * (100 - percent))
    )


def _first_of_equals(prefix: DataFrame) -> DataFrame:
    """One shingle for all those that stand in the same prefixes: the rarest, by its place.

    They would make the same pairs over and over.  A pair's first common shingle always stays,
    so the positional filter holds.  Shingles of a single prefix make no pair.
    """
    where = prefix.groupBy("shingle").agg(
        F.count("*").alias("documents"), F.bit_xor(F.xxhash64("doc")).alias("which"), F.min(F.struct("doc", "place")).alias("first")
    )
    same = where.where("documents > 1").groupBy("documents", "which", "first.doc")
    return same.agg(F.min_by("shingle", "first.place").alias("shingle")).select("shingle")


def _few_pairs(marked: DataFrame, most: int) -> bool:
    """Whether joining all prefixes that are still apart makes at most so many pairs."""
    sizes = marked.groupBy("shingle").agg(F.count("*").alias("all"), F.count_if("apart").alias("apart"))
    found = sizes.agg(F.sum(F.col("all").cast("double") * F.col("apart")).alias("pairs")).first()
    return (found["pairs"] or 0) <= most


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75, rounds: int = 5) -> DataFrame:
    """Group documents that are connected by similarity of ``percent`` or more.

    ``docs`` has ``doc_id`` (long, unique) and ``text``.  Words lie between
    ASCII white space, with A-Z lower-cased; a document's set holds its distinct
    runs of ``size`` words, or all its words if it has fewer.  Returns one row
    per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id it is connected with, itself included.  Documents with a null or empty
    text have an empty set and are linked with nothing; rows without an id are
    returned without a component and take no part.  ``rounds`` bounds the rounds before the last
    join; it changes the work, never the result.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    classes = _stored(_classes(texts, size, percent), "sets")
    taking_part = classes.where("n_shingles > 0 and doc_id is not null")
    alone = taking_part.groupBy("digest").agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("counted").alias("counted"))
    shared = _shared_counts(texts.where("doc_id is not null"), size, percent)
    own = F.col("counted") - F.coalesce("shared", F.lit(0))
    live = _stored(alone.join(shared, "doc", "left").where(own * 100 <= F.col("n") * (100 - percent)).select("doc", "n"), "live")

    rows = _shingle_rows(texts.join(live.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi"), size)
    often = rows.groupBy("shingle").agg(F.count("*").alias("documents")).where("documents > 1")
    ranked = rows.join(often, "shingle").groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("documents", "shingle"))).alias("ranked"))
    sets = ranked.select(F.col("doc_id").alias("doc"), F.col("ranked.shingle").alias("shingles")).join(live, "doc")
    sets = _stored(sets.withColumn("signature", _signature("shingles")), "ranked-sets")

    own = F.col("n") - F.size("shingles")
    prefix = sets.select("doc", "n", "signature", own.alias("own"), F.posexplode(F.slice("shingles", F.lit(1), F.greatest(F.lit(0), _rarest(F.col("n"), percent) - own).cast("int"))))
    prefix = _stored(prefix.select("doc", "n", "own", "signature", (F.col("own") + F.col("pos")).alias("place"), F.col("col").alias("shingle")), "prefixes")

    prefix = _stored(prefix.join(_first_of_equals(prefix), "shingle", "left_semi"), "joined-prefixes")
    entries = prefix.count()

    entry = ("doc", "n", "own", "signature", "place", "part")
    parts = spark.createDataFrame([], "node long, component long")
    groups = prefix.select("*", F.col("doc").alias("part"))
    last, turn, found = False, 0, True
    while not last:
        mixed = groups.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.min_by(F.struct(*entry), F.xxhash64("doc", "shingle", F.lit(turn))).alias("hub")).where("low < high")
        marked = groups.join(mixed.select("shingle", "hub"), "shingle").withColumn("apart", F.col("part") != F.col("hub.part"))
        marked = _stored(marked, "mixed-prefixes")
        last = turn >= rounds or not found or turn > 0 and _few_pairs(marked, entries)
        if last:
            # Documents apart from the hub's part, against every document of another part, each pair from one side.
            x = marked.where("apart").select("shingle", F.struct(*entry).alias("x"))
            y = marked.select("shingle", "apart", F.struct(*entry).alias("y"))
            pairs = x.join(y, "shingle").where("x.part <> y.part and (not apart or x.doc < y.doc)")
        else:
            pairs = marked.where("apart").select(F.struct(*entry).alias("x"), F.col("hub").alias("y"))
        pairs = pairs.where(_overlap_possible("x", "y", percent))
        pairs = pairs.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b")).distinct()
        links = _stored(_linked(pairs, sets, percent), "links")
        found = not links.isEmpty()
        if found:
            # What is connected already comes as finished stars, so only they are tied together.
            parts = connected_components(links.union(parts))
        # Parts only grow together, so a shingle of one part alone never makes a pair again.
        groups = marked.drop("hub", "apart", "part").join(parts.withColumnRenamed("node", "doc"), "doc", "left").withColumn("part", F.coalesce("component", "doc")).drop("component")
        turn += 1

    named = alone.join(parts.withColumnRenamed("node", "doc"), "doc", "left").select("digest", F.coalesce("component", "doc").alias("found"))
    return classes.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("found")).otherwise(F.col("doc_id")).alias("component_id"),
    )
