"""Removal of long passages that repeat across documents.

A passage is a window of consecutive words.  Hashed counts, grouped by Spark,
first overestimate in how many documents every window occurs; only windows
estimated to repeat are then hashed one by one and grouped exactly, so no repeat
is lost and few windows are ever shuffled.

Windows are counted by their anchor: the smallest hash among the
window's short word runs.  Equal windows have equal anchors, so an anchor's
count is never below a window's own, and neighbouring windows mostly share one,
which makes the counts about twenty times fewer than one per window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.words import WordHasher, mix, run_hashes, run_starts, sliced, spaced_words, text_buffer, utf8

ANCHOR_WORDS = 8
SKETCH_WIDTH = 1 << 40  # cells a line; only cells in use are stored


def _sliding_minimum(values: np.ndarray, span: int) -> np.ndarray:
    size = 1
    while 2 * size <= span:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = span - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _windows(first: np.ndarray, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start word, text and anchor of every window."""
    starts, texts = run_starts(first, window)
    if not len(starts):
        return starts, texts, np.zeros(0, np.uint64)
    short = min(ANCHOR_WORDS, window)
    anchors = _sliding_minimum(run_hashes(hashes, short), window - short + 1)
    return starts, texts, anchors[starts]


def _distinct(texts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, value) pairs."""
    for order in (None, np.lexsort):
        if order is not None:
            at = order((values, texts))
            texts, values = texts[at], values[at]
        new = np.ones(len(texts), bool)
        new[1:] = (texts[1:] != texts[:-1]) | (values[1:] != values[:-1])
        texts, values = texts[new], values[new]
    return texts, values


def _marked(batch: pa.RecordBatch, name: str, texts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which (text, value) pairs are in the list column ``name`` of their row."""
    lists = batch.column(name)
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    listed = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    own = mix(np.repeat(np.arange(len(sizes)), sizes).astype(np.uint64))
    return np.isin(values ^ mix(texts.astype(np.uint64)), listed ^ own)


def _copies(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id`` of the documents whose words are all those of an earlier one, in order."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(spaced_words(fold=False))
        for batch in sliced(batches):
            words = hasher.words(batch.column("text"))
            counts = words.counts
            owner = np.repeat(np.arange(len(counts)), counts)
            place = np.arange(len(owner)) - words.first[:-1][owner]
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(words.hashes ^ mix(place.astype(np.uint64))))])
            whole = (sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64)
            names = ["doc_id", "n_words", "digest"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(whole)], names)

    long = texts.mapInArrow(digest, "doc_id long, n_words long, digest long").where(F.col("n_words") >= window)
    first = long.groupBy("digest", "n_words").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    return long.join(first.where("first < last"), ["digest", "n_words"]).where("doc_id > first").select("doc_id")


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """The windows of each document that also start in a document with a smaller id.

    Returns ``doc_id`` and ``repeats``, an array of window hashes, for the
    documents that have any.  For a copy of an earlier document every window
    repeats, and ``repeats`` is null.
    """
    texts = docs.select("doc_id", utf8(F.col("text")).alias("text")).where("doc_id is not null")
    copies = _copies(texts, window)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(spaced_words(fold=False))
        for batch in sliced(batches):
            words = hasher.words(batch.column("text"))
            _, owner, anchor = _windows(words.first, words.hashes, window)
            owner, anchor = _distinct(owner, anchor)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(anchor.view(np.int64))], ["doc_id", "anchor"]
            )

    cells = [F.pmod("anchor", F.lit(SKETCH_WIDTH)), F.pmod(F.xxhash64("anchor"), F.lit(SKETCH_WIDTH))]
    seen = estimated = texts.mapInArrow(anchors, "doc_id long, anchor long")
    for cell in cells:  # each line's cells are made where they are joined, so no row carries both
        often = seen.groupBy(cell.alias("cell")).agg(F.count("*").alias("documents")).where("documents > 1")
        estimated = estimated.withColumn("cell", cell).join(often, "cell", "left_semi").drop("cell")
    suspects = estimated.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    suspects = suspects.join(copies, "doc_id", "left_anti")

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(spaced_words(fold=False))
        for batch in sliced(batches):
            words = hasher.words(batch.column("text"))
            starts, owner, anchor = _windows(words.first, words.hashes, window)
            kept = _marked(batch, "anchors", owner, anchor)
            hashes = run_hashes(words.hashes, window)[starts[kept]] if len(starts) else anchor
            owner, hashes = _distinct(owner[kept], hashes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owner)), pa.array(hashes.view(np.int64))], ["doc_id", "run"]
            )

    runs = texts.join(suspects, "doc_id").mapInArrow(exact, "doc_id long, run long")
    shared = (
        runs.groupBy("run")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .where("first_doc < last_doc")
    )
    later = runs.join(shared, "run").where("doc_id > first_doc")
    found = later.groupBy("doc_id").agg(F.collect_list("run").alias("repeats"))
    return found.unionByName(copies.distinct(), allowMissingColumns=True)


def remove_repeats(docs: DataFrame, window: int = 50, keep_spacing: bool = False) -> DataFrame:
    """Cut every word covered by a window that also starts in an earlier document.

    ``docs`` has ``doc_id`` (long) and ``text``; its other columns pass through.
    Words are separated by ASCII white space; windows are judged on the input,
    not on what is left.  The result's ``text`` is the kept words joined by one
    space; with ``keep_spacing`` an untouched text stays exactly as it was.
    ``n_words`` and ``n_removed`` are added (columns of these names are
    replaced).  A null or empty text has no words and gives an empty text; a
    row without an id keeps its words; rows with the same id do not repeat each
    other.
    """
    docs = docs.drop("n_words", "n_removed")
    schema = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "text" else f.dataType) for f in docs.schema]
    )
    schema = schema.add("n_words", "long").add("n_removed", "long")
    longest = max(docs.columns, key=len)
    doc, repeats, copied = (f"{longest}_{name}" for name in ("doc", "repeats", "copied"))  # no column of docs
    marks = repeated_windows(docs, window).select(F.col("doc_id").alias(doc), F.col("repeats").alias(repeats))
    joined = docs.join(marks, docs["doc_id"] == marks[doc], "left")
    joined = joined.withColumn(copied, F.col(doc).isNotNull() & F.col(repeats).isNull()).drop(doc)
    joined = joined.withColumn("text", utf8(F.col("text")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(spaced_words(fold=False))
        for batch in sliced(batches):
            column = batch.column("text")
            words = hasher.words(column)
            counts = words.counts
            data, _ = text_buffer(column)
            gone = np.zeros(len(words.hashes) + 1, np.int64)
            starts, owner = run_starts(words.first, window)
            if len(starts) and batch.column(repeats).null_count < len(batch):
                hit = starts[_marked(batch, repeats, owner, run_hashes(words.hashes, window)[starts])]
                np.add.at(gone, hit, 1)
                np.add.at(gone, hit + window, -1)
            copy = batch.column(copied).to_numpy(zero_copy_only=False)
            gone = (np.cumsum(gone[:-1]) > 0) | np.repeat(copy, counts)
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            texts = column.to_pylist()
            for i, text in enumerate(texts):
                if removed[i]:
                    at = np.flatnonzero(~gone[words.first[i] : words.first[i + 1]]) + words.first[i]
                    texts[i] = b" ".join([data[s:e].tobytes() for s, e in zip(words.starts[at], words.ends[at])])
                elif not keep_spacing:
                    texts[i] = b" ".join(text.split())
            made = {
                "text": pa.array(texts, pa.binary()).cast(pa.string()),
                "n_words": pa.array(counts.astype(np.int64)),
                "n_removed": pa.array(removed.astype(np.int64)),
            }
            names = schema.names
            yield pa.RecordBatch.from_arrays([made.get(n, batch.column(n) if n not in made else None) for n in names], names)

    return joined.mapInArrow(cut, schema)
