"""Masked pseudo-likelihood of texts under a small bidirectional window network.

A word's probability is that of its hashed class, which the network predicts
from the two words on each side, times the word's share of its class.  Every
partition trains a copy of the network on all its texts in NumPy, with steps that
shrink with the gradients seen, and Spark averages the copies, weighted by their
words.  The shares come from exact counts of all words, a table that grows with
the vocabulary and stays in Spark: only frequent words are looked up in the
tasks, the others in a join.  A text's score is the sum of the log-probabilities
of its words, each masked in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import WordHasher, sliced, spaced_words, utf8
from candlewick.session import fresh_path

CLASSES, WIDTH, SIDES = 256, 16, (-2, -1, 1, 2)
LEAST = 1e-30  # the smallest probability of a word, so that no logarithm is infinite
SHAPE = (len(SIDES) + 1, CLASSES, WIDTH + 1)  # context tables, then outputs with their bias


def _classes(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(CLASSES - 1)).astype(np.int64) + 1


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash), ``class`` and ``n`` of every distinct word of the texts, stored."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(spaced_words(fold=True))
        for batch in sliced(batches):
            words, n = np.unique(hasher.words(batch.column("text")).hashes, return_counts=True)
            columns = [words.view(np.int64), _classes(words), n.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "class", "n"])

    path = fresh_path(texts.sparkSession, "word-counts")
    found = texts.select("text").mapInArrow(count, "word long, class long, n long")
    found.groupBy("word", "class").agg(F.sum("n").alias("n")).write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def _examples(hasher: WordHasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, class and text of every word, and the classes around it; 0 lies outside the text."""
    words = hasher.words(column)
    target = _classes(words.hashes)
    owner = np.repeat(np.arange(len(column)), words.counts)
    around = np.zeros((len(SIDES), len(target)), np.int64)
    for k, side in enumerate(SIDES):
        at = np.arange(len(target)) + side
        near = np.clip(at, 0, max(len(target) - 1, 0))
        around[k] = np.where((at == near) & (owner[near] == owner), target[near], 0) if len(target) else 0
    return words.hashes, target, owner, around


def _predict(net: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer and the probability of every class, one row a word."""
    hidden = net[0][around[0]]
    for k in range(1, len(SIDES)):
        hidden += net[k][around[k]]
    hidden[:, -1] = 1
    odds = hidden @ net[-1].T
    odds -= odds.max(axis=1, keepdims=True)
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return hidden, odds


def _gradient(net: np.ndarray, target: np.ndarray, around: np.ndarray) -> np.ndarray:
    hidden, error = _predict(net, around)
    error[np.arange(len(target)), target] -= 1
    error /= len(target)
    back, slope = error @ net[-1], np.empty_like(net)
    slope[-1] = error.T @ hidden
    for k in range(len(SIDES)):
        cells = around[k][:, None] * (WIDTH + 1) + np.arange(WIDTH + 1)
        slope[k] = np.bincount(cells.ravel(), back.ravel(), slope[k].size).reshape(slope[k].shape)
    return slope


def score_likelihood(docs: DataFrame, rate: float = 0.1, step: int = 512, frequent: int = 20_000) -> DataFrame:
    """``doc_id``, ``n_words``, ``log_likelihood`` and its mean a word (null without words).

    ``docs`` has ``doc_id`` (long) and ``text``; a null or empty text scores 0.
    Words that make up more than one in ``frequent`` of all words are looked up
    in the tasks; this changes the speed, not the scores.
    """
    texts = docs.select("doc_id", utf8(F.col("text")).alias("text"))
    start = np.random.default_rng(0).normal(0, 0.1, SHAPE).astype(np.float32)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, net, seen = WordHasher(spaced_words(fold=True)), start.copy(), 0
        squares = np.full(SHAPE, 1e-6, np.float32)
        for batch in sliced(batches):
            _, target, _, around = _examples(hasher, batch.column("text"))
            for low in range(0, len(target), step):
                slope = _gradient(net, target[low : low + step], around[:, low : low + step])
                squares += slope * slope
                net -= rate * slope / np.sqrt(squares)
            seen += len(target)
        if seen:
            cells = pa.array([net.ravel()], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array([seen]), cells], ["seen", "net"])

    # One row a cell: Spark averages the copies, and the driver gets one network however many there are.
    cells = texts.mapInArrow(train, "seen long, net array<float>").select("seen", F.posexplode("net"))
    mean = start.ravel()
    for row in cells.groupBy("pos").agg((F.sum(F.col("seen") * F.col("col")) / F.sum("seen")).alias("mean")).collect():
        mean[row["pos"]] = row["mean"]
    mean = mean.reshape(SHAPE)

    counts = _word_counts(texts)
    totals = np.ones(CLASSES)
    for row in counts.groupBy("class").agg(F.sum("n").alias("n")).collect():
        totals[row["class"]] = row["n"]
    often = F.col("n") * frequent > F.lit(int(totals.sum()))
    known = np.array(sorted((row["word"], row["n"]) for row in counts.where(often).collect()), np.int64).reshape(-1, 2)
    shared = docs.sparkSession.sparkContext.broadcast((mean, np.log(totals), known[:, 0], np.log(known[:, 1])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(spaced_words(fold=True))
        net, log_totals, keys, log_counts = shared.value
        for batch in sliced(batches):
            hashes, target, owner, around = _examples(hasher, batch.column("text"))
            logs = -log_totals[target]
            for low in range(0, len(target), step):
                t = target[low : low + step]
                found = _predict(net, around[:, low : low + step])[1][np.arange(len(t)), t]
                logs[low : low + step] += np.log(np.maximum(found, LEAST))
            words = hashes.view(np.int64)
            at = np.searchsorted(keys, words)
            listed = at < len(keys)
            listed[listed] = keys[at[listed]] == words[listed]
            logs[listed] += log_counts[at[listed]]
            sums, n_words = np.bincount(owner, logs, len(batch)), np.bincount(owner, minlength=len(batch))
            ends = np.cumsum(np.bincount(owner[~listed], minlength=len(batch)))
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(words[~listed]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(n_words.astype(np.int64)), pa.array(sums.astype(float)), rare],
                ["row", "doc_id", "n_words", "known", "rare"],
            )

    path = fresh_path(docs.sparkSession, "likelihood")
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    numbered.mapInArrow(score, "row long, doc_id long, n_words long, known double, rare array<long>").write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    # A word that occurs once adds the logarithm of 1, so it needs no partner in the join.
    others = counts.where(~often & (F.col("n") > 1)).select("word", F.log("n").alias("log_n"))
    added = scored.select("row", F.explode("rare").alias("word")).join(others, "word").groupBy("row").agg(F.sum("log_n").alias("added"))
    total = (F.col("known") + F.coalesce("added", F.lit(0.0))).alias("log_likelihood")
    scored = scored.drop("rare").join(added, "row", "left").select("doc_id", "n_words", total)
    return scored.withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words"))
