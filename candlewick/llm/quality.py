"""Text quality classifier: hashed word n-grams and logistic regression.

The features of a text are hashes of its words and word pairs, where a run of
punctuation is a word too and a word that repeats the one or two before it is
marked as a repeat.  The weights are learned one text at a time with
follow-the-regularised-leader updates, which keep weights of rare, useless
features at zero.  A score is a sparse dot product, made for many
texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import WordHasher, WordRule, mix, sliced, utf8

BITS = 18  # log2 of the number of weights
BIAS = 0
SLICE = 1 << 20  # bytes of text whose features a task holds at once


def marked_words() -> WordRule:
    """Runs of letters and digits, and runs of punctuation, between white space."""
    kinds = np.full(256, 2)
    kinds[:33] = 0
    kinds[48:58] = kinds[65:91] = kinds[97:123] = kinds[128:] = 1
    return WordRule(kinds, fold=True)


def features(hasher: WordHasher, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature number and value of every n-gram; a text's values sum to about 1 for each n."""
    words = hasher.words(column)
    counts = words.counts
    owner = np.repeat(np.arange(len(counts)), counts)
    h = words.hashes.copy()
    place = np.arange(len(h)) - words.first[:-1][owner]
    for back in (1, 2):
        same = np.zeros(len(h), bool)
        same[back:] = words.hashes[back:] == words.hashes[:-back]
        h[same & (place >= back)] = np.uint64(back)
    pair = mix(h[1:] * np.uint64(3) + h[:-1])[place[1:] > 0]
    texts = np.concatenate([owner, owner[1:][place[1:] > 0]])
    numbers = (np.concatenate([mix(h), pair]) >> np.uint64(64 - BITS)).astype(np.int64)
    return texts, np.maximum(numbers, BIAS + 1), 1.0 / counts[texts]


def train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4, alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-3) -> np.ndarray:
    """Follow-the-regularised-leader logistic regression over sparse (numbers, values) rows."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) <= l1, 0.0, w)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i][0], rows[i][1].astype(float)
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * x
            grown = n[at] + g * g
            z[at] += g - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None)).astype(np.float32)


def _rows(texts: np.ndarray, numbers: np.ndarray, values: np.ndarray, count: int, scale: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct feature numbers with summed values, and the bias."""
    order = np.argsort(texts, kind="stable")
    bounds = np.searchsorted(texts[order], np.arange(count + 1))
    out = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        at = order[low:high]
        distinct, where = np.unique(numbers[at], return_inverse=True)
        sums = np.bincount(where, values[at], len(distinct)) * scale
        out.append((np.concatenate([[BIAS], distinct]), np.concatenate([[1.0], sums])))
    return out


SCALE = 10.0  # weight of a text's n-grams beside the bias


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000) -> np.ndarray:
    """Learn weights from labelled texts.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality`` (1 good, 0 bad; null labels are skipped).  At most ``sample``
    labelled texts are used, chosen by the hash of their ids: the model has a
    fixed size and more rows do not change it noticeably.  Without labels every
    weight is zero.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", utf8(F.col("text")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(marked_words())
        for batch in sliced(batches, size=SLICE):
            found = _rows(*features(hasher, batch.column("text")), len(batch), SCALE)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("quality").cast(pa.int32()),
                    pa.array([a.astype("<i4").tobytes() for a, _ in found], pa.binary()),
                    pa.array([x.astype("<f4").tobytes() for _, x in found], pa.binary()),
                ],
                ["doc_id", "quality", "numbers", "amounts"],
            )

    table = rows.mapInArrow(numbered, "doc_id long, quality int, numbers binary, amounts binary").toArrow()
    # The vectors are views of the table: copies would stay in the driver's memory long after training.
    order = pc.sort_indices(table["doc_id"]).to_pylist()
    part = lambda name, i, kind: np.frombuffer(table[name][i].as_buffer(), kind)
    return train([(part("numbers", i, "<i4"), part("amounts", i, "<f4")) for i in order], table["quality"].to_numpy()[order])


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1: higher, good quality is likelier.

    The score depends on ``text`` alone; a null or empty text gets the score of
    the bias.  A column named ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    schema = docs.select("*", F.lit(0.0).alias("score")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, w = WordHasher(marked_words()), shared.value
        for batch in sliced(batches, size=SLICE):
            text = batch.column(schema.fieldNames().index("text"))
            column = text.fill_null("").cast(pa.binary())
            texts, numbers, values = features(hasher, column)
            sums = np.bincount(texts, w[numbers] * values, len(batch)) * SCALE + w[BIAS]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-sums)))], schema.names)

    return docs.mapInArrow(score, schema)
