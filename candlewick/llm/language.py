"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords: hashed runs of two to
four bytes, with every run of other characters than letters as one blank.  A linear
softmax layer on that average gives the languages' probabilities.  Both are learned
in NumPy by stochastic gradient descent, one text at a time.  Texts kept out of
the learning then calibrate the probabilities, and the level below which a
prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.words import sliced, text_buffer, utf8

SIZES = (2, 3, 4)  # bytes of a subword
BITS = 16  # log2 of the number of embeddings
FEW = 25  # subwords of the short texts that learning makes up
UNKNOWN = "und"

BLANKS = np.full(256, 32, np.uint8)
BLANKS[65:91] = BLANKS[97:123] = np.arange(97, 123)
BLANKS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """What each subword adds to each language's log-odds, and the level of acceptance."""

    languages: list[str]
    weights: np.ndarray  # one line a subword number
    bias: np.ndarray
    accepted: float


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts in lower case, each run of other characters as one blank."""
    data, bounds = text_buffer(column)
    data = BLANKS[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def _subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each size, the number of the subword that starts at each byte."""
    packed, wide = np.zeros(len(data), np.uint32), data.astype(np.uint32)
    for k in range(max(SIZES)):
        packed = packed[: len(data) - k] | (wide[k:] << np.uint32(8 * k))
        if k + 1 in SIZES:
            yield (packed + np.uint32(k)) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)


def _ranges(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start, exclusive, of each text's subwords."""
    return bounds[:-1], np.maximum(bounds[1:] - size + 1, bounds[:-1])


def _train(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, count: int, width: int, epochs: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of every language, through embeddings of ``width`` numbers."""
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (1 << BITS, width)).astype(np.float32)
    layer, bias = np.zeros((width, count), np.float32), np.zeros(count, np.float32)
    steps = epochs * len(rows)
    for step, i in enumerate(np.concatenate([rng.permutation(len(rows)) for _ in range(epochs)] or [[]]).astype(int)):
        numbers, shares = rows[i]
        if step % 2 and len(numbers) > FEW:  # a few subwords stand for a short text
            some = rng.choice(len(numbers), FEW, replace=False)
            numbers, shares = numbers[some], shares[some] / shares[some].sum()
        own = embeddings[numbers]
        mean = shares @ own
        odds = mean @ layer + bias
        error = np.exp(odds - odds.max())
        error /= error.sum()
        error[labels[i]] -= 1
        pace = rate * (1 - step / steps)
        back = layer @ error
        layer -= pace * np.outer(mean, error)
        bias -= 0.1 * pace * error
        embeddings[numbers] = own - pace * np.minimum(shares * len(shares), 3)[:, None] * back
    return embeddings @ layer, bias


def _calibrate(odds: np.ndarray, labels: np.ndarray, error: float) -> tuple[float, float]:
    """The scale of the log-odds that fits the texts best, and the lowest level with few errors above."""

    def probabilities(scale: float) -> np.ndarray:
        p = np.exp(scale * (odds - odds.max(axis=1, keepdims=True)))
        return p / p.sum(axis=1, keepdims=True)

    def surprise(scale: float) -> float:
        return -np.log(np.maximum(probabilities(scale)[np.arange(len(labels)), labels], 1e-12)).mean()

    scale = min(np.geomspace(0.05, 20, 60), key=surprise)
    p = probabilities(scale)
    order = np.argsort(-p.max(axis=1))
    wrong = np.cumsum(p.argmax(axis=1)[order] != labels[order])
    good = np.flatnonzero(wrong <= error * np.arange(1, len(order) + 1))
    return float(scale), float(p.max(axis=1)[order[good[-1]]]) if len(good) else 1.0


def fit_languages(docs: DataFrame, sample: int = 4000, width: int = 16, epochs: int = 5, rate: float = 0.5, error: float = 0.01) -> LanguageModel:
    """Learn languages from ``docs`` with ``doc_id`` (unique), ``text`` and ``lang``.

    At most ``sample`` texts are used, whole, as many of each language as there
    are, chosen by the hash of their ids.  A fifth of them is kept out to
    calibrate: predictions are accepted down to the level above which at most the
    share ``error`` of these texts is wrong.  Rows without ``lang`` or without a
    letter are not used.  Without any row every text's language stays unknown.
    """
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 33)  # 31 bits
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    # Only the first few in the order of the hash are ranked, however many texts a language has.
    near = known.join(known.groupBy("lang").count(), "lang").where(place * F.col("count").cast("double") < 4.0 * sample * (1 << 31))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(place, "doc_id"))
    ranked = near.where(F.col("text").rlike(r"\p{L}")).select("doc_id", "lang", turn.alias("turn"))
    chosen = ranked.where(F.col("turn") <= sample).orderBy("turn", "lang").limit(sample)
    rows = docs.select("doc_id", utf8(F.col("text")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, bounds = _letters(batch.column("text"))
            found = list(_subwords(data))
            out = []
            for text in range(len(batch)):
                parts = [part[slice(*(int(x[text]) for x in _ranges(bounds, size)))] for part, size in zip(found, SIZES)]
                numbers, times = np.unique(np.concatenate(parts), return_counts=True)
                out.append((numbers.astype("<u2").tobytes(), times.astype("<f4").tobytes()))
            packed = [pa.array(x, pa.binary()) for x in zip(*out)]
            yield pa.RecordBatch.from_arrays([batch.column("turn"), batch.column("lang"), *packed], ["turn", "lang", "numbers", "times"])

    table = rows.select("turn", "lang", "text").mapInArrow(count, "turn int, lang string, numbers binary, times binary").toArrow().sort_by([("turn", "ascending"), ("lang", "ascending")])
    languages = sorted(set(table["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], np.zeros((1 << BITS, 0), np.float32), np.zeros(0, np.float32), 1.0)
    labels = np.array([languages.index(x) for x in table["lang"].to_pylist()])
    vectors = []
    for numbers, times in zip(table["numbers"], table["times"]):
        times = np.frombuffer(times.as_py(), "<f4")
        vectors.append((np.frombuffer(numbers.as_py(), "<u2"), times / max(times.sum(), 1)))
    kept_out = np.arange(len(labels)) % 5 == 4
    weights, bias = _train([v for v, out in zip(vectors, kept_out) if not out], labels[~kept_out], len(languages), width, epochs, rate)
    if not kept_out.any():
        return LanguageModel(languages, weights, bias, 0.0)
    odds = np.stack([shares @ weights[numbers] + bias for (numbers, shares), out in zip(vectors, kept_out) if out])
    scale, accepted = _calibrate(odds, labels[kept_out], error)
    return LanguageModel(languages, weights * np.float32(scale), bias * np.float32(scale), accepted)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``language``, its ``score`` from 0 to 1, and whether the model ``accepted`` it.

    The result depends on ``text`` alone.  A null text, or one without a letter,
    has the language ``und`` and a score of 0 and is not accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("written")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, UNKNOWN])
        for batch in sliced(batches, size=1 << 20):
            data, bounds = _letters(batch.column("text"))
            sums, total = np.zeros((len(batch), len(model.languages)), np.float32), np.zeros(len(batch))
            for numbers, size in zip(_subwords(data), SIZES):
                low, high = _ranges(bounds, size)
                some = high > low
                added = np.vstack([model.weights[numbers], np.zeros((1, sums.shape[1]), np.float32)])
                sums[some] += np.add.reduceat(added, np.stack([low, high], axis=1)[some].ravel(), axis=0)[::2] if some.any() else 0
                total += high - low
            odds = sums / np.maximum(total, 1)[:, None] + model.bias
            best, score = np.full(len(batch), len(model.languages)), np.zeros(len(batch))
            written = batch.column("written").to_numpy(zero_copy_only=False)
            if model.languages:
                best = np.where(written, odds.argmax(axis=1), best)
                score = np.where(written, 1 / np.exp(odds - odds.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
            accepted = (best < len(model.languages)) & (score >= model.accepted)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), names.take(pa.array(best)), pa.array(score.astype(float)), pa.array(accepted)],
                ["doc_id", "language", "score", "accepted"],
            )

    texts = docs.select("doc_id", has_letter, utf8(F.col("text")).alias("text"))
    return texts.mapInArrow(predict, "doc_id long, language string, score double, accepted boolean")
