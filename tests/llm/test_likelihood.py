"""Likelihood scores prefer texts like those the network was trained on."""

from __future__ import annotations

import math

import pyarrow as pa
import pytest

from candlewick.llm.likelihood import CLASSES, score_likelihood
from candlewick.llm.words import WordHasher, spaced_words


def test_regular_texts_are_likelier_than_shuffled_ones(spark):
    # Made-up texts that repeat one sentence, and one text with its words in another order.
    line = "the quick brown fox jumps over the lazy dog today "
    rows = [(i, line * 40) for i in range(60)] + [(100, "dog fox the over today lazy quick the jumps brown " * 40), (101, None), (102, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in score_likelihood(docs, step=256).collect()}
    assert found[0].mean_log_likelihood > found[100].mean_log_likelihood
    assert found[101].log_likelihood == found[102].log_likelihood == 0 and found[101].mean_log_likelihood is None
    assert score_likelihood(docs.where("doc_id < 0")).count() == 0


@pytest.mark.parametrize("frequent", [20_000, 5])
def test_words_of_one_class_differ_by_their_counts(spark, frequent):
    # Made-up words of one hashed class: the first is common, the second occurs three times, the third once.
    names = [f"w{i}" for i in range(2000)]
    hashes = WordHasher(spaced_words(fold=True)).words(pa.array([n.encode() for n in names])).hashes.tolist()
    common, few, once = [n for n, h in zip(names, hashes) if h % (CLASSES - 1) == hashes[0] % (CLASSES - 1)][:3]
    rows = [(i, f"one {common} two three") for i in range(96)] + [(i, f"one {few} two three") for i in range(96, 99)]
    rows += [(99, f"one {once} two three"), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.log_likelihood for r in score_likelihood(docs, frequent=frequent).collect()}
    assert found[0] - found[99] == pytest.approx(math.log(96), abs=1e-4)
    assert found[96] - found[99] == pytest.approx(math.log(3), abs=1e-4)
    assert len(found) == 101
