"""Collocations against counting in plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from candlewick.llm.collocations import collocations, lowest_cut


def brute_force(rows, least, longest, top):
    found, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            piece = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(piece)
            found.update((lang, tuple(piece[i : i + k])) for k in range(1, longest + 1) for i in range(len(piece) - k + 1))
    candidates = {x: a for x, a in found.items() if len(x[1]) > 1 and a >= least}
    inside = {
        (lang, w[i:j])
        for (lang, w), a in candidates.items()
        for i in range(len(w))
        for j in range(i + 1, len(w) + 1)
        if j - i < len(w) and a >= found[lang, w[i:j]]
    }
    ranked = {}
    for (lang, w), a in candidates.items():
        if (lang, w) not in inside:
            cuts = [(1000 * a * words[lang] // (found[lang, w[:k]] * found[lang, w[k:]]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            ranked.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), found[lang, w[:k]], found[lang, w[k:]]))
    return {
        (lang, i + 1, phrase.decode(), -a, l, r, words[lang], -score)
        for lang, rows in ranked.items()
        for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top])
    }


@pytest.mark.parametrize("least, longest, top", [(2, 5, 10_000), (4, 3, 7)])
def test_equals_counting_in_python(spark, least, longest, top):
    # Made-up texts over few words, so that phrases repeat and scores tie.
    rng = np.random.default_rng(4)
    marks = [" ", " ", "  ", "\t", " \t ", ". ", ",", "\n", "\r\n", " ! "]
    text = lambda: "".join(rng.choice(list("aAbcdEé") + ["New York", "ab"]) + rng.choice(marks) for _ in range(rng.integers(0, 40)))
    rows = [(text(), ["x", "y", "", None][i % 4]) for i in range(120)]
    rows += [(None, "x"), ("", None), (" .,\n", "z"), ("q r s " * 20_000, "x"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "p", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(6)
    assert {tuple(r) for r in collocations(docs, least, longest, top).collect()} == brute_force(rows, least, longest, top)


def test_products_beyond_64_bits(spark):
    n, total, l, r = 10**12 + 7, 10**13 + 3, 10**12 + 9, 3 * 10**12 + 1
    row = spark.createDataFrame([(["a", "b"], n, total, [l], [r])], "words array<string>, n long, total long, starts array<long>, ends array<long>")
    assert tuple(row.select(lowest_cut().alias("cut")).first().cut) == (1000 * n * total // (l * r), 1, l, r)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
