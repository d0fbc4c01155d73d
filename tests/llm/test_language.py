"""Language identification on made-up languages."""

from __future__ import annotations

import numpy as np
import pytest

from candlewick.llm.language import SIZES, _letters, _subwords, fit_languages, identify_languages
from candlewick.llm.queries import held_out

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "eng", "ach", "ö"], "cc": ["oux", "ée", "ain", "que"]}


def _texts(count: int) -> list[tuple[int, str, str]]:
    """Texts made up from the syllables of each language."""
    rng = np.random.default_rng(2)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang], 3))
    langs = [list(SYLLABLES)[i % 3 if i % 10 else 0] for i in range(count)]
    return [(i, " ".join(word(lang) for _ in range(rng.integers(1, 60))) + ".", lang) for i, lang in enumerate(langs)]


@pytest.fixture(scope="module")
def docs(spark):
    odd = [(9001, None, "aa"), (9002, "", "aa"), (9003, "12 €, —!", "bb"), (9004, "kalomi", None), (9005, "Str eng achö " * 50_000, "bb"), (None, "x", "aa")]
    return spark.createDataFrame(_texts(600) + odd, "doc_id long, text string, lang string")


def test_held_out_texts_are_recognised(docs):
    model = fit_languages(docs.where(~held_out()))
    assert model.languages == ["aa", "bb", "cc"]
    rows = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert len(rows) == 606
    unseen = [r.doc_id for r in docs.where(held_out() & (docs.doc_id < 600)).collect()]
    truth = {i: lang for i, _, lang in _texts(600)}
    assert np.mean([rows[i].language == truth[i] for i in unseen]) > 0.97
    assert all((rows[i].language, rows[i].score, rows[i].accepted) == ("und", 0.0, False) for i in (9001, 9002, 9003))
    assert (rows[9004].language, rows[9005].language) == ("aa", "bb")
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_text_of_no_learned_language_is_rejected(docs):
    mixed = docs.sparkSession.createDataFrame([(1, "kalo streng ouxée " * 3 + "mika achö quain"), (2, "kalomi tulo mika")], "doc_id long, text string")
    rows = {r.doc_id: r for r in identify_languages(mixed, fit_languages(docs, error=0.0)).collect()}
    assert rows[1].score < rows[2].score and rows[2].accepted


def test_nothing_to_learn_from(docs):
    nothing = fit_languages(docs.where("doc_id < 0"))
    assert {(r.language, r.score) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0)}
    assert identify_languages(docs.where("doc_id < 0"), nothing).count() == 0
    one = identify_languages(docs.where("doc_id = 9004"), fit_languages(docs.where("doc_id = 1"))).first()
    assert (one.language, one.score) == ("bb", 1.0)


def test_subwords_do_not_depend_on_other_characters():
    import pyarrow as pa

    plain, dotted = (list(_subwords(_letters(pa.array([t.encode()]))[0])) for t in ("ab é", "AB...12\n é"))
    assert len(plain) == len(SIZES) and all((a == b).all() for a, b in zip(plain, dotted))
