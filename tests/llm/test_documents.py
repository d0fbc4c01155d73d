"""Document operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm.components import connected_components
from candlewick.llm.contamination import find_contamination
from candlewick.llm.near_duplicates import SPLIT_AT_ONCE, _counted, _measured_sets, _shared_counts, near_duplicates, shingle_sets
from candlewick.llm.packing import _WordIds, pack_documents, packing_plan
from candlewick.llm.queries import tokenizer_file
from candlewick.llm.substrings import remove_repeats
from candlewick.llm.words import WordHasher, spaced_words
from candlewick.session import stored

SCHEMA = "doc_id long, text string, n_words int, shingle string, hits string"


def made_texts() -> list[tuple[int | None, str | None]]:
    """Invented word salad with copies, near copies, shared passages and odd rows."""
    rng = np.random.default_rng(7)
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(2, 6)))
    text = lambda n: [word() for _ in range(n)]
    passage, base = text(60), text(200)
    out: list[tuple[int | None, str | None]] = [(0, None), (1, ""), (2, " \t\n"), (3, "One two"), (4, "one  TWO"), (5, "x" * 70_000)]
    for i in range(10, 60):
        near = list(base)
        for at in rng.integers(0, 200, rng.integers(0, 7)):
            near[at] = word()
        out.append((i, " ".join(near)))
    for i in range(60, 80):
        out.append((i, " ".join(text(int(rng.integers(1, 90))) + passage + text(30)) + "\n"))
    out += [(80, " ".join(["again"] * 300)), (81, " ".join(["again"] * 120)), (82, " ".join(base)), (83, " ".join(base).upper())]
    out += [(84, " ".join(text(30_000))), (None, " ".join(base))]
    return out


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "s", "h") for i, t in made_texts()], SCHEMA).repartition(5).cache()


def expected_components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    parts = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and common * 100 >= percent * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((parts[i], parts[j]))
                parts = {k: low if p == high else p for k, p in parts.items()}
    return parts


@pytest.mark.parametrize("percent", [75, 90])
def test_near_duplicates_match_all_pairs(docs, percent):
    sets = {}
    for i, text in made_texts():
        words = (text or "").encode().lower().split()
        size = min(5, len(words))
        if i is not None:
            sets[i] = frozenset(tuple(words[k : k + size]) for k in range(len(words) - size + 1)) if words else frozenset()
    parts = expected_components(sets, percent)
    rows = near_duplicates(docs, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == {
        i: (len(s), parts[i]) for i, s in sets.items()
    }
    assert len(rows) == docs.count()


def test_repeated_passages_match_a_walk_over_windows(docs):
    first: dict[tuple, int] = {}
    texts = [(i, (t or "").encode().split()) for i, t in made_texts()]
    for i, words in sorted((x for x in texts if x[0] is not None)):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert set(rows[10].asDict()) == {"doc_id", "text", "shingle", "hits", "n_words", "n_removed"}
    for i, words in texts:
        gone = {k + j for k in range(len(words) - 49) for j in range(50) if i is not None and first[tuple(words[k : k + 50])] < i}
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (rows[i].n_words, rows[i].n_removed, rows[i].text) == (len(words), len(gone), kept), i


def test_untouched_texts_can_keep_their_spacing(spark):
    docs = spark.createDataFrame([(1, "a  b\nc"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in remove_repeats(docs, keep_spacing=True).collect()}
    assert rows == {1: "a  b\nc", 2: ""}


@pytest.mark.parametrize("table_bytes", [32 << 20, 300])
def test_contamination_matches_a_walk_over_words(spark, docs, table_bytes):
    texts = made_texts()
    sources = {i: (t or "").split() for i, t in texts}
    # Made-up items, some cut from the made-up texts.
    items = [
        (1, " ".join(sources[60][:40])), (2, " ".join(sources[82][5:30]).upper()), (3, "one TWO!"), (4, None), (5, "..."),
        (6, "one two"), (None, " ".join(sources[84][100:130])), (7, " ".join(sources[84][200:213])),
    ]
    split = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = split.findall((text or "").encode().lower())
        size = min(13, len(words))
        for k in range(len(words) - size + 1) if words else ():
            windows[tuple(words[k : k + size])].add(item)
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), table_bytes=table_bytes)
    rows = {r.doc_id: r for r in found.collect()}
    for i, text in texts:
        words = split.findall((text or "").encode().lower())
        hit, whose = set(), set()
        for size in set(map(len, windows)):
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    whose |= windows[tuple(words[k : k + size])]
        assert (rows[i].n_words, rows[i].n_hit, rows[i]["items"]) == (len(words), len(hit), sorted(whose - {None})), i


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == remove_repeats(none).count() == find_contamination(none, items).count() == 0
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0
    assert find_contamination(docs, items).where("n_hit > 0").count() == 0


def test_packed_pieces_are_whole_documents_in_gapless_sequences(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition := tokenizer_file("word_bpe_49k.json"))
    expected = {}
    for i, text in made_texts():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        for piece, at in enumerate(range(0, len(ids), 256)):
            expected[i, piece] = (at, len(ids[at : at + 256]), ids[at : at + 256].tobytes())
    rows = pack_documents(docs, definition, capacity=256).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, bytes(r.ids)) for r in rows} == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_a_word_is_encoded_once_whatever_marks_follow():
    from tokenizers import Tokenizer

    encoded = []

    class Watched(_WordIds):
        def _encode_new(self, parts):
            encoded.extend(parts)
            super()._encode_new(parts)

    # Made-up texts with marks that belong to the word, to each other, or to nothing.
    texts = ["word word, word. word!? word; Word:", 'say "word", it\'s. 12, é, a.b. , <|x|>, <|endoftext|>a. İ, E\u0331. \n', ""]
    tokenizer = Tokenizer.from_str(tokenizer_file("word_bpe_49k.json"))
    ids = Watched(tokenizer).encode([text.encode() for text in texts])
    assert [np.frombuffer(x, "<u4").tolist() for x in ids] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(encoded) == len(set(encoded)) and b"word" in encoded and b"word," not in encoded


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(1)
    for _ in range(200):
        counts = np.bincount(rng.integers(1, 41, rng.integers(0, 60)), minlength=41)
        placed = np.zeros(41, int)
        for content, sequences in packing_plan(counts, 40):
            assert sum(content) <= 40 and sequences > 0
            np.add.at(placed, list(content), sequences)
        assert (placed == counts).all()


def test_components_of_chains_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 107), (107, 103), (103, 100)] + [(200, 200 + i) for i in range(1, 9)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {n: n - n % 100 for pair in links for n in pair}
    assert len(found) == len({n for pair in links for n in pair})


@pytest.mark.parametrize("one_task", [True, False])
def test_few_links_are_tied_in_one_step(spark, monkeypatch, one_task):
    kept = []
    monkeypatch.setattr("candlewick.llm.components._stored", lambda df, name: kept.append(name) or stored(df, name))
    links = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 500), (700, 900)], "a long, b long")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, str(one_task).lower())
    try:
        found = connected_components(links).collect()
    finally:
        spark.conf.unset(setting)
    assert {r.node: r.component for r in found} == dict.fromkeys(range(301), 0) | dict.fromkeys([500, 700, 900], 500)
    assert len(kept) == 1


def test_links_of_many_tasks_are_tied_in_rounds(spark, monkeypatch):
    monkeypatch.setattr("candlewick.llm.components.TIED_AT_ONCE", 50)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = connected_components(spark.createDataFrame([(i, i + 1) for i in range(300)], "a long, b long")).collect()
    finally:
        spark.conf.unset(setting)
    assert {r.node: r.component for r in found} == dict.fromkeys(range(301), 0)


def test_sets_of_many_texts_are_measured_a_part_at_a_time():
    held = []

    class Watched(WordHasher):
        def words(self, column):
            held.append(sum(len(x) for x in column.to_pylist()))
            return super().words(column)

    # Made-up texts, some empty or with fewer words than a shingle.
    texts = [b" ".join(b"w%d" % (i * k % 977) for i in range(k * 160)) for k in range(100)] + [b"", b"a b"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["text"])
    digests, counts, values = _measured_sets(Watched(spaced_words(fold=True)), batch, 5)
    whole, bounds = shingle_sets(WordHasher(spaced_words(fold=True)).words(batch.column("text")), 5)
    assert (values == whole).all() and (counts == np.diff(bounds)).all() and len(digests) == len(texts)
    assert sum(held) == sum(map(len, texts)) > SPLIT_AT_ONCE >= max(held)


def test_each_set_learns_once_how_many_counted_shingles_others_share(spark):
    # Made-up texts: a shared passage, a copy of the first text, and one text that shares nothing.
    passage = " ".join(f"p{i}" for i in range(80))
    texts = [passage + " " + " ".join(f"{k}w{i}" for i in range(40)) for k in range(3)]
    texts += [texts[0], " ".join(f"own{i}" for i in range(90))]
    docs = spark.createDataFrame([(i, t.encode()) for i, t in enumerate(texts)], "doc_id long, text binary")
    hasher, sets = WordHasher(spaced_words(fold=True)), []
    for text in texts:
        values, _ = shingle_sets(hasher.words(pa.array([text.encode()], pa.binary())), 5)
        sets.append(set(values[_counted(values, 75)].tolist()))
    shared = [sum(any(x in other for other in sets if other != own) for x in own) for own in sets]
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    for partitions in ("2", "40"):
        spark.conf.set(setting, partitions)
        try:
            rows = _shared_counts(docs, 5, 75).collect()
        finally:
            spark.conf.set(setting, before)
        assert sorted((r.doc, r.shared) for r in rows) == [(i, n) for i, n in enumerate(shared) if n]


def test_rounds_without_new_links_tie_nothing(spark, monkeypatch):
    tied = []

    def watched(links):
        tied.append(sum(r.a != r.b for r in links.collect()))
        return connected_components(links)

    monkeypatch.setattr("candlewick.llm.near_duplicates.connected_components", watched)
    # Made-up texts: a chain in which each differs from the next by one word.
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(["x"] * k + words[k:]) for k in range(3)]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {0: 0, 1: 0, 2: 0}
    assert tied == [2]


def test_columns_with_clashing_names_pass_through(spark):
    # Made-up texts with a shared passage; columns have the names that an implementation might use.
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(i, f"{passage} own{i} text{i}" if i % 2 else f"other{i} " * 5, "a", "b", None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, __repeats string, __copy string, doc string").coalesce(1)
    cut = remove_repeats(docs)
    assert set(docs.columns) < set(cut.columns)
    assert {r.doc_id: (r.n_removed, r["__repeats"], r["__copy"]) for r in cut.collect()} == {i: (60 if i % 2 and i > 1 else 0, "a", "b") for i in range(40)}
