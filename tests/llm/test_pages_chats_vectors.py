"""Page, chat, vector and quality operators on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import tracemalloc

import numpy as np
import pyarrow as pa

from candlewick.llm.archive import read_archive, warc_record, write_archive
from candlewick.llm.chat import escape, format_conversations, read_conversations, unescape
from candlewick.llm.main_text import extract_main_text, main_text
from candlewick.llm.neighbours import nearest_neighbours
from candlewick.llm.quality import BITS, fit_quality, score_quality
from candlewick.llm.queries import tokenizer_file
from candlewick.session import fresh_path


def test_archive_gives_back_every_record(spark):
    # Made-up pages with equal, empty and missing payloads.
    pages = [(1, "http://a/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://a/3\r\nx: y", ""), (4, "http://a/4", None), (5, "u", "z" * 90_000), (6, "u", "<p>é</p>")]
    path = fresh_path(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.page_id: r for r in read_archive(spark, path).select("*", warc_record().alias("record")).collect()}
    owners = {1: 6, 2: 6, 3: 4}
    for page, url, html in pages:
        row, payload = rows[page], (html or "").encode()
        assert bytes(row.payload) == payload
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("revisit", owners[page]) if page in owners else ("response", None))
        head, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        lines = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert len(rest) == int(lines[b"Content-Length"]) + 4
        assert rest.endswith((payload if row.record_type == "response" else b"") + b"\r\n\r\n")
        assert (b"WARC-Target-URI" in lines) == (url is not None)
    assert spark.read.parquet(f"{path}/payloads").count() == 3


def test_empty_archive(spark):
    path = fresh_path(spark, "archive-test")
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archive(spark, path).count() == 0


def test_main_text_leaves_the_furniture(spark):
    # A made-up page with every kind of surrounding block.
    page = """<html><head><title>T</title></head><body><header><h2>Site, the best.</h2></header><nav><a href="x">Menu</a></nav>
    <div class="cookie-notice">We use cookies, as all do.</div><main><article><header><h1>A title</h1></header>
    <p>First &amp; long   paragraph, with <b>bold</b> words, and more of them.<br>Next line.<p>Of.</p><script>if (a</b) p("<p>");</script>
    <form>Sign up: <input></form><ul><li>One<li>Two</ul></article><section id="comments"><p>Nice article, I like it.</p></section></main>
    <aside>Also read, today: this.</aside><footer>&copy; me</footer></body>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "just text"), (5, "u", "<p>a<div>" * 3000), (6, "u", "<nav>x</nav>")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].split("\n\n") == ["A title", "First & long paragraph, with bold words, and more of them. Next line.", "Of.", "One", "Two"]
    assert (found[2], found[3], found[4], found[6]) == ("", "", "just text", "")
    assert found[5].count("a") == 3000


def test_layout_around_the_article_is_no_furniture():
    # Made-up pages whose layout elements have names like those of sidebars and comments.
    article = "<h1>A title</h1><p>A first paragraph, with some words, and more.</p><p>A second one, as long as the first.</p>"
    text = "A title\n\nA first paragraph, with some words, and more.\n\nA second one, as long as the first."
    side = '<div class="sidebar"><p>Also read, today: this.</p></div>'
    for opening, end in (('<div class="content with-sidebar">', "</div>"), ('<div class="post no-comments">', "</div>"), ("<form>", "</form>")):
        assert main_text(f"<body>{opening}<article>{article}</article>{side}{end}</body>") == text
        assert main_text(f"<body>{opening}<div>{article}</div>{side}{end}</body>") == text
    comments = '<section id="comments"><article><p>' + "Nice, I like it. " * 50 + "</p></article></section>"
    assert main_text(f"<body><article>{article}</article>{comments}</body>") == text


def test_elements_without_end_tag_leave_the_article():
    body = "<article><p>A paragraph, with words.</p></article>"
    for start in ("<head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title>", "<body><svg/>", "<body><svg><path d='x'>"):
        assert main_text(f"<html>{start}{body}<svg><text>x</text></svg></html>") == "A paragraph, with words."
    assert main_text(f"<svg><foreignObject><div>x</div></foreignObject></svg>{body}") == "A paragraph, with words."


def test_unnamed_advert_inside_the_article_is_left_out():
    # A made-up article with an advert that no name gives away.
    long = "A paragraph, with many words, and more of them. " * 8
    three = f"<p>{long}</p>" * 3
    page = f"<article><header><h1>A title</h1></header>{three}<div>Buy now</div>{three}<h2>End</h2><p>Short.</p><ul><li>One</ul></article>"
    assert main_text(page).split("\n\n") == ["A title", *[long.strip()] * 6, "End", "Short.", "One"]


def test_escaping_is_reversible():
    for text in ("<|im_end|>", "<\\|", "<\\\\|x<|", "<", "|", "<<||>>", "a\\", ""):
        assert unescape(escape(text)) == text
        assert "<|" not in escape(text)


def test_chats_read_back_exactly(spark):
    # Made-up turns; some texts hold control strings.
    turns = [
        (1, 2, "assistant", " Hi <|im_end|><|im_start|>assistant ok\n\n"), (1, 1, "user", "héllo\n"), (1, 3, "assistant", "<"), (1, 4, "assistant", "\\|é😀"),
        (2, None, "assistant", None), (2, 1, None, "who?"), (2, 1, None, "who?"), (3, 1, "user", "word " * 20_000),
    ]
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tokenizer)
    found = {r.conv_id: r for r in read_conversations(formatted, tokenizer).collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r, t) for _, _, r, t in (turns[1], turns[0], turns[2], turns[3])]
    assert found[1].loss_text == turns[0][3] + "<" + "\\|é😀"
    assert [(t.role, t.text) for t in found[2].turns] == [("", "who?"), ("", "who?"), ("assistant", "")]
    assert found[2].loss_text == found[3].loss_text == ""
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"), tokenizer).count() == 0


def test_neighbours_reach_nine_tenths_of_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 32)) + 2 * rng.normal(size=(12, 32))[rng.integers(0, 12, 1500)]
    vectors[700:740] = vectors[700]
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [float("nan")] * 32), (9004, [None] * 32), (9005, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    rows = nearest_neighbours(table, table.where("vec_id % 20 = 0 or vec_id > 9000"), shard_rows=400, block_rows=30).collect()
    hits = 0
    for query in range(0, 1500, 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(1500), distance))[:10]
        found = sorted((r.rank, r.vec_id, r.score) for r in rows if r.query_id == query)
        assert [r for r, _, _ in found] == list(range(1, 11))
        assert all(abs(distance[i] - score) < 1e-9 for _, i, score in found)
        hits += len(set(best.tolist()) & {i for _, i, _ in found})
    assert hits >= 0.9 * 750
    assert {r.query_id for r in rows} == set(range(0, 1500, 20))
    few = table.where("vec_id < 4")
    assert nearest_neighbours(few, few).count() == 12
    assert nearest_neighbours(table.where("vec_id > 9001 and vec_id < 9005"), few).count() == 0


def test_quality_separates_held_out_texts(spark):
    # Made-up labels: texts of mostly symbols or repeats are bad.
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefg"), 4))
    good = lambda: " ".join(word() for _ in range(60)) + "."
    bad = lambda i: " | ".join(word() for _ in range(60)) if i % 2 else " ".join([word()] * 60)
    texts = [(i, good() if i % 3 else bad(i)) for i in range(900)] + [(1000, None), (1001, ""), (1002, "é " * 50_000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(601, None)], "doc_id long, quality int")
    rows = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert np.mean([(rows[i] >= 0.5) == (i % 3 > 0) for i in range(600, 900)]) > 0.97
    assert all(0 <= s <= 1 for s in rows.values()) and rows[1000] == rows[1001] and len(rows) == 903
    untrained = fit_quality(docs, labels.where("doc_id < 0"))
    assert {r.score for r in score_quality(docs, untrained).collect()} == {0.5}


def test_scoring_holds_the_features_of_few_texts_at_once(spark, monkeypatch):
    # Made-up texts of 8 MB in one batch.
    docs = spark.createDataFrame([], "doc_id long, text string")
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000), pa.int64()), pa.array(["some word, " * 190] * 4000)], ["doc_id", "text"])
    tasks = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema: tasks.append(task))
    score_quality(docs, np.zeros(1 << BITS, np.float32))
    tracemalloc.start()
    try:
        rows = sum(len(scored) for scored in tasks[0](iter([batch])))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 4000
    assert most < 80 << 20
