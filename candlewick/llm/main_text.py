"""Main text of web pages, by tag-path ratios.

Every block of text lies on a path of tags from the page's root.  Article
paragraphs share a path that holds much text and punctuation; menus and notices
sit on paths with little of either.  Text length and punctuation are summed by
path, smoothed along the page, multiplied and compared with a threshold.  The
selected paths name the content's container, whose short blocks are kept too;
in an article, only those beside a selected path.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What is never text.  A head needs no end tag, so only the elements in it are listed; an svg element ends at the first HTML block, as in browsers.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*+(?:(?<=/)>|>(?:<foreignobject\b.*?(?:</foreignobject\s*+>|\Z)|.)*?(?:</svg\s*+>|(?=<(?:body|div|h[1-6]|[ou]l|p|table)\b)|\Z))"
    r"|<(script|style|template|noscript|iframe|textarea|select|title)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements that hold a block of text or other blocks.
BLOCKS = set(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that surround an article.  Forms, and these words of class, id and role, only hint at it: a page's layout has them too.
FURNITURE = set("aside button dialog footer menu nav".split())
FURNITURE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: An opening tag of the key ends an open element of the value.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
MOST = 0.75  # an element with this share of the article's text is no furniture, whatever its name
PUNCTUATION = re.compile(r"[.,;:!?、。，]")


def _is_furniture(tag: str, path: str) -> bool:
    return tag in FURNITURE or tag == "header" and not _in_article(path)


def _in_article(path: str) -> bool:
    return "/article/" in f"{path}/" or "/main/" in f"{path}/"


def _has_hint(tag: str, attributes: str) -> bool:
    if tag in ("html", "body", "main", "article"):
        return False
    if tag == "form":
        return True
    said = " ".join("".join(m) for m in NAMES.findall(attributes))
    return not FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", said).lower()))


def _confirmed(blocks: list[tuple[str, str, bool, tuple[int, ...]]]) -> set[int]:
    """The hinted elements that are furniture: those without most of the article's text.

    The article's text is what lies in article or main elements with the fewest
    hints around it, or all text of a page without such elements.
    """
    held = [(path, len(text), hints) for path, text, furniture, hints in blocks if not furniture]
    article = [x for x in held if _in_article(x[0])]
    fewest = min((len(hints) for _, _, hints in article), default=0)
    article = [x for x in article if len(x[2]) == fewest] or held
    inside: dict[int, int] = defaultdict(int)
    for _, size, hints in article:
        for hint in hints:
            inside[hint] += size
    total = sum(size for _, size, _ in article)
    return {hint for *_, hints in blocks for hint in hints if inside.get(hint, 0) < MOST * total or not total}


def text_blocks(page: str) -> list[tuple[str, str, bool]]:
    """Path, text and whether it is furniture, of every non-empty block in page order."""
    blocks: list[tuple[str, str, bool, tuple[int, ...]]] = []
    open_tags: list[tuple[str, str, bool, tuple[int, ...]]] = []  # tag, path, furniture, hinted elements around
    parts: list[str] = []

    def end_block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, furniture, hints = open_tags[-1] if open_tags else ("", "", False, ())
            blocks.append((path, text, furniture, hints))

    at = 0
    for mark in MARKUP.finditer(page):
        parts.append(page[at : mark.start()])
        at = mark.end()
        tag = (mark[3] or "").lower()
        if tag == "br":
            parts.append(" ")
        if tag not in BLOCKS:
            continue
        end_block()
        if mark[2]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                del open_tags[depth:]
            continue
        while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] in ENDS.get(tag, ())):
            open_tags.pop()
        if tag != "hr":
            _, path, furniture, hints = open_tags[-1] if open_tags else ("", "", False, ())
            furniture = furniture or _is_furniture(tag, path)
            if not furniture and _has_hint(tag, mark[4]):
                hints = (*hints, at)
            open_tags.append((tag, f"{path}/{tag}", furniture, hints))
    parts.append(page[at:])
    end_block()
    confirmed = _confirmed(blocks)
    return [(path, text, furniture or not confirmed.isdisjoint(hints)) for path, text, furniture, hints in blocks]


def _smooth(values: np.ndarray) -> np.ndarray:
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def _beside(path: str, container: str, selected: list[str]) -> bool:
    """Whether the innermost div or section around a block, or else the container, holds one of the sorted paths.

    So headings, lists and short paragraphs stay with the text they belong to.
    """
    path = f"{path}/"
    ends = [at + len(tag) for tag in ("/div/", "/section/") if (at := path.rfind(tag)) >= len(container)]
    group = path[: max(ends, default=len(container) + 1)]
    at = bisect_left(selected, group)
    return at < len(selected) and selected[at].startswith(group)


def main_text(page: str) -> str:
    """The article's blocks, in page order, with an empty line between them."""
    blocks = [(path, text) for path, text, furniture in text_blocks(page) if not furniture]
    if not blocks:
        return ""
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(3))
    for path, text in blocks:
        sums[path] += (len(text), len(PUNCTUATION.findall(text)) + 1, 1)
    ratios = np.array([sums[path][:2] / sums[path][2] for path, _ in blocks])
    fused = _smooth(ratios[:, 0]) * _smooth(ratios[:, 1])
    scores: dict[str, float] = defaultdict(float)
    for (path, _), score in zip(blocks, fused):
        scores[path] = max(scores[path], score)
    chosen = {path for path, score in scores.items() if score >= fused.mean() / 2}
    best = max(chosen, key=lambda path: sums[path][0])
    container = next((f"{best.split(t)[0]}{t}" for t in ("/article", "/main") if t in best), best.rpartition("/")[0])
    if "/article" in container:
        # Beside long paragraphs smoothing lifts any block, so a path's own ratios count as well.
        own = {path: np.prod(sums[path][:2] / sums[path][2]) for path in chosen}
        selected = sorted(f"{path}/" for path in chosen if path == best or own[path] * scores[path] >= (fused.mean() / 2) ** 2)
        chosen = {path for path in scores if f"{path}/".startswith(f"{container}/") and _beside(path, container, selected)}
        return "\n\n".join(text for path, text in blocks if path in chosen)
    return "\n\n".join(text for path, text in blocks if path in chosen or f"{path}/".startswith(f"{container}/"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out, but no form or named element that holds most of the article.  Character references are decoded and white space inside a block
    becomes one space.  A null, empty or text-free page gives an empty text.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column("text")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return rows.mapInArrow(extract, rows.schema)
