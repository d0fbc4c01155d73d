"""Chat transcripts as token sequences with a loss mask.

A whole conversation is rendered into one string and encoded once, with the
character offsets of the tokens.  The mask comes from intersecting the sorted
spans of the assistant's texts with the sorted spans of the tokens by binary
search.  Control strings are single tokens on both sides of every text, so no
token reaches over a text's edge and the mask is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + r"(.*?)" + re.escape(BODY) + r"(.*?)" + re.escape(END), re.S)


def escape(text: str) -> str:
    """Put a backslash between < and |, so that no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: str = "assistant") -> tuple[str, np.ndarray]:
    """The conversation as one string, and the spans of the ``learned`` role's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{BODY}", escape(text)
        if role == learned:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def token_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie inside a span; both are sorted (start, stop) rows."""
    if not len(spans):
        return np.zeros(len(offsets), bool)
    span = np.searchsorted(spans[:, 0], offsets[:, 0], "right") - 1
    return (span >= 0) & (offsets[:, 1] <= spans[np.maximum(span, 0), 1]) & (offsets[:, 0] < offsets[:, 1])


def _tokenizer(definition: str):
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([START, BODY, END])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_json: str) -> DataFrame:
    """``conv_id``, ``text``, token ``ids`` and ``loss_mask`` of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are taken
    by number, those without one last, equal numbers by role and text; repeated
    rows are turns of their own.  A null role or text is empty.  The mask marks
    the tokens of the assistant's texts.  ``tokenizer_json`` defines a byte-level
    tokenizer, to which the control strings are added as tokens.
    """
    definition = turns.sparkSession.sparkContext.broadcast(tokenizer_json)
    said = F.struct(
        F.col("turn").isNull().alias("last"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns"))

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for whole_batch in batches:
            for low in range(0, len(whole_batch), 256):
                batch = whole_batch.slice(low, 256)
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in batch.column("turns").to_pylist()]
                encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                masks = [token_mask(np.array(e.offsets, np.int64).reshape(-1, 2), spans) for e, (_, spans) in zip(encoded, rendered)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("conv_id"),
                        pa.array([text for text, _ in rendered], pa.string()),
                        pa.array([e.ids for e in encoded], pa.list_(pa.int32())),
                        pa.array(masks, pa.list_(pa.bool_())),
                    ],
                    ["conv_id", "text", "ids", "loss_mask"],
                )

    return whole.mapInArrow(form, "conv_id long, text string, ids array<int>, loss_mask array<boolean>")


def read_conversations(formatted: DataFrame, tokenizer_json: str) -> DataFrame:
    """Read formatted conversations back.

    Returns ``conv_id``, the ``turns`` (role and text) parsed from the string,
    ``loss_text``, the unescaped text of the tokens under the mask, and
    ``formatted_chars``.
    """
    definition = formatted.sparkSession.sparkContext.broadcast(tokenizer_json)

    def learned(tokenizer, ids: list[int], mask: list[bool]) -> str:
        edges = np.flatnonzero(np.diff(np.concatenate([[0], np.array(mask, np.int8), [0]])))
        runs = [ids[a:b] for a, b in zip(edges[::2], edges[1::2])]
        return "".join(map(unescape, tokenizer.decode_batch(runs, skip_special_tokens=False)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)] for text in texts]
            marked = [learned(tokenizer, i.as_py(), m.as_py()) for i, m in zip(batch.column("ids"), batch.column("loss_mask"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("conv_id"),
                    pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                    pa.array(marked, pa.string()),
                    pa.array(list(map(len, texts)), pa.int64()),
                ],
                ["conv_id", "turns", "loss_text", "formatted_chars"],
            )

    return formatted.mapInArrow(read, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long")
