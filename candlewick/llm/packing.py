"""Packing of tokenised documents into training sequences of a fixed length.

Exact-complement packing works on how many pieces there are of each length, so
the plan is made from at most ``capacity`` counts however many documents there
are.  For each gap beside a long piece, an index of the available single, pair
and triple length sums gives pieces that fill it exactly; what has no exact
complement goes to the fullest sequence with room.  The plan numbers the pieces
of each length; Spark ranks the real pieces and looks their places up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.words import sliced, utf8
from candlewick.session import fresh_path

CACHED_WORDS = 1_000_000
ENCODED_AT_ONCE = 1 << 20  # bytes of text whose new words are encoded together
BETWEEN = "<|endoftext|>"  # a special token of the tokenizer


class _WordIds:
    """Token ids, as little-endian 32-bit bytes, of the parts of texts between spaces."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[bytes, bytes] = {}
        split = tokenizer.pre_tokenizer.pre_tokenize_str if tokenizer.pre_tokenizer else lambda text: [text]
        # Marks that the tokenizer never joins to the letter before them.
        self.marks = "".join(mark for mark in ".,;:!?" if len(split("a" + mark)) == 2).encode()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The tokenizer drops white space and never joins text across it, so parts are encoded alone."""
        parts = [text.replace(b"\n", b" ").split(b" ") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self._learn(set().union(*(filterfalse(self.known.__contains__, own) for own in parts)))
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]

    def _learn(self, parts: set[bytes]) -> None:
        """Encode new parts; a word is encoded once, whatever marks follow it."""
        stems = {part: stem for part in parts if (stem := part.rstrip(self.marks)) != part and stem[-1:].isalpha()}
        marks = {part[len(stem) :] for part, stem in stems.items()}
        self._encode_new(list(parts.difference(stems).union(stems.values(), marks).difference(self.known)))
        for part, stem in stems.items():
            self.known[part] = self.known[stem] + self.known[part[len(stem) :]]

    def _encode_new(self, parts: list[bytes]) -> None:
        """Encode parts in one call, with a special token between them."""
        plain = [part for part in parts if b"<|" not in part]
        ids = self._ids(BETWEEN.join([part.decode("utf-8", "replace") for part in plain]))
        edges = [-1, *np.flatnonzero(ids == self.tokenizer.token_to_id(BETWEEN)).tolist(), len(ids)]
        joined = ids.tobytes()
        for part, low, high in zip(plain, edges[:-1], edges[1:]):
            self.known[part] = joined[4 * low + 4 : 4 * high]
        for part in parts:
            if part not in self.known:
                self.known[part] = self._ids(part.decode("utf-8", "replace")).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        """The fast call leaves out the places of tokens in the text, which cost half the time."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=1)
def _word_ids(definition: str) -> _WordIds:
    """Kept as long as the Python worker lives, so that a task knows the words of those before it."""
    from tokenizers import Tokenizer

    return _WordIds(Tokenizer.from_str(definition))


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode each text, append ``end_id`` and cut what is longer than ``capacity``.

    ``tokenizer_json`` is the definition of a tokenizer that drops white space and
    has the special token ``<|endoftext|>``.
    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the ids before it),
    ``length`` and ``ids``, the piece's token ids as little-endian 32-bit
    numbers.  A null or empty text is one piece that holds only ``end_id``.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words = _word_ids(definition.value)
        end = np.array([end_id], "<u4").tobytes()
        for batch in sliced(batches, size=ENCODED_AT_ONCE):
            rows: list[tuple[int, int, int, int]] = []
            parts: list[bytes] = []
            for i, ids in enumerate(words.encode(batch.column("text").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    parts.append(ids[at : at + 4 * capacity])
                    rows.append((i, piece, at // 4, len(parts[-1]) // 4))
            made = np.array(rows, np.int64).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(made[:, 0])),
                    pa.array(made[:, 1].astype(np.int32)),
                    *[pa.array(made[:, k]) for k in (2, 3)],
                    pa.array(parts, pa.binary()),
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", utf8(F.col("text")).alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


class _Sums:
    """Available lengths with the sums that two of them make."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.copy()
        self.pairs = np.zeros(2 * len(counts), np.int64)
        have = np.flatnonzero(counts)
        for a in have:
            self.pairs[a + have[have > a]] += 1
        self.pairs[2 * np.flatnonzero(counts > 1)] += 1

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for length, uses in Counter(lengths).items():
            before = self.left[length]
            self.left[length] = after = before - uses * times
            if before > 1 >= after:
                self.pairs[2 * length] -= 1
            if before > 0 == after:
                others = np.flatnonzero(self.left)
                self.pairs[length + others] -= 1

    def times(self, lengths: tuple[int, ...]) -> int:
        return min(int(self.left[length]) // uses for length, uses in Counter(lengths).items())

    def _pair(self, total: int, beside: tuple[int, ...]) -> tuple[int, ...] | None:
        big = np.arange(min(total - 1, len(self.left) - 1), (total - 1) // 2, -1)
        for a in big[(self.left[big] > 0) & (self.left[total - big] > 0)]:
            if self.times((*beside, int(a), total - int(a))):
                return int(a), total - int(a)
        return None

    def complement(self, length: int, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill ``gap`` beside ``length``, largest first."""
        if self.times((length, gap)):
            return (gap,)
        if self.pairs[gap] and (found := self._pair(gap, (length,))):
            return found
        third = np.arange(gap - 2, 0, -1)
        for a in third[(self.left[third] > 0) & (self.pairs[gap - third] > 0)]:
            if found := self._pair(gap - int(a), (length, int(a))):
                return int(a), *found
        return None


def packing_plan(counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents of the sequences: (piece lengths, how many sequences are filled so)."""
    plan: list[tuple[tuple[int, ...], int]] = []
    if counts[capacity]:
        plan.append(((capacity,), int(counts[capacity])))
    sums = _Sums(np.concatenate([counts[:capacity], [0]]))
    rest = np.zeros(capacity + 1, np.int64)
    for length in range(capacity - 1, 0, -1):
        while sums.left[length]:
            filling = sums.complement(length, capacity - length)
            if filling is None:
                rest[length] = sums.left[length]
                sums.take((length,), int(rest[length]))
                break
            filled = (length, *filling)
            times = sums.times(filled)
            sums.take(filled, times)
            plan.append((filled, times))
    rooms: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity - 1, 0, -1):
        left = int(rest[length])
        while left:
            room = min((r for r in rooms if r >= length), default=None)
            if room is None:
                each = min(capacity // length, left)
                content, bins = (length,) * each, left // each
                left -= each * bins
            else:
                held, open_bins = rooms[room].pop()
                each = min(room // length, left)
                bins = min(open_bins, left // each)
                left -= each * bins
                content = (*held, *(length,) * each)
                if open_bins > bins:
                    rooms[room].append((held, open_bins - bins))
                if not rooms[room]:
                    del rooms[room]
            rooms.setdefault(capacity - sum(content), []).append((content, bins))
    return plan + [x for held in rooms.values() for x in held]


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Give every piece a ``sequence_id`` and its gapless ``offset`` in that sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and
    is read twice, so pass a stored table.  Other columns pass through.  Only
    the counts by length reach the driver.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    slots: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
    used, sequence = np.zeros(capacity + 1, np.int64), 0
    for content, bins in packing_plan(counts, capacity):
        offset = 0
        for length in content:
            slots.append((length, int(used[length]), sequence, offset))
            used[length] += bins
            offset += length
        sequence += bins
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    places = pieces.sparkSession.sparkContext.broadcast(table)

    # Ranks within a length are made in two steps, so a very common length is not sorted by one task.
    # A task holds the pieces of one length and salt together, with their ids.
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(int(max(16, counts.sum() // 20_000)))).alias("__salt")
    salted = pieces.select("*", salt)
    before = Window.partitionBy("length").orderBy("__salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        salted.groupBy("length", "__salt")
        .agg(F.count("*").alias("__n"))
        .select("length", "__salt", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    )
    order = Window.partitionBy("length", "__salt").orderBy("doc_id", "piece")
    ranked = salted.withColumn("__rank", F.row_number().over(order) - 1).join(offsets, ["length", "__salt"])
    ranked = ranked.select(*pieces.columns, (F.col("__rank") + F.col("__before")).alias("__rank"))
    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = places.value
        keys = table[:, 0] << 44 | table[:, 1]
        for batch in batches:
            rank = batch.column("__rank").to_numpy()
            slot = table[np.searchsorted(keys, batch.column("length").to_numpy() << 44 | rank, "right") - 1]
            made = [pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], schema.names)

    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` once, store the pieces in the shared folder and pack them.

    A sequence's tokens are the ``ids`` of its pieces in the order of ``offset``.
    """
    path = fresh_path(docs.sparkSession, "pieces")
    token_pieces(docs, tokenizer_json, capacity, end_id).write.parquet(path)
    return pack_pieces(docs.sparkSession.read.parquet(path), capacity)
