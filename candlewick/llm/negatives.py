"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

Vectors are stored by dimension, in blocks.  An anchor reads a block's dimensions
in descending order of its own components' size.  What the unread dimensions can
still add lies between their smallest and largest contributions in the block, so
rows that can no longer reach the wanted scores leave the candidate bitmap, and
the scores of those that stay become exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import stored

BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 1024
READ_AT_ONCE = 16  # dimensions read before the bitmap is revised
FAR = 1 << 62  # beyond every score


def best_in_windows(
    anchor: np.ndarray,
    dimensions: np.ndarray,
    extremes: np.ndarray,
    ids: np.ndarray,
    alive: np.ndarray,
    windows: list[tuple[int, int]],
    k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ids and scores of the ``k`` best rows in each window (lowest, highest score).

    ``dimensions`` has one line of integers for each dimension of the block,
    ``extremes`` their smallest and largest numbers, and ``alive`` is the bitmap of
    rows to consider.  Equal scores are ranked by id.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(extremes[:, order] * anchor[order], axis=0)
    unread = np.zeros((2, len(order) + 1), np.int64)
    unread[:, :-1] = ends[:, ::-1].cumsum(axis=1)[:, ::-1]
    alive, scores = alive.copy(), np.zeros(len(ids), np.int64)
    rows = np.flatnonzero(alive)
    for start in range(0, len(order), READ_AT_ONCE):
        # Whole lines are quicker to add than picked cells until few candidates are left.
        where = rows if len(rows) * 4 < len(ids) else slice(None)
        for d in order[start : start + READ_AT_ONCE]:
            scores[where] += anchor[d] * dimensions[d][where]
        least, most = unread[:, min(start + READ_AT_ONCE, len(order))]
        low, high = scores[rows] + least, scores[rows] + most
        keep = np.zeros(len(rows), bool)
        for lowest, highest in windows:
            sure = low[(low >= lowest) & (high <= highest)]
            needed = max(lowest, np.partition(sure, -k)[-k]) if len(sure) >= k else lowest
            keep |= (high >= needed) & (low <= highest)
        alive[rows[~keep]] = False
        rows = np.flatnonzero(alive)
    found = []
    for lowest, highest in windows:
        inside = rows[(scores[rows] >= lowest) & (scores[rows] <= highest)]
        best = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
        found.append((ids[best], scores[best]))
    return found


def _matrix(column: pa.Array, fill: int = 0) -> np.ndarray:
    """The lists of a column as lines of equal length, filled up at their ends."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    lines = np.full((len(column), int(sizes.max())), fill, np.int64)
    lines[np.arange(lines.shape[1]) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return lines


def _blocks(rows: DataFrame) -> DataFrame:
    """One row for each batch of ``vec_id, kind, cells, partners, reached``, its columns as bytes.

    ``cells`` go by dimension.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                ids, kinds, cells, partners, reached = batch.columns
                lines = [ids.to_numpy(), kinds.to_numpy(), _matrix(cells).T, _matrix(partners), _matrix(reached, -FAR)]
                yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in lines], names)

    names = ["ids", "kinds", "cells", "partners", "reached"]
    return rows.select("vec_id", "kind", "cells", "partners", "reached").mapInArrow(pack, ", ".join(f"{n} binary" for n in names))


def _scan(anchors: DataFrame, blocks: DataFrame, slots: int, k: int, least_percent: int | None) -> DataFrame:
    """The ``k`` best rows of every block for every anchor.

    Without ``least_percent`` those of the anchor's own kind; else those of other
    kinds, for each partner of the anchor, that reach this share of the
    partner's score and don't pass it.  Every anchor meets every block once, by the
    block's slot.  Each slot has a copy of all anchors, so neither side is small enough to
    be broadcast, whatever its estimated size: both are dealt out by slot, to as many
    tasks, since few bytes take long to compare.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(len(batch)):
                read = [np.frombuffer(batch.column(c)[pair].as_buffer(), np.int64) for c in range(1, batch.num_columns)]
                ids, kinds, cells, partners, reached, row_ids, row_kinds, row_cells = read
                vectors, dimensions = cells.reshape(-1, len(ids)).T, row_cells.reshape(-1, len(row_ids))
                both = min(vectors.shape[1], len(dimensions))
                dimensions, vectors = dimensions[:both], vectors[:, :both]
                extremes = np.stack([dimensions.min(axis=1), dimensions.max(axis=1)])
                out = []
                for i, anchor in enumerate(ids.tolist()):
                    own = row_kinds == kinds[i]
                    alive = (own if least_percent is None else ~own) & (row_ids != anchor)
                    goals = [s for s in reached.reshape(len(ids), -1)[i].tolist() if s > -FAR]
                    windows = [(-FAR, FAR)] if least_percent is None else [(-(-s * least_percent // 100), s) for s in goals]
                    found = best_in_windows(vectors[i], dimensions, extremes, row_ids, alive, windows, k)
                    for place, (best, scores) in enumerate(found):
                        partner, goal = (0, 0) if least_percent is None else (partners.reshape(len(ids), -1)[i, place], goals[place])
                        out.append(np.stack([np.broadcast_to(x, len(best)) for x in (anchor, place, partner, goal, best, scores)]))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(out, axis=1)], names)

    names = ["anchor_id", "place", "partner", "reached", "vec_id", "score"]
    every_slot = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long"))).alias("slot")
    met = _blocks(anchors).select(every_slot, "*").repartition(slots, "slot").join(blocks.repartition(slots, "slot").hint("merge"), "slot")
    found = met.mapInArrow(scan, ", ".join(f"{n} long" for n in names))
    rank = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """For every anchor and each of its best positives, the best-scoring rows of other labels.

    Both tables have ``vec_id`` (long), ``embedding`` (array of numbers) and
    ``label``.  A score is the inner product with the anchor, whose components
    become ``floor(scale * x)`` first, so scores are exact; they must fit in 64
    bits.  An anchor's positives are its ``positives`` best rows of the same label.
    A negative of one has another label and at least ``least_percent`` of the
    positive's score, but not more than all of it.  Equal scores are ranked by id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without id or label, and
    vectors that are null, empty or hold null or non-finite numbers, take no
    part.  Where vectors differ in length, the missing ends count as zeros.  An anchor
    given twice counts once; every other repeated row counts as often as it occurs.
    """
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("cells")

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & fit)
        return rows.select("vec_id", F.xxhash64("label").alias("kind"), whole)

    none = F.array().cast("array<long>")
    rows = clean(vectors).select("*", none.alias("partners"), none.alias("reached"))
    size = -(-rows.count() // BLOCK_ROWS)
    slots = size | 1  # odd, so that blocks numbered within their partitions spread over all slots
    blocks = _blocks(rows.coalesce(max(1, size))).select(
        F.pmod(F.monotonically_increasing_id(), F.lit(slots)).alias("slot"),
        *(F.col(n).alias(f"row_{n}") for n in ("ids", "kinds", "cells")),
    )
    blocks = stored(blocks, "vector-blocks")
    anchors = stored(clean(anchors).dropDuplicates(["vec_id"]), "anchors")
    groups = -(-anchors.count() // ANCHORS_AT_ONCE) or 1

    same = _scan(anchors.select("*", none.alias("partners"), none.alias("reached")).repartition(groups), blocks, slots, positives, None)
    ranked = F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best")
    same = same.groupBy(F.col("anchor_id").alias("vec_id")).agg(ranked)
    partnered = anchors.join(same, "vec_id").select("vec_id", "kind", "cells", F.col("best.vec_id").alias("partners"), F.col("best.score").alias("reached"))
    found = _scan(partnered.repartition(groups), blocks, slots, negatives, least_percent)
    return found.select(
        "anchor_id",
        F.col("partner").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("reached").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
