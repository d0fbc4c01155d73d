"""Connected components of a link table, by repeated star contraction.

Every task first ties up the links it holds.  There are only as many tasks as the links
need, so a small table is done at once and a large one in few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import fresh_path


TIED_AT_ONCE = 1_000_000  # links that a task holds


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b), and the smallest node that each of them reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    low = np.arange(len(nodes))
    while True:
        x, y = low[ends[: len(a)]], low[ends[len(a) :]]
        if (x == y).all():
            return nodes, nodes[low]
        np.minimum.at(low, np.maximum(x, y), np.minimum(x, y))
        while (low[low] != low).any():
            low = low[low]


def _tied_by_task(edges: DataFrame) -> DataFrame:
    """Links that connect the same nodes: those that a task holds become stars."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stars() -> pa.RecordBatch:
            nodes, low = smallest_reached(*[np.concatenate([x.column(k).to_numpy() for x in held]) for k in (0, 1)])
            return pa.RecordBatch.from_arrays([pa.array(x[nodes != low]) for x in (nodes, low)], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= TIED_AT_ONCE:
                yield stars()
                held = []
        if held:
            yield stars()

    return edges.mapInArrow(tie, "a long, b long")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one link down, to a node that has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.where("down > 1 or down = 1 and up = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, of every linked node.

    ``links`` has the long columns ``a`` and ``b``.  Each round ties every node's
    larger neighbours, and then its smaller ones, to the smallest node beside it,
    until every component is a star.  Each round's links are written to the
    shared folder, so a lost executor repeats one round at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    tasks = max(1, -(-links.count() // TIED_AT_ONCE))
    edges = _stored(_tied_by_task(edges.coalesce(tasks)), "links")
    while tasks > 1 and not _are_stars(edges):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(centre, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        centre = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(centre, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _stored(_tied_by_task(small.union(centre).distinct()), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
