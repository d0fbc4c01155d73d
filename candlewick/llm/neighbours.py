"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes through a learned rotation that keeps bits balanced.
Codes are cut into bytes, and every byte position has its own index.  Two codes
within a Hamming radius agree, in at least one byte, up to the radius divided by
the number of bytes, so probing every byte value that near in every index finds
all codes within the radius.  Those are ranked by the distance of the vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BIT_COUNTS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


class Codes:
    """A rotation learned from a sample, and the radius that holds true neighbours."""

    def __init__(self, sample: np.ndarray, k: int, recall: float, rounds: int = 30):
        self.mean = sample.mean(axis=0)
        centred = sample - self.mean
        bits = max(8, sample.shape[1] // 8 * 8)
        directions = np.linalg.eigh(centred.T @ centred)[1][:, ::-1]
        start = np.random.default_rng(0).normal(size=(sample.shape[1], bits))
        turn = np.linalg.qr(start)[0] if bits <= sample.shape[1] else start
        reduced = centred @ directions
        for _ in range(rounds if bits <= sample.shape[1] else 0):
            u, _, v = np.linalg.svd(reduced.T @ np.sign(reduced @ turn), full_matrices=False)
            turn = u @ v
        self.turn = directions @ turn
        # Neighbours within a sample lie farther apart than in the whole table, so this radius errs upwards.
        codes, some = self.encode(sample), np.arange(min(len(sample), 500))
        near = []
        for i in some:
            distance = ((sample - sample[i]) ** 2).sum(axis=1)
            distance[i] = np.inf
            best = np.argsort(distance)[: min(k, len(sample) - 1)]
            near.append(BIT_COUNTS[codes[best] ^ codes[i]].sum(axis=1))
        self.radius = int(np.quantile(np.concatenate(near), recall)) if len(sample) > 1 else 0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.mean) @ self.turn > 0, axis=1)


class ByteIndexes:
    """One index for each byte of the codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = np.argsort(codes, axis=0, kind="stable")
        self.bounds = np.stack([np.searchsorted(codes[r, b], np.arange(257)) for b, r in enumerate(self.rows.T)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        near = BIT_COUNTS[np.arange(256)[:, None] ^ code] <= radius // len(code)
        for b, (bounds, rows) in enumerate(zip(self.bounds, self.rows.T)):
            for value in np.flatnonzero(near[:, b] & (bounds[1:] > bounds[:-1])):
                found[rows[bounds[value] : bounds[value + 1]]] = True
        rows = np.flatnonzero(found)
        return rows[BIT_COUNTS[self.codes[rows] ^ code].sum(axis=1) <= radius]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    sample: int = 8000,
    recall: float = 0.97,
    shard_rows: int = 8192,
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` nearest ``vectors`` found for each of the ``queries``, by Euclidean distance.

    Both have ``vec_id`` (long) and ``embedding`` (array of numbers).  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the distance in
    double precision; equal distances are ranked by id.  A query never finds its
    own id.  Rows without an id, and vectors that are null, all zero, of an
    uncommon length or hold null or non-finite numbers, take no part.

    The rotation and the radius come from at most ``sample`` vectors, chosen by
    the hash of their ids; every vector is indexed.  Where fewer than ``k`` lie
    within the radius it grows until they are found.  Vectors are searched in
    shards and queries in blocks of bounded size.
    """
    spark = vectors.sparkSession
    fit = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    clean = lambda df: df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(fit)
    vectors, queries = clean(vectors), clean(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    result = "query_id long, vec_id long, score double"
    if not sizes:
        return spark.createDataFrame([], result).select("query_id", F.lit(1).alias("rank"), "vec_id", "score")
    vectors, queries = (df.where(F.size("embedding") == sizes[0]["size"]) for df in (vectors, queries))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toPandas()
    codes = spark.sparkContext.broadcast(vars(fitted := Codes(np.stack(chosen["embedding"]), k, recall)))
    del fitted
    shards, blocks = -(-sizes[0]["count"] // shard_rows), max(1, -(-queries.count() // block_rows))

    def search(found: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(found) and len(asked):
            coder = Codes.__new__(Codes)
            vars(coder).update(codes.value)
            ids, rows = found["vec_id"].to_numpy(), np.stack(found["embedding"])
            index = ByteIndexes(coder.encode(rows))
            wanted = np.stack(asked["embedding"])
            for query, vector, code in zip(asked["vec_id"], wanted, coder.encode(wanted)):
                radius = coder.radius
                near = index.within(code, radius)
                while (ids[near] != query).sum() < k and radius < 8 * len(code):
                    radius = min(8 * len(code), radius + len(code))
                    near = index.within(code, radius)
                near = near[ids[near] != query]
                distance = np.sqrt(((rows[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], distance))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = vectors.select("*", part(shards).alias("shard"), every(blocks).alias("block"))
    right = queries.select("*", every(shards).alias("shard"), part(blocks).alias("block"))
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
