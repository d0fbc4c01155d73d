"""Hard negatives against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from candlewick.llm import negatives


def brute_force(rows, anchors, count, least):
    """Every score of every anchor, ranked in plain Python."""
    found = set()
    vectors = {i: [int(np.floor(256 * x)) for x in v] for i, v, _ in rows}
    kinds = {i: kind for i, _, kind in rows}
    for anchor in anchors:
        score = {i: sum(a * b for a, b in zip(vectors[anchor], v)) for i, v in vectors.items() if i != anchor}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if kinds[i] == kinds[anchor]][:count]:
            other = [i for i in ranked if kinds[i] != kinds[anchor] and least * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            found |= {(anchor, positive, rank + 1, i, score[positive], score[i]) for rank, i in enumerate(other[:count])}
    return found


@pytest.mark.parametrize("block_rows", [37, 8192])
def test_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, 20)) + 2 * rng.normal(size=(4, 20))[rng.integers(0, 4, 300)]
    values[50:70] = values[50]  # ties
    rows = [(i, v.tolist(), "abc"[i % 3]) for i, v in enumerate(values)]
    odd = [(900, None, "a"), (901, [], "a"), (902, [float("nan")] * 20, "a"), (903, [None] * 20, "a"), (904, [1.0] * 20, None), (None, [1.0] * 20, "a")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label string").repartition(5)
    anchors = table.where("vec_id % 11 = 0 or vec_id >= 900")
    found = negatives.hard_negatives(table, anchors.union(anchors))
    assert {tuple(r) for r in found.collect()} == brute_force(rows, range(0, 300, 11), 5, 80)


def test_short_vectors_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 1.0], 0), (2, [1.0], 0), (3, [0.9], 1), (4, [-1.0], 1)], "vec_id long, embedding array<float>, label int")
    rows = negatives.hard_negatives(table, table.where("vec_id = 1")).collect()
    assert [tuple(r) for r in rows] == [(1, 2, 1, 3, 256 * 256, 230 * 256)]
    empty = table.where("vec_id > 9")
    assert negatives.hard_negatives(empty, empty).count() == negatives.hard_negatives(table, empty).count() == 0


def test_copies_of_the_anchors_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0], i % 2) for i in range(20)], "vec_id long, embedding array<double>, label int")
    plan = negatives.hard_negatives(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [slot" in plan and "BroadcastHashJoin [slot" not in plan
