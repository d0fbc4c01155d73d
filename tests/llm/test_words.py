"""Slices of batches of texts."""

from __future__ import annotations

import pyarrow as pa
import pytest

from candlewick.llm.words import sliced


@pytest.mark.parametrize("kind", [pa.binary(), pa.string(), pa.large_binary()])
def test_slices_hold_every_row_in_order(kind):
    texts = ["", "a" * 9, "b" * 30, "", "c" * 4, "d" * 4, "e" * 4, ""]
    batch = pa.RecordBatch.from_arrays([pa.array(range(8)), pa.array([t.encode() for t in texts], pa.binary()).cast(kind)], ["n", "text"])
    for start, size in ((0, 10), (2, 10), (0, 1), (0, 1000)):
        parts = list(sliced([batch.slice(start), batch.slice(0, 0)], size=size))
        assert pa.Table.from_batches(parts)["n"].to_pylist() == list(range(start, 8))
        assert all(len(part) == 1 or sum(len(t) for t in part["text"].to_pylist()) <= size for part in parts)
