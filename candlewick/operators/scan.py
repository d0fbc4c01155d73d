"""Ordered per-key scan: the execution form of every recursive indicator.

Rows are hash-partitioned by key and sorted by (key, order) inside each
partition; ``mapInPandas`` then walks the sorted Arrow batches and hands each
contiguous run of one key to a kernel together with the kernel's state and
the last ``lookback`` output rows of that key.  Memory is bounded by one
Arrow batch plus the lookback, never by a key's history, and the whole scan
costs a single shuffle by key.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Kernel = Callable[[pd.DataFrame, int, dict], pd.DataFrame]


def ordered_scan(
    df: DataFrame,
    key: str,
    order: list[str],
    kernel: Kernel,
    schema: StructType,
    lookback: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``kernel`` to each key's rows in order.

    ``kernel(frame, n_old, state)`` receives ``frame`` = the last ``lookback``
    output rows of the key (already holding computed columns) followed by the
    new input rows, and the number ``n_old`` of those carried rows.  It fills
    the output columns of the new rows in place (or returns a new frame of the
    same length) and may keep anything in the ``state`` dict, which starts
    empty for every key.
    """
    names = schema.fieldNames()

    def run(batches):
        cur_key = object()
        state: dict = {}
        tail = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            change = np.ones(len(keys), dtype=bool)
            change[1:] = keys[1:] != keys[:-1]
            starts = np.flatnonzero(change)
            ends = np.append(starts[1:], len(keys))
            pieces = []
            for s, e in zip(starts.tolist(), ends.tolist()):
                k = keys[s]
                if not (k == cur_key):
                    cur_key, state, tail = k, {}, None
                new = pdf.iloc[s:e]
                if tail is not None and len(tail):
                    frame = pd.concat([tail, new], ignore_index=True)
                    n_old = len(tail)
                else:
                    frame = new.reset_index(drop=True)
                    n_old = 0
                frame = kernel(frame, n_old, state)
                out = frame.iloc[n_old:]
                tail = frame.iloc[max(len(frame) - lookback, 0):].reset_index(drop=True) if lookback else None
                pieces.append(out)
            result = pd.concat(pieces, ignore_index=True)
            for name in names:
                if name not in result.columns:
                    result[name] = np.nan
            yield result[names]

    parts = [num_partitions] if num_partitions else []
    ordered = df.repartition(*parts, key).sortWithinPartitions(key, *order)
    return ordered.mapInPandas(run, schema)
