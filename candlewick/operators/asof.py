"""As-of joins: what stood at a moment, taken from a series of records with a time.

A symbol's whole history never meets in one task.  Time is cut into blocks: within a
block, one ordered pass gives every row the latest record before it; what stood at the
end of the earlier blocks comes from one record a block, reduced before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST = (1 << 63) - 1


def join_latest(
    rows: DataFrame,
    records: DataFrame,
    key: str,
    at: Column,
    record_at: Column,
    order: str,
    values: dict[str, Column],
    block_seconds: int = 900,
) -> DataFrame:
    """``rows`` with ``values`` of the latest record of the same ``key`` at or before them.

    ``at`` and ``record_at`` are timestamps; of records at the same time the one
    with the greatest ``order`` (a long) stands.  However old a record is, it
    counts.  Rows without key, time or earlier record get nulls.  No two columns of ``rows``
    and ``values`` may share a name.
    """
    return join_at(rows, records, key, F.unix_micros(at), F.unix_micros(record_at), order, values, block_seconds * 1_000_000)


def join_at(
    rows: DataFrame, records: DataFrame, key: str, at: Column, record_at: Column, order: str, values: dict[str, Column], block: int
) -> DataFrame:
    """Like ``join_latest``, along any line of long numbers, cut into blocks of ``block``."""
    block = F.floor(F.col("_at") / block).alias("_block")
    row = F.struct(*rows.columns).alias("_row")
    left = rows.select(F.col(key).alias("_key"), at.alias("_at"), F.lit(LAST).alias("_order"), row)
    right = records.select(
        F.col(key).alias("_key"), record_at.alias("_at"), F.col(order).alias("_order"),
        F.struct(*[c.alias(name) for name, c in values.items()]).alias("_found"),
    )
    left, right = left.select("*", block), right.where("_key is not null and _at is not null").select("*", block)

    asked = left.where("_key is not null and _at is not null").select("_key", "_block").distinct()
    ends = right.groupBy("_key", "_block").agg(F.max_by("_found", F.struct("_at", "_order")).alias("_end"))
    earlier = Window.partitionBy("_key").orderBy("_block").rangeBetween(Window.unboundedPreceding, -1)
    blocks = asked.join(ends, ["_key", "_block"], "full").withColumn("_carried", F.last("_end", ignorenulls=True).over(earlier))
    carried = blocks.where("_carried is not null").select("_key", "_block", "_carried")

    # Only blocks that hold rows need their records one by one.
    both = left.unionByName(right.join(asked, ["_key", "_block"], "left_semi"), allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_block").orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_found", F.last("_found", ignorenulls=True).over(so_far)).where("_row is not null")
    found = found.join(carried, ["_key", "_block"], "left")
    stood = F.coalesce("_found", "_carried")
    return found.select("_row.*", *[stood[name].alias(name) for name in values])
