"""The tick store, filled continuously.

The prints of one second number their milliseconds in ``seq`` order, also when they
come in different micro-batches or long after later seconds.  The stored ticks
themselves say how many milliseconds of a second are taken and which prints are
there already, so no streaming state has to remember every second ever seen, and no
print is too late.  A micro-batch only looks up the hours that it has prints of.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.sources.parts import read_parts, store_part
from candlewick.sources.ticks import stamped_ticks, validated_prints

STORED = (
    "symbol string, ts timestamp, seq long, price double, size long, exchange string, conditions string, "
    "past_limit boolean, unreported boolean, trade_date date"
)


def _within(hours: list[int]) -> Column:
    """Whether a stored tick lies in one of these hours since the epoch; whole runs of hours are one range."""
    runs: list[list[int]] = []
    for hour in sorted(hours):
        if runs and runs[-1][1] == hour:
            runs[-1][1] += 1
        else:
            runs.append([hour, hour + 1])
    time = lambda hour: F.timestamp_seconds(F.lit(hour * 3600))
    ranges = [
        (F.col("trade_date") >= F.to_date(time(low))) & (F.col("trade_date") <= F.to_date(time(high)))
        & (F.col("ts") >= time(low)) & (F.col("ts") < time(high))
        for low, high in runs
    ]
    return reduce(lambda a, b: a | b, ranges, F.lit(False))


def add_prints(batch: DataFrame, batch_id: int, path: str, max_offset_ms: int = 999) -> None:
    """Add a micro-batch's valid prints to the store at ``path``, and the others to its quarantine.

    A batch only sees what earlier batches stored, so a replay writes the same rows.
    """
    spark = batch.sparkSession
    # Both tables, and the hours, come from one pass over the micro-batch.
    prints = validated_prints(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = prints.where("reject_reason is not null").drop("_block")
        store_part(rejected, f"{path}/quarantine", batch_id, lambda rows: rows.dropDuplicates(["seq"]))
        good = prints.where("reject_reason is null")
        hours = [row[0] for row in good.select(F.floor(F.col("epoch_s") / 3600)).distinct().collect()]
        stored = read_parts(spark, f"{path}/ticks", STORED, before=batch_id).where(_within(hours))
        second = F.floor(F.unix_millis("ts") / 1000).alias("epoch_s")
        taken = stored.groupBy("symbol", second).agg(F.collect_list("seq").alias("seqs"))
        new = good.join(taken, ["symbol", "epoch_s"], "left").where("seqs is null or not array_contains(seqs, seq)")
        ticks = stamped_ticks(new, max_offset_ms, taken=F.coalesce(F.size("seqs"), F.lit(0)))
        ticks = ticks.withColumn("trade_date", F.to_date("ts")).hint("rebalance", "trade_date")
        store_part(ticks, f"{path}/ticks", batch_id, partition_by=("trade_date",))
    finally:
        prints.unpersist()


def fill_tick_store(tick_records: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Run the stream of ``tick_records`` into the store at ``path`` until all landed files are in; returns its ticks."""
    writer = tick_records.writeStream.foreachBatch(lambda batch, batch_id: add_prints(batch, batch_id, path))
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    return read_parts(tick_records.sparkSession, f"{path}/ticks", STORED)
