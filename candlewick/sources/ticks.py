"""Tick-by-tick trade prints: validation, quarantine and the clean tick table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL_LAST = 2
TICK_COLUMNS = ["symbol", "ts", "seq", "price", "size", "exchange", "conditions", "past_limit", "unreported"]


def validated_prints(tick_records: DataFrame, cluster_seconds: int = 1) -> DataFrame:
    """AllLast prints, copies collapsed, with the reason a print is rejected (null if valid).

    Rows are clustered by (symbol, block of ``cluster_seconds`` seconds),
    which serves the de-duplication, the per-second offset window and any
    aggregate keyed by that block, all with one shuffle; a busy symbol
    spreads over its blocks.  ``_block`` carries the block number.  Copies are
    dropped in the order that the offsets need too, so a task holds its rows in
    one sort and in no hash table.
    """
    trades = tick_records.where(F.col("tick_type") == ALL_LAST)
    block = F.col("epoch_s") if cluster_seconds == 1 else F.floor(F.col("epoch_s") / cluster_seconds)
    copies = Window.partitionBy("symbol", "_block", "epoch_s", "seq").orderBy("seq")
    clustered = (
        trades.withColumn("_block", block.cast("long"))
        .repartition("symbol", "_block")
        .withColumn("_copy", F.row_number().over(copies))
        .where("_copy = 1")
        .drop("_copy")
    )
    bad_price = F.col("price").isNull() | (F.col("price") <= 0)
    bad_size = F.col("size").isNull() | (F.col("size") < 0)
    return clustered.withColumn("reject_reason", F.when(bad_price, "price").when(bad_size, "size"))


def stamped_ticks(good: DataFrame, max_offset_ms: int, keep_block: bool = False, taken: Column | int = 0) -> DataFrame:
    """Valid prints as ticks; ``taken`` is how many milliseconds of their second are in use already."""
    w = Window.partitionBy("symbol", "_block", "epoch_s").orderBy("seq")
    offset = F.least(F.row_number().over(w) - 1 + taken, F.lit(max_offset_ms))
    good = good.withColumn("ts", F.timestamp_millis(F.col("epoch_s") * 1000 + offset))
    mask = F.coalesce(F.col("mask"), F.lit(0))
    return good.select(
        "symbol", "ts", "seq", "price", "size", "exchange", "conditions",
        (mask.bitwiseAND(F.lit(1)) != 0).alias("past_limit"),
        (mask.bitwiseAND(F.lit(2)) != 0).alias("unreported"),
        *(["_block"] if keep_block else []),
    )


def load_tick_store(tick_records: DataFrame, path: str, quarantine: str, max_offset_ms: int = 999) -> None:
    """Validate raw ticks once, write the rejected rows to ``quarantine`` and the
    clean prints to ``path`` partitioned by trade date.

    The validated rows feed both writes, so they are kept (memory, then disk)
    for the two writes and released afterwards; a lost block is recomputed
    from its lineage.
    """
    tagged = validated_prints(tick_records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tagged.where(F.col("reject_reason").isNotNull()).drop("_block").write.mode("overwrite").parquet(quarantine)
        write_tick_store(stamped_ticks(tagged.where(F.col("reject_reason").isNull()), max_offset_ms), path)
    finally:
        tagged.unpersist()


def clean_ticks(tick_records: DataFrame, since=None, until=None, cluster_seconds: int | None = None) -> DataFrame:
    """Clean trade prints, optionally only those with ``since <= ts < until``.

    The bounds are first applied to whole seconds of ``epoch_s``, which the
    Parquet scan can use to skip row groups; that cut is exact because the
    millisecond offsets are numbered inside each second.  The exact bounds
    on ``ts`` follow.  With ``cluster_seconds`` the rows stay clustered by
    (symbol, block of that many seconds) and keep the block number as
    ``_block``, so an aggregate over such blocks needs no further shuffle.
    """
    raw = tick_records
    if since is not None:
        start = F.lit(since).cast("timestamp")
        raw = raw.where(F.col("epoch_s") >= F.floor(F.unix_micros(start) / 1_000_000))
    if until is not None:
        end = F.lit(until).cast("timestamp")
        raw = raw.where(F.col("epoch_s") < F.ceil(F.unix_micros(end) / 1_000_000))
    tagged = validated_prints(raw, cluster_seconds or 1)
    clean = stamped_ticks(tagged.where(F.col("reject_reason").isNull()), 999, keep_block=cluster_seconds is not None)
    if since is not None:
        clean = clean.where(F.col("ts") >= F.lit(since).cast("timestamp"))
    if until is not None:
        clean = clean.where(F.col("ts") < F.lit(until).cast("timestamp"))
    return clean


def write_tick_store(clean: DataFrame, path: str) -> None:
    """Write ticks partitioned by trade date.  Overwriting with the same
    input gives the same table, since offsets follow ``seq``."""
    dated = clean.withColumn("trade_date", F.to_date("ts")).hint("rebalance", "trade_date")
    dated.write.mode("overwrite").partitionBy("trade_date").parquet(path)


def read_tick_store(spark, path: str, since=None, until=None, symbols=None) -> DataFrame:
    """Scan the tick store; date bounds prune partitions, symbols push down to the files."""
    df = spark.read.parquet(path)
    if since is not None:
        df = df.where(F.col("trade_date") >= F.to_date(F.lit(since)))
    if until is not None:
        df = df.where(F.col("trade_date") <= F.to_date(F.lit(until)))
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    return df
