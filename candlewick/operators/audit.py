"""Health of the tick feed: repeated, late, unusable and off-hours records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SESSION_SECONDS = (52_200, 75_600)  # 14:30 to 21:00 UTC


def _usable() -> Column:
    """Whether a record has the values that its type carries."""
    kind, priced = F.col("tick_type"), F.col("price") > 0
    traded = kind.isin(1, 2) & priced & (F.col("size") >= 0)
    return F.coalesce(traded | ((kind == 3) & (F.col("bid") > 0) & (F.col("ask") > 0)) | ((kind == 4) & priced), F.lit(False))


def feed_audit(tick_records: DataFrame, block: int = 100_000) -> DataFrame:
    """Daily counts per symbol and record type.

    Rows with the same ``seq`` are copies of one record.  A record is late if an
    earlier one of its symbol has a later time.  The latest time so far is
    kept within blocks of ``block`` sequence numbers and over the blocks' own latest times,
    so a symbol that holds much of the feed is spread over its blocks.
    """
    numbered = tick_records.withColumn("block", F.floor(F.col("seq") / block))
    latest = numbered.groupBy("symbol", "block").agg(F.max("epoch_s").alias("latest"))
    earlier = Window.partitionBy("symbol").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.select("symbol", "block", F.max("latest").over(earlier).alias("carried"))

    # Clustered once: copies, order within the block and what is carried into it.
    clustered = numbered.select("symbol", "block", "seq", "epoch_s", "tick_type", _usable().alias("usable")).repartition("symbol", "block")
    records = clustered.groupBy("symbol", "block", "seq").agg(
        F.count("*").alias("copies"), F.first(F.struct("epoch_s", "tick_type", "usable")).alias("row")
    ).select("symbol", "block", "seq", "copies", "row.*")
    so_far = Window.partitionBy("symbol", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    records = records.withColumn("reached", F.max("epoch_s").over(so_far)).join(latest, ["symbol", "block"])
    delay = F.greatest(F.coalesce(F.greatest("reached", "carried") - F.col("epoch_s"), F.lit(0)), F.lit(0))

    second = F.pmod("epoch_s", F.lit(86_400))
    day = F.date_from_unix_date(F.floor(F.col("epoch_s") / 86_400).cast("int"))
    open_hours = (F.weekday(day) < 5) & (second >= SESSION_SECONDS[0]) & (second < SESSION_SECONDS[1])
    return records.withColumn("delay", delay).groupBy("symbol", day.alias("day"), "tick_type").agg(
        F.count("*").alias("records"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if(F.col("delay") > 0).alias("late"),
        F.max("delay").alias("max_delay_s"),
        F.count_if(~F.col("usable")).alias("invalid"),
        F.count_if(~open_hours).alias("off_hours"),
    )
