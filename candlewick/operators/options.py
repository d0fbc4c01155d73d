"""Option chains from contract details and option market data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tick types, live and delayed.
BID, ASK, MODEL = (1, 66), (2, 67), (13, 83)
GREEKS = ("delta", "gamma", "vega", "theta")


def option_chain(contracts: DataFrame, ticks: DataFrame) -> DataFrame:
    """One row per contract, numbered within its underlying's puts or calls.

    Quotes and greeks come from the latest tick of their kind by arrival; a
    value marked as not available is null, whatever came before it.
    """

    def latest(types: tuple[int, int], value) -> F.Column:
        return F.max_by(value, F.when(F.col("tick_type").isin(*types), F.col("seq")))

    model = latest(MODEL, F.struct("implied_vol", *GREEKS))
    quotes = ticks.groupBy("con_id").agg(
        latest(BID, F.col("price")).alias("bid"), latest(ASK, F.col("price")).alias("ask"), model.alias("model")
    )
    side = F.when(F.col("option_right").startswith("P"), "put").otherwise("call")
    known = contracts.dropDuplicates(["con_id"]).withColumn("side", side)
    known = known.withColumn("expiry", F.try_to_timestamp("expiry", F.lit("yyyyMMdd")).cast("date"))
    order = Window.partitionBy("symbol", "side").orderBy("expiry", "strike", "con_id")
    return known.join(quotes, "con_id", "left").select(
        "symbol", "side", F.row_number().over(order).alias("pos"), "con_id", "expiry", "strike",
        *[F.when(F.col(c) != -1, F.col(c)).alias(c) for c in ("bid", "ask")],
        F.when(F.col("model.implied_vol") >= 0, F.col("model.implied_vol")).alias("implied_vol"),
        *[F.when(F.col(f"model.{c}") != -2, F.col(f"model.{c}")).alias(c) for c in GREEKS],
    )
