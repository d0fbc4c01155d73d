"""Model inputs from bar series: splits, scaling, lag frames and sequence tensors.

Everything is a window keyed by symbol; the scaler is fitted on training
rows only, so hold-out rows never leak into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAR_VARIABLES = ["open", "high", "low", "close", "volume"]


def time_split(df: DataFrame, holdout: int = 72, key: str = "symbol", order: str = "ts") -> DataFrame:
    """Add ``split``: the last ``holdout`` rows of each series are 'test', the rest 'train'."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("split", F.when(F.row_number().over(w) <= holdout, "test").otherwise("train"))


def minmax_scale(df: DataFrame, columns=BAR_VARIABLES, key: str = "symbol") -> DataFrame:
    """(x - min)/(max - min) per symbol with min and max from 'train' rows; 0 when max = min."""
    w = Window.partitionBy(key)
    out = df
    for c in columns:
        lo = F.min(F.when(F.col("split") == "train", F.col(c))).over(w)
        hi = F.max(F.when(F.col("split") == "train", F.col(c))).over(w)
        out = out.withColumn(c, F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo)))
    return out


def minmax_fit(df: DataFrame, columns=BAR_VARIABLES, key: str = "symbol") -> DataFrame:
    """Per-symbol min and max of each column over 'train' rows (the fitted scaler)."""
    train = df.where(F.col("split") == "train")
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return train.groupBy(key).agg(*aggs)


def minmax_invert(scaled: DataFrame, fitted: DataFrame, columns, key: str = "symbol") -> DataFrame:
    """Undo ``minmax_scale`` column by column with a fitted scaler table."""
    j = scaled.join(fitted, key)
    for c in columns:
        j = j.withColumn(c, F.col(f"{c}_min") + F.col(c) * (F.col(f"{c}_max") - F.col(f"{c}_min")))
    return j.select(*scaled.columns)


def supervised_frame(
    df: DataFrame,
    n_in: int = 1,
    n_out: int = 1,
    variables=BAR_VARIABLES,
    key: str = "symbol",
    order: str = "ts",
) -> DataFrame:
    """Each variable at lags n_in..1 and leads 0..n_out-1 (``close_lag1``, ``close_lead0``);
    rows with any missing value dropped."""
    w = Window.partitionBy(key).orderBy(order)
    cols = []
    for v in variables:
        for lag in range(n_in, 0, -1):
            cols.append(F.lag(v, lag).over(w).cast("double").alias(f"{v}_lag{lag}"))
        for lead in range(n_out):
            cols.append((F.lead(v, lead).over(w) if lead else F.col(v)).cast("double").alias(f"{v}_lead{lead}"))
    out = df.select(key, order, *cols)
    return out.na.drop(subset=[c for c in out.columns if c not in (key, order)])


def sequence_tensors(
    df: DataFrame,
    steps: int = 3,
    variables=BAR_VARIABLES,
    key: str = "symbol",
    order: str = "ts",
) -> DataFrame:
    """Per bar, the previous ``steps`` bars' features oldest first, labelled by the current close.

    Built from fixed lags, not a collected frame, so each row costs O(steps).
    """
    w = Window.partitionBy(key).orderBy(order)
    rows = [
        F.array(*[F.lag(F.col(v).cast("double"), s).over(w) for v in variables])
        for s in range(steps, 0, -1)
    ]
    out = df.select(key, order, F.array(*rows).alias("features"), F.col("close").cast("double").alias("label"),
                    F.row_number().over(w).alias("_rn"))
    return out.where(F.col("_rn") > steps).drop("_rn")
