"""Per-symbol linear models fitted by distributed normal equations.

The data never gather in one place: Spark aggregates centred cross-products
per model (one row per symbol or per symbol and column), and only those
small k-by-k systems are solved, in NumPy, inside ``mapInPandas``.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from candlewick.session import cut_lineage


def _solve(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """A least-squares solution of the normal equations, scaled for conditioning."""
    d = np.sqrt(np.diag(xtx))
    d[~np.isfinite(d) | (d == 0)] = 1.0
    z, *_ = np.linalg.lstsq(xtx / np.outer(d, d), xty / d, rcond=None)
    return z / d


def fit_linear(
    df: DataFrame,
    features: list[str],
    target: str,
    keys: list[str],
    train: F.Column | None = None,
) -> DataFrame:
    """Least squares with intercept per key group on the rows where ``train`` holds.

    Returns ``keys, intercept, b_<feature>..., n, sse``.  Means come from one
    aggregate, centred products from a second; both are map-side combined.
    """
    cond = train if train is not None else F.lit(True)
    rows = df.where(cond).select(*keys, *[F.col(c).cast("double").alias(c) for c in features],
                                 F.col(target).cast("double").alias("_y"))
    means = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("_my"), *[F.avg(c).alias(f"_m_{c}") for c in features]
    )
    centred = rows.join(means, keys)
    xs = [F.col(c) - F.col(f"_m_{c}") for c in features]
    y = F.col("_y") - F.col("_my")
    k = len(features)
    sums = []
    for i in range(k):
        for j in range(i, k):
            sums.append(F.sum(xs[i] * xs[j]).alias(f"_xx_{i}_{j}"))
        sums.append(F.sum(xs[i] * y).alias(f"_xy_{i}"))
    sums.append(F.sum(y * y).alias("_yy"))
    firsts = [F.first("n").alias("n"), F.first("_my").alias("_my")] + [F.first(f"_m_{c}").alias(f"_m_{c}") for c in features]
    moments = centred.groupBy(*keys).agg(*firsts, *sums)

    key_fields = [f for f in moments.schema.fields if f.name in keys]
    out_schema = StructType(
        key_fields
        + [StructField("intercept", DoubleType())]
        + [StructField(f"b_{c}", DoubleType()) for c in features]
        + [StructField("n", DoubleType()), StructField("sse", DoubleType())]
    )

    def solve(batches):
        for pdf in batches:
            out = []
            for _, r in pdf.iterrows():
                xtx = np.zeros((k, k))
                xty = np.zeros(k)
                for i in range(k):
                    xty[i] = r[f"_xy_{i}"]
                    for j in range(i, k):
                        xtx[i, j] = xtx[j, i] = r[f"_xx_{i}_{j}"]
                b = _solve(xtx, xty)
                means_x = np.array([r[f"_m_{c}"] for c in features])
                sse = float(r["_yy"] - 2 * b @ xty + b @ xtx @ b)
                row = {kk: r[kk] for kk in keys}
                row["intercept"] = float(r["_my"] - b @ means_x)
                for c, v in zip(features, b):
                    row[f"b_{c}"] = float(v)
                row["n"] = float(r["n"])
                row["sse"] = max(sse, 0.0)
                out.append(row)
            yield pd.DataFrame(out, columns=out_schema.fieldNames())

    return moments.mapInPandas(solve, out_schema)


def predict_linear(df: DataFrame, model: DataFrame, features: list[str], keys: list[str], out: str = "predicted") -> DataFrame:
    """Score rows with a fitted model table (one row per key group)."""
    j = df.join(model, keys)
    pred = F.col("intercept")
    for c in features:
        pred = pred + F.col(f"b_{c}") * F.col(c)
    return j.withColumn(out, pred).drop("intercept", "n", "sse", *[f"b_{c}" for c in features])


LAG_FEATURES = ["open_lag1", "high_lag1", "low_lag1", "close_lag1", "volume_lag1"]


def lag_forecast(frame: DataFrame, features=LAG_FEATURES, target: str = "close_lead0") -> DataFrame:
    """Fit per symbol on 'train' rows of a split supervised frame; predict its 'test' rows."""
    model = fit_linear(frame, list(features), target, ["symbol"], F.col("split") == "train")
    test = frame.where(F.col("split") == "test")
    scored = predict_linear(test, model, list(features), ["symbol"])
    return scored.select("symbol", "ts", F.col(target).alias("actual"), "predicted")


def forecast_error(forecasts: DataFrame) -> DataFrame:
    e = F.col("predicted") - F.col("actual")
    return forecasts.groupBy("symbol").agg(
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae"), F.count(F.lit(1)).alias("n")
    )


def forecast_comparison(frame: DataFrame, forecasts: DataFrame, last_train: int = 50, target: str = "close_lead0") -> DataFrame:
    """Each symbol's last training actuals (no prediction) followed by its test forecasts."""
    w = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    train = (
        frame.where(F.col("split") == "train")
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= last_train)
        .select("symbol", "ts", F.lit("train").alias("split"), F.col(target).alias("actual"),
                F.lit(None).cast("double").alias("predicted"))
    )
    test = forecasts.select("symbol", "ts", F.lit("test").alias("split"), "actual", "predicted")
    both = train.unionByName(test)
    pct = F.when(F.col("predicted").isNull() | (F.col("actual") == 0), F.lit(None).cast("double")).otherwise(
        (F.col("predicted") - F.col("actual")) / F.col("actual") * 100
    )
    return both.withColumn("pct_error", pct)


def _seasonal_terms(t: F.Column, weekly: int, yearly: int) -> list[tuple[str, F.Column]]:
    terms = [("trend", t)]
    for k in range(1, weekly + 1):
        terms += [(f"ws{k}", F.sin(t * (2 * math.pi * k / 7.0))), (f"wc{k}", F.cos(t * (2 * math.pi * k / 7.0)))]
    for k in range(1, yearly + 1):
        terms += [(f"ys{k}", F.sin(t * (2 * math.pi * k / 365.25))), (f"yc{k}", F.cos(t * (2 * math.pi * k / 365.25)))]
    return terms


def seasonal_forecast(
    series: DataFrame,
    columns: list[str],
    periods: int = 30,
    history: int = 1095,
    weekly: int = 3,
    yearly: int = 2,
    z: float = 1.96,
) -> DataFrame:
    """Trend plus weekly and yearly Fourier terms per (symbol, column), fitted on each
    symbol's last ``history`` rows, with fitted and ``periods`` future daily values
    and residual bands (pred ± z·sigma).

    ``series`` has ``symbol, ds (date)`` and the value columns.  Output is long:
    ``symbol, column, ds, actual, pred, lower, upper``; future rows have no actual.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("ds").desc())
    recent = series.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= history).drop("_rn")
    stack = ", ".join(f"'{c}', cast({c} as double)" for c in columns)
    long = recent.selectExpr("symbol", "ds", f"stack({len(columns)}, {stack}) as (column, y)").where(F.col("y").isNotNull())
    # The history feeds the fit (twice), the horizon and the scoring: materialise it once.
    long = cut_lineage(long)
    t = F.datediff(F.col("ds"), F.lit("1970-01-01")).cast("double")
    terms = _seasonal_terms(t, weekly, yearly)
    names = [n for n, _ in terms]
    design = long.select("symbol", "column", "ds", "y", *[c.alias(n) for n, c in terms])
    sigma = F.sqrt(F.try_divide(F.col("sse"), F.col("n") - F.lit(len(names) + 1)))
    model = fit_linear(design, names, "y", ["symbol", "column"]).withColumn("_sigma", sigma)
    last = long.groupBy("symbol", "column").agg(F.max("ds").alias("_last"))
    future = last.select(
        "symbol", "column", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("ds")
    ).withColumn("y", F.lit(None).cast("double"))
    future = future.select("symbol", "column", "ds", "y", *[c.alias(n) for n, c in terms])
    # History and horizon are scored in one join with the fitted model.
    out = predict_linear(design.unionByName(future), model, names, ["symbol", "column"], "pred")
    band = F.lit(z) * F.coalesce(F.col("_sigma"), F.lit(0.0))
    return out.select(
        "symbol", "column", "ds", F.col("y").alias("actual"), "pred",
        (F.col("pred") - band).alias("lower"), (F.col("pred") + band).alias("upper"),
    )
