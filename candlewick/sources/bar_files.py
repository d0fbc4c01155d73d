"""Bar tables as CSV files, one folder per symbol, for tools that read plain files.

The writer adds a header and writes times in ISO form with microseconds in
UTC; the reader declares the schema, so nothing is inferred, and takes the
symbol from the folder name.  Doubles are written in a form that parses back
to the same value, so a round trip is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BAR_FILE_SCHEMA = "ts timestamp, open double, high double, low double, close double, volume double, symbol string"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_bar_csv(bars: DataFrame, path: str, key: str = "symbol") -> None:
    """Write ``bars`` (key, ts, open, high, low, close, volume) as CSV under ``path/<key>=<value>/``."""
    cols = ["ts", "open", "high", "low", "close", "volume"]
    out = bars.select(key, *cols).repartition(key).sortWithinPartitions(key, "ts")
    (
        out.write.mode("overwrite").partitionBy(key)
        .option("header", True).option("timestampFormat", TIME_FORMAT).option("timeZone", "UTC")
        .csv(path)
    )


def read_bar_csv(spark: SparkSession, path: str, symbols=None) -> DataFrame:
    """Read bar CSV files written by ``write_bar_csv``; ``symbols`` prunes folders."""
    df = (
        spark.read.schema(BAR_FILE_SCHEMA)
        .option("header", True).option("timestampFormat", TIME_FORMAT).option("timeZone", "UTC")
        .csv(path)
    )
    if symbols is not None:
        df = df.where(F.col("symbol").isin(list(symbols)))
    return df.select("symbol", "ts", "open", "high", "low", "close", "volume")


EXPORTED_NAME = r"^(.*)_[^_]*_[^_]*_([^_]*)\.csv$"  # symbol, start, end and bar interval


def read_exported_bars(spark: SparkSession, path: str) -> DataFrame:
    """All bar files of a folder that are named ``symbol_start_end_interval.csv``, as one table.

    Files come in two layouts, told apart by their headers: ``epoch`` has the time once
    more in milliseconds, ``adjusted`` has an adjusted close.  Columns are found by their
    names in each file's own header.  Empty fields and texts that are no numbers are null.
    """
    cells = [f"c{i}" for i in range(7)]
    lines = spark.read.schema(", ".join(f"{c} string" for c in cells)).csv(path)
    lines = lines.select(F.col("_metadata.file_name").alias("file"), F.array(*cells).alias("cells"))
    is_header = F.array_contains("cells", "time")
    headers = lines.where(is_header).select("file", F.col("cells").alias("names")).distinct()
    both = lines.where(~F.coalesce(is_header, F.lit(False))).join(headers, "file")
    cell = lambda name: F.get("cells", (F.array_position("names", name) - 1).cast("int"))
    return both.select(
        F.regexp_extract("file", EXPORTED_NAME, 1).alias("symbol"),
        F.regexp_extract("file", EXPORTED_NAME, 2).alias("bar_interval"),
        F.try_to_timestamp(cell("time")).alias("ts"),
        F.when(F.array_contains("names", "adj_close"), "adjusted").otherwise("epoch").alias("layout"),
        *[cell(name).try_cast("double").alias(name) for name in ("open", "high", "low", "close", "adj_close", "volume")],
    )
