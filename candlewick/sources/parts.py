"""Tables that grow by many small loads and stay quick to read.

Each load is a part of its own.  Every eight parts are merged into one of the next
level, and eight of those into one of the level above: a row is rewritten a few
times, and a reader opens a few parts however many loads there were.  Merged parts
replace smaller ones for readers only; no file is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

FAN = 8  # parts of one level that are merged into one of the next


def _folder(path: str, level: int, number: int) -> str:
    return f"{path}/level={level}/part={number}"


def _read(spark: SparkSession, schema, path: str, parts: list[str]) -> DataFrame:
    return spark.read.schema(schema).option("basePath", path).parquet(*parts).drop("level", "part")


def _stored(spark: SparkSession, path: str, schema) -> set[tuple[int, int]]:
    """Level and number of every part with rows."""
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        files = []
    return {tuple(map(int, found.groups())) for f in files if (found := re.search(r"/level=(\d+)/part=(\d+)/", f))}


def _loads(stored: set[tuple[int, int]]) -> int:
    return max((number + 1 for level, number in stored if level == 0), default=0)


def store_part(
    frame: DataFrame, path: str, batch_id: int, combine: Callable[[DataFrame], DataFrame] | None = None, partition_by: tuple[str, ...] = ()
) -> None:
    """Store a batch's rows at ``path`` and merge the parts that are complete with it.

    ``combine`` may drop rows that others replace.  A repeated call for the same
    batch writes the same folders again.
    """
    frame.write.mode("overwrite").partitionBy(*partition_by).parquet(_folder(path, 0, batch_id))
    level, number = 0, batch_id
    while (number + 1) % FAN == 0:
        parts = [_folder(path, level, i) for i in range(number + 1 - FAN, number + 1)]
        merged = _read(frame.sparkSession, frame.schema, path, parts)
        level, number = level + 1, number // FAN
        merged = (combine(merged) if combine else merged).hint("rebalance", *partition_by)
        merged.write.mode("overwrite").partitionBy(*partition_by).parquet(_folder(path, level, number))


def read_parts(spark: SparkSession, path: str, schema, before: int | None = None) -> DataFrame:
    """Every row stored at ``path`` once, by the fewest parts; with ``before`` only those of earlier batches."""
    stored = _stored(spark, path, schema)
    count = _loads(stored) if before is None else before
    parts, start = [], 0

    def cover(level: int, number: int) -> None:
        if (level, number) in stored:
            parts.append(_folder(path, level, number))
        elif level:
            for i in range(FAN):
                cover(level - 1, number * FAN + i)

    while start < count:
        level = 0
        while start % FAN ** (level + 1) == 0 and start + FAN ** (level + 1) <= count:
            level += 1
        cover(level, start // FAN**level)
        start += FAN**level
    return _read(spark, schema, path, parts) if parts else spark.createDataFrame([], schema)


def add_load(
    frame: DataFrame, path: str, combine: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Store a load after those already at ``path`` and return the whole table.

    ``combine`` keeps the rows that count, so loading the same rows again, or loads
    in another order, gives the same table.  One load runs at a time.
    """
    spark = frame.sparkSession
    store_part(frame, path, _loads(_stored(spark, path, frame.schema)), combine, partition_by)
    return combine(read_parts(spark, path, frame.schema))
