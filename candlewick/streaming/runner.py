"""Running a stream over landed feed files to a durable, restartable table.

Two sink shapes are used:

* ``run_append``: a plain append-mode file sink.  Spark's sink log makes it
  exactly-once, so a restart from the checkpoint neither loses nor repeats
  rows.  Used for stateless streams and for event-time windows that are
  emitted once the watermark closes them.
* ``run_batches``: ``foreachBatch`` stores each micro-batch's reduced rows as a
  part of its own, overwriting it if the batch is replayed after a failure, so
  the write is idempotent per batch id; parts are merged by level
  (``sources.parts``) and per key when read.  This keeps "latest per key" and
  "first copy per key" exact whatever the micro-batch split and however
  late a row arrives, with no unbounded streaming state.

The checkpoint and table folders live under the session's shared work
folder (``spark.checkpoint.dir``) unless given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.parts import read_parts, store_part


def _start(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True).start()
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.start()


def run_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    partition_by: list[str] | None = None,
):
    """Append ``stream`` to Parquet files at ``path``; waits when ``available_now``."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = _start(writer, available_now, processing_time)
    if available_now:
        query.awaitTermination()
    return query


def run_batches(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    reduce: Callable[[DataFrame], dict[str, DataFrame]],
    combine: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> dict[str, DataFrame]:
    """Store ``reduce(batch)`` of every micro-batch under ``path/<name>``; returns the tables stored there.

    ``reduce`` returns named frames (for example the kept rows and the
    malformed ones); ``combine`` names those whose parts lose replaced rows
    when they are merged.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Several outputs read the same micro-batch: keep it for their writes only.
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for name, frame in reduce(batch).items():
                store_part(frame, f"{path}/{name}", batch_id, (combine or {}).get(name))
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    query = _start(writer, available_now, processing_time)
    if available_now:
        query.awaitTermination()
    spark = stream.sparkSession
    empty = reduce(spark.createDataFrame([], stream.schema))
    return {name: read_parts(spark, f"{path}/{name}", frame.schema) for name, frame in empty.items()}


def read_batches(spark: SparkSession, path: str, name: str, schema) -> DataFrame:
    """All batch folders of one output; an empty frame when no batch wrote any."""
    try:
        return spark.read.parquet(f"{path}/{name}")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
