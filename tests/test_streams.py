"""Streams over files landed in parts equal the batch definition, survive a
restart from their checkpoint, and never write a row twice."""

from __future__ import annotations

import os
import tempfile
import time

from pyspark.sql import functions as F

from candlewick.plans import stream_jobs as sj
from candlewick.plans.market_jobs import TICK_STORE_LOAD_SQL
from candlewick.plans import strategy_jobs as stj
from candlewick.sources.parts import read_parts, store_part
from candlewick.streaming.crypto import trade_events
from oracle import assert_same, duck


def _land(spark, source: str, table: str, order: str, parts: int) -> tuple[str, list]:
    """Copy a feed table into ``parts`` files under a new folder, one write per
    part in ``order``; returns the folder and a function landing part i."""
    dest = tempfile.mkdtemp(prefix="landed-")
    df = spark.read.parquet(os.path.join(source, f"{table}.parquet"))
    cuts = df.approxQuantile(order, [i / parts for i in range(1, parts)], 0.0)
    edges = [None] + cuts + [None]

    def land(i: int) -> None:
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col(order) > edges[i])
        if edges[i + 1] is not None:
            cond = cond & (F.col(order) <= edges[i + 1])
        df.where(cond).coalesce(1).write.mode("append").parquet(os.path.join(dest, f"{table}.parquet"))
        time.sleep(1.1)

    return dest, land


def _restartable(spark, job, sql, source, table, order, parts=4, **kw):
    dest, land = _land(spark, source, table, order, parts)
    work = tempfile.mkdtemp(prefix="stream-")
    path, ckpt = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    for i in range(parts // 2):
        land(i)
    job(spark, dest, path=path, checkpoint=ckpt, maxFilesPerTrigger=1, **kw)
    for i in range(parts // 2, parts):
        land(i)
    first = job(spark, dest, path=path, checkpoint=ckpt, maxFilesPerTrigger=1, **kw).toPandas()
    assert_same(first, duck(dest, sql))
    again = job(spark, dest, path=path, checkpoint=ckpt, **kw).toPandas()
    assert_same(again, first)


def test_closed_candles_restart(spark, medium):
    _restartable(spark, sj.closed_candle_stream, sj.CLOSED_CANDLE_STREAM_SQL, medium, "candle_messages", "recv_seq")


def test_routed_ticks_restart(spark, medium):
    _restartable(spark, sj.stream_ticks, sj.STREAM_TICKS_SQL, medium, "tick_records", "seq")


def test_tick_store_does_not_depend_on_how_prints_land(spark, odd):
    # Seven files in seq order and two with repeats of earlier records, so that parts are merged once.
    dest, land = _land(spark, odd, "tick_records", "seq", 7)
    records = spark.read.parquet(os.path.join(odd, "tick_records.parquet"))
    work = tempfile.mkdtemp(prefix="stream-")
    path, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    for i in range(7):
        land(i)
        if i in (3, 5):
            landed = spark.read.parquet(os.path.join(dest, "tick_records.parquet")).agg(F.max("seq")).first()[0]
            records.where(f"seq % 5 = 0 and seq <= {landed}").coalesce(1).write.mode("append").parquet(os.path.join(dest, "tick_records.parquet"))
            time.sleep(1.1)
            sj.tick_store_stream(spark, dest, path=path, checkpoint=checkpoint, maxFilesPerTrigger=1)
    found = sj.tick_store_stream(spark, dest, path=path, checkpoint=checkpoint, maxFilesPerTrigger=1)
    assert_same(found.toPandas(), duck(odd, TICK_STORE_LOAD_SQL))
    assert len({f.split("/part=")[0] + f.split("/part=")[1].split("/")[0] for f in found.inputFiles()}) < 8


def test_merged_parts_hold_every_batch_once(spark):
    path = tempfile.mkdtemp(prefix="parts-") + "/t"
    assert read_parts(spark, path, "id long").count() == 0
    for batch in range(70):
        store_part(spark.range(batch, batch + 1).coalesce(1), path, batch)
        if batch in (0, 7, 8, 63, 64):
            store_part(spark.range(batch, batch + 1).coalesce(1), path, batch)  # a replay
            table = read_parts(spark, path, "id long")
            assert sorted(r.id for r in table.collect()) == list(range(batch + 1))
            assert len(table.inputFiles()) <= 8
    assert sorted(r.id for r in read_parts(spark, path, "id long", before=37).collect()) == list(range(37))


def test_nothing_landed_yet(spark, small):
    for job, table in ((sj.closed_candle_stream, "candle_messages"), (sj.stream_ticks, "tick_records"), (sj.top_of_book, "quote_events"), (sj.tick_store_stream, "tick_records")):
        dest = tempfile.mkdtemp(prefix="landed-")
        os.mkdir(os.path.join(dest, f"{table}.parquet"))
        found = job(spark, dest)
        assert found.count() == 0 and found.columns == job(spark, small).columns


def test_top_of_book_restart(spark, medium):
    _restartable(spark, sj.top_of_book, sj.TOP_OF_BOOK_SQL, medium, "quote_events", "seq")


def test_stream_bars_restart(spark, medium):
    _restartable(spark, sj.stream_bars, sj.STREAM_BARS_SQL, medium, "tick_records", "seq", parts=3)


def test_crypto_events_do_not_depend_on_how_candles_land(spark, medium):
    batch = trade_events(stj.closed_candles(spark, medium)).toPandas()
    assert len(batch) > 0
    for order in ("recv_seq", "recv_seq + 300 * (recv_seq % 7 div 6)"):  # in order, and a seventh of the rows late
        messages = spark.read.parquet(f"{medium}/candle_messages.parquet").withColumn("_at", F.expr(order))
        dest = tempfile.mkdtemp(prefix="landed-")
        edges = [float("-inf"), *messages.approxQuantile("_at", [i / 6 for i in range(1, 6)], 0.0), float("inf")]
        for low, high in zip(edges, edges[1:]):
            part = messages.where((F.col("_at") > low) & (F.col("_at") <= high)).drop("_at")
            part.coalesce(1).write.mode("append").parquet(f"{dest}/candle_messages.parquet")
            time.sleep(1.1)
        assert_same(sj.crypto_trade_events(spark, dest, maxFilesPerTrigger=1).toPandas(), batch)
    assert_same(sj.crypto_trade_events(spark, medium).toPandas(), batch)
