"""Bar CSV files round-trip exactly and prune by symbol folder."""

from __future__ import annotations

import os
import tempfile

from candlewick.plans import market_jobs
from candlewick.sources.bar_files import read_bar_csv
from oracle import assert_same


def test_round_trip_is_exact(spark, small):
    path = os.path.join(tempfile.mkdtemp(prefix="bars-"), "csv")
    got = market_jobs.bar_csv_export(spark, small, path=path).toPandas()
    want = market_jobs.hourly_klines(spark, small).select("symbol", "ts", "open", "high", "low", "close", "volume")
    assert_same(got, want.toPandas(), digits=17)
    one = got.symbol.iloc[0]
    pruned = read_bar_csv(spark, path, symbols=[one])
    assert "PartitionFilters: [isnotnull(symbol" in pruned._jdf.queryExecution().executedPlan().toString()
    assert set(pruned.toPandas().symbol) == {one}


def test_kline_backfill_merges_with_an_earlier_table(spark, small):
    from pyspark.sql import functions as F

    from oracle import duck

    root = tempfile.mkdtemp(prefix="pages-")
    pages = spark.read.parquet(os.path.join(small, "kline_pages.parquet"))
    cut = pages.agg(F.expr("percentile_approx(page_id, 0.5)")).first()[0]
    for name, cond in (("first", F.col("page_id") <= cut), ("second", F.col("page_id") > cut)):
        pages.where(cond).write.parquet(os.path.join(root, name, "kline_pages.parquet"))
    first = os.path.join(root, "table1")
    market_jobs.kline_backfill(spark, os.path.join(root, "first"), path=first)
    merged = market_jobs.kline_backfill(
        spark, os.path.join(root, "second"), path=os.path.join(root, "table2"), existing=first
    ).toPandas()
    assert_same(merged, duck(small, market_jobs.KLINE_BACKFILL_SQL))
