"""Fundamental statement jobs: documents to a stored line-item table, and statement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlewick.plans.common import tables
from candlewick.session import fresh_path
from candlewick.sources import statements as stm


def statement_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Parse statement documents, quarantine malformed ones, keep each symbol's
    latest well-formed document and store its annual line items, partitioned
    by statement type; returns the stored table."""
    (docs,) = tables(spark, folder, "statement_docs")
    good, bad = stm.parse_documents(docs)
    items = stm.line_items(stm.latest_documents(good))
    path = path or fresh_path(spark, "statements")
    bad.write.mode("overwrite").parquet(f"{path}/quarantine")
    items.write.mode("overwrite").partitionBy("statement").parquet(f"{path}/line_items")
    return spark.read.parquet(f"{path}/line_items").select(*stm.LINE_ITEM_COLUMNS)


def statement_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """The income statement of each symbol: line items by its three latest fiscal year ends."""
    return stm.statement_table(statement_load(spark, folder), "INC", years=3)


def company_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """What does each company cost and owe, measured by its latest annual statements?"""
    (listings,) = tables(spark, folder, "listings")
    return stm.company_ratios(statement_load(spark, folder), listings)


def consolidate_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Income, balance and cash-flow line items of every symbol in one labelled table, with every fiscal year."""
    return stm.all_years(statement_load(spark, folder))
