"""Fundamental statement documents: XML to long, labelled line items.

A document holds a code-to-label map, annual and interim fiscal periods, and
per period statements (INC, BAL, CAS) of coded line items.  Parsing is
``from_xml`` with a declared schema, so each document is parsed once inside
its task; malformed documents land in the corrupt-record column and are
quarantined instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.expressions import text_to_double

STATEMENT_TYPES = ["INC", "BAL", "CAS"]

# The parts of a statement document that the line-item table reads.
DOCUMENT_SCHEMA = """
FinancialStatements STRUCT<
  COAMap: STRUCT<mapItem: ARRAY<STRUCT<_coaItem: STRING, _statementType: STRING, _VALUE: STRING>>>,
  AnnualPeriods: STRUCT<FiscalPeriod: ARRAY<STRUCT<_Type: STRING, _EndDate: STRING,
    Statement: ARRAY<STRUCT<_Type: STRING, lineItem: ARRAY<STRUCT<_coaCode: STRING, _VALUE: STRING>>>>>>>>,
_corrupt STRING
"""

LINE_ITEM_COLUMNS = ["symbol", "end_date", "statement", "code", "label", "value"]


def parse_documents(statement_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (parsed documents, quarantined documents).

    Parsed rows keep ``doc_id, symbol, fetched_at`` and the struct ``doc``.
    """
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    parsed = statement_docs.select(
        "doc_id", "symbol", "report_type", "fetched_at", "xml", F.from_xml("xml", DOCUMENT_SCHEMA, opts).alias("doc")
    )
    broken = F.col("doc").isNull() | F.col("doc._corrupt").isNotNull()
    bad = parsed.where(broken).select("doc_id", "symbol", "report_type", "fetched_at", "xml")
    good = parsed.where(~broken).select("doc_id", "symbol", "fetched_at", "doc")
    return good, bad


def latest_documents(parsed: DataFrame) -> DataFrame:
    """Per symbol the well-formed document fetched last (ties: higher doc id)."""
    pick = F.max_by(F.struct("doc_id", "doc"), F.struct("fetched_at", "doc_id")).alias("_d")
    return parsed.groupBy("symbol").agg(pick).select("symbol", "_d.doc_id", "_d.doc")


def line_items(documents: DataFrame) -> DataFrame:
    """Long line items ``symbol, end_date, statement, code, label, value`` of annual periods.

    A code repeated inside one statement of one period keeps its last
    occurrence in document order; labels come from the same document's map
    (the last mapping of a code wins), else the code stands for itself.
    """
    fs = F.col("doc.FinancialStatements")
    periods = documents.select(
        "symbol", "doc_id", F.posexplode_outer(fs.getField("AnnualPeriods").getField("FiscalPeriod")).alias("p_pos", "p")
    ).where(F.col("p").isNotNull())
    stmts = periods.select(
        "symbol", "doc_id", "p_pos", F.col("p._EndDate").try_cast("date").alias("end_date"),
        F.posexplode(F.col("p.Statement")).alias("s_pos", "s"),
    ).where(F.col("s._Type").isin(STATEMENT_TYPES))
    items = stmts.select(
        "symbol", "doc_id", "end_date", F.col("s._Type").alias("statement"), "p_pos", "s_pos",
        F.posexplode(F.col("s.lineItem")).alias("i_pos", "li"),
    ).select(
        "symbol", "doc_id", "end_date", "statement", F.col("li._coaCode").alias("code"),
        text_to_double(F.col("li._VALUE")).alias("value"), F.struct("p_pos", "s_pos", "i_pos").alias("_order"),
    )
    kept = items.groupBy("symbol", "doc_id", "end_date", "statement", "code").agg(
        F.max_by("value", "_order").alias("value")
    )
    labels = documents.select(
        "symbol", "doc_id", F.posexplode(fs.getField("COAMap").getField("mapItem")).alias("m_pos", "m")
    ).groupBy("symbol", "doc_id", F.col("m._coaItem").alias("code")).agg(F.max_by("m._VALUE", "m_pos").alias("label"))
    out = kept.join(labels, ["symbol", "doc_id", "code"], "left")
    return out.select(
        "symbol", "end_date", "statement", "code", F.coalesce("label", "code").alias("label"), "value"
    )


RATIO_ITEMS = {"RVN": "INC", "NIN": "INC", "TCA": "BAL", "TCL": "BAL", "TLB": "BAL", "TEQ": "BAL"}  # code: statement


def company_ratios(items: DataFrame, listings: DataFrame) -> DataFrame:
    """Valuation and balance ratios of each company at its latest fiscal year end.

    A ratio without one of its values, or with a divisor of 0, is null; an older year never
    fills in.  Growth compares revenue with that of the year end before.
    """
    item = lambda code, statement: F.max(F.when((F.col("code") == code) & (F.col("statement") == statement), F.col("value"))).alias(code)
    years = items.where("end_date is not null").groupBy("symbol", "end_date").agg(*[item(c, s) for c, s in RATIO_ITEMS.items()])
    before = F.lag("RVN").over(Window.partitionBy("symbol").orderBy("end_date")).alias("before")
    columns = ["end_date", *RATIO_ITEMS, "before"]
    latest = years.select("*", before).groupBy("symbol").agg(F.max_by(F.struct(*columns), "end_date").alias("y")).select("symbol", "y.*")
    return latest.join(listings.select("symbol", "market_cap"), "symbol", "left").select(
        "symbol", "end_date", "market_cap",
        F.try_divide("market_cap", "NIN").alias("pe_ratio"), F.try_divide("market_cap", "TEQ").alias("price_to_book"),
        F.try_divide("NIN", "TEQ").alias("return_on_equity"), (F.try_divide("RVN", "before") - 1).alias("revenue_growth"),
        F.try_divide("TCA", "TCL").alias("current_ratio"), F.try_divide("TLB", "TEQ").alias("debt_to_equity"),
    )


def all_years(line_items_df: DataFrame) -> DataFrame:
    """One row per line item of every statement, with ``years``: (end_date, value) of each fiscal year, latest first."""
    years = F.sort_array(F.collect_list(F.struct("end_date", "value")), asc=False)
    return line_items_df.groupBy("symbol", "statement", "code", "label").agg(years.alias("years"))


def statement_table(line_items_df: DataFrame, statement: str = "INC", years: int = 3) -> DataFrame:
    """One statement per symbol, its line items by fiscal year end: ``fy0`` the latest, ``fy1`` the one before...

    A symbol has a handful of end dates, so the ranking aggregate is small.
    """
    rows = line_items_df.where(F.col("statement") == statement)
    dates = rows.select("symbol", "end_date").distinct()
    ranked = dates.withColumn("_fy", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("end_date").desc())) - 1)
    ranked = ranked.where(F.col("_fy") < years)
    joined = rows.join(ranked, ["symbol", "end_date"], "left")
    aggs = [F.max(F.when(F.col("_fy") == i, F.col("value"))).alias(f"fy{i}") for i in range(years)]
    return joined.groupBy("symbol", "code", "label").agg(*aggs)
