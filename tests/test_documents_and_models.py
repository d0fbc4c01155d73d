"""Statement documents against an ElementTree walk; forecasts against NumPy."""

from __future__ import annotations

import datetime as dt
import math
import os
import xml.etree.ElementTree as ET

import duckdb
import numpy as np
import pandas as pd
import pytest

from candlewick.operators import forecast as fc
from candlewick.plans import model_jobs, statement_jobs
from candlewick.sources import statements as stm
from oracle import assert_same


def _walk(docs: pd.DataFrame) -> pd.DataFrame:
    best = {}
    for r in docs.itertuples():
        try:
            root = ET.fromstring(r.xml)
        except ET.ParseError:
            continue
        k = (r.fetched_at, r.doc_id)
        if r.symbol not in best or k > best[r.symbol][0]:
            best[r.symbol] = (k, root)
    rows = []
    for sym, (_, root) in best.items():
        labels = {m.get("coaItem"): m.text for m in root.iter("mapItem")}
        for per in root.find("FinancialStatements").find("AnnualPeriods").findall("FiscalPeriod"):
            for stmt in per.findall("Statement"):
                if stmt.get("Type") not in ("INC", "BAL", "CAS"):
                    continue
                vals = {}
                for li in stmt.findall("lineItem"):
                    try:
                        vals[li.get("coaCode")] = float((li.text or "").strip())
                    except ValueError:
                        vals[li.get("coaCode")] = None
                for code, v in vals.items():
                    rows.append((sym, dt.date.fromisoformat(per.get("EndDate")), stmt.get("Type"), code,
                                 labels.get(code, code), v))
    return pd.DataFrame(rows, columns=stm.LINE_ITEM_COLUMNS)


def test_statement_load_matches_a_tree_walk(spark, small):
    got = statement_jobs.statement_load(spark, small).toPandas()
    docs = duckdb.connect().execute(f"SELECT * FROM '{os.path.join(small, 'statement_docs.parquet')}'").df()
    assert_same(got, _walk(docs))


def test_malformed_document_is_quarantined(spark, small):
    docs = spark.read.parquet(os.path.join(small, "statement_docs.parquet"))
    first = docs.orderBy("doc_id").first()
    # A cut-off copy of a real document, made up for this test, fetched later than the good one.
    cut = spark.createDataFrame(
        [(10_000, first.symbol, first.report_type, first.fetched_at + dt.timedelta(days=1), first.xml[: len(first.xml) // 2])],
        docs.schema,
    )
    good, bad = stm.parse_documents(docs.unionByName(cut))
    assert [r.doc_id for r in bad.collect()] == [10_000]
    latest = stm.latest_documents(good).where(f"symbol = '{first.symbol}'").collect()
    assert latest[0].doc_id != 10_000


def test_statement_pivot_reads_the_latest_years(spark, small):
    items = statement_jobs.statement_load(spark, small).where("statement = 'INC'").toPandas()
    piv = statement_jobs.statement_pivot(spark, small).toPandas()
    for r in piv.sample(20, random_state=1).itertuples():
        mine = items[(items.symbol == r.symbol) & (items.code == r.code)]
        dates = sorted(items[items.symbol == r.symbol].end_date.unique(), reverse=True)
        for i, col in enumerate(["fy0", "fy1", "fy2"]):
            v = mine[mine.end_date == dates[i]].value if i < len(dates) else pd.Series([], dtype=float)
            want = v.iloc[0] if len(v) else None
            got = getattr(r, col)
            assert (want is None or (isinstance(want, float) and math.isnan(want))) == (got is None or math.isnan(got))
            if want is not None and not math.isnan(want):
                assert got == pytest.approx(want)


def test_lag_forecast_is_the_least_squares_fit(spark, small):
    frame = model_jobs._lag_frame(spark, small).toPandas()
    got = model_jobs.lag_forecast(spark, small).toPandas()
    feats = fc.LAG_FEATURES
    for sym, g in frame.groupby("symbol"):
        train, test = g[g.split == "train"], g[g.split == "test"].sort_values("ts")
        x = np.column_stack([np.ones(len(train))] + [train[c].to_numpy(float) for c in feats])
        beta, *_ = np.linalg.lstsq(x, train["close_lead0"].to_numpy(float), rcond=None)
        want = np.column_stack([np.ones(len(test))] + [test[c].to_numpy(float) for c in feats]) @ beta
        mine = got[got.symbol == sym].sort_values("ts").predicted.to_numpy()
        scale = max(1.0, float(np.abs(want).max()))
        assert np.allclose(mine, want, rtol=1e-6, atol=1e-6 * scale)


def test_seasonal_forecast_recovers_a_known_series(spark):
    days = pd.date_range("2021-01-01", periods=900, freq="D")
    t = (days - pd.Timestamp("1970-01-01")).days.to_numpy(float)
    y = 50 + 0.01 * t + 2 * np.sin(2 * np.pi * t / 7) + 3 * np.cos(2 * np.pi * t / 365.25)
    series = spark.createDataFrame(pd.DataFrame({"symbol": "A", "ds": days.date, "close": y}))
    out = fc.seasonal_forecast(series, ["close"], periods=30, history=1095).toPandas()
    future = out[out.actual.isna()].sort_values("ds")
    assert len(future) == 30 and len(out) == 930
    tf = (pd.to_datetime(future.ds) - pd.Timestamp("1970-01-01")).dt.days.to_numpy(float)
    truth = 50 + 0.01 * tf + 2 * np.sin(2 * np.pi * tf / 7) + 3 * np.cos(2 * np.pi * tf / 365.25)
    assert np.allclose(future.pred.to_numpy(), truth, atol=1e-6)
    assert (future.upper >= future.pred).all() and (future.lower <= future.pred).all()


def test_consolidated_statements_hold_every_line_item_and_year(spark, small):
    items = statement_jobs.statement_load(spark, small).collect()
    table = statement_jobs.consolidate_statements(spark, small).collect()
    found = [(r.symbol, r.statement, r.code, r.label, y.end_date, y.value) for r in table for y in r.years]
    assert len({f[4] for f in found if f[0] == found[0][0]}) >= 3
    want = [(r.symbol, r.statement, r.code, r.label, r.end_date, r.value) for r in items]
    assert sorted(map(str, found)) == sorted(map(str, want))


def test_bad_dates_and_times_do_not_stop_a_job(spark):
    from candlewick.sources import klines

    pages = spark.createDataFrame(
        [(1, "A", "1h", None, '[["1e30","1","1","1","1","1"],["0","1","1","1","1","1"]]')],
        "page_id long, symbol string, bar_interval string, fetched_at timestamp, payload string",
    )
    bars, _ = klines.split_pages(pages)
    assert bars.count() == 1



def test_company_ratios_take_no_older_year(spark):
    import datetime as dt

    from candlewick.sources.statements import company_ratios

    old, new = dt.date(2023, 12, 31), dt.date(2024, 12, 31)
    items = [
        ("A", old, "INC", "RVN", 50.0), ("A", new, "INC", "RVN", 60.0), ("A", new, "INC", "NIN", -5.0), ("A", new, "BAL", "TEQ", 20.0),
        ("A", new, "CAS", "NIN", 99.0), ("A", old, "BAL", "TCA", 7.0), ("A", new, "BAL", "TCL", 3.0), ("A", new, "BAL", "TLB", 10.0),
        ("B", new, "BAL", "TEQ", 0.0), ("B", new, "BAL", "TLB", 4.0), ("B", None, "INC", "NIN", 1.0), ("C", None, "INC", "NIN", 1.0),
    ]
    table = spark.createDataFrame(items, "symbol string, end_date date, statement string, code string, value double")
    listings = spark.createDataFrame([("A", 100.0), ("C", 1.0)], "symbol string, market_cap double")
    assert {tuple(r) for r in company_ratios(table, listings).collect()} == {
        ("A", new, 100.0, -20.0, 5.0, -0.25, 60.0 / 50.0 - 1, None, 0.5),
        ("B", new, None, None, None, None, None, None, None),
    }
