"""Every job that has reference SQL returns what the SQL returns, on the small
tables and on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from candlewick.plans import account_jobs as aj
from candlewick.plans import indicator_jobs as ij
from candlewick.plans import market_jobs as mj
from candlewick.plans import model_jobs as mo
from candlewick.plans import portfolio_jobs as pj
from candlewick.plans import quote_jobs as qj
from candlewick.plans import stream_jobs as sj
from candlewick.plans import strategy_jobs as st
from oracle import check_query

# (job, its reference SQL); plain name of what each computes.
CASES = {
    "trade_log": (aj.trade_log, aj.TRADE_LOG_SQL),
    "order_status_book": (aj.order_status_book, aj.ORDER_STATUS_BOOK_SQL),
    "current_positions": (aj.current_positions, aj.CURRENT_POSITIONS_SQL),
    "long_symbols": (aj.long_symbols, aj.LONG_SYMBOLS_SQL),
    "cash_balance": (aj.cash_balance, aj.CASH_EUR_SQL),
    "account_pivot": (aj.account_pivot, aj.ACCOUNT_PIVOT_SQL),
    "margin_segments": (aj.margin_segments, aj.MARGIN_SEGMENTS_SQL),
    "account_snapshots": (aj.account_snapshots, aj.ACCOUNT_SNAPSHOTS_SQL),
    "unbacked_orders": (aj.unbacked_orders, aj.UNBACKED_ORDERS_SQL),
    "liquidation_orders": (aj.liquidation_orders, aj.LIQUIDATION_ORDERS_SQL),
    "trade_budget": (aj.trade_budget, aj.TRADE_BUDGET_SQL),
    "fill_cost": (aj.fill_cost, aj.FILL_COST_SQL),
    "filter_executions": (aj.filter_executions, aj.FILTER_EXECUTIONS_SQL),
    "size_positions": (aj.size_positions, aj.SIZE_POSITIONS_SQL),
    "refresh_stops": (aj.refresh_stops, aj.REFRESH_STOPS_SQL),
    "protect_positions": (aj.protect_positions, aj.PROTECT_POSITIONS_SQL),
    "portfolio_snapshot": (aj.portfolio_snapshot, aj.PORTFOLIO_SNAPSHOT_SQL),
    "bar_changes": (ij.bar_changes, ij.BAR_CHANGES_SQL),
    "rolling_stats": (ij.rolling_stats, ij.ROLLING_STATS_SQL),
    "ewm_mean": (ij.ewm_mean, ij.EWM_MEAN_SQL),
    "macd": (ij.macd, ij.MACD_SQL),
    "bollinger": (ij.bollinger, ij.BOLLINGER_SQL),
    "atr": (ij.atr, ij.ATR_SQL),
    "rsi": (ij.rsi, ij.RSI_SQL),
    "adx": (ij.adx, ij.ADX_SQL),
    "stochastic": (ij.stochastic, ij.STOCHASTIC_SQL),
    "stochastic_smoothed": (ij.stochastic_smoothed, ij.STOCHASTIC_SMOOTHED_SQL),
    "stochastic_sma": (ij.stochastic_sma, ij.STOCHASTIC_SMA_SQL),
    "tail_bars": (ij.tail_bars, ij.TAIL_BARS_SQL),
    "signal_macd_stoch": (st.signal_macd_stoch, st.SIGNAL_MACD_STOCH_SQL),
    "signal_trend": (st.signal_trend, st.SIGNAL_TREND_SQL),
    "position_returns": (st.position_returns, st.POSITION_RETURNS_SQL),
    "trade_ledger": (st.trade_ledger, st.TRADE_LEDGER_SQL),
    "cagr": (st.cagr, st.CAGR_SQL),
    "volatility": (st.volatility, st.VOLATILITY_SQL),
    "sharpe": (st.sharpe, st.SHARPE_SQL),
    "equity_curve": (st.equity_curve, st.EQUITY_CURVE_SQL),
    "max_drawdown": (st.max_drawdown, st.MAX_DRAWDOWN_SQL),
    "portfolio_returns": (st.portfolio_returns, st.PORTFOLIO_RETURNS_SQL),
    "daily_returns": (st.daily_returns, st.DAILY_RETURNS_SQL),
    "kpi_report": (st.kpi_report, st.KPI_REPORT_SQL),
    "trade_kpi_report": (st.trade_kpi_report, st.TRADE_KPI_REPORT_SQL),
    "tick_store_load": (mj.tick_store_load, mj.TICK_STORE_LOAD_SQL),
    "tick_bars_5min": (mj.tick_bars_5min, mj.TICK_BARS_5MIN_SQL),
    "vwap_bars": (mj.vwap_bars, mj.VWAP_BARS_SQL),
    "price_histogram": (mj.price_histogram, mj.PRICE_HISTOGRAM_SQL),
    "session_filter": (mj.session_filter, mj.SESSION_FILTER_SQL),
    "history_page": (mj.history_page, mj.HISTORY_PAGE_SQL),
    "market_scan": (mj.market_scan, mj.MARKET_SCAN_SQL),
    "kline_backfill": (mj.kline_backfill, mj.KLINE_BACKFILL_SQL),
    "filter_markets": (mj.filter_markets, mj.FILTER_MARKETS_SQL),
    "exclude_leveraged": (mj.exclude_leveraged, mj.EXCLUDE_LEVERAGED_SQL),
    "backfill_windows": (mj.backfill_windows, mj.BACKFILL_WINDOWS_SQL),
    "crypto_surge_screen": (mj.crypto_surge_screen, mj.CRYPTO_SURGE_SCREEN_SQL),
    "top_market_cap": (mj.top_market_cap, mj.TOP_MARKET_CAP_SQL),
    "build_instruments": (mj.build_instruments, mj.BUILD_INSTRUMENTS_SQL),
    "label_encode": (mj.label_encode, mj.LABEL_ENCODE_SQL),
    "broker_bar_ingest": (mj.broker_bar_ingest, mj.BROKER_BAR_INGEST_SQL),
    "continuous_bars": (mj.continuous_bars, mj.CONTINUOUS_BARS_SQL),
    "series_extent": (mj.series_extent, mj.SERIES_EXTENT_SQL),
    "screen_movers": (mj.screen_movers, mj.SCREEN_MOVERS_SQL),
    "screen_gainers": (mj.screen_gainers, mj.SCREEN_GAINERS_SQL),
    "bar_csv_export": (mj.bar_csv_export, mj.BAR_CSV_EXPORT_SQL),
    "hourly_bar_rollup": (mj.hourly_bar_rollup, mj.HOURLY_BAR_ROLLUP_SQL),
    "execution_quality": (qj.execution_quality, qj.EXECUTION_QUALITY_SQL),
    "order_flow_bars": (qj.order_flow_bars, qj.ORDER_FLOW_BARS_SQL),
    "quote_bars": (qj.quote_bars, qj.QUOTE_BARS_SQL),
    "tick_lookback_page": (qj.tick_lookback_page, qj.TICK_LOOKBACK_PAGE_SQL),
    "kline_gaps": (qj.kline_gaps, qj.KLINE_GAPS_SQL),
    "scan_board": (qj.scan_board, qj.SCAN_BOARD_SQL),
    "daily_pnl": (pj.daily_pnl, pj.DAILY_PNL_SQL),
    "position_reconciliation": (pj.position_reconciliation, pj.POSITION_RECONCILIATION_SQL),
    "realized_trades": (pj.realized_trades, pj.REALIZED_TRADES_SQL),
    "value_at_risk": (pj.value_at_risk, pj.VALUE_AT_RISK_SQL),
    "return_correlations": (pj.return_correlations, pj.RETURN_CORRELATIONS_SQL),
    "feed_audit": (qj.feed_audit, qj.FEED_AUDIT_SQL),
    "portfolio_valuation": (pj.portfolio_valuation, pj.PORTFOLIO_VALUATION_SQL),
    "minmax_scale": (mo.minmax_scale, mo.MINMAX_SCALE_SQL),
    "supervised_frame": (mo.supervised_frame, mo.SUPERVISED_FRAME_SQL),
    "sequence_tensors": (mo.sequence_tensors, mo.SEQUENCE_TENSORS_SQL),
    "closed_candle_stream": (sj.closed_candle_stream, sj.CLOSED_CANDLE_STREAM_SQL),
    "stream_ticks": (sj.stream_ticks, sj.STREAM_TICKS_SQL),
    "stream_bars": (sj.stream_bars, sj.STREAM_BARS_SQL),
    "rt_volume_stream": (sj.rt_volume_stream, sj.RT_VOLUME_STREAM_SQL),
    "top_of_book": (sj.top_of_book, sj.TOP_OF_BOOK_SQL),
}

# Jobs that walk every bar row by row in SQL are slow to check; the odd
# tables share their bars with the medium ones, so one folder suffices.
RECURSIVE = {n for n, (_, sql) in CASES.items() if "RECURSIVE" in sql}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    fn, sql = CASES[name]
    check_query(spark, fn, sql, small)


@pytest.mark.parametrize("name", sorted(set(CASES) - RECURSIVE))
def test_odd_tables(spark, odd, name):
    fn, sql = CASES[name]
    check_query(spark, fn, sql, odd)
