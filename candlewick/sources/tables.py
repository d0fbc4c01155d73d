"""Declared schemas of the raw feeds and a reader for a folder of tables.

Every source is read with an explicit schema; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "listings": (
        "symbol string, company string, sector string, market_cap double, "
        "sec_type string, currency string, primary_exchange string"
    ),
    "tick_records": (
        "symbol string, seq bigint, tick_type int, epoch_s bigint, price double, size bigint, "
        "bid double, ask double, bid_size bigint, ask_size bigint, mask int, "
        "exchange string, conditions string"
    ),
    "quote_events": (
        "symbol string, ts timestamp, seq bigint, tick_type int, value double, text string"
    ),
    "candle_messages": "recv_seq bigint, recv_ts timestamp, payload string",
    "kline_pages": (
        "page_id bigint, symbol string, bar_interval string, start_ms bigint, end_ms bigint, "
        "fetched_at timestamp, payload string"
    ),
    "bar_requests": (
        "req_id bigint, symbol string, sec_type string, currency string, exchange string, "
        "end_time string, duration string, bar_size string, what_to_show string, use_rth int"
    ),
    "broker_bars": (
        "req_id bigint, seq bigint, bar_date string, open double, high double, low double, "
        "close double, volume bigint, wap double, bar_count int"
    ),
    "order_events": (
        "seq bigint, feed string, perm_id bigint, client_id int, order_id bigint, account string, "
        "symbol string, sec_type string, exchange string, action string, order_type string, "
        "total_qty double, lmt_price double, aux_price double, status string, filled double, "
        "remaining double, avg_fill_price double"
    ),
    "position_events": (
        "seq bigint, account string, symbol string, sec_type string, currency string, "
        "position double, avg_cost double"
    ),
    "account_values": (
        "seq bigint, req_id bigint, account string, tag string, value string, currency string"
    ),
    "execution_reports": (
        "seq bigint, report string, exec_id string, ts timestamp, account string, client_id int, "
        "order_id bigint, perm_id bigint, symbol string, sec_type string, exchange string, "
        "side string, shares double, price double, cum_qty double, avg_price double, "
        "commission double, commission_currency string, realized_pnl double"
    ),
    "depth_updates": (
        "symbol string, seq bigint, req_id bigint, ts timestamp, side int, position int, "
        "market_maker string, operation int, price double, size bigint"
    ),
    "portfolio_updates": (
        "seq bigint, ts timestamp, account string, symbol string, sec_type string, currency string, "
        "position double, market_price double, market_value double, average_cost double, "
        "unrealized_pnl double, realized_pnl double"
    ),
    "option_contracts": (
        "con_id bigint, symbol string, expiry string, strike double, option_right string, "
        "multiplier string, exchange string, currency string"
    ),
    "option_greeks": (
        "seq bigint, con_id bigint, ts timestamp, tick_type int, price double, implied_vol double, delta double, "
        "opt_price double, pv_dividend double, gamma double, vega double, theta double, und_price double"
    ),
    "statement_docs": (
        "doc_id bigint, symbol string, report_type string, fetched_at timestamp, xml string"
    ),
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one feed table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, path: str, name: str, **options) -> DataFrame:
    """Read landed files of one feed as a stream.

    ``path`` is a folder of Parquet files or a glob.  A single file is read
    through a one-file glob, since the file source expects a folder.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        path = path[:-1] + "[t]"
    reader = spark.readStream.schema(schema_of(name))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(path)
