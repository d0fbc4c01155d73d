"""Universe and screens: market-cap ranking, movers, gainers, scans and symbol filters.

Ties always break on symbol.  Global top-k uses ``orderBy().limit()``
(planned as a per-partition top-k merged once), never an unpartitioned
window over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Markers of leveraged exchange tokens.
LEVERAGED_MARKERS = ["UP", "DOWN"]


def _ranked(top: DataFrame, *order) -> DataFrame:
    # ``top`` is already cut to k rows, so this window sees at most k rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_market_cap(listings: DataFrame, n: int = 250) -> DataFrame:
    """The n largest listings by market cap (ties by symbol), ranked 1..n."""
    order = [F.col("market_cap").desc(), F.col("symbol").asc()]
    top = listings.where(F.col("market_cap").isNotNull()).select("symbol", "market_cap").orderBy(*order).limit(n)
    return _ranked(top, *order)


def _latest_day(bars: DataFrame) -> DataFrame:
    day = bars.withColumn("day", F.to_date("ts"))
    last = day.agg(F.max("day").alias("day"))
    return day.join(last, "day")


def screen_movers(daily: DataFrame, universe: DataFrame, num_extract: int = 20) -> DataFrame:
    """Of the universe's bars on the latest day: the 3e most traded, then the
    int(e/2) lowest and highest changes among them, as distinct symbols."""
    day = _latest_day(daily).join(universe.select("symbol"), "symbol", "left_semi")
    day = day.withColumn("change", (F.try_divide(F.col("close"), F.col("open")) - 1) * 100).where(F.col("change").isNotNull())
    active = day.orderBy(F.col("volume").desc(), "symbol").limit(3 * num_extract)
    half = int(num_extract / 2)
    losers = active.orderBy(F.col("change").asc(), "symbol").limit(half).select("symbol")
    gainers = active.orderBy(F.col("change").desc(), "symbol").limit(half).select("symbol")
    return losers.union(gainers).distinct()


def screen_gainers(daily: DataFrame, universe: DataFrame, num_extract: int = 40, min_change: float = 0.1) -> DataFrame:
    """Universe symbols up more than ``min_change`` percent on the latest day,
    most traded first, keeping ``num_extract``."""
    day = _latest_day(daily).join(universe.select("symbol"), "symbol", "left_semi")
    day = day.withColumn("change", (F.try_divide(F.col("close"), F.col("open")) - 1) * 100)
    up = day.where(F.col("change") > min_change)
    order = [F.col("volume").desc(), F.col("symbol").asc()]
    top = up.select("symbol", "change", "volume").orderBy(*order).limit(num_extract)
    return _ranked(top, *order)


def _on_latest_date(days: DataFrame) -> DataFrame:
    """The rows of the latest date that any symbol has."""
    newest = days.groupBy("symbol").agg(F.max_by(F.struct(*days.columns), "date").alias("row")).select("row.*")
    return newest.where(F.col("date") == newest.select(F.max("date")).scalar())


def market_scan(
    summary: DataFrame,
    listings: DataFrame | None = None,
    min_price: float | None = 5.0,
    min_volume: int | None = 10000,
    min_market_cap: float | None = None,
    n: int = 25,
) -> DataFrame:
    """Percent-gain scan on the latest trade date of a daily summary, after price,
    volume and optional market-cap filters; top n by gain (ties by symbol)."""
    last = summary.agg(F.max("date").alias("date"))
    day = summary.join(last, "date")
    if min_price is not None:
        day = day.where(F.col("close") >= min_price)
    if min_volume is not None:
        day = day.where(F.col("volume") >= min_volume)
    if min_market_cap is not None and listings is not None:
        day = day.join(listings.where(F.col("market_cap") >= min_market_cap).select("symbol"), "symbol", "left_semi")
    day = day.withColumn("gain", (F.try_divide(F.col("close"), F.col("open")) - 1) * 100).where(F.col("gain").isNotNull())
    order = [F.col("gain").desc(), F.col("symbol").asc()]
    top = day.select("symbol", "gain", "close", "volume").orderBy(*order).limit(n)
    return _ranked(top, *order)


def scan_board(
    ticks: DataFrame, listings: DataFrame, min_price: float = 5.0, min_volume: int = 10000, n: int = 25
) -> DataFrame:
    """The first ``n`` symbols of every ranking on the latest trade date: ``scan``, ``rank``, ``symbol``, ``value``.

    One summary per symbol and day serves all rankings.  A symbol takes part with at least
    ``min_price`` as its close and ``min_volume`` traded; one without a value is
    left out of that ranking only.
    """
    order = F.struct("ts", "seq")
    days = ticks.groupBy("symbol", F.to_date("ts").alias("date")).agg(
        F.min_by("price", order).alias("open"), F.max_by("price", order).alias("close"),
        F.max("price").alias("high"), F.min("price").alias("low"), F.sum("size").alias("volume"),
        F.sum(F.col("price") * F.col("size")).alias("traded"), F.count(F.lit(1)).alias("trades"),
    )
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date")).alias("previous")
    day = _on_latest_date(days.select("*", before)).where((F.col("close") >= min_price) & (F.col("volume") >= min_volume))
    day = day.join(listings.select("symbol", "market_cap"), "symbol", "left")

    gain = (F.try_divide("close", "open") - 1) * 100
    gap = (F.try_divide("open", "previous") - 1) * 100
    scans = [
        ("TOP_PERC_GAIN", gain, 1), ("TOP_PERC_LOSE", gain, -1),
        ("MOST_ACTIVE", F.col("volume"), 1), ("MOST_ACTIVE_USD", F.col("traded"), 1),
        ("HIGH_OPEN_GAP", gap, 1), ("LOW_OPEN_GAP", gap, -1),
        ("TOP_PRICE_RANGE", F.col("high") - F.col("low"), 1), ("TOP_TRADE_COUNT", F.col("trades"), 1),
        ("MARKET_CAP_USD_DESC", F.col("market_cap"), 1), ("MARKET_CAP_USD_ASC", F.col("market_cap"), -1),
    ]
    entry = lambda scan, value, sign: F.struct(
        F.lit(scan).alias("scan"), value.cast("double").alias("value"), (value * sign).cast("double").alias("score")
    )
    board = day.select("symbol", F.inline(F.array(*[entry(*scan) for scan in scans]))).where("value is not null")
    rank = F.row_number().over(Window.partitionBy("scan").orderBy(F.desc("score"), "symbol")).cast("int")
    return board.withColumn("rank", rank).where(F.col("rank") <= n).select("scan", "rank", "symbol", "value")


def build_instruments(listings: DataFrame) -> DataFrame:
    """Instrument rows: stocks default to STK / USD / ISLAND; ``AAA/BBB`` pairs
    become symbol AAA, currency BBB, CASH on IDEALPRO."""
    sym = F.col("symbol")
    is_pair = sym.rlike(r"^[^/]+/[^/]+$")
    parts = F.split(sym, "/")
    return listings.select(
        sym.alias("listing_symbol"),
        F.when(is_pair, parts.getItem(0)).otherwise(sym).alias("symbol"),
        F.when(is_pair, F.lit("CASH")).otherwise(F.coalesce("sec_type", F.lit("STK"))).alias("sec_type"),
        F.when(is_pair, parts.getItem(1)).otherwise(F.coalesce("currency", F.lit("USD"))).alias("currency"),
        F.when(is_pair, F.lit("IDEALPRO")).otherwise(F.coalesce("primary_exchange", F.lit("ISLAND"))).alias("exchange"),
    )


def filter_markets(symbols: DataFrame, markets: list[str] | None) -> DataFrame:
    """(symbol, market) for every market string the symbol contains; all symbols with a null market when none are given.

    The markets are a parameter list, so matching is a column expression on
    each symbol row (the list filtered by ``contains``, then exploded): no join.
    """
    if not markets:
        return symbols.select("symbol", F.lit(None).cast("string").alias("market"))
    listed = F.array(*[F.lit(m) for m in markets])
    matched = F.filter(listed, lambda m: F.col("symbol").contains(m))
    return symbols.select("symbol", F.explode(matched).alias("market"))


def exclude_leveraged(symbols: DataFrame, markers: list[str] = LEVERAGED_MARKERS) -> DataFrame:
    """Symbols containing none of the markers anywhere (so ``SUPERUSDT`` goes too)."""
    cond = F.lit(False)
    for m in markers:
        cond = cond | F.col("symbol").contains(m)
    return symbols.where(~cond)


def backfill_windows(symbols: DataFrame, start: str, end: str) -> DataFrame:
    """One request range per symbol and day, both end dates included:
    ``[day 00:00:00, day 23:59:59]`` in epoch milliseconds."""
    days = F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("INTERVAL 1 DAY")))
    out = symbols.select("symbol", days.alias("day"))
    start_ms = F.unix_millis(F.to_timestamp(F.col("day")))
    return out.select("symbol", "day", start_ms.alias("start_ms"), (start_ms + 86_399_000).alias("end_ms"))


def surge_flags(bars: DataFrame, windows=(1, 2, 4), threshold: float = 0.5) -> DataFrame:
    """Whether close or volume rose by more than ``threshold`` within each symbol's last w bars.

    A rise from zero to a positive value counts as infinite; zero to zero is
    no change.  Previous values come from the full series.
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    wd = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    out = bars.withColumn("_rn", F.row_number().over(wd))
    flags = []
    for c in ("close", "volume"):
        prev = F.lag(c).over(w)
        change = (
            F.when(prev.isNull() | F.col(c).isNull(), F.lit(None).cast("double"))
            .when(prev == 0, F.when(F.col(c) > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
            .otherwise(F.col(c) / prev - 1)
        )
        out = out.withColumn(f"_{c}_chg", change)
        for n in windows:
            flags.append(
                F.coalesce(F.max(F.when(F.col("_rn") <= n, F.col(f"_{c}_chg"))) > threshold, F.lit(False)).alias(f"{c}_{n}")
            )
    return out.groupBy("symbol").agg(*flags)


def label_encode(df: DataFrame, column: str, key: str = "symbol") -> DataFrame:
    """Codes 0..k-1 for the distinct non-null values in code-point order; null stays null.

    The distinct values form a small dimension; ranking them needs a single
    ordered window over k rows only.
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    codes = values.withColumn(f"{column}_code", (F.row_number().over(Window.orderBy(column)) - 1).cast("int"))
    return df.select(key, column).join(codes, column, "left").select(key, column, f"{column}_code")
