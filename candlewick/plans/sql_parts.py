"""Building blocks of the jobs' reference SQL (DuckDB dialect).

The reference SQL states what a job returns in plain, row-by-row terms:
recursive CTEs walk each symbol's bars one row at a time for exponential
means and position state.  It is slow by design and serves as the check of
the Spark jobs, never as their execution path.
"""

from __future__ import annotations


def bars_cte(bar_size: str = "5 mins", what_to_show: str = "TRADES", name: str = "bars") -> str:
    """One bar per (symbol, bar_date), highest seq wins, ts read as UTC, rn from 0 per symbol."""
    return f"""{name} AS (
  SELECT symbol, ts, open, high, low, close, volume,
         CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS BIGINT) AS rn
  FROM (
    SELECT r.symbol,
           coalesce(try_strptime(b.bar_date, '%Y%m%d  %H:%M:%S'), try_strptime(b.bar_date, '%Y%m%d')) AS ts,
           b.open, b.high, b.low, b.close, b.volume
    FROM broker_bars b JOIN bar_requests r ON r.req_id = b.req_id
    WHERE r.bar_size = '{bar_size}' AND r.what_to_show = '{what_to_show}'
    QUALIFY row_number() OVER (PARTITION BY r.symbol, b.bar_date ORDER BY b.seq DESC) = 1
  )
)"""


def inputs_cte(source: str = "bars", name: str = "src", a: int = 20) -> str:
    """Per-bar inputs of the recursive indicators: true range, directional moves,
    gains and losses, and stochastic %K over ``a`` bars."""
    return f"""{name} AS (
  SELECT *,
    CASE WHEN rn = 0 THEN 0.0 WHEN up > down AND up > 0 THEN up ELSE 0.0 END AS plus_dm,
    CASE WHEN rn = 0 THEN 0.0 WHEN down > up AND down > 0 THEN down ELSE 0.0 END AS minus_dm,
    CASE WHEN delta IS NULL THEN NULL ELSE greatest(delta, 0.0) END AS gain,
    CASE WHEN delta IS NULL THEN NULL ELSE greatest(-delta, 0.0) END AS loss,
    CASE WHEN n_lo = {a} AND hh <> ll THEN 100.0 * (close - ll) / (hh - ll) END AS k
  FROM (
    SELECT *,
      CASE WHEN pc IS NULL THEN NULL ELSE greatest(abs(high - low), abs(high - pc), abs(low - pc)) END AS tr,
      high - ph AS up, pl - low AS down, close - pc AS delta
    FROM (
      SELECT *, lag(close) OVER w AS pc, lag(high) OVER w AS ph, lag(low) OVER w AS pl,
        min(low) OVER wa AS ll, max(high) OVER wa AS hh, count(low) OVER wa AS n_lo
      FROM {source}
      WINDOW w AS (PARTITION BY symbol ORDER BY rn),
             wa AS (PARTITION BY symbol ORDER BY rn ROWS BETWEEN {a - 1} PRECEDING AND CURRENT ROW)
    )
  )
)"""


def ewm_cte(name: str, source: str, x: str, alpha: float, min_periods: int) -> str:
    """Adjusted exponential mean of column ``x`` of ``source``, one recursion step per row.

    N = (1-alpha)*N' + x, D = (1-alpha)*D' + 1, a null x adds 0 to both;
    ``{name}_v`` (in the CTE ``{name}_out``) is N/D once ``min_periods``
    non-null values were seen.
    """
    beta = f"CAST('{1.0 - alpha!r}' AS DOUBLE)"
    return f"""{name} AS (
  SELECT symbol, rn, CAST(coalesce({x}, 0) AS DOUBLE) AS n,
         CAST(CASE WHEN {x} IS NULL THEN 0 ELSE 1 END AS DOUBLE) AS d,
         CAST(CASE WHEN {x} IS NULL THEN 0 ELSE 1 END AS BIGINT) AS c
  FROM {source} WHERE rn = 0
  UNION ALL
  SELECT s.symbol, s.rn, {beta} * e.n + CAST(coalesce(s.{x}, 0) AS DOUBLE),
         {beta} * e.d + CAST(CASE WHEN s.{x} IS NULL THEN 0 ELSE 1 END AS DOUBLE),
         e.c + CASE WHEN s.{x} IS NULL THEN 0 ELSE 1 END
  FROM {name} e JOIN {source} s ON s.symbol = e.symbol AND s.rn = e.rn + 1
),
{name}_out AS (SELECT symbol, rn, CASE WHEN c >= {min_periods} THEN n / d END AS {name}_v FROM {name})"""


def macd_ctes(p: str, a: int, b: int, c: int, source: str = "src") -> str:
    """``{p}macd_out(symbol, rn, ma_fast, ma_slow, macd, signal)``."""
    return ",\n".join([
        ewm_cte(f"{p}fast", source, "close", 2.0 / (a + 1), a),
        ewm_cte(f"{p}slow", source, "close", 2.0 / (b + 1), b),
        f"""{p}line AS (
  SELECT f.symbol, f.rn, f.{p}fast_v AS ma_fast, s.{p}slow_v AS ma_slow, f.{p}fast_v - s.{p}slow_v AS macd
  FROM {p}fast_out f JOIN {p}slow_out s USING (symbol, rn)
)""",
        ewm_cte(f"{p}sig", f"{p}line", "macd", 2.0 / (c + 1), c),
        f"""{p}macd_out AS (
  SELECT l.symbol, l.rn, l.ma_fast, l.ma_slow, l.macd, g.{p}sig_v AS signal
  FROM {p}line l JOIN {p}sig_out g USING (symbol, rn)
)""",
    ])


def atr_ctes(n: int = 60, source: str = "src") -> str:
    """``atr_out(symbol, rn, atr)``: EWM of the true range with alpha 1/(n+1)."""
    return ewm_cte("atrx", source, "tr", 1.0 / (n + 1), n) + f""",
atr_out AS (SELECT symbol, rn, atrx_v AS atr FROM atrx_out)"""


def stoch_ctes(b: int = 3, source: str = "src") -> str:
    """``stoch_out(symbol, rn, k, d, stoch_k, stoch_d)``: %K, its span-b EWM %D, and
    b-bar means of %K and of %D (null unless all b values are present)."""
    def mean_of_last(col: str) -> str:
        terms = [f"lag({col}, {j}) OVER w" for j in range(b - 1, 0, -1)] + [col]
        return f"({' + '.join(terms)}) / {b}.0"

    return ewm_cte("std", source, "k", 2.0 / (b + 1), b) + f""",
stoch_out AS (
  SELECT symbol, rn, k, d, {mean_of_last('k')} AS stoch_k, {mean_of_last('d')} AS stoch_d
  FROM (SELECT s.symbol, s.rn, s.k, e.std_v AS d FROM {source} s JOIN std_out e USING (symbol, rn))
  WINDOW w AS (PARTITION BY symbol ORDER BY rn)
)"""


def adx_ctes(n: int = 20, source: str = "src") -> str:
    """``adx_out(symbol, rn, plus_di, minus_di, adx)`` with span-n adjusted EWMs."""
    alpha = 2.0 / (n + 1)
    return ",\n".join([
        ewm_cte("dmp", source, "plus_dm", alpha, n),
        ewm_cte("dmm", source, "minus_dm", alpha, n),
        ewm_cte("dmt", source, "tr", alpha, n),
        """di AS (
  SELECT symbol, rn, plus_di, minus_di,
         CASE WHEN plus_di + minus_di <> 0 THEN 100.0 * abs(plus_di - minus_di) / (plus_di + minus_di) END AS dx
  FROM (
    SELECT p.symbol, p.rn,
           CASE WHEN t.dmt_v <> 0 THEN 100.0 * p.dmp_v / t.dmt_v END AS plus_di,
           CASE WHEN t.dmt_v <> 0 THEN 100.0 * m.dmm_v / t.dmt_v END AS minus_di
    FROM dmp_out p JOIN dmm_out m USING (symbol, rn) JOIN dmt_out t USING (symbol, rn)
  )
)""",
        ewm_cte("adxx", "di", "dx", alpha, n),
        """adx_out AS (SELECT d.symbol, d.rn, d.plus_di, d.minus_di, a.adxx_v AS adx
  FROM di d JOIN adxx_out a USING (symbol, rn))""",
    ])


def macd_stoch_kept_cte(name: str = "kept") -> str:
    """Bars with MACD(12,26,9), ATR(60) and the 3-bar mean of %K, warm-up rows
    dropped, renumbered ``kn`` from 0, with the entry rule and previous values."""
    return f"""{name} AS (
  SELECT *, CAST(row_number() OVER w - 1 AS BIGINT) AS kn,
         coalesce(macd > signal AND stoch > 30 AND stoch > lag(stoch) OVER w, false) AS entry,
         lag(close) OVER w AS prev_close, lag(atr) OVER w AS prev_atr
  FROM (
    SELECT s.symbol, s.ts, s.rn, s.open, s.high, s.low, s.close, m.macd, m.signal, a.atr, k.stoch_k AS stoch
    FROM src s JOIN macd_out m USING (symbol, rn) JOIN atr_out a USING (symbol, rn) JOIN stoch_out k USING (symbol, rn)
    WHERE m.macd IS NOT NULL AND m.signal IS NOT NULL AND a.atr IS NOT NULL AND k.stoch_k IS NOT NULL
  )
  WINDOW w AS (PARTITION BY symbol ORDER BY ts)
)"""


def macd_stoch_prefix() -> str:
    """The CTE chain up to ``kept``, as a ``WITH RECURSIVE`` prefix."""
    return "WITH RECURSIVE " + ",\n".join([
        bars_cte(), inputs_cte(), macd_ctes("", 12, 26, 9), atr_ctes(60), stoch_ctes(3), macd_stoch_kept_cte(),
    ])


def positions_cte(name: str = "pos", source: str = "kept") -> str:
    """Long/flat state walked bar by bar: flat bars earn 0 and enter on the rule;
    long bars exit at the stop (previous close - previous atr) when the low is under it."""
    return f"""{name} AS (
  SELECT symbol, kn, entry AS is_long, CAST(0 AS DOUBLE) AS ret, false AS was_long, CAST(NULL AS DOUBLE) AS stop
  FROM {source} WHERE kn = 0
  UNION ALL
  SELECT k.symbol, k.kn,
    CASE WHEN NOT p.is_long THEN k.entry
         WHEN k.low < k.prev_close - k.prev_atr THEN false ELSE true END,
    CASE WHEN NOT p.is_long THEN CAST(0 AS DOUBLE)
         WHEN k.low < k.prev_close - k.prev_atr THEN (k.prev_close - k.prev_atr) / k.prev_close - 1
         ELSE k.close / k.prev_close - 1 END,
    p.is_long,
    k.prev_close - k.prev_atr
  FROM {name} p JOIN {source} k ON k.symbol = p.symbol AND k.kn = p.kn + 1
)"""


def returns_prefix() -> str:
    """``WITH RECURSIVE`` chain ending in ``rets(symbol, ts, position, ret, close, is_long, was_long, stop)``."""
    return macd_stoch_prefix() + ",\n" + positions_cte() + """,
rets AS (
  SELECT k.symbol, k.ts, CASE WHEN p.is_long THEN 'long' ELSE 'flat' END AS position, p.ret,
         k.close, p.is_long, p.was_long, p.stop, k.kn
  FROM kept k JOIN pos p USING (symbol, kn)
)"""


def equity_ctes(source: str, name: str = "eq") -> str:
    """``{name}_out(symbol, ts, equity, peak, drawdown, drawdown_pct)`` over ``source(symbol, ts, ret)``:
    the growth of one unit multiplied up row by row, and its running peak."""
    return f"""{name}_in AS (
  SELECT symbol, ts, ret, CAST(row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS BIGINT) AS i FROM {source}
),
{name} AS (
  SELECT symbol, i, CAST(1 + ret AS DOUBLE) AS equity FROM {name}_in WHERE i = 0
  UNION ALL
  SELECT s.symbol, s.i, CASE WHEN s.ret IS NULL THEN e.equity WHEN e.equity IS NULL THEN 1 + s.ret
                             ELSE e.equity * (1 + s.ret) END
  FROM {name} e JOIN {name}_in s ON s.symbol = e.symbol AND s.i = e.i + 1
),
{name}_out AS (
  SELECT symbol, ts, equity, peak, peak - equity AS drawdown, CASE WHEN peak <> 0 THEN (peak - equity) / peak END AS drawdown_pct
  FROM (
    SELECT s.symbol, s.ts, e.equity,
           max(e.equity) OVER (PARTITION BY s.symbol ORDER BY s.i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM {name}_in s JOIN {name} e USING (symbol, i)
  )
)"""


def trend_fired_sql() -> str:
    """Bars where the trend rule fires: MACD(9,21,6) above its signal, the 3-bar mean
    of %D below 80, and both it and ADX(20) rising over three kept bars."""
    return "WITH RECURSIVE " + ",\n".join([
        bars_cte(), inputs_cte(), macd_ctes("t", 9, 21, 6), stoch_ctes(3), adx_ctes(20), atr_ctes(60),
    ]) + """,
tkept AS (
  SELECT s.symbol, s.ts, s.close, s.low, a.atr, m.macd, m.signal, k.stoch_d AS stoch, x.adx
  FROM src s JOIN tmacd_out m USING (symbol, rn) JOIN stoch_out k USING (symbol, rn)
       JOIN adx_out x USING (symbol, rn) JOIN atr_out a USING (symbol, rn)
  WHERE m.macd IS NOT NULL AND m.signal IS NOT NULL AND k.stoch_d IS NOT NULL AND x.adx IS NOT NULL
        AND a.atr IS NOT NULL
)
SELECT symbol, ts, close, low, atr FROM (
  SELECT *, lag(stoch, 1) OVER w AS s1, lag(stoch, 2) OVER w AS s2, lag(adx, 1) OVER w AS a1, lag(adx, 2) OVER w AS a2
  FROM tkept WINDOW w AS (PARTITION BY symbol ORDER BY ts)
) WHERE macd > signal AND stoch < 80 AND stoch > s1 AND s1 > s2 AND adx > a1 AND a1 > a2
"""
