"""Sequential recurrences over one series, with state carried between calls.

These are the only loops in the library: an exponential mean and Wilder's
seeded smoothing cannot be written as Spark window functions.  Each function
takes a NumPy array of one symbol's next rows and the state left by the
previous call, and returns the outputs and the new state.  NaN stands for a
missing value.
"""

from __future__ import annotations

import math

import numpy as np


def ewm_adjusted(x: np.ndarray, alpha: float, min_periods: int, state=None):
    """Adjusted exponential mean.

    N[t] = (1-alpha)*N[t-1] + x[t] and D[t] = (1-alpha)*D[t-1] + 1, where a
    missing x adds 0 to both; the output is N/D once ``min_periods`` present
    values have been seen.  State is (N, D, count, last mean).
    """
    beta = 1.0 - alpha
    n, d, cnt, last = state if state is not None else (0.0, 0.0, 0, math.nan)
    out = np.full(len(x), np.nan)
    for i, v in enumerate(x.tolist()):
        n = beta * n
        d = beta * d
        if v == v:
            n = n + v
            d = d + 1.0
            cnt += 1
        if d > 0:
            last = n / d
        # With alpha = 1 a missing value leaves no weight: the mean stays put.
        if cnt >= min_periods and cnt > 0:
            out[i] = last
    return out, (n, d, cnt, last)


def wilder_seeded(x: np.ndarray, n: int, state=None):
    """Wilder smoothing seeded by a plain mean.

    Row 0 of a series carries no value.  At row n the output is the mean of
    rows 1..n; afterwards out = ((n-1)*prev + x)/n.  State is
    (rows seen, seed sum, previous output).
    """
    rows, seed, prev = state if state is not None else (0, 0.0, math.nan)
    out = np.full(len(x), np.nan)
    for i, v in enumerate(x.tolist()):
        if rows >= 1 and rows <= n:
            seed += v if v == v else math.nan
        if rows == n:
            prev = seed / n
        elif rows > n:
            prev = ((n - 1) * prev + v) / n
        if rows >= n:
            out[i] = prev
        rows += 1
    return out, (rows, seed, prev)
