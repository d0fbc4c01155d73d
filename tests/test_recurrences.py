"""The per-series recurrences against pandas and hand-computed cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.functions.recurrences import ewm_adjusted, wilder_seeded

values = st.lists(st.one_of(st.none(), st.floats(-1e3, 1e3, allow_nan=False)), min_size=1, max_size=60)


@settings(max_examples=60, deadline=None)
@given(values, st.integers(1, 30), st.integers(1, 10))
def test_ewm_matches_pandas_adjusted_mean(xs, span, min_periods):
    x = np.array([np.nan if v is None else v for v in xs], dtype=float)
    ours, _ = ewm_adjusted(x, 2.0 / (span + 1), min_periods)
    ref = pd.Series(x).ewm(span=span, adjust=True, ignore_na=False, min_periods=min_periods).mean().to_numpy()
    assert np.allclose(ours, ref, rtol=1e-9, atol=1e-9, equal_nan=True)


@settings(max_examples=30, deadline=None)
@given(values, st.integers(1, 50))
def test_ewm_state_carries_across_chunks(xs, cut):
    x = np.array([np.nan if v is None else v for v in xs], dtype=float)
    whole, _ = ewm_adjusted(x, 0.2, 3)
    cut = min(cut, len(x))
    a, state = ewm_adjusted(x[:cut], 0.2, 3)
    b, _ = ewm_adjusted(x[cut:], 0.2, 3, state)
    assert np.allclose(np.concatenate([a, b]), whole, equal_nan=True)


def test_wilder_seed_is_mean_of_rows_one_to_n():
    gains = np.array([np.nan, 1.0, 2.0, 3.0, 4.0])
    out, _ = wilder_seeded(gains, 3)
    assert math.isnan(out[0]) and math.isnan(out[1]) and math.isnan(out[2])
    assert out[3] == 2.0
    assert out[4] == (2 * 2.0 + 4.0) / 3
