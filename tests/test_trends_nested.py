"""Confidence bands of trend lines and the comparison of nested growth models."""

import numpy as np
import pytest

from eyeflow.operators import stats
from eyeflow.plans import growth


def test_trend_band_of_a_line_worked_out_by_hand(spark):
    rows = [("a", 1, 2.0), ("a", 2, 4.0), ("a", 3, 5.0), ("a", 4, 4.0), ("a", 5, 5.0), ("a", None, 9.0),
            ("two", 1, 1.0), ("two", 2, 3.0), ("flat", 7, 1.0), ("flat", 7, 2.0), ("flat", 7, 4.0)]
    out = {(r["g"], r["x"]): r for r in
           stats.trend_bands(spark.createDataFrame(rows, "g string, x int, y double"), "y", "x", ["g"]).collect()}
    assert len(out) == 8
    mid = out["a", 3]  # slope 0.6, residual variance 0.8, t quantile 3.182446 with 3 df
    assert (mid["n"], mid["fit"]) == (5, pytest.approx(4.0))
    assert mid["ci_high"] - mid["fit"] == pytest.approx(3.182446 * 0.4, abs=1e-5)
    assert out["a", 5]["fit"] - out["a", 5]["ci_low"] == pytest.approx(3.182446 * np.sqrt(0.8 * 0.6), abs=1e-5)
    assert out["two", 2]["fit"] == pytest.approx(3.0) and out["two", 2]["ci_low"] is None
    assert out["flat", 7]["fit"] is None and out["flat", 7]["ci_high"] is None
