import math

from pyspark.sql import functions as F

from eyeflow.config import PanelSpec
from eyeflow.operators import gaze

SPEC = PanelSpec(participant="p", trial="tr", condition="cond", time="t", lost="lost",
                 aois=(("target_look", "hit"), ("distractor_look", "miss")))


def _trial(p, tr, cond, n_lost, n=96, n_hit=None):
    rows = []
    n_hit = (n - n_lost) // 2 if n_hit is None else n_hit
    for i in range(n):
        lost = i < n_lost
        hit = (not lost) and (i - n_lost) < n_hit
        rows.append((p, f"{p}_{tr}", cond, 400 + i * 16, lost, hit, (not lost) and not hit))
    return rows


def test_trackloss_limit_and_required_trials(spark):
    rows = (_trial("a", 1, "Single", 45) + _trial("a", 2, "Single", 46) + _trial("a", 3, "Single", 0)
            + _trial("a", 4, "Mixed", 0) + _trial("a", 5, "Mixed", 10)
            + _trial("b", 1, "Single", 0) + _trial("b", 2, "Single", 0) + _trial("b", 3, "Mixed", 0))
    df = spark.createDataFrame(rows, "p string, tr string, cond string, t long, lost boolean, hit boolean, "
                                     "miss boolean")
    win = gaze.in_window(df, SPEC, 400, 2000)
    trials = gaze.trial_loss(win, SPEC, 0.469)
    usable = {r["tr"]: r["usable"] for r in trials.collect()}
    assert usable["a_1"] and not usable["a_2"]
    counts = {(r["p"], r["cond"]): r["trial_n"] for r in gaze.usable_counts(trials, SPEC).collect()}
    assert counts == {("a", "Single"): 2, ("a", "Mixed"): 2}


def test_window_is_half_open(spark):
    df = spark.createDataFrame([(t,) for t in (399, 400, 1999, 2000)], "t long")
    assert [r[0] for r in gaze.in_window(df, SPEC, 400, 2000).collect()] == [400, 1999]


def test_proportion_transforms(spark):
    rows = [("k1", 48, 96), ("k2", 96, 96), ("k3", 0, 6), ("k4", 0, 0), ("k5", 1, 46)]
    agg = spark.createDataFrame(rows, "k string, SamplesInAOI long, SamplesTotal long").withColumn(
        "AOI", F.lit("target_look"))
    got = {r["k"]: r for r in gaze.aoi_measures(agg).collect()}
    assert abs(got["k2"]["Elog"] - math.log(193)) < 1e-12
    assert abs(got["k1"]["Weights"] - 24.25) < 1e-12
    assert abs(got["k3"]["Elog"] + math.log(13)) < 1e-12
    assert got["k4"]["Prop"] is None and got["k4"]["Elog"] is None and got["k4"]["LogitAdjusted"] is None
    e = (1 / 46) / 2
    assert abs(got["k3"]["LogitAdjusted"] - math.log(e / (1 - e))) < 1e-12
    assert abs(got["k2"]["ArcSin"] - math.pi / 2) < 1e-12


def test_orthogonal_basis_is_orthonormal():
    import numpy as np
    rows = gaze.orthogonal_basis(list(range(400, 2000, 100)), 7)
    M = np.array([r[1:] for r in rows], dtype=float)
    assert np.allclose(M.T @ M, np.eye(7), atol=1e-10)
    assert np.allclose(M.sum(axis=0), 0, atol=1e-10)
    assert abs(M[:, 0].max() - 0.406745) < 1e-6
