"""Statistics against NumPy closed forms and dense likelihoods."""

import math

import numpy as np
from pyspark.sql import functions as F

from eyeflow.operators import reliability, stats


def test_one_sample_and_paired_t(spark):
    xs = [0.61, 0.72, 0.55, 0.8, 0.66, None]
    df = spark.createDataFrame([("A", x) for x in xs], "g string, v double")
    r = stats.one_sample_t(df, "v", ["g"], 0.5).first()
    a = np.array([x for x in xs if x is not None])
    t = (a.mean() - 0.5) / (a.std(ddof=1) / math.sqrt(len(a)))
    assert r["n"] == 5 and abs(r["t"] - t) < 1e-12 and r["df"] == 4
    assert abs(r["ci_low"] - (a.mean() - 2.7764451052 * a.std(ddof=1) / math.sqrt(5))) < 1e-8
    rows = [("c1", "Mixed", 0.7), ("c1", "Single", 0.6), ("c2", "Mixed", 0.5), ("c2", "Single", 0.55),
            ("c3", "Mixed", 0.9), ("c3", "Single", 0.6), ("c4", "Mixed", 0.8)]
    p = stats.paired_t(spark.createDataFrame(rows, "id string, c string, v double"), "id", "c", "v",
                       "Mixed", "Single").first()
    d = np.array([0.1, -0.05, 0.3])
    assert p["n"] == 3 and abs(p["mean_diff"] - d.mean()) < 1e-12


def test_one_value_gives_null_statistics(spark):
    df = spark.createDataFrame([("A", 0.7)], "g string, v double")
    r = stats.one_sample_t(df, "v", ["g"], 0.5).first()
    assert r["mean"] == 0.7 and r["sd"] is None and r["t"] is None and r["p_value"] is None


def test_ols_and_anova_against_numpy(spark):
    rng = np.random.default_rng(3)
    n = 60
    a = rng.integers(0, 2, n)
    b = rng.integers(0, 2, n)
    y = 0.5 + 0.2 * a - 0.1 * b + 0.3 * a * b + rng.normal(0, 0.1, n)
    df = spark.createDataFrame([(float(y[i]), "Single" if a[i] else "Mixed", "non" if b[i] else "dom")
                                for i in range(n)], "y double, tt string, dom string")
    single = (F.col("tt") == "Single").cast("double")
    non = (F.col("dom") == "non").cast("double")
    res = {r["term"]: r for r in stats.ols(df, "y", [("(Intercept)", F.lit(1.0)), ("tt", single), ("dom", non),
                                                    ("tt:dom", single * non)]).collect()}
    X = np.column_stack([np.ones(n), a, b, a * b])
    beta, rss, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert abs(res["tt:dom"]["estimate"] - beta[3]) < 1e-10
    an = {r["term"]: r for r in stats.sequential_anova(df, "y", [("tt", [single]), ("dom", [non]),
                                                                ("tt:dom", [single * non])]).collect()}
    rss0 = ((y - y.mean()) ** 2).sum()
    X1 = X[:, :2]
    rss1 = ((y - X1 @ np.linalg.lstsq(X1, y, rcond=None)[0]) ** 2).sum()
    assert abs(an["tt"]["sum_sq"] - (rss0 - rss1)) < 1e-10
    assert an["Residuals"]["df"] == n - 4


def _dense_ml_deviance(y, X, Z, groups, theta):
    n = len(y)
    V = np.eye(n)
    for g in np.unique(groups):
        idx = np.where(groups == g)[0]
        Zg = Z[idx] * theta
        V[np.ix_(idx, idx)] += Zg @ Zg.T
    Vi = np.linalg.inv(V)
    beta = np.linalg.solve(X.T @ Vi @ X, X.T @ Vi @ y)
    r = y - X @ beta
    s2 = r @ Vi @ r / n
    _, ld = np.linalg.slogdet(V)
    return ld + n * np.log(2 * np.pi * s2) + n, beta


def _dense_reml(y, groups, items, ta, tc):
    n = len(y)
    gi = {g: i for i, g in enumerate(sorted(set(groups)))}
    ii = {g: i for i, g in enumerate(sorted(set(items)))}
    Za = np.zeros((n, len(gi)))
    Zc = np.zeros((n, len(ii)))
    for r in range(n):
        Za[r, gi[groups[r]]] = 1
        Zc[r, ii[items[r]]] = 1
    V = np.eye(n) + ta ** 2 * Za @ Za.T + tc ** 2 * Zc @ Zc.T
    X = np.ones((n, 1))
    Vi = np.linalg.inv(V)
    XtViX = X.T @ Vi @ X
    beta = np.linalg.solve(XtViX, X.T @ Vi @ y)
    r = y - X @ beta
    s2 = r @ Vi @ r / (n - 1)
    return np.linalg.slogdet(V)[1] + np.linalg.slogdet(XtViX)[1] + (n - 1) * (1 + np.log(2 * np.pi * s2))


def test_icc_reml_matches_dense_criterion(spark):
    rng = np.random.default_rng(5)
    rows = []
    for p in range(15):
        a = rng.normal(0, 0.15)
        for j in range(6):
            if rng.random() < 0.2:
                continue
            rows.append((f"p{p}", f"Single_{j + 1}", float(0.6 + a + 0.05 * j + rng.normal(0, 0.1))))
    cells = spark.createDataFrame(rows, "id string, slot string, value double")
    st = reliability.reduce_cells(cells, "id", "slot", "value")
    y = np.array([r[2] for r in rows])
    groups = [r[0] for r in rows]
    items = [r[1] for r in rows]
    for ta, tc in ((0.5, 0.3), (1.2, 0.0)):
        assert abs(reliability._reml_dev(st, ta, tc)[0] - _dense_reml(y, groups, items, ta, tc)) < 1e-8
    res = reliability.fit_icc(st)
    assert res["N"] == 15 and res["k"] == 6 and 0 < res["icc"] < 1


def test_icc_of_a_very_long_recording_keeps_its_sums_small(spark):
    rng = np.random.default_rng(6)
    slots = {"p0": 60, "p1": 20} | {f"p{p}": 5 for p in range(2, 12)}
    rows = [(p, f"Single_{j}", float(0.6 + 0.02 * int(p[1:]) + rng.normal(0, 0.1)))
            for p, last in slots.items() for j in range(last) if p == "p0" or rng.random() < 0.8]
    st = reliability.reduce_cells(spark.createDataFrame(rows, "id string, slot string, value double"), "id", "slot", "value")
    groups, items, y = zip(*rows)
    for ta, tc in ((0.5, 0.3), (1.2, 0.7), (0.4, 0.0)):
        assert abs(reliability._reml_dev(st, ta, tc)[0] - _dense_reml(np.array(y), groups, items, ta, tc)) < 1e-8
    assert st["N"] == 12 and st["k"] == 60
    # Five slots that many share, those of two children and those of one.
    assert max(len(sums) for sums in st["by_n"].values()) <= 9
