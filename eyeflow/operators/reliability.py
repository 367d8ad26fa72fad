"""ICC(3,k) reliability from a crossed participant x item random-effects
model fitted by restricted maximum likelihood on incomplete data.

value = mu + a_participant + c_item + e.  Items seen by exactly the same
participants form a set: only their mean meets the rest of the model, and what
is left varies on its own.  One very long recording has thousands of items that
nobody else has, and all of these are one set.  Participants are eliminated
analytically: each contributes through its number of observations and the sets
that it holds.  So Spark reduces the cells to a few sums for each pair of sets,
and the REML criterion in (theta_a, theta_c) is optimised on those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def reduce_cells(cells: DataFrame, participant: str, item: str, value: str) -> dict:
    """Sufficient statistics of the crossed model; each participant has an item once at most."""
    d = cells.select(F.col(participant).alias("p"), F.col(item).alias("i"), F.col(value).cast("double").alias("y"))
    d = d.filter("p is not null and i is not null and y is not null")
    # 128 bits that depend on all participants of an item, in no order, stand for their set.
    held_by = F.struct(*[F.bit_xor(F.xxhash64(F.lit(salt), "p")).alias(f"h{salt}") for salt in (0, 1)])
    items = d.groupBy("i").agg(held_by.alias("held_by"), F.count(F.lit(1)).alias("m"), F.sum("y").alias("sy"))
    sets = items.groupBy("held_by").agg(F.first("m").alias("m"), F.count(F.lit(1)).alias("q"), F.sum("sy").alias("sy"),
                                        F.var_pop("sy").alias("spread")).collect()
    at = {tuple(r["held_by"]): i for i, r in enumerate(sets)}
    m, q, sy, spread = (np.array([r[name] for r in sets], float) for name in ("m", "q", "sy", "spread"))
    s = len(sets)
    per = (d.join(items.select("i", "held_by"), "i").groupBy("p", "held_by").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"))
            .groupBy("p").agg(F.sum("n").alias("n"), F.sum("sy").alias("sy"), F.collect_list("held_by").alias("sets")))
    pairs = per.select("n", "sy", "sets", F.explode("sets").alias("one")).select("n", "sy", "one", F.explode("sets").alias("other"))
    by_n = {}
    for r in pairs.groupBy("n", "one", "other").agg(F.count(F.lit(1)).alias("both"), F.sum("sy").alias("sy")).collect():
        one, other = at[tuple(r["one"])], at[tuple(r["other"])]
        sums = by_n.setdefault(r["n"], np.zeros((s + 2, s + 2)))
        sums[one, other] = r["both"] * np.sqrt(q[one] * q[other])
        if one == other:
            sums[one, s] = sums[s, one] = r["both"] * r["n"] * np.sqrt(q[one])
            sums[one, s + 1] = sums[s + 1, one] = r["sy"] * np.sqrt(q[one])
    participants = 0
    for r in per.groupBy("n").agg(F.count(F.lit(1)).alias("N"), F.sum("sy").alias("sy"), F.sum(F.col("sy") ** 2).alias("syy")).collect():
        participants += r["N"]
        by_n[r["n"]][s:, s:] = [[r["N"] * r["n"] ** 2, r["n"] * r["sy"]], [r["n"] * r["sy"], r["syy"]]]
    syy = d.agg(F.sum(F.col("y") * F.col("y"))).first()[0]
    return {"k": int(q.sum()), "N": participants, "n": int(m @ q), "sy": float(sy.sum()), "syy": float(syy or 0.0), "by_n": by_n,
            "held": m, "size": q, "sy_set": sy, "within": q * spread}


def _reml_dev(st: dict, ta: float, tc: float):
    n, held, size = st["n"], st["held"], st["size"]
    p = 1
    # Global W'W for columns [tc * mean direction of each set, 1, y].
    s = len(size)
    WW = np.zeros((s + 2, s + 2))
    WW[:s, :s] = np.diag(held) * tc * tc
    WW[:s, s] = WW[s, :s] = held * np.sqrt(size) * tc
    WW[:s, s + 1] = WW[s + 1, :s] = st["sy_set"] / np.sqrt(size) * tc
    WW[s, s] = n
    WW[s, s + 1] = WW[s + 1, s] = st["sy"]
    # Differences between the items of a set touch neither participants nor the mean.
    own = 1.0 + tc * tc * held
    WW[s + 1, s + 1] = st["syy"] - tc * tc * (st["within"] / own).sum()
    logdet = ((size - 1) * np.log(own)).sum()
    scale = np.concatenate([np.full(s, tc), [1.0, 1.0]])
    B = WW
    for ni, Mx in st["by_n"].items():
        Ai = ta * ta * ni + 1.0
        # number of participants with this n is Mx[s, s] / ni^2
        logdet += Mx[s, s] / (ni * ni) * np.log(Ai)
        B = B - (ta * ta / Ai) * (scale[:, None] * Mx * scale[None, :])
    Bcc = B[:s, :s] + np.eye(s)
    sign, ld = np.linalg.slogdet(Bcc)
    logdet += ld
    Bc = B[:s, s:]
    M = B[s:, s:] - Bc.T @ np.linalg.solve(Bcc, Bc)
    Mxx, Mxy, Myy = M[:p, :p], M[:p, p], M[p, p]
    beta = np.linalg.solve(Mxx, Mxy)
    r2 = max(Myy - Mxy @ beta, 1e-300)
    sign2, ldx = np.linalg.slogdet(Mxx)
    dev = logdet + ldx + (n - p) * (1 + np.log(2 * np.pi * r2 / (n - p)))
    return dev, r2 / (n - p)


def fit_icc(st: dict) -> dict:
    """REML variance components and ICC(3,k) = 1 - 1/F with
    F = (k var_p + var_e) / var_e."""
    k, n, N = st["k"], st["n"], st["N"]
    if N < 2 or k < 2 or n <= 2:
        return {"N": N, "k": k, "var_p": None, "var_e": None, "icc": None, "F": None}

    def f(x):
        return _reml_dev(st, abs(x[0]), abs(x[1]))[0]

    # Nelder-Mead on (theta_a, theta_c) >= 0 (the criterion is even in each).
    x = np.array([1.0, 1.0])
    simplex = [x, x + np.array([0.5, 0]), x + np.array([0, 0.5])]
    vals = [f(v) for v in simplex]
    for _ in range(2000):
        order = np.argsort(vals)
        simplex = [simplex[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) < 1e-13 * (1 + abs(vals[0])) and \
                max(np.linalg.norm(v - simplex[0]) for v in simplex) < 1e-10:
            break
        c = (simplex[0] + simplex[1]) / 2
        xr = c + (c - simplex[2])
        fr = f(xr)
        if fr < vals[0]:
            xe = c + 2 * (c - simplex[2])
            fe = f(xe)
            simplex[2], vals[2] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[1]:
            simplex[2], vals[2] = xr, fr
        else:
            xc = c + 0.5 * (simplex[2] - c)
            fc = f(xc)
            if fc < vals[2]:
                simplex[2], vals[2] = xc, fc
            else:
                simplex = [simplex[0]] + [simplex[0] + 0.5 * (v - simplex[0]) for v in simplex[1:]]
                vals = [vals[0]] + [f(v) for v in simplex[1:]]
    best = simplex[int(np.argmin(vals))]
    ta, tc = abs(best[0]), abs(best[1])
    _, s2 = _reml_dev(st, ta, tc)
    var_p = ta * ta * s2
    var_e = s2
    Fv = (k * var_p + var_e) / var_e
    return {"N": N, "k": k, "var_p": float(var_p), "var_e": float(var_e), "icc": float(1 - 1 / Fv), "F": float(Fv)}
