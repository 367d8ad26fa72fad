"""Tail probabilities and quantiles of the t, F and chi-square distributions
as Spark Columns.

They call the special functions of Apache Commons Math, which ships with
Spark, through ``reflect``; so p-values are computed on the executors next
to the aggregates they come from, with no Python worker.  Quantiles invert
the distribution function by bisection inside one ``aggregate`` fold.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_BETA = "org.apache.commons.math3.special.Beta"
_GAMMA = "org.apache.commons.math3.special.Gamma"


def _c(x) -> Column:
    """A Column as given, a column name, or a literal number."""
    if isinstance(x, Column):
        return x
    return F.col(x) if isinstance(x, str) else F.lit(x)


def _d(x) -> Column:
    return _c(x).cast("double")


def regularized_beta(x, a, b) -> Column:
    """I_x(a, b)."""
    x, a, b = _d(x), _d(a), _d(b)
    val = F.reflect(F.lit(_BETA), F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when(x.isNotNull() & a.isNotNull() & b.isNotNull() & ~F.isnan(x), val)


def regularized_gamma_q(a, x) -> Column:
    """Q(a, x), the upper regularized incomplete gamma function."""
    a, x = _d(a), _d(x)
    val = F.reflect(F.lit(_GAMMA), F.lit("regularizedGammaQ"), a, x).cast("double")
    return F.when(a.isNotNull() & x.isNotNull() & ~F.isnan(x), val)


def t_two_sided_p(t, df) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t, df = _d(t), _d(df)
    return F.when(df > 0, regularized_beta(df / (df + t * t), df / 2, F.lit(0.5)))


def t_cdf(x, df) -> Column:
    x, df = _d(x), _d(df)
    tail = 0.5 * regularized_beta(df / (df + x * x), df / 2, F.lit(0.5))
    return F.when(x >= 0, 1 - tail).otherwise(tail)


def f_upper_p(f, d1, d2) -> Column:
    """P(F >= f) for the F distribution with (d1, d2) degrees of freedom."""
    f, d1, d2 = _d(f), _d(d1), _d(d2)
    return F.when((d1 > 0) & (d2 > 0) & (f >= 0),
                  regularized_beta(d2 / (d2 + d1 * f), d2 / 2, d1 / 2))


def f_cdf(x, d1, d2) -> Column:
    x, d1, d2 = _d(x), _d(d1), _d(d2)
    return regularized_beta(d1 * x / (d1 * x + d2), d1 / 2, d2 / 2)


def chi2_upper_p(x, df) -> Column:
    """P(X >= x) for chi-square with ``df`` degrees of freedom."""
    x, df = _d(x), _d(df)
    return F.when((df > 0) & (x >= 0), regularized_gamma_q(df / 2, x / 2))


def _bisect(cdf, p: Column, lo: float, hi: float, steps: int = 64) -> Column:
    init = F.struct(F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"))

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2
        below = cdf(mid) < p
        return F.struct(F.when(below, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(below, acc["hi"]).otherwise(mid).alias("hi"))

    res = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), init, step)
    return (res["lo"] + res["hi"]) / 2


def t_quantile(p, df) -> Column:
    """Quantile of Student's t, for 0.5 <= p < 1 (use symmetry below 0.5)."""
    p, df = _d(p), _d(df)
    q = _bisect(lambda m: t_cdf(m, df), p, 0.0, 1.0e7, steps=80)
    return F.when((df > 0) & p.isNotNull(), q)


def f_quantile(p, d1, d2) -> Column:
    """Quantile of the F distribution with (d1, d2) degrees of freedom."""
    p, d1, d2 = _d(p), _d(d1), _d(d2)
    q = _bisect(lambda m: f_cdf(m, d1, d2), p, 0.0, 1.0e7, steps=80)
    return F.when((d1 > 0) & (d2 > 0) & p.isNotNull(), q)
