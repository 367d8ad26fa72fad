"""Grouped statistics computed from aggregates.

Each test reduces the data on Spark to a few moments per group (count, mean,
variance, or a Gram matrix of a small design) in one aggregation; test
statistics, p-values and intervals are then column expressions on those
aggregated rows (p-values via the JVM special functions in
``functions.distributions``).  Linear models collect only their p x p Gram
matrix, whose size is fixed by the design, not by the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eyeflow.functions import distributions as D


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def one_sample_t(df: DataFrame, value: str, by: list, mu: float = 0.0, conf: float = 0.95) -> DataFrame:
    """Two-sided one-sample t-test of ``value`` against ``mu`` per group:
    n, mean, sd, t, df, p_value, ci_low, ci_high.  Statistics after the mean
    are null with fewer than two values."""
    g = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"))
    return t_from_moments(g, "n", "mean", "sd", mu, conf)


def t_from_moments(g: DataFrame, n: str, mean: str, sd: str, mu: float = 0.0, conf: float = 0.95) -> DataFrame:
    ok = F.col(n) >= 2
    se = F.when(ok, F.col(sd) / F.sqrt(F.col(n).cast("double")))
    g = g.withColumn("sd", F.when(ok, F.col(sd))) if sd == "sd" else g
    g = g.withColumn("_se", se)
    g = g.withColumn("t", F.try_divide(F.col(mean) - F.lit(mu), F.col("_se")))
    g = g.withColumn("df", F.when(ok, F.col(n) - 1).cast("long"))
    g = g.withColumn("p_value", D.t_two_sided_p("t", "df"))
    q = D.t_quantile(F.lit(0.5 + conf / 2), F.col("df"))
    g = g.withColumn("_half", q * F.col("_se"))
    g = g.withColumn("ci_low", F.col(mean) - F.col("_half")).withColumn("ci_high", F.col(mean) + F.col("_half"))
    return g.drop("_se", "_half")


def paired_differences(df: DataFrame, id_col: str, condition: str, value: str, first: str, second: str,
                       by: list = ()) -> DataFrame:
    """Pair each id's ``first`` and ``second`` condition values (ids lacking a
    non-null value in either are dropped) and return ``diff = first - second``."""
    p = (df.filter(F.col(value).isNotNull() & F.col(condition).isin(first, second))
           .groupBy(*by, id_col)
           .agg(F.avg(F.when(F.col(condition) == first, F.col(value))).alias("_a"),
                F.avg(F.when(F.col(condition) == second, F.col(value))).alias("_b")))
    return p.filter(F.col("_a").isNotNull() & F.col("_b").isNotNull()) \
            .select(*by, id_col, (F.col("_a") - F.col("_b")).alias("diff"))


def paired_t(df: DataFrame, id_col: str, condition: str, value: str, first: str, second: str,
             by: list = (), conf: float = 0.95) -> DataFrame:
    """Paired t-test of ``first - second`` per group: n, mean_diff, sd_diff,
    t, df, p_value, ci_low, ci_high."""
    d = paired_differences(df, id_col, condition, value, first, second, by)
    g = d.groupBy(*by).agg(F.count("diff").alias("n"), F.avg("diff").alias("mean_diff"),
                           F.stddev_samp("diff").alias("sd_diff"))
    g = g.withColumn("sd_diff", F.when(F.col("n") >= 2, F.col("sd_diff")))
    return t_from_moments(g, "n", "mean_diff", "sd_diff", 0.0, conf)


def welch_t(df: DataFrame, value: str, group: str, g1: str, g2: str, by: list = ()) -> DataFrame:
    """Two-sample t-test with unequal variances (Welch), group ``g1`` minus
    ``g2``: n1, n2, mean1, mean2, t, df, p_value.  Null statistics when a group
    has fewer than two values."""
    v = F.col(value)
    in1, in2 = F.col(group) == g1, F.col(group) == g2
    g = df.filter(v.isNotNull()).groupBy(*by).agg(
        F.count(F.when(in1, v)).alias("n1"), F.count(F.when(in2, v)).alias("n2"),
        F.avg(F.when(in1, v)).alias("mean1"), F.avg(F.when(in2, v)).alias("mean2"),
        F.var_samp(F.when(in1, v)).alias("_v1"), F.var_samp(F.when(in2, v)).alias("_v2"))
    ok = (F.col("n1") >= 2) & (F.col("n2") >= 2)
    a = F.col("_v1") / F.col("n1")
    b = F.col("_v2") / F.col("n2")
    g = g.withColumn("t", F.when(ok, F.try_divide(F.col("mean1") - F.col("mean2"), F.sqrt(a + b))))
    g = g.withColumn("df", F.when(ok, F.try_divide((a + b) * (a + b),
                                                   a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1))))
    g = g.withColumn("p_value", D.t_two_sided_p("t", "df"))
    return g.drop("_v1", "_v2").withColumn("n1", F.col("n1").cast("long")).withColumn("n2", F.col("n2").cast("long"))


def describe(df: DataFrame, value: str, by: list) -> DataFrame:
    """n, mean, sample sd (null below two values), min and max per group."""
    g = df.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    return g.withColumn("sd", F.when(F.col("n") >= 2, F.col("sd")))


def with_overall(df: DataFrame, key: str, label: str = "all") -> DataFrame:
    """Stack a copy of the rows with ``key`` set to ``label``, for summaries
    over all groups as well as per group."""
    return df.unionByName(df.withColumn(key, F.lit(label)))


# --------------------------------------------------------------------------------------------------
# Linear models from a Gram matrix

def gram_matrix(df: DataFrame, y: str, terms: list) -> tuple:
    """One aggregation: n, X'X, X'y, y'y and sum(y) over complete rows.

    ``terms`` is a list of (name, Column) design columns (include an
    intercept column yourself).  The result is p x p, fixed by the design.
    """
    cols = [c for _, c in terms]
    complete = F.col(y).isNotNull()
    for c in cols:
        complete = complete & c.isNotNull()
    d = df.filter(complete).select(F.col(y).cast("double").alias("_y"),
                                   *[c.cast("double").alias(f"_x{i}") for i, c in enumerate(cols)])
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("_y") * F.col("_y")).alias("yy"), F.sum("_y").alias("sy")]
    for i in range(p):
        aggs.append(F.sum(F.col(f"_x{i}") * F.col("_y")).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"xx{i}_{j}"))
    r = d.agg(*aggs).collect()[0]
    n = int(r["n"])
    XX = np.zeros((p, p))
    Xy = np.zeros(p)
    for i in range(p):
        Xy[i] = r[f"xy{i}"] or 0.0
        for j in range(i, p):
            XX[i, j] = XX[j, i] = r[f"xx{i}_{j}"] or 0.0
    return n, XX, Xy, float(r["yy"] or 0.0), float(r["sy"] or 0.0)


def _estimable(XX: np.ndarray, tol: float = 1e-9) -> list:
    """Columns kept in order, dropping each column that is a linear
    combination of the ones kept before it (as R's ``lm`` does)."""
    keep = []
    for j in range(XX.shape[0]):
        if XX[j, j] <= 0:
            continue
        if keep:
            K = np.array(keep)
            G = XX[np.ix_(K, K)]
            g = XX[K, j]
            resid = XX[j, j] - g @ np.linalg.solve(G, g)
        else:
            resid = XX[j, j]
        if resid > tol * XX[j, j]:
            keep.append(j)
    return keep


def _rss(XX, Xy, yy, cols):
    if not cols:
        return yy
    K = np.array(cols)
    b = np.linalg.solve(XX[np.ix_(K, K)], Xy[K])
    return yy - b @ Xy[K]


def ols(df: DataFrame, y: str, terms: list) -> DataFrame:
    """Least squares with an intercept among ``terms``: one row per term with
    estimate, std_error, t and two-sided p_value (null for terms that cannot
    be estimated), plus r_squared, f_stat and f_p_value of the whole model."""
    spark = df.sparkSession
    n, XX, Xy, yy, sy = gram_matrix(df, y, terms)
    keep = _estimable(XX)
    rows = []
    r = len(keep)
    est = {}
    if r > 0 and n > r:
        K = np.array(keep)
        inv = np.linalg.inv(XX[np.ix_(K, K)])
        b = inv @ Xy[K]
        rss = max(yy - b @ Xy[K], 0.0)
        s2 = rss / (n - r)
        se = np.sqrt(np.maximum(np.diag(inv) * s2, 0.0))
        for k, j in enumerate(keep):
            est[j] = (float(b[k]), float(se[k]))
        tss = yy - sy * sy / n
        r2 = float(1 - rss / tss) if tss > 0 else None
        fstat = float(((tss - rss) / (r - 1)) / s2) if (r > 1 and s2 > 0) else None
        dfr = n - r
    else:
        r2 = fstat = None
        dfr = None
    for j, (name, _) in enumerate(terms):
        e = est.get(j)
        rows.append((j + 1, name, e[0] if e else None, e[1] if e else None, float(dfr) if dfr else None,
                     float(r - 1) if r > 1 else None, r2, fstat))
    schema = ("position int, term string, estimate double, std_error double, _dfr double, _dfm double, "
              "r_squared double, f_stat double")
    out = spark.createDataFrame(rows, schema)
    out = out.withColumn("t", F.try_divide(F.col("estimate"), F.col("std_error")))
    out = out.withColumn("p_value", D.t_two_sided_p("t", "_dfr"))
    out = out.withColumn("f_p_value", D.f_upper_p("f_stat", "_dfm", "_dfr"))
    return out.select("position", "term", "estimate", "std_error", "t", "p_value", "r_squared", "f_stat",
                      "f_p_value", F.col("_dfr").alias("df_residual"))


def sequential_anova(df: DataFrame, y: str, term_groups: list) -> DataFrame:
    """Analysis of variance with sequential (type I) sums of squares.

    ``term_groups`` is a list of (term name, [design Columns]); an intercept
    is added first.  Returns one row per term plus ``Residuals``: df, sum_sq,
    mean_sq, F, p_value (F and p null for the residuals and for terms adding
    no estimable column)."""
    spark = df.sparkSession
    terms = [("(Intercept)", F.lit(1.0))]
    owner = [None]
    for name, cols in term_groups:
        for c in cols:
            terms.append((name, c))
            owner.append(name)
    n, XX, Xy, yy, _ = gram_matrix(df, y, terms)
    keep = _estimable(XX)
    rows = []
    used = [0] if 0 in keep else []
    prev = _rss(XX, Xy, yy, used)
    for name, _ in term_groups:
        add = [j for j in keep if owner[j] == name]
        cur_cols = used + add
        cur = _rss(XX, Xy, yy, cur_cols)
        rows.append([name, len(add), float(max(prev - cur, 0.0))])
        used, prev = cur_cols, cur
    dfr = n - len(keep)
    rss = float(max(prev, 0.0))
    out = []
    for name, dfk, ss in rows:
        ms = ss / dfk if dfk > 0 else None
        fv = ms / (rss / dfr) if (ms is not None and dfr > 0 and rss > 0) else None
        out.append((name, dfk, ss, ms, fv, float(dfr)))
    out.append(("Residuals", dfr, rss, rss / dfr if dfr > 0 else None, None, float(dfr)))
    res = spark.createDataFrame(out, "term string, df long, sum_sq double, mean_sq double, F double, _dfr double")
    res = res.withColumn("p_value", F.when(F.col("F").isNotNull(), D.f_upper_p("F", "df", "_dfr")))
    return res.drop("_dfr")


def factor_columns(df: DataFrame, col: str, levels: list | None = None) -> tuple:
    """Treatment-coded indicator Columns of a categorical column: one per
    level except the first (levels sorted as text unless given)."""
    if levels is None:
        levels = sorted(r[0] for r in df.select(col).filter(F.col(col).isNotNull()).distinct().collect())
    cols = [(f"{col}{lv}", F.when(F.col(col).isNull(), None).otherwise((F.col(col) == lv).cast("double")))
            for lv in levels[1:]]
    return levels, cols


def simple_regression(df: DataFrame, y: str, x: str, by: list) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group: n, intercept, slope,
    slope_se (residual variance on n-2 df) and r_squared; null when n < 3 or
    x is constant."""
    d = df.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
    g = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    ok = (F.col("n") >= 3) & (F.col("_sxx") > 0)
    slope = F.col("_sxy") / F.col("_sxx")
    g = g.withColumn("slope", F.when(ok, slope))
    g = g.withColumn("intercept", F.when(ok, F.col("_my") - F.col("slope") * F.col("_mx")))
    rss = F.col("_syy") - F.col("slope") * F.col("_sxy")
    g = g.withColumn("slope_se", F.when(ok, F.sqrt(F.greatest(rss, F.lit(0.0)) / (F.col("n") - 2) / F.col("_sxx"))))
    g = g.withColumn("r_squared", F.when(ok & (F.col("_syy") > 0), F.col("_sxy") * F.col("_sxy") /
                                         (F.col("_sxx") * F.col("_syy"))))
    return g.drop("_sxx", "_syy", "_sxy", "_mx", "_my")


def trend_bands(df: DataFrame, y: str, x: str, by: list, conf: float = 0.95) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group at each x found in it,
    with the confidence interval of the mean there: n, fit, ci_low, ci_high.
    All three are null where x is constant, the interval also when n < 3."""
    d = df.filter(F.col(y).isNotNull() & F.col(x).isNotNull())
    g = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx(y, x).alias("_sxx"), F.regr_syy(y, x).alias("_syy"),
        F.regr_sxy(y, x).alias("_sxy"), F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        (F.min(x) < F.max(x)).alias("_varies"))
    slope = F.col("_sxy") / F.col("_sxx")
    g = g.withColumn("_slope", F.when(F.col("_varies"), slope))
    rss = F.greatest(F.col("_syy") - F.col("_slope") * F.col("_sxy"), F.lit(0.0))
    ok = F.col("_varies") & (F.col("n") >= 3)
    g = g.withColumn("_s", F.when(ok, F.sqrt(rss / (F.col("n") - 2))))
    g = g.withColumn("_q", F.when(ok, D.t_quantile(F.lit(0.5 + conf / 2), F.col("n") - 2)))
    off = F.col(x) - F.col("_mx")
    half = F.col("_q") * F.col("_s") * F.sqrt(1 / F.col("n") + off * off / F.col("_sxx"))
    out = d.select(*by, x).distinct().join(g, list(by)).withColumn("fit", F.col("_my") + F.col("_slope") * off)
    return out.select(*by, x, "n", "fit", F.when(ok, F.col("fit") - half).alias("ci_low"),
                      F.when(ok, F.col("fit") + half).alias("ci_high"))


def box_stats(df: DataFrame, value: str, by: list, id_col: str) -> DataFrame:
    """Box-plot statistics per group (quartiles by linear interpolation between
    order statistics, 1.5 IQR whiskers at the most extreme values inside the
    fences) repeated on each member row, with an ``outlier`` flag."""
    d = df.filter(F.col(value).isNotNull())
    q = d.groupBy(*by).agg(F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    q = q.select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = d.join(q, list(by))
    inside = (F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi"))
    wh = j.groupBy(*by).agg(F.min(F.when(inside, F.col(value))).alias("whisker_low"),
                            F.max(F.when(inside, F.col(value))).alias("whisker_high"))
    j = j.join(wh, list(by))
    return j.select(*by, id_col, F.col(value).alias("value"), "q1", "median", "q3", "whisker_low", "whisker_high",
                    (~inside).alias("outlier"))


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
