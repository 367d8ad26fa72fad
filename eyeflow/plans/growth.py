"""Growth-curve analysis of target looking over time, its reports, the
smoothed curves of the figures and ICC reliability.

Model data: the 100 ms bins of target looking with valid samples, joined to
the orthogonal time terms (p1, p2); condition coded Mixed -0.5 / Single
+0.5 and site Lakeside -0.5 / Hillcrest +0.5.  Every model has an
uncorrelated random intercept, p1 and p2 per child and is fitted by maximum
likelihood (``operators.mixed``).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eyeflow.config import DEFAULT
from eyeflow.functions import distributions as D
from eyeflow.functions.columns import fixed as fmt_fixed, p_label
from eyeflow.operators import gaze, mixed, reliability
from eyeflow.plans.common import Looking, shared
from eyeflow.plans.looking import reliability_score_matrix
from eyeflow.plans.pupil import preprocessed

CFG = DEFAULT
c = F.col


# Model terms are built on demand: Columns need an active session.
def _p1():
    return c("p1")


def _p2():
    return c("p2")


def _tt():
    return c("tt")


def _site():
    return c("site")


def base_terms() -> list:
    return [("(Intercept)", F.lit(1.0)), ("p1", _p1()), ("p2", _p2())]


def random_terms() -> list:
    return [("(Intercept)", F.lit(1.0)), ("p1", _p1()), ("p2", _p2())]


def type_terms() -> list:
    return base_terms() + [("trial_type", _tt()), ("p1:trial_type", _p1() * _tt()),
                           ("p2:trial_type", _p2() * _tt())]


def site_terms() -> list:
    return base_terms() + [("trial_type", _tt()), ("testing_location", _site()),
                           ("trial_type:testing_location", _tt() * _site()),
                           ("p1:testing_location", _p1() * _site()), ("p2:testing_location", _p2() * _site())]


def covariate_codes() -> dict:
    return {
        "edu_years": c("edu_years").cast("double"),
        "vocab_total": c("vocab_total").cast("double"),
        "study_lang_dom": F.when(c("study_lang_dom") == "dom", -0.5).when(c("study_lang_dom") == "non", 0.5),
        "lang_mix": c("lang_mix").cast("double"),
    }


def ladder_steps() -> list:
    """The steps of the reported model ladder, after the model of time alone: (name, terms).

    A step that is an interaction with the condition brings the condition along.
    """
    tt, steps = ("trial_type", _tt()), [("condition", [("trial_type", _tt())]),
                                        ("condition by linear time", [("trial_type", _tt()), ("p1:trial_type", _p1() * _tt())])]
    codes = covariate_codes()
    for label, name, code in (("language dominance", "study_lang_dom", codes["study_lang_dom"]), ("testing location", "testing_location", _site()),
                              ("parent education", "edu_years", codes["edu_years"]), ("vocabulary", "vocab_total", codes["vocab_total"])):
        steps.append((label, [tt, (name, code), (f"trial_type:{name}", _tt() * code)]))
    return steps


def _build_model_data(spark, d) -> DataFrame:
    lk = Looking(spark, d, CFG)
    bins = lk.bins()
    basis = gaze.time_basis(bins)
    b = bins.filter((c("AOI") == "target_look") & c("Prop").isNotNull())
    b = b.join(F.broadcast(basis.select("Time", c("ot1").alias("p1"), c("ot2").alias("p2"))), "Time")
    return b.select("study_id", "trial_unique", "Time", "trial_type", "testing_location", "Prop", "p1", "p2",
                    "study_lang_dom", "edu_years", "vocab_total", "lang_mix",
                    F.when(c("trial_type") == "Mixed", -0.5).when(c("trial_type") == "Single", 0.5).alias("tt"),
                    F.when(c("testing_location") == CFG.tracker_site, -0.5)
                    .when(c("testing_location") == CFG.coded_site, 0.5).alias("site"))


def model_data(spark, d) -> DataFrame:
    return shared(spark, d, "gca_data", lambda: _build_model_data(spark, d))


def _fit(spark, d, fixed, random=None, data=None):
    return _fits(spark, d, [fixed], random, data)[0]


def _fits(spark, d, models, random=None, data=None):
    """Fit several models to one reading of the model data."""
    data = data if data is not None else model_data(spark, d)
    return mixed.fit_nested(data, "Prop", models, random or random_terms(), "study_id")


def coefficient_frame(spark, fit: mixed.LmmFit, z: float = 1.96) -> DataFrame:
    """One row per fixed term: estimate, std_error, Satterthwaite df, t,
    p_value and Wald interval."""
    se = np.sqrt(np.diag(fit.cov_beta))

    def num(x):
        return float(x) if np.isfinite(x) else None

    rows = [(i + 1, n, num(fit.beta[i]), num(se[i]), num(fit.df[i])) for i, n in enumerate(fit.fixed_names)]
    out = spark.createDataFrame(rows, "position int, term string, estimate double, std_error double, df double")
    out = out.withColumn("t", F.try_divide(c("estimate"), c("std_error")))
    out = out.withColumn("p_value", D.t_two_sided_p("t", "df"))
    return out.withColumn("ci_low", c("estimate") - z * c("std_error")) \
              .withColumn("ci_high", c("estimate") + z * c("std_error"))


def variance_frame(spark, fit: mixed.LmmFit) -> DataFrame:
    rows = []
    for name, variance, bd in zip(fit.random_names, fit.variances, fit.boundary):
        v = 0.0 if bd else float(variance)
        rows.append((name, v, float(np.sqrt(v)), bool(bd)))
    rows.append(("Residual", float(fit.sigma ** 2), float(fit.sigma), False))
    return spark.createDataFrame(rows, "component string, variance double, sd double, boundary boolean")


def growth_curve_fit(spark: SparkSession, d: str) -> DataFrame:
    """Fixed effects of the growth-curve model with condition."""
    fit = _fit(spark, d, type_terms())
    return coefficient_frame(spark, fit).drop("position")


def growth_curve_variances(spark: SparkSession, d: str) -> DataFrame:
    """Variance components of the growth-curve model with condition."""
    return variance_frame(spark, _fit(spark, d, type_terms()))


def _comparison_rows(fits: list, names: list) -> list:
    rows = []
    prev = None
    for name, f in zip(names, fits):
        dev = f.deviance
        k = f.n_params
        chisq = chi_df = None
        if prev is not None:
            chisq = float(max(prev.deviance - dev, 0.0))
            chi_df = int(k - prev.n_params)
        rows.append((name, int(k), float(-dev / 2), float(dev), float(dev + 2 * k), float(dev + k * np.log(f.n)),
                     chisq, chi_df))
        prev = f
    return rows


def _comparison_frame(spark, rows):
    out = spark.createDataFrame(rows, "model string, n_params long, log_lik double, deviance double, aic double, "
                                      "bic double, chisq double, chi_df long")
    return out.withColumn("p_value", D.chi2_upper_p("chisq", "chi_df"))


def growth_curve_comparison(spark: SparkSession, d: str) -> DataFrame:
    """Likelihood-ratio comparison of time-only, +condition and
    +condition-by-linear-time models on the same rows."""
    tt, p1 = _tt(), _p1()
    models = [("base", base_terms()), ("type", base_terms() + [("trial_type", tt)]),
              ("type_slope", base_terms() + [("trial_type", tt), ("p1:trial_type", p1 * tt)])]
    fits = _fits(spark, d, [f for _, f in models])
    return _comparison_frame(spark, _comparison_rows(fits, [n for n, _ in models]))


def growth_curve_site_fit(spark: SparkSession, d: str) -> DataFrame:
    """Fixed effects of the model with condition, site and site-specific time."""
    return coefficient_frame(spark, _fit(spark, d, site_terms())).drop("position")


def growth_curve_covariate_fits(spark: SparkSession, d: str) -> DataFrame:
    """Condition-by-covariate models for education, vocabulary, dominance and
    language mixing; rows with an unknown covariate are left out."""
    codes = covariate_codes()
    fits = _fits(spark, d, [base_terms() + [("trial_type", _tt()), (name, code), (f"trial_type:{name}", _tt() * code)] for name, code in codes.items()])
    parts = [coefficient_frame(spark, fit).withColumn("covariate", F.lit(name)) for name, fit in zip(codes, fits)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("covariate", "term", "estimate", "std_error", "df", "t", "p_value")


def nested_rows(spark: SparkSession, fit: mixed.LmmFit, before: mixed.LmmFit | None = None) -> DataFrame:
    """Fixed effects of a fit, its size and likelihood, and the likelihood-ratio
    test against ``before``, a smaller model of the same rows."""
    added = fit.n_params - before.n_params if before else 0
    gain = max(before.deviance - fit.deviance, 0.0) if added else None
    out = coefficient_frame(spark, fit).select(
        "term", "estimate", "std_error", "df", "t", "p_value", F.lit(fit.n).cast("long").alias("n_rows"),
        F.lit(fit.n_params).cast("long").alias("n_params"), F.lit(fit.log_lik).alias("log_lik"),
        F.lit(gain).cast("double").alias("chisq"), F.lit(added or None).cast("long").alias("chi_df"))
    return out.withColumn("chi_p_value", D.chi2_upper_p("chisq", "chi_df"))


def contributions(data: DataFrame, factors: dict) -> DataFrame:
    """What each factor adds to a growth-curve model that holds all the others.

    ``data`` has the columns of the model data, ``factors`` maps names to Columns.
    Only rows with every factor are used.  The full model has each factor's level and
    its interaction with condition; a smaller model lacks both.  An effect that the
    other terms already determine is null, and without any rows so are the tests.
    """
    spark = data.sparkSession
    rows = reduce(DataFrame.filter, (code.isNotNull() for code in factors.values()), data)
    own = {name: [(name, code), (f"trial_type:{name}", _tt() * code)] for name, code in factors.items()}
    rest = {left: base_terms() + [("trial_type", _tt())] + [term for name, terms in own.items() if name != left for term in terms]
            for left in (None, *factors)}
    sums = mixed.cross_products(rows, "Prop", rest[None], "study_id")
    out = []
    if sums.totals:
        effects = [name for name, _ in random_terms()]
        full, *smaller = mixed.fit_models(sums, [([name for name, _ in terms], effects) for terms in rest.values()])
        determined = mixed.determined_terms(sums)
        estimates = {name: None if name in determined else float(value) for name, value in zip(full.fixed_names, full.beta)}
        for name, fit in zip(factors, smaller):
            out.append((name, full.n, full.n_groups, estimates[name], estimates[f"trial_type:{name}"], fit.log_lik,
                        max(fit.deviance - full.deviance, 0.0), full.n_params - fit.n_params))
    else:
        out = [(name, 0, 0, None, None, None, None, 0) for name in factors]
    table = spark.createDataFrame(out, "factor string, n_rows long, n_children long, effect double, interaction double, "
                                       "log_lik double, chisq double, chi_df long")
    return table.withColumn("p_value", F.when(c("chi_df") > 0, D.chi2_upper_p("chisq", "chi_df")))


def individual_difference_contributions(spark: SparkSession, d: str) -> DataFrame:
    """What site, dominance, education, vocabulary and language mixing each add to all the others."""
    return contributions(model_data(spark, d), {"testing_location": _site(), **covariate_codes()})


def growth_curve_dominance_fits(spark: SparkSession, d: str) -> DataFrame:
    """Does testing in the dominant language matter beyond condition and site?
    The site model grown by dominance and its interaction with condition, and
    the site model of children tested in their dominant language."""
    dom = covariate_codes()["study_lang_dom"]
    data = model_data(spark, d).filter(dom.isNotNull())
    level = site_terms() + [("study_lang_dom", dom)]
    by_type = level + [("trial_type:study_lang_dom", _tt() * dom)]
    parts, before = [], None
    for model, fit in zip(("site", "site_dom", "site_dom_type"), _fits(spark, d, [site_terms(), level, by_type], data=data)):
        parts.append(nested_rows(spark, fit, before).select(F.lit(model).alias("model"), "*"))
        before = fit
    alone = _fit(spark, d, site_terms(), data=data.filter(c("study_lang_dom") == "dom"))
    parts.append(nested_rows(spark, alone).select(F.lit("dom_only").alias("model"), "*"))
    return reduce(DataFrame.unionByName, parts)


def growth_curve_covariate_time_fits(spark: SparkSession, d: str) -> DataFrame:
    """Does a covariate change how looking develops?  Per covariate, the
    condition model grown by its level, then by its linear and quadratic time
    terms, on the rows that have the covariate."""
    names = ("edu_years", "vocab_total", "lang_mix")
    models, terms, effects = [], {}, [name for name, _ in random_terms()]
    for name in names:
        cov = covariate_codes()[name]
        own = base_terms() + [("trial_type", _tt())]
        for model, more in (("type", []), ("level", [(name, cov), (f"trial_type:{name}", _tt() * cov)]),
                            ("linear", [(f"p1:{name}", _p1() * cov)]), ("quadratic", [(f"p2:{name}", _p2() * cov)])):
            own = own + more
            terms |= dict(own)
            # All four use the rows that have the covariate.
            models.append((name, model, ([term for term, _ in own], effects, [name])))
    data = mixed.cross_products(model_data(spark, d), "Prop", list(terms.items()), "study_id")
    parts, before = [], None
    for (name, model, _), fit in zip(models, mixed.fit_models(data, [one for *_, one in models])):
        parts.append(nested_rows(spark, fit, None if model == "type" else before).select(F.lit(name).alias("covariate"), F.lit(model).alias("model"), "*"))
        before = fit
    return reduce(DataFrame.unionByName, parts)


def condition_effects() -> list:
    """Random part with one deviation for each condition, which may be correlated, and the time terms."""
    levels = [(name, (c("trial_type") == name).cast("double")) for name in CFG.conditions]
    return [levels, ("p1", _p1()), ("p2", _p2())]


def growth_curve_random_slope_fit(spark: SparkSession, d: str) -> DataFrame:
    """Models in which each child has a level of its own in each condition, with
    variances and correlation of the two levels, and convergence and singularity flags."""
    parts = []
    for model, fit in zip(("type", "site"), _fits(spark, d, [type_terms(), site_terms()], random=condition_effects())):
        fixed = coefficient_frame(spark, fit).select("term", F.lit("fixed").alias("kind"), "estimate", "std_error", "df", "t", "p_value")
        rows = [(r["component"], "variance", r["variance"]) for r in variance_frame(spark, fit).collect()]
        sd = np.sqrt(fit.variances[:2])
        rows.append((":".join(fit.random_names[:2]), "correlation", float(fit.covariance[0, 1] / sd.prod()) if sd.min() > 0 else None))
        random = spark.createDataFrame(rows, "term string, kind string, estimate double")
        parts.append(fixed.unionByName(random, allowMissingColumns=True).select(
            F.lit(model).alias("model"), "kind", "term", "estimate", "std_error", "df", "t", "p_value",
            F.lit(fit.converged).alias("converged"), F.lit(fit.singular).alias("singular")))
    return parts[0].unionByName(parts[1])


def child_condition_effects(spark: SparkSession, d: str) -> DataFrame:
    """What mixing costs or gives each child: expected looking in both conditions at the middle of
    the time course, from a model in which a child's two levels may be correlated."""
    rows, terms, random = model_data(spark, d), site_terms(), condition_effects()
    data = mixed.cross_products(rows, "Prop", [*terms, *random[0], *random[1:]], "study_id")
    (fit,) = mixed.fit_models(data, [([name for name, _ in terms], [list(CFG.conditions), "p1", "p2"])])
    effects = mixed.group_effects_frame(data, fit, T.StringType()).withColumnRenamed("_g", "study_id")
    beta = dict(zip(fit.fixed_names, map(float, np.nan_to_num(fit.beta))))
    children = rows.groupBy("study_id", "testing_location", "site").agg(F.count("*").alias("n_rows")).join(effects, "study_id")

    def level(condition: str, deviation: str):
        tt = 0.5 if condition == "Single" else -0.5
        site = beta["testing_location"] + tt * beta["trial_type:testing_location"]
        return beta["(Intercept)"] + tt * beta["trial_type"] + site * c("site") + c(deviation)

    at = {name: i for i, name in enumerate(CFG.conditions)}
    cov = fit.covariance
    sd = {name: float(np.sqrt(cov[i, i])) for name, i in at.items()}
    both = sd["Single"] * sd["Mixed"]
    children = children.select("study_id", "testing_location", "n_rows", *(level(name, f"b{i}").alias(name.lower()) for name, i in at.items()))
    return children.select(
        "study_id", "testing_location", "n_rows", "single", "mixed", (c("mixed") - c("single")).alias("mixing_effect"),
        F.lit(sd["Single"]).alias("sd_single"), F.lit(sd["Mixed"]).alias("sd_mixed"),
        F.lit(float(cov[0, 1] / both) if both > 0 else None).cast("double").alias("correlation"),
        F.lit(fit.singular).alias("singular"), F.lit(fit.log_lik).alias("log_lik"))


def growth_curve_model_ladder(spark: SparkSession, d: str, alpha: float = 0.05) -> DataFrame:
    """Offer each step of the reported ladder to the model kept so far, starting from time alone.

    A step stays if its likelihood-ratio test has p < alpha.  Both models of a
    test use the rows that are complete for the step; all of them take what they
    need from one table of cross-products.
    """
    steps, effects = ladder_steps(), [name for name, _ in random_terms()]
    terms = dict(base_terms()) | {name: column for _, own in steps for name, column in own}
    data = mixed.cross_products(model_data(spark, d), "Prop", list(terms.items()), "study_id")
    kept, rows = [name for name, _ in base_terms()], []
    for number, (step, own) in enumerate(steps, start=1):
        more = [name for name, _ in own if name not in kept]
        before, after = mixed.fit_models(data, [(kept, effects, more), (kept + more, effects)])
        added, gain = after.n_params - before.n_params, max(before.deviance - after.deviance, 0.0)
        p = spark.range(1).select(D.chi2_upper_p(F.lit(gain), F.lit(added))).first()[0] if added else None
        stays = p is not None and p < alpha
        rows.append((number, step, " + ".join(more), after.n, after.n_params, after.deviance, gain, added, p, stays))
        kept = kept + more if stays else kept
    return spark.createDataFrame(rows, "step int, name string, terms string, n_rows long, n_params long, deviance double, chisq double, "
                                       "chi_df long, p_value double, kept boolean")


def growth_curve_predictions(spark: SparkSession, d: str) -> DataFrame:
    """Fitted proportion of each binned row: fixed part plus the child's
    conditional modes of the random intercept and time terms."""
    data = model_data(spark, d)
    terms, rnd = type_terms(), random_terms()
    sums = mixed.cross_products(data, "Prop", terms, "study_id")
    (fit,) = mixed.fit_models(sums, [([name for name, _ in terms], [name for name, _ in rnd])])
    eff = mixed.group_effects_frame(sums, fit, T.StringType()).withColumnRenamed("_g", "study_id")
    fixed_part = F.lit(0.0)
    for (name, col), b in zip(terms, np.nan_to_num(fit.beta)):
        fixed_part = fixed_part + F.lit(float(b)) * col
    rand = c("b0") + c("b1") * _p1() + c("b2") * _p2()
    out = data.join(eff, "study_id", "left")
    return out.select("trial_unique", "Time", "study_id", "trial_type", "Prop",
                      (fixed_part + F.coalesce(rand, F.lit(0.0))).alias("pred"))


def time_course_summary(spark: SparkSession, d: str) -> DataFrame:
    """Observed mean and SE per bin and condition beside the mean prediction."""
    p = growth_curve_predictions(spark, d)
    g = p.groupBy("Time", "trial_type").agg(F.count(F.lit(1)).alias("n"), F.avg("Prop").alias("mean_prop"),
                                            F.stddev_samp("Prop").alias("_sd"), F.avg("pred").alias("mean_pred"))
    return g.select("Time", "trial_type", "n", "mean_prop",
                    F.when(c("n") >= 2, c("_sd") / F.sqrt("n")).alias("se_prop"), "mean_pred")


REPORT_LABELS = {"(Intercept)": "Intercept", "p1": "Time (Linear)", "p2": "Time (Quadratic)", "trial_type": "Trial type",
                 "testing_location": "Testing location"}


def report_label(term: str) -> str:
    """A model term as the report names it; an interaction starts with the testing location."""
    parts = [REPORT_LABELS.get(part, part) for part in term.split(":")]
    if len(parts) == 2:
        parts.sort(key=lambda part: part != "Testing location")
    return " x ".join(parts)


def report_rows(spark: SparkSession, fit: mixed.LmmFit) -> DataFrame:
    """Fixed effects with rounded statistics and formatted p-values, then the variance components."""
    labels = F.create_map(*[F.lit(x) for term in fit.fixed_names for x in (term, report_label(term))])
    fx = coefficient_frame(spark, fit).select(
        "position", labels[c("term")].alias("label"),
        *[F.bround(c(name), 2).alias(name) for name in ("estimate", "std_error", "df", "t")],
        F.concat(F.lit("["), fmt_fixed("ci_low", 2), F.lit(", "), fmt_fixed("ci_high", 2), F.lit("]")).alias("ci"),
        p_label("p_value").alias("p"))
    rows = [(len(fit.fixed_names) + 1 + i, name, report_label(name))
            for i, name in enumerate([*fit.random_names, "Residual"])]
    places = spark.createDataFrame(rows, "position int, component string, label string")
    vr = variance_frame(spark, fit).join(places, "component").select(
        "position", "label", F.bround(c("variance"), 3).alias("estimate"),
        *[F.lit(None).cast("double").alias(x) for x in ("std_error", "df", "t")],
        F.lit(None).cast("string").alias("ci"), F.lit(None).cast("string").alias("p"))
    return fx.unionByName(vr)


def model_report_table(spark: SparkSession, d: str) -> DataFrame:
    """Report table of the growth-curve model with condition and site."""
    return report_rows(spark, _fit(spark, d, site_terms()))


def icc_reliability(spark: SparkSession, d: str) -> DataFrame:
    """ICC(3,k) of target looking across trial slots, overall and per
    condition, from a REML crossed random-effects fit."""
    m = reliability_score_matrix(spark, d).filter(c("value").isNotNull())
    rows = []
    for scope in ("all", "Single", "Mixed"):
        cells = m if scope == "all" else m.filter(c("slot").startswith(scope))
        st = reliability.reduce_cells(cells, "study_id", "slot", "value")
        r = reliability.fit_icc(st)
        rows.append((scope, int(r["N"]), int(r["k"]), r["var_p"], r["var_e"], r["icc"], r["F"]))
    out = spark.createDataFrame(rows, "scope string, N long, k long, var_p double, var_e double, icc double, "
                                      "_F double")
    d1 = (c("N") - 1).cast("double")
    d2 = ((c("N") - 1) * (c("k") - 1)).cast("double")
    out = out.withColumn("ci_low", 1 - D.f_quantile(F.lit(0.95), d1, d2) / c("_F"))
    out = out.withColumn("ci_high", 1 - 1 / (c("_F") * D.f_quantile(F.lit(0.95), d2, d1)))
    return out.drop("_F")


def smoothed(points: DataFrame, span: float = 0.75, step: float = 100.0) -> DataFrame:
    """Smooth (measure, trial_type, x, y) rows; the x of all rows are multiples of ``step``.

    Rows are first reduced to sums per time; each of these is then sent to the
    times within the kernel's half-width, however many steps that spans.
    """
    mom = points.groupBy("measure", "trial_type", "x").agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.sum("y").alias("sy"))
    rng = mom.groupBy("measure").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    mom = mom.join(F.broadcast(rng), "measure")
    h = F.greatest(span * (c("hi") - c("lo")), F.lit(step))
    reach = F.ceil(h / step)
    shifted = mom.select("*", F.explode(F.sequence(-reach, reach)).alias("_k")) \
        .withColumn("x0", c("x") + c("_k") * step).filter(F.abs(c("x0") - c("x")) < h)
    u = F.abs(c("x0") - c("x")) / h
    w = F.pow(1 - F.pow(u, 3), 3)
    dx = c("x") - c("x0")
    s = shifted.groupBy("measure", "trial_type", "x0").agg(
        F.sum(w * c("n")).alias("s0"), F.sum(w * c("n") * dx).alias("s1"), F.sum(w * c("n") * dx * dx).alias("s2"),
        F.sum(w * c("sy")).alias("t0"), F.sum(w * c("sy") * dx).alias("t1"))
    det = c("s0") * c("s2") - c("s1") * c("s1")
    fitted = F.when(F.abs(det) > 1e-12, (c("s2") * c("t0") - c("s1") * c("t1")) / det).otherwise(c("t0") / c("s0"))
    obs = mom.select("measure", "trial_type", c("x").alias("x0"), "n", (c("sy") / c("n")).alias("mean"))
    out = s.join(obs, ["measure", "trial_type", "x0"])
    return out.select("measure", "trial_type", c("x0").cast("long").alias("time"), c("n").cast("long").alias("n"),
                      "mean", fitted.alias("smooth"))


def smooth_curve(spark: SparkSession, d: str, span: float = 0.75) -> DataFrame:
    """Locally weighted linear smooth (tricube kernel, ``span`` of the time
    range) of target looking per 100 ms bin and of corrected pupil size per
    100 ms, per condition, evaluated at the observed times."""
    gz = model_data(spark, d).select(F.lit("target_looking").alias("measure"), "trial_type",
                                     c("Time").cast("double").alias("x"), c("Prop").alias("y"))
    pu = preprocessed(spark, d).filter(c("pupil_baseline").isNotNull() & (c("time_from_zero") >= 0)) \
        .select(F.lit("pupil_size").alias("measure"), "trial_type",
                (100 * F.floor(c("time_from_zero") / 100)).cast("double").alias("x"), c("pupil_baseline").alias("y"))
    return smoothed(gz.unionByName(pu), span)
