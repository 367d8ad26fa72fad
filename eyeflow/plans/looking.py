"""Looking-time analysis: from raw exports to proportions, tests and the
tables behind the report.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eyeflow.config import COVARIATES, DEFAULT
from eyeflow.functions.columns import mean_sd_cell, part
from eyeflow.operators import choices, gaze, roster, stats
from eyeflow.plans.common import coded_site, kept_roster, Looking, panel, result_table, tracker_site
from eyeflow.sources.tables import load

CFG = DEFAULT
ROSTER_VARIABLES = ("age_years", "edu_years", "vocab_total", "lang_mix")


def load_tracker_site(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned, labelled tracker samples of kept children's test trials."""
    return tracker_site(spark, d, CFG)


def load_coded_site(spark: SparkSession, d: str) -> DataFrame:
    """One row per kept hand-coded trial and video frame."""
    return coded_site(spark, d)


@result_table
def prepare_rosters(spark: SparkSession, d: str) -> DataFrame:
    """Kept children of both sites with language dominance and covariates."""
    return kept_roster(spark, d, CFG)


def exclusion_tally(spark: SparkSession, d: str) -> DataFrame:
    """Excluded children per site and reason, and over both sites."""
    return roster.exclusions(load(spark, d, "tracker_roster"), load(spark, d, "keeper_list"), CFG)


@result_table
def gaze_panel(spark: SparkSession, d: str) -> DataFrame:
    """Both sites' samples, noun-locked, with covariates and lost flags."""
    return panel(spark, d, CFG)


@result_table
def trackloss_report(spark: SparkSession, d: str) -> DataFrame:
    """Each child's lost share in the analysis window, before trial removal."""
    lk = Looking(spark, d, CFG)
    r = gaze.participant_loss(lk.window, lk.spec)
    return r.select("study_id", "testing_location", "trackloss_for_participant", "trial_count")


def trial_trackloss(spark: SparkSession, d: str) -> DataFrame:
    """Lost share of every trial in the window and whether it is usable."""
    lk = Looking(spark, d, CFG)
    return lk.trials.select("trial_unique", "study_id", "testing_location", "trial_type", "n_samples", "n_lost",
                            "share", "usable")


@result_table
def usable_trials(spark: SparkSession, d: str) -> DataFrame:
    """Usable trial counts per condition of children with enough usable
    trials in every condition."""
    lk = Looking(spark, d, CFG)
    return lk.counts.select("study_id", "testing_location", "trial_type", "trial_n")


TRIAL_PROP_COLUMNS = ("study_id", "testing_location", "trial_unique", "trial_type", "trial_number_type", "AOI",
                      "SamplesInAOI", "SamplesTotal", "Prop", "Elog", "Weights", "LogitAdjusted", "ArcSin") \
    + COVARIATES


@result_table
def trial_window_proportions(spark: SparkSession, d: str) -> DataFrame:
    """Per usable trial and picture: looking counts and proportion transforms."""
    return Looking(spark, d, CFG).proportions().select(*TRIAL_PROP_COLUMNS)


@result_table
def participant_condition_means(spark: SparkSession, d: str) -> DataFrame:
    """Each child's mean target-looking proportion per condition."""
    m = Looking(spark, d, CFG).means()
    return m.select("study_id", "trial_type", "testing_location", *COVARIATES, "Prop", "n_trials")


def _means(spark, d):
    return Looking(spark, d, CFG).means().filter(F.col("Prop").isNotNull())


def target_looking_ttests(spark: SparkSession, d: str) -> DataFrame:
    """Per condition: is target looking above chance?"""
    t = stats.one_sample_t(_means(spark, d), "Prop", ["trial_type"], CFG.chance)
    return t.select("trial_type", "n", "mean", "sd", "t", "df", "p_value", "ci_low", "ci_high")


def target_looking_ttests_by_site(spark: SparkSession, d: str) -> DataFrame:
    """The above-chance test per site and condition."""
    t = stats.one_sample_t(_means(spark, d), "Prop", ["testing_location", "trial_type"], CFG.chance)
    return t.select("testing_location", "trial_type", "n", "mean", "sd", "t", "df", "p_value", "ci_low", "ci_high")


def paired_profile(spark: SparkSession, d: str) -> DataFrame:
    """Each child's condition means beside the condition's grand mean."""
    m = _means(spark, d)
    g = m.groupBy("trial_type").agg(F.avg("Prop").alias("grand_mean"), F.count(F.lit(1)).alias("n_children"))
    return m.join(g, "trial_type").select("study_id", "trial_type", "testing_location", "Prop", "grand_mean",
                                          "n_children")


def trial_count_summary(spark: SparkSession, d: str) -> DataFrame:
    """Usable trials per child: mean, SD and range by site and condition."""
    c = Looking(spark, d, CFG).counts
    s = stats.describe(c, "trial_n", ["testing_location", "trial_type"])
    return s.select("testing_location", "trial_type", F.col("n").alias("n_children"),
                    F.col("mean").alias("mean_trials"), F.col("sd").alias("sd_trials"),
                    F.col("min").cast("long").alias("min_trials"), F.col("max").cast("long").alias("max_trials"))


def site_condition_means(spark: SparkSession, d: str) -> DataFrame:
    """Mean, SD and count of children's proportions per site and condition,
    and over both sites."""
    m = stats.with_overall(_means(spark, d), "testing_location")
    s = stats.describe(m, "Prop", ["testing_location", "trial_type"])
    return s.select("testing_location", "trial_type", "n", "mean", "sd")


def condition_paired_test(spark: SparkSession, d: str) -> DataFrame:
    """Paired t-test of Mixed minus Single child means."""
    t = stats.paired_t(Looking(spark, d, CFG).means(), "study_id", "trial_type", "Prop", "Mixed", "Single")
    return t.select("n", "mean_diff", "sd_diff", "t", "df", "p_value", "ci_low", "ci_high")


def analysis_choice_robustness(spark: SparkSession, d: str) -> DataFrame:
    """The paired test of Mixed minus Single under every combination of defensible
    choices: start of the window, largest lost share of a trial, whether looks away
    from both pictures are lost, and how a trial's looking is measured."""
    samples = gaze.panel_samples(tracker_site(spark, d, CFG), coded_site(spark, d), kept_roster(spark, d, CFG), CFG)
    t = choices.compare_under_choices(samples, "Mixed", "Single", starts=(367, CFG.window_start_ms), end=CFG.window_end_ms,
                                      limits=(CFG.max_trackloss, 1.0), measures=("Prop", "Elog", "ArcSin"), min_trials=CFG.min_trials)
    return t.select(*choices.CHOICES, "n", "mean_diff", "sd_diff", "t", "df", "p_value", "ci_low", "ci_high")


def looking_anova(spark: SparkSession, d: str) -> DataFrame:
    """Two-way ANOVA (sequential sums of squares) of child means on condition
    and on testing in the dominant language; each row is one observation."""
    m = _means(spark, d).filter(F.col("study_lang_dom").isNotNull())
    _, a = stats.factor_columns(m, "trial_type")
    _, b = stats.factor_columns(m, "study_lang_dom")
    inter = [(f"{na}:{nb}", ca * cb) for na, ca in a for nb, cb in b]
    res = stats.sequential_anova(m, "Prop", [("trial_type", [c for _, c in a]),
                                             ("study_lang_dom", [c for _, c in b]),
                                             ("trial_type:study_lang_dom", [c for _, c in inter])])
    return res.select("term", "df", "sum_sq", "mean_sq", "F", "p_value")


def _analysed_long(spark, d) -> DataFrame:
    kids = Looking(spark, d, CFG).analysed_children()
    return kids.select("study_id", "testing_location", "gender", F.inline(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value")) for v in ROSTER_VARIABLES])))


def site_welch_tests(spark: SparkSession, d: str) -> DataFrame:
    """Welch tests of the two sites on age, education, vocabulary, mixing."""
    t = stats.welch_t(_analysed_long(spark, d), "value", "testing_location", CFG.tracker_site, CFG.coded_site,
                      ["variable"])
    return t.select("variable", "n1", "n2", "mean1", "mean2", "t", "df", "p_value")


def cohort_table(spark: SparkSession, d: str) -> DataFrame:
    """Analysed children per site and overall: counts, gender and M (SD),
    range of each covariate."""
    long = stats.with_overall(_analysed_long(spark, d).withColumnRenamed("testing_location", "group"), "group")
    g = long.groupBy("variable", "group").agg(
        F.count_distinct("study_id").alias("n_children"),
        F.count_distinct(F.when(F.col("gender") == "female", F.col("study_id"))).alias("n_female"),
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    g = g.withColumn("sd", F.when(F.col("n") >= 2, F.col("sd")))
    return g.select("variable", "group", "n_children", "n_female", "n", "mean", "sd", "min", "max",
                    mean_sd_cell("mean", "sd").alias("cell"))


def education_bands(spark: SparkSession, d: str) -> DataFrame:
    """Children per site in three parent-education bands (below 13 years,
    13-16 or unknown, above 16)."""
    k = Looking(spark, d, CFG).analysed_children()
    e = F.col("edu_years")
    band = F.when(e < 13, "1").when(e > 16, "3").otherwise("2")
    return k.groupBy("testing_location", band.alias("band")).agg(F.count(F.lit(1)).alias("n"))


def education_intervals(spark: SparkSession, d: str) -> DataFrame:
    """Four equal-width, right-closed parent-education intervals over the
    observed range, with children and mean target looking per condition."""
    m = Looking(spark, d, CFG).means().filter(F.col("edu_years").isNotNull())
    lo = m.agg(F.min("edu_years")).scalar()
    hi = m.agg(F.max("edu_years")).scalar()
    span = (hi - lo).cast("double")
    x = F.col("edu_years").cast("double")
    i = F.when(span == 0, 1).otherwise(F.greatest(F.lit(1), F.ceil(4 * (x - lo) / span))).cast("int")
    m = m.withColumn("interval", i)
    g = m.groupBy("interval", "trial_type").agg(F.count_distinct("study_id").alias("n_children"),
                                                F.avg("Prop").alias("mean_prop"))
    w = span / 4
    return g.select("interval", "trial_type", (lo + (F.col("interval") - 1) * w).alias("lower"),
                    (lo + F.col("interval") * w).alias("upper"), "n_children", "mean_prop")


def dominance_counts(spark: SparkSession, d: str) -> DataFrame:
    """Analysed children by site, dominant language and whether they were
    tested in it; nulls form their own groups; ``all`` over both sites."""
    k = stats.with_overall(Looking(spark, d, CFG).analysed_children(), "testing_location")
    return k.groupBy("testing_location", "child_dom_lang", "study_lang_dom").agg(F.count(F.lit(1)).alias("n"))


def acquisition_gap(spark: SparkSession, d: str) -> DataFrame:
    """Range of the gap between ages of first exposure to each language."""
    kids = Looking(spark, d, CFG).analysed_children()
    return roster.exposure_gap(load(spark, d, "tracker_roster"), load(spark, d, "coded_roster"), kids, CFG)


def gaze_exclusions(spark: SparkSession, d: str) -> DataFrame:
    """Kept children who drop out for lack of usable trials."""
    lk = Looking(spark, d, CFG)
    kids = kept_roster(spark, d, CFG).select("study_id", "testing_location") \
        .join(lk.counts.select("study_id").distinct(), "study_id", "left_anti")
    per = lk.trials.groupBy("study_id").agg(
        F.count_if(F.col("usable") & (F.col("trial_type") == "Single")).alias("single_n"),
        F.count_if(F.col("usable") & (F.col("trial_type") == "Mixed")).alias("mixed_n"),
        F.lit(True).alias("had_samples"))
    out = kids.join(per, "study_id", "left")
    return out.select("study_id", "testing_location", F.coalesce("single_n", F.lit(0)).cast("long").alias("single_n"),
                      F.coalesce("mixed_n", F.lit(0)).cast("long").alias("mixed_n"),
                      F.coalesce("had_samples", F.lit(False)).alias("had_samples"))


@result_table
def reliability_score_matrix(spark: SparkSession, d: str) -> DataFrame:
    """Trial proportions laid out by child and trial slot (condition and rank
    within condition)."""
    p = Looking(spark, d, CFG).proportions().filter(F.col("AOI") == "target_look")
    slot = F.concat_ws("_", F.col("trial_type"), F.col("trial_number_type").cast("string"))
    return p.groupBy("study_id", slot.alias("slot")).agg(F.avg("Prop").alias("value"))


BIN_COLUMNS = ("study_id", "testing_location", "trial_unique", "trial_type", "trial_number", "TimeBin", "Time",
               "AOI", "SamplesInAOI", "SamplesTotal", "Prop", "Elog", "Weights", "LogitAdjusted", "ArcSin") \
    + COVARIATES


@result_table
def time_bin_sequence(spark: SparkSession, d: str) -> DataFrame:
    """100 ms bins per usable trial and picture with counts and transforms."""
    return Looking(spark, d, CFG).bins().select(*BIN_COLUMNS)


def orthogonal_time_basis(spark: SparkSession, d: str) -> DataFrame:
    """Orthonormal polynomial time terms over the distinct bin times."""
    return gaze.time_basis(Looking(spark, d, CFG).bins())


def _target_bins(spark, d):
    return Looking(spark, d, CFG).bins().filter((F.col("AOI") == "target_look") & F.col("Prop").isNotNull())


def bin_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Usable trials and children per bin, condition and site."""
    b = _target_bins(spark, d)
    g = b.groupBy("Time", "trial_type", "testing_location").agg(
        F.count(F.lit(1)).alias("n_trials"), F.count_distinct("study_id").alias("n_subjs"))
    return g.withColumn("z_trials", F.col("n_trials") / F.col("n_subjs"))


def gaze_time_course_by_site(spark: SparkSession, d: str) -> DataFrame:
    """Observed target looking per bin, condition and site, over trials."""
    b = _target_bins(spark, d)
    g = b.groupBy("testing_location", "trial_type", "Time").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("study_id").alias("n_children"),
        F.avg("Prop").alias("mean"), F.stddev_samp("Prop").alias("_sd"))
    return g.select("testing_location", "trial_type", "Time", "n", "n_children", "mean",
                    F.when(F.col("n") >= 2, F.col("_sd") / F.sqrt("n")).alias("se"))


def condition_difference_trend(spark: SparkSession, d: str) -> DataFrame:
    """Least-squares line of each child's Single-minus-Mixed difference on
    each covariate."""
    m = Looking(spark, d, CFG).means()
    diffs = stats.paired_differences(m, "study_id", "trial_type", "Prop", "Single", "Mixed")
    cov = m.select("study_id", "edu_years", "vocab_total", "lang_mix").dropDuplicates(["study_id"])
    j = diffs.join(cov, "study_id")
    long = j.select("diff", F.inline(F.array(*[
        F.struct(F.lit(v).alias("covariate"), F.col(v).cast("double").alias("x"))
        for v in ("edu_years", "vocab_total", "lang_mix")])))
    r = stats.simple_regression(long, "diff", "x", ["covariate"])
    return r.select("covariate", "n", "intercept", "slope", "slope_se", "r_squared")


def looking_covariate_trends(spark: SparkSession, d: str) -> DataFrame:
    """Target looking against each covariate per condition and site: fitted
    line and 95 % band at every value found."""
    long = _means(spark, d).select("trial_type", "testing_location", "Prop", F.inline(F.array(*[
        F.struct(F.lit(v).alias("covariate"), F.col(v).cast("int").alias("x"))
        for v in ("edu_years", "vocab_total", "lang_mix")])))
    return stats.trend_bands(long, "Prop", "x", ["covariate", "trial_type", "testing_location"])


def roster_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Rosters matched against gaze data at both sites."""
    tr = load(spark, d, "tracker_roster")
    gs = load(spark, d, "gaze_samples")
    t_data = gs.groupBy(part("recording_name", "_", 1).alias("study_id")).agg(F.count(F.lit(1)).alias("n_data_rows"))
    t_ros = tr.groupBy("study_id").agg(
        F.bool_or((F.col("keeper") == 1) & (F.col("study_group") == CFG.study_group)).alias("kept"))
    t = (t_ros.withColumn("in_roster", F.lit(True))
              .join(t_data, "study_id", "full").withColumn("testing_location", F.lit(CFG.tracker_site)))
    cr = load(spark, d, "coded_roster").select("study_id").distinct()
    kl = load(spark, d, "keeper_list").groupBy("study_id").agg(F.bool_or(F.col("keeper") == "Y").alias("kept"))
    ct = load(spark, d, "coded_trials")
    c_data = ct.filter(~F.col("sub_num").eqNullSafe("Sub Num")).groupBy(F.col("sub_num").alias("study_id")) \
               .agg(F.count(F.lit(1)).alias("n_data_rows"))
    c_ros = cr.join(kl, "study_id", "full").withColumn("in_roster", F.lit(True))
    c = c_ros.join(c_data, "study_id", "full").withColumn("testing_location", F.lit(CFG.coded_site))
    u = t.unionByName(c)
    kept = F.coalesce(F.col("kept"), F.lit(False))
    has = F.coalesce(F.col("n_data_rows"), F.lit(0)) > 0
    inr = F.coalesce(F.col("in_roster"), F.lit(False))
    status = (F.when(kept & has, "ok").when(kept, "no_data").when(inr & has, "excluded_with_data")
               .when(~inr, "unlisted").otherwise("excluded"))
    return u.select("testing_location", "study_id", inr.alias("in_roster"), kept.alias("kept"), has.alias("has_data"),
                    F.coalesce(F.col("n_data_rows"), F.lit(0)).cast("long").alias("n_data_rows"),
                    status.alias("status"))


# DuckDB SQL stating exactly what the exclusion tally returns.
EXCLUSION_TALLY_SQL = """
WITH ex AS (
  SELECT 'Lakeside' AS testing_location, exclusion FROM tracker_roster WHERE keeper = 0 AND study_group = 'LexSwitch'
  UNION ALL
  SELECT 'Hillcrest' AS testing_location, reason AS exclusion FROM keeper_list WHERE keeper = 'N'),
site AS (SELECT testing_location, exclusion, count(*) AS exclusion_n FROM ex GROUP BY testing_location, exclusion)
SELECT testing_location, exclusion, exclusion_n FROM site
UNION ALL
SELECT 'all' AS testing_location, exclusion, sum(exclusion_n)::BIGINT AS exclusion_n FROM site GROUP BY exclusion
"""
