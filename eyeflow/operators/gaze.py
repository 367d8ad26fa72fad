"""Gaze panel operators: combine sites, window, screen trackloss, keep
usable trials and aggregate to looking proportions per trial or time bin.

All operators take a :class:`PanelSpec` naming the participant, trial,
condition, time and look columns, so they run on any participant x trial x
time table (the stand-in panels built from other tables included).
Trial-level work is done on one-row-per-trial aggregates, never with a
window over a participant's samples, so a participant with a huge number of
samples does not concentrate in one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F, types as T

from eyeflow.config import COVARIATES, DEFAULT, GAZE_SPEC, PanelSpec, StudyConfig
from eyeflow.functions.columns import adjusted_logit, paste, proportion_measures

PANEL_COLUMNS = ("study_id", "testing_location", "trial_unique", "trial_number", "trial_number_type", "trial_type",
                 "target", "time_from_zero", "lost", "target_hit", "distractor_hit") + COVARIATES


def panel_samples(tracker: DataFrame, coded: DataFrame, roster: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Both sites' samples on one schema, noun-locked, with covariates and each
    site's own marks for lost samples and looks.

    Tracker times run from clip start, so the noun onset is subtracted; the
    hand-coded frames are already noun-locked.  Only children on the kept
    roster remain.
    """
    cols = ["study_id", "trial_number", "trial_number_type", "trial_type", "target", "time_from_zero",
            "trackloss", "target_look", "distractor_look"]
    a = tracker.withColumn("time_from_zero", (F.col("time_from_zero") - cfg.noun_onset_ms).cast("long")).select(*cols)
    b = coded.select(*cols)
    u = a.unionByName(b)
    r = F.broadcast(roster.select("study_id", "testing_location", *COVARIATES))  # one short row per child
    return u.join(r, "study_id").withColumn("trial_unique", paste("study_id", "trial_number", "target", "trial_type"))


def gaze_panel(tracker: DataFrame, coded: DataFrame, roster: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """The samples of both sites, where one that looks at neither picture counts as lost."""
    u = panel_samples(tracker, coded, roster, cfg)
    lost = F.col("trackloss") | ~((F.col("target_look") == 1) | (F.col("distractor_look") == 1))
    u = u.withColumn("lost", F.coalesce(lost, F.lit(True)))
    return u.select(
        "study_id", "testing_location", "trial_unique",
        "trial_number", "trial_number_type", "trial_type", "target", "time_from_zero", "lost",
        (~F.col("lost") & (F.col("target_look") == 1)).alias("target_hit"),
        (~F.col("lost") & (F.col("distractor_look") == 1)).alias("distractor_hit"),
        *COVARIATES)


def in_window(df: DataFrame, spec: PanelSpec = GAZE_SPEC, start: int = DEFAULT.window_start_ms,
              end: int = DEFAULT.window_end_ms) -> DataFrame:
    """Samples with ``start <= time < end``."""
    t = F.col(spec.time)
    return df.filter((t >= start) & (t < end))


def trial_loss(win: DataFrame, spec: PanelSpec = GAZE_SPEC, max_loss: float = DEFAULT.max_trackloss) -> DataFrame:
    """One row per trial: samples, lost samples, lost share and whether the
    share is within ``max_loss``."""
    keys = [spec.trial, spec.participant, spec.condition, *spec.participant_cols, *spec.trial_cols]
    t = win.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_samples"),
                               F.count_if(F.col(spec.lost)).alias("n_lost"))
    share = F.col("n_lost") / F.col("n_samples")
    return t.withColumn("share", share).withColumn("usable", share <= max_loss)


def participant_loss(win: DataFrame, spec: PanelSpec = GAZE_SPEC) -> DataFrame:
    """Per participant: lost share pooled over all window samples, and the
    number of distinct trials."""
    keys = [spec.participant, *spec.participant_cols]
    return win.groupBy(*keys).agg(
        (F.count_if(F.col(spec.lost)) / F.count(F.lit(1))).alias("trackloss_for_participant"),
        F.count_distinct(spec.trial).alias("trial_count"))


def usable_counts(trials: DataFrame, spec: PanelSpec = GAZE_SPEC, levels=DEFAULT.conditions,
                  min_trials: int = DEFAULT.min_trials) -> DataFrame:
    """Usable trials per participant and condition, for participants having at
    least ``min_trials`` in every one of ``levels``."""
    keys = [spec.participant, *spec.participant_cols]
    per = (trials.filter("usable").groupBy(*keys, spec.condition)
                 .agg(F.count(F.lit(1)).alias("trial_n")))
    enough = (per.filter(F.col(spec.condition).isin(list(levels)) & (F.col("trial_n") >= min_trials))
                 .groupBy(spec.participant).agg(F.count(F.lit(1)).alias("_k"))
                 .filter(F.col("_k") == len(levels)).select(spec.participant))
    return per.join(enough, spec.participant, "left_semi")


def clean_panel(win: DataFrame, trials: DataFrame, counts: DataFrame, spec: PanelSpec = GAZE_SPEC) -> DataFrame:
    """Window samples of usable trials of the participants in ``counts``."""
    ok = trials.filter("usable").join(counts.select(spec.participant).distinct(), spec.participant, "left_semi")
    return win.join(ok.select(spec.trial), spec.trial, "left_semi")


def _explode_aois(agg: DataFrame, spec: PanelSpec, keys: list) -> DataFrame:
    pairs = [F.struct(F.lit(label).alias("AOI"), F.col(f"_y{i}").alias("SamplesInAOI"))
             for i, (label, _) in enumerate(spec.aois)]
    return agg.select(*keys, "SamplesTotal", F.inline(F.array(*pairs)))


def aoi_measures(agg: DataFrame) -> DataFrame:
    """Add Prop, Elog, Weights, ArcSin and LogitAdjusted.

    LogitAdjusted replaces proportions of 0 and 1 by half the smallest non-zero
    proportion of the same AOI over the whole input (and its complement); that
    per-AOI constant is a two-row aggregate joined back on the AOI.
    """
    m = proportion_measures("SamplesInAOI", "SamplesTotal")
    out = agg.select("*", *[c.alias(k) for k, c in m.items()])
    eps = out.groupBy("AOI").agg((F.min(F.when(F.col("Prop") > 0, F.col("Prop"))) / 2).alias("_eps"))
    out = out.join(F.broadcast(eps), "AOI", "left")
    return out.withColumn("LogitAdjusted", adjusted_logit("Prop", "_eps")).drop("_eps")


def trial_proportions(clean: DataFrame, spec: PanelSpec = GAZE_SPEC, extra_keys: tuple = ()) -> DataFrame:
    """Per trial (and ``extra_keys``) and AOI: hits, valid samples and the
    proportion transforms."""
    keys = [spec.trial, spec.participant, spec.condition, *spec.participant_cols, *spec.trial_cols, *extra_keys]
    aggs = [F.count_if(~F.col(spec.lost)).alias("SamplesTotal")]
    aggs += [F.count_if(F.col(hit)).alias(f"_y{i}") for i, (_, hit) in enumerate(spec.aois)]
    agg = clean.groupBy(*keys).agg(*aggs)
    long = _explode_aois(agg, spec, keys)
    return aoi_measures(long)


def time_bins(clean: DataFrame, spec: PanelSpec = GAZE_SPEC, bin_ms: int = DEFAULT.bin_ms) -> DataFrame:
    """Per trial, time bin and AOI, with ``TimeBin = floor(t / bin_ms)`` and
    ``Time = bin_ms * TimeBin``.  Bins whose samples are all lost remain, with
    null proportions."""
    binned = clean.withColumn("TimeBin", F.floor(F.col(spec.time) / bin_ms).cast("int")) \
                  .withColumn("Time", (F.col("TimeBin") * bin_ms).cast("long"))
    return trial_proportions(binned, spec, extra_keys=("TimeBin", "Time"))


def participant_means(props: DataFrame, spec: PanelSpec = GAZE_SPEC, aoi: str = "target_look") -> DataFrame:
    """Unweighted mean of the trials' proportions per participant and
    condition, skipping trials without valid samples."""
    keys = [spec.participant, spec.condition, *spec.participant_cols]
    return (props.filter(F.col("AOI") == aoi).groupBy(*keys)
                 .agg(F.avg("Prop").alias("Prop"), F.count("Prop").alias("n_trials")))


def orthogonal_basis(times: list, max_degree: int = 7) -> list:
    """Orthonormal polynomial values over distinct ``times`` (each counted
    once), unit sum of squares, positive leading coefficient.  Returns one
    tuple (time, ot1..ot_max) per time; degrees above m-1 are None."""
    ts = np.array(sorted(set(float(t) for t in times)))
    m = len(ts)
    out = [[int(t)] + [None] * max_degree for t in ts]
    deg = min(max_degree, m - 1)
    if deg < 1:
        return [tuple(r) for r in out]
    lo, hi = ts.min(), ts.max()
    x = (2 * ts - lo - hi) / (hi - lo)
    V = np.vander(x, deg + 1, increasing=True)
    Q, R = np.linalg.qr(V)
    for d in range(1, deg + 1):
        q = Q[:, d] * np.sign(R[d, d])
        for i in range(m):
            out[i][d] = float(q[i])
    return [tuple(r) for r in out]


def time_basis(bins: DataFrame, max_degree: int = 7, time: str = "Time") -> DataFrame:
    """Orthogonal time terms ``ot1..ot<max_degree>`` over the distinct bin times.

    The distinct times are bounded by the analysis window divided by the bin
    width (16 for 400-2000 ms in 100 ms bins), so they are collected and the
    basis is built on the driver, then returned as a small DataFrame.
    """
    spark = bins.sparkSession
    times = [r[0] for r in bins.select(time).distinct().collect()]
    rows = orthogonal_basis(times, max_degree)
    schema = T.StructType([T.StructField(time, T.LongType())] +
                          [T.StructField(f"ot{d}", T.DoubleType()) for d in range(1, max_degree + 1)])
    return spark.createDataFrame(rows, schema)
