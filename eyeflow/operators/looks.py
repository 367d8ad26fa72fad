"""Single looks within trials: when they start and end, and how fast they move to the named picture.

Both operators take a gaze panel whose time 0 is the onset of the target noun.
Lost samples hit no picture and do not end a look.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

TRIAL = ("study_id", "testing_location", "trial_unique", "trial_type", "target")


def successive_looks(panel: DataFrame) -> DataFrame:
    """One row per look: a longest run of samples of a trial that hit the same picture.

    Samples of one time count as one, which hits every picture that any of them
    hits; ``picture`` is target, distractor or both.
    """
    samples = panel.where("target_hit or distractor_hit").groupBy(*TRIAL, "time_from_zero").agg(
        F.max("target_hit").alias("on_target"), F.max("distractor_hit").alias("on_distractor"))
    samples = samples.withColumn("picture", F.expr(
        "case when on_target and on_distractor then 'both' when on_target then 'target' else 'distractor' end"))
    # A trial lasts a few seconds, so its samples fit one task many times over.
    by_time = Window.partitionBy("trial_unique").orderBy("time_from_zero")
    starts = F.coalesce(F.col("picture") != F.lag("picture").over(by_time), F.lit(True)).cast("int")
    looks = samples.withColumn("starts", starts).withColumn("look", F.sum("starts").over(by_time).cast("int"))
    return looks.groupBy(*TRIAL, "look", "picture").agg(
        F.min("time_from_zero").alias("start_ms"), F.max("time_from_zero").alias("end_ms"), F.count("*").alias("n_samples"))


def shift_latencies(panel: DataFrame, stop_ms: int = 2000) -> DataFrame:
    """One row per trial: whether it starts on the distractor, and when it first hits the target after noun onset.

    A trial starts on what is hit at the last time up to 0 at which anything is
    hit.  ``latency`` is null for trials that start elsewhere or don't reach the
    target before ``stop_ms``.
    """
    time = F.col("time_from_zero")
    last = {name: F.max(F.when(F.col(f"{name}_hit") & (time <= 0), time)) for name in ("target", "distractor")}
    first = F.min(F.when(F.col("target_hit") & (time > 0) & (time < stop_ms), time))
    trials = panel.groupBy(*TRIAL).agg(last["target"].alias("on_target"), last["distractor"].alias("on_distractor"), first.alias("first"))
    elsewhere = F.coalesce(F.col("on_distractor") > F.col("on_target"), F.col("on_distractor").isNotNull())
    return trials.select(*TRIAL, elsewhere.alias("distractor_start"), F.when(elsewhere, F.col("first")).alias("latency"))


def mean_latencies(trials: DataFrame) -> DataFrame:
    """Per child and condition: trials, those starting on the distractor, those of them that shift, and the mean latency of these."""
    return trials.groupBy("study_id", "testing_location", "trial_type").agg(
        F.count("*").alias("n_trials"), F.count_if("distractor_start").alias("n_distractor_start"),
        F.count("latency").alias("n_shifts"), F.avg("latency").alias("mean_latency"))
