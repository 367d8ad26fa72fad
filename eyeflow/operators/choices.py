"""One comparison under every combination of defensible analysis choices.

The samples are read once: a trial's counts under each way to cut and screen them
are conditional sums of one aggregation.  Everything after works on a few rows
per trial, so the number of combinations hardly matters.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, functions as F

from eyeflow.functions.columns import proportion_measures
from eyeflow.operators import stats

#: What tells one combination from another.
CHOICES = ("window_start", "max_loss", "away_lost", "measure")


def trial_counts(samples: DataFrame, starts: tuple, end: int) -> DataFrame:
    """Samples, lost samples and looks at the target per trial, start of the window and meaning of "lost".

    With ``away_lost`` a sample that looks at neither picture is lost, otherwise only
    one that its site marks as lost.  Trials without a sample in a window are left out of it.
    """
    time = F.col("time_from_zero")
    marked = F.coalesce("trackloss", F.lit(False))
    target = F.coalesce(F.col("target_look") == 1, F.lit(False))
    away = ~target & ~F.coalesce(F.col("distractor_look") == 1, F.lit(False))
    # A sample without a mark can't be told from a lost one once looks elsewhere are lost too.
    lost = {True: F.coalesce("trackloss", F.lit(True)) | away, False: marked}
    ways = list(product(starts, lost))
    sums = []
    for i, (start, away_lost) in enumerate(ways):
        within = time >= start
        sums += [F.count_if(within).alias(f"_n{i}"), F.count_if(within & lost[away_lost]).alias(f"_lost{i}"),
                 F.count_if(within & target & ~lost[away_lost]).alias(f"_target{i}")]
    trials = samples.filter((time >= min(starts)) & (time < end)).groupBy("trial_unique", "study_id", "trial_type").agg(*sums)
    rows = [F.struct(F.lit(start).cast("int").alias("window_start"), F.lit(away_lost).alias("away_lost"), F.col(f"_n{i}").alias("n_samples"),
                     F.col(f"_lost{i}").alias("n_lost"), F.col(f"_target{i}").alias("n_target")) for i, (start, away_lost) in enumerate(ways)]
    return trials.select("trial_unique", "study_id", "trial_type", F.inline(F.array(*rows))).filter("n_samples > 0")


def compare_under_choices(samples: DataFrame, first: str, second: str, starts: tuple, end: int, limits: tuple, measures: tuple, min_trials: int) -> DataFrame:
    """Paired test of ``first`` minus ``second`` for every combination of choices, those without any pair included.

    ``starts`` are the starts of the analysis window, ``limits`` the largest lost share of
    a usable trial, ``measures`` the names of trial values.  Trials whose samples are all
    lost are never usable.  A child needs ``min_trials`` usable trials of both conditions.
    """
    spark = samples.sparkSession
    trials = trial_counts(samples, starts, end).withColumn("max_loss", F.explode(F.array(*map(F.lit, limits))))
    usable = trials.filter((F.col("n_lost") < F.col("n_samples")) & (F.col("n_lost") / F.col("n_samples") <= F.col("max_loss")))
    values = proportion_measures("n_target", F.col("n_samples") - F.col("n_lost"))
    keys = ["window_start", "max_loss", "away_lost", "study_id"]
    means = usable.filter(F.col("trial_type").isin(first, second)).groupBy(*keys, "trial_type").agg(
        F.count("*").alias("n_trials"), *(F.avg(values[name]).alias(name) for name in measures)).filter(F.col("n_trials") >= min_trials)
    # The paired test leaves out children who lack one of the conditions.
    long = means.select(*keys, "trial_type", F.inline(F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in measures))))
    tests = stats.paired_t(long, "study_id", "trial_type", "value", first, second, by=list(CHOICES))
    grid = spark.createDataFrame(list(product(starts, limits, (True, False), measures)), "window_start int, max_loss double, away_lost boolean, measure string")
    return grid.join(tests, list(CHOICES), "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
