"""How looking unfolds within trials: spans that differ between conditions, single looks, and the speed of turning to the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eyeflow.config import DEFAULT
from eyeflow.operators import clusters, looks
from eyeflow.plans.common import Looking, result_table, shared

CFG = DEFAULT


def _usable_samples(spark: SparkSession, d: str) -> DataFrame:
    """All samples of usable trials, those outside the analysis window too."""
    looking = Looking(spark, d, CFG)
    return looking.panel.join(looking.clean.select("trial_unique").distinct(), "trial_unique", "left_semi")


def looking_time_clusters(spark: SparkSession, d: str) -> DataFrame:
    """Time spans in which target looking differs between mixed and single-language trials."""
    bins = Looking(spark, d, CFG).bins().where("AOI = 'target_look' and Prop is not null")
    means = bins.groupBy("Time", "study_id").agg(*(F.avg(F.when(F.col("trial_type") == name, F.col("Prop"))).alias(name) for name in CFG.conditions))
    found = clusters.time_clusters(means.select(F.col("study_id").alias("child"), F.col("Time").alias("time"), F.expr("Mixed - Single").alias("diff")), CFG.bin_ms)
    # Times at which no child has both conditions stay in the report.
    times = bins.select(F.col("Time").cast("bigint").alias("Time")).distinct()
    return times.join(found.withColumnRenamed("time", "Time"), "Time", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


@result_table
def trial_looks(spark: SparkSession, d: str) -> DataFrame:
    """Each usable trial's successive looks at the two pictures."""
    return looks.successive_looks(_usable_samples(spark, d)).select(*looks.TRIAL, "look", "picture", "start_ms", "end_ms", "n_samples")


def target_shift_latency(spark: SparkSession, d: str) -> DataFrame:
    """How fast children turn from the distractor to the named target, per child and condition."""
    trials = shared(spark, d, "shift_latencies", lambda: looks.shift_latencies(_usable_samples(spark, d)))
    return looks.mean_latencies(trials)
