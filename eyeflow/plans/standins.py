"""Stand-in panels built from the shared benchmark tables.

They exercise the same operators as the study data on tables of a different
shape, as a cross-engine check:

* ``events``  -> a gaze panel: each user is a participant, every 8 events a
  trial, clicks and purchases look at the target, views at the distractor.
* ``lineitem`` -> a dense two-channel pupil signal: each supplier is a
  participant, every 50 line items a trial sampled every 50 ms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eyeflow.config import DEFAULT, PanelSpec
from eyeflow.operators import gaze, signal, stats
from eyeflow.operators.sequence import number_rows
from eyeflow.sources.tables import load

EVENT_SPEC = PanelSpec(participant="user_id", trial="trial_key", condition="trial_type", time="time",
                       lost="lost", aois=(("target", "target_hit"), ("distractor", "distractor_hit")))


def _hour_block(ts: str):
    """Hours since 1970 of a timestamp without time zone; monotone in ts."""
    return F.datediff(F.col(ts).cast("date"), F.lit("1970-01-01").cast("date")) * 24 + F.hour(ts)


def events_panel(events: DataFrame) -> DataFrame:
    e = events.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    e = number_rows(e, ["user_id"], [F.col("ts"), F.col("event_id"), F.asc_nulls_last("event_type")],
                    _hour_block("ts"), out="rn")
    trial = (F.floor(F.col("rn") / 8) + 1).cast("long")
    et = F.col("event_type")
    target = et.isin("click", "purchase")
    distractor = et == "view"
    return e.select(
        "user_id", trial.alias("trial"),
        F.concat_ws("_", F.col("user_id").cast("string"), trial.cast("string")).alias("trial_key"),
        F.when(trial % 2 == 1, "Single").otherwise("Mixed").alias("trial_type"),
        (400 + 200 * (F.col("rn") % 8)).alias("time"),
        (~F.coalesce(target | distractor, F.lit(False))).alias("lost"),
        F.coalesce(target, F.lit(False)).alias("target_hit"),
        F.coalesce(distractor, F.lit(False)).alias("distractor_hit"))


def events_target_looking(spark: SparkSession, d: str) -> DataFrame:
    """Looking-time analysis end to end on the events stand-in panel: per
    condition, users' mean target proportion tested against 0.5."""
    spec, cfg = EVENT_SPEC, DEFAULT
    p = events_panel(load(spark, d, "events"))
    win = gaze.in_window(p, spec, cfg.window_start_ms, cfg.window_end_ms)
    trials = gaze.trial_loss(win, spec, cfg.max_trackloss)
    counts = gaze.usable_counts(trials, spec, cfg.conditions, cfg.min_trials)
    clean = gaze.clean_panel(win, trials, counts, spec)
    means = gaze.participant_means(gaze.trial_proportions(clean, spec), spec, aoi="target")
    t = stats.one_sample_t(means, "Prop", ["trial_type"], cfg.chance)
    return t.select("trial_type", "n", "mean", "t", "df", "p_value")


def lineitem_signal(lineitem: DataFrame) -> DataFrame:
    """Dense two-channel stand-in signal, one row per supplier, trial, time."""
    li = lineitem
    order = [F.asc_nulls_last(c) for c in ("l_shipdate", "l_orderkey", "l_linenumber", "l_partkey", "l_quantity",
                                "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_linestatus")]
    block = F.datediff(F.col("l_shipdate").cast("date"), F.lit("1970-01-01").cast("date"))
    li = number_rows(li, ["l_suppkey"], order, block, out="rn")
    return li.select(
        F.col("l_suppkey").alias("participant"), (F.floor(F.col("rn") / 50) + 1).cast("long").alias("trial"),
        (50 * (F.col("rn") % 50) - 200).cast("long").alias("time"),
        F.when(F.col("l_partkey") % 11 == 0, None).otherwise(3 + F.col("l_quantity") / 50).alias("left"),
        F.when(F.col("l_partkey") % 13 == 0, None)
        .otherwise(3 + F.col("l_quantity") / 55 + F.col("l_discount")).alias("right"))


def lineitem_pupil_signal(spark: SparkSession, d: str) -> DataFrame:
    """Pupil cleaning, smoothing and baseline correction on the lineitem
    stand-in signal."""
    s = lineitem_signal(load(spark, d, "lineitem"))
    out = signal.preprocess(s, trial=["participant", "trial"], time="time", left="left", right="right",
                            baseline_pred=F.col("time") < 0, degree=DEFAULT.smooth_degree)
    return out.select("participant", "trial", "time", "mean_pupil", "smooth", "baseline", "pupil_baseline")
