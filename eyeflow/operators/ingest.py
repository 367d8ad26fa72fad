"""Ingestion of both raw formats into cleaned, labelled gaze samples.

* The tracker export is long: one row per 60 Hz sample or clip marker, for a
  whole session.  Trials are runs of the same test clip; their numbering
  needs the recording's order, which is read in spans of time so a very long
  recording does not land in one task.
* The hand-coded log is wide: one row per trial with one text cell per video
  frame.  Trial-level work (ranking, design lookups) happens on the wide
  rows; only then is each frame turned into a row, a narrow operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eyeflow.config import DEFAULT, StudyConfig
from eyeflow.functions.columns import part
from eyeflow.operators import regions, roster as rosters
from eyeflow.operators.sequence import number_rows, number_runs, time_block
from eyeflow.session import materialize
from eyeflow.sources.tables import frame_columns

TRACKER_COLUMNS = ("study_id", "study_order", "trial_number", "trial_type", "target", "target_location",
                   "time_from_zero", "trackloss", "target_look", "distractor_look", "pupil_left",
                   "pupil_right", "trial_number_type")

CODED_COLUMNS = ("study_id", "study_order", "trial_number", "trial_type", "target", "target_side",
                 "time_from_zero", "trackloss", "target_look", "distractor_look", "trial_number_type")


def media_parts(media: str = "media_name") -> dict:
    """Target object, trial type and target side of a test clip name
    ``<Object>_<Eng|Fr><Single|Mixed>_<L|R>.wmv``."""
    stem = F.regexp_replace(F.col(media), r"\.wmv$", "")
    return {
        "target": part(stem, "_", 0),
        "trial_type": F.regexp_replace(part(stem, "_", 1), "Eng|Fr", ""),
        "target_location": part(stem, "_", 2),
    }


def tracker_test_rows(samples: DataFrame, kept_ids: DataFrame, conditions=("Single", "Mixed")) -> DataFrame:
    """Export rows of kept children's test clips (markers and repeats included)."""
    mp = media_parts()
    return (samples
            .filter(mp["trial_type"].isin(list(conditions)))
            .withColumn("study_id", part("recording_name", "_", 1))
            .join(F.broadcast(kept_ids), "study_id", "left_semi")
            .drop("study_id"))


def trial_spans(rows: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Trials of each recording, one row per trial and ``_span`` of time that it touches.

    Trials are runs of equal clip name in time order, clip markers included.
    Each row has the clip, the first and last timestamp within the span, the
    trial's number, its first sample's time ``_t0`` and its rank among the
    child's trials of the same type.  Trials without samples are left out.
    """
    clip, time = F.col("media_name"), F.col("recording_timestamp")
    w = Window.partitionBy("recording_name", "_span").orderBy(time, clip)
    rows = rows.select("recording_name", "_span", time, clip, F.when(F.col("studio_event").isNull(), time).alias("_t0"))
    rows = rows.withColumn("_new", F.when(clip.eqNullSafe(F.lag(clip).over(w)), 0).otherwise(1))
    runs = rows.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = materialize(runs.groupBy("recording_name", "_span", "_run", clip).agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.min("_t0").alias("_t0")).drop("_run"))
    # A trial that crosses from one span into the next is one run again here.
    runs = number_runs(runs, ["recording_name"], ["_first"], "media_name", time_block("_first", 1000 * cfg.block_ms), out="trial_number")
    trials = (runs.groupBy("recording_name", "trial_number", media_parts()["trial_type"].alias("trial_type"))
                  .agg(F.min("_t0").alias("_t0")).filter("_t0 is not null").withColumn("study_id", part("recording_name", "_", 1)))
    trials = number_rows(trials, ["study_id", "trial_type"], ["trial_number", "recording_name"],
                         time_block("trial_number", 1000), out="_rank")
    trials = trials.select("recording_name", "trial_number", "_t0", (F.col("_rank") + 1).cast("int").alias("trial_number_type"))
    return runs.drop("_t0").join(trials, ["recording_name", "trial_number"])


def tracker_trials(samples: DataFrame, kept_ids: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Kept test-clip samples with trial numbers and trial-relative time.

    Rows that repeat count once.  Trials are numbered per recording before clip
    markers are dropped; time is measured from the trial's first remaining sample.
    Whole rows are shuffled once, for the repeats and the trials together.
    """
    rows = tracker_test_rows(samples, kept_ids, cfg.conditions)
    rows = rows.withColumn("_span", time_block("recording_timestamp", cfg.block_ms))
    spans = trial_spans(rows, cfg)
    place = ["recording_name", "media_name", "_span"]
    rows = rows.filter(F.col("studio_event").isNull()).repartition(*place).dropDuplicates()
    rows = rows.join(spans, place).filter(F.col("recording_timestamp").between(F.col("_first"), F.col("_last")))
    mp = media_parts()
    return rows.select(
        "recording_name", "trial_number", part("recording_name", "_", 1).alias("study_id"),
        part("recording_name", "_", 2).alias("study_order"),
        mp["trial_type"].alias("trial_type"), mp["target"].alias("target"),
        mp["target_location"].alias("target_location"), "recording_timestamp",
        "gaze_point_x_adc_spx", "gaze_point_y_adc_spx", "validity_left", "validity_right",
        "pupil_left", "pupil_right", "trial_number_type", (F.col("recording_timestamp") - F.col("_t0")).alias("time_from_zero"))


def trackloss_flag(x: str = "gaze_point_x_adc_spx", y: str = "gaze_point_y_adc_spx",
                   vl: str = "validity_left", vr: str = "validity_right", limit: int = 1):
    """Lost when a coordinate is missing or both eyes' validity codes exceed
    ``limit``."""
    lost = F.col(x).isNull() | F.col(y).isNull() | ((F.col(vl) > limit) & (F.col(vr) > limit))
    return F.coalesce(lost, F.lit(False))


def load_tracker_site(samples: DataFrame, tracker_roster: DataFrame, pairs: DataFrame,
                      aois: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Cleaned, labelled tracker samples of kept children's test trials."""
    kept = rosters.tracker_kept(tracker_roster, cfg).select("study_id")
    t = tracker_trials(samples, kept, cfg)
    boxes = regions.canonical_boxes(aois)
    t = regions.attach_boxes(t, boxes, pairs, target="target", side="target_location")
    t = regions.look_flags(t, "gaze_point_x_adc_spx", "gaze_point_y_adc_spx")
    t = t.withColumn("trackloss", trackloss_flag())
    return t.select(
        "study_id", "study_order", F.col("trial_number").cast("int"), "trial_type", "target", "target_location",
        F.col("time_from_zero").cast("long"), "trackloss", F.col("target_look").cast("int"),
        F.col("distractor_look").cast("int"), "pupil_left", "pupil_right",
        F.col("trial_number_type").cast("int"))


def coded_trial_rows(coded: DataFrame, keepers: DataFrame) -> DataFrame:
    """Wide trial rows of kept children, without repeated header rows,
    malfunction trials, filler trials or repeated rows.

    The frame cells are packed into one array column (``cells``, in frame
    order) first, so the rest of the plan carries 18 columns, not 254.
    """
    frames = frame_columns(coded)
    descriptors = [c for c in coded.columns if c not in set(frames)]
    kept = rosters.coded_kept(keepers).select(F.col("study_id").alias("sub_num"))
    rows = (coded
            .filter(~F.col("sub_num").eqNullSafe("Sub Num"))
            .filter(~F.col("prescreen_notes").eqNullSafe("Equipment Malfunction"))
            .filter(F.col("condition").isin("Single", "Switch"))
            .join(kept, "sub_num", "left_semi")
            .select(*descriptors, F.array(*[F.col(c) for c in frames]).alias("cells")))
    return rows.dropDuplicates()


def frame_time(name: str) -> int:
    """Frame column name to ms from noun onset: ``f_m3100`` -> -3100."""
    body = name[2:]
    return -int(body[1:]) if body.startswith("m") else int(body)


def load_coded_site(coded: DataFrame, keepers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per kept trial and video frame of the hand-coded log."""
    times = [frame_time(c) for c in frame_columns(coded)]
    rows = coded_trial_rows(coded, keepers)
    rows = rows.select(
        F.col("sub_num").alias("study_id"), part("order", "_", 1).alias("study_order"),
        F.when(F.col("condition") == "Switch", "Mixed").otherwise("Single").alias("trial_type"),
        F.col("target_image").alias("target"), "target_side", "cells")
    design = orders.select(F.col("study_order").alias("_do"), F.col("target").alias("_dt"),
                           F.lower("target_side").alias("_ds"), F.col("trial_type").alias("_dtype"),
                           "trial_number").distinct()
    rows = rows.join(
        design,
        (F.col("study_order") == F.col("_do")) & (F.col("target") == F.col("_dt"))
        & (F.lower(F.col("target_side")) == F.col("_ds")) & (F.col("trial_type") == F.col("_dtype")),
        "left")
    w = Window.partitionBy("study_id", "trial_type").orderBy(F.asc_nulls_last("trial_number"), "target")
    rows = rows.select("study_id", "study_order", "trial_number", "trial_type", "target", "target_side", "cells",
                       F.row_number().over(w).alias("trial_number_type"))
    # Wide to long: one row per frame, a narrow expand; the frame's time is
    # looked up by position in a literal array of frame times.
    long = rows.select("study_id", "study_order", "trial_number", "trial_type", "target", "target_side",
                       "trial_number_type", F.posexplode("cells").alias("pos", "v"))
    v = F.col("v")
    missing = v.isNull() | v.isin(".", "-")
    frame_times = F.array(*[F.lit(t).cast("long") for t in times])
    return long.select(
        "study_id", "study_order", F.col("trial_number").cast("int"), "trial_type", "target", "target_side",
        F.element_at(frame_times, F.col("pos") + 1).alias("time_from_zero"), missing.alias("trackloss"),
        F.when(v == "1", 1).otherwise(0).alias("target_look"),
        F.when(v == "0", 1).otherwise(0).alias("distractor_look"),
        F.col("trial_number_type").cast("int"))
