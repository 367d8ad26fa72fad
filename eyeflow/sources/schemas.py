"""Declared schemas of the raw inputs.

Every input is read against a declared ``StructType`` so that a file with a
changed type fails loudly instead of silently widening, and so that the
scan's ``ReadSchema`` is known before any data is touched.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


GAZE_SAMPLES = _struct(
    ("recording_name", S), ("recording_date", T.TimestampNTZType()), ("recording_duration", L),
    ("media_name", S), ("recording_timestamp", L), ("studio_event", S),
    ("fixation_index", I), ("gaze_event_type", S), ("gaze_event_duration", I),
    ("gaze_point_x_adc_spx", D), ("gaze_point_y_adc_spx", D),
    ("eye_tracker_timestamp", L), ("gaze_point_index", L),
    ("gaze_point_left_x_adc_spx", D), ("gaze_point_left_y_adc_spx", D),
    ("gaze_point_right_x_adc_spx", D), ("gaze_point_right_y_adc_spx", D),
    ("distance_left", D), ("distance_right", D),
    ("pupil_left", D), ("pupil_right", D),
    ("validity_left", I), ("validity_right", I),
)

TRACKER_ROSTER = _struct(
    ("study_id", S), ("study_group", S), ("study_order_comp", S), ("first_study", S),
    ("study_language", S), ("child_dom_lang", S), ("gender", S), ("keeper", I),
    ("exclusion", S), ("ethnicity", S), ("prof_eng", I), ("prof_fr", I), ("aoa_en", I),
    ("aoa_fr", I), ("vocab_eng", I), ("vocab_fr", I), ("vocab_total", I), ("lang_mix", I),
    ("edu_years", I), ("age_years", D), ("test_date", T.DateType()),
)

CODED_ROSTER = _struct(
    ("study_id", S), ("gender", S), ("order", S), ("ethnicity", S), ("edu_years", I),
    ("lang_mix", I), ("age_exp_e", I), ("age_exp_s", I), ("age_years", D),
    ("vocab_eng", S), ("vocab_sp", S),
)

KEEPER_LIST = _struct(("study_id", S), ("keeper", S), ("reason", S))
COMPREHENSION = _struct(("subj_id", S), ("comp_e", D), ("comp_s", D))
AOI_BOXES = _struct(("aoi_name", S), *[(f"{a}{i}", D) for a in "xy" for i in range(1, 5)])
OBJECT_PAIRS = _struct(("target", S), ("distractor", S))
WORD_ONSETS = _struct(("target", S), ("study_language", S), ("trial_type", S),
                      ("article_onset", I), ("testing_location", S))
CODED_PUPILS = _struct(("study_id", S), ("target", S), ("trial_type", S), ("time_from_noun", L),
                       ("pupil_left", D), ("pupil_right", D))
TRIAL_ORDERS = _struct(("study_order", S), ("target", S), ("target_side", S),
                       ("trial_type", S), ("trial_number", I))

# Hand-coded log: 17 descriptors, then one column per video frame, named by the
# frame's time relative to target-noun onset (f_m3100 = -3100 ms, f_33 = 33 ms).
CODED_DESCRIPTORS = (
    "sub_num", "months", "sex", "order", "tr_num", "prescreen_notes", "l_image", "c_image",
    "r_image", "target_side", "target_image", "condition", "response", "first_shift_gap",
    "rt", "crit_onset", "crit_offset",
)
FRAME_PATTERN = r"^f_m?\d+$"

# Shared benchmark tables used for the stand-in panels.
EVENTS = _struct(("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L),
                 ("event_type", S), ("value", D), ("props", S))
LINEITEM = _struct(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
    ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
    ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", T.TimestampNTZType()),
)

SCHEMAS = {
    "gaze_samples": GAZE_SAMPLES,
    "tracker_roster": TRACKER_ROSTER,
    "coded_roster": CODED_ROSTER,
    "keeper_list": KEEPER_LIST,
    "comprehension": COMPREHENSION,
    "aoi_boxes": AOI_BOXES,
    "object_pairs": OBJECT_PAIRS,
    "word_onsets": WORD_ONSETS,
    "trial_orders": TRIAL_ORDERS,
    "coded_pupils": CODED_PUPILS,
    "events": EVENTS,
    "lineitem": LINEITEM,
    # coded_trials is all text and as wide as its frame columns; it is read
    # with every column cast to string (see tables.load).
}

RAW_TABLES = ("gaze_samples", "coded_trials", "tracker_roster", "coded_roster", "keeper_list",
              "comprehension", "aoi_boxes", "object_pairs", "word_onsets", "trial_orders")
