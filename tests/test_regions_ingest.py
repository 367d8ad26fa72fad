from pyspark.sql import functions as F

from eyeflow.functions.columns import strictly_inside
from eyeflow.operators import ingest, regions
from eyeflow.sources.schemas import GAZE_SAMPLES


def test_point_on_edge_or_missing_is_outside(spark):
    df = spark.createDataFrame([(5.0, 5.0), (0.0, 5.0), (10.0, 5.0), (None, 5.0), (5.0, 10.0)], "x double, y double")
    got = [r[0] for r in df.select(strictly_inside("x", "y", F.lit(0.0), F.lit(10.0), F.lit(0.0), F.lit(10.0)))
           .collect()]
    assert got == [1, 0, 0, 0, 0]


def _box(name, x1, x2, y1, y3, **kw):
    v = dict(x1=x1, x2=x2, x3=x2, x4=x1, y1=y1, y2=y1, y3=y3, y4=y3)
    v.update(kw)
    return (name, *[float(v[k]) for k in ("x1", "x2", "x3", "x4", "y1", "y2", "y3", "y4")])


def test_checks_and_canonical_choice(spark):
    rows = [
        _box("EN_Target_Cup_Single_L", 10, 110, 20, 120),
        _box("FR_Distractor_Cup_Mixed_L", 10, 110, 20, 120),
        _box("EN_Target_Cup_Mixed_L", 10, 100, 20, 120),          # narrower, held once
        _box("EN_Target_Cup_Single_R", 10.5, 110, 20, 120),       # half pixel
        _box("EN_Target_Cup_Mixed_R", 300, 400, 20, 120, x4=301),  # corner off the rectangle
        _box("FR_Target_Cup_Mixed_R", 300, 400, 20, 120),
    ]
    aois = spark.createDataFrame(rows, "aoi_name string, x1 double, x2 double, x3 double, x4 double, "
                                       "y1 double, y2 double, y3 double, y4 double")
    fails = {(r["aoi_name"], r["check"]) for r in regions.failed_checks(aois).collect()}
    assert fails == {("EN_Target_Cup_Single_R", "half_pixel"), ("EN_Target_Cup_Mixed_R", "not_rectangle")}
    boxes = {(r["object"], r["side"]): r for r in regions.canonical_boxes(aois).collect()}
    assert boxes[("Cup", "L")]["x_right"] == 110 and boxes[("Cup", "L")]["n_rows"] == 2
    assert boxes[("Cup", "L")]["n_names"] == 3
    assert boxes[("Cup", "R")]["x_left"] == 300 and boxes[("Cup", "R")]["n_names"] == 3


def _sample(rec, ts, media, event=None, x=500.0, y=500.0, vl=0, vr=0):
    row = dict.fromkeys(GAZE_SAMPLES.fieldNames())
    row.update(recording_name=rec, recording_duration=10 ** 6, media_name=media, recording_timestamp=ts,
               studio_event=event, gaze_point_x_adc_spx=x, gaze_point_y_adc_spx=y, validity_left=vl,
               validity_right=vr, pupil_left=3.0, pupil_right=3.1)
    return tuple(row[k] for k in GAZE_SAMPLES.fieldNames())


def test_tracker_trials_numbering_markers_and_repeats(spark):
    rec = "LexSwitch_S1_E1"
    rows = [
        _sample(rec, 100, "Cup_EngSingle_L.wmv", "MovieStart"),
        _sample(rec, 100, "Cup_EngSingle_L.wmv"),
        _sample(rec, 117, "Cup_EngSingle_L.wmv"),
        _sample(rec, 117, "Cup_EngSingle_L.wmv"),                 # repeated row
        _sample(rec, 200, "Filler_Clip1.wmv"),
        _sample(rec, 300, "Cup_EngSingle_L.wmv", "MovieStart"),   # same clip shown again
        _sample(rec, 310, "Cup_EngSingle_L.wmv", x=None),
        _sample(rec, 327, "Cup_EngSingle_L.wmv", vl=2, vr=3),
        _sample(rec, 400, "Hat_FrMixed_R.wmv"),
        _sample(rec, 417, "Hat_FrMixed_R.wmv", vl=2, vr=0),
    ]
    s = spark.createDataFrame(rows, GAZE_SAMPLES)
    kept = spark.createDataFrame([("S1",)], "study_id string")
    t = ingest.tracker_trials(s, kept).withColumn("lost", ingest.trackloss_flag())
    got = sorted((r["trial_number"], r["recording_timestamp"], r["time_from_zero"], r["trial_type"], r["lost"],
                  r["trial_number_type"]) for r in t.collect())
    # Runs are counted among test-clip rows only, so the clip shown again
    # after a filler continues the same trial and clock.
    assert got == [(1, 100, 0, "Single", False, 1), (1, 117, 17, "Single", False, 1),
                   (1, 310, 210, "Single", True, 1), (1, 327, 227, "Single", True, 1),
                   (2, 400, 0, "Mixed", False, 1), (2, 417, 17, "Mixed", False, 1)]


def test_coded_site_decoding(spark):
    # Made-up hand-coded log rows for the test: a repeated header, a
    # malfunction trial, a blank note and unusual cell codes.
    cols = ["sub_num", "order", "prescreen_notes", "target_side", "target_image", "condition", "f_m33", "f_0", "f_33"]
    rows = [
        ("Sub Num", "Order", "Prescreen Notes", "Target Side", "Target Image", "Condition", "f_m33", "f_0", "f_33"),
        ("7", "Lx3_e1", None, "R", "Pear", "Single", "1", "0", "."),
        ("7", "Lx3_e1", None, "R", "Pear", "Single", "1", "0", "."),
        ("7", "Lx3_e1", "Equipment Malfunction", "l", "Hat", "Single", "1", "1", "1"),
        ("7", "Lx3_e1", "", "l", "Sock", "Switch", "x", "-", None),
        ("8", "Lx3_e1", None, "l", "Sock", "Switch", "1", "1", "1"),
    ]
    coded = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    keep = spark.createDataFrame([("7", "Y", None), ("8", "N", "fussiness")], "study_id string, keeper string, "
                                                                                 "reason string")
    orders = spark.createDataFrame([("e1", "Pear", "r", "Single", 2), ("e1", "Sock", "l", "Mixed", 4)],
                                   "study_order string, target string, target_side string, trial_type string, "
                                   "trial_number int")
    out = ingest.load_coded_site(coded, keep, orders).collect()
    got = sorted((r["target"], r["trial_number"], r["trial_type"], r["time_from_zero"], r["trackloss"],
                  r["target_look"], r["distractor_look"], r["trial_number_type"]) for r in out)
    assert got == [
        ("Pear", 2, "Single", -33, False, 1, 0, 1), ("Pear", 2, "Single", 0, False, 0, 1, 1),
        ("Pear", 2, "Single", 33, True, 0, 0, 1),
        ("Sock", 4, "Mixed", -33, False, 0, 0, 1), ("Sock", 4, "Mixed", 0, True, 0, 0, 1),
        ("Sock", 4, "Mixed", 33, True, 0, 0, 1),
    ]
