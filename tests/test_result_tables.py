"""Written result tables, the report's labels and the smoother's reach."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from eyeflow.config import DEFAULT
from eyeflow.plans import audit, growth, standins
from eyeflow.plans.common import Looking, table_path


def test_rows_that_break_a_rule_go_to_the_quarantine_table(spark, tiny):
    audit.tracker_export_audit(spark, tiny)
    stored = spark.read.parquet(table_path(spark, tiny, "tracker_quarantine"))
    assert "broken_rules" in stored.columns


def test_other_settings_give_other_tables(spark, tiny):
    Looking(spark, tiny)
    early = Looking(spark, tiny, replace(DEFAULT, window_start_ms=0, window_end_ms=400)).window
    low, high = early.agg(F.min("time_from_zero"), F.max("time_from_zero")).first()
    assert 0 <= low and high < 400


def test_report_labels():
    assert growth.report_label("p1:testing_location") == "Testing location x Time (Linear)"
    assert growth.report_label("trial_type:testing_location") == "Testing location x Trial type"
    assert [growth.report_label(t) for t in ("(Intercept)", "p2", "Residual")] == ["Intercept", "Time (Quadratic)", "Residual"]


def test_smoothing_reaches_across_a_long_time_range(spark):
    # A straight line over 60 s stays a straight line, though both ends lie far apart.
    points = spark.range(601).select(F.lit("m").alias("measure"), F.lit("Single").alias("trial_type"),
                                     (F.col("id") * 100.0).alias("x"), (F.col("id") * 2.0 + 1).alias("y"))
    far = growth.smoothed(points.where("x = 0 or x >= 40000")).where("time = 0").first()
    assert far["smooth"] == pytest.approx(1.0)
    assert all(abs(r["smooth"] - (r["time"] / 50 + 1)) < 1e-6 for r in growth.smoothed(points).collect())


def test_line_items_without_a_part_keep_both_channels(spark):
    row = ("l_suppkey long, l_orderkey long, l_linenumber int, l_partkey long, l_quantity double, l_extendedprice double, "
           "l_discount double, l_tax double, l_returnflag string, l_linestatus string, l_shipdate date")
    items = spark.createDataFrame([(1, n, 1, part, 10.0, 1.0, 0.1, 0.0, "A", "F", None) for n, part in enumerate([None, 11, 13, 5])], row)
    found = standins.lineitem_signal(items).orderBy("time").collect()
    assert [r["left"] is None for r in found] == [False, True, False, False]
    assert [r["right"] is None for r in found] == [False, False, True, False]
