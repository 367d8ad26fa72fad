"""Areas of interest: checking the box table, choosing one box per object and
side, and testing gaze points against boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from eyeflow.functions.columns import part, strictly_inside

CORNERS = ("x1", "x2", "x3", "x4", "y1", "y2", "y3", "y4")


def rectangle_checks(aois: DataFrame) -> DataFrame:
    """Flag each box: ``is_rectangle`` (top-left, top-right, bottom-right,
    bottom-left corners of an axis-aligned box with positive size) and
    ``whole_pixels`` (all eight corner values whole numbers)."""
    c = F.col
    rect = ((c("x1") == c("x4")) & (c("x2") == c("x3")) & (c("y1") == c("y2")) & (c("y3") == c("y4"))
            & (c("x1") < c("x2")) & (c("y1") < c("y3")))
    whole = F.lit(True)
    for k in CORNERS:
        whole = whole & (c(k) == F.floor(c(k)))
    return aois.withColumn("is_rectangle", F.coalesce(rect, F.lit(False))) \
               .withColumn("whole_pixels", F.coalesce(whole, F.lit(False)))


def failed_checks(aois: DataFrame) -> DataFrame:
    """One row per box and failed check (``not_rectangle``, ``half_pixel``)."""
    d = rectangle_checks(aois)
    fails = F.filter(F.array(F.when(~F.col("is_rectangle"), F.lit("not_rectangle")),
                             F.when(~F.col("whole_pixels"), F.lit("half_pixel"))),
                     lambda x: x.isNotNull())
    return (d.select("aoi_name", F.explode(fails).alias("check"), *CORNERS)
             .select("aoi_name", "check", *CORNERS))


def canonical_boxes(aois: DataFrame) -> DataFrame:
    """One box per object and screen side.

    Object and side are the 3rd and 5th ``_``-parts of the box name.  Among
    boxes passing both checks, the corner set held by most rows wins; ties go
    to the narrower box, then the smaller left edge.
    """
    d = rectangle_checks(aois).select(
        part("aoi_name", "_", 2).alias("object"), part("aoi_name", "_", 4).alias("side"),
        "x1", "x2", "y1", "y3", "is_rectangle", "whole_pixels")
    names = d.groupBy("object", "side").agg(F.count(F.lit(1)).alias("n_names"))
    cands = (d.filter("is_rectangle AND whole_pixels")
              .groupBy("object", "side", "x1", "x2", "y1", "y3")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    w = Window.partitionBy("object", "side").orderBy(F.desc("n_rows"), F.col("x2") - F.col("x1"), "x1", "y1", "y3")
    best = cands.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    return (best.join(names, ["object", "side"])
                .select("object", "side", F.col("x1").alias("x_left"), F.col("x2").alias("x_right"),
                        F.col("y1").alias("y_top"), F.col("y3").alias("y_bottom"),
                        (F.col("x2") - F.col("x1")).alias("width"), "n_rows", "n_names"))


def attach_boxes(samples: DataFrame, boxes: DataFrame, pairs: DataFrame,
                 target: str = "target", side: str = "target_location") -> DataFrame:
    """Attach the target's box (same side) and its paired distractor's box
    (opposite side).  Missing pairs or boxes leave the corners null."""
    b = boxes.select("object", "side", "x_left", "x_right", "y_top", "y_bottom")
    tb = b.select(F.col("object").alias("_tobj"), F.col("side").alias("_tside"),
                  *[F.col(k).alias("t_" + k) for k in ("x_left", "x_right", "y_top", "y_bottom")])
    db = b.select(F.col("object").alias("_dobj"), F.col("side").alias("_dside"),
                  *[F.col(k).alias("d_" + k) for k in ("x_left", "x_right", "y_top", "y_bottom")])
    pr = pairs.select(F.col("target").alias("_ptarget"), F.col("distractor").alias("_distractor")).distinct()
    opposite = F.when(F.col(side) == "L", "R").when(F.col(side) == "R", "L")
    out = (samples
           .join(tb, (F.col(target) == F.col("_tobj")) & (F.col(side) == F.col("_tside")), "left")
           .join(pr, F.col(target) == F.col("_ptarget"), "left")
           .join(db, (F.col("_distractor") == F.col("_dobj")) & (opposite == F.col("_dside")), "left"))
    return out.drop("_tobj", "_tside", "_dobj", "_dside", "_ptarget")


def look_flags(df: DataFrame, x: str, y: str) -> DataFrame:
    """``target_look`` / ``distractor_look``: 1 when the point is strictly
    inside the attached box."""
    return (df.withColumn("target_look", strictly_inside(x, y, "t_x_left", "t_x_right", "t_y_top", "t_y_bottom"))
              .withColumn("distractor_look", strictly_inside(x, y, "d_x_left", "d_x_right", "d_y_top",
                                                             "d_y_bottom")))
