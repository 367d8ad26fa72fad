"""Audits of the raw inputs and the design tables: box geometry, export
health per recording, hand-coded log contents, design consistency, word
onsets and a data dictionary of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from eyeflow.config import DEFAULT
from eyeflow.operators import regions
from eyeflow.operators.ingest import trackloss_flag
from eyeflow.sources.schemas import RAW_TABLES
from eyeflow.plans.common import result_table, shared
from eyeflow.sources.tables import frame_columns, load, split_by_rules

CFG = DEFAULT


def aoi_rectangle_check(spark: SparkSession, d: str) -> DataFrame:
    """Boxes that are not axis-aligned rectangles or sit on fractional pixels."""
    return regions.failed_checks(load(spark, d, "aoi_boxes"))


def canonical_aois(spark: SparkSession, d: str) -> DataFrame:
    """One box per object and screen side."""
    return regions.canonical_boxes(load(spark, d, "aoi_boxes"))


def tracker_rules() -> dict:
    """Row rules of the tracker export: what a well-formed row looks like."""
    c = F.col
    sample = c("studio_event").isNull()
    valid = lambda v: c(v).between(0, 4)
    return {
        "recording_name": c("recording_name").rlike(r"^[^_]+_[^_]+_[^_]+$"),
        "recording_timestamp": c("recording_timestamp").between(0, c("recording_duration")),
        "validity_left": ~sample | valid("validity_left"),
        "validity_right": ~sample | valid("validity_right"),
        "studio_event": sample | c("studio_event").isin("MovieStart", "MovieEnd"),
    }


def tracker_quarantine(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the export into rows fitting the declared schema and its rules,
    and quarantined rows tagged with the rules they break."""
    return split_by_rules(samples, tracker_rules())


def tracker_export_audit(spark: SparkSession, d: str) -> DataFrame:
    """Per recording: rows, distinct rows, markers, lost samples, invalid
    validity codes, timestamps beyond the recording and clip count.  Rows that
    break a rule of the export also go to the table ``tracker_quarantine``."""
    s = load(spark, d, "gaze_samples")
    shared(spark, d, "tracker_quarantine", lambda: tracker_quarantine(s)[1])
    sample = F.col("studio_event").isNull()
    bad_v = lambda v: F.col(v).isNull() | ~F.col(v).between(0, 4)
    ts = F.col("recording_timestamp")
    a = s.groupBy("recording_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~sample).alias("n_markers"),
        F.count_if(sample & trackloss_flag()).alias("n_lost"),
        F.count_if(sample & (bad_v("validity_left") | bad_v("validity_right"))).alias("n_bad_validity"),
        F.count_if((ts < 0) | (ts > F.col("recording_duration"))).alias("n_beyond"),
        F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"), F.count_distinct("media_name").alias("n_media"))
    # Equal rows meet before they are compared: few repeat, so a task that compared its own share
    # of the file first would hold nearly all of it.
    second = F.floor(ts / 1000).alias("second")
    dist = (s.select("*", second).repartition("recording_name", "second").dropDuplicates()
             .groupBy("recording_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    j = a.join(dist, "recording_name")
    return j.select("recording_name", "n_rows", "n_distinct", "n_markers",
                    (F.col("n_rows") - F.col("n_markers")).alias("n_samples"), "n_lost", "n_bad_validity",
                    "n_beyond", "min_ts", "max_ts", "n_media")


def coded_log_audit(spark: SparkSession, d: str) -> DataFrame:
    """Per child code of the hand-coded log: rows, distinct rows, malfunction
    trials and frame cells by code."""
    c = load(spark, d, "coded_trials")
    frames = frame_columns(c)
    cells = F.array(*[F.col(x) for x in frames])
    packed = c.select("*", cells.alias("_cells"))
    count_where = lambda pred: F.size(F.filter("_cells", pred))
    a = packed.groupBy("sub_num").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prescreen_notes") == "Equipment Malfunction").alias("n_malfunction"),
        F.sum(count_where(lambda x: x == "1")).alias("n_target"),
        F.sum(count_where(lambda x: x == "0")).alias("n_distractor"),
        F.sum(count_where(lambda x: x.isNull() | x.isin(".", "-"))).alias("n_missing"),
        F.sum(count_where(lambda x: x.isNotNull() & ~x.isin("1", "0", ".", "-"))).alias("n_other"))
    dist = c.dropDuplicates().groupBy("sub_num").agg(F.count(F.lit(1)).alias("n_distinct"))
    j = a.join(dist, "sub_num")
    return j.select("sub_num", "n_rows", "n_distinct", "n_malfunction",
                    *[F.col(k).cast("long").alias(k) for k in ("n_target", "n_distractor", "n_missing", "n_other")])


def design_table_check(spark: SparkSession, d: str) -> DataFrame:
    """Per presentation order: trials by condition, distinct targets, slot
    clashes, targets without a pair or without a word onset."""
    o = load(spark, d, "trial_orders")
    pairs = load(spark, d, "object_pairs").select(F.col("target").alias("_pt")).distinct() \
        .withColumn("_has_pair", F.lit(True))
    ons = load(spark, d, "word_onsets").select(F.col("target").alias("_ot"), F.col("trial_type").alias("_oy")) \
        .distinct().withColumn("_has_onset", F.lit(True))
    j = (o.join(pairs, o.target == pairs._pt, "left")
          .join(ons, (o.target == ons._ot) & (o.trial_type == ons._oy), "left"))
    return j.groupBy("study_order").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count_if(F.col("trial_type") == "Single").alias("n_single"),
        F.count_if(F.col("trial_type") == "Mixed").alias("n_mixed"),
        F.count_distinct("target").alias("n_targets"),
        (F.count(F.lit(1)) - F.count_distinct("trial_number")).alias("n_slot_clash"),
        F.count_if(F.col("_has_pair").isNull()).alias("n_no_pair"),
        F.count_if(F.col("_has_onset").isNull()).alias("n_no_onset"))


def onset_summary(spark: SparkSession, d: str) -> DataFrame:
    """How long the article precedes the noun, per site and language."""
    w = load(spark, d, "word_onsets")
    lead = (F.lit(CFG.noun_onset_ms) - F.col("article_onset")).cast("long")
    g = w.groupBy("testing_location", "study_language").agg(
        F.count(F.lit(1)).alias("n"), F.avg(lead).alias("mean_lead"), F.stddev_samp(lead).alias("sd_lead"),
        F.min(lead).alias("min_lead"), F.max(lead).alias("max_lead"))
    return g.withColumn("sd_lead", F.when(F.col("n") >= 2, F.col("sd_lead")))


def profile_columns(tables: dict, max_levels: int = 10) -> DataFrame:
    """Type, rows, nulls, distinct values, range and levels of every column of named tables.

    Columns of one type are stacked, whatever their table, and reduced to distinct
    values with their counts; all else follows from those.  Values keep their type,
    so that numbers are hashed, shuffled and compared as numbers.
    """
    spark = next(iter(tables.values())).sparkSession
    columns, stacks = [], {}
    for table, df in tables.items():
        cells = {}
        for field in df.schema.fields:
            # Whole numbers of any width go together.
            dtype = "bigint" if isinstance(field.dataType, T.IntegralType) else field.dataType.simpleString()
            column = field.name.replace("`", "``")
            cells.setdefault(dtype, []).append(f"struct({len(columns)} as at, cast(`{column}` as {dtype}) as v)")
            columns.append((len(columns), table, field.name, field.dataType.simpleString()))
        for dtype, own in cells.items():
            stacks.setdefault(dtype, []).append(df.selectExpr(f"inline(array({', '.join(own)}))"))
    parts = []
    for stack in stacks.values():
        values = reduce(DataFrame.union, stack).groupBy("at", "v").agg(F.count("*").alias("n"))
        sums = values.groupBy("at").agg(
            F.sum("n").alias("n_rows"), F.sum(F.when(F.col("v").isNull(), F.col("n"))).alias("n_null"), F.count("v").alias("n_distinct"),
            F.min("v").cast("string").alias("min_value"), F.max("v").cast("string").alias("max_value"))
        # One row per column, so this side stays small.
        few = F.broadcast(sums.filter(F.col("n_distinct").between(1, max_levels)).select("at"))
        levels = values.filter(F.col("v").isNotNull()).join(few, "at", "left_semi").groupBy("at").agg(F.array_sort(F.collect_list("v")).alias("_l"))
        parts.append(sums.join(levels.selectExpr("at", "array_join(cast(_l as array<string>), '|') as levels"), "at", "left"))
    named = spark.createDataFrame(columns, "at int, table_name string, column_name string, spark_type string")
    found = named.join(reduce(DataFrame.union, parts), "at", "left").fillna(0, ["n_rows", "n_null", "n_distinct"])
    return found.select("table_name", "column_name", "spark_type", "n_rows", "n_null", "n_distinct", "min_value", "max_value", "levels")


@result_table
def data_dictionary_profile(spark: SparkSession, d: str) -> DataFrame:
    """Type, nulls, distinct values, range and levels of every raw column."""
    return profile_columns({name: load(spark, d, name) for name in RAW_TABLES})


# DuckDB SQL (tables registered as views under their names)
# stating exactly what the audit queries above return.

AOI_RECTANGLE_CHECK_SQL = """
WITH c AS (
  SELECT *,
         coalesce(x1 = x4 AND x2 = x3 AND y1 = y2 AND y3 = y4 AND x1 < x2 AND y1 < y3, false) AS rect,
         coalesce(x1 = floor(x1) AND x2 = floor(x2) AND x3 = floor(x3) AND x4 = floor(x4)
                  AND y1 = floor(y1) AND y2 = floor(y2) AND y3 = floor(y3) AND y4 = floor(y4), false) AS whole
  FROM aoi_boxes)
SELECT aoi_name, 'not_rectangle' AS "check", x1, x2, x3, x4, y1, y2, y3, y4 FROM c WHERE NOT rect
UNION ALL
SELECT aoi_name, 'half_pixel' AS "check", x1, x2, x3, x4, y1, y2, y3, y4 FROM c WHERE NOT whole
"""

CANONICAL_AOIS_SQL = """
WITH c AS (
  SELECT split_part(aoi_name, '_', 3) AS object, split_part(aoi_name, '_', 5) AS side, x1, x2, y1, y3,
         coalesce(x1 = x4 AND x2 = x3 AND y1 = y2 AND y3 = y4 AND x1 < x2 AND y1 < y3, false) AS rect,
         coalesce(x1 = floor(x1) AND x2 = floor(x2) AND x3 = floor(x3) AND x4 = floor(x4)
                  AND y1 = floor(y1) AND y2 = floor(y2) AND y3 = floor(y3) AND y4 = floor(y4), false) AS whole
  FROM aoi_boxes),
names AS (SELECT object, side, count(*) AS n_names FROM c GROUP BY object, side),
cand AS (SELECT object, side, x1, x2, y1, y3, count(*) AS n_rows FROM c WHERE rect AND whole
         GROUP BY object, side, x1, x2, y1, y3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY object, side ORDER BY n_rows DESC, x2 - x1, x1, y1, y3) AS r
           FROM cand)
SELECT r.object, r.side, r.x1 AS x_left, r.x2 AS x_right, r.y1 AS y_top, r.y3 AS y_bottom, r.x2 - r.x1 AS width,
       r.n_rows, n.n_names
FROM ranked r JOIN names n ON r.object = n.object AND r.side = n.side
WHERE r.r = 1
"""

TRACKER_EXPORT_AUDIT_SQL = """
WITH a AS (
  SELECT recording_name, count(*) AS n_rows,
         count(*) FILTER (WHERE studio_event IS NOT NULL) AS n_markers,
         count(*) FILTER (WHERE studio_event IS NULL AND coalesce(gaze_point_x_adc_spx IS NULL
                          OR gaze_point_y_adc_spx IS NULL OR (validity_left > 1 AND validity_right > 1), false))
           AS n_lost,
         count(*) FILTER (WHERE studio_event IS NULL AND (validity_left IS NULL OR validity_left NOT BETWEEN 0 AND 4
                          OR validity_right IS NULL OR validity_right NOT BETWEEN 0 AND 4)) AS n_bad_validity,
         count(*) FILTER (WHERE recording_timestamp < 0 OR recording_timestamp > recording_duration) AS n_beyond,
         min(recording_timestamp) AS min_ts, max(recording_timestamp) AS max_ts,
         count(DISTINCT media_name) AS n_media
  FROM gaze_samples GROUP BY recording_name),
d AS (SELECT recording_name, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM gaze_samples) GROUP BY recording_name)
SELECT a.recording_name, n_rows, n_distinct, n_markers, n_rows - n_markers AS n_samples, n_lost, n_bad_validity,
       n_beyond, min_ts, max_ts, n_media
FROM a JOIN d ON a.recording_name = d.recording_name
"""

DESIGN_TABLE_CHECK_SQL = """
SELECT o.study_order, count(*) AS n_trials,
       count(*) FILTER (WHERE o.trial_type = 'Single') AS n_single,
       count(*) FILTER (WHERE o.trial_type = 'Mixed') AS n_mixed,
       count(DISTINCT o.target) AS n_targets,
       count(*) - count(DISTINCT o.trial_number) AS n_slot_clash,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM object_pairs p WHERE p.target = o.target)) AS n_no_pair,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM word_onsets w
                                          WHERE w.target = o.target AND w.trial_type = o.trial_type)) AS n_no_onset
FROM trial_orders o GROUP BY o.study_order
"""

ONSET_SUMMARY_SQL = """
SELECT testing_location, study_language, count(*) AS n, avg(3000 - article_onset) AS mean_lead,
       CASE WHEN count(*) >= 2 THEN stddev_samp(3000 - article_onset) END AS sd_lead,
       min(3000 - article_onset)::BIGINT AS min_lead, max(3000 - article_onset)::BIGINT AS max_lead
FROM word_onsets GROUP BY testing_location, study_language
"""
