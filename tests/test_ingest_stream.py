"""Files of a tracker export that share rows, read in several runs of the stream."""

from pyspark.sql import functions as F

from eyeflow.plans import looking
from eyeflow.sources.tables import load
from eyeflow.streaming import tracker_ingest
from eyeflow.streaming.tracker_ingest import run_ingest


def test_rows_shared_between_batches_count_once_after_a_restart(spark, tiny, tmp_path):
    export = load(spark, tiny, "gaze_samples")
    tables = [load(spark, tiny, name) for name in ("tracker_roster", "object_pairs", "aoi_boxes")]
    source, state, clean = (str(tmp_path / name) for name in ("export", "state", "clean"))
    early, late = export.where("recording_timestamp < 40000"), export.where("recording_timestamp >= 30000")
    early.coalesce(1).write.parquet(source)
    run_ingest(spark, source, state, clean, *tables)
    late.coalesce(1).write.mode("append").parquet(source)
    found = run_ingest(spark, source, state, clean, *tables)
    expected = looking.load_tracker_site(spark, tiny)
    assert found.count() == expected.count()
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_folders_of_the_cleaned_table_do_not_grow_with_the_children(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(tracker_ingest, "BUCKETS", 2)
    pairs, aois = (load(spark, tiny, name) for name in ("object_pairs", "aoi_boxes"))
    # Made up for the test: one recording under the names of nine children.
    child = load(spark, tiny, "tracker_roster").where("keeper = 1 and study_group = 'LexSwitch'").limit(1)
    first = child.first()["study_id"]
    rows = load(spark, tiny, "gaze_samples").where(F.col("recording_name").contains(first) & (F.col("recording_timestamp") < 60_000))
    names = spark.range(9).select(F.concat(F.lit("T"), F.col("id").cast("string")).alias("name"))
    export = rows.crossJoin(names).withColumn("recording_name", F.replace("recording_name", F.lit(first), "name")).drop("name")
    roster = child.crossJoin(names).withColumn("study_id", F.col("name")).drop("name")
    source, state, clean = (str(tmp_path / name) for name in ("export", "state", "clean"))
    export.coalesce(1).write.parquet(source)
    found = run_ingest(spark, source, state, clean, roster, pairs, aois)
    assert found.select("study_id").distinct().count() == 9
    assert len(list((tmp_path / "clean").glob("*=*"))) <= 2
