"""Incremental ingestion of tracker export files into the cleaned sample table.

Export files arrive in a folder in any order, split anywhere; rows can repeat
across files and rows of a recording can arrive late.  A file-source stream
with the declared schema picks new files up; each micro-batch

1. appends its rows to a raw store, one folder per batch id (overwritten if
   the batch is replayed after a restart, so a replay never doubles rows) and,
   within it, one per bucket of children;
2. rebuilds the cleaned samples of the buckets it touched from every raw row
   stored in them (rows repeated within or across batches count once, trials
   renumbered, times re-zeroed);
3. replaces exactly those buckets of the cleaned table (dynamic partition
   overwrite), leaving all others untouched.

A folder for each child would make the number of files, and the time to move
them into place, grow with the study; the number of buckets is fixed.
Progress lives in the stream's checkpoint, so a stopped run resumes where it
left off, and every write is idempotent per batch.  Once all input is read
the table equals the batch loader's output on the whole export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from eyeflow.config import DEFAULT, StudyConfig
from eyeflow.functions.columns import part
from eyeflow.operators import ingest
from eyeflow.sources.schemas import GAZE_SAMPLES


_STORED = T.StructType([*GAZE_SAMPLES.fields, T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())])
#: Buckets that children are dealt to: folders of a batch's raw rows and of the cleaned table.
BUCKETS = 64
#: Files of a bucket at most, so that a long recording is written by several tasks.
FILES = 8


def _bucket(study_id) -> Column:
    return F.pmod(F.xxhash64(study_id), F.lit(BUCKETS)).cast("int")


def _rebuild(spark: SparkSession, raw_dir: str, out_dir: str, touched: list[int], roster: DataFrame,
             pairs: DataFrame, aois: DataFrame, cfg: StudyConfig) -> None:
    stored = spark.read.schema(_STORED).parquet(raw_dir).filter(F.col("bucket").isin(touched))
    # Without the store's own columns, equal rows of different batches are repeats.
    clean = ingest.load_tracker_site(stored.select(*GAZE_SAMPLES.fieldNames()), roster, pairs, aois, cfg)
    clean = clean.withColumn("bucket", _bucket("study_id"))
    (clean.repartition("bucket", F.pmod(F.xxhash64("study_id", "trial_number"), F.lit(FILES)))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(out_dir))


def start_ingest(spark: SparkSession, source_dir: str, state_dir: str, out_dir: str, roster: DataFrame,
                 pairs: DataFrame, aois: DataFrame, cfg: StudyConfig = DEFAULT, files_per_batch: int = 1,
                 available_now: bool = True):
    """Start the ingest stream; returns the StreamingQuery.

    ``state_dir`` holds the stream checkpoint and the raw store; it must be a
    shared, durable folder on a cluster.
    """
    raw_dir = f"{state_dir.rstrip('/')}/raw"
    stream = (spark.readStream.schema(GAZE_SAMPLES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", _bucket(part("recording_name", "_", 1)))
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{raw_dir}/batch_id={batch_id}")
        touched = spark.read.parquet(f"{raw_dir}/batch_id={batch_id}").select("bucket").distinct().collect()
        _rebuild(spark, raw_dir, out_dir, [r["bucket"] for r in touched], roster, pairs, aois, cfg)

    w = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned sample table written by the ingest stream."""
    df = spark.read.parquet(out_dir)
    return df.select(*ingest.TRACKER_COLUMNS)


def run_ingest(spark: SparkSession, source_dir: str, state_dir: str, out_dir: str, roster: DataFrame,
               pairs: DataFrame, aois: DataFrame, cfg: StudyConfig = DEFAULT, files_per_batch: int = 1) -> DataFrame:
    """Ingest every file currently in ``source_dir`` and return the table."""
    q = start_ingest(spark, source_dir, state_dir, out_dir, roster, pairs, aois, cfg, files_per_batch, True)
    q.awaitTermination()
    return read_clean(spark, out_dir)
