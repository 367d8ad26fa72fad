"""Session helpers: building a session and cutting lineage safely."""

from __future__ import annotations

import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "eyeflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution switched on.

    On a cluster leave ``master`` unset and let the launcher decide; size
    ``shuffle_partitions`` so that one shuffle partition holds roughly
    128-256 MB of the largest shuffle.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    return d or None


def materialize(df: DataFrame) -> DataFrame:
    """Materialise a small, repeatedly read intermediate.

    With ``spark.checkpoint.dir`` set (the shared folder of the cluster) the
    frame is checkpointed there, which cuts its lineage and survives the loss
    of executors.  Without it the frame is persisted in memory and on disk,
    and lost blocks are recomputed from lineage.
    """
    spark = df.sparkSession
    d = checkpoint_dir(spark)
    if d:
        spark.sparkContext.setCheckpointDir(d)
        return df.checkpoint(eager=True)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


def result_folder(spark: SparkSession) -> str:
    """Where jobs write their result tables.

    ``spark.eyeflow.output.dir`` names the folder; without it tables go below
    the shared checkpoint folder.  A local session with neither gets a
    temporary folder; a cluster must name one.
    """
    base = spark.conf.get("spark.eyeflow.output.dir", None) or checkpoint_dir(spark)
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.eyeflow.output.dir or spark.checkpoint.dir to a folder that all executors share")
    base = tempfile.mkdtemp(prefix="eyeflow-")
    spark.conf.set("spark.eyeflow.output.dir", base)
    return base
