"""Tables that a job writes between its steps, in the cluster's shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


class Workspace:
    """A fresh subfolder of ``spark.checkpoint.dir`` for one run of one job.

    ``save`` writes a frame as Parquet and reads it back, so what follows no
    longer depends on executors that may be lost.  ``drop`` deletes a table
    that this same workspace wrote.  A local session without the setting gets
    a temporary folder; a cluster must name one.
    """

    def __init__(self, spark: SparkSession):
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not spark.sparkContext.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            base = tempfile.mkdtemp(prefix="eyeflow-")
        self.spark = spark
        self.root = f"{base.rstrip('/')}/eyeflow-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path, compression=compression)
        self._written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        if name not in self._written:
            return
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._written.remove(name)
