"""Passing texts through Python in batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand columns to Python in batches of a few megabytes, from now on in this session.

    By default a batch holds up to 64 MB.  Spark keeps several copies of it
    outside the heap for every running task, which small executors cannot afford.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def slices(batch: pa.RecordBatch | pa.Array, texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch | pa.Array]:
    """Cut a batch so that each part holds about ``limit`` bytes of text, and one row at least."""
    if len(batch) == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
