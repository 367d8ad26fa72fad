"""Numbering rows within keys when one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window


def number_within(rows: DataFrame, key: str, order: str, blocks: int, name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``key``, in ascending ``order``.

    ``order`` holds non-negative longs spread evenly over their 63 bits.  Each key is
    sorted in ``blocks`` ranges of them, one task per range, which the counts of
    the ranges before it (keys x blocks rows) join into one numbering.  ``rows``
    must be a written table, so that a repeated task sees the same rows.
    """
    width = (1 << 63) // blocks - (blocks == 1)
    rows = rows.withColumn("_block", F.expr(f"cast({order} div {width}L as int)"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy(key, "_block").agg(F.count("*").alias("_n"))
               .select(key, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")))
    own = F.row_number().over(Window.partitionBy(key, "_block").orderBy(order)) - 1
    return rows.withColumn(name, own).join(offsets, [key, "_block"]).withColumn(
        name, F.col("_offset") + F.col(name)).drop("_block", "_offset")


def row_address(seed: int):
    """A different, evenly spread non-negative long for each row of a table being written."""
    return F.expr(f"xxhash64(monotonically_increasing_id(), {seed}L) & 9223372036854775807L")
