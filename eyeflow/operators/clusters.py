"""Time spans in which two conditions differ, tested over the whole time course.

Testing every time bin alone finds differences by chance.  So neighbouring
bins that stand out are taken together, and the sum of their t values is held
against those that arise when the conditions of whole children are swapped at
random (Maris and Oostenveld 2007).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from eyeflow.functions.distributions import t_quantile

#: Swaps tried.  With so few children that there are no more ways than this, every way is tried once.
SWAPS = 4096


def _swapped_sums(children: DataFrame, known: dict | None) -> DataFrame:
    """(swap, time, total): the children's differences added up after each swap; swap 0 leaves all as they are.

    A task sends on one sum for each swap and time, however many children it holds.
    ``known`` numbers the children if every way is tried.
    """
    swaps = 1 << len(known) if known else SWAPS

    def signs(child, seed: int) -> np.ndarray:
        if known:
            bits = np.arange(swaps) >> known[child] & 1
        else:
            bits = np.random.default_rng(seed & (1 << 63) - 1).integers(0, 2, swaps)
            bits[0] = 0
        return 1.0 - 2.0 * bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                sign = signs(row["child"], row["seed"])
                for point in row["points"]:
                    own = sums.setdefault(point["time"], np.zeros(swaps))
                    own += sign * point["diff"]
        for time, own in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(swaps)), pa.array(np.full(swaps, time)), pa.array(own)], names=["swap", "time", "total"])

    return children.mapInArrow(run, "swap bigint, time bigint, total double").groupBy("swap", "time").agg(F.sum("total").alias("total"))


def time_clusters(diffs: DataFrame, step: int, alpha: float = 0.05) -> DataFrame:
    """Test (child, time, diff), one row for each child and time, for spans that differ from zero.

    Returns per time: n, mean_diff, t, and for bins in a cluster its number, the
    sum of its t values and ``p_value``, the share of swaps whose largest cluster
    is at least as large.  A cluster is a longest run of bins ``step`` apart with
    two-sided p below ``alpha`` and the same sign.  ``t`` is null with fewer than
    two children or equal differences.  Rows with a null are left out.
    """
    diffs = diffs.where("child is not null and time is not null and diff is not null").select(
        "child", F.col("time").cast("bigint").alias("time"), F.col("diff").cast("double").alias("diff"))
    few = [r["child"] for r in diffs.select("child").distinct().limit(SWAPS.bit_length()).collect()]
    known = {child: i for i, child in enumerate(sorted(few))} if few and 1 << len(few) <= SWAPS else None
    bins = diffs.groupBy("time").agg(F.count("*").alias("n"), F.sum(F.col("diff") ** 2).alias("squares"))
    bins = bins.withColumn("limit", F.when(F.col("n") > 1, t_quantile(F.lit(1 - alpha / 2), F.col("n") - 1)))
    children = diffs.groupBy("child").agg(F.collect_list(F.struct("time", "diff")).alias("points")).withColumn("seed", F.xxhash64("child"))
    mean = F.col("total") / F.col("n")
    spread = F.col("squares") / F.col("n") - mean ** 2
    # Equal differences leave a spread of rounding errors only.
    t = F.when((F.col("n") > 1) & (spread > 1e-13 * F.col("squares") / F.col("n")), mean / F.sqrt(spread / (F.col("n") - 1)))
    tested = _swapped_sums(children, known).join(bins, "time").select("swap", "time", "n", mean.alias("mean_diff"), t.alias("t"), "limit")
    tested = tested.withColumn("side", F.when(F.abs("t") > F.col("limit"), F.signum("t")))
    by_time = Window.partitionBy("swap").orderBy("time")
    goes_on = (F.lag("side").over(by_time) == F.col("side")) & (F.lag("time").over(by_time) == F.col("time") - step)
    starts = (F.col("side").isNotNull() & ~F.coalesce(goes_on, F.lit(False))).cast("int")
    tested = tested.withColumn("starts", starts).withColumn("cluster", F.when(F.col("side").isNotNull(), F.sum("starts").over(by_time).cast("int")))
    tested = tested.withColumn("cluster_sum", F.when(F.col("side").isNotNull(), F.sum("t").over(Window.partitionBy("swap", "cluster"))))
    largest = tested.groupBy("swap").agg(F.coalesce(F.max(F.abs("cluster_sum")), F.lit(0.0)).alias("largest"))
    # One row with a number for each swap.
    largest = largest.agg(F.collect_list("largest").alias("largest"))
    share = F.size(F.filter("largest", lambda one: one >= F.abs("cluster_sum") - 1e-9)) / F.size("largest")
    return tested.where("swap = 0").crossJoin(F.broadcast(largest)).select(
        "time", "n", "mean_diff", "t", "cluster", "cluster_sum", F.when(F.col("cluster").isNotNull(), share).alias("p_value"))
