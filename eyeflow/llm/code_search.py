"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into four segments of 16 bits, each with its own index.  If
two codes differ in d bits, some segment differs in at most d // 4.  So looking
up every segment value within r bits finds all codes within 4 * r + 3 bits.
The radius r grows by one until the k-th nearest code found lies within that
distance: nothing closer, nor as close, can be missing then.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from eyeflow.llm.grouping import bounds, whole_groups
from eyeflow.llm.workspace import Workspace

SEGMENTS, BITS = 4, 16
#: Codes in one index; queries go to every index and bring back their k best.
INDEX_ROWS = 20_000


def sign_code(vector: Column | str) -> Column:
    """64 signs of a vector as bits; null for a null vector, missing numbers count as 0.

    Up to 64 numbers give one bit each.  In a longer vector bit i is the sign of a
    fixed projection: numbers i, i + 64, i + 128 and so on, those after the first
    added or subtracted by a hash of their position.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector

    def project(i: Column) -> Column:
        signs = F.when(F.size(vector) > i + 64, F.sequence(i + 64, F.size(vector) - 1, F.lit(64))).otherwise(F.array().cast("array<int>"))
        return F.aggregate(signs, F.coalesce(F.get(vector, i).cast("double"), F.lit(0.0)), lambda total, at: total + F.coalesce(
            F.get(vector, at).cast("double"), F.lit(0.0)) * F.when(F.xxhash64(at) % 2 == 0, 1.0).otherwise(-1.0))

    numbers = F.when(F.size(vector) > 64, F.transform(F.sequence(F.lit(0), F.lit(63)), project)).otherwise(vector.cast("array<double>"))
    bits = F.transform(numbers, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("bigint"), i))
                       .otherwise(F.lit(0).cast("bigint")))
    return F.aggregate(bits, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseOR(b))


@cache
def _flips(radius: int) -> np.ndarray:
    """All 16-bit values with exactly ``radius`` bits set."""
    values = np.arange(1 << BITS, dtype=np.uint32)
    return values[np.bitwise_count(values) == radius]


class SegmentIndex:
    """Codes by the value of each of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order, self.starts = [], []
        for segment in range(SEGMENTS):
            values = self._segment(codes, segment)
            self.order.append(np.argsort(values, kind="stable"))
            self.starts.append(np.searchsorted(values[self.order[-1]], np.arange((1 << BITS) + 1)))

    @staticmethod
    def _segment(codes: np.ndarray, segment: int) -> np.ndarray:
        return (codes >> np.uint64(BITS * segment)).astype(np.uint32) & np.uint32((1 << BITS) - 1)

    def nearest(self, code: np.uint64, k: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of all codes no farther than the k-th row (a code counts ``weights`` times)."""
        distance = np.full(len(self.codes), 255, np.uint8)
        for radius in range(BITS + 1):
            for segment in range(SEGMENTS):
                own = self._segment(np.array([code], np.uint64), segment)[0]
                values = own ^ _flips(radius)
                starts, ends = self.starts[segment][values], self.starts[segment][values + 1]
                filled = ends > starts
                starts, sizes = starts[filled], (ends - starts)[filled]
                at = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())
                rows = self.order[segment][at]
                distance[rows] = np.bitwise_count(self.codes[rows] ^ code)
            covered = SEGMENTS * radius + SEGMENTS - 1
            within = np.flatnonzero(distance <= covered)
            if weights[within].sum() >= k or radius == BITS:
                order = within[np.argsort(distance[within], kind="stable")]
                enough = np.searchsorted(np.cumsum(weights[order]), k)
                last = distance[order[min(enough, len(order) - 1)]] if len(order) else 0
                order = order[distance[order] <= last]
                return order, distance[order]
        raise AssertionError("every code lies within 16 bits of a segment")


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest codes of every query by Hamming distance, exactly.

    Both frames have columns (id bigint, code bigint).  Returns query_id, rank
    (1 to k), id and distance; equal distances are ranked by id.  A query that
    is itself among the codes is found at distance 0.  Rows with a null code are
    left out on either side, and fewer than k codes give fewer rows.
    """
    work = Workspace(codes.sparkSession)
    # Of equal codes only the k smallest ids can be among the k nearest.
    first = Window.partitionBy("code", "part").orderBy("id")
    again = Window.partitionBy("code").orderBy("id")
    kept = (codes.where("code is not null").select("id", "code").withColumn("part", F.expr("pmod(xxhash64(id), 64)"))
            .withColumn("n", F.row_number().over(first)).where(F.col("n") <= k)
            .withColumn("n", F.row_number().over(again)).where(F.col("n") <= k)
            .groupBy("code").agg(F.array_sort(F.collect_list("id")).alias("ids")))
    kept = work.save(kept, "codes")
    shards = max(1, -(-kept.count() // INDEX_ROWS))
    index = kept.select(F.expr(f"pmod(xxhash64(code), {shards})").alias("shard"), F.lit(None).cast("bigint").alias("query"), "code", "ids")
    asked = queries.where("code is not null").select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))).alias("shard"), F.col("id").alias("query"), "code",
        F.lit(None).cast("array<bigint>").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "shard"):
            at = bounds(table["shard"].to_numpy())
            for start, stop in zip(at[:-1], at[1:]):
                part = table.slice(start, stop - start)
                stored = part.filter(pc.is_valid(part["ids"]))
                index = SegmentIndex(stored["code"].to_numpy().view(np.uint64))
                ids = stored["ids"].to_pylist()
                weights = np.array([len(own) for own in ids], np.int64)
                wanted = part.filter(pc.is_null(part["ids"]))
                for query, code in zip(wanted["query"].to_pylist(), wanted["code"].to_numpy().view(np.uint64)):
                    rows, distances = index.nearest(code, k, weights)
                    best = sorted((int(d), i) for row, d in zip(rows, distances) for i in ids[row])[:k]
                    yield pa.RecordBatch.from_arrays([pa.array([query] * len(best), pa.int64()), pa.array([i for _, i in best], pa.int64()),
                                                      pa.array([d for d, _ in best], pa.int32())], names=["query_id", "id", "distance"])

    found = (index.union(asked).repartition("shard").sortWithinPartitions("shard")
             .mapInArrow(run, "query_id bigint, id bigint, distance int"))
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "distance"))
