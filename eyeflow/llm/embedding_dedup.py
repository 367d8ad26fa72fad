"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors again and again near the median of a random
projection.  Vectors close to the cut go to both sides, so near neighbours
seldom part, and the trees differ, so a pair lost in one is found in another.
All vectors go down the trees in rounds: every cell above a fixed number of rows is
split again by cuts fitted on a sample of it.  A task then takes one cell at a
time, splits it down to leaves and compares within them.  Pairs that reach the
threshold are united.  Deeper trees part more pairs, so trees are added until the
groups hold enough of the links that brute force finds for sampled vectors.
Links are then counted within each group, block by block, so pairs are never
written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eyeflow.llm.components import connected_components, local_roots
from eyeflow.llm.grouping import bounds, whole_groups
from eyeflow.llm.workspace import Workspace

#: Trees that are grown at a time.
TREES = 5
#: Trees are added until this share of the links of about so many sampled vectors is found.
RECALL, QUERIES = 0.95, 2_000
#: Share of a node's vectors, around the median, that goes to both sides.
SPILL = 0.2
LEAF_ROWS = 1_000
#: Most vectors of a cell, and how many of them are sampled to fit cuts; a larger cell is fitted on SAMPLE_ROWS at most.
CELL_ROWS, CELL_SAMPLE, SAMPLE_ROWS = 4_000, 800, 20_000
#: Short vectors fill a cell up to so many numbers: each round copies vectors, while a task splits its cell in place.
CELL_NUMBERS = 2_000_000
#: Side of the square blocks in which links within a group are counted.
BLOCK_ROWS = 2_000


@lru_cache(maxsize=4_096)
def _direction(seed: tuple[int, ...], cell: int, length: int) -> np.ndarray:
    return np.random.default_rng([*seed, cell]).standard_normal(length).astype(np.float32)


def _places(units: np.ndarray, ties: np.ndarray, seed: tuple[int, ...], cell: int) -> np.ndarray:
    """Order of vectors along the cell's direction; those at one point are ordered by ``ties`` (32 bits)."""
    along = units @ _direction(seed, cell, units.shape[1])
    # Rounding keeps equal directions together, whatever batch they are multiplied in.
    return np.rint(along * 2.0 ** 16).astype(np.int64) << 32 | ties


def _grow(units: np.ndarray, ties: np.ndarray, seed: tuple[int, ...], cell: int) -> Iterator[tuple[int, int, int]]:
    """(cell, low, high) of each split of a cell's sample; places between low and high go to both sides."""
    places = _places(units, ties, seed, cell)
    ordered = np.sort(places)
    low, high = (int(ordered[int(len(ordered) * (0.5 + side * SPILL / 2))]) for side in (-1, 1))
    yield cell, low, high
    for child, rows in ((2 * cell, places <= high), (2 * cell + 1, places >= low)):
        if 0.9 * CELL_SAMPLE < rows.sum() < len(rows):
            yield from _grow(units[rows], ties[rows], seed, child)


def _descend(cuts: dict[int, tuple[int, int]], units: np.ndarray, ties: np.ndarray, rows: np.ndarray,
             seed: tuple[int, ...], cell: int) -> Iterator[tuple[int, np.ndarray]]:
    if cell not in cuts:
        yield cell, rows
    elif len(rows):
        low, high = cuts[cell]
        places = _places(units[rows], ties[rows], seed, cell)
        yield from _descend(cuts, units, ties, rows[places <= high], seed, 2 * cell)
        yield from _descend(cuts, units, ties, rows[places >= low], seed, 2 * cell + 1)


def _leaves(vectors: np.ndarray, rows: np.ndarray, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """Go on splitting until leaves are small; equal projections are parted by position."""
    if len(rows) <= LEAF_ROWS:
        yield rows
        return
    order = rows[np.argsort(vectors[rows] @ rng.standard_normal(vectors.shape[1]).astype(np.float32), kind="stable")]
    yield from _leaves(vectors, order[:int(len(rows) * (0.5 + SPILL / 2))], rng)
    yield from _leaves(vectors, order[int(len(rows) * (0.5 - SPILL / 2)):], rng)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # very large and very small numbers keep a finite square
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_cuts(sample: DataFrame, seed: tuple[int, ...]) -> dict[int, tuple[int, int]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            at, ties = bounds(table["cell"].to_numpy()), table["tie"].to_numpy()
            for start, stop in zip(at[:-1], at[1:]):
                units = _unit(_matrix(table["vector"].slice(start, stop - start))).astype(np.float32)
                cuts = np.array(list(_grow(units, ties[start:stop], seed, table["cell"][start].as_py())), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in cuts.T], names=["cell", "low", "high"])

    found = sample.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "cell bigint, low bigint, high bigint")
    return {cell: (low, high) for cell, low, high in found.collect()}


def _split(cells: DataFrame, cuts: dict[int, tuple[int, int]], seed: tuple[int, ...]) -> DataFrame:
    shared = cells.sparkSession.sparkContext.broadcast(cuts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            units, ties = _unit(_matrix(batch["vector"])).astype(np.float32), batch["tie"].to_numpy()
            from_cell = batch["cell"].to_numpy()
            for one in np.unique(from_cell).tolist():
                for cell, rows in _descend(shared.value, units, ties, np.flatnonzero(from_cell == one), seed, one):
                    if len(rows):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), cell, np.int64)),
                             *(batch[name].take(pa.array(rows)) for name in ("id", "vector"))], names=["cell", "id", "vector"])

    return cells.mapInArrow(run, cells.select("cell", "id", "vector").schema)


def _to_cells(vectors: DataFrame, work: Workspace, name: str, seed: tuple[int, ...], most: int = CELL_ROWS) -> tuple[DataFrame, list[str]]:
    """(cell, id, vector) with every vector in each of TREES trees and at most ``most`` in a cell, and the tables behind it."""
    # The children of a cell are 2 * cell and 2 * cell + 1, so trees that start side by side share no number.
    level = vectors.select(F.explode(F.array(*(F.lit(tree).cast("bigint") for tree in range(TREES, 2 * TREES)))).alias("cell"), "id", "vector")
    done, tables = None, []
    while True:
        large = work.save(level.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > most), f"{name}-large-{len(tables)}")
        small = level.join(F.broadcast(large), "cell", "left_anti")
        done = small if done is None else done.union(small)
        if large.isEmpty():
            return done, tables
        rest = level.join(F.broadcast(large), "cell").withColumn("tie", F.expr("xxhash64(vector) & 4294967295L"))
        share = F.least(F.lit(CELL_SAMPLE / most), SAMPLE_ROWS / F.col("n"))
        cuts = _fit_cuts(rest.where(F.rand(len(tables)) < share).select("cell", "tie", "vector"), seed)
        tables.append(f"{name}-{len(tables)}")
        level = work.save(_split(rest.select("cell", "id", "tie", "vector"), cuts, seed), tables[-1])


def _join_leaves(cells: DataFrame, threshold: float, seed: tuple[int, ...]) -> DataFrame:
    """For each leaf, pairs that connect what the threshold links: fewer than it has vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell"):
            at, ids = bounds(table["cell"].to_numpy()), table["id"].to_numpy()
            for start, stop in zip(at[:-1], at[1:]):
                own = ids[start:stop]
                units = _unit(_matrix(table["vector"].slice(start, stop - start)))
                rng = np.random.default_rng([*seed, table["cell"][start].as_py()])
                for leaf in _leaves(units.astype(np.float32), np.arange(len(own)), rng):
                    near = units[leaf] @ units[leaf].T >= threshold
                    linked = np.flatnonzero(near.sum(axis=1) > 1)
                    leaf, near = leaf[linked], near[np.ix_(linked, linked)]
                    root = local_roots(near)
                    moved = np.flatnonzero(root != np.arange(len(leaf)))
                    if len(moved):
                        yield pa.RecordBatch.from_arrays([pa.array(own[leaf[moved]]), pa.array(own[leaf[root[moved]]])],
                                                         names=["a", "b"])

    # A fixed count: few bytes here mean much work, and Spark would merge partitions by their bytes.
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(parts, "cell").sortWithinPartitions("cell").mapInArrow(run, "a bigint, b bigint")


def _recall(grouped: DataFrame, total: int, threshold: float, seed: int) -> float:
    """Share of the links of sampled vectors, to any vector, that lie within a group.

    Links are easiest to lose where many vectors are close.  So the sampled vectors
    are cut into quarters by their mean cosine to all, and the lowest share counts.
    """
    queries = grouped.sample(min(1.0, QUERIES / total), seed).select("root", "vector").toArrow()
    if not len(queries):
        return 1.0
    shared = grouped.sparkSession.sparkContext.broadcast((_unit(_matrix(queries["vector"])), queries["root"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, roots = shared.value
        links, kept, crowd = np.zeros(len(units), np.int64), np.zeros(len(units), np.int64), np.zeros(len(units))
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part = batch.slice(start, 1_000)
                cosine = _unit(_matrix(part["vector"])) @ units.T
                near = cosine >= threshold + 1e-9  # rounding must not ask for a link that leaves do not see
                links += near.sum(axis=0)
                kept += (near & (part["root"].to_numpy()[:, None] == roots)).sum(axis=0)
                crowd += cosine.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(units))), pa.array(links), pa.array(kept), pa.array(crowd)],
                                         names=["query", "links", "kept", "crowd"])

    found = (grouped.select("root", "vector").mapInArrow(run, "query bigint, links bigint, kept bigint, crowd double")
             .groupBy("query").agg(F.sum("links") - 1, F.sum("kept") - 1, F.sum("crowd")).toArrow())
    links, kept, crowd = (found.column(i).to_numpy() for i in (1, 2, 3))
    linked = np.flatnonzero(links > 0)
    quarters = np.array_split(linked[np.argsort(crowd[linked])], 4)
    return min((float((kept[rows] / links[rows]).mean()) for rows in quarters if len(rows)), default=1.0)


def _group(vectors: DataFrame, length: int, work: Workspace, threshold: float, seed: int) -> DataFrame:
    """(id, root) of linked vectors of one length."""
    name, most = f"length-{length}", max(CELL_ROWS, CELL_NUMBERS // length)
    total, turn, edges = vectors.count(), 0, None
    while True:
        cells, tables = _to_cells(vectors.select("id", "vector"), work, f"{name}-cells-{turn}", (seed, turn), most)
        found = work.save(_join_leaves(cells, threshold, (seed, turn)), f"{name}-edges-{turn}")
        for table in tables:
            work.drop(table)
        edges = found if edges is None else edges.union(found)
        roots = connected_components(edges, work, f"{name}-groups-{turn}").toDF("id", "root")
        grouped = vectors.join(roots, "id", "left").select(F.coalesce("root", "id").alias("root"), "vector")
        if total <= LEAF_ROWS or _recall(grouped, total, threshold, seed) >= RECALL:
            return roots
        edges, turn = roots.toDF("a", "b"), turn + 1


def _count_links(members: DataFrame, work: Workspace, threshold: float) -> DataFrame:
    """(id, linked): how many vectors, copies included, each class representative links with in its group."""
    sizes = members.groupBy("root").agg(F.expr(f"cast(ceil(count(*) / {BLOCK_ROWS}) as int)").alias("blocks"))
    dealt = members.join(sizes, "root").withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    # Every vector meets each block of its group once: a task holds one block against another.
    tasks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        (F.col("block") <= F.col("other")).alias("first"), (F.col("block") == F.col("other")).alias("same"),
        "id", "copies", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            at, ids, copies = bounds(table["task"].to_numpy()), table["id"].to_numpy(), table["copies"].to_numpy()
            first, same = (table[name].to_numpy() for name in ("first", "same"))
            for start, stop in zip(at[:-1], at[1:]):
                units = _unit(_matrix(table["vector"].slice(start, stop - start)))
                left, many = first[start:stop], copies[start:stop]
                right = left if same[start] else ~left
                near = units[left] @ units[right].T >= threshold
                if same[start]:
                    np.fill_diagonal(near, False)
                linked = np.zeros(stop - start, np.int64)
                linked[left] += near @ many[right]
                if not same[start]:
                    linked[right] += near.T @ many[left]
                yield pa.RecordBatch.from_arrays([pa.array(ids[start:stop]), pa.array(linked)], names=["id", "linked"])

    counted = tasks.repartition("task").sortWithinPartitions("task").mapInArrow(run, "id bigint, linked bigint")
    return work.save(counted.groupBy("id").agg(F.sum("linked").alias("linked")), "links")


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9, seed: int = 11) -> DataFrame:
    """Group vectors that link at a cosine of ``threshold`` or more.

    Returns one row per input row: the id (unique longs), ``n_links`` (other
    vectors linked directly), ``component_id`` (smallest id reachable) and
    ``kept`` (whether that is the row itself).  Null, empty and zero vectors and
    those with a null or non-finite number link with nothing, nor do vectors of
    different length with each other.  Equal vectors are compared once.
    """
    spark, work = vectors.sparkSession, Workspace(vectors.sparkSession)
    # Single precision stays as it is, at half the size; every task computes in double precision.
    kind = "array<float>" if vectors.select(vector_col).schema[0].dataType.simpleString() == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(kind).alias("vector"))
    usable = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
                    "and exists(vector, x -> x <> 0)")
    classes = work.save(rows.where(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
                        .select(F.col("first").alias("id"), "copies", "vector"), "classes")
    roots = spark.createDataFrame([], "id bigint, root bigint")
    for (length,) in classes.select(F.size("vector")).distinct().collect():
        roots = roots.union(_group(classes.where(F.size("vector") == length), length, work, threshold, seed))
    links = _count_links(classes.join(roots, "id"), work, threshold)
    placed = (classes.join(roots, "id", "left").join(links, "id", "left")
              .select("vector", F.coalesce("root", "id").alias("component_id"),
                      (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    # Equal vectors share one row of ``placed``; unusable ones find none.
    keyed = rows.withColumn("vector", F.when(usable, F.col("vector")))
    return keyed.join(placed, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.col("id") == F.coalesce("component_id", "id")).alias("kept"))
