"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from eyeflow.llm.workspace import Workspace


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest one around it."""
    both = edges.union(edges.select("lo", "hi")).toDF("node", "near")
    least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("hi"), F.col("root").alias("lo")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = edges.join(least, "hi").where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return moved.union(least.select("hi", F.col("root").alias("lo"))).distinct()


def connected_components(edges: DataFrame, work: Workspace, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``edges``; root is the smallest node reachable.

    ``edges`` holds two columns of the same orderable type in any direction;
    loops and repeats are allowed and pairs with a null are ignored.  Star
    contraction needs about log(n) rounds of joins on single edges, so no node
    and no component is ever gathered in one task; each round is a table in
    the workspace, and only its size and checksum reach the driver.
    """
    a, b = (F.col(c) for c in edges.columns)
    state = (edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    state, before, turn = work.save(state, f"{name}-0"), None, 0
    while True:
        seen = state.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if tuple(seen) == before:
            break
        before, turn = tuple(seen), turn + 1
        state = work.save(_small_star(_large_star(state)), f"{name}-{turn}")
        work.drop(f"{name}-{turn - 1}")
    return state.select(F.col("hi").alias("node"), F.col("lo").alias("root")).union(
        state.select("lo", "lo").distinct())


def local_roots(hits: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest index reachable from each row."""
    n = len(hits)
    root = np.arange(n)
    while True:
        near = np.where(hits, root[None, :], n).min(axis=1, initial=n)
        new = np.minimum(root, near)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
