"""Reading sorted Arrow batches group by group, with large groups split over tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer column ``key`` so that no group is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        start = int(np.searchsorted(keys, keys[-1]))
        if held and held[-1].column(key)[-1].as_py() != keys[-1]:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = [batch.slice(start)]
        elif not held and start:
            yield pa.Table.from_batches([batch.slice(0, start)])
            held = [batch.slice(start)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the length at the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))


def block_pairs(size: int, limit: int) -> Iterator[np.ndarray]:
    """Row sets of at most ``limit`` that together hold every pair of ``size`` rows."""
    half = max(1, limit // 2)
    blocks = [np.arange(at, min(at + half, size)) for at in range(0, size, half)]
    if len(blocks) == 1:
        yield blocks[0]
    for i, one in enumerate(blocks):
        for other in blocks[i + 1:]:
            yield np.concatenate((one, other))
