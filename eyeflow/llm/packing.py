"""Packing documents into training sequences by minimum bin slack.

Documents are cut into full windows and one rest each.  How many rests there
are of each length (at most as many numbers as a window has tokens) is all that
a plan needs: for the longest rest left, a subset-sum over bit sets finds the
lengths that fill its window closest to capacity, and that mixture is used as
often as the counts allow.  The plan is then applied to the pieces by their
rank within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eyeflow.llm.numbering import number_within, row_address
from eyeflow.llm.subwords import ChunkEncoder, chunk_encoder
from eyeflow.llm.texts import bound_batches, slices
from eyeflow.llm.workspace import Workspace


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths, within ``counts``, whose sum comes closest to ``room`` from below."""
    within = (1 << room + 1) - 1
    reached, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, many = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            many = min(many, left)
            steps.append((reached, length, many))
            reached |= reached << length * many & within
            left, many = left - many, many * 2
    total, chosen = reached.bit_length() - 1, {}
    for before, length, many in reversed(steps):
        if not before >> total & 1:
            total -= length * many
            chosen[length] = chosen.get(length, 0) + many
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first_rank, end_rank, first_window, per_window, offset) for pieces ranked within their length."""
    left, used, window, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1
        mixture = best_fill({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        mixture[longest] = mixture.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in mixture.items()), 0
        for length, many in sorted(mixture.items(), reverse=True):
            plan.append((length, used[length], used[length] + times * many, window, many, offset))
            used[length] += times * many
            left[length] -= times * many
            offset += length * many
            if not left[length]:
                del left[length]
        window += times
    return plan


def _pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Its cache of chunks goes with the task: the worker lives on, and other work needs the memory.
        encoder = ChunkEncoder(chunk_encoder(shared.value).tokenizer)
        for batch in batches:
            for part in slices(batch, batch["text"]):
                row, start, length, check, total = [], [], [], [], []
                for i, ids in enumerate(encoder.encode(part["text"])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for at in range(0, len(ids), capacity):
                        own = ids[at:at + capacity]
                        row.append(i)
                        start.append(at)
                        length.append(len(own))
                        check.append(zlib.crc32(own))
                        total.append(len(ids))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row)), *(pa.array(c, pa.int64()) for c in (start, length, check, total))],
                    names=["id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int = 0, capacity: int = 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every token of every document in windows of ``capacity`` tokens.

    Returns one row per piece: the id, ``start`` (the document's tokens before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place in that window).  Each document ends with ``end_id``;
    null and empty texts consist of it alone.  Rows with null or repeated ids
    are packed like any other; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    work = Workspace(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pieces = work.save(_pieces(rows, tokenizer_json, end_id, capacity).withColumn("_row", row_address(1)), "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_windows(counts, capacity), "length bigint, first bigint, end bigint, window bigint, many bigint, at bigint")
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = number_within(pieces, "length", "_row", blocks, "_rank")
    # At most a few mixtures for each length: the plan's size depends on the capacity alone.
    placed = ranked.join(F.broadcast(plan.withColumnRenamed("length", "_length")),
                         F.expr("length = _length and _rank >= first and _rank < end"))
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens",
                         F.expr("window + (_rank - first) div many").alias("sequence_id"),
                         F.expr("at + (_rank - first) % many * length").alias("offset"))
