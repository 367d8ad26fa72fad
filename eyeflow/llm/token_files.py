"""Token ids in files of fixed-width packed bits.

Each id takes as many bits as the largest id of the vocabulary needs.  A file
row is a block of documents: their ids, where each document's tokens end, and
one run of packed bits, so numpy can unpack a block at once and any document
alone.  Blocks lie in ascending order of document id.  Parquet holds the blocks;
Spark therefore writes and reads them on any store, and commits whole files.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from eyeflow.llm.subwords import chunk_encoder
from eyeflow.llm.texts import bound_batches, slices
from eyeflow.llm.workspace import Workspace

_SCHEMA = "part int, before bigint, bits int, doc_ids array<bigint>, ends array<bigint>, payload binary"

#: Widths that numpy has a type for are packed by it, into the same bytes.
_WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Write each id in ``bits`` bits, lowest bit first."""
    if bits in _WHOLE:
        return ids.astype(_WHOLE[bits]).tobytes()
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread, bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed run, without touching the others."""
    if bits in _WHOLE:
        return np.frombuffer(payload, _WHOLE[bits], stop - start, start * bits // 8).astype("<u4")
    first = start * bits // 8
    part = np.frombuffer(payload, np.uint8)[first:-(-stop * bits // 8)]
    skip = start * bits - first * 8
    spread = np.unpackbits(part, bitorder="little")[skip:skip + (stop - start) * bits].reshape(-1, bits)
    whole = np.zeros((stop - start, 32), np.uint8)
    whole[:, :bits] = spread
    return np.packbits(whole, axis=1, bitorder="little").view("<u4").ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode whole texts, close each with ``end_id`` and write them by ascending id to a new folder.

    Null texts count as empty and so hold the end id only.  Rows with a null id
    come first; rows with equal ids follow each other in order of their packed tokens.
    Texts are encoded where they lie; only their ids, a third of the bytes, are
    shuffled and sorted.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    described = json.loads(tokenizer_json)
    largest = max(*described["model"]["vocab"].values(), *(t["id"] for t in described["added_tokens"]), end_id)
    bits = int(largest).bit_length()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    held = "<u2" if bits <= 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(shared.value)
        for batch in batches:
            for part in slices(batch, batch["text"]):
                ids = [np.append(own, np.uint32(end_id)).astype(held).tobytes() for own in encoder.encode(part["text"])]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(ids, pa.binary())], names=["id", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in slices(batch, batch["ids"], 1 << 20):
                ids = np.frombuffer(b"".join(block["ids"].to_pylist()), held).astype("<u4")
                ends = np.cumsum(pc.binary_length(block["ids"]).to_numpy()) // np.dtype(held).itemsize
                row = {"part": [part], "before": [before], "bits": [bits], "doc_ids": [block["id"].to_pylist()],
                       "ends": [ends.tolist()], "payload": [pack(ids, bits)]}
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[name], kind) for name, kind in (
                        ("part", pa.int32()), ("before", pa.int64()), ("bits", pa.int32()),
                        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary()))],
                    names=list(row))

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    encoded = work.save(texts.mapInArrow(encode, "id bigint, ids binary"), "encoded", compression="zstd")
    (encoded.repartitionByRange(parts, "id").sortWithinPartitions("id", "ids")
     .mapInArrow(run, _SCHEMA).write.parquet(path))
    work.drop("encoded")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32 and, unless switched off, the ids.

    ``start`` counts the ids of all documents before it.
    """
    blocks = spark.read.schema(_SCHEMA).parquet(path)
    # One row for each partition that wrote, whatever the number of documents.
    sizes = blocks.groupBy("part").agg(F.sum(F.element_at("ends", -1)).alias("size"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {name: batch[name][row].as_py() for name in ("offset", "before", "bits", "doc_ids", "ends", "payload")}
                ends = np.array(block["ends"], np.int64)
                starts = np.append(0, ends[:-1])
                ids = unpack(block["payload"], block["bits"], 0, int(ends[-1]))
                own = [ids[a:b] for a, b in zip(starts, ends)]
                columns = [pa.array(block["doc_ids"], pa.int64()), pa.array(starts + block["offset"] + block["before"]),
                           pa.array(ends - starts), pa.array([zlib.crc32(one) for one in own], pa.int64())]
                if with_ids:
                    columns.append(pa.array([one.astype(np.int32) for one in own], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names[:len(columns)])

    names = ["doc_id", "start", "n_tokens", "ids_crc32", "ids"]
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return blocks.join(F.broadcast(offsets), "part").mapInArrow(run, schema)
