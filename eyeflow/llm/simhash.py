"""Near-duplicate texts by SimHash, found through the anchors of a covering code.

A fingerprint's 64 bits are cut into two halves of 32.  Two fingerprints that
differ in at most three bits differ in at most one bit of some half.  The
anchors of a half are the words of a Hamming code over bits 1 to 31 with bit 0
left free: every 32-bit value lies within one bit of an anchor (the covering
radius).  So each fingerprint goes to all anchors within two bits of its half
(radius plus one differing bit, about 17 anchors), and two near fingerprints
meet at the anchor nearest to one of them.  Only fingerprints that share an
anchor are compared, on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from eyeflow.llm.components import connected_components
from eyeflow.llm.grouping import block_pairs, bounds, whole_groups
from eyeflow.llm.texts import bound_batches, slices
from eyeflow.llm.workspace import Workspace

HASH_SEED = 42
#: Most fingerprints of one anchor that a task compares; more are dealt over several tasks.
ANCHOR_ROWS = 20_000
#: Bytes of text hashed at once; their votes take about fifty times as much memory.
TEXT_BYTES = 1 << 18


def simhash(texts: list[str | None], shingle: int = 3) -> np.ndarray:
    """64-bit fingerprints (unsigned) of texts.

    A-Z are lower-cased, words are cut at ASCII white space, and every run of
    ``shingle`` words votes with its XXH64.  A text with fewer words votes as a
    whole; one without words, or null, gets zero.
    """
    hashes, starts, rows = [], [], []
    total = 0
    for row, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if not words:
            continue
        runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
        own = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), HASH_SEED) for run in runs), np.uint64)
        hashes.append(own)
        starts.append(total)
        rows.append(row)
        total += len(own)
    out = np.zeros(len(texts), np.uint64)
    if rows:
        bits = np.unpackbits(np.concatenate(hashes).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        sizes = np.diff([*starts, total])[:, None]
        out[rows] = np.packbits(2 * votes > sizes, axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.arrow_udf("bigint")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [simhash(part.to_pylist(), shingle) for part in slices(texts, texts, TEXT_BYTES)]
            yield pa.array(np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64))

    return run(text)


def _anchored(prints: DataFrame) -> DataFrame:
    """(anchor, fp): each fingerprint at every anchor within two bits of either half."""
    parity = [f"shiftleft(bit_count(half & {sum(1 << i for i in range(32) if i >> j & 1)}L) & 1, {j})" for j in range(5)]
    halves = prints.select("fp", F.expr("explode(array(named_struct('side', 0L, 'half', fp & 4294967295L), "
                                        "named_struct('side', 4294967296L, 'half', shiftrightunsigned(fp, 32)))) AS h"))
    # The syndrome names the one bit to flip to reach the nearest anchor; flipping bit i first changes it by i.
    return (halves.select("fp", "h.side", "h.half").withColumn("syndrome", F.expr(" | ".join(parity)))
            .select("fp", F.expr("""explode(array_distinct(transform(sequence(0, 31), i ->
                side | (half ^ shiftleft(1L, i) ^ if(syndrome = i, 0L, shiftleft(1L, syndrome ^ i)))))) AS anchor""")))


def _near(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that connect every set of fingerprints linked within ``distance``: at most one pair per row."""
    left, right, rest = [], [], prints
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            hit = np.bitwise_count(rest ^ one) <= distance
            if hit.any():
                found, rest = rest[hit], rest[~hit]
                left.append(np.full(len(found), one))
                right.append(found)
                queue.extend(found)
    empty = prints[:0]
    return np.concatenate(left or [empty]), np.concatenate(right or [empty])


def _links(rows: DataFrame, key: str, distance: int, limit: int | None) -> DataFrame:
    """Compare fingerprints that share a key; groups over ``limit`` come back as (task, a) rows instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, key):
            keys = table[key].to_numpy()
            prints = table["fp"].to_numpy().view(np.uint64)
            at = bounds(keys)
            sizes = np.diff(at)
            out = []
            small = np.repeat(sizes <= 32, sizes)
            for step in range(1, int(sizes[sizes <= 32].max(initial=1))):
                one = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
                if not len(one):
                    break
                one = one[np.bitwise_count(prints[one] ^ prints[one + step]) <= distance]
                out.append((None, prints[one], prints[one + step]))
            for group in np.flatnonzero(sizes > 32):
                own = prints[at[group]:at[group + 1]]
                if limit and len(own) > limit:
                    for i, part in enumerate(block_pairs(len(own), limit)):
                        task = xxhash.xxh64_intdigest(f"{keys[at[group]]} {i}") >> 1
                        out.append((task, own[part], own[part]))
                else:
                    out.append((None, *_near(own, distance)))
            for task, a, b in out:
                if len(a):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(a), task or 0, np.int64), mask=np.full(len(a), task is None)),
                         pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["task", "a", "b"])

    return rows.repartition(key).sortWithinPartitions(key).mapInArrow(run, "task bigint, a bigint, b bigint")


def link_fingerprints(prints: DataFrame, work: Workspace, distance: int = 3) -> DataFrame:
    """(fp, root) for distinct fingerprints that have another within ``distance`` (3 at most) bits.

    ``root`` is one fingerprint that stands for all reachable ones.
    """
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one differing bit each cover distances up to 3")
    found = work.save(_links(_anchored(prints), "anchor", distance, ANCHOR_ROWS), "anchor-links")
    more = _links(found.where("task is not null").select("task", F.col("a").alias("fp")), "task", distance, None)
    edges = found.where("task is null").select("a", "b").union(more.select("a", "b"))
    return connected_components(edges, work, "fingerprints").toDF("fp", "root")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                   distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints link at ``distance`` or fewer differing bits.

    Returns one row per input row: the id, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest id reachable over links.  Equal fingerprints
    are reduced to one before any comparison.  Null and empty texts share
    fingerprint zero.  Rows with a null id keep it and get the group's smallest
    known id, or null when there is none.  Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    work = Workspace(docs.sparkSession)
    marked = work.save(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fp")), "prints")
    classes = marked.groupBy("fp").agg(F.min("id").alias("first"))
    roots = link_fingerprints(classes.select("fp"), work, distance)
    placed = classes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(least, "root").select("fp", "component_id")
    return marked.join(named, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")
