"""Removing passages that occur more than once in a corpus.

A passage is a window of consecutive words.  Every window holds one whole block
of a fixed grid over its document (blocks of half a window).  So:

1. Index the grid blocks of all texts and probe them with the rolling windows
   of block length at every word.  A hit means that the words there may belong
   to a repeated passage.
2. Extend hits to all full windows around them and look for a second place of
   each such window.  Neighbouring repeated windows add up to maximal repeats.
3. Remove the words that these cover.

Hashes travel in packed arrays, dealt by hash value, never as one row per word.
Each batch first settles repeats among its own texts, so a passage that a large
share of all documents holds is sent once per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eyeflow.llm.texts import bound_batches, slices
from eyeflow.llm.workspace import Workspace

_BYTE, _WORD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


_LETTER = _mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _rolling(values: np.ndarray, base: np.uint64, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash (modulo 2**64) of values[start:end] for each pair of bounds."""
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    sums = np.append(np.uint64(0), np.cumsum(values * _powers(base, len(values))[:-1], dtype=np.uint64))
    return _mix((sums[ends] - sums[starts]) * _powers(inverse, len(values))[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a batch of texts (runs of anything but ASCII white space) as hashes."""

    def __init__(self, texts: list[str | None]):
        data = [(text or "").encode() for text in texts]
        raw = np.frombuffer(b" ".join([b"", *data, b""]), np.uint8)
        gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
        starts = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        self.hashes = _rolling(_LETTER[raw], _BYTE, starts, ends)
        #: First word of each text, and the number of all words.
        self.at = np.searchsorted(starts, np.cumsum([1, *(len(one) + 1 for one in data)]))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every run of ``size`` words within a text: hash, first word, text."""
        counts = np.maximum(np.diff(self.at) - size + 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        first = np.arange(counts.sum()) + (self.at[:-1] - np.append(0, np.cumsum(counts)[:-1]))[text]
        return _rolling(self.hashes, _WORD, first, first + size), first, text


def _packed(hashes: np.ndarray, text: np.ndarray, marked: np.ndarray, keys: np.ndarray, bins: int,
            width: str) -> Iterator[dict]:
    """Deal hashes to bins.  Each answer goes to a text's key; text -1 wants none."""
    home = ((hashes >> np.uint64(40)) % np.uint64(bins)).astype(np.int64)
    order = np.argsort(home, kind="stable")
    edges = np.searchsorted(home[order], np.arange(bins + 1))
    for number in np.flatnonzero(np.diff(edges)):
        own = order[edges[number]:edges[number + 1]]
        runs = np.flatnonzero(np.diff(text[own], prepend=-2))
        whose = text[own][runs]
        yield {"key": None, "bin": int(number), "hashes": hashes[own].astype(width).tobytes(),
               "marked": np.packbits(marked[own]).tobytes(), "runs": np.diff(runs, append=len(own)).astype("<u4").tobytes(),
               "keys": np.where(whose < 0, 0, keys[whose]).tobytes(), "asks": np.packbits(whose >= 0).tobytes(), "spans": None}


_DEALT = ("key bigint, bin int, hashes binary, marked binary, runs binary, keys binary, asks binary, spans binary")
_KINDS = [pa.int64(), pa.int32(), *[pa.binary()] * 6]


def _batch(rows: list[dict]) -> pa.RecordBatch:
    names = [part.split()[0] for part in _DEALT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([row[n] for row in rows], kind) for n, kind in zip(names, _KINDS)], names=names)


def _settle(hashes: np.ndarray, text: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, ...]:
    """Repeats within a batch: (repeated, hashes, texts, marks) with one silent entry left for each repeated hash."""
    _, place, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    repeated = counts[place] > 1
    any_mark = np.bincount(place, marked) > 0
    stands = np.zeros(len(counts), np.int64)
    stands[place] = np.arange(len(hashes))
    stands = stands[(counts > 1) & any_mark]
    alone = np.flatnonzero(~repeated)
    return (repeated, np.concatenate((hashes[alone], hashes[stands])), np.concatenate((text[alone], np.full(len(stands), -1))),
            np.concatenate((marked[alone], np.ones(len(stands), bool))))


def _by_bin(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """All rows of one bin after another."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[-1]["bin"] != row["bin"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _gather(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct owners in order, where the values of each begin, and the values in that order."""
    order = np.argsort(owner, kind="stable")
    owners, starts = np.unique(owner[order], return_index=True)
    return owners, starts, values[order]


def _answers(dealt: DataFrame, bins: int, width: str, lonely: bool) -> DataFrame:
    """(key, found): hashes asked for under a key that have a marked equal elsewhere, or with ``lonely`` those without.

    Answers go back as packed arrays too, dealt by key, and become one row for each key.
    """

    def answer(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        hashes = np.concatenate([np.frombuffer(row["hashes"], width) for row in rows])
        runs = [np.frombuffer(row["runs"], "<u4") for row in rows]
        marked = np.concatenate([np.unpackbits(np.frombuffer(row["marked"], np.uint8), count=int(run.sum()))
                                 for row, run in zip(rows, runs)])
        asks = np.concatenate([np.unpackbits(np.frombuffer(row["asks"], np.uint8), count=len(run)) for row, run in zip(rows, runs)])
        keys, owner = np.unique(np.concatenate([np.frombuffer(row["keys"], np.int64) for row in rows]), return_inverse=True)
        sizes = np.concatenate(runs)
        owner, asks = np.repeat(owner, sizes), np.repeat(asks, sizes).astype(bool)
        order = np.argsort(hashes, kind="stable")
        group = np.cumsum(np.append(False, hashes[order][1:] != hashes[order][:-1]))
        elsewhere = np.bincount(group, marked[order])[group] > marked[order]
        told = order[(elsewhere != lonely) & asks[order]]
        pairs = np.unique(np.stack((owner[told], hashes[told].astype(np.uint64).view(np.int64))), axis=1)
        whose, found = keys[pairs[0]], pairs[1].view(np.uint64).astype(width)
        homes, starts, at = _gather(whose % bins, np.arange(len(whose)))
        if len(homes):
            parts = np.split(at, starts[1:])
            yield pa.RecordBatch.from_arrays(
                [pa.array(homes.astype(np.int32)), pa.array([whose[part].tobytes() for part in parts], pa.binary()),
                 pa.array([found[part].tobytes() for part in parts], pa.binary())], names=["bin", "keys", "found"])

    def merge(rows: list[dict]) -> pa.RecordBatch:
        keys, starts, found = _gather(np.frombuffer(b"".join(row["keys"] for row in rows), np.int64),
                                      np.frombuffer(b"".join(row["found"] for row in rows), width))
        return pa.RecordBatch.from_arrays(
            [pa.array(keys), pa.array([part.tobytes() for part in np.split(found, starts[1:])], pa.binary())], names=["key", "found"])

    asked = dealt.where("bin is not null").select("bin", "hashes", "marked", "runs", "keys", "asks")
    told = (asked.repartition("bin").sortWithinPartitions("bin")
            .mapInArrow(lambda batches: (out for rows in _by_bin(batches) for out in answer(rows)), "bin int, keys binary, found binary"))
    return (told.repartition("bin").sortWithinPartitions("bin")
            .mapInArrow(lambda batches: map(merge, _by_bin(batches)), "key bigint, found binary"))


def _probe(texts: DataFrame, block: int, bins: int) -> DataFrame:
    """Grid blocks (marked) and rolling windows of all texts; spans of hits within a batch come as rows with a key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch["text"]):
                words, keys = Words(part["text"].to_pylist()), part["key"].to_numpy()
                hashes, first, text = words.windows(block)
                if not len(hashes):
                    continue
                place = first - words.at[text]
                repeated, *rest = _settle(hashes, text, place % block == 0)
                rows = list(_packed(*rest, keys, bins, "<u4"))
                hit = np.flatnonzero(repeated)
                if len(hit):
                    new = (np.diff(hit, prepend=-2) > 1) | (np.diff(text[hit], prepend=-1) != 0)
                    starts = np.flatnonzero(new)
                    ends = np.append(starts[1:], len(hit)) - 1
                    spans = np.stack((place[hit[starts]], place[hit[ends]] + 1), axis=1).astype("<i4")
                    owner = text[hit[starts]]
                    edges = np.flatnonzero(np.diff(owner, prepend=-1))
                    rows += [dict.fromkeys(("bin", "hashes", "marked", "runs", "keys", "asks")) | {"key": int(keys[i]), "spans": own.tobytes()}
                             for i, own in zip(owner[edges], np.split(spans, edges[1:]))]
                yield _batch(rows)

    return texts.mapInArrow(run, _DEALT)


def _suspects(words: Words, hits: list, spans: list, window: int, block: int) -> tuple[np.ndarray, ...]:
    """Full windows that hold a hit: hash, first word, text."""
    hashes, first, text = words.windows(block)
    told = [(np.uint64(i) << np.uint64(32)) | np.frombuffer(own, "<u4").astype(np.uint64)
            for i, own in enumerate(hits) if own]
    hit = np.zeros(len(words.hashes) + 1, np.int64)
    if told:
        named = (text.astype(np.uint64) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))
        hit[first[np.isin(named, np.concatenate(told))]] = 1
    for i, own in enumerate(spans):
        for start, end in np.frombuffer(b"".join(own or ()), "<i4").reshape(-1, 2) + words.at[i]:
            hit[start:end] = 1
    before = np.append(0, np.cumsum(hit))
    hashes, first, text = words.windows(window)
    held = before[first + window - block + 1] > before[first]
    return hashes[held], first[held], text[held]


def _extend(texts: DataFrame, window: int, block: int, bins: int) -> DataFrame:
    """Ask for a second place of every full window that holds a hit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch["text"]):
                hashes, _, text = _suspects(Words(part["text"].to_pylist()), part["hits"].to_pylist(), part["spans"].to_pylist(),
                                            window, block)
                if len(hashes):
                    _, *rest = _settle(hashes, text, np.ones(len(hashes), bool))
                    yield _batch(list(_packed(*rest, part["key"].to_numpy(), bins, "<u8")))

    return texts.mapInArrow(run, _DEALT)


def _strip(window: int, block: int):
    @F.arrow_udf("n_words bigint, n_removed bigint, kept string")
    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for columns in batches:
            batch = pa.RecordBatch.from_arrays(list(columns), names=["text", "hits", "spans", "lonely"])
            counts, removed, kept = [], [], []
            for part in slices(batch, batch["text"]):
                texts = part["text"].to_pylist()
                words = Words(texts)
                hashes, first, _ = _suspects(words, part["hits"].to_pylist(), part["spans"].to_pylist(), window, block)
                lonely = np.frombuffer(b"".join(own or b"" for own in part["lonely"].to_pylist()), "<u8")
                first = first[~np.isin(hashes, lonely)]
                edge = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(edge, first, 1)
                np.add.at(edge, first + window, -1)
                keep = np.cumsum(edge)[:-1] == 0
                for text, start, end in zip(texts, words.at[:-1], words.at[1:]):
                    own, flags = (text or "").encode().split(), keep[start:end]
                    left = own if flags.all() else list(compress(own, flags))
                    counts.append(len(own))
                    removed.append(len(own) - len(left))
                    kept.append(b" ".join(left).decode())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=["n_words", "n_removed", "kept"])

    return run


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", window: int = 35) -> DataFrame:
    """Find the words of every text that stand in a window of ``window`` words occurring anywhere else.

    Returns the input columns and ``repeats``: struct(n_words, n_removed, kept),
    where ``kept`` is the other words joined by single spaces.  All places of a
    repeated window lose it, within one text too; windows are judged on the
    texts as given.  Null and empty texts have no words and keep the empty text.
    An input column named repeats is replaced.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    bound_batches(spark)
    block, bins = (window + 1) // 2, int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(text_col)
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    probed = work.save(_probe(texts, block, bins), "probes")
    hits = _answers(probed, bins, "<u4", lonely=False).withColumnRenamed("found", "hits")
    spans = probed.where("spans is not null").groupBy("key").agg(F.collect_set("spans").alias("spans"))
    hits = work.save(hits.join(spans, "key", "full"), "hits")
    work.drop("probes")
    extended = _extend(texts.join(hits, "key"), window, block, bins)
    lonely = _answers(extended, bins, "<u8", lonely=True).withColumnRenamed("found", "lonely")
    told = work.save(hits.join(lonely, "key", "left"), "told")
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), key.alias("key"), F.col(text_col).alias("text"))
    found = rows.join(told, "key", "left").select("row", _strip(window, block)("text", "hits", "spans", "lonely").alias("repeats"))
    return found.select(*(F.col(f"row.`{name}`") for name in docs.columns if name.lower() != "repeats"), "repeats")
