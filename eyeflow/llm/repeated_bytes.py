"""Removing byte strings that occur more than once in a corpus, with suffix arrays.

A string of ``window`` bytes is repeated if it starts at two places.  A suffix
array of a whole corpus fits no machine, so suffixes are first brought
together with those that can equal them:

1. Every window has an anchor: the smallest hash among the shorter strings in
   it.  Equal windows have equal anchors.  Neighbouring windows with one anchor
   form a segment; equal segments are kept once, with their number.
2. The segments of an anchor that occurs more than once meet in one task, which
   builds their suffix array by two-stage sorting.  Windows whose
   common prefix with a neighbour in the array reaches the window are repeated.
3. Anchors with very many different segments are split by longer, hence rarer,
   anchors, until each task's share is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType

from eyeflow.llm.grouping import bounds, whole_groups
from eyeflow.llm.joins import join_facts
from eyeflow.llm.texts import bound_batches, slices
from eyeflow.llm.workspace import Workspace

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LETTER = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
#: Windows in one segment, and different segments of one anchor that a task takes.
SEGMENT_WINDOWS, ANCHOR_SEGMENTS = 512, 4096
#: Bytes that one suffix array covers, unless a single anchor has more.
ARRAY_BYTES = 1 << 20


@cache
def _powers(base: int, size: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, from 0 up to ``size``, a power of two."""
    out = np.full(size + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow binary column in a row, and the bounds of each; null texts are empty."""
    texts = texts.fill_null(b"")
    width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    ends = np.frombuffer(texts.buffers()[1], width, len(texts) + 1, texts.offset * np.dtype(width).itemsize).astype(np.int64)
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


def cut_segments(raw: np.ndarray, edges: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text, first window, number of windows, places, anchor hash, hash of all their bytes.

    ``places`` is 2 if the anchor stands more than once in the run, as in
    periodic text.  ``edges`` bound the texts within ``raw``; no window crosses them.
    """
    counts = np.maximum(np.diff(edges) - window + 1, 0)
    if not counts.any():
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    size = 1 << (len(raw) - 1).bit_length()
    up, down = _powers(int(_BASE), size), _powers(pow(int(_BASE), -1, 1 << 64), size)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_LETTER[raw] * up[:len(raw)], out=sums[1:])
    hashes = (sums[anchor:] - sums[:-anchor]) * down[:len(raw) - anchor + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    # The smallest upper half wins, the first of equal ones; the lower half tells where it stands.
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach, wanted = 1, window - anchor + 1
    while 2 * reach <= wanted:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(least) - (wanted - reach)], least[wanted - reach:])
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.arange(len(text)) + (edges[:-1] - np.cumsum(counts) + counts)[text]
    place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    least = hashes[place]
    start = np.flatnonzero(np.concatenate(([True], (least[1:] != least[:-1]) | (text[1:] != text[:-1]))))
    runs = np.diff(start, append=len(least))
    pieces = -(-runs // SEGMENT_WINDOWS)
    start = np.repeat(start, pieces) + SEGMENT_WINDOWS * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    runs = np.diff(start, append=len(least))
    begin = first[start]
    content = (sums[begin + runs + window - 1] - sums[begin]) * down[begin] ^ runs.astype(np.uint64)
    places = 1 + (place[start] != place[start + runs - 1])
    return text[start], begin - edges[text[start]], runs, places, least[start].view(np.int64), content.view(np.int64)


def suffix_array(parts: list[bytes], wanted: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes of ``parts``, and what each has in common with the one before it.

    Positions count through all parts, each followed by an end mark that sorts
    before every byte; the end mark of an earlier part is the smaller one.  Of each
    part the first ``wanted`` suffixes are sorted, and a few more that they rest on.

    Two-stage sorting: only suffixes smaller than their successors are compared
    with each other.  Any other suffix is its first byte and a smaller suffix, so
    scanning the buckets of first bytes in ascending order finds it in its place.
    """
    joined = b"\0".join([*parts, b""])
    raw = np.frombuffer(joined, np.uint8)
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    codes = raw.astype(np.int16) + 1
    codes[ends] = 0
    change = np.flatnonzero(np.diff(codes, prepend=-1))
    rising = np.repeat(np.append(codes[change][:-1] < codes[change][1:], True), np.diff(change, append=len(codes)))
    own_end = np.repeat(ends, np.diff(ends, prepend=-1))
    text = joined.decode("latin-1")
    direct = np.flatnonzero(rising)
    first = ends - [len(part) for part in parts]
    last = direct[np.searchsorted(direct, np.minimum(first + wanted, ends))]
    direct = direct[direct <= np.repeat(last, np.diff(ends, prepend=-1))[direct]]
    direct = direct[np.argsort(codes[direct], kind="stable")]
    at = np.searchsorted(codes[direct], np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
    order = []
    for code in range(257):
        compared = direct[at[code]:at[code + 1]]
        if code and len(compared) > 1:
            tails = [text[a:b] for a, b in zip(compared.tolist(), own_end[compared].tolist())]
            compared = compared[sorted(range(len(tails)), key=tails.__getitem__)]
        found, wave = [], np.concatenate([*waiting[code], np.zeros(0, np.int64)]).astype(np.int64)
        while len(wave):  # a run of equal bytes leads to the next suffix of the same bucket
            found.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[~rising[wave] & (codes[wave] == code)]
        bucket = np.concatenate([*found, compared])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~rising[before] & (codes[before] > code)]
        before = before[np.argsort(codes[before], kind="stable")]
        kinds = bounds(codes[before])
        for a, b in zip(kinds[:-1], kinds[1:]):
            waiting[codes[before[a]]].append(before[a:b])
    order = np.concatenate(order)
    return order, _common_prefixes(joined, codes, own_end, order)


def _common_prefixes(joined: bytes, codes: np.ndarray, own_end: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in ``order``.

    If the suffixes that are one byte longer are neighbours too and begin with the
    same byte, they have one byte more in common; only the others are compared.
    """
    before = np.full(len(joined), -1)
    before[order[1:]] = order[:-1]
    place = np.arange(len(joined))
    follows = (place > 0) & (before > 0)
    follows[1:] &= (before[:-1] == before[1:] - 1) & (codes[:-1] == codes[before[1:] - 1]) & (codes[:-1] > 0)
    fresh = np.flatnonzero(~follows)
    length = np.zeros(len(fresh), np.int64)
    words = np.ndarray((len(joined),), "<u8", joined + bytes(8), strides=(1,))
    active = np.flatnonzero(before[fresh] >= 0)
    while len(active):
        one, other = fresh[active], before[fresh[active]]
        room = np.minimum(own_end[one], own_end[other] - other + one) - one
        differ = words[one + length[active]] ^ words[other + length[active]]
        same = np.where(differ == 0, 8, np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)) >> 3)
        length[active] = np.minimum(length[active] + same, room)
        active = active[(differ == 0) & (length[active] < room)]
    last = np.maximum.accumulate(np.where(follows, 0, place))
    filled = np.zeros(len(joined), np.int64)
    filled[fresh] = length
    return (filled[last] + last - place)[order]


def repeated_windows(parts: list[bytes], copies: np.ndarray, window: int) -> list[np.ndarray]:
    """For each part, bounds of the runs of window starts whose bytes start at another place too.

    A part stands for ``copies`` equal ones.
    """
    order, common = suffix_array(parts, [max(0, len(part) - window + 1) for part in parts])
    ends = np.cumsum([len(part) + 1 for part in parts])
    group = np.cumsum(common < window)
    owner = np.searchsorted(ends, order, side="right")
    repeated = np.zeros(ends[-1] + 1, bool)
    full = ends[owner] - 1 - order >= window
    repeated[order[full]] = (np.bincount(group, copies[owner])[group] > 1)[full]
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0))
    starts = ends - [len(part) + 1 for part in parts]
    at = np.searchsorted(edges, np.append(starts, ends[-1]))
    return [edges[a:b] - start for a, b, start in zip(at[:-1], at[1:], starts)]


def _segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """(key, copies, start, windows, places, anchor, content) of every segment of (key, copies, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch["text"]):
                text, *found = cut_segments(*_bytes_of(part["text"]), window, anchor)
                owner = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part["key"].take(owner), part["copies"].take(owner), *(pa.array(one.astype(kind)) for one, kind in zip(found, ("i4", "i4", "i4", "i8", "i8")))],
                    names=["key", "copies", "start", "windows", "places", "anchor", "content"])

    return texts.mapInArrow(run, "key binary, copies bigint, start int, windows int, places int, anchor bigint, content bigint")


def _contents(texts: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """(anchor, content, copies, text): the bytes of the wanted segments, taken from the texts that hold them."""
    lists = wanted.groupBy("place.key").agg(F.collect_list(F.struct(
        "anchor", "content", "copies", "place.start", "place.windows")).alias("wanted"))
    cut = texts.select("key", "text").join(lists, "key").select("text", F.explode("wanted").alias("w"))
    return cut.select("w.anchor", "w.content", "w.copies", F.expr(f"substring(text, w.start + 1, w.windows + {window - 1})").alias("text"))


def _sorted_out(contents: DataFrame, window: int) -> DataFrame:
    """(anchor, content, runs): repeated window starts of each segment, by suffix arrays of one or more whole anchors."""

    def pieces(table: pa.Table) -> Iterator[pa.Table]:
        edges = bounds(table["anchor"].to_numpy())
        size = np.append(0, np.cumsum([len(text) for text in table["text"].to_pylist()]))[edges]
        start = 0
        while start < len(edges) - 1:
            stop = max(start + 1, int(np.searchsorted(size, size[start] + ARRAY_BYTES, side="right")) - 1)
            yield table.slice(edges[start], edges[stop] - edges[start])
            start = stop

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            for piece in pieces(table):
                names = np.stack((piece["anchor"].to_numpy(), piece["content"].to_numpy()))
                _, first = np.unique(names, axis=1, return_index=True)  # rows equal in id and text hold a segment each
                own = piece.take(pa.array(np.sort(first)))
                found = repeated_windows(own["text"].to_pylist(), own["copies"].to_numpy(), window)
                yield pa.RecordBatch.from_arrays(
                    [own["anchor"].combine_chunks(), own["content"].combine_chunks(), own["copies"].combine_chunks(),
                     pa.array([one.astype("<i4").tobytes() for one in found], pa.binary())], names=["anchor", "content", "copies", "runs"])

    return (contents.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(run, "anchor bigint, content bigint, copies bigint, runs binary").where("length(runs) > 0"))


def find_repeats(texts: DataFrame, work: Workspace, window: int, anchor: int) -> DataFrame:
    """(key, found) for texts (key, copies, text) with repeated windows.

    ``found`` lists struct(start, runs): bounds of runs of window starts, counted from ``start``.
    """
    name = f"anchor-{anchor}"
    segments = work.save(_segments(texts, window, anchor), f"{name}-segments")
    anchors = segments.groupBy("anchor").agg(F.sum(F.expr("copies * places")).alias("places"), F.count("*").alias("rows")).where("places > 1")
    anchors = work.save(anchors.select("anchor", "rows"), f"{name}-repeated")
    segments = work.save(join_facts(segments.drop("places"), anchors, ["anchor"], "rows").drop("rows"), f"{name}-shared")
    different = segments.groupBy("anchor", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start", "windows")).alias("place"))
    crowds = different.groupBy("anchor").agg(F.count("*").alias("segments"))
    wanted = work.save(different.join(crowds, "anchor"), f"{name}-wanted")
    few = F.col("segments") <= ANCHOR_SEGMENTS
    found = _sorted_out(_contents(texts, wanted.where(few), window), window)
    if anchor < window and not wanted.where(~few).isEmpty():
        key = F.concat(*(F.unhex(F.lpad(F.hex(name), 16, "0")) for name in ("anchor", "content")))
        crowded = work.save(_contents(texts, wanted.where(~few), window).dropDuplicates(["anchor", "content"])
                            .withColumn("key", key), f"{name}-crowded")
        within = find_repeats(crowded.select("key", "copies", "text"), work, window, (anchor + window + 1) // 2)
        runs = within.select("key", F.explode("found").alias("f")).select("key", _shifted("f.runs", "f.start").alias("runs"))
        runs = runs.groupBy("key").agg(F.collect_list("runs").alias("runs")).select("key", F.expr("aggregate(runs, X'', (all, one) -> all || one)").alias("runs"))
        found = found.unionByName(crowded.select("key", "anchor", "content", "copies").join(runs, "key").drop("key"))
    found = work.save(found, f"{name}-found")
    told = join_facts(segments.select("key", "start", "anchor", "content"), found, ["anchor", "content"], "copies")
    return told.groupBy("key").agg(F.collect_list(F.struct("start", "runs")).alias("found"))


@F.arrow_udf(BinaryType())
def _shifted(runs: pa.Array, start: pa.Array) -> pa.Array:
    return pa.array([(np.frombuffer(one, "<i4") + at).astype("<i4").tobytes() for one, at in zip(runs.to_pylist(), start.to_pylist())], pa.binary())


def _strip(window: int):
    @F.arrow_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            rows = []
            for text, own in zip(texts.to_pylist(), found.to_pylist()):
                text = text or b""
                spans = [np.frombuffer(one["runs"], "<i4").reshape(-1, 2) + one["start"] for one in own or ()]
                spans = np.unique(np.concatenate([*spans, np.zeros((0, 2), np.int64)]), axis=0)
                kept, at, count = [], 0, 0
                for start, stop in spans.tolist():
                    if start > at or not count:
                        kept.append(text[at:start])
                        count += 1
                    at = max(at, stop + window - 1)
                kept = b"".join([*kept, text[at:]])
                rows.append((len(text), len(text) - len(kept), count, kept))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.StructArray.from_arrays([pa.array(one, kind) for one, kind in zip(columns, [*[pa.int64()] * 3, pa.binary()])],
                                             names=["n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400) -> DataFrame:
    """Cut every byte that stands in a string of ``window`` bytes starting anywhere else too.

    Returns the input columns and ``repeats``: struct(n_bytes, n_removed,
    n_spans, kept).  ``kept`` is binary, since a cut may fall within a character.
    All places of a repeated string lose it, within one text too; strings are
    judged on the texts as given and never cross from one text into the next.
    Null texts count as empty; repeated rows count as places of their own, so
    both lose what they share; ids may be missing or repeated.  An input
    column named repeats is replaced.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    bound_batches(spark)
    data = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).cast("binary")
    key = F.unhex(F.md5(F.concat(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")), F.lit("\n"), F.col(f"`{text_col}`").cast("string")).cast("binary")))
    found = work.save(find_repeats(docs.where(F.length(data) >= window).select(key.alias("key"), F.lit(1).cast("bigint").alias("copies"), data.alias("text")),
                                   work, window, min(64, window)), "repeats")
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), key.alias("key"), data.alias("text"))
    told = rows.join(found, "key", "left").select("row", _strip(window)("text", "found").alias("repeats"))
    return told.select(*(F.col(f"row.`{name}`") for name in docs.columns if name.lower() != "repeats"), "repeats")
