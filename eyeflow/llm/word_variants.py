"""Grouping spelling variants: words that differ by one edited letter.

Comparing all words with each other doesn't scale, so words meet in cells.  A
single edit leaves everything before and after it alone; a cell holds the
words that agree outside a stretch, and the edit lies within that stretch.
Stretches of crowded cells are halved, which fixes more letters, until no cell has
more than ``CELL_WORDS`` words or the stretch is one letter wide.

Within a cell words are compared densely, block by block: if the common prefix and
the common suffix of two words together reach the longer length minus one, one
edit turns the first into the second.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eyeflow.llm.grouping import bounds, whole_groups
from eyeflow.llm.texts import bound_batches, slices
from eyeflow.llm.workspace import Workspace

#: Basic Latin letters and those of the Latin-1 block.
LETTERS = r"A-Za-zÀ-ÿ"
#: Words in one cell, and in one side of a block pair.
CELL_WORDS, TILE = 2_000, 256


def lowered(text: str) -> str:
    """``text`` with only A to Z in lower case."""
    return text.encode().lower().decode()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): runs of Latin letters over whole texts, A-Z in lower case, with their number of occurrences.

    Null and empty texts have no words.
    """
    bound_batches(docs.sparkSession)
    runs = re.compile(f"[{LETTERS}]+")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch["text"]):
                found = Counter(runs.findall(lowered("\n".join(text or "" for text in part["text"].to_pylist()))))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col(f"`{text_col}`").cast("string").alias("text")).mapInArrow(run, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _matrix(words: list[str], width: int, right: bool, pad: int) -> np.ndarray:
    """Code points, one row for each word, padded on the right or (``right``) on the left."""
    fill = chr(pad)
    joined = "".join(word.rjust(width, fill) if right else word.ljust(width, fill) for word in words)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each pair of rows, how many columns from the first on are equal."""
    same, length = np.ones((len(one), len(other)), bool), np.zeros((len(one), len(other)), np.int32)
    for a, b in zip(one.T, other.T):
        same &= a[:, None] == b
        if not same.any():
            break
        length += same
    return length


def single_edits(words: list[str], longest: int, start: int, stop: int) -> np.ndarray:
    """(i, j), i < j, for pairs of which the longer has ``longest`` letters and one edit, after ``start`` to ``stop`` - 1 equal letters, separates them."""
    pairs = []
    size = np.array([len(word) for word in words])
    for a in range(0, len(words), TILE):
        for b in range(a, len(words), TILE):
            one, other = words[a:a + TILE], words[b:b + TILE]
            # Different pads, so that padding never counts as equal.
            prefix = _common(_matrix(one, longest, False, 1), _matrix(other, longest, False, 2))
            suffix = _common(_matrix(one, longest, True, 1)[:, ::-1], _matrix(other, longest, True, 2)[:, ::-1])
            near = (prefix + suffix >= longest - 1) & (prefix >= start) & (prefix < stop)
            near &= np.maximum(size[a:a + TILE, None], size[b:b + TILE]) == longest
            i, j = np.nonzero(near)
            pairs.append(np.stack((i + a, j + b))[:, i + a < j + b])
    return np.concatenate(pairs, axis=1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word of a cell: how many words are near it, and the most frequent of them."""
    for table in whole_groups(batches, "cell"):
        cells = bounds(table["cell"].to_numpy())
        for a, b in zip(cells[:-1], cells[1:]):
            rows = table.slice(a, b - a)
            # Two cells of one hash are still told apart by their stretches.
            stretches = list(zip(*(rows[name].to_pylist() for name in ("longest", "start", "stop"))))
            for stretch in set(stretches):
                own = rows.filter(pa.array([one == stretch for one in stretches])).select(["word", "n"]).to_pylist()
                own.sort(key=lambda row: (-row["n"], row["word"]))
                words = [row["word"] for row in own]
                i, j = single_edits(words, *stretch)
                near = np.bincount(np.concatenate((i, j)), minlength=len(words))
                best = np.full(len(words), len(words))
                np.minimum.at(best, np.concatenate((i, j)), np.concatenate((j, i)))
                held = np.flatnonzero(near)
                if len(held):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([words[k] for k in held]), pa.array(near[held]), pa.array([own[k]["n"] for k in best[held]], pa.int64()),
                         pa.array([words[k] for k in best[held]])], names=["word", "near", "best_n", "best"])


def _keyed(cells: DataFrame) -> DataFrame:
    """Name each cell by its stretch and the letters around it."""
    return cells.withColumn("cell", F.expr(
        "xxhash64(longest, start, stop, substring(word, 1, start), if(stop < longest, right(word, longest - stop), ''))"))


def _halved(cells: DataFrame) -> DataFrame:
    middle = "(start + stop) div 2"
    halves = F.explode(F.expr(f"array(struct(start as a, int({middle}) as b), struct(int({middle}) as a, stop as b))"))
    return _keyed(cells.select("word", "n", "longest", halves.alias("half")).select("word", "n", "longest", F.col("half.a").alias("start"), F.col("half.b").alias("stop")))


def _cells(words: DataFrame, work: Workspace) -> DataFrame:
    """Copies of the words in cells that are small enough to be compared densely."""
    length = F.char_length("word")
    whole = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("longest"), F.lit(0).alias("start")).withColumn("stop", F.col("longest"))
    open_cells, done, turn = _halved(whole), None, 0
    while True:
        cells, turn = work.save(open_cells, f"cells-{turn}"), turn + 1
        crowded = cells.groupBy("cell").agg(F.count("*").alias("size"), F.max(F.expr("stop - start")).alias("width")).where(
            f"size > {CELL_WORDS} and width > 1").select("cell")
        crowded = work.save(crowded, f"crowded-{turn}")
        if crowded.isEmpty():
            return cells if done is None else done.unionByName(cells)
        rest = cells.join(crowded, "cell", "left_anti")
        done = rest if done is None else done.unionByName(rest)
        open_cells = _halved(cells.join(crowded, "cell").where("stop - start > 1"))


def group_variants(words: DataFrame) -> DataFrame:
    """Link each word of (word, n) to its likely standard form.

    Returns word, n, ``n_near`` (words one inserted, deleted or replaced letter
    away), ``form`` (the most frequent of them, the first in code-point order
    among equals, if it occurs at least twice as often; else null), ``form_n``
    and ``root``, the end of the chain of forms.  Null words and null counts are
    left out, and the counts of repeated words add up.
    """
    work = Workspace(words.sparkSession)
    words = work.save(words.where("word is not null and n is not null").groupBy("word").agg(F.sum("n").alias("n")).select("word", "n"), "words")
    near = (_cells(words, work).repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_compare, "word string, near bigint, best_n bigint, best string")
            .groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("best_n")).alias("rank"), "best")).alias("best")))
    often = F.expr("-best.rank >= 2 * n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(often, F.col("best.best")).alias("form"),
        F.when(often, -F.col("best.rank")).alias("form_n"))
    found = work.save(found.withColumn("root", F.coalesce("form", "word")), "roots-0")
    turn = 0
    # Counts double along a chain of forms, so this ends after a few rounds.
    while not (ahead := found.where("form is not null").select(F.col("word").alias("root"), F.col("root").alias("further"))).join(
            found.select("root").distinct(), "root", "left_semi").isEmpty():
        turn += 1
        found = work.save(found.join(ahead, "root", "left").withColumn("root", F.coalesce("further", "root")).select(found.columns), f"roots-{turn}")
    return found
