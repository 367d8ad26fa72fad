"""Aligning the tokens of two tokenizers over a corpus.

Each distinct text is tokenized and aligned once; pairs of token ids count as
often as the text occurs.  What a text's pairs occur in the whole corpus comes back
in a second pass.

Both tokenizers cut a text before a space that follows a visible character, so
the alignment of a text is that of its pieces in a row, and each worker aligns a
piece once.  A slice of texts travels as one row: its distinct pairs, and which
pieces each text has.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eyeflow.llm.joins import join_facts
from eyeflow.llm.subwords import BYTE_LETTERS
from eyeflow.llm.texts import bound_batches, slices
from eyeflow.llm.workspace import Workspace

#: Text in one row of the aligned table, and pieces kept by a worker (about 400 bytes each).
SLICE_BYTES, CACHED_PIECES = 2 << 20, 300_000
#: Pieces aligned at once; the tokenizers' results take about a kilobyte each.
LEARNED_PIECES = 8_192

class Aligner:
    """Aligns a byte-level BPE tokenizer (A) with a sentence-piece model (B), both seeing a space before the text."""

    _CUT = re.compile(r"(?<=[!-~À-ÖØ-öø-ɏ]) ")

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.a, self.b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        self.a_bytes = {i: bytes(letters[letter] for letter in token) for token, i in self.a.get_vocab().items()}
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        # A last space is a piece without text, which the model encodes only behind another one.
        self.space = self.b.encode("x ")[len(self.b.encode("x")):]
        self.a_size = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_size[list(self.a_bytes)] = [len(token) for token in self.a_bytes.values()]
        self.b_size = np.array([len(token) for token in self.b_bytes])
        self.most = max(len(self.a_size), len(self.b_size))
        self.names = [mark + str(i) for mark in ",;|" for i in range(self.most)]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        #: Of each known piece: its groups as text, its links, and its numbers of tokens, groups and links.
        self.groups: list[str] = []
        self.links: list[np.ndarray] = []
        self.sizes = np.zeros((0, 4), np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Align new pieces, all at once.

        With all pieces in a row, every byte at which some token ends closes one
        link: that of the two tokens over the stretch before it.
        """
        rows = zip(pieces, self.a.encode_batch_fast([" " + piece for piece in pieces], add_special_tokens=False), self.b.encode(pieces, num_threads=1))
        kept, a, b = [], [], []
        for piece, own_a, own_b in rows:
            own_a, own_b, data = own_a.ids, own_b or self.space, b" " + piece.encode()
            if b"".join([self.a_bytes[i] for i in own_a]) == data == b"".join([self.b_bytes[i] for i in own_b]):
                kept.append(len(data))
                a.append(own_a)
                b.append(own_b)
                self.known[piece] = len(self.groups) + len(kept) - 1
            else:
                self.known[piece] = -1
        if not kept:
            return
        edges = np.cumsum(kept)
        a, b = (np.fromiter(chain.from_iterable(own), np.int64) for own in (a, b))
        a_ends, b_ends = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        closed = np.zeros(edges[-1] + 1, np.int8)
        closed[a_ends] += 1
        closed[b_ends] += 1
        ends, cuts = np.flatnonzero(closed), np.flatnonzero(closed == 2)
        links = a[np.searchsorted(a_ends, ends)] << 32 | b[np.searchsorted(b_ends, ends)]
        counts = [np.searchsorted(one, edges, side="right") for one in (a_ends, b_ends, cuts, ends)]
        self.sizes = np.concatenate((self.sizes, np.stack([np.diff(one, prepend=0) for one in counts], axis=1)))
        self.links += np.split(links, counts[3][:-1])
        # Groups in order, in each the tokens of A, then those of B; what stands before a token tells its place.
        side = np.concatenate((2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1))
        order = np.argsort(side, kind="stable")
        lead = np.where(np.diff(side[order], prepend=-1) > 0, 1 + side[order] % 2, 0)
        names = [self.names[k] for k in (lead * self.most + np.concatenate((a, b))[order]).tolist()]
        at = [0, *(counts[0] + counts[1]).tolist()]
        self.groups += ["".join(names[i:j]) for i, j in zip(at, at[1:])]

    def pieces(self, texts: list[str | None]) -> list[np.ndarray]:
        """Numbers of the known pieces of each text; none for texts that the two tokenizers see differently."""
        cut = [self._CUT.split(text) if text else [] for text in texts]
        if len(self.known) > CACHED_PIECES:
            self._forget()
        new = list(set().union(*cut) - self.known.keys())
        for at in range(0, len(new), LEARNED_PIECES):
            self._learn(new[at:at + LEARNED_PIECES])
        found = [np.fromiter(map(self.known.__getitem__, own), np.int64, len(own)) for own in cut]
        return [own if not len(own) or own.min() >= 0 else own[:0] for own in found]


@cache
def _aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One aligner for each worker, which has one core: threads of its own would only take memory."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Aligner(tokenizer_json, piece_model)


def _packed(numbers: np.ndarray) -> bytes:
    """Small unsigned numbers, compressed byte by byte of their width."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _totals(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of the given sizes."""
    sums = np.append(0, np.cumsum(values))
    ends = np.cumsum(sizes)
    return sums[ends] - sums[ends - sizes]


_ALIGNED = ("slice bigint, pairs array<bigint>, weights array<bigint>, keys array<binary>, copies array<bigint>, sizes array<bigint>, "
            "digests array<string>, n_pieces array<bigint>, pieces binary, n_linked array<bigint>, linked binary")


def _aligned(texts: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """One row for each slice of (key, copies, text)."""
    shared = texts.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        aligner = _aligner(*shared.value)
        for batch in batches:
            for part in slices(batch, batch["text"], SLICE_BYTES):
                found, copies = aligner.pieces(part["text"].to_pylist()), part["copies"].to_numpy()
                n_pieces = np.array([len(own) for own in found])
                used, local, often = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
                # Frequent pieces get small numbers, which pack well.
                order = np.argsort(-often, kind="stable")
                rank = np.empty(len(order), np.int64)
                rank[order] = np.arange(len(order))
                used, local = used[order], rank[local]
                links = [aligner.links[k] for k in used]
                pairs, linked = np.unique(np.concatenate([*links, np.zeros(0, np.int64)]), return_inverse=True)
                n_linked = np.array([len(own) for own in links], np.int64)
                weight = np.zeros(len(used), np.int64)
                np.add.at(weight, local, np.repeat(copies, n_pieces))
                weights = np.zeros(len(pairs), np.int64)
                np.add.at(weights, linked, np.repeat(weight, n_linked))
                sizes = aligner.sizes[used][local]
                row = {"slice": number, "pairs": pairs, "weights": weights, "keys": part["key"].to_pylist(), "copies": copies,
                       "sizes": np.stack([_totals(column, n_pieces) for column in sizes.T], axis=1).ravel(),
                       "digests": [hashlib.sha256("".join([aligner.groups[k] for k in own])[1:].encode()).hexdigest() if len(own) else "" for own in found],
                       "n_pieces": n_pieces, "pieces": _packed(local), "n_linked": n_linked, "linked": _packed(linked)}
                number += 1
                kinds = [pa.int64(), *[pa.list_(pa.int64())] * 2, pa.list_(pa.binary()), *[pa.list_(pa.int64())] * 2, pa.list_(pa.string()),
                         pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array([one], kind) for one, kind in zip(row.values(), kinds)], names=list(row))

    return texts.mapInArrow(run, _ALIGNED)


_NAMES = ["key", "copies", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Measures of each text, once the counts of its slice's pairs are known."""
    for batch in batches:
        for k in range(len(batch)):
            row = {name: batch[name][k] for name in batch.schema.names}
            numbers = {name: row[name].values.to_numpy() for name in ("copies", "sizes", "n_pieces", "n_linked", "n", "best")}
            linked = _unpacked(row["linked"].as_py(), int(numbers["n_linked"].sum()))
            pieces = _unpacked(row["pieces"].as_py(), int(numbers["n_pieces"].sum()))
            told = [_totals(_totals(numbers[name][linked], numbers["n_linked"])[pieces], numbers["n_pieces"]) for name in ("best", "n")]
            columns = [row["keys"].values, *map(pa.array, (numbers["copies"], *numbers["sizes"].reshape(-1, 4).T, *told)), row["digests"].values]
            yield pa.RecordBatch.from_arrays(columns, names=_NAMES)


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over all texts; returns measures of the documents and the counts of token pairs.

    The byte-level tokenizer A encodes a space and the text, the sentence-piece
    model B the text, to which it adds the space.  Two tokens are linked where
    their bytes overlap.  Documents: id, ``n_a`` and ``n_b`` tokens,
    ``n_groups`` (cut where a token of each ends), ``n_links``, ``n_best``
    (links that are the most frequent ones of their B token), ``count_sum`` (of
    the links' counts) and ``groups_sha256``.  Pairs: a, b, ``n`` (links in the
    corpus) and ``best`` (1 for the most frequent A of a B, ties included).

    Null and empty texts, and texts of which a tokenizer loses or changes bytes, have no
    tokens: zeros and an empty digest.  Repeated rows count each.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    bound_batches(spark)
    text = F.col(f"`{text_col}`").cast("string")
    key = F.unhex(F.md5(text.cast("binary")))
    texts = docs.select(text.alias("text")).where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = work.save(_aligned(texts.select(F.unhex(F.md5(F.col("text").cast("binary"))).alias("key"), "copies", "text"), tokenizer_json, piece_model), "aligned")
    # A pair's B id is its lower half; it has no more pairs than A has ids.
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "weights")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.weights").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    counts = work.save(counts.withColumn("best", (F.col("n") == most).cast("bigint")), "pairs")
    # Each slice asks once for each of its pairs.
    told = (aligned.select("slice", F.posexplode("pairs").alias("at", "pair")).join(counts, "pair")
            .groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("at", "n", "best"))).alias("told"))
            .select("slice", F.col("told.n").alias("n"), F.col("told.best").alias("best")))
    kinds = ", ".join(f"{name} {'binary' if name == 'key' else 'string' if name == 'groups_sha256' else 'bigint'}" for name in _NAMES)
    measures = work.save(aligned.drop("pairs", "weights").join(told, "slice").mapInArrow(_measured, kinds), "measures")
    # Texts without tokens find nothing; a key of their own spreads them over the tasks.
    alone = F.unhex(F.lpad(F.hex(F.monotonically_increasing_id()), 16, "0"))
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.when(text != "", key).otherwise(alone).alias("key"))
    found = join_facts(rows, measures, ["key"], "copies", "left").select(
        id_col, *(F.coalesce(name, F.lit(0)).alias(name) for name in _NAMES[2:-1]), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
    return found, counts.select(F.shiftright("pair", 32).alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b"), "n", "best")
