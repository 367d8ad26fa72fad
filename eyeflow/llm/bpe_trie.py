"""Byte-pair encoding that computes shared word beginnings once.

In a byte-pair encoding every prefix of a word has a last token, and what
precedes that token is encoded as if it stood alone.  Two tokens can be
neighbours exactly if the merge rules leave them apart.  So the words of a
batch go into a trie, and one depth-first walk finds the last token of each
prefix from those above it; a word's ids are read back along its last tokens.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, SparkSession, functions as F
from tokenizers import Tokenizer

from eyeflow.llm.subwords import ChunkEncoder
from eyeflow.llm.texts import slices

_END = "end of word"
_REMEMBERED = 500_000


class TrieModel:
    """The merge model of a tokenizer file, for many words at once."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)["model"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.rank = {tuple(pair): i for i, pair in enumerate(merges)}
        self.longest = max(len(token) for token in self.ids)
        self._apart: dict[tuple[str, str], bool] = {}

    def _merge(self, text: str) -> list[str]:
        """Apply the merge rules to a few characters, lowest rank and leftmost first."""
        ends = bool(self.suffix) and text.endswith(self.suffix)
        parts = list(text.removesuffix(self.suffix)) if ends else list(text)
        if ends:
            parts[-1] += self.suffix
        while len(parts) > 1:
            pairs = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            at = min(range(len(pairs)), key=pairs.__getitem__)
            if pairs[at] == len(self.rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _neighbours(self, left: str, right: str) -> bool:
        known = self._apart.get((left, right))
        if known is None:
            expected = [left, right] if left else [right]
            known = self._apart[left, right] = self._merge(left + right) == expected
        return known

    def _last(self, text: str, end: str, lasts: list[str]) -> str:
        """The last token of ``text``, given those of its proper prefixes by length."""
        size = len(text)
        for start in range(max(0, size - self.longest), size):
            token = text[start:] + end
            if token in self.ids and self._neighbours(lasts[start], token):
                return token
        raise ValueError(f"the vocabulary does not cover {text!r}")

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of distinct words written in the tokenizer's byte alphabet."""
        if len(self._apart) > _REMEMBERED:
            self._apart.clear()
        trie: dict = {}
        for place, word in enumerate(words):
            node = trie
            for letter in word:
                node = node.setdefault(letter, {})
            node[_END] = place
        out: list[list[int]] = [[]] * len(words)
        lasts = [""]
        todo = [(trie, "")]
        while todo:
            node, prefix = todo.pop()
            del lasts[max(1, len(prefix)):]
            if _END in node and prefix:
                token, end, found = self._last(prefix, self.suffix, lasts), len(prefix), []
                while True:
                    found.append(self.ids[token])
                    end -= len(token.removesuffix(self.suffix)) if len(found) == 1 and self.suffix else len(token)
                    if not end:
                        break
                    token = lasts[end]
                out[node[_END]] = found[::-1]
            if prefix and len(node) > (_END in node):
                lasts.append(self._last(prefix, "", lasts))
            todo.extend((child, prefix + letter) for letter, child in node.items() if letter is not _END)
        return out


@cache
def trie_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder for each tokenizer and Python worker, with the trie in place of the library's merges."""
    return ChunkEncoder(Tokenizer.from_str(tokenizer_json), TrieModel(tokenizer_json).encode)


class Decoder:
    """Turns ids back into text as ``tokenizer.decode(ids, skip_special_tokens=False)`` does."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.plain = tokenizer.decoder is None
        self.tokens = {i: token for token, i in tokenizer.get_vocab(with_added_tokens=True).items()} if self.plain else {}

    def decode(self, ids: list[int]) -> str:
        if self.plain:
            return " ".join(map(self.tokens.__getitem__, ids))
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def encoded_and_decoded(text: Column, tokenizer_json: str, digests: bool = False) -> Column:
    """struct(ids, decoded) of a text column, or struct(n_tokens, ids_sha256, decoded_sha256) with ``digests``.

    A null text counts as empty: no ids, and an empty decoded text.  Digests
    are of the ids as little-endian 32-bit integers and of the UTF-8 text; they
    keep long results from travelling where only their equality matters.
    """
    shared = SparkSession.getActiveSession().sparkContext.broadcast(tokenizer_json)
    kinds = ({"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"} if digests
             else {"ids": "array<int>", "decoded": "string"})

    @F.arrow_udf(", ".join(f"{name} {kind}" for name, kind in kinds.items()))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = trie_encoder(shared.value)
        decoder = Decoder(encoder.tokenizer)
        for texts in batches:
            columns: list[list] = [[] for _ in kinds]
            for part in slices(texts, texts):
                for ids in encoder.encode(part):
                    decoded = decoder.decode(ids.tolist())
                    row = ((len(ids), sha256(ids.astype("<u4")).hexdigest(), sha256(decoded.encode()).hexdigest())
                           if digests else (ids.astype("int32"), decoded))
                    for column, value in zip(columns, row):
                        column.append(value)
            types = [pa.int64(), pa.string(), pa.string()] if digests else [pa.list_(pa.int32()), pa.string()]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=list(kinds))

    return run(text)
