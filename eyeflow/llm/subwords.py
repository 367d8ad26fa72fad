"""Token ids of whole texts from a cache of their space-separated chunks.

Both kinds of tokenizer file used here cut a text at white space before they
merge characters, so a chunk has the same ids wherever it stands.  Texts repeat
most of their chunks; each worker encodes a chunk once and then joins cached
ids, which costs a fraction of encoding every text anew.  Cutting, finding equal
chunks and joining their ids are done for all texts of a batch at once; Python
sees each different chunk of a batch only once.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space beyond ASCII, and separators that Python and tokenizers see differently.
_UNUSUAL = "[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff]"
#: Latin letters beyond ASCII; composed already, and letters to every regex library.
_LATIN = r"\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
#: Bytes of ASCII that are neither white space nor letters or digits.
_MARK = np.array([b < 128 and not chr(b).isalnum() and b not in b" \t\n\v\f\r" for b in range(256)])
#: Chunks kept by a worker, about 200 bytes each; beyond that it starts anew.
CACHED_CHUNKS = 1_000_000

#: Byte-level tokenizers write bytes as characters: visible ones as themselves, the others from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_VISIBLE}))}


def cut_chunks(raw: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where the chunks begin in the bytes of texts that ``edges`` bound.

    A word takes the one space before it along.  Other white space is a chunk of
    its own, up to the last character before a word.  Punctuation after a letter
    begins a new chunk, as it does in both kinds of tokenizer; so a word is the
    same chunk with and without a comma.
    """
    if not len(raw):
        return np.zeros(0, np.int64)
    blank = (raw == 32) | (raw - np.uint8(9) < 5)
    ends = np.append(blank[1:], True)
    ends[edges[1:] - 1] = True
    begins = blank & ~ends
    begins[1:] |= blank[1:] & ~blank[:-1]
    begins[1:] |= ~blank[1:] & blank[:-1] & (raw[:-1] != 32)
    begins[1:] |= _MARK[raw[1:]] & ((raw[:-1] | 32) - np.uint8(97) < 26)
    begins[edges[edges < len(raw)]] = True
    return np.flatnonzero(begins)


class ChunkEncoder:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does.

    ``model`` turns one pre-token (the tokenizer's own cut, in its byte
    alphabet) into ids; by default it is the tokenizer's own merge model.
    """

    def __init__(self, tokenizer: Tokenizer, model: Callable[[list[str]], list[list[int]]] | None = None):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        merge = tokenizer.model.tokenize
        self.model = model or (lambda pieces: [[t.id for t in merge(p)] for p in pieces])
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        # Texts with these are not cut into chunks.
        self._whole_only = "|".join([_UNUSUAL, *map(re.escape, self.special)])
        # A word's leading space belongs to it, unless the normalizer reduces white space anyway.
        self._spaced = spaced = tokenizer.normalizer is None
        self._plain = re.compile(rf" ?[!-~{_LATIN}]+")
        letters = f"a-zA-Z{_LATIN}"
        self._simple = re.compile(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[0-9]+| ?[^ {letters}0-9]+" if spaced
            else f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[0-9]|[^{letters}0-9]+")
        self._forget()

    def _forget(self) -> None:
        #: The number of each known chunk; its ids stand in ``_ids`` between two of ``_ends``.
        self._known: dict[str, int] = {}
        self._ids, self._ends = array("I"), array("q", [0])

    def _cut(self, text: str) -> list[str]:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _pieces(self, chunk: str) -> list[str]:
        """Pre-tokens of a chunk, without the tokenizer's help where the text is plain."""
        word = chunk.lstrip(" \t\n\v\f\r")
        if not self._spaced:
            chunk = word
        if word.isascii() and word.isalpha():
            return [BYTE_LETTERS[32] + word if len(chunk) > len(word) else word] if self._spaced else [word.lower()]
        if not self._plain.fullmatch(chunk):
            return self._cut(chunk) if chunk else []
        found = self._simple.findall(chunk if self._spaced else chunk.lower())
        if chunk.isascii():
            return [piece.replace(" ", BYTE_LETTERS[32]) for piece in found]
        return [piece.encode().decode("latin-1").translate(BYTE_LETTERS) for piece in found]

    def _learn(self, chunks: list[str]) -> None:
        cut = [self._pieces(chunk) for chunk in chunks]
        pieces = list({piece for own in cut for piece in own})
        ids = dict(zip(pieces, self.model(pieces)))
        self._known.update(zip(chunks, range(len(self._known), len(self._known) + len(chunks))))
        for own in cut:
            for piece in own:
                self._ids.extend(ids[piece])
            self._ends.append(len(self._ids))

    def encode(self, texts: pa.Array | list[str | None]) -> list[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; a null text has none."""
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        texts = texts.fill_null("").cast(pa.large_string())
        odd = pc.match_substring_regex(texts, self._whole_only)
        plain = iter(self._joined(texts.filter(pc.invert(odd))))
        whole = iter(texts.filter(odd).to_pylist())
        return [self._whole(next(whole)) if one else next(plain) for one in odd.to_pylist()]

    def _joined(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of texts that consist of chunks."""
        _, bounds, data = texts.buffers()
        edges = np.frombuffer(bounds, np.int64, len(texts) + 1, texts.offset * 8)
        raw = np.frombuffer(data or b"", np.uint8)[edges[0]:edges[-1]]
        edges = edges - edges[0]
        starts = cut_chunks(raw, edges)
        chunks = pa.Array.from_buffers(pa.large_string(), len(starts), [None, *map(pa.py_buffer, (np.append(starts, len(raw)), raw))])
        chunks = chunks.dictionary_encode()
        different = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._known) > CACHED_CHUNKS:
            self._forget()
        self._learn([chunk for chunk in different if chunk not in self._known])
        number = np.fromiter(map(self._known.__getitem__, different), np.int64, len(different))
        ends, own = np.frombuffer(self._ends, np.int64), chunks.indices.to_numpy()
        first, size = ends[number][own], (ends[number + 1] - ends[number])[own]
        total = np.append(0, np.cumsum(size))
        ids = np.frombuffer(self._ids, np.uint32)[np.repeat(first - total[:-1], size) + np.arange(total[-1])]
        at = total[np.searchsorted(starts, edges)].tolist()
        return [ids[a:b] for a, b in zip(at[:-1], at[1:])]

    def _whole(self, text: str) -> np.ndarray:
        """A text cut by the tokenizer itself, around the special tokens written in it."""
        parts = re.split("(" + "|".join(map(re.escape, self.special)) + ")", text) if self.special else [text]
        cut = [[self.special[part]] if part in self.special else self._cut(part) for part in parts if part]
        pieces = list({piece for own in cut for piece in own if isinstance(piece, str)})
        ids = dict(zip(pieces, self.model(pieces)))
        return np.array([i for own in cut for piece in own for i in (ids[piece] if isinstance(piece, str) else (piece,))], np.uint32)


@cache
def chunk_encoder(tokenizer_json: str) -> ChunkEncoder:
    """One encoder for each tokenizer and Python worker."""
    return ChunkEncoder(Tokenizer.from_str(tokenizer_json))
