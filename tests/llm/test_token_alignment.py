"""Alignment of two tokenizers against a plain one of whole texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eyeflow.llm.token_alignment import align_documents


@pytest.fixture(scope="module")
def pieces():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def brute_force(texts, tokenizer_json, piece_model):
    a_model, b_model = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=piece_model)
    a_model.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        spans = []
        if text:
            for ids, data in ((a_model.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in a_model.id_to_token(i))),
                              (b_model.encode(text), b_bytes)):
                at, own = 0, []
                for i in ids:
                    own.append((i, at, at := at + len(data(i))))
                spans.append((own, b"".join(map(data, ids))))
        if not text or {spans[0][1], spans[1][1]} != {(" " + text).encode()}:
            rows.append(([], [], [], []))
            continue
        a, b = spans[0][0], spans[1][0]
        links = [(i, k) for i, s, e in a for k, t, f in b if s < f and t < e]
        counts.update(links)
        groups, cuts = [], sorted({e for _, _, e in a} & {e for _, _, e in b})
        for low, high in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, s, e in side if s >= low and e <= high) for side in (a, b)))
        rows.append((a, b, groups, links))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(len(a), len(b), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if links else "") for a, b, groups, links in rows], counts


def test_alignment_equals_that_of_whole_texts(spark, odd_docs, no_docs, byte_tokenizer, pieces):
    rng = random.Random(4)
    bits = ["the", "Straße", "  ", "\n\n ", " x", "été,", "日本", "▁", "I'm", "<s>", "<|endoftext|>", "42", "　", "unbelievable", "\t", "🙂", "á", "\x1f "]
    texts = [" ".join(rng.choices(bits, k=rng.randint(1, 12))) for _ in range(150)]
    texts += [None, "", " ", "a ", "word", "word", "word"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, key string").repartition(3)
    found, pairs = align_documents(docs, byte_tokenizer, pieces)
    expected, counts = brute_force(texts, byte_tokenizer, pieces)
    assert [tuple(r)[1:] for r in sorted(found.collect())] == expected
    assert {(r["a"], r["b"]): r["n"] for r in pairs.collect()} == counts
    assert align_documents(odd_docs, byte_tokenizer, pieces)[0].count() == odd_docs.count()
    assert align_documents(no_docs, byte_tokenizer, pieces)[0].count() == 0
