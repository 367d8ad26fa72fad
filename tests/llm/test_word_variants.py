"""Spelling variants against a plain comparison of all words."""

import random

import pytest

from eyeflow.llm import word_variants
from eyeflow.llm.word_variants import count_words, group_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    return a != b and any(a[:i] + a[i + (len(a) == len(b)):] == b[:i] + b[i + 1:] for i in range(len(b)))


def brute_force(words):
    near = {w: sorted((v for v in words if abs(len(v) - len(w)) < 2 and one_edit(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: own[0] if own and words[own[0]] >= 2 * words[w] else None for w, own in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("cell", [2_000, 4])
def test_variants_equal_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(word_variants, "CELL_WORDS", cell)
    monkeypatch.setattr(word_variants, "TILE", 64)
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))): rng.randint(1, 60) for _ in range(500)} | {"a" * 300: 5, "a" * 299: 50, "日本": 1, "日木": 2}
    frame = spark.createDataFrame(list(words.items()), "word string, n long").repartition(4)
    found = {r["word"]: tuple(r)[1:] for r in group_variants(frame).select("word", "n", "n_near", "form", "form_n", "root").collect()}
    assert found == brute_force(words)


def test_variants_of_odd_rows(spark):
    rows = [("planet", 4), ("planet", 4), ("plant", 3), (None, 9), ("plants", None), ("", 7)]
    found = {r["word"]: (r["n"], r["form"]) for r in group_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert found == {"planet": (8, None), "plant": (3, "planet"), "": (7, None)}
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_odd_texts(spark, odd_docs, no_docs):
    found = {r["word"]: r["n"] for r in count_words(odd_docs).collect()}
    assert found["two"] == 3 and found["word"] == 30_000 and found["Ünïted"] == 1 and found["s"] == 1 and "日本語" not in found
    assert count_words(no_docs).count() == 0
