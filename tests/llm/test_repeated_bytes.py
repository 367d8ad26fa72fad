"""Suffix arrays and the removal of repeated byte strings against brute force."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from eyeflow.llm import repeated_bytes
from eyeflow.llm.repeated_bytes import remove_repeated_bytes, suffix_array


def common_prefix(one, other):
    return next((i for i, (a, b) in enumerate(zip(one, other)) if a != b or a < 0), min(len(one), len(other)))


def test_suffix_array_equals_sorted_suffixes():
    rng = random.Random(1)
    for letters in (b"ab\0", b"aaab", b"abcdef\xff") * 40:
        parts = [bytes(rng.choices(letters, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 6))]
        # The end mark of an earlier part is the smaller one.
        suffixes = [[*part[i:], k - len(parts)] for k, part in enumerate(parts) for i in range(len(part) + 1)]
        expected = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        order, common = suffix_array(parts, [len(part) + 1 for part in parts])
        assert order.tolist() == expected
        assert common.tolist()[1:] == [common_prefix(suffixes[a], suffixes[b]) for a, b in zip(expected, expected[1:])]
        # With fewer suffixes asked for, those that are left keep their order.
        order, common = suffix_array(parts, [len(part) // 3 for part in parts])
        first = np.cumsum([0, *(len(part) + 1 for part in parts[:-1])])
        assert {at + i for at, part in zip(first, parts) for i in range(len(part) // 3)} <= {*order.tolist()}
        assert order.tolist() == [i for i in expected if i in {*order.tolist()}]
        assert common.tolist()[1:] == [common_prefix(suffixes[a], suffixes[b]) for a, b in zip(order, order[1:])]


def brute_force(texts, window):
    data = [(text or "").encode() for text in texts]
    seen = Counter(one[i:i + window] for one in data for i in range(len(one) - window + 1))
    out = []
    for one in data:
        keep = np.ones(len(one), bool)
        for i in range(len(one) - window + 1):
            if seen[one[i:i + window]] > 1:
                keep[i:i + window] = False
        spans = sum(not kept for kept, _ in groupby(keep))
        out.append((len(one), int((~keep).sum()), spans, bytes(b for b, k in zip(one, keep) if k)))
    return out


@pytest.mark.parametrize(("window", "crowded"), [(20, 4096), (70, 4096), (20, 3), (70, 3)])
def test_removed_bytes_equal_brute_force(spark, monkeypatch, window, crowded):
    """With ``crowded`` at 3 most anchors have too many segments and are split by longer ones."""
    monkeypatch.setattr(repeated_bytes, "ANCHOR_SEGMENTS", crowded)
    rng = random.Random(window)
    word = lambda: rng.choice(["da", "né", "x\0y", "lo mi", "日"]) + str(rng.randint(0, 999))
    shared = [" ".join(word() for _ in range(rng.randint(window // 8, window // 2))) for _ in range(8)]
    texts = [" ".join(rng.choice([word(), word(), rng.choice(shared)]) for _ in range(rng.randint(0, 12))) for _ in range(60)]
    texts += [texts[0], texts[0], "ab" * window, "é" * (4 * window), " " * (window - 1), None, "", shared[0], shared[0] + "."]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, repeats string").repartition(3)
    found = {r["doc_id"]: (*r["repeats"][:3], bytes(r["repeats"]["kept"])) for r in remove_repeated_bytes(docs, window=window).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, window)


def test_repeated_bytes_of_odd_rows(spark, odd_docs, no_docs):
    text = "made up for this test " * 30
    docs = odd_docs.unionByName(spark.createDataFrame([(None, text, "x", 1)] * 2, odd_docs.schema))
    found = remove_repeated_bytes(docs)
    assert found.count() == docs.count() and found.columns == [*docs.columns, "repeats"]
    assert [r["repeats"]["n_removed"] for r in found.where("doc_id is null").collect()] == [len(text)] * 2
    assert [r["repeats"]["n_bytes"] for r in found.where("doc_id in (0, 1)").collect()] == [0, 0]
    assert remove_repeated_bytes(no_docs).count() == 0
