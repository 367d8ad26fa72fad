"""Near copies, repeated passages, near vectors and nearest codes against brute force."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from eyeflow.llm.code_search import nearest_codes, sign_code
from eyeflow.llm.components import local_roots
from eyeflow.llm import embedding_dedup
from eyeflow.llm.embedding_dedup import CELL_ROWS, _to_cells, near_duplicate_vectors
from eyeflow.llm.simhash import link_fingerprints, simhash, simhash_groups
from eyeflow.llm.substring_dedup import remove_repeated_passages
from eyeflow.llm.workspace import Workspace


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = b"a b c d e b c d".split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(6)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash(["A b  C d\ne b c D", "x Y", "", None]).tolist() == [expected, xxhash.xxh64_intdigest(b"x y", 42), 0, 0]


def test_links_of_fingerprints_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (30, 60, 3)).astype(np.uint64)
    prints = np.unique(np.concatenate([centres, *(centres[:, None] ^ np.bitwise_xor.reduce(flips[:, :, :k], axis=2)
                                                  for k in (1, 2, 3))], axis=None))
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fp long")
    roots = {r["fp"]: r["root"] for r in link_fingerprints(frame, Workspace(spark)).collect()}
    prints = np.sort(prints.view(np.int64))
    near = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= 3
    expected = prints[local_roots(near)]
    assert [roots.get(int(p), int(p)) for p in prints] == expected.tolist()


def test_simhash_groups_of_odd_rows(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(spark.createDataFrame([(None, "one two", "x", 1)], odd_docs.schema))
    found = simhash_groups(docs)
    assert found.count() == docs.count()
    group = {r["doc_id"]: r["component_id"] for r in found.collect()}
    assert group[0] == group[1] == group[2] == 0 and group[3] == group[4] == group[None] == 3 and group[10] == 10
    assert simhash_groups(no_docs).count() == 0


def brute_force(texts, window):
    words = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for own in words:
        keep = [True] * len(own)
        for i in range(len(own) - window + 1):
            if seen[tuple(own[i:i + window])] > 1:
                keep[i:i + window] = [False] * window
        out.append((len(own), len(own) - sum(keep), b" ".join(w for w, k in zip(own, keep) if k).decode()))
    return out


@pytest.mark.parametrize("window", [4, 7, 35])
def test_removed_passages_equal_brute_force(spark, window):
    rng = random.Random(window)
    passages = [[rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(window + rng.randint(-1, 9))] for _ in range(6)]
    texts = []
    for _ in range(80):
        parts = [[str(rng.random()) for _ in range(rng.randint(0, 50))] + rng.choice([[], rng.choice(passages)]) for _ in range(3)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(word for part in parts for word in part))
    texts += [texts[0], texts[1] + " tail", None, "", "é " * (window + 3)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, repeats string").repartition(5)
    found = {r["doc_id"]: tuple(r["repeats"]) for r in remove_repeated_passages(docs, window=window).collect()}
    assert [found[i] for i in range(len(texts))] == brute_force(texts, window)


def test_passages_of_odd_rows(odd_docs, no_docs):
    found = remove_repeated_passages(odd_docs)
    assert found.count() == odd_docs.count() and found.columns == [*odd_docs.columns, "repeats"]
    assert {r["repeats"]["kept"] for r in found.where("doc_id in (0, 1, 2, 10, 11)").collect()} == {""}
    assert remove_repeated_passages(no_docs).count() == 0


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((400, 16))
    vectors = np.concatenate([base, base[:150] + 0.15 * rng.standard_normal((150, 16)), base[:20], 3 * base[:5]])
    odd = [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [float("nan")] + [1.0] * 15), (9004, [None] + [1.0] * 15)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    found = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    assert [found[i]["component_id"] for i in range(len(vectors))] == local_roots(near).tolist()
    assert [found[i]["n_links"] for i in range(len(vectors))] == (near.sum(axis=1) - 1).tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i, _ in odd)
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def vector_table(vectors):
    """Rows (vec_id, embedding) of a matrix."""
    flat = pa.array(np.ascontiguousarray(vectors, np.float64).ravel())
    return pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.ListArray.from_arrays(
        pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]), flat)})


def test_links_within_a_dense_topic_are_found(spark):
    rng = np.random.default_rng(8)
    topic, own = rng.standard_normal(128), rng.standard_normal((14_000, 128))
    own[:2_000] = 0.42 * own[2_000:4_000] + np.sqrt(1 - 0.42 ** 2) * own[:2_000]
    # Two vectors of the topic have a cosine near 0.5; each of the first 2,000 has a partner near 0.71.
    vectors = np.sqrt(0.5) * topic / np.linalg.norm(topic) + np.sqrt(0.5 / 128) * own
    found = near_duplicate_vectors(spark.createDataFrame(vector_table(vectors)), threshold=0.7).toArrow().to_pandas().set_index("vec_id").sort_index()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (units[:2_000] @ units.T >= 0.7).sum(axis=1) - 1
    assert links.sum() > 1_000
    assert found["n_links"].to_numpy()[:2_000].sum() >= 0.9 * links.sum()


def test_cells_of_a_large_table_are_bounded(spark):
    vectors = spark.createDataFrame(vector_table(np.random.default_rng(9).standard_normal((70_000, 4)))).toDF("id", "vector")
    cells, _ = _to_cells(vectors, Workspace(spark), "cells", (1, 0))
    sizes = [r["count"] for r in cells.groupBy("cell").count().collect()]
    assert max(sizes) <= CELL_ROWS
    assert cells.select("id").distinct().count() == 70_000


def test_vectors_of_one_direction_form_one_group(spark):
    vectors = np.outer(np.arange(1, 6_001), np.random.default_rng(10).standard_normal(16))
    found = near_duplicate_vectors(spark.createDataFrame(vector_table(vectors)))
    assert found.groupBy("component_id", "n_links").count().collect() == [(0, 5_999, 6_000)]


def test_nearest_codes_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    codes = rng.integers(-(1 << 63), (1 << 63) - 1, 500)
    codes[100:180] = codes[7]  # many equal codes: ties go to the smallest ids
    frame = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)] + [(999, None)], "id long, code long")
    found = nearest_codes(frame.where("id % 50 = 0 or id = 999"), frame, k=10).collect()
    for query in range(0, 500, 50):
        distance = np.bitwise_count(codes.view(np.uint64) ^ codes[query:query + 1].view(np.uint64))
        best = np.argsort(distance, kind="stable")[:10]
        own = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [(r["id"], r["distance"]) for r in own] == [(int(i), int(distance[i])) for i in best]
    assert nearest_codes(frame, frame.limit(0)).count() == 0


def test_sign_code(spark):
    row = spark.createDataFrame([([1.0, -1.0, None, 2.0],), (None,)], "v array<double>").select(sign_code("v").alias("c")).collect()
    assert [r["c"] for r in row] == [9, None]


def test_sign_code_reads_all_of_a_long_vector(spark):
    vectors = np.random.default_rng(12).standard_normal((2, 150))
    vectors[1, :64] = vectors[0, :64]
    rows = spark.createDataFrame([(v.tolist(),) for v in [*vectors, 3 * vectors[0]]], "v array<double>").select(sign_code("v").alias("c")).collect()
    assert rows[0]["c"] != rows[1]["c"] and rows[0]["c"] == rows[2]["c"]


def test_short_vectors_are_not_copied_to_many_cells(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_split", None)  # a further round of copies would fail
    vectors = np.random.default_rng(8).standard_normal((5_000, 24)).astype(np.float32)
    vectors[1] = vectors[0] * 2
    table = pa.table({"vec_id": range(len(vectors)), "embedding": pa.array(list(vectors), pa.list_(pa.float32()))})
    found = near_duplicate_vectors(spark.createDataFrame(table))
    assert [r["vec_id"] for r in found.where("not kept").collect()] == [1]
