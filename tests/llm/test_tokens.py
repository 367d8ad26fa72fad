"""Encoding, packing, token files and sharding: exact round trips on odd texts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eyeflow.llm.bpe_trie import encoded_and_decoded, trie_encoder
from eyeflow.llm.packing import best_fill, pack_documents, plan_windows
from eyeflow.llm.sharding import hypergeometric, shuffle_into_shards
from eyeflow.llm.subwords import chunk_encoder, cut_chunks
from eyeflow.llm.token_files import pack, read_token_files, unpack, write_token_files
from eyeflow.llm.workspace import Workspace

PARTS = ["a", "B", "é", "İ", "ß", " ", "  ", "\n", "'s", "'T", "12", "½", " ", "　", "<|endoftext|>", "<|", "日本", "́",
         "\x00", "\x1c", "!!", "_", "Σ", "🙂", "'ll", "ing", "the "]


@pytest.mark.parametrize("make", [chunk_encoder, trie_encoder])
@pytest.mark.parametrize("name", ["byte_tokenizer", "word_tokenizer"])
def test_encoders_equal_the_library(make, name, request):
    rng, text = random.Random(4), request.getfixturevalue(name)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(4000)]
    expected = [e.ids for e in Tokenizer.from_str(text).encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in make(text).encode(texts)] == expected


@pytest.mark.parametrize("make", [chunk_encoder, trie_encoder])
def test_each_different_chunk_is_looked_at_once_in_a_batch(make, byte_tokenizer, monkeypatch):
    encoder, seen = make(byte_tokenizer), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda chunks: (seen.extend(chunks), learn(chunks)))
    encoder._forget()
    texts = pa.array([None, "", "so it is\n\n so, it goes.  ", "", " so it is", "  \t"])  # made up for the test
    found = encoder.encode(texts)
    assert sorted(seen) == sorted({"so", " it", " is", "\n\n", " so", ",", " goes", ".", "  ", "  \t"})
    library = Tokenizer.from_str(byte_tokenizer)
    assert [ids.tolist() for ids in found] == [library.encode(text or "", add_special_tokens=False).ids for text in texts.to_pylist()]
    assert encoder.encode(texts[:0]) == [] and [len(ids) for ids in encoder.encode(texts[:2])] == [0, 0]


def test_words_are_cut_from_the_punctuation_after_them():
    text = b"so, it's 4,5 \n go  "
    starts = cut_chunks(np.frombuffer(text + b" a", np.uint8), np.array([0, 0, len(text), len(text) + 2, len(text) + 2]))
    assert [(text + b" a")[a:b] for a, b in zip(starts, [*starts[1:], None])] == [
        b"so", b",", b" it", b"'s", b" 4,5", b" \n", b" go", b"  ", b" a"]


def test_decoded_texts_equal_the_library(odd_docs, no_docs, word_tokenizer):
    library = Tokenizer.from_str(word_tokenizer)
    for row in odd_docs.select("text", encoded_and_decoded(F.col("text"), word_tokenizer).alias("r")).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["r"]["ids"] == ids and row["r"]["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert no_docs.select(encoded_and_decoded(F.col("text"), word_tokenizer)).count() == 0


def test_best_fill_equals_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randint(1, 12): rng.randint(1, 3) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        room = rng.randint(0, 40)
        chosen = best_fill(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_plan_places_every_piece_once():
    counts = {n: n % 7 + 1 for n in range(1, 65)}
    plan = plan_windows(counts, 64)
    assert {n: sum(p[2] - p[1] for p in plan if p[0] == n) for n in counts} == counts


def test_packed_pieces_cover_all_tokens(odd_docs, no_docs, byte_tokenizer):
    docs = odd_docs.dropDuplicates(["doc_id"])
    library = Tokenizer.from_str(byte_tokenizer)
    ids = {r["doc_id"]: np.array([*library.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4") for r in docs.collect()}
    pieces = pack_documents(docs, byte_tokenizer, capacity=256).toPandas()
    assert pieces.length.sum() == sum(map(len, ids.values()))
    for p in pieces.itertuples():
        assert zlib.crc32(ids[p.doc_id][p.start:p.start + p.length]) == p.ids_crc32 and len(ids[p.doc_id]) == p.doc_tokens
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 256
    assert pack_documents(no_docs, byte_tokenizer).count() == 0
    assert pack_documents(odd_docs, byte_tokenizer).where("doc_id = 3").count() == 2


def test_workers_keep_no_chunks_after_packing(spark, byte_tokenizer):
    docs = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    assert pack_documents(docs, byte_tokenizer).count() == 400

    def kept(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"chunks": [len(chunk_encoder(byte_tokenizer)._known)] * len(batch)})

    assert spark.range(0, 8, 1, 4).mapInArrow(kept, "chunks long").agg(F.max("chunks")).first()[0] == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_bits_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000, dtype=np.uint64).astype("<u4")
    data = pack(ids, bits)
    assert len(data) == -(-1000 * bits // 8)
    assert (unpack(data, bits, 0, 1000) == ids).all() and (unpack(data, bits, 333, 501) == ids[333:501]).all()


def test_token_files_round_trip(spark, odd_docs, no_docs, word_tokenizer):
    library, root = Tokenizer.from_str(word_tokenizer), Workspace(spark).root
    write_token_files(odd_docs, f"{root}/some", word_tokenizer, end_id=2)
    found = read_token_files(spark, f"{root}/some").orderBy("start").collect()
    rows = sorted(odd_docs.collect(), key=lambda r: r["doc_id"])
    expected = [[*library.encode(r["text"] or "", add_special_tokens=False).ids, 2] for r in rows]
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in rows] and [r["ids"] for r in found] == expected
    assert [r["start"] for r in found] == [sum(map(len, expected[:i])) for i in range(len(expected))]
    write_token_files(no_docs, f"{root}/none", word_tokenizer, end_id=2)
    assert read_token_files(spark, f"{root}/none").count() == 0


def test_hypergeometric_draws_have_the_right_moments(spark):
    draws = spark.range(4000).select(hypergeometric(F.lit(5000), F.lit(230), F.lit(1700), "id").alias("k"))
    mean, variance = draws.agg(F.avg("k"), F.var_samp("k")).first()
    assert abs(mean - 78.2) < 0.5 and abs(variance - 49.2) < 5


def test_shards_are_even_gapless_and_keep_every_row(spark, odd_docs, no_docs):
    found = shuffle_into_shards(spark.range(10_007), 24, seed=3).toPandas()
    sizes = found.groupby("shard").size()
    assert len(sizes) == 24 and sizes.max() - sizes.min() == 1 and sorted(found.id) == list(range(10_007))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard").slot)
    assert abs(np.corrcoef(found.id, found.shard)[0, 1]) < 0.05
    odd = shuffle_into_shards(odd_docs, 5)
    assert odd.columns == ["doc_id", "text", "key", "shard", "slot"] and odd.count() == odd_docs.count()
    assert shuffle_into_shards(no_docs, 5).count() == 0
