"""The corpus operators applied to the tables of a data folder.

Each function takes the session and a folder with ``documents``, ``labels`` and
``embeddings`` as Parquet, and returns one row per document, piece or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eyeflow.llm.bpe_trie import encoded_and_decoded
from eyeflow.llm.code_search import nearest_codes, sign_code
from eyeflow.llm.embedding_dedup import near_duplicate_vectors
from eyeflow.llm.language_id import language, train_language_model
from eyeflow.llm.packing import pack_documents
from eyeflow.llm.repeated_bytes import remove_repeated_bytes
from eyeflow.llm.sharding import shuffle_into_shards
from eyeflow.llm.simhash import simhash_groups
from eyeflow.llm.substring_dedup import remove_repeated_passages
from eyeflow.llm.token_alignment import align_documents
from eyeflow.llm.token_files import read_token_files, write_token_files
from eyeflow.llm.toxicity import toxicity, train_toxicity_model
from eyeflow.llm.workspace import Workspace


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_model(name: str, folder: str | None = None) -> bytes:
    """The content of a sentence-piece model file."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A stable fold number of a document, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model that never saw a quarter of the documents."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", _fold("doc_id", 4) == 2)
    model = train_language_model(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 35 and more words that occur anywhere else; report word counts and a digest of what is kept."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = remove_repeated_passages(docs, window=35)
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed",
                        F.sha2(F.col("repeats.kept").cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors_by_code(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest sign codes, over all vectors, for every vector whose id is divisible by 50."""
    codes = _table(spark, sf_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes.where("id % 50 = 0"), codes, k=10)


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards whose row counts are at most one apart."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(data) + 8).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"))
    return shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document's tokens into sequences of 1024."""
    return pack_documents(_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=1024)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's tokens to bit-packed files and report what reading them back gives."""
    path = f"{Workspace(spark).root}/token-files"
    write_token_files(_table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path, with_ids=False)


def encoding_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of ids and decoded text."""
    result = encoded_and_decoded(F.col("text"), tokenizer_file("word_bpe_49k.json"), digests=True)
    return _table(spark, sf_dir, "documents").select("doc_id", result.alias("found")).select("doc_id", "found.*")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model that never saw a third of the labels."""
    docs = _table(spark, sf_dir, "documents")
    model = train_toxicity_model(docs, _table(spark, sf_dir, "labels").where(_fold("doc_id", 3) != 1))
    return docs.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), toxicity(F.col("text"), model).alias("found")).select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.sentences")


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles link at three or fewer differing bits."""
    groups = simhash_groups(_table(spark, sf_dir, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embedding vectors that link at a cosine of 0.9 or more."""
    return near_duplicate_vectors(_table(spark, sf_dir, "embeddings"), threshold=0.9)


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer over every document."""
    return align_documents(_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), piece_model("piece_bpe_32k.model"))[0]


def documents_without_repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove strings of 400 and more bytes that occur anywhere else; report byte counts and a digest of what is kept."""
    found = remove_repeated_bytes(_table(spark, sf_dir, "documents").select("doc_id", "text"), window=400)
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))
