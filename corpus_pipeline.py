"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before it kept.  ``run`` writes each
stage's result as Parquet in the cluster's shared folder and reads it back, so a
lost executor costs no more than the stage at hand.

Stages need the columns ``doc_id``, ``text`` and ``lang``; whatever others the
documents have pass through unchanged, whatever their names.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eyeflow.llm.jobs import tokenizer_file
from eyeflow.llm.language_id import UNKNOWN, language, train_language_model
from eyeflow.llm.packing import pack_documents
from eyeflow.llm.simhash import simhash_groups
from eyeflow.llm.substring_dedup import remove_repeated_passages
from eyeflow.llm.toxicity import toxicity, train_toxicity_model
from eyeflow.llm.workspace import Workspace


def _whole_rows(docs: DataFrame) -> Column:
    """All columns of a document in one, so that no column that a stage adds can clash with them."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("document")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without letters."""
    model = train_language_model(docs)
    if not model.languages:  # no document names its language: only letters can be asked for
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language(F.col("text"), model)["lang"] != UNKNOWN)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.7 or more; the labelled documents among ``docs`` train the model.

    Null and empty texts hold no sentences and get the model's score for such
    texts; repeated rows score alike and stay or go together.
    """
    model = train_toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity(F.col("text"), model)["score"] < 0.7)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id.

    Ids may be missing or repeated, so every row gets a number of its own, in a
    written table that holds it fixed.  Rows without an id come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("number"))
    rows = Workspace(spark).save(docs.select(_whole_rows(docs), "text", key.alias("row")), "rows")
    groups = simhash_groups(rows, id_col="row", shingle=3, distance=3)
    copies = groups.where("row.number <> component_id.number").select("row.number")
    return rows.withColumn("number", F.col("row.number")).join(copies, "number", "left_anti").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 and more words that occur more than once; texts without any stay as they are.

    Null texts stay null.  Repeated rows lose what they share, so near copies should go first.
    """
    found = remove_repeated_passages(docs.select(_whole_rows(docs), "text"), window=35)
    text = F.when(F.col("repeats.n_removed") > 0, F.col("repeats.kept")).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return found.select(*(new.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all remaining documents in sequences of 1024, one row for each piece.

    Null and empty texts consist of their end mark alone; repeated rows are packed each.
    """
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=1024)


STAGES = [
    ("known languages", keep_known_languages),
    ("not toxic", drop_toxic),
    ("no near copies", drop_near_copies),
    ("no repeated passages", cut_repeated_passages),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    work, docs = Workspace(spark), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.save(stage(spark, docs, sf_dir), f"stage-{number}")
        if number:
            work.drop(f"stage-{number - 1}")
    return docs
