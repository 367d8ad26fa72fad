"""Stages of the corpus pipeline on hand-made rows."""

import pytest

from corpus_pipeline import STAGES, cut_repeated_passages, drop_near_copies, keep_known_languages, run

SCHEMA = "doc_id long, text string, lang string"


def test_one_row_of_each_group_of_near_copies_stays(spark):
    one, two, three = "a b c d e f", "red green blue white black", "north east south west"
    rows = [(1, one), (1, one), (None, one), (1, two), (None, three), (None, three), (2, two)]
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    kept = [(r["doc_id"], r["text"]) for r in drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=lambda row: row[1]) == [(1, one), (None, three), (1, two)]


def test_texts_stay_when_no_document_names_its_language(spark):
    docs = spark.createDataFrame([(0, "some words", None), (1, "日本語", None), (2, "12 + 3", None), (3, None, None)], SCHEMA)
    assert sorted(r["doc_id"] for r in keep_known_languages(spark, docs, "").collect()) == [0, 1]


def made_up_documents(spark):
    """Documents invented for the test, with null, empty and repeated rows and columns named like those of the stages."""
    words = [f"{a}{b}" for a in ("lo", "mi", "sta", "ver") for b in ("ra", "ten", "gu", "pil", "dox", "ne", "kri", "sol", "bat", "hem")]
    texts = ["The quiet river ran past the old mill. " + " ".join(words[i:] + words[:i]) for i in range(0, 40, 8)]
    passage = " ".join(words)
    texts += [f"First comes this. {passage} Then ends one.", f"Another start here, longer. {passage}", None, "", texts[0], "You are a vile hateful idiot."]
    rows = [(i, text, "en", len(text or ""), f"row {i}", i * 10, [f"r{i}"], "d") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, row string, number long, repeats array<string>, document string")


@pytest.fixture(scope="module")
def data_folder(spark, tmp_path_factory):
    """A folder with those documents, and labels for some of them."""
    folder = str(tmp_path_factory.mktemp("made-up"))
    made_up_documents(spark).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (1, 1, 0), (10, 0, 1), (10, 0, 1), (None, 1, 1), (2, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES[:-1]])
def test_stages_keep_columns_of_any_name(spark, data_folder, stage):
    docs = made_up_documents(spark)
    given = {r["doc_id"]: r for r in docs.collect()}
    kept = stage(spark, docs, data_folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all((r["row"], r["number"], r["repeats"], r["document"]) == (g["row"], g["number"], g["repeats"], g["document"])
                        for r in rows for g in [given[r["doc_id"]]])
    assert stage(spark, docs.limit(0), data_folder).count() == 0


def test_repeated_passages_are_cut_from_texts(spark):
    kept = {r["doc_id"]: r for r in cut_repeated_passages(spark, made_up_documents(spark).where("doc_id in (5, 6, 7, 8)"), "").collect()}
    assert kept[5]["text"] == "First comes this. Then ends one." and kept[5]["n_chars"] == 32
    assert kept[6]["text"] == "Another start here, longer." and kept[7]["text"] is None and kept[8]["text"] == ""


def test_whole_pipeline_packs_what_it_keeps(spark, data_folder):
    pieces = run(spark, data_folder).collect()
    ids = {r["doc_id"] for r in pieces}
    assert ids and ids <= {0, 1, 2, 3, 4, 5, 6, 9, 10} and not {0, 9} <= ids  # one of two copies; none without letters
    assert sum(r["length"] for r in pieces) == sum({r["doc_id"]: r["doc_tokens"] for r in pieces}.values())
