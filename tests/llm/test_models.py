"""Language identification and toxicity: held-out accuracy on small made-up corpora, and odd rows."""

import random

from pyspark.sql import functions as F

from eyeflow.llm.language_id import language, train_language_model
from eyeflow.llm.toxicity import fit_noisy_or, toxicity, train_toxicity_model

# Made-up sentences from small word lists, one list for each language.
WORDS = {"en": "the and with house there which would tree water".split(),
         "de": "der und mit haus wäre welche würde baum wasser".split()}


def corpus(spark, n=200):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 30))), lang) for i in range(n) for lang in [rng.choice(["en", "de"])]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_of_unseen_texts(spark):
    docs = corpus(spark)
    model = train_language_model(docs.where("doc_id % 4 <> 2"))
    found = docs.where("doc_id % 4 = 2").select("lang", language(F.col("text"), model).alias("p"))
    assert found.where("lang = p.lang and p.score > 0.5").count() == found.count() > 0


def test_language_of_odd_texts(spark, odd_docs, no_docs):
    model = train_language_model(corpus(spark))
    found = {r["doc_id"]: r["p"] for r in odd_docs.select("doc_id", language(F.col("text"), model).alias("p")).collect()}
    assert [found[i]["lang"] for i in (0, 1, 2, 9)] == ["und"] * 4 and found[0]["score"] == 0
    assert found[3]["lang"] in ("de", "en") and found[3]["score"] <= 1
    assert no_docs.select(language(F.col("text"), model)).count() == 0
    untrained = train_language_model(corpus(spark).limit(0))
    assert odd_docs.select(language(F.col("text"), untrained)["lang"]).distinct().collect() == [("und",)]


def toxic_corpus(n=600):
    """Made up for the test: every third document has one sentence with a word that marks it as toxic."""
    rng, texts, labels = random.Random(2), [], []
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    for i in range(n):
        sentences = [" ".join(rng.choices(words, k=6)) for _ in range(rng.randint(2, 6))]
        if i % 3 == 0:
            sentences[rng.randrange(len(sentences))] += f" {rng.choice(['vilewort', 'grimslur'])} {rng.choice(words)}"
        texts.append(". ".join(sentences) + ".")
        labels.append(int(i % 3 == 0))
    return texts, labels


def test_sentences_are_located_from_document_labels():
    texts, labels = toxic_corpus()
    model = fit_noisy_or(texts[:400], labels[:400])
    for text, label in zip(texts[400:], labels[400:]):
        score, sentences = model.score(text)
        assert (score >= 0.7) == bool(label)
        assert all("vilewort" in text[a:b] or "grimslur" in text[a:b] for a, b, _ in sentences) and bool(sentences) == bool(label)


def test_toxicity_of_odd_texts_and_without_labels(spark, odd_docs, no_docs):
    texts, labels = toxic_corpus()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = spark.createDataFrame(list(enumerate(labels)) + [(9999, None)], "doc_id long, toxic int")
    model = train_toxicity_model(docs, marks)
    found = odd_docs.select(toxicity(F.col("text"), model)["score"].alias("score"))
    assert found.where("score between 0 and 0.1").count() == odd_docs.count()
    assert no_docs.select(toxicity(F.col("text"), model)).count() == 0
    assert train_toxicity_model(docs, marks.limit(0)).weights == {}
