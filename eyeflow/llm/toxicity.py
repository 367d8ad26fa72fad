"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A document is toxic if any of its sentences is.  With sentence probabilities
s_1..s_n and a small rate ``NOISE`` of labels that no sentence explains,

    P(document toxic) = 1 - (1 - NOISE) * (1 - s_1) * ... * (1 - s_n)    (noisy-or)

Word weights are learned from document labels through this formula, and the
sentence scores then show where the offending text is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eyeflow.llm.texts import bound_batches, slices

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")
#: Log-odds of a sentence without any telling word: a long clean text stays clean.
BASE = -12.0
NOISE = 0.01
#: Beside whole words, their first letters count: word stems with many endings.
STEMS = (4, 5)
#: Evidence (likelihood ratio) that a word points at toxic documents; 24 is about one chance in a million.
EVIDENCE = 24.0


def _features(text: str) -> set[str]:
    words = set(_WORD.findall(text))
    return words.union(*({word[:n] for word in words} for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, end, probability) of the sentences that hold a word with a weight."""
        if not text:
            return []
        lowered = text.lower()
        if len(lowered) != len(text):  # a few letters change length in lower case; spans must fit the text
            lowered = "".join(low if len(low := c.lower()) == 1 else c for c in text)
        weights, out = self.weights, []
        if weights.keys().isdisjoint(_features(lowered)):
            return []
        for match in _SENTENCE.finditer(lowered):
            known = weights.keys() & _features(match[0])
            if known:
                odds = BASE + sum(weights[word] for word in sorted(known))
                out.append((match.start(), match.end(), float(1 / (1 + np.exp(-odds)))))
        return out

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int, float]]]:
        """Noisy-or of the sentence scores, and the sentences scored 0.5 or more."""
        found = self.sentences(text)
        clean = np.prod([1 - score for _, _, score in found]) if found else 1.0
        return float(1 - (1 - NOISE) * clean), [one for one in found if one[2] >= 0.5]


def _telling(texts: list[str], labels: np.ndarray) -> list[str]:
    """Features clearly more common in toxic texts than the size of those texts explains.

    They must be so both by the texts they stand in and by the words they stand
    after: many copies of one toxic text hold many texts but few contexts, and
    so don't make its harmless words look telling.
    """
    ids: dict[str, int] = {}
    runs = [np.fromiter((ids.setdefault(word, len(ids)) for word in _WORD.findall(text.lower())), np.int64)
            for text in texts]
    words = np.concatenate([*runs, np.zeros(0, np.int64)])
    text_of = np.repeat(np.arange(len(runs)), [len(run) for run in runs])
    toxic = labels[text_of]
    names: dict[str, int] = {}
    features = [np.array([names.setdefault(word[:n], len(names)) for word in ids], np.int64) for n in (None, *STEMS)]
    good = np.ones(len(names), bool)
    for context in (text_of, np.append(-1, words[:-1]) + 1):
        hit, miss = (np.bincount(np.unique(np.concatenate([np.unique((f[words[side]] << 32) + context[side]) for f in features])) >> 32,
                                 minlength=len(names)) for side in (toxic, ~toxic))
        share, own = hit.sum() / max(1, hit.sum() + miss.sum()), hit / np.maximum(hit + miss, 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            ratio = 2 * (np.where(hit > 0, hit * np.log(own / share), 0)
                         + np.where(miss > 0, miss * np.log((1 - own) / (1 - share)), 0))
        good &= (own > share) & (ratio > EVIDENCE)
    return [name for name, one in zip(names, good) if one]


def fit_noisy_or(texts: list[str], labels: list[int], steps: int = 300, rate: float = 0.5) -> ToxicityModel:
    """Learn feature weights by gradient steps (Adagrad) on the noisy-or likelihood."""
    labels = np.asarray(labels, bool)
    known = _telling(texts, labels) if labels.any() and not labels.all() else []
    index = {word: i for i, word in enumerate(known)}
    words, sentence_of, doc_of = [], [], []
    for doc, text in enumerate(texts):
        if index.keys().isdisjoint(_features(text.lower())):
            continue
        for sentence in _SENTENCE.findall(text.lower()):
            own = sorted(index[word] for word in _features(sentence) if word in index)
            if own:
                words += own
                sentence_of += [len(doc_of)] * len(own)
                doc_of.append(doc)
    if not words:
        return ToxicityModel({})
    words, sentence_of, doc_of = map(np.array, (words, sentence_of, doc_of))
    weights, memory = np.full(len(known), -BASE), np.full(len(known), 1e-8)
    for _ in range(steps):
        odds = BASE + np.bincount(sentence_of, weights[words], len(doc_of))
        score = 1 / (1 + np.exp(-odds))
        clean = (1 - NOISE) * np.exp(np.bincount(doc_of, -np.logaddexp(0, odds), len(texts)))
        # Slope of the loss by a sentence's log-odds: its score, turned round for toxic documents.
        pull = np.where(labels, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = np.bincount(words, (score * pull[doc_of])[sentence_of], len(known)) / len(texts)
        memory += slope**2
        weights = np.maximum(weights - rate * slope / np.sqrt(memory), 0)
    return ToxicityModel({word: float(w) for word, w in zip(known, weights) if w > 0.05})


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", max_docs: int = 5_000, seed: int = 7) -> ToxicityModel:
    """Fit on about ``max_docs`` documents with a 0/1 label, half of them toxic where there are enough.

    ``labels`` holds ids and labels.  The sample is drawn from it, so only the
    chosen documents' texts reach the driver.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    sizes = dict(known.groupBy("label").count().collect())
    if not sizes:
        return ToxicityModel({})
    chosen = known.sampleBy("label", {label: min(1.0, max_docs / 2 / n) for label, n in sizes.items()}, seed)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    sample = texts.join(F.broadcast(chosen), "id").select("text", "label").toArrow()
    return fit_noisy_or(sample["text"].to_pylist(), sample["label"].to_pylist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """struct(score, sentences) of a text column.

    ``score`` is the probability that the document is toxic; null and empty
    texts get the rate of unexplained labels.  ``sentences`` lists start, end
    (characters) and score of the sentences more likely toxic than not.
    """
    spark = SparkSession.getActiveSession()
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores, found = [], []
            for part in slices(texts, texts):
                for one in map(shared.value.score, part.to_pylist()):
                    scores.append(one[0])
                    found.append([dict(zip(("start", "end", "score"), s)) for s in one[1]])
            yield pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, spans)],
                                             names=["score", "sentences"])

    return run(text)
