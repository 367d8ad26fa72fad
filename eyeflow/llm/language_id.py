"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eyeflow.llm.texts import bound_batches, slices

UNKNOWN = "und"
#: n-grams of one to this many characters, hashed into 2**BITS features.
LONGEST, BITS = 3, 16
#: Added to every count, so that unseen n-grams keep some probability.
SMOOTHING = 0.5
#: Bytes of text scored at once; their n-grams' weights take about a hundred times as much memory.
TEXT_BYTES = 1 << 18


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ngrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, the hashed n-grams of all texts and where each text's begin (texts + 1 places).

    Letters are lower-cased; every other character counts as one kind of gap,
    and n-grams with two gaps in a row are left out.
    """
    lowered = [text.lower() + " " * LONGEST for text in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(0))
    starts = np.cumsum([0, *map(len, lowered)])
    gap = codes == 0
    hashed, usable = np.zeros(len(codes), np.uint32), ~gap
    for n in range(1, LONGEST + 1):
        hashed = (hashed[:len(codes) - n + 1] + codes[n - 1:] + np.uint32(n)) * np.uint32(2654435761)
        hashed ^= hashed >> np.uint32(15)
        if n > 1:
            pair = ~(gap[n - 2:len(codes) - 1] & gap[n - 1:])
            usable = pair if n == 2 else usable[:len(pair)] & pair
        at = np.flatnonzero(usable)
        yield (hashed[at] * np.uint32(3266489917)) >> np.uint32(32 - BITS), np.searchsorted(at, starts)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: log P(n-gram | language), features x languages.
    weights: np.ndarray
    prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        letters = [bool(text) and any(map(str.isalpha, text)) for text in texts]
        known = [text for text, some in zip(texts, letters) if some]
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known and self.languages:
            total = np.tile(self.prior, (len(known), 1))
            for found, starts in ngrams(known):
                values = np.vstack((self.weights[found], np.zeros((1, len(self.languages)), np.float32)))
                sums = np.add.reduceat(values, starts[:-1], axis=0, dtype=np.float64)
                total += np.where(np.diff(starts)[:, None] > 0, sums, 0)
            best = total.argmax(axis=1)
            names[letters] = np.array(self.languages, object)[best]
            scores[letters] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return names.tolist(), scores


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         max_docs: int = 20_000, seed: int = 7) -> LanguageModel:
    """Fit on whole texts of about ``max_docs`` rows with a text and a language, drawn at random.

    Counting runs on the executors; the driver gets one row per language and
    n-gram feature.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null")
    share = min(1.0, max_docs / max(1, rows.count()))
    rows = rows.where("text is not null") if share == 1 else rows.sample(share, seed).where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        docs: dict[str, int] = {}
        for batch in batches:
            for part in slices(batch, batch["text"]):
                langs = np.array(part["lang"].to_pylist(), object)
                texts = part["text"].to_pylist()
                for lang in set(langs):
                    own = [text for text, one in zip(texts, langs) if one == lang]
                    docs[lang] = docs.get(lang, 0) + len(own)
                    for found, _ in ngrams(own):
                        counts[lang] = counts.get(lang, 0) + np.bincount(found, minlength=1 << BITS)
        for lang, values in counts.items():
            features = np.flatnonzero(values)
            # Feature -1 carries the number of texts.
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(features) + 1)), pa.array(np.append(features, -1)),
                 pa.array(np.append(values[features], docs[lang]))], names=["lang", "feature", "n"])

    found = (rows.mapInArrow(count, "lang string, feature bigint, n bigint")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = sorted(found["lang"].unique())
    column = found["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(np.int64)
    feature, n = found["feature"].to_numpy(), found["n"].to_numpy()
    counts, docs, real = np.full((1 << BITS, len(languages)), SMOOTHING), np.ones(len(languages)), feature >= 0
    counts[feature[real], column[real]] += n[real]
    docs[column[~real]] = n[~real]
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32), np.log(docs / docs.sum()))


def language(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score) of a text column.

    Null texts and texts without a letter get ``und`` with score 0, as does
    every text when the model saw no labelled text.  The score is the posterior
    probability of the chosen language; on equal scores the first language in
    alphabetical order wins.
    """
    spark = SparkSession.getActiveSession()
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [], []
            for part in slices(texts, texts, TEXT_BYTES):
                found = shared.value.predict(part.to_pylist())
                names += found[0]
                scores += found[1].tolist()
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["lang", "score"])

    return run(text)
