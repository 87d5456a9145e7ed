"""Toxicity by multiple-instance learning: labels of documents, scores of sentences.

A document is toxic if at least one of its sentences is. Sentence probabilities
come from a logistic model of words and word beginnings. A noisy-or combines
them, and its likelihood trains the sentence model, although only documents are
labelled. The trained model then points at the offending sentences.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.files import read_table

#: Labelled documents of each class that the model is fitted on, at most; they are collected to the driver.
TRAINING_ROWS = 2500
#: A word or beginning must occur in so many training documents to get a weight.
LEAST_DOCUMENTS = 4
BEGINNINGS = (3, 5)
STEPS, RATE, SHRINK = 120, 0.1, 3e-4
#: Features of sentences that one step of a sum takes together.
CELLS = 1 << 20

OFFENDING = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
SENTENCE = re.compile(r"[^\s.!?][^.!?\n]*(?:[.!?]+(?!\S)|[.!?]*)")
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The whole word, and its beginnings marked with a dash."""
    return [word, *(word[:k] + "-" for k in BEGINNINGS if len(word) > k)]


class SentenceModel(dict):
    """Log-odds of words, filled in as words are met; emptied when full."""

    MAX_WORDS = 300_000

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def __reduce__(self):
        return SentenceModel, (self.weights, self.bias)

    def __missing__(self, word: str) -> float:
        if len(self) >= self.MAX_WORDS:
            self.clear()
        value = self[word] = sum(self.weights.get(x, 0.0) for x in word_features(word))
        return value

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, probability) of each sentence of a text."""
        found = []
        for m in SENTENCE.finditer(text):
            odds = self.bias + sum(map(self.__getitem__, set(WORD.findall(m[0].lower()))))
            found.append((m.start(), m.end(), 1 / (1 + np.exp(-min(max(odds, -30.0), 30.0)))))
        return found


def noisy_or(probabilities: list[float]) -> float:
    """The chance that at least one of several independent causes holds; 0 for none."""
    return float(-np.expm1(np.log1p(-np.minimum(probabilities, 1 - 1e-12)).sum())) if len(probabilities) else 0.0


def summed(into: np.ndarray, values: np.ndarray, of: np.ndarray, size: int) -> np.ndarray:
    """Adds up ``values[of]`` at the places ``into``, a piece at a time, so that no copy of all cells is needed."""
    total = np.zeros(size)
    for k in range(0, len(into), CELLS):
        total += np.bincount(into[k:k + CELLS], values[of[k:k + CELLS]], size)
    return total


def train(texts: list[str], toxic: np.ndarray) -> SentenceModel:
    """Fits word weights so that the noisy-or over sentences explains the documents' labels.

    Without both classes among the texts, every sentence gets the share of toxic texts.
    """
    if len(set(toxic.tolist())) < 2:
        return SentenceModel({}, 30.0 if len(toxic) and toxic[0] else -30.0)
    names, documents, features, sentences, owner = {}, array("i"), array("i"), array("i"), array("i")
    for k, text in enumerate(texts):
        own = set()
        for m in SENTENCE.finditer(text):
            bag = {names.setdefault(f, len(names)) for w in set(WORD.findall(m[0].lower())) for f in word_features(w)}
            features.extend(bag)
            sentences.extend([len(owner)] * len(bag))
            owner.append(k)
            own |= bag
        documents.extend([0] * (len(names) - len(documents)))
        for f in own:
            documents[f] += 1
    owner, feature, sentence = (np.frombuffer(x, np.int32) for x in (owner, features, sentences))
    frequent = np.frombuffer(documents, np.int32) >= LEAST_DOCUMENTS
    ids = [f for f, kept in zip(names, frequent) if kept]
    cells = frequent[feature]
    feature, sentence = (np.cumsum(frequent, dtype=np.int32) - 1)[feature[cells]], sentence[cells]
    del features, sentences, cells, names
    weights, bias = np.zeros(len(ids)), -4.0
    moments = np.zeros((2, len(ids) + 1))
    for step in range(1, STEPS + 1):
        odds = bias + summed(sentence, weights, feature, len(owner))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = p * pull[owner] / len(texts)
        slopes = np.append(summed(feature, slope, sentence, len(ids)) + SHRINK * weights, slope.sum())
        moments = moments * [[0.9], [0.99]] + np.stack([slopes, slopes**2]) * [[0.1], [0.01]]
        change = RATE * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return SentenceModel(dict(zip(ids, weights.tolist())), float(bias))


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SentenceModel:
    """Trains on at most ``rows`` labelled documents of each class, chosen by a hash of doc_id.

    Labels other than 0 and 1, and labels without a document, are ignored.
    """
    known = labels.select("doc_id", "toxic").where("doc_id is not null").dropDuplicates(["doc_id"])
    chosen = [known.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for x in (0, 1)]
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
              .dropDuplicates(["doc_id"]).orderBy("doc_id").toPandas())
    return train(sample["text"].fillna("").tolist(), sample["toxic"].to_numpy())


def toxicity_of(text: Column, model: SentenceModel, spark: SparkSession) -> Column:
    """A struct of a text's score and its offending sentences (start, end, score; code points)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("score double, offending array<struct<start: int, end: int, score: double>>")
    def judged(texts: pa.Array) -> pa.Array:
        scores, offending = [], []
        for text in texts:  # one at a time: a batch may hold many long texts
            found = shared.value.sentences(text.as_py() or "")
            scores.append(noisy_or([p for _, _, p in found]))
            offending.append([{"start": a, "end": b, "score": float(p)} for a, b, p in found if p >= 0.5])
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(offending, OFFENDING)], ["score", "offending"])

    return judged(text)


def score(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """doc_id, score and the offending sentences of every row.

    The score is the noisy-or over all sentences of the whole text. Texts without
    sentences, and NULL, score 0. Rows are scored one by one, so repeated rows get
    equal scores. Other columns are ignored.
    """
    return (docs.select("doc_id", toxicity_of(F.col("text"), model, docs.sparkSession).alias("found"))
            .select("doc_id", "found.score", "found.offending"))


def without_toxic(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """The rows that score below 0.5, with all their columns."""
    return docs.where(toxicity_of(F.col("text"), model, docs.sparkSession)["score"] < 0.5)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth, by the CRC-32 of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside the held-out fifth."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    return (score(docs, fit(docs, labels.where(~held_out())))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"))
