"""Quality scores from a naive Bayes support vector machine.

A text is described by which n-grams of word shapes it has: how words are
cased, which marks they carry, whether they repeat the word before. Each
n-gram's indicator is scaled by the logarithm of how much more often good texts
have it, and a linear hinge-loss model is fitted to the scaled indicators by
dual coordinate descent. Shapes carry over to words that no training text had.
"""

from __future__ import annotations

import re
from ast import literal_eval
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyhouse.llm.common import ship_by_value, table
from tallyhouse.llm.toxicity import held_out

ship_by_value(__name__)

#: Labelled documents that the model is fitted to at most, drawn by a hash of their ids.
SAMPLE = 8_000
ORDER = 3
#: An n-gram needs this many training texts; cost of a margin error; passes over the sample.
SUPPORT, COST, EPOCHS = 3, 0.1, 20
REMEMBERED = 500_000


def shape(word: str) -> str:
    """``"Hello,"`` becomes ``"Xx,"``; long words keep their first eight signs."""
    word = re.sub(r"[^\W\d_]{2,}", lambda m: "X" if m[0].isupper() else "Xx" if m[0][0].isupper() else "x", word)
    return re.sub(r"(\W)\1+", r"\1\1", re.sub(r"\d+", "0", word))[:8]


def ngrams(text: str, shapes: dict[str, str]) -> set:
    """The shape n-grams of a whole text, with its length and share of different words on a coarse scale."""
    words = text.split()
    if len(shapes) > REMEMBERED:
        shapes.clear()
    found = list(map(shapes.get, words))
    if None in found:
        for word, known in zip(words, found):
            if known is None:
                shapes[word] = shape(word)
        found = list(map(shapes.get, words))
    repeats = sum(map(str.__eq__, words, words[1:]))
    grams: set = {("words", len(words).bit_length()), ("different", 10 * len(set(words)) // max(len(words), 1)),
                  ("repeats", 10 * repeats // max(len(words), 1)), ("lines", 10 * len(set(lines := text.split("\n"))) // len(lines))}
    return grams.union(found, *(zip(*(found[i:] for i in range(n))) for n in range(2, ORDER + 1)))


class QualityModel:
    """Weights of n-grams; ``score`` is the chance, 0 to 1, that a text is good."""

    def __init__(self, texts: list[set], labels: list[int]):
        """Fits n-gram sets to labels 0 and 1. Without both labels, every text scores the share of good ones."""
        y = np.where(np.array(labels, dtype=float) > 0.5, 1.0, -1.0)
        self.weights: dict = {}
        self.slope, self.offset = 0.0, 0.0
        good = int((y > 0).sum())
        self.prior = (good + 1) / (len(y) + 2)
        if not 0 < good < len(y):
            return
        counts = Counter(g for grams in texts for g in grams)
        names = sorted((g for g, n in counts.items() if n >= SUPPORT), key=repr)
        index = {g: i for i, g in enumerate(names)}
        rows = [np.array(sorted(index[g] for g in grams if g in index), dtype=np.int64) for grams in texts]
        in_good, in_poor = np.ones(len(names)), np.ones(len(names))
        for row, label in zip(rows, y):
            (in_good if label > 0 else in_poor)[row] += 1
        ratio = np.log(in_good / (good + 2)) - np.log(in_poor / (len(y) - good + 2))
        w, bias = self._descend(rows, ratio, y)
        self.weights = {g: float(v) for g, v in zip(names, w * ratio) if v}
        self.bias = bias
        self._calibrate(np.array([self.margin(grams) for grams in texts]), y)

    @staticmethod
    def _descend(rows: list[np.ndarray], ratio: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
        """Dual coordinate descent: each step sets one text's multiplier to its best value within 0 and its cost.

        Errors on the rarer label cost more, so that both labels weigh the same.
        """
        w, bias, alpha = np.zeros(len(ratio)), 0.0, np.zeros(len(rows))
        cost = COST * np.where(y > 0, 1.0, (y > 0).sum() / (y < 0).sum())
        norms = np.array([1.0 + (ratio[r] ** 2).sum() for r in rows])
        draw = np.random.default_rng(7)
        for _ in range(EPOCHS):
            for i in draw.permutation(len(rows)):
                scaled = ratio[rows[i]]
                gradient = y[i] * (w[rows[i]] @ scaled + bias) - 1
                new = min(max(alpha[i] - gradient / norms[i], 0.0), cost[i])
                step, alpha[i] = (new - alpha[i]) * y[i], new
                w[rows[i]] += step * scaled
                bias += step
        return w, bias

    def _calibrate(self, margins: np.ndarray, y: np.ndarray) -> None:
        """Fits the logistic curve from margins to chances by Newton's method, with slightly softened labels."""
        x = np.stack([np.clip(margins, -5, 5), np.ones(len(y))], axis=1)
        goal, fit = np.where(y > 0, 0.995, 0.005), np.array([1.0, 0.0])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            fit = fit + np.linalg.solve((x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (goal - chance) - 1e-3 * fit)
        self.slope, self.offset = map(float, fit)

    def margin(self, grams: set) -> float:
        weight = self.weights
        return self.bias + sum(weight[g] for g in grams if g in weight)

    def score(self, grams: set) -> float:
        if not self.weights:
            return self.prior
        return float(1 / (1 + np.exp(-(self.slope * min(max(self.margin(grams), -5), 5) + self.offset))))


def fitted(docs: DataFrame, labels: DataFrame, usable) -> QualityModel:
    """A model of the labelled documents that ``usable`` admits, ``SAMPLE`` of them at most."""
    known = labels.where(usable & F.col("quality").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("doc_id", "quality")
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "quality")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[str, str] = {}
        for batch in batches:
            grams = [repr(sorted(ngrams(t or "", shapes), key=repr)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(grams, pa.string()), batch.column(1).cast(pa.int32())], ["grams", "quality"])

    rows = sorted(sample.mapInArrow(describe, "grams string, quality int").collect())
    return QualityModel([set(literal_eval(r.grams)) for r in rows], [r.quality for r in rows])


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` as the struct ``document`` with ``quality``, the chance that the whole text is good; NULL counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes: dict[str, str] = {}
        for batch in batches:
            scores = [model.score(ngrams(t or "", shapes)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(scores, pa.float64())], ["document", "quality"])

    rows = docs.select("text", F.struct("*").alias("document"))
    return rows.mapInArrow(score, StructType([rows.schema["document"], StructField("quality", DoubleType())]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    docs, fold = table(spark, folder, "documents").select("doc_id", "text"), held_out(4, 2)
    model = fitted(docs, table(spark, folder, "labels"), ~fold)
    scores = scored(docs, model).select("document.doc_id", F.col("quality").alias("score"))
    return scores.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
