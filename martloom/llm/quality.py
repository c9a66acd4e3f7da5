"""Text quality by a support vector machine over naive Bayes features.

A document is the set of its token n-grams.  Each n-gram counts with the log
ratio of its document frequencies in good and bad text; a linear hinge-loss model
over these values is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from martloom.llm.batches import map_texts, read_table
from martloom.llm.labelled import fold, labelled_sample
from martloom.llm.tokens import hash_tokens, mix

BUCKETS = 1 << 20
# Labelled documents per class that the model is fitted on.
TRAINING_ROWS = 3000
HELD_OUT = (3, 1)
_DITTO = np.uint64(0x5851F42D4C957F2D)


def ngram_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct hashed unigrams and bigrams of each text's words and punctuation
    runs.  A token that repeats the one before it is read as a ditto mark, so
    repetition looks alike whatever is repeated."""
    tokens, bounds = hash_tokens(texts, marks=True)
    ditto = np.zeros(len(tokens), bool)
    ditto[1:] = tokens[1:] == tokens[:-1]
    ditto[bounds[:-1][bounds[:-1] < len(tokens)]] = False
    tokens = np.where(ditto, _DITTO, tokens)
    single = (mix(tokens) % np.uint64(BUCKETS)).astype(np.int32)
    double = (mix(tokens[:-1] * np.uint64(3) + tokens[1:]) % np.uint64(BUCKETS)).astype(np.int32)
    last = np.empty(BUCKETS, np.int32)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        grams = np.concatenate([single[a:b], double[a : max(a, b - 1)]])
        order = np.arange(len(grams), dtype=np.int32)
        last[grams] = order
        out.append(grams[last[grams] == order])
    return out


class NaiveBayesSvm:
    """Weights per hashed n-gram and a bias; positive margins mean label 1."""

    def __init__(self, smoothing: float = 1.0, cost: float = 1.0, rounds: int = 12, least_documents: int = 3) -> None:
        self.smoothing, self.cost, self.rounds, self.least_documents = smoothing, cost, rounds, least_documents
        self.weights, self.bias, self.scale = np.zeros(BUCKETS, np.float32), 0.0, 1.0

    def fit(self, sets: Sequence[np.ndarray], labels: Sequence[int]) -> NaiveBayesSvm:
        y = np.where(np.asarray(labels) > 0, 1.0, -1.0)
        if len(set(y.tolist())) < 2:
            self.bias = float(y[0]) if len(y) else 0.0
            return self
        counts = [np.bincount(np.concatenate([s for s, v in zip(sets, y, strict=True) if v == side]), minlength=BUCKETS) for side in (1, -1)]
        good, bad = (c + self.smoothing for c in counts)
        ratio = np.log(good / (y > 0).sum()) - np.log(bad / (y < 0).sum())
        ratio[counts[0] + counts[1] < self.least_documents] = 0
        values = [ratio[s] for s in sets]
        norms = [np.sqrt(v @ v + 1) for v in values]
        rows = [(s, v / n, 1 / n) for s, v, n in zip(sets, values, norms, strict=True)]
        # Both classes weigh the same in total.
        caps = np.where(y > 0, self.cost * len(y) / 2 / (y > 0).sum(), self.cost * len(y) / 2 / (y < 0).sum())
        w, b, alpha, random = np.zeros(BUCKETS), 0.0, np.zeros(len(y)), np.random.default_rng(0)
        for _ in range(self.rounds):
            for i in random.permutation(len(y)):
                s, x, one = rows[i]
                # Each row has unit length, so the curvature is 1.
                new = min(max(alpha[i] - (y[i] * (w[s] @ x + b * one) - 1), 0.0), caps[i])
                if new != alpha[i]:
                    step = (new - alpha[i]) * y[i]
                    w[s] += step * x
                    b += step * one
                    alpha[i] = new
        self.weights, self.ratio, self.bias = w.astype(np.float32), ratio.astype(np.float32), b
        return self

    def margin(self, grams: np.ndarray) -> float:
        x = self.ratio[grams] if hasattr(self, "ratio") else np.zeros(len(grams))
        return float((self.weights[grams] @ x + self.bias) / np.sqrt(x @ x + 1))

    def scores(self, texts: pa.Array) -> list[np.ndarray]:
        """Between 0 and 1; 0.5 lies on the separating plane."""
        return [1 / (1 + np.exp(-3 * np.array([self.margin(s) for s in ngram_sets(texts)], np.float64)))]


def _packed_sets(texts: pa.Array) -> list[pa.Array]:
    return [pa.array([s.tobytes() for s in ngram_sets(texts)], pa.binary())]


def fit_quality_model(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, held_out: tuple[int, int] = HELD_OUT, text: str = "text") -> NaiveBayesSvm:
    """Fit on at most ``rows`` documents per class; only their n-gram sets reach the driver."""
    sample = labelled_sample(docs, labels, "quality", rows, held_out, text=text)
    # The fit depends on the order of the rows.
    packed = sorted(map_texts(sample, _packed_sets, [StructField("_grams", BinaryType())], text, ["_label"]).collect())
    return NaiveBayesSvm().fit([np.frombuffer(r[1], np.int32) for r in packed], [r[0] for r in packed])


def score_quality(docs: DataFrame, model: NaiveBayesSvm, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) for the whole text of every row.
    Null and empty texts get the score of a text without n-grams; an input column
    named ``score`` is replaced."""
    return map_texts(docs, model.scores, [StructField("score", DoubleType())], text, keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept from the model."""
    docs = read_table(spark, folder, "documents")
    model = fit_quality_model(docs, read_table(spark, folder, "labels"))
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold(F.col("doc_id"), HELD_OUT[0]) == HELD_OUT[1]).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
