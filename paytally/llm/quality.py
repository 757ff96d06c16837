"""A quality classifier: a linear support vector machine on Naive Bayes features.

A document's features are the byte trigrams of its whole text, each present or
absent, and whether many of its words repeat the word before.  Each feature is
scaled by the logarithm of how much more often it occurs in good documents than
in bad ones.  On those features a linear model with hinge loss is fitted by
dual coordinate descent.  Labels are used for at most ``SAMPLE_ROWS`` documents,
picked by a hash of the doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paytally.llm.storage import read_table
from paytally.session import ship_package

# Upper bound on the labelled documents that the model is fitted to.
SAMPLE_ROWS = 8000
KEEP_SCORE = 0.7
TRIGRAMS = 1 << 16
# Shares of a text's words that repeat the word before, each a feature of its own.
REPEAT_SHARES = (0.05, 0.2, 0.5)
FEATURES = TRIGRAMS + len(REPEAT_SHARES)
TRIGRAM_SUM = 10.0
EPOCHS = 20
COST = 1.0


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows whose labels are never learned: a quarter, by checksum of the doc_id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def features(text: str | None) -> np.ndarray:
    """Sorted numbers of a text's features: byte trigrams hashed to ``TRIGRAMS`` buckets, then repeat shares."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    data = np.frombuffer(raw, np.uint8)
    present = np.zeros(FEATURES, bool)
    for at in range(0, max(len(data) - 2, 0), 1 << 20):
        x = data[at:at + (1 << 20) + 2].astype(np.uint32)
        gram = (x[:-2] << 16 | x[1:-1] << 8 | x[2:]) * np.uint32(0x9E3779B1)
        present[gram >> np.uint32(16)] = True
    words = raw.split()
    repeats = sum(map(eq, words, words[1:]))
    present[TRIGRAMS:] = [repeats > share * len(words) for share in REPEAT_SHARES]
    return np.flatnonzero(present)


def spread(x: np.ndarray) -> np.ndarray:
    """The size of each feature: trigrams share a fixed sum, so that long and short texts compare."""
    return np.where(x < TRIGRAMS, TRIGRAM_SUM / max(1, len(x)), 1.0)


def fit(rows: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Feature weights, and the slope and offset that turn a margin into a probability.

    With only one class to learn from, the weights are zero and the
    probability is the share of good rows; without rows it is 1.
    """
    if good.all() or not good.any():
        return np.zeros(FEATURES), 0.0, 30.0 if good.all() else -30.0
    counts = np.ones((2, FEATURES))
    for x, y in zip(rows, good, strict=True):
        counts[int(y), x] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[x] * spread(x) for x in rows]
    sign = np.where(good, 1.0, -1.0)
    # Each class weighs the same in total.
    cost = COST * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    # A fifth of the rows sets the probabilities and is left out of the fit.
    learn, check = np.arange(len(rows)) % 5 != 0, np.arange(len(rows)) % 5 == 0
    weights, bias = np.zeros(FEATURES), 0.0
    dual, norms = np.zeros(len(rows)), np.array([v @ v + 1.0 for v in values])
    rng = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in rng.permutation(np.flatnonzero(learn)):
            x, v = rows[i], values[i]
            slope = sign[i] * (weights[x] @ v + bias) - 1.0
            new = min(max(dual[i] - slope / norms[i], 0.0), cost[i])
            step, dual[i] = (new - dual[i]) * sign[i], new
            weights[x] += step * v
            bias += step
    margin = np.array([weights[x] @ v + bias for x, v in zip(rows, values, strict=True)])
    a, b = _probabilities(margin[check], good[check])
    return weights * ratio, a, a * bias + b


def _probabilities(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the outcomes, by Newton steps with a light penalty."""
    x, theta = np.stack([margin, np.ones_like(margin)], axis=1), np.array([1.0, 0.0])
    prior = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        slope = x.T @ (p - good) + 0.1 * (theta - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2)
        theta = theta - np.linalg.solve(curve, slope)
    return float(max(theta[0], 1e-3)), float(theta[1])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, float, float]:
    """Fit the model to ``docs (doc_id, text)`` and ``labels (doc_id, quality)``.

    Rows without a label, or that are held out, are not used.
    """
    ship_package(docs.sparkSession)
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    rows = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("_id", "text", "quality")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).astype(np.int32) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("quality"), pa.array(found, pa.list_(pa.int32()))], ["_id", "quality", "features"])

    def learn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_id")
        weights, slope, offset = fit(pdf.features.tolist(), pdf.quality.to_numpy() == 1)
        return pd.DataFrame({"weights": [weights], "slope": [slope], "offset": [offset]})

    described = rows.mapInArrow(describe, "_id BIGINT, quality INT, features ARRAY<INT>")
    model = described.groupBy().applyInPandas(learn, "weights ARRAY<DOUBLE>, slope DOUBLE, offset DOUBLE").first()
    return (np.array(model.weights), model.slope, model.offset) if model else fit([], np.zeros(0, bool))


def _probability(texts: pa.Array, model: tuple[np.ndarray, float, float]) -> np.ndarray:
    weights, slope, offset = model
    found = [features(t.as_py()) for t in texts]
    margin = np.array([weights[x] @ spread(x) for x in found])
    return 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))


def scores(docs: DataFrame, model: tuple[np.ndarray, float, float]) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs (doc_id, text)``; null counts as an empty text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_probability(batch.column("text"), model), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id BIGINT, score DOUBLE")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every row of the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    scored = scores(docs, train(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, keep_score: float = KEEP_SCORE) -> DataFrame:
    """The rows of ``docs`` that the classifier, trained on them and ``labels``, accepts; same columns.

    Each row is judged by its own text, whether its doc_id is null, repeated or neither.
    """
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_probability(batch.column("text"), model) >= keep_score, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
