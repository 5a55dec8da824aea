"""Toxicity scores from a linear classifier over character n-grams.

Each distinct n-gram of a text is a feature whose value is its naive Bayes
log-count ratio: how much more often toxic training texts hold it than others.
Ratios that can't be told from chance are zero, which leaves a small, dense
problem for the logistic regression on top.  N-grams are hashed, so the model
is one fixed-size table of weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewatch.llm.tables import slices, utf8

# Characters of an n-gram: long enough to tell a word from others with its stem.
NGRAM = 6
HASH_BITS = 20
# Labelled texts used for fitting; more are sampled evenly by a hash of their text.
TRAINING_ROWS = 10_000
# Log-count ratios under this many standard errors are taken as chance.
LEAST_ERRORS = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: bytes, scratch: np.ndarray) -> float:
        """Probability (0 to 1) that a text is toxic."""
        margin = self.weights[ngram_ids(text, scratch)].sum(dtype=np.float64) + self.bias
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def ngram_ids(text: bytes, scratch: np.ndarray) -> np.ndarray:
    """Hashed ids of the distinct n-grams of characters of a lower-cased, space-padded UTF-8 text.

    ``scratch`` is an int32 array with one entry per possible id.
    """
    padded = f" {' '.join(text.decode(errors='replace').lower().split())} "
    letters = np.frombuffer(padded.encode("utf-32-le"), np.uint32).astype(np.uint64)
    if len(letters) < NGRAM:
        return np.empty(0, np.int32)
    grams = np.zeros(len(letters) - NGRAM + 1, np.uint64)
    for i in range(NGRAM):
        grams = (grams ^ letters[i:len(letters) - NGRAM + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    ids = (grams >> np.uint64(64 - HASH_BITS)).astype(np.int32)
    at = np.arange(len(ids), dtype=np.int32)
    scratch[ids] = at
    return ids[scratch[ids] == at]


def log_count_ratios(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Per n-gram id, the log of how much more often toxic texts hold it than others; zero where chance may explain it."""
    size = 1 << HASH_BITS
    held, others = np.ones(size), np.ones(size)
    for ids, label in zip(features, toxic):
        # The ids of one text are distinct.
        (held if label else others)[ids] += 1
    ratio = np.log(held / (toxic.sum() + 2)) - np.log(others / ((1 - toxic).sum() + 2))
    ratio[np.abs(ratio) < LEAST_ERRORS * np.sqrt(1 / held + 1 / others)] = 0
    return ratio


def fit(features: list[np.ndarray], toxic: np.ndarray, steps: int = 150, rate: float = 0.03,
        penalty: float = 1e-5) -> ToxicityModel:
    """Log-count ratios, then logistic regression on them by gradient steps with Adam."""
    if not features or toxic.min() == toxic.max():
        rate_of_toxic = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-3, 1 - 1e-3)
        return ToxicityModel(np.zeros(1 << HASH_BITS), float(np.log(rate_of_toxic / (1 - rate_of_toxic))))
    ratio = log_count_ratios(features, toxic)
    telling = np.flatnonzero(ratio)
    kept = [f[ratio[f] != 0] for f in features]
    ids = np.searchsorted(telling, np.concatenate(kept))
    rows, values = np.repeat(np.arange(len(kept)), [len(f) for f in kept]), ratio[telling][ids]
    theta, first, second = (np.zeros(len(telling) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, values * theta[ids], minlength=len(features)) + theta[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic) / len(toxic)
        slope = np.append(np.bincount(ids, error[rows] * values, minlength=len(telling)) + penalty * theta[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        theta -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    weights[telling] = theta[:-1] * ratio[telling]
    return ToxicityModel(weights, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on the labelled texts of ``docs``, at most ``training_rows`` of them.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; rows with NULL are
    unused).  Only the n-gram ids of the sampled texts reach the driver.
    Without rows of both classes the model scores every text alike.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scratch = np.zeros(1 << HASH_BITS, np.int32)
        for batch in slices(batches):
            ids = [ngram_ids(text, scratch).tobytes() for text in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), batch.column("toxic")], ["ids", "toxic"])

    marked = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
            .mapInArrow(extract, "ids binary, toxic int").toArrow())
    features = [np.frombuffer(ids.as_buffer(), np.int32) for ids in rows.column("ids")]
    return fit(features, np.array(rows.column("toxic").to_pylist(), np.float64))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; NULL counts as the empty text."""

    def score(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scratch = np.zeros(1 << HASH_BITS, np.int32)
        for column in arrays:
            yield pa.array([model.score(x, scratch) for x in utf8(column)], pa.float64())

    score.__annotations__ = {"arrays": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(score, "double")(text)


def held_out(doc_id: Column) -> Column:
    """Every fifth document by CRC-32 of its id is kept out of training, for honest accuracy figures."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5).

    The model learns from labelled documents that are not held out; the score
    depends on the text alone.  Repeated rows stay repeated; columns named
    like a result are replaced.
    """
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("score", toxicity_score(F.col("text"), model))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
