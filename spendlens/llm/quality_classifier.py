"""A text quality classifier: hashed word n-grams, logistic regression, FTRL-proximal updates.

A text becomes a sparse vector of its words and word pairs, hashed into a fixed
number of slots and scaled to unit length.  A word that repeats the one before
it is read as one shared mark, so stuttering text looks alike in any language.
Weights are learned by follow-the-regularised-leader updates, one labelled text
at a time, and a text's score is the logistic of one sparse dot product.

The fit reads at most ``max_rows`` labelled texts in one task; the weights have
a fixed size and are sent to every executor.  All texts are scored in parallel.

Defined results: a null text counts as empty and gets the score of the bias
alone; labels without a key or a value are ignored, and a key labelled twice
counts with its lower label; without labels every score is 0.5.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18
BIAS = 1 << BITS
WORD = re.compile(r"\w+|[^\w\s]+")
AGAIN = np.uint64(crc32(b"<again>"))
#: Odd multipliers that spread word hashes over the slots.
SPREAD, PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


@lru_cache(1 << 17)
def _word_hash(word: str) -> int:
    return crc32(word.encode("utf-8", "surrogatepass"))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The slots a text fills and their values; the last slot is the bias."""
    found = WORD.findall(text or "")
    words = np.fromiter(map(_word_hash, found), np.uint64, len(found))
    words[1:][words[1:] == words[:-1]] = AGAIN
    hashed = np.concatenate([words * SPREAD, words[:-1] * PAIR + words[1:] * SPREAD]) >> np.uint64(64 - BITS)
    slots, counts = np.unique(hashed.astype(np.int64), return_counts=True)
    values = counts / max(1.0, np.sqrt(float(counts @ counts)))
    return np.append(slots, BIAS), np.append(values, 1.0)


def logistic(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -35, 35))))


class Ftrl:
    """FTRL-proximal state for logistic regression."""

    def __init__(self, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.0, l2: float = 1e-6):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(self, slots=slice(None)) -> np.ndarray:
        z, n = self.z[slots], self.n[slots]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        w, n = self.weights(slots), self.n[slots]
        gradient = (logistic(w @ values) - label) * values
        grown = n + gradient * gradient
        self.z[slots] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * w
        self.n[slots] = grown


def held_out(key: Column, folds: int = 5) -> Column:
    """The fold of keys that never teach."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 0, F.lit(False))


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = 6_000, passes: int = 2) -> np.ndarray:
    """Learn the weights from at most ``max_rows`` labelled texts, picked by key hash."""
    usable = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~held_out(F.col("doc_id")))
    picked = (
        usable.groupBy("doc_id").agg(F.min(F.col("quality").cast("int")).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    sample = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")

    def learn(batches):
        rows = [
            (key, features(text), label)
            for b in batches for key, text, label in zip(*(c.to_pylist() for c in b.columns))
        ]
        rows.sort(key=lambda r: (crc32(str(r[0]).encode()), r[0], len(r[1][0])))
        model = Ftrl()
        for _ in range(passes):
            for _, x, label in rows:
                model.learn(*x, label)
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["slot", "weight"])

    found = sample.repartition(1).mapInArrow(learn, "slot long, weight double").toArrow()
    weights = np.zeros(BIAS + 1, np.float32)
    weights[found["slot"].to_numpy()] = found["weight"].to_numpy()
    return weights


def score(text: Column, weights: np.ndarray, spark) -> Column:
    """How likely a text is good, from 0 to 1."""
    shared = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        found = (features(t.as_py()) for t in texts)
        return pa.array([logistic(shared.value[slots] @ values) for slots, values in found], pa.float64())

    return of(text)


def classify(documents: DataFrame, labels: DataFrame, threshold: float = 0.3, max_rows: int = 6_000) -> DataFrame:
    """Score every document with a model that never saw the held-out fold."""
    weights = fit(documents, labels, max_rows)
    scored = documents.select("doc_id", score(F.col("text"), weights, documents.sparkSession).alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
