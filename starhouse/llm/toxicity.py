"""Toxicity score of texts: a linear model on character n-grams with naive Bayes weights.

The features are the distinct runs of four to six characters of the lower-cased
text, hashed to 2^20 numbers.  Each feature is scaled by the logarithm of how
much more often toxic training texts hold it than others do, and a logistic
regression is fitted on the scaled features.  Features that say little on their
own (rare ones, or a ratio below ``MIN_RATIO``) are left out, which keeps the
model from learning the training texts by heart.

The model is fitted on at most ``max_rows`` labelled documents, those with the
smallest hash of their id; scoring reads every text whole.

Defined results: a null or empty text has no features and gets the score of the
intercept.  Without labels of both kinds every text gets the smoothed share of toxic
labels.  Labels without a document, null labels and repeated rows do no harm;
a repeated row counts again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZES = (4, 5, 6)
BITS = 20
MIN_TEXTS = 5
MIN_RATIO = 1.5
PENALTY = 1e-3
STEPS = 60
REJECT_FROM = 0.7
PART = 1 << 20


def _grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the character runs of a text, a part of the text at a time."""
    longest = max(SIZES)
    text = f" {text} "
    for lo in range(0, max(len(text) - 1, 1), PART):
        codes = np.frombuffer(text[lo : lo + PART + longest - 1].lower().encode("utf-32-le"), np.uint32)
        runs = codes
        for size in range(2, longest + 1):
            runs = (runs[:-1] * np.uint32(0x01000193)) ^ (codes[size - 1 :] * np.uint32(0x9E3779B1))
            if size in SIZES:
                yield ((runs ^ (runs >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts:
        yield np.unique(np.concatenate(list(_grams(text.as_py() or "")))).astype(np.int32)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (label, text) to (label, features)."""
    for batch in batches:
        for lo in range(0, batch.num_rows, 500):
            part = batch.slice(lo, 500)
            found = pa.array(list(_features(part.column(1))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column(0), found], ["label", "features"])


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that count, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic."""
        model = self

        @F.arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = np.zeros(1 << BITS, np.float32)
            table[model.features] = model.weights
            for texts in batches:
                sums = np.full(len(texts), model.intercept)
                for i, text in enumerate(texts):
                    hits = [grams[table[grams] != 0] for grams in _grams(text.as_py() or "")]
                    sums[i] += table[np.unique(np.concatenate(hits))].sum()
                yield pa.array(_logistic(sums))

        return toxicity(text)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(labels: np.ndarray, features: list[np.ndarray]) -> ToxicityModel:
    """Fit the model to a 0/1 label and the distinct features of each training text."""
    toxic, total = int(labels.sum()), len(labels)
    base = float(np.log((toxic + 1) / (total - toxic + 1)))
    if toxic in (0, total):
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0, np.float32), base)
    seen = np.ones((2, 1 << BITS))
    for label, found in zip(labels, features, strict=True):
        seen[label, found] += 1
    ratio = np.log(seen[1] / (toxic + 2)) - np.log(seen[0] / (total - toxic + 2))
    used = np.flatnonzero((seen.sum(axis=0) - 2 >= MIN_TEXTS) & (np.abs(ratio) >= MIN_RATIO))
    place = np.full(1 << BITS, -1)
    place[used] = np.arange(len(used))
    kept = [x[x >= 0] for x in (place[found] for found in features)]
    at, row, scale = np.concatenate(kept), np.repeat(np.arange(total), [len(x) for x in kept]), ratio[used]

    # Adam on the whole sample: slopes of the mean log loss plus the penalty
    weights = np.zeros(len(used) + 1)
    weights[-1] = base
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        scaled = weights[:-1] * scale
        error = (_logistic(np.bincount(row, scaled[at], total) + weights[-1]) - labels) / total
        slope = np.append(np.bincount(at, error[row], len(used)) * scale + PENALTY * weights[:-1], error.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel(used.astype(np.int32), (weights[:-1] * scale).astype(np.float32), float(weights[-1]))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = 4000,
) -> ToxicityModel:
    """Fit the model on at most ``max_rows`` rows of ``labels`` (id, 0/1) and their texts."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    chosen = known.orderBy(F.xxhash64("id"), "id", "label").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("label", "text")
    table = rows.mapInArrow(_feature_rows, "label int, features array<int>").toArrow()
    found = [x.values.to_numpy() for x in table.column("features")]
    return fit(table.column("label").to_numpy().astype(np.int64), found)
