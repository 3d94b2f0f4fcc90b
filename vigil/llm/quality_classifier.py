"""Text quality by naive Bayes support vectors.

Indicators of byte n-grams are scaled by the log-ratio of their smoothed
counts in the two classes; a linear hinge-loss model on the scaled indicators
is fitted by dual coordinate descent.  Words that repeat the word before them
are n-grams of a kind of their own, one per tenth of the text they make up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.ngrams import hashed, repeats

BITS, ORDERS = 18, (2, 3)
N_FEATURES = (1 << BITS) + 11


def indicators(text: str | None) -> np.ndarray:
    """Sorted numbers of the features that a text has."""
    data = (text or "").encode("utf-8", "replace")
    seen = np.zeros(N_FEATURES, bool)
    for grams in hashed(data, ORDERS, BITS):
        seen[grams] = True
    words = data.count(b" ") + 1
    seen[(1 << BITS) + min(10, 10 * repeats(data) // words)] = True
    return np.flatnonzero(seen)


@dataclass
class QualityModel:
    """Weights per feature, and the sigmoid that turns a margin into a score."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        found = indicators(text)
        margin = self.weights[found].sum() / np.sqrt(len(found)) + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30))))


def _descend(rows: list[np.ndarray], scale: np.ndarray, labels: np.ndarray, cost: float, epochs: int,
             rng: np.random.Generator) -> np.ndarray:
    """Dual coordinate descent for the hinge loss; the last weight is the bias."""
    weights, alphas = np.zeros(len(scale) + 1), np.zeros(len(rows))
    values = [np.append(scale[r] / np.sqrt(len(r)), 1.0) for r in rows]
    places = [np.append(r, len(scale)) for r in rows]
    norms = np.array([v @ v for v in values])
    share = np.where(labels > 0, (labels > 0).mean(), (labels < 0).mean())
    limits = cost / (2 * share)  # both classes weigh the same
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            gradient = labels[i] * (weights[places[i]] @ values[i]) - 1
            moved = min(max(alphas[i] - gradient / norms[i], 0.0), limits[i])
            if moved != alphas[i]:
                weights[places[i]] += (moved - alphas[i]) * labels[i] * values[i]
                alphas[i] = moved
    return weights


def _sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through held-back margins."""
    slope, offset, target = 1.0, 0.0, labels > 0
    for _ in range(500):
        error = target - 1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30)))
        slope += 0.5 * (error * margins).mean() / max((margins ** 2).mean(), 1e-9)
        offset += 0.5 * error.mean()
    return max(slope, 1e-3), offset


def fit(rows: list[np.ndarray], good: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 7) -> QualityModel:
    """Fits the model on feature numbers and 0/1 labels.  With one class only,
    or no row, every text gets the share of good rows (none: 0.5)."""
    if len(set(good.tolist())) < 2:
        share = np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99)
        return QualityModel(np.zeros(N_FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, N_FEATURES))
    for found, label in zip(rows, good, strict=True):
        counts[int(label)][found] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    labels, rng = np.where(good > 0, 1.0, -1.0), np.random.default_rng(seed)
    back = rng.random(len(rows)) < 0.2  # held back to place the sigmoid
    if len(set(labels[back])) < 2 or len(set(labels[~back])) < 2:
        back = np.ones(len(rows), bool)
    model = QualityModel(np.zeros(N_FEATURES), 0.0, 1.0, 0.0)

    def trained(use: np.ndarray) -> np.ndarray:
        return _descend([r for r, u in zip(rows, use, strict=True) if u], ratio, labels[use], cost, epochs, rng)

    weights = trained(~back if not back.all() else back)
    margins = np.array([(weights[:-1] * ratio)[r].sum() / np.sqrt(len(r)) + weights[-1]
                        for r, b in zip(rows, back, strict=True) if b])
    model.slope, model.offset = _sigmoid(margins, labels[back])
    weights = trained(np.ones(len(rows), bool))
    model.weights, model.bias = weights[:-1] * ratio, float(weights[-1])
    return model


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> QualityModel:
    """Learns from at most ``per_class`` labelled rows (doc_id, quality) of each
    class, picked by a hash of their id.  Their texts are read whole; only the
    feature numbers reach the driver.  Null labels are left out."""
    def some(label: int) -> DataFrame:
        return (labels.filter(F.col("quality") == label).select("doc_id", "quality")
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))

    chosen = F.broadcast(some(1).union(some(0)).withColumnRenamed("doc_id", "chosen_id"))
    rows = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("chosen_id")).select("quality", "text")

    def features(batches):
        for batch in batches:
            found = [indicators(t.as_py()).astype("int32") for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.int32()), pa.array(found, pa.list_(pa.int32()))],
                                             names=["quality", "found"])

    data = rows.mapInArrow(features, "quality int, found array<int>").toArrow()
    found = [np.asarray(x.values) for x in data.column("found")]
    return fit(found, np.array(data.column("quality").to_pylist(), float))


def score_quality(docs: DataFrame, model: QualityModel, columns: list[str], name: str = "score") -> DataFrame:
    """The named columns of ``docs`` and the score of its ``text``, 0 to 1.

    Whole texts are scored; null and empty texts get the score of a text
    without n-grams.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.select(*columns, F.pandas_udf(score, "double")("text").alias(name))
