"""Score the quality of texts by a Bradley-Terry ranking learned from preferences.

Every pair of a good and a bad document is a preference. The chance that one beats the other is
the logistic function of the difference of their scores, which are linear in simple features of
the text; the weights minimise the logistic loss on feature differences. A text then counts as
good if its score lies above the quantile that bad texts fill among the labelled ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_DOCS = 20_000
PREFERENCES = 100_000
STEPS = 30
RIDGE = 1e-3

LETTERS, UPPER, DIGITS = ascii_letters.encode(), ascii_uppercase.encode(), digits.encode()
PLAIN = LETTERS + DIGITS + b" \t\r\n.,;:'\"()?-" + bytes(range(128, 256))
FEATURES = 10


def features(text: str) -> list[float]:
    """Shares and means that tell prose from junk; all zero but the last for a text without words."""
    data = text.encode()
    words = data.split()
    size, count = len(data), len(words)
    if not count:
        return [0.0] * (FEATURES - 1) + [1.0]
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = [size - len(data.translate(None, chars)) for chars in (UPPER, DIGITS, PLAIN)]
    return [
        np.log1p(count) / 10,
        without[0] / size,
        without[1] / size,
        (size - without[2]) / size,
        min(size / count, 50) / 10,
        len(set(words)) / count,
        sum(map(bytes.__eq__, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        np.log1p(count / len(lines)) / 10,
        0.0,
    ]


@dataclass
class QualityModel:
    """Standardised features times ``weights`` rank texts; ``threshold`` is the score to beat."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def rank(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.mean) / self.scale) @ self.weights

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Chance of beating a text at the threshold."""
        return 1 / (1 + np.exp(-np.clip(self.rank(rows) - self.threshold, -50, 50)))


def fit(rows: np.ndarray, good: np.ndarray) -> QualityModel:
    """Learn from feature rows and their labels. With one kind of label only, all texts score alike."""
    if not len(rows) or good.all() or not good.any():
        size = FEATURES if not len(rows) else rows.shape[1]
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(size), 1.0 if len(rows) and not good.any() else -1.0)
    mean, scale = rows.mean(0), np.maximum(rows.std(0), 1e-6)
    standard = (rows - mean) / scale
    chance = np.random.default_rng(0)
    better, worse = (chance.choice(np.flatnonzero(kind), PREFERENCES) for kind in (good, ~good))
    gaps = standard[better] - standard[worse]
    weights = np.zeros(rows.shape[1])
    for _ in range(STEPS):  # Newton's method
        upset = 1 / (1 + np.exp(np.clip(gaps @ weights, -50, 50)))
        slope = gaps.T @ upset / PREFERENCES - RIDGE * weights
        bend = (gaps * (upset * (1 - upset))[:, None]).T @ gaps / PREFERENCES + RIDGE * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return QualityModel(mean, scale, weights, float(np.quantile(standard @ weights, 1 - good.mean())))


def _feature_column(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([features(text) for text in batch], dtype=object)

    return measure(F.coalesce(text, F.lit("")))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", limit: int = TRAINING_DOCS) -> QualityModel:
    """Learn from about ``limit`` labelled documents, chosen by a hash of their id.

    Rows without an id or a label are left out; label 1 is good.
    """
    labels = labels.select(F.col(id_col).alias("_id"), (F.col(label_col) == 1).alias("_good")).dropna()
    share = min(1.0, limit / max(1, labels.count()))
    chosen = labels.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < round(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = texts.join(F.broadcast(chosen), "_id").select(_feature_column(F.col("_text")).alias("row"), "_good").toPandas()
    return fit(np.array(rows["row"].tolist(), float).reshape(-1, FEATURES), rows["_good"].to_numpy(bool))


def quality(text: Column, model: QualityModel) -> Column:
    """Quality of each text from 0 to 1, good from 0.5. Null texts count as empty, and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.array([features(text) for text in batch], float).reshape(-1, FEATURES)))

    return score(F.coalesce(text, F.lit("")))
