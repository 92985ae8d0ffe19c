"""Bounded samples of labelled documents, and the small models fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: tuple[int, int]) -> DataFrame:
    """Documents with label 0 or 1, at most ``rows[0]`` and ``rows[1]`` of them, chosen by a hash.

    ``labels`` has doc_id and ``label``; a doc_id labelled both ways is left out, and
    repeated labels count once.  Only the chosen ids and labels are broadcast.  Returns the documents' columns with ``target`` (0 or 1).
    """
    clear = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).groupBy("doc_id")
             .agg(F.min(label).alias("target"), F.max(label).alias("most")).where("target = most").drop("most"))
    chosen = [clear.where(F.col("target") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows[k]) for k in (0, 1)]
    return docs.drop("target").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")


class Logistic:
    """Logistic regression with a small penalty on standardised features."""

    def __init__(self, features: np.ndarray, target: np.ndarray, weight: np.ndarray | None = None, penalty: float = 1.0):
        features = np.asarray(features, float)
        self.center = features.mean(axis=0) if len(target) else np.zeros(features.shape[1])
        self.scale = np.maximum(features.std(axis=0), 1e-6) if len(target) else np.ones(features.shape[1])
        self.factor = np.zeros(features.shape[1] + 1)
        if len(np.unique(target)) < 2:
            self.factor[-1] = 0.0 if not len(target) else 4.0 * (2 * target[0] - 1)
            return
        weight = np.ones(len(target)) if weight is None else weight
        x = np.hstack([(features - self.center) / self.scale, np.ones((len(target), 1))])
        ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
        for _ in range(30):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(x @ self.factor, -30, 30)))
            slope = x.T @ (weight * (target - p)) - ridge @ self.factor
            step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
            self.factor += np.clip(step, -2, 2)
            if np.abs(step).max() < 1e-6:
                break

    def logit(self, features: np.ndarray) -> np.ndarray:
        features = (np.asarray(features, float) - self.center) / self.scale
        return np.clip(features @ self.factor[:-1] + self.factor[-1], -30, 30)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(features)))
