"""Document quality from two views that teach each other.

One classifier sees only the text, as shares of kinds of characters, repetition and
line structure.  The other sees only metadata: source, language and stated length.
Both start from the labelled documents.  In each round either classifier labels the
documents without label of which it is sure, and the other one learns from those.  A
view may teach only where it is right on labelled documents set aside, so a view
that knows little stays silent.  At the end each view is calibrated on the documents
set aside, and a regression on both calibrated views gives the quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import Logistic, labelled_sample
from .text_shape import line_features

LABELLED_ROWS = (4000, 4000)  # most documents learned from with label 0 and 1
OPEN_ROWS = 4000  # documents without label, about
ROUNDS = 3
TAUGHT = 400  # most documents a view labels for the other in a round
SURE = 0.97  # share of right answers that lets a view teach
HASHED = 32  # columns for sources, and as many for languages


def text_view(text: str | None) -> np.ndarray:
    """What the text is made of; null counts as empty."""
    lines, size, counts = line_features(text or "")
    share = size / max(size.sum(), 1)
    words = max(counts["n_words"], 1)
    repeated = counts["n_repeat_words"] / words
    return np.r_[share @ lines, lines.max(axis=0)[[1, 4]], repeated, repeated > 0.5,
                 counts["n_dup_lines"] / len(lines), np.log1p(counts["n_words"]), np.log1p(size.sum()) - np.log1p(words)]


def metadata_view(source: str | None, language: str | None, length: float | None) -> np.ndarray:
    """Hashed source and language, and the stated length; nulls have values of their own."""
    out = np.zeros(2 * HASHED + 2)
    for part, value in enumerate((source, language)):
        out[part * HASHED + sum(b * (k + 1) for k, b in enumerate((value or "").encode())) % HASHED] = 1
    known = length is not None and length == length
    out[-2:] = (np.log1p(max(length, 0)), 0) if known else (0, 1)
    return out


def _views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = [text_view(t).tolist() for t in batch["text"].to_pylist()]
        about = [metadata_view(*x).tolist() for x in zip(*(batch[c].to_pylist() for c in ("source", "lang", "n_chars")))]
        yield pa.RecordBatch.from_arrays([batch["target"], pa.array(text, pa.list_(pa.float64())), pa.array(about, pa.list_(pa.float64()))],
                                         ["target", "text", "metadata"])


class QualityModel:
    """Two views, their calibration and the regression that joins them."""

    def __init__(self, views: list[Logistic], calibration: list[Logistic], joint: Logistic):
        self.views, self.calibration, self.joint = views, calibration, joint

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        sides = [c.logit(v.logit(x)[:, None]) for v, c, x in zip(self.views, self.calibration, (text, metadata))]
        return self.joint.probability(np.column_stack(sides))

    def score(self, text: Column, source: Column, language: Column, length: Column) -> Column:
        """Probability from 0 to 1 that a document is good; any argument may be null."""

        @F.pandas_udf("double")
        def quality(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for texts, sources, languages, lengths in parts:
                if not len(texts):
                    yield pd.Series([], dtype=float)
                    continue
                about = np.array([metadata_view(*x) for x in zip(sources, languages, lengths)])
                yield pd.Series(self.probability(np.array([text_view(t) for t in texts]), about))

        return quality(text.cast("string"), source.cast("string"), language.cast("string"), length.cast("double"))


def co_train(views: list[np.ndarray], target: np.ndarray, open_views: list[np.ndarray]) -> QualityModel:
    """Train on two feature matrices of labelled documents and two of others."""
    aside = np.arange(len(target)) % 4 == 3
    if len(np.unique(target[~aside])) < 2 or len(np.unique(target[aside])) < 2:
        aside[:] = False  # too few to set any aside
    check = aside if aside.any() else ~aside
    taught = [(np.empty(0, int), np.empty(0, int)) for _ in views]  # open documents and their labels, for each view

    def fit(k: int) -> Logistic:
        rows, labels = taught[k]
        weight = np.r_[np.ones((~aside).sum()), np.full(len(rows), 0.5)]
        return Logistic(np.vstack([views[k][~aside], open_views[k][rows]]), np.r_[target[~aside], labels], weight)

    models = [fit(k) for k in (0, 1)]
    for _ in range(ROUNDS):
        lessons = []
        for k in (0, 1):
            known, guess = models[k].logit(views[k][check]), models[k].logit(open_views[k])
            rows, labels = [], []
            for label, sign in ((1, 1), (0, -1)):
                best = np.argsort(-sign * guess, kind="stable")[:TAUGHT]
                if not len(best):
                    continue
                as_sure = sign * known >= max((sign * guess[best]).min(), 0)
                if as_sure.sum() >= 20 and (target[check][as_sure] == label).mean() >= SURE:
                    best = best[sign * guess[best] > 0]
                    rows.append(best)
                    labels.append(np.full(len(best), label))
            lessons.append((np.concatenate(rows) if rows else np.empty(0, int), np.concatenate(labels) if labels else np.empty(0, int)))
        taught = lessons[::-1]
        models = [fit(k) for k in (0, 1)]
    calibration = [Logistic(models[k].logit(views[k][check])[:, None], target[check]) for k in (0, 1)]
    sides = np.column_stack([calibration[k].logit(models[k].logit(views[k][check])[:, None]) for k in (0, 1)])
    return QualityModel(models, calibration, Logistic(sides, target[check]))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from documents (doc_id, text, source, lang, n_chars) and labels (doc_id, quality).

    At most LABELLED_ROWS labelled documents and about OPEN_ROWS others are read.  If
    only one label occurs every document gets a score near it; without labels, 0.5.
    Repeated labels count once, repeated documents as often as they occur, and one labelled
    both ways is not learned from.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("source").cast("string").alias("source"),
                       F.col("lang").cast("string").alias("lang"), F.col("n_chars").cast("double").alias("n_chars"))
    known = labelled_sample(docs, labels, "quality", LABELLED_ROWS).withColumn("target", F.col("target").cast("int"))
    share = min(1.0, OPEN_ROWS / max(docs.count(), 1))
    # labelled documents stay out of the others, so none that is set aside for checking is taught
    others = (docs.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share * (1 << 20))
              .join(labels.where(F.col("quality").isNotNull()).select("doc_id"), "doc_id", "left_anti").withColumn("target", F.lit(-1)))
    found = (known.unionByName(others).mapInArrow(_views, "target int, text array<double>, metadata array<double>").toPandas())
    target = found["target"].to_numpy()
    widths = {"text": len(text_view(None)), "metadata": len(metadata_view(None, None, None))}
    sides = [np.array(found[c].tolist(), float).reshape(len(found), width) for c, width in widths.items()]
    return co_train([s[target >= 0] for s in sides], target[target >= 0], [s[target < 0] for s in sides])
