"""Content and boilerplate lines, labelled by a linear-chain conditional random field.

The field has two states.  Each line's features speak for content or boilerplate,
and neighbouring lines tend to agree.  Viterbi decoding finds the most likely
sequence of states, and the share of bytes in content lines decides whether a
document stays.

Only documents are labelled, not lines.  Training starts with every line taking the
label of its document, and the first fit looks at lines alone.  Then lines of poor
documents are labelled again and the whole field is fitted, twice, so that good lines
of poor documents count as content.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import run_dir
from .samples import labelled_sample
from .text_shape import FEATURES, line_features

SAMPLE_ROWS = (500, 2000)  # most poor and good documents learned from
STRETCH = 32  # lines in a training sequence; longer texts give several
STRETCHES = 4000  # most training sequences of each label
LEAST_CONTENT = 0.5  # share of content that keeps a document

_STRETCHES = pa.schema([("target", pa.int32()), ("turn", pa.int32()), ("draw", pa.int64()), ("features", pa.list_(pa.float32()))])


class LineModel:
    """Weights of the field: for each feature and a constant, and between states."""

    def __init__(self, weight: np.ndarray | None = None, change: np.ndarray | None = None):
        self.weight = np.r_[np.zeros(FEATURES), 1.0] if weight is None else weight  # all lines are content
        self.change = np.zeros((2, 2)) if change is None else change

    def content(self, features: np.ndarray) -> np.ndarray:
        """Whether each line is content, by Viterbi decoding."""
        speaks = (features @ self.weight[:-1] + self.weight[-1]).tolist()
        (bb, bc), (cb, cc) = self.change.tolist()
        boilerplate, content, back = 0.0, speaks[0], []
        for value in speaks[1:]:
            from_b, from_c = content + cb > boilerplate + bb, content + cc > boilerplate + bc
            back.append((from_b, from_c))
            boilerplate, content = (max(content + cb, boilerplate + bb), max(content + cc, boilerplate + bc) + value)
        state = content >= boilerplate
        states = [state]
        for steps in reversed(back):
            state = steps[state]
            states.append(state)
        return np.array(states[::-1], bool)

    def fit(self, features: np.ndarray, real: np.ndarray, state: np.ndarray, linked: bool, steps: int = 100) -> None:
        """Raise the likelihood of ``state`` [sequence, line]; ``real`` marks lines that
        exist.  Unless ``linked``, neighbours do not matter."""
        count, length, _ = features.shape
        x = np.concatenate([features, np.ones((count, length, 1))], axis=2)
        both = real[:, 1:] & real[:, :-1]
        pairs = np.array([[(both & (state[:, :-1] == i) & (state[:, 1:] == j)).sum() for j in (0, 1)] for i in (0, 1)])
        theta, speed, size = np.r_[self.weight, self.change.ravel()], 0.0, 0.0
        for step in range(1, steps + 1):
            weight, change = theta[:-4], theta[-4:].reshape(2, 2)
            speaks = np.stack([np.zeros((count, length)), x @ weight], axis=2) * real[:, :, None]
            ahead, behind = np.empty_like(speaks), np.zeros_like(speaks)
            ahead[:, 0] = speaks[:, 0]
            for t in range(1, length):
                moved = np.logaddexp(ahead[:, t - 1, :1] + change[0], ahead[:, t - 1, 1:] + change[1]) + speaks[:, t]
                ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
            for t in range(length - 2, -1, -1):
                after = speaks[:, t + 1] + behind[:, t + 1]
                moved = np.logaddexp(after[:, :1] + change[:, 0], after[:, 1:] + change[:, 1])
                behind[:, t] = np.where(real[:, t + 1, None], moved, behind[:, t + 1])
            total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
            chance = np.exp(ahead[:, :, 1] + behind[:, :, 1] - total[:, None]) * real
            joint = np.exp(ahead[:, :-1, :, None] + change + (speaks + behind)[:, 1:, None, :] - total[:, None, None, None])
            slope = np.r_[np.einsum("st,stf->f", (state - chance) * real, x),
                          linked * (pairs - (joint * both[:, :, None, None]).sum(axis=(0, 1))).ravel()] / real.sum() - 1e-4 * theta
            speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
            theta = theta + 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        self.weight, self.change = theta[:-4], theta[-4:].reshape(2, 2)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sequences of lines.  ``draw`` is a hash of document and position, and ``turn``
    numbers the sequences of a text by it."""
    for batch in batches:
        rows = []
        for doc_id, text, target in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "target"))):
            features = line_features(text or "")[0].astype(np.float32)
            drawn = sorted((crc32(f"{doc_id} {at}".encode()), at) for at in range(0, len(features), STRETCH))
            rows += [(target, turn, draw, features[at : at + STRETCH].ravel()) for turn, (draw, at) in enumerate(drawn)]
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], t) for k, t in enumerate(_STRETCHES.types)], schema=_STRETCHES)


def learn_lines(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learn from documents (doc_id, text) and labels (doc_id, quality 0 or 1).

    At most SAMPLE_ROWS documents and STRETCHES sequences of lines of each label are
    used.  Every one of these documents gives a sequence before any gives a second, so
    long texts do not displace others.  Without both labels every line counts as content.
    """
    folder = run_dir(docs.sparkSession, "line_quality")
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", SAMPLE_ROWS)
    (sample.select("doc_id", "text", F.col("target").cast("int").alias("target"))
     .mapInArrow(_stretches, "target int, turn int, draw long, features array<float>").write.parquet(folder))
    stretches = docs.sparkSession.read.parquet(folder)
    poor, good = (stretches.where(F.col("target") == k).orderBy("turn", "draw").limit(STRETCHES) for k in (0, 1))
    found = poor.union(good).select("target", "features").toPandas()
    model = LineModel()
    if found["target"].nunique() < 2:
        return model
    features = np.zeros((len(found), STRETCH, FEATURES))
    real = np.zeros((len(found), STRETCH), bool)
    for k, row in enumerate(found["features"]):
        lines = np.asarray(row).reshape(-1, FEATURES)
        features[k, : len(lines)], real[k, : len(lines)] = lines, True
    good = found["target"].to_numpy() == 1
    state = np.repeat(good[:, None], STRETCH, axis=1)
    for linked in (False, True, True):
        model.fit(features, real, state.astype(int), linked)
        for k in np.flatnonzero(~good):
            state[k, : real[k].sum()] = model.content(features[k, real[k]])
    return model


def line_report(text: Column, model: LineModel) -> Column:
    """Label the lines of a text and count what rules need.

    Returns a struct: ``n_words``, ``word_chars`` (characters in words), ``n_symbols``
    (characters of #*$%&|<>), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in runs of three that occur twice or more),
    ``content`` (share of bytes in content lines) and ``boilerplate`` (numbers of the
    other lines, from 0).  Words stand between ASCII white space.  A null or empty text
    has no words and no content.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "content double, boilerplate array<int>")
    def report(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            rows = []
            for text in part:
                text = text or ""
                features, size, counts = line_features(text)
                content = model.content(features)
                rows.append((counts["n_words"], len(text) - sum(map(text.count, "\t\n\x0b\x0c\r ")), sum(map(text.count, "#*$%&|<>")),
                             counts["n_dup_lines"], counts["n_repeat_words"], float(size[content].sum() / max(size.sum(), 1)),
                             np.flatnonzero(~content).astype(np.int32)))
            yield pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content", "boilerplate"])

    return report(text.cast("string"))
