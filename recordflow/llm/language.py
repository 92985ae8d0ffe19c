"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, from none to ``ORDER`` bytes long, says how
often each byte follows.  A byte seen in the longest known context is coded there;
otherwise an escape leads to the next shorter context, where the bytes ruled out so
far are left out.  The statistics are frozen after training, so the exact code length
of a byte depends only on the bytes before it.  All code lengths are therefore worked
out once, and a text is scored by looking up every byte in every language's table.
The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3  # bytes in the longest context
SYMBOLS = 64  # byte values told apart: white space and all signs are 0, rare bytes are the last
LEAST_SEEN = 4  # occurrences that give a context its own node
TRAINING_ROWS = 1500  # documents per language, about
BLOCK = 1 << 16

UNKNOWN = "und"

_FOLD = bytes(32 if b < 128 and not chr(b).isalpha() else b for b in range(256))


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-8", "replace").translate(_FOLD), np.uint8)


def _contexts(symbols: np.ndarray, order: int) -> np.ndarray:
    """Number of the ``order`` symbols before each symbol; a text begins after blanks."""
    padded = np.concatenate([np.zeros(order, np.int64), symbols])
    out = np.zeros(len(symbols), np.int64)
    for step in range(order):
        out = out * SYMBOLS + padded[step : step + len(symbols)]
    return out


def context_tree(texts: list[np.ndarray], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Node of each context of ``order`` symbols, and bits of each symbol in each node."""
    joined = np.concatenate([_contexts(s, order) * SYMBOLS + s for s in texts]) if texts else np.empty(0, np.int64)
    grams, seen = np.unique(joined, return_counts=True)
    chance = [np.full((1, SYMBOLS), 1 / SYMBOLS)]
    node = np.zeros(1, np.int64)  # of each context of the order before
    for length in range(order + 1):
        kept = grams % SYMBOLS ** (length + 1)
        contexts, which = np.unique(kept // SYMBOLS, return_inverse=True)
        counts = np.zeros((len(contexts), SYMBOLS))
        np.add.at(counts, (which, kept % SYMBOLS), seen)
        often = counts.sum(axis=1) >= LEAST_SEEN
        contexts, counts = contexts[often], counts[often]
        shorter = node[contexts % max(1, SYMBOLS ** (length - 1))] if length else np.zeros(len(contexts), np.int64)
        below = np.concatenate(chance)[shorter]
        here = counts > 0
        kinds, total = here.sum(axis=1, keepdims=True), counts.sum(axis=1, keepdims=True)
        left = np.where(here, 0, below)
        escape = np.where(kinds < SYMBOLS, kinds / (total + kinds), 0)
        rows = np.where(here, counts / total * (1 - escape), escape * left / np.maximum(left.sum(axis=1, keepdims=True), 1e-300))
        node = np.tile(node, SYMBOLS) if length else node.copy()  # unless seen often, that of the shorter context
        node[contexts] = sum(map(len, chance)) + np.arange(len(contexts))
        chance.append(rows)
    return node.astype(np.int32), -np.log2(np.maximum(np.concatenate(chance), 1e-300)).astype(np.float32)


class LanguageModel:
    """One context tree for each language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.languages = sorted(texts)
        coded = {k: [_bytes(t) for t in texts[k]] for k in self.languages}
        seen = sum((np.bincount(b, minlength=256) for k in coded for b in coded[k]), np.zeros(256, np.int64))
        common = [b for b in np.argsort(-seen, kind="stable").tolist() if seen[b] and b != 32][: SYMBOLS - 2]
        self.symbol = np.full(256, SYMBOLS - 1)
        self.symbol[[32, *common]] = np.arange(len(common) + 1)
        self.trees = [context_tree([self.symbol[b] for b in coded[k]]) for k in self.languages]

    def bits(self, text: str) -> np.ndarray:
        """Code length of the text in each language."""
        symbols, total = self.symbol[_bytes(text)], np.zeros(len(self.languages))
        for at in range(0, len(symbols), BLOCK):
            start = max(0, at - ORDER)
            part = symbols[start : at + BLOCK]
            context = _contexts(part, ORDER)[at - start :]
            part = part[at - start :]
            for k, (node, bits) in enumerate(self.trees):
                total[k] += bits.ravel()[node[context] * SYMBOLS + part].sum(dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        bits = self.bits(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())

    def identify(self, text: Column) -> Column:
        """Struct of ``language`` and ``score``: its probability if all are equally likely.

        Null, empty and letterless texts give 'und' with score 0; equal code lengths
        give the language that sorts first.
        """

        @F.pandas_udf("language string, score double")
        def found(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for part in texts:
                yield pd.DataFrame([self.predict(t) for t in part], columns=["language", "score"])

        return found(text.cast("string"))


def learn_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` documents (doc_id, text, lang) of each language.

    A hash of the doc_id chooses them; rows with null text or lang are left out.  Each
    language's tree grows with the variety of its text up to a fixed size.
    """
    docs = docs.where("text is not null and lang is not null")
    sizes = docs.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row["lang"], rows / row["count"])])
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    texts: dict[str, list[str]] = {row["lang"]: [] for row in sizes}
    for row in chosen.select("lang", "text").toLocalIterator():
        texts[row.lang].append(row.text)
    return LanguageModel({k: v for k, v in texts.items() if v})
