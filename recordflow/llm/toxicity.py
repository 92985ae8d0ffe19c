"""Toxicity by a weighted lexicon.

Texts are folded first: lower case, accents removed, letters of other scripts that
look Latin made Latin, and digits or signs that stand for letters replaced.  An
Aho-Corasick automaton then finds lexicon terms at the beginning of words in one
pass.  Terms inside an exception phrase, or its plural, do not count.  The weights found, as a sum
and relative to the length of the text, give a probability.

The lexicon starts from a short list of insults.  Labelled documents add word
beginnings that are frequent in toxic documents and rare in others, and set all
weights.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import Logistic, labelled_sample

# Common English insults and the weight each has before anything is learned.
INSULTS = {"idiot": 3.0, "moron": 3.0, "stupid": 2.0, "scum": 3.0, "loser": 2.0, "pathetic": 2.0, "worthless": 2.0,
           "disgusting": 2.0, "trash": 1.5, "clown": 1.5, "imbecile": 3.0, "dumbass": 4.0, "retard": 4.0, "bastard": 4.0,
           "bitch": 4.0, "asshole": 5.0, "fuck": 4.0, "shit": 3.0, "cunt": 5.0, "vermin": 2.0}

# Harmless phrases that hold such a word.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "trash collection", "clown fish", "clownfish", "circus clown",
              "idiot proof", "pathetic fallacy", "stupidly simple", "shitake", "worthless check")

TOXIC_ROWS, CLEAN_ROWS = 3000, 9000  # most labelled documents learned from
CANDIDATES = 50_000  # most word beginnings compared between the two classes
PREFIX = range(4, 9)  # letters in a learned word beginning
LEAST_DOCUMENTS = 5  # toxic documents that hold a learned term
LEAST_WEIGHT = 3.0  # natural logarithm of how much more frequent it is in toxic documents

# Letters that look like the Latin letter below them.
_LOOK = "авекмнорстухіјѕԁԛԝαβεικνορτυχηω"
_LIKE = "abekmhopctyxijsdqwabeikvoptuxnw"
# Digits and signs written for letters; l, i and 1 are one letter after folding.
_SIGNS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "|": "i", "l": "i"}


class _Folding(dict):
    """Maps each character to one character; worked out when first met."""

    def __missing__(self, code: int) -> str:
        letter = (unicodedata.normalize("NFKD", chr(code)) or " ")[0].lower()[:1]
        at = _LOOK.find(letter)
        letter = _LIKE[at] if at >= 0 else letter
        letter = _SIGNS.get(letter, letter)
        self[code] = letter if letter.isalpha() else " "
        return self[code]


_FOLDING = _Folding()


def fold(text: str) -> str:
    """``text`` folded as above, one character for one, between two spaces."""
    return f" {text.translate(_FOLDING)} "


def _beginnings(text: str) -> set[str]:
    return {word[:n] for word in set(fold(text).split()) for n in PREFIX if len(word) >= n}


def _counted(batches: Iterator[pa.RecordBatch], wanted: frozenset[str] | None) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            found = _beginnings(text or "")
            counts.update(found if wanted is None else found & wanted)
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["term", "n"])


def _learned_terms(sample: DataFrame, toxic: int, clean: int) -> dict[str, float]:
    def counts(target: int, wanted: frozenset[str] | None = None) -> DataFrame:
        return (sample.where(F.col("target") == target).select("text")
                .mapInArrow(lambda x: _counted(x, wanted), "term string, n long").groupBy("term").agg(F.sum("n").alias("n")))

    least = max(LEAST_DOCUMENTS, toxic // 400)
    bad = dict(counts(1).where(F.col("n") >= least).orderBy(F.desc("n"), "term").limit(CANDIDATES).collect())
    good = dict(counts(0, frozenset(bad)).collect())
    weights = {t: math.log((n + 0.5) / (toxic + 1)) - math.log((good.get(t, 0) + 0.5) / (clean + 1)) for t, n in bad.items()}
    chosen: dict[str, float] = {}
    for term in sorted((t for t in weights if weights[t] >= LEAST_WEIGHT), key=lambda t: (-weights[t], len(t), t)):
        if not any(term.startswith(c) or c.startswith(term) for c in chosen):
            chosen[term] = weights[term]
    return chosen


class ToxicityModel:
    """A lexicon with weights, exception phrases and a curve from weights to probability."""

    def __init__(self, lexicon: dict[str, float] = INSULTS, exceptions: tuple[str, ...] = EXCEPTIONS):
        self.lexicon = {fold(term).strip(): weight for term, weight in lexicon.items()}
        # to the end of a word, so that 'trash cannot' is not taken for 'trash can'
        self.exceptions = tuple(fold(phrase + plural) for phrase in exceptions for plural in ("", "s"))
        self.curve: Logistic | None = None

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.lexicon.items():
            found.add_word(f" {term}", (weight, len(term)))
        for phrase in self.exceptions:
            found.add_word(phrase, (0.0, len(phrase) - 1))
        if len(found):
            found.make_automaton()
        return found

    @staticmethod
    def weigh(text: str, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """Logarithms of the weight in the text and of the weight per 100 words."""
        folded = fold(text)
        hits = list(automaton.iter(folded)) if len(automaton) else []
        if not hits:
            return 0.0, 0.0
        spared = [(end - size, end) for end, (weight, size) in hits if not weight]
        total = sum(weight for end, (weight, size) in hits
                    if weight and not any(start <= end - size and end <= stop for start, stop in spared))
        return math.log1p(total), math.log1p(100 * total / (20 + folded.count(" ")))

    def probability(self, weights: np.ndarray) -> np.ndarray:
        if self.curve is None:  # nothing learned: one strong insult in a short text is toxic
            return 1 / (1 + np.exp(4.0 - weights.sum(axis=1)))
        return self.curve.probability(weights)

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; null counts as empty."""

        @F.pandas_udf("double")
        def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            automaton = self.automaton()
            for part in texts:
                weights = [self.weigh(t or "", automaton) for t in part]
                yield pd.Series(self.probability(np.array(weights).reshape(-1, 2)), dtype=float)

        return toxicity(text.cast("string"))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn lexicon and curve from documents (doc_id, text) and labels (doc_id, toxic).

    At most TOXIC_ROWS toxic and CLEAN_ROWS other documents are read.  Without any
    labelled document of either kind the model keeps its first lexicon and curve.
    """
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", (CLEAN_ROWS, TOXIC_ROWS)).persist()
    size = {row.target: row["count"] for row in sample.groupBy("target").count().collect()}
    model = ToxicityModel()
    if len(size) == 2:
        model = ToxicityModel(INSULTS | _learned_terms(sample, size[1], size[0]))

        def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = model.automaton()
            for batch in batches:
                pairs = [model.weigh(t or "", automaton) for t in batch["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["target"], *(pa.array([p[k] for p in pairs], pa.float64()) for k in (0, 1))],
                                                 ["target", "total", "density"])

        rows = sample.select("text", F.col("target").cast("int").alias("target")).mapInArrow(
            weighed, "target int, total double, density double").toPandas()
        model.curve = Logistic(rows[["total", "density"]].to_numpy(), rows["target"].to_numpy())
    sample.unpersist()
    return model
