"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(words: int, seed: int, letters: str = "abcdefghij") -> str:
    """``words`` invented words; equal arguments give equal text."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


ODD_TEXTS = [None, "", "   \n\t ", "one", "two words", "a\x1cb  c \n\n d", "x" * 70_000, "naïve café 日本語   ½", "<|endoftext|> text",
             "same row", "same row"]


def odd_documents(spark):
    """Null, empty, blank, long and repeated texts; null and repeated ids."""
    rows = [(k, t, None, None, None) for k, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", "en", "s", 5), (3, "one", "en", "s", -1), (3, "one", "en", "s", -1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def with_clashing_columns(docs):
    """``docs`` with extra columns named like those that operators make or use inside."""
    names = ("row", "score", "target", "length", "offset", "kept", "block", "tokens", "total", "of", "vector", "rank", "a.b")
    return docs.selectExpr("*", *(f"'mine' as `{n}`" for n in names))
