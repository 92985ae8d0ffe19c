"""What lines of text are made of, counted for all lines of a text at once."""

from __future__ import annotations

import numpy as np

from .words import SPACE, located_words, windows, word_table

SYMBOLS = b"#*$%&|<>~^=+/\\{}[]@_`"

_UPPER, _DIGIT, _SYMBOL, _SHOUT, _MARK, _BLANK, _OTHER = range(7)
_KIND = np.full(256, _OTHER, np.int64)
_KIND[65:91] = _UPPER
_KIND[48:58] = _DIGIT
_KIND[list(SYMBOLS)] = _SYMBOL
_KIND[list(b"!?")] = _SHOUT
_KIND[list(b".,;:'\"()-")] = _MARK
_KIND[list(SPACE)] = _BLANK
_IS_WORD = word_table(SPACE)

FEATURES = 11
BLOCK = 1 << 18  # bytes counted at once


def repeated_words(hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Whether each word lies in a run of ``size`` words that occurs at least twice."""
    runs = windows(hashes, size)
    if not len(runs):
        return np.zeros(len(hashes), bool)
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    twice = count[which] > 1
    inside = np.zeros(len(hashes), bool)
    for step in range(size):
        inside[step : step + len(runs)] |= twice
    return inside


def repeated_lines(lines: list[str]) -> np.ndarray:
    """Whether each line holds a word and equals an earlier line."""
    seen: set[str] = set()
    out = np.zeros(len(lines), bool)
    for at, line in enumerate(lines):
        if line in seen:
            out[at] = bool(line.strip("\t\n\x0b\x0c\r "))
        seen.add(line)
    return out


def line_features(text: str) -> tuple[np.ndarray, np.ndarray, dict[str, int]]:
    """Features of each line, bytes in each line, and counts for the whole text.

    The counts are ``n_words``, ``n_repeat_words`` and ``n_dup_lines``.
    """
    data = text.encode("utf-8", "replace")
    values = np.frombuffer(data, np.uint8)
    lines = text.split("\n")
    line = np.cumsum(values == 10) if len(lines) > 1 else np.zeros(len(values), np.int64)
    kinds = np.zeros((len(lines), 7))
    for at in range(0, len(values), BLOCK):
        part = line[at : at + BLOCK]
        low, high = int(part[0]), int(part[-1]) + 1
        kinds[low:high] += np.bincount(_KIND[values[at : at + BLOCK]] + 7 * (part - low), minlength=7 * (high - low)).reshape(-1, 7)
    starts, hashes = located_words(data, _IS_WORD)
    repeated, again = repeated_words(hashes), repeated_lines(lines)
    words = np.bincount(line[starts], minlength=len(lines))
    size = kinds.sum(axis=1)
    seen = np.maximum(size - kinds[:, _BLANK], 1)
    share = kinds / seen[:, None]
    letters = np.maximum(kinds[:, _OTHER] + kinds[:, _UPPER], 1)
    out = np.column_stack([
        share[:, _UPPER], kinds[:, _UPPER] > 0.5 * letters, share[:, _DIGIT], share[:, _SYMBOL], share[:, _SYMBOL] > 0.05,
        share[:, _SHOUT], share[:, _MARK], share[:, _BLANK], np.log1p(size) / 8, again,
        np.bincount(line[starts], repeated, len(lines)) / np.maximum(words, 1),
    ])
    return out, size, {"n_words": len(hashes), "n_repeat_words": int(repeated.sum()), "n_dup_lines": int(again.sum())}
