"""Vectorised words, word hashes and shingles of one text.

Texts are handled as UTF-8 bytes.  A word is a run of bytes that are not
separators, which for ASCII separators equals a run of characters.  Word hashes
are 64-bit polynomials computed for all words of a text at once, so no Python
code runs per word.
"""

from __future__ import annotations

import numpy as np

SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"
BLOCK = 1 << 20  # bytes hashed at once; longer texts go block by block

_BASE = np.uint64(0x9E3779B97F4A7C55)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def word_table(separators: bytes = SPACE) -> np.ndarray:
    """For each byte value, whether it belongs to words."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


def lower_ascii(data: bytes) -> bytes:
    """``data`` with A to Z in lower case and every other byte as it is."""
    return data.translate(_LOWER)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    values = values ^ (values >> np.uint64(31))
    values = values * _MIX
    return values ^ (values >> np.uint64(29))


def _power(name: str, base: np.uint64, size: int) -> np.ndarray:
    if len(_powers[name]) < size:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers[name]


def _hash_block(data: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = is_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data))[: len(data)], out=total[1:])
    return starts, mix((total[ends] - total[starts]) * _power("down", _INVERSE, len(data))[starts])


def located_words(data: bytes, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and 64-bit hash of each word of ``data``, in order."""
    values = np.frombuffer(data, np.uint8)
    if len(values) <= BLOCK:
        return _hash_block(values, is_word)
    parts, at = [], 0
    while at < len(values):
        end = min(at + BLOCK, len(values))
        while end < len(values):  # move the cut to the next separator
            ahead = np.flatnonzero(~is_word[values[end : end + BLOCK]])
            if len(ahead):
                end += int(ahead[0])
                break
            end = min(end + BLOCK, len(values))
        starts, hashes = _hash_block(values[at:end], is_word)
        parts.append((starts + at, hashes))
        at = end
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def word_hashes(data: bytes, is_word: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each word of ``data``, in order."""
    return located_words(data, is_word)[1]


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words; none if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:count].copy()
    for step in range(1, size):
        out = mix(out * _BASE + hashes[step : step + count])
    return out


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The distinct word runs of ``size`` words, sorted; a shorter text is one run."""
    if not len(hashes):
        return np.empty(0, np.uint64)
    return np.unique(windows(hashes, min(size, len(hashes))))
