"""Token ids of texts, by the tokenizers library."""

from __future__ import annotations

import json
import sys
import types
from array import array
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer

ID_BYTES = 4
REMEMBERED = 300_000  # words in each of two generations an encoder keeps, about 100 MB in all
FLUSH_BYTES = 4 << 20



def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Bytes that print as themselves in Latin-1 keep their code; the others follow
    from code point 256 on.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printed]
    return {b: b for b in printed} | {b: 256 + n for n, b in enumerate(rest)}


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, small enough to travel with each task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class _Unclear(Exception):
    """A word holds white space, so it may not stand alone."""


class _Ids(dict):
    """Ids of words by word; a new word is encoded when first asked for.

    A word stands for itself with one space in front, or without if it begins with
    a line break.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, byte_letters()
        self.older: dict[str, bytes] = {}
        self.marks = {mark: self.whole(mark) for mark in ".,;:!?\n"}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters_only(self, word: str) -> bytes:
        """Ids of letters with at most one space in front: one piece for the tokenizer,
        so its model can take them as they are."""
        spelled = word.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()

    def plain(self, word: str) -> bytes:
        return self.letters_only(word) if word.isalpha() else self.whole(word)

    def trim(self) -> None:
        """Forget words that were not seen since the last time this many were new."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            if word.isalpha():
                ids = self.letters_only(" " + word)
            elif word[-1:] in self.marks and word[:-1].isalpha():
                ids = self[word[:-1]] + self.marks[word[-1]]
            else:
                line = word[:1] == "\n"
                if word[line:].split() != [word[line:]]:
                    raise _Unclear
                ids = self.marks["\n"] + self.plain(word[1:]) if line else self.whole(" " + word)
        self[word] = ids
        return ids


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    A byte-level BPE tokenizer never lets a token span the gap between a word and
    a single space or line break after it.  So texts are encoded word by word, and
    ids of words seen before are taken from memory.  Texts with other white space,
    texts that hold an added token such as <|endoftext|>, and all texts for other
    tokenizers, are encoded as a whole.  An added token in a text becomes its own id.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before = parts.get("pre_tokenizer") or {}
        self.by_word = (parts["model"]["type"] == "BPE" and before.get("type") == "ByteLevel"
                        and before.get("use_regex", True) and not before.get("add_prefix_space")
                        and not parts.get("normalizer"))
        self.added = [token["content"] for token in parts.get("added_tokens") or []]
        self.ids = _Ids(tokenizer)

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.by_word and not any(token in text for token in self.added):
            self.ids.trim()
            first, *words = text.replace("\n", " \n").split(" ")
            try:
                if first.split() == [first]:
                    return self.ids.plain(first) + b"".join(map(self.ids.__getitem__, words))
            except _Unclear:
                pass
        return self.ids.whole(text)


def encoder(definition: str) -> Encoder:
    """The encoder for a tokenizer file's text, kept for later tasks of this process.

    Each task brings its own copy of this module, so the encoder is kept in a module
    that belongs to the process.
    """
    kept = sys.modules.setdefault("recordflow_kept_encoders", types.ModuleType("recordflow_kept_encoders"))
    if getattr(kept, "definition", None) != definition:
        kept.definition, kept.encoder = definition, Encoder(definition)
    return kept.encoder


def flushed(rows: Iterator[tuple], schema: pa.Schema, weigh: int) -> Iterator[pa.RecordBatch]:
    """Batches of ``rows`` with about FLUSH_BYTES in column number ``weigh``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weigh]) + 64
        if size >= FLUSH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
