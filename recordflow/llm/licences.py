"""Licence notices in texts, and what they allow.

One Aho-Corasick pass over the words of a text finds notice phrases and identifier
tags.  Where a tag is found, the expression behind it is read, such as
``GPL-2.0-only WITH Classpath-exception-2.0 OR MIT``, and evaluated with an operator
stack: ``with`` binds closest, then ``and``, then ``or``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrases that name a licence in running text, as lower-case words.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "apache license": "apache",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"

# How much each kind of licence asks of a user: 0 nothing, 1 no use without permission.
DEMANDS = {"cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0, "mit": 0.1, "isc": 0.1, "bsd": 0.1, "apache": 0.1, "cc-by": 0.2,
           "mpl": 0.4, "lgpl": 0.4, "epl": 0.4, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7, "cc-by-nd": 0.8, "cc-by-nc": 0.8,
           "reserved": 1.0}
UNKNOWN = 0.9  # an identifier that is in no table
BINDING = {"or": 1, "and": 2, "with": 3}

_EXPRESSION = re.compile(r"spdx-license-identifier\s*:([^\n]*)", re.IGNORECASE)
_PARTS = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
# Letters of A-Z lowered, other ASCII characters that are no digits or letters blanked.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def licence_label(identifier: str) -> str:
    """The kind of licence an identifier names, such as gpl for GPL-3.0-or-later."""
    name = identifier.lower()
    known = [label for label in DEMANDS if name == label or name.startswith((label + "-", label + "+"))]
    return max(known, key=len, default=name)


def evaluate(expression: str) -> tuple[float, list[str]]:
    """Demand (0 to 1) of a licence expression, and the labels in it.

    ``or`` leaves the choice, so the smaller demand holds; with ``and`` the larger
    does.  An exception after ``with`` takes a third off.  Missing operands and
    unbalanced parentheses are passed over; text behind a complete expression is
    ignored; an empty expression is unknown.
    """
    values: list[float] = []
    waiting: list[str] = []
    labels: list[str] = []

    def apply(operator: str) -> None:
        if len(values) >= 2:
            right, left = values.pop(), values.pop()
            values.append({"or": min(left, right), "and": max(left, right), "with": left * 2 / 3}[operator])

    operand = True  # whether one comes next
    for part in _PARTS.findall(expression):
        word = part.lower()
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            waiting and waiting.pop()
        elif word in BINDING:
            while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand = True
        elif not operand:
            break
        else:
            operand = False
            if waiting and waiting[-1] == "with":
                values.append(0.0)  # the exception's name adds no demand
                continue
            label = licence_label(part)
            labels.append(label)
            values.append(DEMANDS.get(label, UNKNOWN))
    while waiting:
        operator = waiting.pop()
        if operator != "(":
            apply(operator)
    return (values[-1] if values else UNKNOWN), labels


def _automaton(phrases: dict[str, str], notices: dict[str, str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*phrases, *notices, TAG}:
        # words are kept as bytes, one Latin-1 character for each
        found.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
    found.make_automaton()
    return found


def _scan(text: str, automaton: ahocorasick.Automaton, phrases: dict[str, str], notices: dict[str, str]) -> tuple:
    words = text.encode("utf-8", "replace").translate(_WORDS).split()
    plain = f" {b' '.join(words).decode('latin-1')} "
    starts: list[int] = []
    base: set[str] = set()
    labels: set[str] = set()
    expressions: list[str] = []
    counted = before = 0
    for end, phrase in automaton.iter(plain):
        before += plain.count(" ", counted, end)  # words up to the end of the phrase
        counted = end
        if phrase in phrases:
            starts.append(before - phrase.count(" ") - 1)
            base.add(phrases[phrase])
        if phrase in notices:
            labels.add(notices[phrase])
        if phrase == TAG and not expressions:
            expressions = [x.strip() for x in _EXPRESSION.findall(text)]
    demand = max((DEMANDS.get(label, UNKNOWN) for label in base | labels), default=0.0)
    for expression in expressions:
        value, named = evaluate(expression)
        demand = max(demand, value)
        labels.update(named)
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            sorted(base), sorted(base | labels), expressions, demand)


_FIELDS = ["n_words", "n_places", "first_word", "last_word", "phrase_labels", "labels", "expressions", "demand"]


def licence_notices(text: Column, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> Column:
    """Scan a text for licences.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowered.
    Returns a struct: ``n_words``; ``n_places``, ``first_word`` and ``last_word``, the
    number of places where one of ``phrases`` stands and the first and last of them
    (words from 0; null without any); ``phrase_labels``, what these places name;
    ``labels``, what all evidence names; ``expressions`` behind identifier tags; and
    ``demand``, what the licences together ask of a user (0 to 1, 0 without any).  A
    null text is empty.
    """

    @F.pandas_udf("n_words long, n_places long, first_word long, last_word long, phrase_labels array<string>, "
                  "labels array<string>, expressions array<string>, demand double")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(phrases, notices)
        for part in texts:
            found = pd.DataFrame([_scan(t or "", automaton, phrases, notices) for t in part], columns=_FIELDS)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text.cast("string"))
