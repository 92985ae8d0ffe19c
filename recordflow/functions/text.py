"""Text expressions with exact, documented edge behaviour.

Spark's obvious functions often differ from what a delimited-record job needs
(``split`` keeps trailing empty fields, ``trim`` keeps tabs, ``decode`` fails on
bad bytes).  Each helper below returns a Column built only from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: the set stripped from both ends of a
# record cell (space, tab, carriage return, newline and other controls).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# A run of these characters right after or right before a comma.
BESIDE_COMMA = r"(?=[\x00-\x20])(?:(?<=,)[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++(?=,))"

# An optionally signed plain decimal number, the only salary text that counts.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def decode_utf8(binary: Column) -> Column:
    """Bytes to text; each invalid UTF-8 byte becomes U+FFFD instead of failing."""
    return F.make_valid_utf8(binary.cast("string"))


def drop_one_trailing_cr(text: Column) -> Column:
    """Remove exactly one carriage return at the end of a line, if present."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def split_limit(text: Column, limit: int) -> Column:
    """Split at every comma into at most ``limit`` fields; the last keeps the rest.

    Trailing empty fields are kept and quotes mean nothing.
    """
    return F.split(text, ",", limit)


def comma_fields(text: Column) -> Column:
    """Number of comma-separated fields (commas + 1), without building an array."""
    return (F.length(text) - F.length(F.replace(text, F.lit(","), F.lit(""))) + 1).cast("int")


def field_or_empty(fields: Column, position: int) -> Column:
    """The field at a 0-based position, or '' when the array is shorter."""
    return F.coalesce(F.get(fields, position), F.lit(""))


def strip_fields(text: Column) -> Column:
    """Strip characters up to U+0020 from both ends of every comma-separated field.

    One regular-expression pass removes them beside each comma and a final
    strip handles the two ends, so the fields split from the result are
    already trimmed; inner characters and U+00A0 are kept.  Only runs of such
    characters match, each tried once from its start: most texts have few, but
    dozens of commas.
    """
    return strip_control(F.regexp_replace(text, BESIDE_COMMA, ""))


def strip_control(text: Column) -> Column:
    """Strip characters up to U+0020 from both ends (not U+00A0)."""
    return F.btrim(text, F.lit(CONTROL_AND_SPACE))


def join_key(parts: list[Column], sep: str = "-") -> Column:
    """Join key parts with ``sep``; any null part makes the whole key null."""
    pieces: list[Column] = []
    for index, part in enumerate(parts):
        if index:
            pieces.append(F.lit(sep))
        pieces.append(part)
    return F.concat(*pieces)


def money_amount(text: Column) -> Column:
    """Salary text to decimal(18,2).

    Each '$' becomes a space, the result is trimmed, and only an optionally
    signed plain decimal number is read; anything else ('N/A', '', '- 12.50',
    '1,200.00') gives null.
    """
    cleaned = F.trim(F.regexp_replace(text, r"\$", " "))
    return F.when(cleaned.rlike(PLAIN_DECIMAL), cleaned.try_cast("decimal(18,2)"))
