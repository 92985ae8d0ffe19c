"""Call-record messages: decoding, parsing, keying and cells.

A message is the envelope (topic, partition, offset, ...) and a payload of
comma-separated fields in layout order.  The payload is decoded as UTF-8
(bad bytes become U+FFFD), split at every comma with trailing empty fields
dropped (quotes mean nothing), and:

- each cell is its field stripped of characters up to U+0020, or '' when the
  field is absent; fields past the layout are ignored;
- the row key joins the untrimmed key fields with '-'; a null payload fails
  with ``null_payload`` and a payload too short to hold every key field fails
  with ``missing_key_field``.

All steps are built-in column expressions, so the same functions serve a
batch DataFrame and a streaming micro-batch.

Cells travel as one ``cells`` array (exactly one entry per layout column)
through parsing, aggregation, joins and storage, and become named columns
only where a result is shown (:func:`named_cells`).  One array expression per
row keeps the generated code small enough for the JVM to compile, where 47
separate cell expressions would not be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions import (
    decode_utf8,
    field_or_empty,
    join_key,
    strip_control,
    strip_fields,
)
from recordflow.operators.layout import Layout

MESSAGE_ID = ["topic", "partition", "offset"]
NULL_PAYLOAD = "null_payload"
MISSING_KEY_FIELD = "missing_key_field"


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): redelivered copies collapse."""
    return messages.dropDuplicates(MESSAGE_ID)


def decode_records(messages: DataFrame) -> DataFrame:
    """topic, partition, offset and the payload as text; nothing is trimmed."""
    return messages.select(*MESSAGE_ID, decode_utf8(F.col("value")).alias("payload"))


def _trimmed_payload(value: Column) -> Column:
    """Decoded payload without trailing commas."""
    return F.rtrim(decode_utf8(value), F.lit(","))


def _reason(count: Column, layout: Layout) -> Column:
    return F.when(count.isNull(), F.lit(NULL_PAYLOAD)).when(count < layout.min_fields, F.lit(MISSING_KEY_FIELD))


def _row_key(fields: Column, count: Column, layout: Layout, sep: str = "-", trim: bool = False) -> Column:
    # The key is built only when every key field exists; reading the parts as
    # non-null lets the optimizer see that the key is null exactly when the
    # count is short, so null checks on it never repeat the split.
    parts = [field_or_empty(fields, position) for position in layout.key_positions]
    key = join_key(parts, sep)
    return F.when(count >= layout.min_fields, strip_control(key) if trim else key)


def cells_array(payload: Column, layout: Layout) -> Column:
    """The layout's cells as one array from a payload without trailing commas:
    fields stripped of characters up to U+0020, padded with '' to the layout
    width, extra fields dropped.  Built from generated-code expressions only."""
    width = len(layout.columns)
    padded = F.concat(strip_fields(payload), F.lit("," * (width - 1)))
    return F.slice(F.split(padded, ",", width + 1), 1, width)


def named_cells(df: DataFrame, layout: Layout, cells: str = "cells") -> DataFrame:
    """Replace the ``cells`` array by one named column per layout field."""
    others = [c for c in df.columns if c != cells]
    return df.select(*others, *[F.col(cells)[i].alias(name) for i, name in enumerate(layout.columns)])


def keyed_records(
    messages: DataFrame,
    layout: Layout,
    with_cells: bool = True,
    with_payload: bool = False,
    extra: list[str] | None = None,
    key_sep: str = "-",
    key_trim: bool = False,
    with_key_parts: bool = False,
) -> DataFrame:
    """Parse and key every message.

    Output: topic, partition, offset, [``extra``], [value], row_key, reason
    and, with ``with_cells``, the ``cells`` array (see :func:`named_cells`).
    ``row_key`` is null exactly when ``reason`` is set.  The payload is
    decoded once: the key fields and the cells are computed in their own
    projection and the key refers to it.  Acceptance depends only on whether
    the last key field is there, so filtering on ``reason`` (pushed below the
    projections by the optimizer) never repeats the split of a whole payload.

    Key parts are joined untrimmed with ``key_sep``; ``key_trim`` strips the
    joined key (``key_sep="_", key_trim=True`` gives the underscore form).
    ``with_key_parts`` adds the parts themselves as the array ``key_parts``.
    ``with_payload`` adds the raw payload as ``value``, for failed messages only.
    """
    carry = [*MESSAGE_ID, *(extra or []), *(["value"] if with_payload else [])]
    trimmed = messages.select(*carry, _trimmed_payload(F.col("value")).alias("_t"))
    split = trimmed.select(
        *carry,
        F.split(F.col("_t"), ",", layout.min_fields + 1).alias("_fields"),  # the key fields, and the rest as one
        *([cells_array(F.col("_t"), layout).alias("_cells")] if with_cells else []),
    )
    fields, count = F.col("_fields"), F.array_size("_fields")
    cells = [F.col("_cells")] if with_cells else []
    return split.select(
        *[F.when(_reason(count, layout).isNotNull(), F.col(c)).alias(c) if c == "value" else F.col(c) for c in carry],
        _row_key(fields, count, layout, key_sep, key_trim).alias("row_key"),
        _reason(count, layout).alias("reason"),
        *[c.alias("cells") for c in cells],
        *([F.array(*[field_or_empty(fields, p) for p in layout.key_positions]).alias("key_parts")]
          if with_key_parts else []),
    )


def parse_records(messages: DataFrame, layout: Layout) -> DataFrame:
    """The named, trimmed layout fields of every message with a payload."""
    present = messages.filter(F.col("value").isNotNull())
    cells = cells_array(_trimmed_payload(F.col("value")), layout).alias("cells")
    return named_cells(present.select(*MESSAGE_ID, cells), layout)


def row_keys(messages: DataFrame, layout: Layout, sep: str = "-", trim: bool = False) -> DataFrame:
    """topic, partition, offset, row_key and the failure reason."""
    keyed = keyed_records(messages, layout, with_cells=False, key_sep=sep, key_trim=trim)
    return keyed.select(*MESSAGE_ID, "row_key", "reason")


def record_outcomes(records: DataFrame) -> DataFrame:
    """Each message's one-offset range [offset, offset + 1) and success flag."""
    return records.select(
        "topic",
        "partition",
        F.col("offset").alias("from_offset"),
        (F.col("offset") + 1).alias("until_offset"),
        F.col("reason").isNull().alias("ok"),
    )


def failed_records(records: DataFrame) -> DataFrame:
    """Messages that could not be keyed: reason and raw payload bytes.

    ``records`` must carry ``value`` (see ``keyed_records(with_payload=True)``).
    """
    return records.filter(F.col("reason").isNotNull()).select(
        *MESSAGE_ID, "reason", F.col("value").alias("payload")
    )


def to_cells(records: DataFrame, layout: Layout) -> DataFrame:
    """One (family, qualifier, value) cell per layout column of each accepted record."""
    accepted = records.filter(F.col("reason").isNull())
    names = F.array(*[F.lit(c) for c in layout.columns])
    long = accepted.select(*MESSAGE_ID, "row_key", F.posexplode("cells").alias("_pos", "value"))
    return long.select(
        *MESSAGE_ID, "row_key", F.lit(layout.family).alias("family"),
        F.element_at(names, F.col("_pos") + 1).alias("qualifier"), "value",
    )


def late_arrivals(
    records: DataFrame, layout: Layout, start_date: str, start_time: str, late_after_hours: float = 24.0
) -> DataFrame:
    """Per topic partition: accepted messages, those produced more than
    ``late_after_hours`` after the call started, and the longest delay.

    ``records`` carries the message ``timestamp`` and the cells; ``start_date``
    (yyyyMMdd) and ``start_time`` (HHmmss) name layout columns.  A call whose
    start does not parse has no known delay and is not counted late.
    """
    date = F.col("cells")[layout.columns.index(start_date)]
    time = F.col("cells")[layout.columns.index(start_time)]
    # Both times are wall-clock times without zone, so no time-zone shift enters the delay.
    started = F.try_to_timestamp(F.concat(date, time), F.lit("yyyyMMddHHmmss"))
    delay_hours = F.timestamp_diff("MICROSECOND", started.cast("timestamp_ntz"), F.col("timestamp")) / 3.6e9
    accepted = records.filter(F.col("reason").isNull()).select("topic", "partition", delay_hours.alias("_delay"))
    return accepted.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.count_if(F.col("_delay") > late_after_hours).alias("late"),
        F.max("_delay").alias("max_delay_hours"),
    )
