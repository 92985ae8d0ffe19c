"""Call-record jobs over ``cdr_messages`` and ``cdr_layout``.

``cdr_messages`` holds the message envelope (topic, partition, offset,
timestamp, key, value).  Rows with equal (topic, partition, offset) are
redelivered copies of one message.  Jobs that must persist their output
(the keyed table, the quarantine and the audit tables) write under a fresh
folder in the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import exports, keyed, offsets, subscribers, traffic
from recordflow.operators import records as rec
from recordflow.operators.layout import Layout, layout_from_table
from recordflow.sinks import keyed_table
from recordflow.sinks.publish import publish
from recordflow.sources import read_table
from recordflow.workspace import run_dir

UPSERT_CUTOFF = EXPORT_CUTOFF = dt.datetime(2026, 3, 16, 0, 0, 0)


def layout(spark: SparkSession, folder: str) -> Layout:
    """The record layout, checked: 47 distinct names and key positions inside it."""
    return layout_from_table(read_table(spark, folder, "cdr_layout"))


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored message envelopes, redelivered copies included."""
    return read_table(spark, folder, "cdr_messages")


def distinct(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message: copies at the same (topic, partition, offset) collapse."""
    return rec.distinct_messages(messages(spark, folder))


def decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as text (bad bytes replaced), untrimmed."""
    return rec.decode_records(distinct(spark, folder))


def parse(spark: SparkSession, folder: str) -> DataFrame:
    """The 47 named, trimmed cells of every message with a payload."""
    return rec.parse_records(distinct(spark, folder), layout(spark, folder))


def _keyed(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Each message keyed once.  Copies collapse after parsing, so payloads are not moved."""
    records = rec.keyed_records(messages(spark, folder), layout(spark, folder), with_cells=False, **options)
    return records.dropDuplicates(rec.MESSAGE_ID)


def row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's row key, or the reason it has none."""
    return _keyed(spark, folder).select(*rec.MESSAGE_ID, "row_key", "reason")


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's one-offset range and success flag."""
    return rec.record_outcomes(_keyed(spark, folder))


def _outcomes_any_copy(spark: SparkSession, folder: str) -> DataFrame:
    """Outcomes without moving payloads: parse every row, then collapse copies
    on the small (topic, partition, offset, ok) rows only."""
    keyed_msgs = rec.keyed_records(messages(spark, folder), layout(spark, folder), with_cells=False)
    return offsets.distinct_outcomes(rec.record_outcomes(keyed_msgs))


def failed(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine table: failed messages with reason and raw payload, written then read."""
    records = rec.keyed_records(messages(spark, folder), layout(spark, folder), with_cells=False, with_payload=True)
    target = run_dir(spark, "failed_records")
    rec.failed_records(records).dropDuplicates(rec.MESSAGE_ID).write.parquet(target)
    return spark.read.parquet(target)


def commit_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Commit position per topic partition, saved as an audit table and read back."""
    target = run_dir(spark, "commit_offsets")
    offsets.commit_offsets(_outcomes_any_copy(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


def offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range and message count per topic partition, saved and read back."""
    target = run_dir(spark, "offset_ranges")
    ranges = offsets.offset_ranges(offsets.distinct_outcomes(
        messages(spark, folder).select(
            "topic", "partition", F.col("offset").alias("from_offset"),
            (F.col("offset") + 1).alias("until_offset"))))
    ranges.write.parquet(target)
    return spark.read.parquet(target)


def partition_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: counts, offset range, commit position, first failure, lag."""
    return offsets.partition_audit(_outcomes_any_copy(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Messages delivered more than once at the same topic, partition and offset."""
    return offsets.duplicate_deliveries(messages(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of missing offsets between consecutive messages of each topic partition."""
    return offsets.offset_gaps(messages(spark, folder))


def cells(spark: SparkSession, folder: str) -> DataFrame:
    """One family/qualifier/value cell per layout column of every accepted message."""
    lay = layout(spark, folder)
    return rec.to_cells(rec.keyed_records(distinct(spark, folder), lay), lay)


def latest_rows(spark: SparkSession, folder: str, names: list[str] | None = None) -> tuple[DataFrame, Layout]:
    """The last accepted write per row key, and the layout of its cells.

    With ``names`` only those cells are moved and kept, in this order.
    """
    lay = layout(spark, folder)
    records = rec.keyed_records(messages(spark, folder), lay)
    if names is not None:
        records = records.withColumn("cells", F.array(*[F.col("cells")[lay.columns.index(n)] for n in names]))
        lay = replace(lay, columns=tuple(names), key_positions=(0,))
    return keyed.latest_rows(records, lay), lay


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load all messages as one batch into a new keyed table with its
    quarantine and audit tables; return the keyed table."""
    lay = layout(spark, folder)
    root = run_dir(spark, "cdr_table")
    keyed_table.write_records(messages(spark, folder), lay, root)
    records = keyed_table.read_records(spark, root)
    keyed_table.write_tables(records, root)
    keyed_table.reconcile(records, root, messages(spark, folder))
    return keyed_table.read_table(spark, root, lay)


def _arrived_before(cutoff: dt.datetime) -> Column:
    # both sides without zone, so the session's time zone does not move the cutoff
    return F.col("timestamp").cast("timestamp_ntz") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def upsert_after_cutoff(spark: SparkSession, folder: str, cutoff: dt.datetime = UPSERT_CUTOFF) -> DataFrame:
    """Build the keyed table from messages before ``cutoff``, then merge the rest.

    The merge replaces whole rows by last write and keeps untouched rows;
    the result equals one ingest of all messages, and merging the same
    messages again changes nothing.
    """
    lay = layout(spark, folder)
    root = run_dir(spark, "cdr_upsert")
    all_messages = messages(spark, folder)
    before = _arrived_before(cutoff)
    later = F.coalesce(~before, F.lit(True))
    keyed.latest_rows(rec.keyed_records(all_messages.filter(before), lay)).write.parquet(f"{root}/before/rows")
    keyed_table.upsert(spark.read.parquet(f"{root}/before/rows"), all_messages.filter(later), lay, f"{root}/after")
    return keyed_table.read_table(spark, f"{root}/after", lay)


def row_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted write numbered per row key, oldest first, with the current one flagged."""
    return keyed.row_versions(_keyed(spark, folder))


def top_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 row keys written most often, to expose skew."""
    return keyed.top_keys(_keyed(spark, folder), 20)


def fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per layout column, the share of current keyed rows with a non-empty cell."""
    latest, lay = latest_rows(spark, folder)
    return keyed.fill_rates(latest, lay)


def distinct_keys_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accepted row keys per topic."""
    records = rec.keyed_records(messages(spark, folder), layout(spark, folder), with_cells=False)
    return keyed.distinct_keys_approx(records)


def blanked_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cells the current row has empty although an earlier write of the key filled them."""
    lay = layout(spark, folder)
    return keyed.blanked_cells(rec.keyed_records(messages(spark, folder), lay), lay)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: accepted messages produced more than a day after the call started."""
    lay = layout(spark, folder)
    records = rec.keyed_records(distinct(spark, folder), lay, extra=["timestamp"])
    return rec.late_arrivals(records, lay, "event_start_date", "event_start_time")


def subscriber_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per subscriber number: accepted messages, distinct row keys and topics."""
    lay = layout(spark, folder)
    return keyed.subscriber_load(rec.keyed_records(distinct(spark, folder), lay), lay, lay.columns[0])


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys built from different key fields (the separator is not escaped)."""
    return keyed.key_collisions(_keyed(spark, folder, with_key_parts=True))


def daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Events and seconds per subscriber, day and event type; corrected calls count once."""
    return traffic.daily_usage(*latest_rows(spark, folder, traffic.USAGE_CELLS))


def peak_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Most voice calls in progress at once per switching centre, and when."""
    return traffic.peak_calls(*latest_rows(spark, folder, traffic.CALL_CELLS))


def subscriber_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per subscriber, to choose audiences for campaigns."""
    return subscribers.profiles(*latest_rows(spark, folder, subscribers.PROFILE_CELLS))


def area_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Movements of subscribers between location areas, for network planning."""
    target = run_dir(spark, "area_movements")
    subscribers.seen(*latest_rows(spark, folder, subscribers.MOVEMENT_CELLS)).write.parquet(target)
    return subscribers.area_movements(spark.read.parquet(target))


def change_export(spark: SparkSession, folder: str, cutoff: dt.datetime = EXPORT_CUTOFF) -> DataFrame:
    """Keyed rows that are new or changed since the export at ``cutoff``, written as a table
    and read back."""
    lay, target = layout(spark, folder), run_dir(spark, "cdr_change_export")
    records = rec.keyed_records(messages(spark, folder), lay, extra=["timestamp"])
    exports.changed_rows(records, lay, _arrived_before(cutoff)).write.parquet(target)
    return spark.read.parquet(target)


def masked_export(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """All keyed rows with phone, SIM and device numbers as tokens, written as a table and
    read back.

    The same ``secret`` gives the same tokens in later exports.  Without one a new secret is
    drawn and forgotten, so tokens link the rows of this export only.
    """
    target = run_dir(spark, "cdr_masked_export")
    exports.masked_rows(*latest_rows(spark, folder), secret or secrets.token_bytes(32)).write.parquet(target)
    return spark.read.parquet(target)


def row_payloads(spark: SparkSession, folder: str, send: Callable[[list[str]], None] | None = None) -> DataFrame:
    """REST gateway JSON payload of every current keyed row.

    With ``send`` the rows, reduced to the last write per key, are stored and their
    payloads delivered in chunks before they are returned.
    """
    latest, lay = latest_rows(spark, folder)
    if send is not None:
        target = run_dir(spark, "row_payloads")
        latest.write.parquet(target)
        latest = spark.read.parquet(target)
        publish(latest, lay, send)
    return keyed.row_payloads(latest.select("row_key", "cells"), lay)


# Expected-result SQL (DuckDB) over the views cdr_messages and cdr_layout.  A
# message is accepted when it has a payload holding at least 12 fields once
# trailing empty fields are dropped; the byte-escaping text cast of DuckDB
# keeps every comma, so the field count is exact.
_OUTCOMES_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       value IS NOT NULL AND len(string_split(rtrim(CAST(value AS VARCHAR), ','), ',')) >= 12 AS ok
FROM cdr_messages
"""

COMMIT_OFFSETS_SQL = f"""
WITH m AS ({_OUTCOMES_SQL})
SELECT topic, "partition",
       max(CASE WHEN ok THEN "offset" + 1 END) AS commit_position,
       min(CASE WHEN NOT ok THEN "offset" END) AS first_failed_offset
FROM m GROUP BY 1, 2
"""

OFFSET_RANGES_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM cdr_messages)
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS messages
FROM d GROUP BY 1, 2
"""

PARTITION_AUDIT_SQL = f"""
WITH m AS ({_OUTCOMES_SQL}), a AS (
  SELECT topic, "partition", count(*) AS messages,
         count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS failed,
         min("offset") AS from_offset, max("offset") + 1 AS until_offset,
         max(CASE WHEN ok THEN "offset" + 1 END) AS commit_position,
         min(CASE WHEN NOT ok THEN "offset" END) AS first_failed_offset
  FROM m GROUP BY 1, 2
)
SELECT *, until_offset - commit_position AS lag FROM a
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM cdr_messages GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

OFFSET_GAPS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset" FROM cdr_messages),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM d)
SELECT topic, "partition", prev + 1 AS gap_from, "offset" AS gap_until, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""
