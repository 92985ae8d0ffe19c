"""Stored call records, and the tables that follow from them.

``ROOT/records`` holds every parsed message: its position, its row key or the reason why
it has none, its cells, and the raw payload of a failed one.  A batch job or the streaming
ingest (:mod:`recordflow.streaming.ingest`) writes them, and only ever adds to them.

All else follows from the records.  The keyed table is the last write per row key, chosen by
(topic, partition, offset), so neither batch boundaries nor late redeliveries can change
it.  The quarantine and the offset audits count each message once however often it was
delivered.  :func:`write_tables` saves all four as they stand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import keyed, offsets
from recordflow.operators import records as rec
from recordflow.operators.layout import Layout

RECORDS_SCHEMA = (
    "topic string, partition int, offset long, value binary, row_key string, reason string, cells array<string>"
)


def parsed(messages: DataFrame, layout: Layout) -> DataFrame:
    """Messages, batch or streaming, as they are stored."""
    return rec.keyed_records(messages, layout, with_payload=True)


def write_records(messages: DataFrame, layout: Layout, root: str) -> None:
    """Parse a batch of messages and add them to the records at ``root``.

    A bad message never stops the batch; it is stored with its reason and payload.
    Adding the same messages again changes none of the tables.
    """
    parsed(messages, layout).write.mode("append").parquet(f"{root}/records")


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """All stored records.  Of a stream's files only those of finished micro-batches are read."""
    return spark.read.schema(RECORDS_SCHEMA).parquet(f"{root}/records")


def outcomes(records: DataFrame) -> DataFrame:
    """One-offset range and success flag of each message."""
    return offsets.distinct_outcomes(rec.record_outcomes(records))


def quarantine(records: DataFrame) -> DataFrame:
    """Messages that could not be keyed, each once, with reason and raw payload."""
    return rec.failed_records(records).dropDuplicates(rec.MESSAGE_ID)


def write_tables(records: DataFrame, target: str) -> None:
    """Write the keyed table (``rows``), the quarantine (``failed``), the commit positions
    (``commits``) and the offset ranges (``ranges``) into the new folder ``target``."""
    found = outcomes(records)
    for name, table in {
        "rows": keyed.latest_rows(records),
        "failed": quarantine(records),
        "commits": offsets.commit_offsets(found),
        "ranges": offsets.offset_ranges(found),
    }.items():
        table.write.parquet(f"{target}/{name}")


def read_table(spark: SparkSession, target: str, layout: Layout) -> DataFrame:
    """The written keyed table as users see it: row_key and the layout cells."""
    return keyed.table_rows(spark.read.parquet(f"{target}/rows"), layout)


def upsert(rows: DataFrame, messages: DataFrame, layout: Layout, target: str) -> None:
    """Merge newly arrived messages into the keyed table ``rows`` and write it to ``target``.

    ``rows`` is what :func:`write_tables` or an earlier merge wrote.  Whole rows are replaced
    by the last write and untouched rows stay.  Merging the same messages again changes nothing.
    """
    new = keyed.latest_rows(rec.keyed_records(messages, layout))
    keyed.latest_rows(rows.unionByName(new)).write.parquet(f"{target}/rows")


def reconcile(records: DataFrame, target: str, messages: DataFrame) -> dict[str, int]:
    """Check that no message was lost: those accepted into ``records`` and those in the
    quarantine at ``target`` add up to the distinct ``messages``.

    Returns the counts; raises ``ValueError`` when they disagree.
    """
    counts = {
        "messages": messages.select(*rec.MESSAGE_ID).distinct().count(),
        "accepted": keyed.accepted(records).select(*rec.MESSAGE_ID).distinct().count(),
        "failed": records.sparkSession.read.parquet(f"{target}/failed").count(),
    }
    if counts["messages"] != counts["accepted"] + counts["failed"]:
        raise ValueError(f"tables at {target} do not reconcile with their input: {counts}")
    return counts
