"""Ingest of call-record streams into stored records.

Messages are parsed, keyed and appended by Spark's own Parquet sink.  Its commit log and
the query's checkpoint make every micro-batch count exactly once: one that is cut off is
written again after a restart, and one that was finished is not.  A write error fails
the micro-batch and the query; bad messages never do.

Readers of the records, such as delivery and live traffic, are streams of their own with
their own progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators.layout import Layout
from recordflow.sinks import keyed_table

DEFAULT_TRIGGER = {"processingTime": "2 seconds"}
AVAILABLE_NOW = {"availableNow": True}


def start_ingest(stream: DataFrame, layout: Layout, root: str, trigger: dict | None = None, name: str = "ingest") -> StreamingQuery:
    """Start adding ``stream`` (a message envelope stream) to the records at ``root``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (every 2 seconds by default;
    AVAILABLE_NOW processes what is there and stops).  The checkpoint lies beside the
    records, because the sink's log numbers its files by the batches of one checkpoint.
    """
    writer = keyed_table.parsed(stream, layout).writeStream.format("parquet").queryName(name)
    writer = writer.option("path", f"{root}/records").option("checkpointLocation", f"{root}/checkpoint")
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def stored_records(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The records at ``root`` as a stream, from the first one on."""
    reader = spark.readStream.schema(keyed_table.RECORDS_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{root}/records")
