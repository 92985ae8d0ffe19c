"""Streaming jobs over the stored message envelope.

``cdr_messages`` is read as a stream of Parquet message files; the same code
runs against a Kafka subscription (:func:`recordflow.sources.messages.read_topics`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.messages import ENVELOPE, read_message_files
from recordflow.workspace import run_dir

TOPICS = ["msc_feed_01", "msc_feed_02"]


def topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribe to both call-record topics from the earliest message and
    land the envelope unchanged; returns what the stream delivered."""
    # A glob names the one stored file; a stream source needs a folder or a glob.
    stream = read_message_files(spark, f"{folder.rstrip('/')}/cdr_messages.parque[t]", topics=TOPICS)
    target = run_dir(spark, "topic_stream")
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{target}/data")
        .option("checkpointLocation", f"{target}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{target}/data").select(*ENVELOPE)
