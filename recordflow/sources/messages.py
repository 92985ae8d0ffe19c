"""Message topics as streaming DataFrames.

Both readers give the envelope ``topic, partition, offset, timestamp, key,
value``; every record operator accepts either, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = (
    "topic string, partition int, offset long, timestamp timestamp_ntz, key binary, value binary"
)
ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]

# Consumer settings the Spark Kafka source manages itself and rejects.
_MANAGED = {"enable.auto.commit", "key.deserializer", "value.deserializer", "auto.offset.reset", "group.id"}

# Consumer settings that are not options of the Spark Kafka source at all.
_IGNORED = {"auto.commit.interval.ms", "serializer.class"}


def consumer_options(settings: dict[str, str]) -> dict[str, str]:
    """Translate plain Kafka consumer settings into Spark Kafka source options.

    Consumer keys gain the ``kafka.`` prefix (``session.timeout.ms``,
    ``security.protocol``, ``sasl.kerberos.service.name``, ``max.poll.records``,
    ...).  ``auto.offset.reset`` becomes ``startingOffsets`` and ``group.id``
    becomes ``groupIdPrefix``; auto-commit and deserializer settings are
    dropped because the source tracks offsets in the query checkpoint and
    always returns bytes.
    """
    out: dict[str, str] = {}
    for key, value in settings.items():
        value = value.strip().rstrip(";")
        if key == "auto.offset.reset":
            out["startingOffsets"] = "earliest" if value == "earliest" else "latest"
        elif key == "group.id":
            out["groupIdPrefix"] = value
        elif key in _MANAGED or key in _IGNORED:
            continue
        elif key == "bootstrap.servers":
            out["kafka.bootstrap.servers"] = value
        else:
            out[f"kafka.{key}"] = value
    return out


def read_topics(
    spark: SparkSession,
    servers: str,
    topics: list[str],
    starting_offsets: str | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to ``topics`` on a Kafka cluster as a stream.

    Several topics form one stream (a union of all their messages).  Progress
    lives in the query checkpoint, so a restarted query resumes where it
    stopped rather than at ``starting_offsets``.  That argument goes before a start in
    ``options``; without either, reading starts at the latest message.
    """
    start = starting_offsets or options.get("startingOffsets", "latest")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
    )
    for key, value in {**options, "startingOffsets": start}.items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic", "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
        "key", "value",
    )


def read_message_files(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream message envelopes from Parquet files as they land under ``path``.

    Files are taken oldest first, from the earliest one present; ``topics``
    keeps only the subscribed topics and ``max_files_per_trigger`` bounds
    each micro-batch.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path).select(*ENVELOPE)
    if topics is not None:
        stream = stream.filter(F.col("topic").isin(list(topics)))
    return stream
