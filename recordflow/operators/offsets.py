"""Offset audits per topic partition.

All audits work on per-message outcomes (topic, partition, from_offset,
until_offset, ok), one row per distinct message.  They aggregate with a
partial step on every task, so a topic partition holding a large share of
all messages still reaches the final aggregation as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.partitioning import offset_range

PARTITION = ["topic", "partition"]



def distinct_outcomes(outcomes: DataFrame) -> DataFrame:
    """Collapse redelivered messages: one outcome per (topic, partition, offset)."""
    return outcomes.dropDuplicates([*PARTITION, "from_offset"])


def offset_ranges(outcomes: DataFrame) -> DataFrame:
    """Lowest offset, highest offset + 1 and message count per topic partition."""
    return outcomes.groupBy(*PARTITION).agg(
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def commit_offsets(outcomes: DataFrame) -> DataFrame:
    """Commit position (1 + highest accepted offset) and first failed offset.

    A later success commits past an earlier failure, so the commit position
    can exceed the first failed offset; a partition whose records all failed
    has a null commit position.
    """
    return outcomes.groupBy(*PARTITION).agg(
        F.max(F.when(F.col("ok"), F.col("until_offset"))).alias("commit_position"),
        F.min(F.when(~F.col("ok"), F.col("from_offset"))).alias("first_failed_offset"),
    )


def partition_audit(outcomes: DataFrame) -> DataFrame:
    """Messages, accepted, failed, range, commit position, first failure and lag."""
    agg = outcomes.groupBy(*PARTITION).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("ok")).alias("accepted"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
        F.max(F.when(F.col("ok"), F.col("until_offset"))).alias("commit_position"),
        F.min(F.when(~F.col("ok"), F.col("from_offset"))).alias("first_failed_offset"),
    )
    return agg.withColumn("lag", F.col("until_offset") - F.col("commit_position"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """(topic, partition, offset) seen in more than one row, with the copy count."""
    return (
        messages.groupBy(*PARTITION, "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


def offset_gaps(messages: DataFrame, bucket_span: int = 1 << 16) -> DataFrame:
    """Runs of missing offsets between consecutive distinct offsets of a partition.

    Sorting a whole topic partition in one task does not scale when one
    partition holds a large share of the stream.  Offsets are therefore cut
    into ranges of ``bucket_span``: gaps inside a range come from a window
    over that range alone, and gaps between ranges from a window over the
    per-range minimum and maximum, which has one row per non-empty range.
    Together they give every gap exactly once.
    """
    offsets = messages.select(*PARTITION, "offset").distinct()
    bucketed = offsets.withColumn("_bucket", offset_range(bucket_span))

    inside_order = Window.partitionBy(*PARTITION, "_bucket").orderBy("offset")
    inside = (
        bucketed.withColumn("_prev", F.lag("offset").over(inside_order))
        .filter(F.col("offset") - F.col("_prev") > 1)
        .select(*PARTITION, F.col("_prev").alias("a"), F.col("offset").alias("b"))
    )

    ranges = bucketed.groupBy(*PARTITION, "_bucket").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    range_order = Window.partitionBy(*PARTITION).orderBy("_bucket")
    between = (
        ranges.withColumn("_prev_hi", F.lag("_hi").over(range_order))
        .filter(F.col("_lo") - F.col("_prev_hi") > 1)
        .select(*PARTITION, F.col("_prev_hi").alias("a"), F.col("_lo").alias("b"))
    )

    return inside.unionByName(between).select(
        *PARTITION,
        (F.col("a") + 1).alias("gap_from"),
        F.col("b").alias("gap_until"),
        (F.col("b") - F.col("a") - 1).alias("missing"),
    )
