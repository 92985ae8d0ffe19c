"""A live table of call traffic per topic and hour of call start.

Spark's state store remembers which messages and which row keys of an hour were counted,
and the counts themselves.  A message counts in its own hour however late it comes, a
redelivered one counts once, and a micro-batch reads no earlier records.

Every micro-batch appends the new counts of the hours it touched.  Counts only grow, so
the greatest one of an hour is the current one, also when a micro-batch was replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators import records as rec
from recordflow.operators.keyed import accepted
from recordflow.operators.layout import Layout
from recordflow.operators.traffic import cell, exact_time
from recordflow.streaming.ingest import DEFAULT_TRIGGER

HOUR = ["topic", "hour"]
COUNTS = ["messages", "calls"]


def hourly_counts(records: DataFrame, layout: Layout) -> DataFrame:
    """Distinct messages and distinct row keys per topic and hour of call start."""
    start = exact_time(cell(layout, "event_start_date"), cell(layout, "event_start_time"))
    found = accepted(records).select(*rec.MESSAGE_ID, F.date_trunc("hour", start).cast("timestamp_ntz").alias("hour"), "row_key")
    # a message is known by its position, a call by its hour and row key
    message = F.struct("partition", "offset", F.lit(None).cast("timestamp_ntz").alias("call_hour"), F.lit(None).cast("string").alias("row_key"))
    call = F.struct(F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), F.col("hour").alias("call_hour"), "row_key")
    counted = found.select(*HOUR, F.explode(F.array(message, call)).alias("_x")).select(*HOUR, "_x.*")
    first = counted.dropDuplicates(["topic", "partition", "offset", "call_hour", "row_key"])
    is_call = F.col("row_key").isNotNull()
    return first.groupBy(*HOUR).agg(F.count_if(~is_call).alias("messages"), F.count_if(is_call).alias("calls"))


def start_traffic(records: DataFrame, layout: Layout, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the traffic table at ``root`` up to date with ``records``, a stream such as
    ``stored_records``.  The checkpoint lies beside the table."""
    writer = hourly_counts(records, layout).writeStream.outputMode("update").foreachBatch(
        lambda counts, _: counts.write.mode("append").parquet(f"{root}/counts"))
    return writer.option("checkpointLocation", f"{root}/checkpoint").trigger(**(trigger or DEFAULT_TRIGGER)).start()


def read_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Messages and distinct row keys per topic and hour so far."""
    return spark.read.parquet(f"{root}/counts").groupBy(*HOUR).agg(*[F.max(c).alias(c) for c in COUNTS])
