"""A third of all messages on one row key and one topic partition.

The hot key must be numbered, reduced and ranked exactly even though its
writes are split into many offset ranges.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow.operators import keyed, offsets
from recordflow.operators import records as rec
from recordflow.operators.layout import Layout

LAYOUT = Layout(columns=("a", "b", "c", "d"), family="CF1", key_positions=(0, 1, 2))
N = 3000


@pytest.fixture(scope="module")
def messages(spark):
    # Generated rows: every third message goes to the hot key in partition 0.
    ids = spark.range(N).withColumn("hot", F.col("id") % 3 == 0)
    return ids.select(
        F.lit("t").alias("topic"),
        F.when(F.col("hot"), F.lit(0)).otherwise((F.col("id") % 4 + 1).cast("int")).alias("partition"),
        (F.col("id") * 7).alias("offset"),
        F.when(F.col("hot"), F.concat(F.lit("h,d,t,"), F.col("id").cast("string")))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"), F.lit(",d,t,x")))
        .cast("binary").alias("value"),
    )


def test_hot_key_versions_and_latest(spark, messages):
    records = rec.keyed_records(messages, LAYOUT)
    versions = keyed.row_versions(records, bucket_span=64).filter(F.col("row_key") == "h-d-t")
    got = sorted((r.offset, r.version, r.is_current) for r in versions.collect())
    hot_offsets = [i * 7 for i in range(0, N, 3)]
    assert got == [(o, v, v == len(hot_offsets)) for v, o in enumerate(hot_offsets, 1)]
    latest = {r.row_key: (r.offset, list(r.cells)) for r in keyed.latest_rows(records).collect()}
    assert latest["h-d-t"] == (hot_offsets[-1], ["h", "d", "t", str(hot_offsets[-1] // 7)])
    top = keyed.top_keys(records, 3).collect()
    assert (top[0].row_key, top[0].writes, top[0].rank) == ("h-d-t", len(hot_offsets), 1)


def test_hot_partition_gaps(spark, messages):
    gaps = offsets.offset_gaps(messages, bucket_span=50).filter(F.col("partition") == 0)
    got = sorted((r.gap_from, r.gap_until, r.missing) for r in gaps.collect())
    hot = [i * 7 for i in range(0, N, 3)]
    assert got == [(a + 1, b, b - a - 1) for a, b in zip(hot, hot[1:])]


def test_hot_key_blanked_cells(spark, messages):
    # The hot key's last write drops field d; its previous value is reported.
    last = spark.createDataFrame([("t", 0, N * 7, bytearray(b"h,d,t"))], messages.schema)
    records = rec.keyed_records(messages.unionByName(last), LAYOUT)
    got = [tuple(r) for r in keyed.blanked_cells(records, LAYOUT).collect()]
    hot_last = max(i * 7 for i in range(0, N, 3))
    assert got == [("h-d-t", "d", str(hot_last // 7), hot_last)]
