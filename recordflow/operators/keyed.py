"""The keyed call-record table and analyses of its history.

The table holds one row per row key: the 47 cells of the key's last accepted
message, where "last" means greatest (topic, partition, offset).  Every
write carries every column, so a shorter record blanks cells an earlier one
filled.  Batch boundaries never matter: the winner is chosen by message
position alone.

Per-key work is an aggregation with a partial step on every task (never a
collect of a key's history), so a row key written very often is reduced
locally before the shuffle.
"""

from __future__ import annotations

import base64

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.layout import Layout
from recordflow.operators.partitioning import offset_range
from recordflow.operators.records import MESSAGE_ID, named_cells

POSITION = MESSAGE_ID  # order of writes to one key



def accepted(records: DataFrame) -> DataFrame:
    """Keyed records that got a row key (``reason`` is null exactly then)."""
    if "reason" in records.columns:
        return records.filter(F.col("reason").isNull())
    return records.filter(F.col("row_key").isNotNull())


def latest_rows(records: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Reduce keyed records to the last write per row key.

    Output: row_key, topic, partition, offset and the ``cells`` array of the
    winning message.  Exact copies of a message tie and are interchangeable.

    No cell holds a comma, since payloads are split at commas.  So cells are moved, and kept
    by streams, as one text, which takes a third of an array's room.
    """
    winner = F.max(F.struct(*POSITION, F.array_join("cells", ",").alias("cells"))).alias("_w")
    reduced = accepted(records).groupBy("row_key").agg(winner)
    return reduced.select("row_key", *[F.col(f"_w.{c}").alias(c) for c in POSITION], F.split("_w.cells", ",").alias("cells"))


def table_rows(latest: DataFrame, layout: Layout) -> DataFrame:
    """The keyed table as users see it: row_key and the named layout cells."""
    return named_cells(latest.select("row_key", "cells"), layout)


def row_versions(records: DataFrame, bucket_span: int = 1 << 16) -> DataFrame:
    """Number every accepted write to a row key, oldest first, and flag the current one.

    ``records`` holds distinct messages.  A window over all writes of one key
    would sort a hot key's whole history in one task, so each key's writes
    are cut into runs of (topic, partition, offset range of ``bucket_span``):
    a window numbers writes inside a run, the run sizes give each run's
    starting number, and the two add up to the exact version.
    """
    writes = accepted(records).select("row_key", *POSITION).withColumn(
        "_bucket", offset_range(bucket_span)
    )
    run = ["row_key", "topic", "partition", "_bucket"]
    local = writes.withColumn("_local", F.row_number().over(Window.partitionBy(*run).orderBy("offset")))
    sizes = writes.groupBy(*run).agg(F.count(F.lit(1)).alias("_n"))
    key_order = Window.partitionBy("row_key").orderBy("topic", "partition", "_bucket")
    starts = sizes.select(
        *run,
        F.coalesce(
            F.sum("_n").over(key_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.sum("_n").over(Window.partitionBy("row_key")).alias("_total"),
    )
    numbered = local.join(starts, run).withColumn("version", (F.col("_before") + F.col("_local")).cast("int"))
    return numbered.select(
        "row_key", *POSITION, "version", (F.col("version") == F.col("_total")).alias("is_current")
    )


def top_keys(records: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` row keys with most writes; ties go to the smaller key.

    Counting is a partial aggregation; the top-k keeps ``k`` rows per task.
    """
    writes = accepted(records).groupBy("row_key").agg(F.count(F.lit(1)).alias("writes"))
    top = writes.orderBy(F.desc("writes"), F.asc("row_key")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("writes"), F.asc("row_key")))
    return top.select("row_key", "writes", rank.cast("int").alias("rank"))


def fill_rates(latest: DataFrame, layout: Layout) -> DataFrame:
    """Per layout column, how many keyed rows hold a non-empty cell.

    ``latest`` holds one ``cells`` array per row key.  Cells are exploded with
    their position and counted per position: a partial aggregation with one
    group per column, whatever the table size.
    """
    names = F.array(*[F.lit(c) for c in layout.columns])
    long = latest.select(F.posexplode("cells").alias("position", "value"))
    counts = long.groupBy("position").agg(
        F.count_if(F.col("value") != "").alias("filled"), F.count(F.lit(1)).alias("rows")
    )
    return counts.select(
        F.element_at(names, F.col("position") + 1).alias("column_name"),
        F.col("position").cast("int").alias("position"),
        "filled",
        "rows",
        (F.col("filled") / F.col("rows")).alias("fill_ratio"),
    )


def distinct_keys_approx(records: DataFrame, precision: int = 14) -> DataFrame:
    """Approximate distinct accepted row keys per topic, by a sketch of
    2 ** ``precision`` registers (14 gives an error below 1%)."""
    sketch = F.hll_sketch_agg("row_key", precision)
    return accepted(records).groupBy("topic").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_keys"))


def blanked_cells(records: DataFrame, layout: Layout) -> DataFrame:
    """Cells a later, shorter record blanked although an earlier record filled them.

    Most keys are written once, so keys with several writes are counted first,
    from the key and position alone, and only their cells are moved.  Then the
    current row of each is found (one partial aggregation).  Each earlier write is
    joined to it and offers the cells the current row has empty while it had a
    value; the latest such offer per (row key, column) is the lost value.  A hot
    key is split by adaptive skew-join handling rather than aggregated in one task.
    """
    position = F.struct(*POSITION)
    writes = accepted(records)
    several = (writes.groupBy("row_key").agg(F.min(position).alias("_first"), F.max(position).alias("_last"))
               .filter("_first < _last").select("row_key"))
    writes = writes.join(several, "row_key")
    current = latest_rows(writes).select(
        "row_key", position.alias("_cur_pos"), F.col("cells").alias("_cur")
    )
    earlier = writes.join(current, "row_key").filter(position < F.col("_cur_pos"))
    pairs = earlier.select(
        *POSITION, "row_key", F.posexplode(F.arrays_zip(F.col("_cur").alias("cur"), F.col("cells").alias("value")))
    )
    candidates = pairs.select(*POSITION, "row_key", "pos", "col.cur", "col.value").filter(
        (F.col("cur") == "") & (F.col("value") != "")
    )
    best = candidates.groupBy("row_key", "pos").agg(F.max(F.struct(*POSITION, "value")).alias("_b"))
    names = F.array(*[F.lit(c) for c in layout.columns])
    return best.select(
        "row_key",
        F.element_at(names, F.col("pos") + 1).alias("column_name"),
        F.col("_b.value").alias("lost_value"),
        F.col("_b.offset").alias("lost_offset"),
    )


def _b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def row_payloads(table: DataFrame, layout: Layout) -> DataFrame:
    """Render keyed rows in the wide-column REST gateway's JSON form.

    body = {"Row": [{"key": b64(row_key), "Cell": [{"column": b64("CF:name"),
    "$": b64(cell)}, ...]}]}, cells in layout order, base64 of UTF-8 bytes.
    ``table`` holds row_key and either the ``cells`` array or the named cells.

    Base64 needs no escapes in JSON, so the text is joined from ready-made pieces.
    """
    cells = [F.col("cells")[i] if "cells" in table.columns else F.col(c) for i, c in enumerate(layout.columns)]
    # a null has no entry
    entry = lambda before, column, after: F.coalesce(F.concat(F.lit(before), F.base64(column.cast("binary")), F.lit(after)), F.lit(""))
    pieces = [F.lit('{"Row":[{'), entry('"key":"', F.col("row_key"), '",')]
    for start, qualifier, cell in zip(['"Cell":[', *[","] * len(cells)], layout.qualifiers, cells):
        pieces += [F.lit(f'{start}{{"column":"{_b64(qualifier)}"'), entry(',"$":"', cell, '"'), F.lit("}")]
    # some settings of Spark break long base64 into lines
    body = F.replace(F.concat(*pieces, F.lit("]}]}")), F.lit("\r\n"), F.lit(""))
    return table.select("row_key", body.alias("body"))


def subscriber_load(records: DataFrame, layout: Layout, subscriber: str) -> DataFrame:
    """Per subscriber (the layout column ``subscriber``): accepted messages,
    distinct row keys and topics used.

    Distinct keys are counted exactly in two aggregation steps (first per
    subscriber and key, then per subscriber), so a subscriber sending a large
    share of all messages is reduced on every task before the final count.
    """
    number = F.col("cells")[layout.columns.index(subscriber)].alias("subscriber")
    per_key = accepted(records).groupBy(number, "row_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("topic").alias("_t0"), F.max("topic").alias("_t1")
    )
    return per_key.groupBy("subscriber").agg(
        F.sum("_n").alias("messages"),
        F.count(F.lit(1)).alias("row_keys"),
        F.min("_t0").alias("first_topic"),
        F.max("_t1").alias("last_topic"),
    )


def key_collisions(records: DataFrame) -> DataFrame:
    """Row keys that different key-field combinations produce.

    The separator is not escaped, so ('a-b', 'c') and ('a', 'b-c') give the
    same key and overwrite each other.  ``records`` carries ``key_parts``.
    Counting runs in two aggregation steps (per key and parts, then per key),
    each reduced on every task first.
    """
    per_parts = accepted(records).groupBy("row_key", "key_parts").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_parts.groupBy("row_key")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("messages"))
        .filter(F.col("variants") > 1)
    )
