"""Keep an external keyed store up to date with stored records.

The last write of every row key is kept in Spark's state store.  A micro-batch reads its
own records only, and sends the current row of each key in them.  A late message thus
repeats the newer row instead of replacing it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from recordflow.operators import keyed
from recordflow.operators.layout import Layout
from recordflow.sinks.publish import publish
from recordflow.streaming.ingest import DEFAULT_TRIGGER


def start_delivery(
    records: DataFrame,
    layout: Layout,
    sender: Callable[[int], Callable[[list[str]], None]],
    checkpoint: str,
    trigger: dict | None = None,
    batch_size: int = 500,
) -> StreamingQuery:
    """Start delivering ``records``, a stream such as ``stored_records``.

    ``sender`` is called with the number of a micro-batch and returns the function that sends
    a chunk of its payloads (see :func:`recordflow.sinks.publish.publish`).  A store that
    keeps versions of a row can order them by this number.  Progress is stored after delivery:
    if sending fails, so does the micro-batch, and a restart sends it again.
    """

    def deliver(rows: DataFrame, batch_id: int) -> None:
        publish(rows, layout, sender(batch_id), batch_size)

    writer = keyed.latest_rows(records).writeStream.outputMode("update").foreachBatch(deliver)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()
