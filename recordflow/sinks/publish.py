"""Deliver keyed rows to an external wide-column store in chunks.

The payloads are rendered by Spark (:func:`recordflow.operators.keyed.row_payloads`);
delivery runs on the executors, one chunk of ``batch_size`` payloads per call
to a caller-supplied ``send`` function (for example an HTTP PUT to the
store's REST gateway).  Nothing passes through the Spark driver.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from recordflow.operators import keyed
from recordflow.operators.layout import Layout


def merge_bodies(bodies: list[str]) -> str:
    """Merge single-row payloads into one multi-row payload."""
    rows = []
    for body in bodies:
        rows.extend(json.loads(body)["Row"])
    return json.dumps({"Row": rows}, separators=(",", ":"))


def publish(
    table: DataFrame,
    layout: Layout,
    send: Callable[[list[str]], None],
    batch_size: int = 500,
) -> None:
    """Send the payload of every row of ``table`` (one row per key) in chunks.

    ``send`` receives a list of at most ``batch_size`` JSON bodies and must
    raise on failure; Spark then retries the task, so ``send`` should be an
    idempotent PUT.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    payloads = keyed.row_payloads(table, layout).select("body")

    def deliver(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk: list[str] = []
        for batch in batches:
            chunk += batch["body"].to_pylist()
            while len(chunk) >= batch_size:
                send(chunk[:batch_size])
                chunk = chunk[batch_size:]
        if chunk:
            send(chunk)
        yield from ()

    payloads.mapInArrow(deliver, payloads.schema).write.format("noop").mode("append").save()
