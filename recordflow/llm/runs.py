"""Groups of equal keys from sorted Arrow batches, without one call per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield one table for each run of rows with equal ``keys``.

    The rows must arrive sorted by the keys; a run may span several batches.
    """
    held: list[pa.RecordBatch] = []

    def key(batch: pa.RecordBatch, at: int) -> tuple:
        return tuple(batch[k][at].as_py() for k in keys)

    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for k in keys:
            column = batch[k].to_numpy(zero_copy_only=False)
            changed[1:] |= column[1:] != column[:-1]
        if held and key(held[-1], held[-1].num_rows - 1) != key(batch, 0):
            yield pa.Table.from_batches(held)
            held = []
        starts = [0, *np.flatnonzero(changed).tolist(), batch.num_rows]
        for start, end in zip(starts[:-1], starts[1:]):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)
