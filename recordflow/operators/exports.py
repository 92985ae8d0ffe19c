"""Exports of the keyed call-record table: what changed, and what analysts may see."""

from __future__ import annotations

import hmac

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.keyed import POSITION, accepted
from recordflow.operators.layout import Layout
from recordflow.operators.records import named_cells

PERSONAL_CELLS = ["subscriber_msisdn", "IMSI", "IMEI", "called_calling", "call_dialled_digits", "forward_to_number"]


def changed_rows(records: DataFrame, layout: Layout, earlier: Column) -> DataFrame:
    """Keyed rows that are new or hold other cells than they did at an earlier time.

    ``earlier`` tells of each record whether it had arrived by then.  One aggregation finds
    both states of a row.  Returns row_key, ``change`` ('new' or 'changed'), the names of the
    ``changed_columns`` (null for new rows) and the present cells by name.  A row that was
    written again with equal cells is left out.
    """
    write = F.struct(*POSITION, "cells")
    states = accepted(records).groupBy("row_key").agg(F.max(write)["cells"].alias("cells"), F.max(F.when(earlier, write))["cells"].alias("before"))
    names = F.array(*map(F.lit, layout.columns))
    differing = F.filter(names, lambda _, i: F.get("cells", i) != F.get("before", i))
    found = states.where("before is null or cells <> before").select(
        "row_key", F.when(F.col("before").isNull(), "new").otherwise("changed").alias("change"),
        F.when(F.col("before").isNotNull(), differing).alias("changed_columns"), "cells")
    return named_cells(found, layout)


def mask(text: Column, secret: bytes) -> Column:
    """A token for each non-empty text: its HMAC-SHA-256 under ``secret``.

    Equal texts give equal tokens, and without the secret neither can be found from the
    other.  This runs in Python because Spark writes the values in its own expressions to
    plans and event logs, where the secret must not appear.
    """

    @F.arrow_udf("string")
    def token(texts: pa.Array) -> pa.Array:
        return pa.array([t and hmac.digest(secret, t.encode(), "sha256").hex() for t in texts.to_pylist()], pa.string())

    return token(text)


def masked_rows(latest: DataFrame, layout: Layout, secret: bytes) -> DataFrame:
    """The named cells of every keyed row with PERSONAL_CELLS as tokens, without the row key."""
    return named_cells(latest.select("cells"), layout).withColumns({c: mask(F.col(c), secret) for c in PERSONAL_CELLS})
