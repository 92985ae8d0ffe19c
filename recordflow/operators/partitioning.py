"""Cutting ordered work into ranges."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def offset_range(span: int, column: str = "offset") -> Column:
    """Number of the ``span``-wide range holding each offset.

    Ordered work inside one hot key or partition is cut into these ranges so
    that no window sorts a whole hot group.  Exact integer division: no
    rounding through a double, whatever the offset's size.
    """
    return F.expr(f"`{column}` div {int(span)}")
