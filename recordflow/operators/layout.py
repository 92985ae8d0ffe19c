"""The call-record layout: field names by position, column family, key parts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Layout:
    """Positional record layout.

    ``columns[i]`` names payload field ``i``; ``key_positions`` lists the
    fields joined into the row key, in key order.
    """

    columns: tuple[str, ...]
    family: str
    key_positions: tuple[int, ...]

    def __post_init__(self) -> None:
        if len(set(self.columns)) != len(self.columns):
            raise ValueError("layout column names must be distinct")
        if not self.key_positions:
            raise ValueError("layout needs at least one key position")
        for position in self.key_positions:
            if not 0 <= position < len(self.columns):
                raise ValueError(f"key position {position} is outside the {len(self.columns)}-column layout")

    @property
    def min_fields(self) -> int:
        """Fields a payload needs, after trailing empties are dropped, to be keyed."""
        return max(self.key_positions) + 1

    @property
    def qualifiers(self) -> list[str]:
        return [f"{self.family}:{name}" for name in self.columns]


def layout_from_table(table: DataFrame, expected_columns: int | None = 47) -> Layout:
    """Build a :class:`Layout` from a table of (position, column_name, family, key_rank).

    The layout is a fixed, tiny table (one row per field), read once while the
    plan is built so that every record expression is a constant position.
    """
    rows = table.select("position", "column_name", "family", "key_rank").orderBy("position").collect()
    positions = [r["position"] for r in rows]
    if positions != list(range(len(rows))):
        raise ValueError("layout positions must be 0, 1, 2, ... without gaps")
    if expected_columns is not None and len(rows) != expected_columns:
        raise ValueError(f"layout has {len(rows)} columns, expected {expected_columns}")
    families = {r["family"] for r in rows}
    if len(families) != 1:
        raise ValueError("layout must use one column family")
    keyed = sorted((r["key_rank"], r["position"]) for r in rows if r["key_rank"] is not None)
    return Layout(
        columns=tuple(r["column_name"] for r in rows),
        family=families.pop(),
        key_positions=tuple(position for _, position in keyed),
    )
