"""Column expressions shared by the jobs; all are built-in Spark functions."""

from recordflow.functions.text import (
    CONTROL_AND_SPACE,
    comma_fields,
    decode_utf8,
    drop_one_trailing_cr,
    field_or_empty,
    join_key,
    money_amount,
    split_limit,
    strip_control,
    strip_fields,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "comma_fields",
    "decode_utf8",
    "drop_one_trailing_cr",
    "field_or_empty",
    "join_key",
    "money_amount",
    "split_limit",
    "strip_control",
    "strip_fields",
]
