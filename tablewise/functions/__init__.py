"""Column expressions built from Spark's built-in functions (no Python UDFs)."""

from tablewise.functions.strings import (
    comma_fields,
    csv_fields,
    iso_date,
    space_tokens,
    strict_int,
    strip_control,
    strip_spaces,
)

__all__ = [
    "comma_fields",
    "csv_fields",
    "iso_date",
    "space_tokens",
    "strict_int",
    "strip_control",
    "strip_spaces",
]
