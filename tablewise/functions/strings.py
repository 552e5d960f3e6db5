"""String parsing expressions.

All functions take and return :class:`pyspark.sql.Column` objects and compile to
JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character from U+0000 to U+0020: what Java's String.trim removes.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def strip_control(c: ColumnOrName) -> Column:
    """Remove every character up to U+0020 (spaces, tabs, controls) from both ends."""
    return F.trim(_col(c), F.lit(CONTROL_AND_SPACE))


def strip_spaces(c: ColumnOrName) -> Column:
    """Remove U+0020 spaces (only) from both ends."""
    return F.trim(_col(c))


def strict_int(c: ColumnOrName, strip: str = "control") -> Column:
    """Parse a 32-bit integer strictly: optional sign, then ASCII digits only.

    ``strip`` is ``"control"`` (characters up to U+0020 removed from both ends),
    ``"spaces"`` (U+0020 only) or ``"none"``.  Anything else -- ``1.0``, ``NA``,
    ``x1``, ``-``, the empty string, or a value outside the 32-bit range -- gives null,
    never an error, whatever the ANSI setting.
    """
    text = {"control": strip_control, "spaces": strip_spaces, "none": _col}[strip](c)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def iso_date(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd`` (exactly four, two and two digits) to a date, else null."""
    text = _col(c)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))


def comma_fields(c: ColumnOrName) -> Column:
    """Split at every comma, quotes meaning nothing; trailing empty fields are dropped.

    This is the field list of a plain ``line.split(",")`` in Java: ``"a,b,,"`` gives
    two fields, ``"a,,b"`` three, and the empty line one empty field.
    """
    return F.split(F.rtrim(_col(c), F.lit(",")), ",", -1)


def space_tokens(c: ColumnOrName) -> Column:
    """Split a line into tokens at every single U+0020 space, as Java's ``split(" ")``.

    An empty line has one empty token and a line of only spaces has none; otherwise
    trailing spaces are dropped and leading or doubled spaces give empty tokens.
    Tabs, no-break spaces and other white space are ordinary characters.
    """
    text = _col(c)
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(F.rtrim(text) == "", F.array().cast("array<string>"))
        .otherwise(F.split(F.rtrim(text), " ", -1))
    )


def csv_fields(c: ColumnOrName, names: list[str]) -> Column:
    """Parse one CSV line into a struct of string fields named ``names``.

    Double-quoted fields are honoured (a quoted comma stays inside its field, a doubled
    quote is one quote), missing trailing fields are null and extra fields are ignored.
    """
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(_col(c), ddl, {"mode": "PERMISSIVE", "escape": '"'})
