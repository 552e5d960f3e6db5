"""Operators on raw text lines: header removal and positional parsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewise.functions.strings import comma_fields, strip_control


def first_value(lines: DataFrame, order_by: str = "line_id", value: str = "value") -> DataFrame:
    """One row (``value``) holding the value of the line with the smallest ``order_by``.

    The smallest position is found first from the ``order_by`` column alone (a
    global ``min``, combined in every task), then that one line is read with an
    equality filter, which Parquet scans push down to skip row groups.  So the
    ``value`` column is not read in full just to keep one row.  No row when
    ``lines`` is empty; the lookup of the position is a small eager job.
    """
    first = lines.agg(F.min(order_by)).collect()[0][0]
    if first is None:
        return lines.filter(F.lit(False)).select(value)
    return lines.filter(F.col(order_by) == F.lit(first)).select(value).limit(1)


def header_value(lines: DataFrame, order_by: str = "line_id", value: str = "value") -> str | None:
    """The value of the first line by ``order_by`` (see :func:`first_value`), or None."""
    rows = first_value(lines, order_by, value).collect()
    return rows[0][0] if rows else None


def drop_header(
    lines: DataFrame,
    order_by: str = "line_id",
    value: str = "value",
    header: str | None = None,
) -> DataFrame:
    """Remove every line equal to the first line (the header), wherever it occurs.

    The comparison is exact.  The header is looked up once (or passed in when the
    caller already knows it) and the lines are then filtered where they lie: no join
    and no shuffle.
    """
    if header is None:
        header = header_value(lines, order_by, value)
    if header is None:
        return lines
    return lines.filter(~F.col(value).eqNullSafe(F.lit(header)))


def parse_delimited(
    lines: DataFrame,
    fields: Sequence[tuple[int, str, str]],
    required: Sequence[str] = (),
    min_fields: int = 0,
    value: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse comma-separated lines by field position into typed columns.

    ``fields`` lists ``(position, name, type)``; each field is split Java-style (every
    comma splits, quotes mean nothing, trailing empty fields dropped), stripped of
    characters up to U+0020 and cast with ``try_cast``, so a bad value is null.  A
    field past the end of the line is null.  Lines with fewer than ``min_fields``
    fields, or with a null in any ``required`` column, are dropped.  ``keep`` names
    input columns carried through unchanged.
    """
    parts = comma_fields(value)
    cols: list[Column] = [F.col(k) for k in keep]
    for pos, name, dtype in fields:
        text = strip_control(F.get(parts, pos))
        cols.append((text if dtype == "string" else text.try_cast(dtype)).alias(name))
    out = lines.select(*cols, F.size(parts).alias("_n_fields"))
    cond = F.col("_n_fields") >= min_fields
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return out.filter(cond).drop("_n_fields")
