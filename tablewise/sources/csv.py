"""CSV folders with a header line."""

from __future__ import annotations

import csv
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tablewise.sources.sinks import first_lines

# Text is kept to the character: no trimming, quotes doubled inside quoted fields, line
# breaks inside them allowed, and a null told apart from an empty text.
_EXACT = {
    "header": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A file is read by one task, so large tables are written as many files.
ROWS_PER_FILE = 500_000


def _each_text(df: DataFrame, change) -> DataFrame:
    names = [F.col(f"`{f.name}`") for f in df.schema.fields]
    fields = zip(names, df.schema.fields, strict=True)
    return df.select(
        *[change(c).alias(f.name) if f.dataType == StringType() else c for c, f in fields]
    )


def _escape_marker(text: Column) -> Column:
    """A text that reads like the null marker, or like one escaped, gets a backslash more."""
    marked = text.startswith("\\") & text.rlike(r"\A\\+N\z")
    return F.when(marked, F.concat(F.lit("\\"), text)).otherwise(text)


def _restore_marker(text: Column) -> Column:
    marked = text.startswith("\\\\") & text.rlike(r"\A\\\\+N\z")
    return F.when(marked, F.substring(text, 2, 1 << 30)).otherwise(text)


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as a folder of CSV files, each starting with a header line.

    No file gets more than ``rows_per_file`` rows, so that reading the folder back is shared
    out among tasks however large the table is.

    Nulls are written as ``\\N``; a text ``\\N`` gets a second backslash, so that the two
    stay apart.  The folder must not exist yet.
    """
    writer = _each_text(df, _escape_marker).write.mode("errorifexists").options(**_EXACT)
    writer.option("maxRecordsPerFile", rows_per_file).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], infer: bool = False, line_breaks: bool = True
) -> DataFrame:
    """Read a folder of CSV files with a header line, as :func:`write_csv` writes them.

    Columns are named by the header.  Without ``infer`` every column is a string;
    with it Spark scans the values once more to choose each column's type.

    Quoted fields may hold line breaks, so every file is read by one task.  Where no field
    has any, ``line_breaks=False`` lets Spark split large files.
    """
    return _each_text(_read_marked(spark, path, infer, line_breaks), _restore_marker)


def _read_marked(
    spark: SparkSession, path: str | list[str], infer: bool = False, line_breaks: bool = True
) -> DataFrame:
    """:func:`read_csv`, but texts that read like the null marker keep their added backslash."""
    reader = spark.read.options(**_EXACT).option("mode", "PERMISSIVE")
    reader = reader.option("multiLine", str(line_breaks).lower()).option("recursiveFileLookup", "true")
    if infer:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


class MissingHeader(ValueError):
    """A CSV file lacks a column that its table needs."""


def files_by_header(
    spark: SparkSession, path: str, needed: Iterable[str]
) -> dict[tuple[str, ...], list[str]]:
    """The CSV files below ``path``, grouped by their header.

    Only first lines are read.  Raises :class:`MissingHeader`, naming the file, unless every
    file has all ``needed`` columns, in any order.
    """
    found: dict[tuple[str, ...], list[str]] = {}
    needed = list(needed)
    for file, line in first_lines(spark, path).items():
        header = tuple(next(csv.reader([line or ""]), []))
        if missing := [name for name in needed if name not in header]:
            raise MissingHeader(f"{file} has no column {', '.join(missing)}")
        found.setdefault(header, []).append(file)
    if not found:
        raise MissingHeader(f"{path} holds no CSV file")
    return found


def load_csv(spark: SparkSession, path: str, columns: dict[str, str], schema: StructType) -> DataFrame:
    """A typed table from CSV files that may differ in the order of their columns.

    ``columns`` gives the source header of every column of ``schema``.  Text that is no value
    of its column's type loads as null and the row stays; other text is unchanged.
    """

    def value(field: StructField) -> Column:
        text = F.col(f"`{columns[field.name]}`")
        # With or without its added backslash, a marker is no number.
        if not isinstance(field.dataType, NumericType):
            text = _restore_marker(text)
        return text.try_cast(field.dataType).alias(field.name)

    loaded, groups = None, files_by_header(spark, path, columns.values())
    for files in groups.values():
        source = _read_marked(spark, files if len(groups) > 1 else path)
        part = source.select(*[value(f) for f in schema.fields])
        loaded = part if loaded is None else loaded.union(part)
    return loaded
