"""Tables from the files that their publishers provide: CSV files and plain text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewise.operators.groups import join_back
from tablewise.operators.running import running_sum
from tablewise.sources.csv import load_csv
from tablewise.sources.registrations import REGISTRATION_HEADERS
from tablewise.sources.sinks import plain_path, stored
from tablewise.sources.tables import SCHEMAS
from tablewise.sources.text import read_lines

# The purchase files' headers, in the order of the table's columns.
PURCHASE_HEADERS = [
    "User_ID",
    "Product_ID",
    "Gender",
    "Age",
    "Occupation",
    "City_Category",
    "Stay_In_Current_City_Years",
    "Marital_Status",
    "Product_Category",
    "Purchase",
]

# By table: the source header of every column.
CSV_TABLES: dict[str, dict[str, str]] = {
    "registrations": dict(zip(SCHEMAS["registrations"].names, REGISTRATION_HEADERS, strict=True)),
    "purchases": dict(zip(SCHEMAS["purchases"].names, PURCHASE_HEADERS, strict=True)),
    "goal_scorers": {name: name for name in SCHEMAS["goal_scorers"].names},
}


def load_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Table ``name`` from the CSV files below ``path``, under the table's column names and
    types; see :func:`tablewise.sources.csv.load_csv`."""
    return load_csv(spark, path, CSV_TABLES[name], SCHEMAS[name])


def _relative_name(file_path: str, root: str) -> Column:
    """The file's path below ``root``, decoded from the form that Spark reports it in."""
    full = F.url_decode(F.replace(F.col(file_path), F.lit("+"), F.lit("%2B")))
    below = F.regexp_replace(full, r"^[A-Za-z][\w+.\-]*:(//[^/]*)?", "")
    return F.substring(below, len(root.rstrip("/")) + 2, 1 << 30)


def load_text_files(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all plain-text files below the folder ``path`` as one table.

    One row per line: ``source`` (the file's path below the folder), ``line_no`` (0-based
    position in its file), ``value`` (the line without its end, otherwise unchanged) and
    ``line_id``, which numbers all lines: files follow each other by name.  A file whose
    lines all end in a carriage return and line feed, but perhaps for the last, has Windows
    line ends, and the carriage returns are no part of its lines.

    Lines are counted for each piece of a file that Spark reads in one go.  The pieces'
    counts add up to where each piece begins, so no task reads a whole file or all files.
    """
    lines = read_lines(spark, path, with_position=True)
    ends_cr = F.col("value").endswith("\r")
    # Which task reads which pieces may differ between two scans, so the positions are kept.
    lines = stored(lines.withColumn("ends_cr", ends_cr), "lines")
    pieces = lines.groupBy("file_path", "file_offset").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("row_in_split").alias("first_row"),
        F.count_if(~F.col("ends_cr")).alias("plain"),
        F.max_by("ends_cr", "row_in_split").alias("last_ends_cr"),
    )
    pieces = pieces.withColumn("source", _relative_name("file_path", plain_path(spark, path)))
    pieces = running_sum(pieces, [], ["source", "file_offset"], "n", "upto")
    file = Window.partitionBy("file_path")
    plain, last = F.sum("plain").over(file), F.max_by("last_ends_cr", "file_offset").over(file)
    pieces = pieces.select(
        "file_path",
        "file_offset",
        "source",
        (F.col("upto") - F.col("n") - F.col("first_row")).alias("to_id"),
        F.min(F.col("upto") - F.col("n")).over(file).alias("file_start"),
        ((plain == 0) | ((plain == 1) & ~last & (F.sum("n").over(file) > 1))).alias("windows"),
    )
    line_id = F.col("row_in_split") + F.col("to_id")
    unended = F.col("value").substr(F.lit(1), F.char_length("value") - 1)
    return join_back(lines, pieces, ["file_path", "file_offset"], "inner").select(
        line_id.alias("line_id"),
        "source",
        (line_id - F.col("file_start")).cast("int").alias("line_no"),
        F.when(F.col("windows") & F.col("ends_cr"), unended).otherwise(F.col("value")).alias("value"),
    )
