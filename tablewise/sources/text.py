"""Plain-text folders: one row per line, and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, with_position: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``: column ``value``.

    Lines end at a line feed only, so a carriage return or other control character
    inside a line is kept as text.  With ``with_position`` the scan also yields
    ``file_path``, ``file_offset`` (start of the split) and ``row_in_split``; sorting
    by those three restores file order across all splits of all files.  Files in nested
    folders are read too.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    df = reader.text(path)
    if with_position:
        df = df.select(
            "value",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("file_offset"),
            F.monotonically_increasing_id().alias("row_in_split"),
        )
    return df


def write_lines(lines: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write column ``value`` as UTF-8 text files, each line ended by a line feed.

    With ``order_by`` the lines are range-partitioned and sorted by that column first,
    so the part files, read in name order, hold the lines in that order.  The folder
    must not exist yet.
    """
    if order_by is not None:
        lines = lines.orderBy(order_by)
    lines.select("value").write.mode("errorifexists").option("lineSep", "\n").text(path)
