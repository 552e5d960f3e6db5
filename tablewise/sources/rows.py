"""Tables given as literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """A DataFrame of the given rows under ``schema`` (a StructType or DDL string).

    Meant for small lookup tables that are written in code.
    """
    return spark.createDataFrame(list(rows), schema)
