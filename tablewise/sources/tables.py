"""Domain tables: their schemas, batch and streaming readers and a schema check.

Tables are Parquet, one per name, stored as ``<folder>/<name>.parquet`` (a single
file or a folder of part files).  Readers never infer: Parquet carries its types and
the streaming reader is given the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tablewise.sources.sinks import is_file

# Files of a micro-batch, unless the caller sets another number.
FILES_PER_TRIGGER = 100

_TYPES: dict[str, DataType] = {
    "STRING": StringType(),
    "INT": IntegerType(),
    "BIGINT": LongType(),
    "DOUBLE": DoubleType(),
    "DATE": DateType(),
    "BOOLEAN": BooleanType(),
}


def _schema(columns: str) -> StructType:
    """A nullable StructType from ``"name TYPE, name TYPE, ..."`` (no session needed)."""
    fields = []
    for item in columns.split(","):
        name, dtype = item.split()
        fields.append(StructField(name, _TYPES[dtype], True))
    return StructType(fields)

# Declared schemas of the domain tables, in column order.
SCHEMAS: dict[str, StructType] = {
    "match_lines": _schema(
        "line_id BIGINT, source STRING, line_no INT, value STRING"
    ),
    "goal_scorers": _schema(
        "date DATE, home_team STRING, away_team STRING, team STRING, scorer STRING, "
        "minute INT, own_goal BOOLEAN, penalty BOOLEAN"
    ),
    "note_lines": _schema(
        "line_id BIGINT, source STRING, line_no INT, value STRING"
    ),
    "registrations": _schema(
        "vin STRING, county STRING, city STRING, state STRING, postal_code STRING, "
        "model_year INT, make STRING, model STRING, vehicle_type STRING, "
        "cafv_eligibility STRING, electric_range INT, base_msrp INT, "
        "legislative_district INT, vehicle_id BIGINT, location STRING, utility STRING, "
        "census_tract BIGINT"
    ),
    "purchases": _schema(
        "user_id BIGINT, product_id STRING, gender STRING, age STRING, occupation INT, "
        "city_category STRING, stay_in_current_city_years STRING, marital_status INT, "
        "product_category INT, purchase INT"
    ),
    "employees": _schema(
        "employee_id BIGINT, name STRING, birth_year INT, school STRING, sector STRING, "
        "salary DOUBLE"
    ),
    "students": _schema(
        "student_id STRING, name STRING, major STRING, study_year INT"
    ),
    "electives": _schema(
        "course_id INT, course_name STRING, student_id STRING"
    ),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` as a DataFrame (lazy; columns are pruned later)."""
    return spark.read.parquet(table_path(folder, name))


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Check that ``df`` has every declared column of table ``name`` with its type.

    Extra columns are allowed.  Only the schema is inspected, so no Spark job runs.
    Raises :class:`SchemaMismatch` listing every missing or mistyped column.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Read one table of ``folder`` as a stream of its Parquet files.

    New part files dropped into the table's folder arrive as new micro-batches.  A
    table stored as a single file is streamed from its parent folder with a file-name
    filter, since a file stream watches folders.  A backlog is worked off in micro-batches of
    ``max_files_per_trigger`` files, so a stop loses at most one of them.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        parent, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)
