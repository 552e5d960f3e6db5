"""Reading and writing: domain tables, CSV folders, plain-text folders and literal rows."""

from tablewise.sources.csv import read_csv, write_csv
from tablewise.sources.rows import from_rows
from tablewise.sources.sinks import (
    Run,
    latest_run_folder,
    complete_folders,
    path_exists,
    write_table,
    written_counts,
)
from tablewise.sources.tables import (
    SCHEMAS,
    SchemaMismatch,
    read_table,
    stream_table,
    table_path,
    validate_schema,
)
from tablewise.sources.text import read_lines, write_lines

__all__ = [
    "Run",
    "latest_run_folder",
    "complete_folders",
    "path_exists",
    "SCHEMAS",
    "SchemaMismatch",
    "from_rows",
    "read_csv",
    "read_lines",
    "read_table",
    "stream_table",
    "table_path",
    "validate_schema",
    "write_csv",
    "write_lines",
    "write_table",
    "written_counts",
]
