"""Loading vehicle registrations from the CSV files that their publisher provides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.sources.csv import load_csv
from tablewise.sources.tables import SCHEMAS

# The source files' headers, in the order of the table's columns.
REGISTRATION_HEADERS = [
    "VIN (1-10)",
    "County",
    "City",
    "State",
    "Postal Code",
    "Model Year",
    "Make",
    "Model",
    "Electric Vehicle Type",
    "Clean Alternative Fuel Vehicle (CAFV) Eligibility",
    "Electric Range",
    "Base MSRP",
    "Legislative District",
    "DOL Vehicle ID",
    "Vehicle Location",
    "Electric Utility",
    "2020 Census Tract",
]


def load_registrations(spark: SparkSession, path: str) -> DataFrame:
    """The registrations table from a folder of CSV files with the source's headers.

    Columns are found by header, in any order.  Text that is no number of its column's type
    loads as null and the row stays; all other text, postal codes included, is unchanged.
    """
    schema = SCHEMAS["registrations"]
    return load_csv(spark, path, dict(zip(schema.names, REGISTRATION_HEADERS, strict=True)), schema)
