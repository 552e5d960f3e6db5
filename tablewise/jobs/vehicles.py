"""Vehicle-registration entry points over a folder holding ``registrations.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.jobs.concurrent import run_concurrently
from tablewise.plans import vehicles as plan
from tablewise.session import job_folder
from tablewise.sources.sinks import (
    Run,
    latest_run_folder,
    write_bytes,
    write_table,
    written_counts,
)
from tablewise.sources.tables import read_table, validate_schema


def _registrations(spark: SparkSession, folder: str) -> DataFrame:
    return validate_schema(read_table(spark, folder, "registrations"), "registrations")


def top_cities_by_substring(
    spark: SparkSession, folder: str, needle: str = "BMW", k: int = 5
) -> DataFrame:
    return plan.top_cities_by_substring(_registrations(spark, folder), needle, k)


def city_counts_for_make(spark: SparkSession, folder: str, make: str = "BMW") -> DataFrame:
    return plan.city_counts_for_make(_registrations(spark, folder), make)


def utility_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    table = read_table(spark, folder, "registrations")
    return plan.utility_vehicles(validate_schema(table, "registrations"))


def county_avg_model_year(spark: SparkSession, folder: str) -> DataFrame:
    return plan.county_avg_model_year(_registrations(spark, folder))


def county_year_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return plan.county_year_extremes(_registrations(spark, folder))


def model_share_by_county(
    spark: SparkSession, folder: str, model: str = "MODEL 3", more_than: int = 10
) -> DataFrame:
    return plan.model_share_by_county(_registrations(spark, folder), model, more_than)


def top_share_county(
    spark: SparkSession, folder: str, model: str = "MODEL 3", more_than: int = 10
) -> DataFrame:
    return plan.top_share_county(_registrations(spark, folder), model, more_than)


def model_avg_age(spark: SparkSession, folder: str, as_of_year: int | None = None) -> DataFrame:
    return plan.model_avg_age(_registrations(spark, folder), as_of_year)


def city_top_make(spark: SparkSession, folder: str) -> DataFrame:
    return plan.city_top_make(_registrations(spark, folder))


def county_make_rank(spark: SparkSession, folder: str) -> DataFrame:
    return plan.county_make_rank(_registrations(spark, folder))


def range_by_make(spark: SparkSession, folder: str) -> DataFrame:
    return plan.range_by_make(_registrations(spark, folder))


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated registrations and return the written table."""
    run = Run(spark, job_folder(spark, "ev_registrations_dedupe", folder))
    table = write_table(plan.dedupe(_registrations(spark, folder)), run.path("registrations"))
    run.commit()
    return table


def within_reach(spark: SparkSession, folder: str, km: float = 5) -> DataFrame:
    return plan.vehicles_within_reach(_registrations(spark, folder), km)


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the registrations with each vehicle once and one spelling per make and city, and
    return the written table."""
    run = Run(spark, job_folder(spark, "ev_registrations_clean", folder))
    once = write_table(plan.dedupe(_registrations(spark, folder)), run.path("work_vehicles"))
    table = write_table(
        plan.one_spelling(plan.one_spelling(once, "make"), "city"), run.path("registrations")
    )
    run.commit()
    return table


def update_registrations(spark: SparkSession, kept: str, snapshot: DataFrame, name: str) -> DataFrame:
    """Bring the kept registrations table to a newly published snapshot.

    ``kept`` is the folder that holds the table's versions; ``latest_run_folder`` names the
    current one, with the vehicles in ``registrations`` and what the last update changed in
    ``changes`` (see ``plans.vehicles.changed_vehicles``), which is also returned.  The first
    snapshot adds every vehicle.  Repeated rows count once.

    ``name`` tells snapshots apart.  A version becomes current once it is complete, so an
    update that was stopped midway starts again from the same table; one that had finished is
    not applied again, and returns the changes it made.
    """
    snapshot = validate_schema(snapshot, "registrations")
    changes_schema = "vehicle_id BIGINT, change STRING"
    current = latest_run_folder(spark, kept)
    if current and spark.read.text(f"{current}/snapshot", wholetext=True).first()[0] == name:
        return spark.read.schema(changes_schema).parquet(f"{current}/changes")
    run = Run(spark, kept)
    new = write_table(plan.dedupe(snapshot), run.path("registrations"))
    old = spark.read.schema(new.schema).parquet(f"{current}/registrations") if current else new.limit(0)
    changes = write_table(plan.changed_vehicles(old, new), run.path("changes"))
    write_bytes(spark, f"{run.path('snapshot')}/name.txt", name.encode())
    run.commit()
    return changes


def registrations_run(
    spark: SparkSession, folder: str, as_of_year: int | None = None
) -> DataFrame:
    """The registration job: check the 17-column schema, then write seven tables.

    The schema check reads only file footers, so a bad input fails before anything
    is written.  The extremes come from the written county means and the top county
    from the written shares, so the registrations are scanned five times for seven
    outputs; independent chains run as concurrent Spark jobs.  The run becomes the
    current output once committed.  Returns ``output, n_rows``.
    """
    df = _registrations(spark, folder)
    run = Run(spark, job_folder(spark, "ev_registrations_run", folder))
    names = [
        "top_cities_by_substring",
        "city_counts_for_make",
        "county_avg_model_year",
        "county_year_extremes",
        "model_share_by_county",
        "top_share_county",
        "model_avg_age",
    ]
    paths = {name: run.path(name) for name in names}
    def cities() -> None:
        write_table(plan.top_cities_by_substring(df), paths["top_cities_by_substring"])
        write_table(plan.city_counts_for_make(df), paths["city_counts_for_make"])

    def county_years() -> None:
        means = write_table(plan.county_avg_model_year(df), paths["county_avg_model_year"])
        write_table(plan.extremes_from_means(means), paths["county_year_extremes"])

    def shares() -> None:
        rows = write_table(plan.model_share_by_county(df), paths["model_share_by_county"])
        write_table(plan.top_share_from_shares(rows), paths["top_share_county"])

    def ages() -> None:
        write_table(plan.model_avg_age(df, as_of_year), paths["model_avg_age"])

    run_concurrently(cities, county_years, shares, ages)
    run.commit()
    return written_counts(spark, paths)
