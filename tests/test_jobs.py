"""The writing jobs: input checks, reruns and approximate results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewise.jobs import football, retail, vehicles
from tablewise.session import job_folder
from tablewise.sources.tables import SchemaMismatch, read_table


def _copy_with(spark, data_dir, scratch, name, transform):
    df = transform(read_table(spark, f"{data_dir}/sf0.001", name))
    df.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_results_run_refuses_a_wrong_header_and_writes_nothing(spark, data_dir, scratch):
    folder = _copy_with(
        spark,
        data_dir,
        scratch,
        "match_lines",
        lambda df: df.withColumn(
            "value", F.when(F.col("line_id") == 0, F.lit("date;home")).otherwise(F.col("value"))
        ),
    )
    with pytest.raises(football.BadHeader):
        football.results_run(spark, folder)
    assert not os.path.exists(job_folder(spark, "football_results_run", folder))


def test_registrations_run_refuses_a_wrong_schema(spark, data_dir, scratch):
    folder = _copy_with(
        spark, data_dir, scratch, "registrations", lambda df: df.withColumn("model_year", F.col("model_year").cast("string"))
    )
    with pytest.raises(SchemaMismatch):
        vehicles.registrations_run(spark, folder, as_of_year=2025)
    assert not os.path.exists(job_folder(spark, "ev_registrations_run", folder))


def test_purchases_run_refuses_a_missing_column(spark, data_dir, scratch):
    folder = _copy_with(spark, data_dir, scratch, "purchases", lambda df: df.drop("purchase"))
    with pytest.raises(SchemaMismatch):
        retail.purchases_run(spark, folder)


def test_rerun_replaces_outputs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = football.results_run(spark, folder).collect()
    again = football.results_run(spark, folder).collect()
    assert first == again
    assert [r.output for r in first] == [
        "matches_parsed",
        "lines_rejected",
        "top_scoring_teams",
        "world_cup_year_stats",
    ]


def test_distinct_buyers_estimate_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    df = read_table(spark, folder, "purchases")
    exact = {r[0]: r[1] for r in df.groupBy("product_category").agg(F.count_distinct("user_id")).collect()}
    approx = {r[0]: r[1] for r in retail.distinct_buyers_approx(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_median_estimate_within_one_percent_of_positions(spark, data_dir):
    folder = f"{data_dir}/odd"
    df = read_table(spark, folder, "purchases").filter(F.col("purchase").isNotNull())
    values = {}
    for r in df.select("age", "purchase").collect():
        values.setdefault(r.age, []).append(r.purchase)
    got = {r.age: r.median_purchase for r in retail.purchase_median_approx(spark, folder).collect()}
    assert got.keys() == values.keys()
    for age, vals in values.items():
        vals.sort()
        n = len(vals)
        target = -(-n // 2)  # ceil(n / 2), 1-based
        lo, hi = max(1, int(target - 0.01 * n)), min(n, int(target + 0.01 * n) + 1)
        assert got[age] in vals[lo - 1 : hi]


def test_latest_committed_run_is_current_and_stopped_runs_are_not(spark, data_dir):
    from tablewise.sources.sinks import Run, latest_run_folder, write_table

    folder = f"{data_dir}/sf0.001"
    base = job_folder(spark, "football_results_run", folder)
    football.results_run(spark, folder)
    committed = latest_run_folder(spark, base)
    stopped = Run(spark, base)  # a run that writes one table and stops before committing
    write_table(spark.createDataFrame([(1,)], "x INT"), stopped.path("matches_parsed"))
    assert latest_run_folder(spark, base) == committed
    assert os.path.exists(stopped.folder)
    football.results_run(spark, folder)
    newer = latest_run_folder(spark, base)
    assert committed is not None and newer > stopped.folder > committed
    assert os.path.exists(committed)  # earlier output is kept, not deleted


def test_command_line_runner_writes_a_result(spark, data_dir, scratch):
    from tablewise.cli import main

    assert main(["football-top-scorers", f"{data_dir}/sf0.001", "--out", f"{scratch}/top"]) == 0
    assert spark.read.parquet(f"{scratch}/top").count() == 10


def test_concurrent_steps_return_in_order_and_raise_failures():
    from tablewise.jobs.concurrent import run_concurrently

    assert run_concurrently(lambda: 1, lambda: 2, lambda: 3) == [1, 2, 3]

    def fail():
        raise ValueError("step failed")

    with pytest.raises(ValueError, match="step failed"):
        run_concurrently(lambda: 1, fail)


def test_approximate_results_have_their_declared_types(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    buyers = retail.distinct_buyers_approx(spark, folder)
    medians = retail.purchase_median_approx(spark, folder)
    assert [(f.name, f.dataType.simpleString()) for f in buyers.schema.fields] == [
        ("product_category", "int"),
        ("approx_buyers", "bigint"),
    ]
    assert [(f.name, f.dataType.simpleString()) for f in medians.schema.fields] == [
        ("age", "string"),
        ("median_purchase", "int"),
    ]
