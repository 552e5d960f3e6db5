"""Retail entry points over a folder holding ``purchases.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewise.jobs.concurrent import run_concurrently
from tablewise.plans import baskets
from tablewise.plans import retail as plan
from tablewise.session import job_folder
from tablewise.sources.csv import read_csv, write_csv
from tablewise.sources.sinks import Run, write_table, written_counts
from tablewise.sources.tables import read_table, validate_schema


def _purchases(spark: SparkSession, folder: str) -> DataFrame:
    return validate_schema(read_table(spark, folder, "purchases"), "purchases")


def single_buyer_avg_spend(spark: SparkSession, folder: str, marital_status: int = 0) -> DataFrame:
    return plan.single_buyer_avg_spend(_purchases(spark, folder), marital_status)


def product_top_segment(spark: SparkSession, folder: str) -> DataFrame:
    return plan.product_top_segment(_purchases(spark, folder))


def product_top_segment_join(spark: SparkSession, folder: str) -> DataFrame:
    return plan.product_top_segment_join(_purchases(spark, folder))


def occupation_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return plan.occupation_product_counts(_purchases(spark, folder))


def top_product(spark: SparkSession, folder: str) -> DataFrame:
    return plan.top_product(_purchases(spark, folder))


def top_product_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return plan.top_product_labelled(_purchases(spark, folder))


def top_product_one(spark: SparkSession, folder: str) -> DataFrame:
    return plan.top_product_one(_purchases(spark, folder))


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    return plan.top_category(_purchases(spark, folder))


def top_category_and_product(spark: SparkSession, folder: str) -> DataFrame:
    return plan.top_category_and_product(_purchases(spark, folder))


def gender_gap(spark: SparkSession, folder: str, marital_status: int = 0) -> DataFrame:
    return plan.gender_gap(_purchases(spark, folder), marital_status)


def gender_gap_join(spark: SparkSession, folder: str, marital_status: int = 0) -> DataFrame:
    return plan.gender_gap_join(_purchases(spark, folder), marital_status)


def category_gender_gap(spark: SparkSession, folder: str) -> DataFrame:
    return plan.category_gender_gap(_purchases(spark, folder))


def single_share_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return plan.single_share_by_city(_purchases(spark, folder))


def smallest_gap_of_women(spark: SparkSession, folder: str) -> DataFrame:
    return plan.smallest_gap_of_women(_purchases(spark, folder))


def user_spend_rank(spark: SparkSession, folder: str) -> DataFrame:
    return plan.user_spend_rank(_purchases(spark, folder))


def category_spend(spark: SparkSession, folder: str) -> DataFrame:
    return plan.category_spend(_purchases(spark, folder))


def distinct_buyers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return plan.distinct_buyers_approx(_purchases(spark, folder))


def purchase_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return plan.purchase_median_approx(_purchases(spark, folder))


def bought_together(spark: SparkSession, folder: str, min_percent: int = 5) -> DataFrame:
    return baskets.bought_together(_purchases(spark, folder), min_percent)


def buyer_suggestions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return baskets.buyer_suggestions(_purchases(spark, folder), k)


def spend_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return plan.spend_subtotals(_purchases(spark, folder))


def purchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.purchase_forecast(_purchases(spark, folder))


def csv_roundtrip_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Export purchases as a CSV folder with a header; read it back as text columns."""
    run = Run(spark, job_folder(spark, "purchases_csv", folder))
    write_csv(_purchases(spark, folder), run.path("purchases_csv"))
    run.commit()
    return read_csv(spark, run.path("purchases_csv"))


def csv_roundtrip_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Export purchases as a CSV folder with a header; read it back with inferred types."""
    run = Run(spark, job_folder(spark, "purchases_csv_inferred", folder))
    write_csv(_purchases(spark, folder), run.path("purchases_csv"))
    run.commit()
    return read_csv(spark, run.path("purchases_csv"), infer=True)


def purchases_run(spark: SparkSession, folder: str) -> DataFrame:
    """The retail job: check the 10-column schema, then write ten tables.

    Results that share an aggregate are derived from its written copy, so the
    purchases are scanned five times for ten outputs: product counts (top products,
    labelled products), segment counts (both top-segment tables), category counts,
    buyer means and gender segments (both gap tables).  Independent chains run as
    concurrent Spark jobs.  The run becomes the current output once
    committed; returns ``output, n_rows``.
    """
    df = _purchases(spark, folder)
    run = Run(spark, job_folder(spark, "retail_purchases_run", folder))
    paths = {
        name: run.path(name)
        for name in (
            "single_buyer_avg_spend",
            "product_top_segment",
            "product_top_segment_join",
            "occupation_product_counts",
            "top_product",
            "top_product_labelled",
            "top_category",
            "top_category_and_product",
            "gender_gap",
            "gender_gap_join",
        )
    }
    def spend() -> None:
        write_table(plan.single_buyer_avg_spend(df), paths["single_buyer_avg_spend"])

    def segments() -> None:
        counts = write_table(plan.segment_counts(df), run.path("work_segment_counts"))
        write_table(plan.top_segment_from_counts(counts), paths["product_top_segment"])
        write_table(plan.top_segment_join_from_counts(counts), paths["product_top_segment_join"])

    def products() -> None:
        counts = write_table(plan.occupation_product_counts(df), paths["occupation_product_counts"])
        top_product = write_table(plan.top_product_from_counts(counts), paths["top_product"])
        ordered = top_product.orderBy("occupation", "product_id", "gender")
        write_table(plan.relabel_gender(ordered), paths["top_product_labelled"])
        top_category = write_table(plan.top_category(df), paths["top_category"])
        write_table(
            plan.pair_category_and_product(top_category, top_product),
            paths["top_category_and_product"],
        )

    def genders() -> None:
        segs = write_table(plan.gender_segments(df), run.path("work_gender_segments"))
        write_table(plan.gap_from_segments(segs), paths["gender_gap"])
        write_table(plan.paired_gap_from_segments(segs), paths["gender_gap_join"])

    run_concurrently(spend, segments, products, genders)
    run.commit()
    return written_counts(spark, paths)
