"""Retail purchases: spending, per-segment winners, gender gaps and shares.

Input is ``purchases``, one row per purchase line.  Winners are chosen by number of
rows, not amount; ties are kept unless a query says otherwise.  Gender is compared
as stored ('M', 'F'; 'm', 'f' and null are other values) and null keys form groups
of their own unless a query pairs results by equality.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.operators.aggregates import cohort_gap, conditional_share
from tablewise.operators.groups import keep_group_first, keep_group_max, rank_by_value
from tablewise.sources.sinks import stored


def single_buyer_avg_spend(df: DataFrame, marital_status: int = 0) -> DataFrame:
    """Mean purchase of each buyer with the given marital status, highest first."""
    return (
        df.filter(F.col("marital_status") == marital_status)
        .groupBy("user_id", "occupation", "city_category")
        .agg(F.avg("purchase").alias("avg_purchase"))
        .orderBy(
            F.col("avg_purchase").desc_nulls_last(),
            F.col("user_id").asc_nulls_first(),
            F.col("occupation").asc_nulls_first(),
            F.col("city_category").asc_nulls_first(),
        )
    )


def _segment_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("product_id", "age", "city_category").agg(
        F.count(F.lit(1)).alias("max_sales")
    )


def _segment_order() -> list:
    return [
        F.col("max_sales").desc(),
        F.col("product_id").asc_nulls_first(),
        F.col("age").asc_nulls_first(),
        F.col("city_category").asc_nulls_first(),
    ]


def segment_counts(df: DataFrame) -> DataFrame:
    """Rows per (product_id, age, city_category), as ``max_sales``."""
    return _segment_counts(df)


def product_top_segment(df: DataFrame) -> DataFrame:
    """Per product, the (age, city category) segment or segments with most rows."""
    return top_segment_from_counts(_segment_counts(df))


def top_segment_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`product_top_segment` from :func:`segment_counts`."""
    return keep_group_max(counts, ["product_id"], "max_sales").orderBy(*_segment_order())


def product_top_segment_join(df: DataFrame) -> DataFrame:
    """As :func:`product_top_segment`, by joining each product's maximum back.

    The equality join drops the null product, which is the point of this variant.
    """
    return top_segment_join_from_counts(_segment_counts(df))


def top_segment_join_from_counts(counts: DataFrame) -> DataFrame:
    """:func:`product_top_segment_join` from :func:`segment_counts`."""
    best = counts.groupBy("product_id").agg(F.max("max_sales").alias("_best"))
    return (
        counts.join(best, "product_id")
        .filter(F.col("max_sales") == F.col("_best"))
        .select("product_id", "age", "city_category", "max_sales")
        .orderBy(*_segment_order())
    )


def occupation_product_counts(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Rows per (occupation, product, gender), sorted by those keys, nulls first."""
    out = df.groupBy("occupation", "product_id", "gender").agg(F.count(F.lit(1)).alias("n"))
    if ordered:
        out = out.orderBy(
            F.col("occupation").asc_nulls_first(),
            F.col("product_id").asc_nulls_first(),
            F.col("gender").asc_nulls_first(),
        )
    return out


def _product_order() -> list:
    return [
        F.col("occupation").asc_nulls_first(),
        F.col("product_id").asc_nulls_first(),
        F.col("gender").asc_nulls_first(),
    ]


def top_product(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Per (occupation, gender), the most often bought product or products; ties kept."""
    return top_product_from_counts(occupation_product_counts(df, ordered=False), ordered)


def top_product_from_counts(counts: DataFrame, ordered: bool = True) -> DataFrame:
    """:func:`top_product` from the counts of :func:`occupation_product_counts`."""
    out = keep_group_max(counts, ["occupation", "gender"], "n").select(
        "occupation", "product_id", "gender", F.col("n").alias("max_purchases")
    )
    return out.orderBy(*_product_order()) if ordered else out


def top_product_labelled(
    df: DataFrame,
    labels: Mapping[str, str] | None = None,
    default: str = "Muskarci",
) -> DataFrame:
    """:func:`top_product` with gender replaced by a label, after winners are chosen.

    ``labels`` maps exact gender values to labels (default ``{"F": "Zene"}``); every
    other value, null included, gets ``default``.  Order is by the original gender.
    """
    return relabel_gender(top_product(df), labels, default)


def relabel_gender(
    winners: DataFrame, labels: Mapping[str, str] | None = None, default: str = "Muskarci"
) -> DataFrame:
    """Replace ``gender`` by its label (see :func:`top_product_labelled`), keeping order."""
    labels = {"F": "Zene"} if labels is None else labels
    label = F.lit(default)
    for code, text in reversed(list(labels.items())):
        label = F.when(F.col("gender") == code, F.lit(text)).otherwise(label)
    return winners.select("occupation", "product_id", label.alias("gender"), "max_purchases")


def top_product_one(df: DataFrame) -> DataFrame:
    """Exactly one top product per (occupation, gender): ties to the smallest id.

    A null product id ranks after every non-null one.  One grouped aggregate, no
    window, so a large group is combined before the shuffle.
    """
    counts = occupation_product_counts(df, ordered=False)
    return keep_group_first(counts, ["occupation", "gender"], "n", "product_id").select(
        "occupation", "gender", "product_id", F.col("n").alias("max_purchases")
    )


def top_category(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Per (occupation, gender), the most often bought category or categories."""
    counts = df.groupBy("occupation", "gender", "product_category").agg(
        F.count(F.lit(1)).alias("max_category_purchases")
    )
    out = keep_group_max(counts, ["occupation", "gender"], "max_category_purchases")
    if ordered:
        out = out.orderBy(
            F.col("occupation").asc_nulls_first(),
            F.col("gender").asc_nulls_first(),
            F.col("product_category").asc_nulls_first(),
        )
    return out


def top_category_and_product(df: DataFrame) -> DataFrame:
    """Winning categories and winning products of each (occupation, gender) paired.

    Ties multiply; a null gender never pairs.
    """
    return pair_category_and_product(top_category(df, ordered=False), top_product(df, ordered=False))


def pair_category_and_product(categories: DataFrame, products: DataFrame) -> DataFrame:
    """Pair the winners of :func:`top_category` and :func:`top_product` by group."""
    return categories.join(products, ["occupation", "gender"]).select(
        "occupation",
        "gender",
        "product_category",
        "max_category_purchases",
        "product_id",
        "max_purchases",
    )


_GAP_NAMES = ("male_avg", "female_avg", "gap")


def gender_segments(df: DataFrame, marital_status: int = 0) -> DataFrame:
    """Per (age, city category) of one marital status: both means, the gap, and the
    row counts per gender (``_a_rows`` men, ``_b_rows`` women)."""
    return cohort_gap(
        df.filter(F.col("marital_status") == marital_status),
        ["age", "city_category"],
        "purchase",
        F.col("gender"),
        "M",
        "F",
        names=_GAP_NAMES,
        presence=True,
    )


def gender_gap(df: DataFrame, marital_status: int = 0) -> DataFrame:
    """Men's minus women's mean purchase per (age, city category), one marital status."""
    return gap_from_segments(gender_segments(df, marital_status))


def gap_from_segments(segments: DataFrame) -> DataFrame:
    """:func:`gender_gap` from :func:`gender_segments`."""
    return segments.select("age", "city_category", *_GAP_NAMES).orderBy(
        F.col("age").asc_nulls_first(), F.col("city_category").asc_nulls_first()
    )


def gender_gap_join(df: DataFrame, marital_status: int = 0) -> DataFrame:
    """:func:`gender_gap` limited to segments that pairing per-gender results keeps.

    Pairing a men's and a women's aggregate on equal keys keeps the segments with
    non-null keys and at least one row of each gender.  The same rows come from one
    aggregate that also counts rows per gender, which saves a second pass over the
    input and a join.
    """
    return paired_gap_from_segments(gender_segments(df, marital_status))


def paired_gap_from_segments(segments: DataFrame) -> DataFrame:
    """:func:`gender_gap_join` from :func:`gender_segments`."""
    return (
        segments.filter(
            F.col("age").isNotNull()
            & F.col("city_category").isNotNull()
            & (F.col("_a_rows") > 0)
            & (F.col("_b_rows") > 0)
        )
        .select("age", "city_category", *_GAP_NAMES)
        .orderBy(F.col("age").asc_nulls_first(), F.col("city_category").asc_nulls_first())
    )


def category_gender_gap(df: DataFrame) -> DataFrame:
    """Men's minus women's mean purchase per product category, all buyers."""
    return cohort_gap(
        df, ["product_category"], "purchase", F.col("gender"), "M", "F", names=_GAP_NAMES
    )


def single_share_by_city(df: DataFrame, marital_status: int = 0) -> DataFrame:
    """Share of rows with the given marital status per city category."""
    return conditional_share(
        df,
        ["city_category"],
        F.col("marital_status") == marital_status,
        total_name="total_rows",
        match_name="single_rows",
        pct_name="single_pct",
    )


def smallest_gap_of_women(df: DataFrame, marital_status: int = 0) -> DataFrame:
    """The age band and city category where women out-spend men by the smallest margin.

    Compares mean purchases of one marital status; segments that share the smallest margin
    are all kept.
    """
    means = (
        df.filter(F.col("marital_status") == marital_status)
        .groupBy("age", "city_category")
        .agg(
            F.avg(F.when(F.col("gender") == "M", F.col("purchase"))).alias("male_avg"),
            F.avg(F.when(F.col("gender") == "F", F.col("purchase"))).alias("female_avg"),
        )
        .withColumn("margin", F.col("female_avg") - F.col("male_avg"))
        .filter("margin > 0")
    )
    smallest = means.agg(F.min("margin").alias("margin"))
    return means.join(smallest, "margin").select(
        "age", "city_category", "male_avg", "female_avg", "margin"
    )


def user_spend_rank(df: DataFrame) -> DataFrame:
    """Total spend per buyer and city category, ranked within the city category.

    There are few city categories and possibly very many buyers; the totals, which the
    ranking reads twice, are written once, and the purchases scanned once.
    """
    totals = df.groupBy("city_category", "user_id").agg(
        F.sum("purchase").cast("bigint").alias("total_purchase")
    )
    return rank_by_value(
        stored(totals, "totals"), ["city_category"], "total_purchase", name="spend_rank"
    ).select("city_category", "user_id", "total_purchase", "spend_rank")


def category_spend(df: DataFrame) -> DataFrame:
    """Per product category: purchase rows, distinct buyers, total and mean purchase.

    The distinct count is exact; :func:`distinct_buyers_approx` estimates it in fixed
    memory for very large tables.
    """
    return df.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("purchase").cast("bigint").alias("total_purchase"),
        F.avg("purchase").alias("avg_purchase"),
    )


def distinct_buyers_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per product category (HyperLogLog++, fixed memory).

    Each task keeps one small sketch per category and only sketches are shuffled, so
    memory does not grow with the number of buyers.  ``rsd`` is the relative
    standard deviation of the estimate.
    """
    return df.groupBy("product_category").agg(
        F.approx_count_distinct("user_id", rsd).alias("approx_buyers")
    )


def purchase_median_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median purchase per age band, one of the band's own values.

    Uses a mergeable quantile summary; the rank error is at most ``n / accuracy``.
    """
    return (
        df.filter(F.col("purchase").isNotNull())
        .groupBy("age")
        .agg(F.percentile_approx("purchase", 0.5, accuracy).alias("median_purchase"))
    )


# What spending is summed up by, in the order in which ``grouped_by`` names them.
SPEND_ATTRIBUTES = ["gender", "age", "city_category", "occupation"]


def spend_subtotals(df: DataFrame) -> DataFrame:
    """Purchases, distinct buyers and spending for every subset of four attributes.

    ``grouped_by`` names the attributes of the subset, joined by commas, and is empty for the
    grand total; attributes outside it are null.  A null value is a group of its own.  Rows are
    added up per buyer first, so the 16 subsets multiply buyers, not purchases.
    """
    buyers = df.groupBy(*SPEND_ATTRIBUTES, "user_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("purchase").alias("_spent")
    )
    inside = [F.when(F.grouping(c) == 0, F.lit(c)) for c in SPEND_ATTRIBUTES]
    totals = buyers.cube(*SPEND_ATTRIBUTES).agg(
        F.concat_ws(",", *inside).alias("grouped_by"),
        F.sum("_rows").alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("_spent").alias("total_purchase"),
    )
    return totals.select("grouped_by", *SPEND_ATTRIBUTES, "purchases", "buyers", "total_purchase")


# --- DuckDB statements of the same results, over the raw table ``purchases`` ---

SINGLE_BUYER_AVG_SPEND_SQL = """
SELECT user_id, occupation, city_category, avg(purchase) AS avg_purchase
FROM purchases WHERE marital_status = 0
GROUP BY user_id, occupation, city_category
ORDER BY avg_purchase DESC NULLS LAST, user_id ASC NULLS FIRST, occupation ASC NULLS FIRST,
         city_category ASC NULLS FIRST
"""

_SEGMENTS = """
WITH c AS (SELECT product_id, age, city_category, count(*) AS max_sales
           FROM purchases GROUP BY product_id, age, city_category)
"""

PRODUCT_TOP_SEGMENT_SQL = _SEGMENTS + """
SELECT * FROM c
WHERE max_sales = (SELECT max(max_sales) FROM c c2 WHERE c2.product_id IS NOT DISTINCT FROM c.product_id)
ORDER BY max_sales DESC, product_id ASC NULLS FIRST, age ASC NULLS FIRST, city_category ASC NULLS FIRST
"""

PRODUCT_TOP_SEGMENT_JOIN_SQL = _SEGMENTS + """
SELECT c.* FROM c JOIN (SELECT product_id, max(max_sales) AS m FROM c GROUP BY product_id) b
  ON c.product_id = b.product_id AND c.max_sales = b.m
ORDER BY max_sales DESC, product_id ASC NULLS FIRST, age ASC NULLS FIRST, city_category ASC NULLS FIRST
"""

OCCUPATION_PRODUCT_COUNTS_SQL = """
SELECT occupation, product_id, gender, count(*) AS n FROM purchases
GROUP BY occupation, product_id, gender
ORDER BY occupation ASC NULLS FIRST, product_id ASC NULLS FIRST, gender ASC NULLS FIRST
"""

_TOP_PRODUCT = """
WITH c AS (SELECT occupation, product_id, gender, count(*) AS n FROM purchases
           GROUP BY occupation, product_id, gender),
tp AS (
  SELECT occupation, product_id, gender, n AS max_purchases FROM c
  WHERE n = (SELECT max(n) FROM c c2 WHERE c2.occupation IS NOT DISTINCT FROM c.occupation
                                        AND c2.gender IS NOT DISTINCT FROM c.gender)
)
"""

TOP_PRODUCT_SQL = _TOP_PRODUCT + """
SELECT * FROM tp
ORDER BY occupation ASC NULLS FIRST, product_id ASC NULLS FIRST, gender ASC NULLS FIRST
"""

TOP_PRODUCT_LABELLED_SQL = _TOP_PRODUCT + """
SELECT occupation, product_id, CASE WHEN gender = 'F' THEN 'Zene' ELSE 'Muskarci' END AS gender,
       max_purchases
FROM tp
ORDER BY occupation ASC NULLS FIRST, product_id ASC NULLS FIRST, tp.gender ASC NULLS FIRST
"""

TOP_PRODUCT_ONE_SQL = """
WITH c AS (SELECT occupation, product_id, gender, count(*) AS n FROM purchases
           GROUP BY occupation, product_id, gender)
SELECT occupation, gender, product_id, n AS max_purchases FROM (
  SELECT *, row_number() OVER (PARTITION BY occupation, gender
                               ORDER BY n DESC, product_id ASC NULLS LAST) AS rn FROM c)
WHERE rn = 1
"""

_TOP_CATEGORY = """
tc AS (
  SELECT occupation, gender, product_category, max_category_purchases FROM (
    SELECT occupation, gender, product_category, count(*) AS max_category_purchases,
           max(count(*)) OVER (PARTITION BY occupation, gender) AS m
    FROM purchases GROUP BY occupation, gender, product_category)
  WHERE max_category_purchases = m
)
"""

TOP_CATEGORY_SQL = "WITH " + _TOP_CATEGORY + """
SELECT * FROM tc
ORDER BY occupation ASC NULLS FIRST, gender ASC NULLS FIRST, product_category ASC NULLS FIRST
"""

TOP_CATEGORY_AND_PRODUCT_SQL = _TOP_PRODUCT + ", " + _TOP_CATEGORY + """
SELECT tc.occupation, tc.gender, tc.product_category, tc.max_category_purchases,
       tp.product_id, tp.max_purchases
FROM tc JOIN tp ON tc.occupation = tp.occupation AND tc.gender = tp.gender
"""

GENDER_GAP_SQL = """
SELECT age, city_category,
       avg(purchase) FILTER (WHERE gender = 'M') AS male_avg,
       avg(purchase) FILTER (WHERE gender = 'F') AS female_avg,
       avg(purchase) FILTER (WHERE gender = 'M') - avg(purchase) FILTER (WHERE gender = 'F') AS gap
FROM purchases WHERE marital_status = 0
GROUP BY age, city_category
ORDER BY age ASC NULLS FIRST, city_category ASC NULLS FIRST
"""

GENDER_GAP_JOIN_SQL = """
WITH m AS (SELECT age, city_category, avg(purchase) AS male_avg FROM purchases
           WHERE marital_status = 0 AND gender = 'M' GROUP BY age, city_category),
f AS (SELECT age, city_category, avg(purchase) AS female_avg FROM purchases
      WHERE marital_status = 0 AND gender = 'F' GROUP BY age, city_category)
SELECT m.age, m.city_category, male_avg, female_avg, male_avg - female_avg AS gap
FROM m JOIN f ON m.age = f.age AND m.city_category = f.city_category
ORDER BY m.age ASC NULLS FIRST, m.city_category ASC NULLS FIRST
"""

CATEGORY_GENDER_GAP_SQL = """
SELECT product_category,
       avg(purchase) FILTER (WHERE gender = 'M') AS male_avg,
       avg(purchase) FILTER (WHERE gender = 'F') AS female_avg,
       avg(purchase) FILTER (WHERE gender = 'M') - avg(purchase) FILTER (WHERE gender = 'F') AS gap
FROM purchases GROUP BY product_category
"""

SINGLE_SHARE_BY_CITY_SQL = """
SELECT city_category, count(*) AS total_rows,
       count(*) FILTER (WHERE marital_status = 0) AS single_rows,
       CAST(count(*) FILTER (WHERE marital_status = 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS single_pct
FROM purchases GROUP BY city_category
"""

USER_SPEND_RANK_SQL = """
WITH t AS (SELECT city_category, user_id, CAST(sum(purchase) AS BIGINT) AS total_purchase
           FROM purchases GROUP BY city_category, user_id)
SELECT city_category, user_id, total_purchase,
       CAST(rank() OVER (PARTITION BY city_category ORDER BY total_purchase DESC NULLS LAST) AS INTEGER)
         AS spend_rank
FROM t
"""

CATEGORY_SPEND_SQL = """
SELECT product_category, count(*) AS rows, count(DISTINCT user_id) AS buyers,
       CAST(sum(purchase) AS BIGINT) AS total_purchase, avg(purchase) AS avg_purchase
FROM purchases GROUP BY product_category
"""

CSV_ROUNDTRIP_STRINGS_SQL = """
SELECT CAST(user_id AS VARCHAR) AS user_id, product_id, gender, age,
       CAST(occupation AS VARCHAR) AS occupation, city_category, stay_in_current_city_years,
       CAST(marital_status AS VARCHAR) AS marital_status,
       CAST(product_category AS VARCHAR) AS product_category, CAST(purchase AS VARCHAR) AS purchase
FROM purchases
"""

CSV_ROUNDTRIP_INFERRED_SQL = """
SELECT CAST(user_id AS INTEGER) AS user_id, product_id, gender, age, occupation, city_category,
       stay_in_current_city_years, marital_status, product_category, purchase
FROM purchases
"""

PURCHASES_RUN_SQL = (
    _TOP_PRODUCT
    + ", "
    + _TOP_CATEGORY
    + """,
seg AS (SELECT product_id, age, city_category, count(*) AS n FROM purchases
        GROUP BY product_id, age, city_category),
segmax AS (SELECT product_id, max(n) AS m FROM seg GROUP BY product_id),
gg AS (SELECT age, city_category,
              count(*) FILTER (WHERE gender = 'M') AS m, count(*) FILTER (WHERE gender = 'F') AS f
       FROM purchases WHERE marital_status = 0 GROUP BY age, city_category)
SELECT * FROM (VALUES
  ('single_buyer_avg_spend', (SELECT count(*) FROM (SELECT DISTINCT user_id, occupation, city_category
                               FROM purchases WHERE marital_status = 0))),
  ('product_top_segment', (SELECT count(*) FROM seg JOIN segmax
                            ON seg.product_id IS NOT DISTINCT FROM segmax.product_id AND seg.n = segmax.m)),
  ('product_top_segment_join', (SELECT count(*) FROM seg JOIN segmax
                                 ON seg.product_id = segmax.product_id AND seg.n = segmax.m)),
  ('occupation_product_counts', (SELECT count(*) FROM (SELECT DISTINCT occupation, product_id, gender
                                  FROM purchases))),
  ('top_product', (SELECT count(*) FROM tp)),
  ('top_product_labelled', (SELECT count(*) FROM tp)),
  ('top_category', (SELECT count(*) FROM tc)),
  ('top_category_and_product', (SELECT count(*) FROM tc JOIN tp
                                 ON tc.occupation = tp.occupation AND tc.gender = tp.gender)),
  ('gender_gap', (SELECT count(*) FROM gg)),
  ('gender_gap_join', (SELECT count(*) FROM gg WHERE age IS NOT NULL AND city_category IS NOT NULL
                        AND m > 0 AND f > 0))
) AS t(output, n_rows)
"""
)

SPEND_SUBTOTALS_SQL = """
SELECT concat_ws(',', CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(age) = 0 THEN 'age' END,
                 CASE WHEN grouping(city_category) = 0 THEN 'city_category' END,
                 CASE WHEN grouping(occupation) = 0 THEN 'occupation' END) AS grouped_by,
       gender, age, city_category, occupation, count(*) AS purchases, count(DISTINCT user_id) AS buyers,
       CAST(sum(purchase) AS BIGINT) AS total_purchase
FROM purchases GROUP BY CUBE (gender, age, city_category, occupation)
"""
