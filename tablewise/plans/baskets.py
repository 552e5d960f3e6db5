"""What buyers buy together, and what they are likely to spend.

Input is ``purchases``, one row per purchase line.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.operators.groups import join_back
from tablewise.operators.running import running_sum
from tablewise.sources.sinks import stored


def bought_together(df: DataFrame, min_percent: int = 5) -> DataFrame:
    """Pairs of products that at least ``min_percent`` percent of all buyers bought both of.

    Returns ``product_a`` (the smaller id), ``product_b``, ``buyers_both`` and ``lift``: how many
    times more buyers that is than if the two products were bought independently.  Repeated
    purchases change nothing; a null product is none, but its buyer counts as a buyer.

    Only products that are common enough by themselves can be part of such a pair, and there
    are at most ``100 / min_percent`` times as many of them as products an average buyer has.
    All others go before pairs are formed, so the longest basket is bounded by that number.
    """
    bought = stored(df.select("user_id", "product_id").distinct(), "bought")
    everyone = bought.agg(F.count_distinct("user_id")).first()[0]

    def enough(buyers: str) -> Column:
        return F.col(buyers) * 100 >= min_percent * everyone

    products = bought.filter("product_id IS NOT NULL").groupBy("product_id")
    common = products.agg(F.count(F.lit(1)).alias("buyers")).filter(enough("buyers"))
    # Small numbers in the order of the ids make short baskets and fast grouping.
    numbered = common.withColumn("number", F.row_number().over(Window.orderBy("product_id")))
    common = stored(numbered, "common")
    baskets = (
        bought.join(common.select("product_id", "number"), "product_id")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("number")).alias("basket"))
    )
    firsts = baskets.select("basket", F.posexplode("basket").alias("at", "a"))
    later = F.slice("basket", F.col("at") + 2, F.size("basket"))
    pairs = firsts.select("a", F.explode(later).alias("b")).groupBy("a", "b")
    both = pairs.agg(F.count(F.lit(1)).alias("buyers_both")).filter(enough("buyers_both"))
    first, second = (
        common.select(
            F.col("number").alias(side),
            F.col("product_id").alias(f"product_{side}"),
            F.col("buyers").alias(f"buyers_{side}"),
        )
        for side in "ab"
    )
    chance = F.col("buyers_a").cast("double") * F.col("buyers_b")
    return both.join(first, "a").join(second, "b").select(
        "product_a",
        "product_b",
        "buyers_both",
        (F.col("buyers_both").cast("double") * everyone / chance).alias("lift"),
    )


def buyer_suggestions(df: DataFrame, k: int = 5) -> DataFrame:
    """For every buyer, the ``k`` products most popular in their occupation that they lack.

    Returns ``user_id``, ``position`` (from 1), ``product_id`` and ``buyers``, the number of
    buyers of that occupation who bought the product; ties go by ``product_id``.  A buyer's
    occupation is the smallest on their rows.  A null product is none.

    Products are numbered by popularity within each occupation.  What a buyer lacks are the
    gaps between the numbers of their own products, so buyers never meet all products.
    """
    buyers = stored(df.groupBy("user_id").agg(F.min("occupation").alias("occupation")), "buyers")
    bought = df.filter("product_id IS NOT NULL").select("user_id", "product_id").distinct()
    bought = stored(bought.join(buyers, "user_id"), "bought")
    popular = bought.groupBy("occupation", "product_id").agg(F.count(F.lit(1)).alias("buyers"))
    popular = popular.select("*", (-F.col("buyers")).alias("_order"), F.lit(1).alias("_one"))
    numbered = running_sum(popular, ["occupation"], ["_order", "product_id"], "_one", "number")
    numbered = stored(numbered.select("occupation", "product_id", "buyers", "number"), "numbered")

    # Behind each buyer's products comes one number past the last, which ends the last gap.
    last = numbered.groupBy("occupation").agg((F.max("number") + 1).alias("number"))
    own = bought.join(numbered, ["occupation", "product_id"]).select("user_id", "occupation", "number")
    ends = buyers.join(last, "occupation").select("user_id", "occupation", "number")
    in_order = Window.partitionBy("user_id").orderBy("number")
    gaps = own.unionByName(ends).select(
        "user_id",
        "occupation",
        "number",
        F.lag("number", 1, 0).over(in_order).alias("_before"),
        F.row_number().over(in_order).alias("_place"),
    )
    lacking = F.col("_before") - F.col("_place") + 1
    upto = F.least(F.col("number") - 1, F.col("_before") + k - lacking)
    missing = gaps.filter(upto > F.col("_before")).select(
        "user_id",
        "occupation",
        F.posexplode(F.sequence(F.col("_before") + 1, upto)).alias("_at", "number"),
        lacking.alias("_lacking"),
    )
    return missing.join(numbered, ["occupation", "number"]).select(
        "user_id",
        (F.col("_lacking") + F.col("_at") + 1).cast("int").alias("position"),
        "product_id",
        "buyers",
    )


# Attributes with few values, which the regression learns from; products come on top.
ATTRIBUTES = [
    "gender",
    "age",
    "occupation",
    "city_category",
    "stay_in_current_city_years",
    "marital_status",
    "product_category",
]


def purchase_forecast(df: DataFrame, caution: float = 20.0) -> DataFrame:
    """Learn purchase amounts from one half of the buyers and predict those of the other half.

    The model learns from the purchases of buyers with an even ``user_id``.  Returns, per buyer
    with an odd one, ``n_rows``, ``actual_total`` and ``predicted_total``.  Purchases without an
    amount are left out.

    Amounts are a linear regression on the buyer's attributes and the product's category,
    plus what the product itself usually costs above or below that.  The latter is the mean
    over its purchases, drawn towards 0 as if ``caution`` more purchases had been as expected.
    Nulls and values that were not learned from are a value of their own; products not
    learned from add nothing.  With nothing to learn from, predictions are 0.
    """
    rows = df.filter(F.col("purchase").isNotNull()).select(
        "user_id",
        "product_id",
        "purchase",
        *[F.coalesce(F.concat(F.lit("="), a), F.lit("null")).alias(a) for a in ATTRIBUTES],
    )
    even = F.pmod("user_id", F.lit(2)) == 0
    # There are few combinations of attributes, however many purchases.
    kinds = stored(
        rows.groupBy(*ATTRIBUTES).agg(
            F.count_if(even).cast("double").alias("n"),
            F.avg(F.when(even, F.col("purchase"))).alias("mean"),
        ),
        "kinds",
    )
    learn = kinds.filter("n > 0")
    if learn.isEmpty():
        predicted = rows.filter(~even).withColumn("amount", F.lit(0.0))
    else:
        numbers, flags = [f"{a}_number" for a in ATTRIBUTES], [f"{a}_flags" for a in ATTRIBUTES]
        regression = LinearRegression(
            labelCol="mean", weightCol="n", predictionCol="expected", solver="normal", regParam=1e-3
        )
        model = Pipeline(
            stages=[
                StringIndexer(inputCols=ATTRIBUTES, outputCols=numbers, handleInvalid="keep"),
                OneHotEncoder(inputCols=numbers, outputCols=flags, handleInvalid="keep"),
                VectorAssembler(inputCols=flags, outputCol="features"),
                regression,
            ]
        ).fit(learn)
        expected = model.transform(kinds).select(*ATTRIBUTES, "expected")
        known = join_back(rows, expected, ATTRIBUTES).select("user_id", "product_id", "purchase", "expected")
        above = F.sum(F.col("purchase") - F.col("expected")) / (F.count(F.lit(1)) + caution)
        products = known.filter(even).groupBy("product_id").agg(above.alias("above"))
        predicted = join_back(known.filter(~even), products, ["product_id"]).withColumn(
            "amount", F.col("expected") + F.coalesce("above", F.lit(0.0))
        )
    return predicted.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("purchase").cast("bigint").alias("actual_total"),
        F.sum("amount").alias("predicted_total"),
    )


# --- DuckDB statement of the same result, over the table ``purchases`` ---

BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT user_id, product_id FROM purchases),
everyone AS (SELECT count(DISTINCT user_id) AS n FROM bought),
products AS (
  SELECT product_id, count(*) AS buyers FROM bought WHERE product_id IS NOT NULL GROUP BY product_id
  HAVING count(*) * 100 >= 5 * (SELECT n FROM everyone)
),
common AS (SELECT b.* FROM bought b JOIN products USING (product_id)),
both_bought AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS buyers_both
  FROM common x JOIN common y ON x.user_id = y.user_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) * 100 >= 5 * (SELECT n FROM everyone)
)
SELECT product_a, product_b, buyers_both,
       buyers_both * (SELECT n FROM everyone)::DOUBLE / (a.buyers::DOUBLE * b.buyers) AS lift
FROM both_bought JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b
"""

BUYER_SUGGESTIONS_SQL = """
WITH buyers AS (SELECT user_id, min(occupation) AS occupation FROM purchases GROUP BY user_id),
bought AS (SELECT DISTINCT user_id, product_id FROM purchases WHERE product_id IS NOT NULL),
popular AS (SELECT occupation, product_id, count(*) AS buyers FROM bought JOIN buyers USING (user_id) GROUP BY ALL),
lacking AS (
  SELECT user_id, product_id, popular.buyers FROM buyers JOIN popular USING (occupation)
  ANTI JOIN bought USING (user_id, product_id)
)
SELECT user_id, CAST(row_number() OVER w AS INTEGER) AS position, product_id, buyers
FROM lacking WINDOW w AS (PARTITION BY user_id ORDER BY buyers DESC, encode(product_id)) QUALIFY position <= 5
"""
