"""Electric-vehicle registrations: city, county, make and model tables.

Input is ``registrations`` (17 columns, see ``tablewise.sources.tables.SCHEMAS``).
Texts are compared as stored -- case and spaces matter -- and null keys form groups
of their own.  Repeated rows are counted each time unless deduplicated first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewise.functions.strings import strip_control
from tablewise.operators.aggregates import conditional_share
from tablewise.operators.groups import join_back, keep_group_first, keep_group_max
from tablewise.operators.nearby import sum_within
from tablewise.operators.ordering import first_and_last, top_k
from tablewise.sources.tables import SCHEMAS

REGISTRATION_COLUMNS = [f.name for f in SCHEMAS["registrations"].fields]


def raw_line(columns: list[str] = REGISTRATION_COLUMNS) -> Column:
    """The row as a raw CSV line: columns joined by commas, null as empty, no quoting."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def line_contains(needle: str, columns: list[str] = REGISTRATION_COLUMNS) -> Column:
    """Whether the row's raw line (see :func:`raw_line`) contains ``needle``.

    Without a comma in the needle, an occurrence lies inside one field, so each
    field is tested on its own and the line is never built; a needle with a comma
    may span fields and is tested against the rendered line.
    """
    if "," in needle:
        return raw_line(columns).contains(needle)
    return reduce(
        lambda a, b: a | b,
        [F.coalesce(F.col(c).cast("string"), F.lit("")).contains(needle) for c in columns],
    )


def top_cities_by_substring(df: DataFrame, needle: str = "BMW", k: int = 5) -> DataFrame:
    """The ``k`` cities with most rows whose raw line contains ``needle`` anywhere.

    Matching is case-sensitive over the whole rendered line (VIN and every other
    field included), as a scan of the raw CSV lines would count.  A null city counts
    as the empty string.  Ties by city name.
    """
    counts = (
        df.filter(line_contains(needle))
        .groupBy(F.coalesce(F.col("city"), F.lit("")).alias("city"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return top_k(counts, [F.col("n").desc(), F.col("city").asc()], k)


def city_counts_for_make(df: DataFrame, make: str = "BMW") -> DataFrame:
    """Rows of exactly one make per city, most first (ties by city, null first)."""
    return (
        df.filter(F.col("make") == make)
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("city").asc_nulls_first())
    )


def utility_vehicles(df: DataFrame) -> DataFrame:
    """Per electric utility: the vehicles it supplies, and the battery-only ones among them.

    A registration may name several utilities, joined by ``||``; the vehicle counts in full
    for each.  Repeated rows of a vehicle count once.
    """
    named = df.select(
        "vehicle_id",
        (F.col("vehicle_type") == "Battery Electric Vehicle (BEV)").alias("battery"),
        F.explode(F.split("utility", r"\|\|", -1)).alias("utility"),
    ).filter("utility <> ''")
    vehicles = named.groupBy("utility", "vehicle_id").agg(F.max("battery").alias("battery"))
    return vehicles.groupBy("utility").agg(
        F.count("vehicle_id").alias("vehicles"), F.count_if("battery").alias("battery_vehicles")
    )


def county_avg_model_year(df: DataFrame, ordered: bool = True) -> DataFrame:
    """Mean model year per county, newest first (nulls last), ties by county."""
    out = df.groupBy("county").agg(F.avg("model_year").alias("avg_model_year"))
    if ordered:
        out = out.orderBy(
            F.col("avg_model_year").desc_nulls_last(), F.col("county").asc_nulls_first()
        )
    return out


def county_year_extremes(df: DataFrame) -> DataFrame:
    """The first (``newest``) and last (``oldest``) county of :func:`county_avg_model_year`.

    A county whose mean is null sorts last, so it is reported as oldest.  Both rows
    come from one global aggregate over the per-county means.
    """
    return extremes_from_means(county_avg_model_year(df, ordered=False))


def extremes_from_means(means: DataFrame) -> DataFrame:
    """:func:`county_year_extremes` from the per-county means."""
    key = [
        F.col("avg_model_year").isNull(),
        -F.col("avg_model_year"),
        F.col("county").isNotNull(),
        F.col("county"),
    ]
    return first_and_last(
        means, key, ["county", "avg_model_year"], labels=("newest", "oldest")
    )


def model_share_by_county(
    df: DataFrame, model: str = "MODEL 3", more_than: int = 10, ordered: bool = True
) -> DataFrame:
    """Share of one model among all rows per county, for counties above a size.

    ``model_pct = (model_cars / total_cars) * 100``; the make is not checked.
    Highest share first, ties by county (null first).
    """
    out = conditional_share(
        df,
        ["county"],
        F.col("model") == model,
        total_name="total_cars",
        match_name="model_cars",
        pct_name="model_pct",
        more_than=more_than,
    )
    if ordered:
        out = out.orderBy(F.col("model_pct").desc(), F.col("county").asc_nulls_first())
    return out


def top_share_county(df: DataFrame, model: str = "MODEL 3", more_than: int = 10) -> DataFrame:
    """The leading county of :func:`model_share_by_county`; no row if none qualifies."""
    return top_share_from_shares(model_share_by_county(df, model, more_than, ordered=False))


def top_share_from_shares(shares: DataFrame) -> DataFrame:
    """:func:`top_share_county` from the rows of :func:`model_share_by_county`."""
    return top_k(
        shares, [F.col("model_pct").desc(), F.col("county").asc_nulls_first()], 1
    ).select("county", "model_pct")


def model_avg_age(df: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Rows and mean age per make and model, youngest first (nulls first).

    Age is ``as_of_year - model_year``, not clamped; ``as_of_year`` defaults to the
    current calendar year.
    """
    year = F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())
    return (
        df.groupBy("make", "model")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.avg(year - F.col("model_year")).alias("avg_age"),
        )
        .orderBy(
            F.col("avg_age").asc_nulls_first(),
            F.col("make").asc_nulls_first(),
            F.col("model").asc_nulls_first(),
        )
    )


def city_top_make(df: DataFrame) -> DataFrame:
    """Per city, the make or makes with most rows; ties kept."""
    counts = df.groupBy("city", "make").agg(F.count(F.lit(1)).alias("n"))
    return keep_group_max(counts, ["city"], "n").select("city", "make", "n")


def county_make_rank(df: DataFrame) -> DataFrame:
    """Rank of each make within its county by rows; ties share a rank.

    The window runs on the per-(county, make) counts, at most one row per make.
    """
    counts = df.groupBy("county", "make").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("county").orderBy(F.col("n").desc())
    return counts.select("county", "make", "n", F.rank().over(w).cast("int").alias("make_rank"))


def range_by_make(df: DataFrame) -> DataFrame:
    """Per make: rows, rows with a researched electric range (above 0), and the mean
    and largest researched range.  A range of 0 means "not researched" and a null
    range is unknown; neither enters the mean or the maximum."""
    researched = F.when(F.col("electric_range") > 0, F.col("electric_range"))
    return df.groupBy("make").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count(researched).alias("researched"),
        F.avg(researched).alias("avg_range"),
        F.max(researched).alias("max_range"),
    )


def dedupe(df: DataFrame) -> DataFrame:
    """One row per distinct row of all 17 columns, which is one row per vehicle.

    Planned as a hash aggregate keyed on the whole row (combined in each task before
    the shuffle); deduplicating on ``vehicle_id`` alone would need ``first`` of every
    other column, which Spark aggregates by sorting.
    """
    return df.select(*REGISTRATION_COLUMNS).distinct()


def one_spelling(vehicles: DataFrame, column: str) -> DataFrame:
    """``column`` without outer spaces and controls, in one spelling per lower-cased value.

    The spelling is the one most rows have, of equally common ones the smallest.  Null stays
    null.
    """
    rows = vehicles.withColumn(column, strip_control(column))
    rows = rows.withColumn("_folded", F.lower(column))
    counts = rows.filter(F.col(column).isNotNull()).groupBy("_folded", column).agg(F.count(F.lit(1)).alias("_n"))
    chosen = keep_group_first(counts, ["_folded"], "_n", column).select("_folded", F.col(column).alias("_chosen"))
    return join_back(rows, chosen, ["_folded"]).withColumn(column, F.col("_chosen")).select(*vehicles.columns)


def changed_vehicles(kept: DataFrame, snapshot: DataFrame) -> DataFrame:
    """``vehicle_id`` and ``change`` of every vehicle in which two tables differ.

    Both have one row per vehicle.  ``change`` is ``added`` (in ``snapshot`` only), ``removed``
    (in ``kept`` only) or ``changed`` (any column differs; null equals null only).
    """
    old, new = (
        df.select(F.col("vehicle_id").alias(f"_{side}_id"), F.struct(*REGISTRATION_COLUMNS).alias(side))
        for df, side in ((kept, "old"), (snapshot, "new"))
    )
    change = (
        F.when(F.col("_old_id").isNull(), "added")
        .when(F.col("_new_id").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    both = old.join(new, F.col("_old_id") == F.col("_new_id"), "full")
    return both.select(F.coalesce("_new_id", "_old_id").alias("vehicle_id"), change.alias("change")).filter(
        "change IS NOT NULL"
    )


def vehicles_within_reach(df: DataFrame, km: float = 5) -> DataFrame:
    """Per distinct ``location``, the number of vehicles registered at most ``km`` away.

    Distances are great circles on a sphere of 6371 km radius.  Copies of a vehicle count once;
    locations not of the form ``POINT (longitude latitude)`` are left out.
    """
    form = r"^POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)$"
    places = (
        df.filter(F.col("location").rlike(form))
        .select("vehicle_id", "location")
        .distinct()
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    degrees = [F.regexp_extract("location", form, i).cast("double") for i in (1, 2)]
    placed = places.select("location", "vehicles", *[d.alias(c) for d, c in zip(degrees, ("lon", "lat"), strict=True)])
    return sum_within(placed, "location", "vehicles", km)


# --- DuckDB statements of the same results, over the raw table ``registrations`` ---

_RAW_LINE_SQL = "concat_ws(',', " + ", ".join(
    f"coalesce(CAST({c} AS VARCHAR), '')" for c in REGISTRATION_COLUMNS
) + ")"

TOP_CITIES_BY_SUBSTRING_SQL = f"""
SELECT coalesce(city, '') AS city, count(*) AS n FROM registrations
WHERE contains({_RAW_LINE_SQL}, 'BMW')
GROUP BY 1 ORDER BY n DESC, city ASC LIMIT 5
"""

CITY_COUNTS_FOR_MAKE_SQL = """
SELECT city, count(*) AS n FROM registrations WHERE make = 'BMW'
GROUP BY city ORDER BY n DESC, city ASC NULLS FIRST
"""

COUNTY_AVG_MODEL_YEAR_SQL = """
SELECT county, avg(model_year) AS avg_model_year FROM registrations
GROUP BY county ORDER BY avg_model_year DESC NULLS LAST, county ASC NULLS FIRST
"""

COUNTY_YEAR_EXTREMES_SQL = """
WITH m AS (SELECT county, avg(model_year) AS avg_model_year FROM registrations GROUP BY county),
o AS (SELECT *, row_number() OVER (ORDER BY avg_model_year DESC NULLS LAST, county ASC NULLS FIRST) AS pos,
             count(*) OVER () AS cnt FROM m)
SELECT 'newest' AS extreme, county, avg_model_year FROM o WHERE pos = 1
UNION ALL
SELECT 'oldest', county, avg_model_year FROM o WHERE pos = cnt
"""

MODEL_SHARE_BY_COUNTY_SQL = """
SELECT county, count(*) AS total_cars, count(*) FILTER (WHERE model = 'MODEL 3') AS model_cars,
       CAST(count(*) FILTER (WHERE model = 'MODEL 3') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS model_pct
FROM registrations GROUP BY county HAVING count(*) > 10
ORDER BY model_pct DESC, county ASC NULLS FIRST
"""

TOP_SHARE_COUNTY_SQL = """
SELECT county, model_pct FROM (
  SELECT county,
         CAST(count(*) FILTER (WHERE model = 'MODEL 3') AS DOUBLE) / CAST(count(*) AS DOUBLE) * 100 AS model_pct
  FROM registrations GROUP BY county HAVING count(*) > 10)
ORDER BY model_pct DESC, county ASC NULLS FIRST LIMIT 1
"""

MODEL_AVG_AGE_SQL = """
SELECT make, model, count(*) AS total,
       avg(CAST(year(current_date) AS INTEGER) - model_year) AS avg_age
FROM registrations GROUP BY make, model
ORDER BY avg_age ASC NULLS FIRST, make ASC NULLS FIRST, model ASC NULLS FIRST
"""

CITY_TOP_MAKE_SQL = """
WITH c AS (SELECT city, make, count(*) AS n FROM registrations GROUP BY city, make)
SELECT city, make, n FROM c
WHERE n = (SELECT max(n) FROM c c2 WHERE c2.city IS NOT DISTINCT FROM c.city)
"""

COUNTY_MAKE_RANK_SQL = """
WITH c AS (SELECT county, make, count(*) AS n FROM registrations GROUP BY county, make)
SELECT county, make, n, CAST(rank() OVER (PARTITION BY county ORDER BY n DESC) AS INTEGER) AS make_rank
FROM c
"""

RANGE_BY_MAKE_SQL = """
SELECT make, count(*) AS vehicles,
       count(*) FILTER (WHERE electric_range > 0) AS researched,
       avg(electric_range) FILTER (WHERE electric_range > 0) AS avg_range,
       max(electric_range) FILTER (WHERE electric_range > 0) AS max_range
FROM registrations GROUP BY make
"""

DEDUPE_SQL = "SELECT DISTINCT * FROM registrations"

REGISTRATIONS_RUN_SQL = f"""
WITH c AS (SELECT county, count(*) AS n FROM registrations GROUP BY county)
SELECT * FROM (VALUES
  ('top_cities_by_substring', (SELECT least(5, count(DISTINCT coalesce(city, ''))) FROM registrations
                                WHERE contains({_RAW_LINE_SQL}, 'BMW'))),
  ('city_counts_for_make', (SELECT count(*) FROM (SELECT DISTINCT city FROM registrations WHERE make = 'BMW'))),
  ('county_avg_model_year', (SELECT count(*) FROM c)),
  ('county_year_extremes', (SELECT CASE WHEN count(*) > 0 THEN 2 ELSE 0 END FROM c)),
  ('model_share_by_county', (SELECT count(*) FROM c WHERE n > 10)),
  ('top_share_county', (SELECT least(1, count(*)) FROM c WHERE n > 10)),
  ('model_avg_age', (SELECT count(*) FROM (SELECT DISTINCT make, model FROM registrations)))
) AS t(output, n_rows)
"""

CLEAN_SQL = r"""
WITH v AS (SELECT DISTINCT * FROM registrations),
s AS (
  SELECT *, regexp_replace(make, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS m,
         regexp_replace(city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS c FROM v
),
makes AS (SELECT lower(m) AS k, m FROM s GROUP BY m
          QUALIFY row_number() OVER (PARTITION BY lower(m) ORDER BY count(*) DESC, encode(m)) = 1),
cities AS (SELECT lower(c) AS k, c FROM s WHERE c IS NOT NULL GROUP BY c
           QUALIFY row_number() OVER (PARTITION BY lower(c) ORDER BY count(*) DESC, encode(c)) = 1)
SELECT s.* EXCLUDE (m, c) REPLACE (makes.m AS make, cities.c AS city)
FROM s JOIN makes ON makes.k = lower(s.m) LEFT JOIN cities ON cities.k = lower(s.c)
"""

WITHIN_REACH_SQL = r"""
WITH places AS (
  SELECT location, count(DISTINCT vehicle_id) AS n,
         radians(CAST(regexp_extract(location, '\((\S+) ', 1) AS DOUBLE)) AS lon,
         radians(CAST(regexp_extract(location, ' (\S+)\)', 1) AS DOUBLE)) AS lat
  FROM registrations WHERE regexp_full_match(location, 'POINT \(-?[0-9]+(\.[0-9]+)? -?[0-9]+(\.[0-9]+)?\)')
  GROUP BY location
)
SELECT a.location, CAST(sum(b.n) AS BIGINT) AS vehicles FROM places a JOIN places b
ON 2 * 6371 * asin(least(1, sqrt(sin((a.lat - b.lat) / 2) ** 2
                                 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 5
GROUP BY a.location
"""
