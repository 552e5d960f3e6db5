"""Dropping lines that many documents share, with built-in functions only.

Boilerplate such as menus, licences and footers repeats line by line across documents.
Lines are hashed, the distinct documents of every hash are counted through the smallest
and largest document id, and repeated lines are dropped by their position, so texts
never travel by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.common import lower_ascii, packed, sha256, unpacked
from tablewise.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
LAST_ID = 2**63 - 1

# The same result as deduplicated_lines over the view `documents`.
REPEATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(range(len(l))) AS pos, unnest(l) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), owners AS (
    SELECT key, min(doc_id) AS owner FROM keyed WHERE length(key) >= 10
    GROUP BY key HAVING count(DISTINCT doc_id) >= 2
), judged AS (
    SELECT doc_id, pos, line, owner IS NOT NULL AND doc_id <> owner AS dropped
    FROM keyed LEFT JOIN owners USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Drop from ``text`` every line that ``min_docs`` or more documents hold, except in
    the document with the smallest ``doc_id`` among them.

    Lines compare without surrounding white space and without the case of A-Z; keys
    shorter than ``min_chars`` code points always stay.  Returns the columns of ``docs``
    with the shortened ``text``, plus ``n_lines`` (before dropping) and ``n_dropped``;
    input columns of those two names are replaced.

    A null or empty text is one empty line and stays as it is.  Rows that share a
    ``doc_id`` are one document, so none of them loses a line to another; rows without an
    id count together as one document after all others.
    """
    rows = docs.select(
        packed(docs).alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.xxhash64("text").alias("version"),
    )
    lines = rows.select(
        "id", "version", F.posexplode(_lines(F.col("row.text"))).alias("pos", "line")
    ).withColumn("line", lower_ascii(F.btrim("line", F.lit(SPACES))))
    # Two hashes with different seeds: 128 bits tell any number of lines apart.
    hashed = lines.filter(F.char_length("line") >= min_chars).select(
        "id",
        "version",
        "pos",
        F.xxhash64("line").alias("h1"),
        F.xxhash64(F.lit(min_chars), "line").alias("h2"),
    )
    if min_docs == 2:
        shared = hashed.groupBy("h1", "h2").agg(
            F.min("id").alias("owner"), F.max("id").alias("last")
        ).filter("owner < last")
    else:
        shared = hashed.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one")).groupBy(
            "h1", "h2"
        ).agg(F.min("id").alias("owner"), F.count("one").alias("n")).filter(
            F.col("n") >= min_docs
        )
    dropped = (
        hashed.join(shared.select("h1", "h2", "owner"), ["h1", "h2"])
        .filter("id > owner")
        .groupBy("id", "version")
        .agg(F.collect_list("pos").alias("gone"))
    )
    joined = rows.join(dropped.hint("shuffle_hash"), ["id", "version"], "left").select(
        "row", "gone", _lines(F.col("row.text")).alias("lines")
    )
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, "gone"), lambda i: F.get("lines", i))
    counted = joined.select(
        "row",
        F.size("lines").cast("long").alias("n"),
        F.when(F.col("gone").isNotNull(), kept).alias("kept"),
    )
    return unpacked(
        counted,
        "row",
        docs.columns,
        text=F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(
            F.array_join("kept", "\n")
        ),
        n_lines=F.col("n"),
        n_dropped=F.when(F.col("kept").isNull(), F.lit(0).cast("long")).otherwise(
            F.col("n") - F.size("kept")
        ),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder: its lines, how many were dropped as repeated, and a
    digest of the text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", sha256(F.col("text")).alias("kept_sha256")
    )
