"""Line deduplication against the SQL statement and a plain Python reading."""

from __future__ import annotations

import duckdb
import pytest

from tablewise.llm.line_dedup import (
    REPEATED_LINES_SQL,
    deduplicated_lines,
    drop_repeated_lines,
)

SCHEMA = "doc_id BIGINT, text STRING, gone STRING, n_lines INT"


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_equals_sql(spark, data_dir, size):
    con = duckdb.connect()
    con.execute(
        f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/{size}/documents.parquet')"
    )
    expected = sorted(con.execute(REPEATED_LINES_SQL).fetchall())
    got = sorted(tuple(r) for r in deduplicated_lines(spark, f"{data_dir}/{size}").collect())
    assert got == expected
    assert sum(r[2] for r in got) > 0


def test_odd_rows(spark):
    # Made-up rows: nulls, repeated rows, clashing column names, a very long text.
    long_text = "\n".join(["A shared line here"] * 5000)
    docs = spark.createDataFrame(
        [
            (3, " A SHARED line here\t\nown line of three", "x", 1),
            (1, "a shared line here\na shared line here", "x", 1),
            (2, long_text, None, None),
            (5, None, "x", 1),
            (6, "", "x", 1),
            (7, "short\nshort", "x", 1),
            (8, "short\nÄ shared line here", "x", 1),
            (9, "ä shared line here", "x", 1),
            (10, "twice the same row", "x", 1),
            (10, "twice the same row", "x", 1),
            (None, "a shared line here\nlast", "x", 1),
        ],
        SCHEMA,
    )
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "gone", "n_lines", "n_dropped"]
    got = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in out.collect()}
    assert out.count() == 11
    assert got == {
        (3, "own line of three", 2, 1),
        (1, "a shared line here\na shared line here", 2, 0),
        (2, "", 5000, 5000),
        (5, None, 1, 0),
        (6, "", 1, 0),
        (7, "short\nshort", 2, 0),
        (8, "short\nÄ shared line here", 2, 0),
        (9, "ä shared line here", 1, 0),
        (10, "twice the same row", 1, 0),
        (None, "last", 2, 1),
    }
    assert drop_repeated_lines(docs.limit(0)).count() == 0
