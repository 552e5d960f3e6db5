"""Sources, sinks and generic operators on small inputs built here; all rows and
lines are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tablewise.operators import (
    first_and_last,
    join_many_to_one_side,
    keep_group_first,
    keep_group_max,
    parse_delimited,
    rank_by_value,
    unpivot_pairs,
)
from tablewise.sources import (
    SchemaMismatch,
    from_rows,
    read_csv,
    read_lines,
    validate_schema,
    write_csv,
    write_lines,
)


def test_from_rows_keeps_a_non_nullable_schema(spark):
    schema = StructType(
        [StructField("name", StringType(), False), StructField("year", IntegerType(), False)]
    )
    df = from_rows(spark, [("a", 1990), ("b", 1995)], schema)
    assert df.schema == schema
    assert df.orderBy("name").collect()[1].year == 1995


def test_text_round_trip_keeps_awkward_lines(spark, scratch):
    # made-up lines with the characters that usually get lost
    values = ["", " ", "  lead", "trail  ", "a\tb", "no break", "cr\rinside", "é", "é"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_id BIGINT, value STRING")
    write_lines(df, f"{scratch}/text", order_by="line_id")
    back = [r.value for r in read_lines(spark, f"{scratch}/text").collect()]
    assert sorted(back) == sorted(values)


def test_line_positions_restore_file_order(spark, scratch):
    for name, n in (("b.txt", 3), ("a.txt", 4)):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as fh:
            fh.write("".join(f"{name}:{i}\n" for i in range(n)))
    df = read_lines(spark, scratch, with_position=True)
    ordered = [r.value for r in df.orderBy("file_path", "file_offset", "row_in_split").collect()]
    assert ordered == [f"a.txt:{i}" for i in range(4)] + [f"b.txt:{i}" for i in range(3)]


def test_csv_round_trip_keeps_nulls_and_text(spark, scratch):
    df = spark.createDataFrame([(1, "4+", None), (2, None, 7)], "a INT, b STRING, c INT")
    write_csv(df, f"{scratch}/csv")
    strings = read_csv(spark, f"{scratch}/csv")
    assert [f.dataType for f in strings.schema.fields] == [StringType()] * 3
    assert sorted(tuple(r) for r in strings.collect()) == [("1", "4+", None), ("2", None, "7")]
    inferred = read_csv(spark, f"{scratch}/csv", infer=True)
    assert [f.dataType for f in inferred.schema.fields] == [IntegerType(), StringType(), IntegerType()]


def test_schema_check_lists_every_problem(spark):
    df = spark.createDataFrame([(1, "x")], "course_id STRING, course_name STRING")
    with pytest.raises(SchemaMismatch) as err:
        validate_schema(df, "electives")
    assert "course_id is string" in str(err.value) and "missing column student_id" in str(err.value)


def test_parse_delimited_by_position(spark):
    lines = spark.createDataFrame([("a, 1 ,x",), ("b,zz",), ("c",)], "value STRING")
    out = parse_delimited(
        lines, [(0, "k", "string"), (1, "n", "int"), (2, "t", "string")], required=["n"], min_fields=2
    )
    assert [tuple(r) for r in out.collect()] == [("a", 1, "x")]


def test_unpivot_pairs(spark):
    df = spark.createDataFrame([(1, "A", 2, "B", 3)], "id INT, h STRING, hs INT, a STRING, as_ INT")
    rows = unpivot_pairs(df, [("h", "hs"), ("a", "as_")], ["team", "goals"], keep=("id",)).collect()
    assert [tuple(r) for r in rows] == [(1, "A", 2), (1, "B", 3)]


def test_first_and_last_follow_the_key(spark):
    df = spark.createDataFrame([("x", 3), ("y", None), ("z", 5)], "k STRING, v INT")
    key = [F.col("v").isNull(), -F.col("v"), F.col("k")]
    rows = [tuple(r) for r in first_and_last(df, key, ["k", "v"]).collect()]
    assert rows == [("first", "z", 5), ("last", "y", None)]
    assert first_and_last(df.filter("false"), key, ["k", "v"]).count() == 0


def _random_groups(seed: int, n: int):
    rnd = random.Random(seed)
    return [
        (rnd.choice(["a", "b", None]), rnd.choice([None, *range(6)]), i) for i in range(n)
    ]


@pytest.mark.parametrize("seed", range(4))
def test_rank_by_value_equals_brute_force(spark, seed):
    rows = _random_groups(seed, 60)
    df = spark.createDataFrame(rows, "g STRING, v INT, id INT")
    got = {r.id: r.rank for r in rank_by_value(df, ["g"], "v").collect()}
    for g, v, i in rows:
        same = [w for h, w, _ in rows if h == g]
        if v is None:
            expected = 1 + sum(w is not None for w in same)
        else:
            expected = 1 + sum(w is not None and w > v for w in same)
        assert got[i] == expected


@pytest.mark.parametrize("seed", range(3))
def test_group_winners_equal_brute_force(spark, seed):
    rows = _random_groups(seed, 50)
    df = spark.createDataFrame(rows, "g STRING, v INT, id INT")
    best = {}
    for g, v, _ in rows:
        if v is not None:
            best[g] = max(best.get(g, v), v)
    expected = sorted(i for g, v, i in rows if v is not None and v == best[g])
    for few_groups in (False, True):
        got = sorted(r.id for r in keep_group_max(df, ["g"], "v", few_groups).collect())
        assert got == expected
    one = {r.g: r.id for r in keep_group_first(df, ["g"], "v", "id").collect()}
    for g in {r[0] for r in rows}:
        members = [(v, i) for h, v, i in rows if h == g]
        non_null = [m for m in members if m[0] is not None]
        if non_null:
            top = max(v for v, _ in non_null)
            assert one[g] == min(i for v, i in non_null if v == top)


@pytest.mark.parametrize("how", ["inner", "left", "right", "full"])
def test_hot_key_join_equals_plain_join(spark, how):
    rnd = random.Random(7)
    left = spark.createDataFrame(
        [(k, f"L{k}") for k in ["h", "x", "y", None, "lonely"]], "k STRING, lv STRING"
    )
    right = spark.createDataFrame(
        [(rnd.choice(["h"] * 8 + ["x", "z", None]), i) for i in range(200)], "k STRING, rv INT"
    )
    plain = left.join(right, "k", how)
    split = join_many_to_one_side(left, right, "k", how)
    assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, split.collect()), key=repr)



@pytest.mark.parametrize("seed", range(3))
def test_gap_to_next_equals_lead_over_a_window(spark, seed):
    from pyspark.sql import Window

    from tablewise.operators import with_gap_to_next

    rows = [(g, float(v), i) for g, v, i in _random_groups(seed, 60) if v is not None]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE, id INT")
    w = Window.partitionBy("g").orderBy("v", "id")
    expected = df.select(
        "id", F.coalesce(F.lead("v").over(w) - F.col("v"), F.lit(0.0)).alias("gap")
    )
    got = with_gap_to_next(df, ["g"], "v", ["id"]).select("id", "gap")
    assert sorted(got.collect()) == sorted(expected.collect())


def test_line_positions_restore_order_across_splits_of_one_file(spark, scratch):
    lines = [f"line {i:03d} " + "x" * (i % 7) for i in range(200)]
    with open(f"{scratch}/big.txt", "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "512")
    try:
        df = read_lines(spark, scratch, with_position=True)
        assert df.rdd.getNumPartitions() > 1
        ordered = [r.value for r in df.orderBy("file_path", "file_offset", "row_in_split").collect()]
    finally:
        spark.conf.set(key, before)
    assert ordered == lines


def _java_space_split(text: str) -> list[str]:
    """What Java's ``text.split(" ")`` returns."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_space_tokens_follow_java_split(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from tablewise.functions.strings import space_tokens

    samples: list[str] = []

    @settings(max_examples=200, database=None)
    @given(st.text(alphabet=" a\tb ", max_size=8))
    def collect(text):
        samples.append(text)

    collect()
    df = spark.createDataFrame([(t,) for t in samples], "v STRING")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [_java_space_split(t) for t in samples]


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("parts", ["true", "false"])
def test_value_steps_equal_plain_windows(spark, seed, parts):
    from pyspark.sql import Window

    from tablewise.operators import value_steps

    rnd = random.Random(seed)
    # made-up rows: one dense group with many distinct values, one small, nulls included
    rows = [("dense", float(rnd.randint(0, 200)), i) for i in range(150)]
    rows += [("small", rnd.choice([None, 1.0, 2.0]), 1000 + i) for i in range(8)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE, id INT")
    # without coalescing, groups this small are cut into several ranges of values
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", parts)
    steps = {
        (r.g, r.v): (r._n, r._last.id, r._next, r._rank_desc)
        for r in value_steps(df, ["g"], "v", ["id"]).collect()
    }
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    distinct = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("last"))
    up = Window.partitionBy("g").orderBy(F.col("v").asc())
    down = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expected = {
        (r.g, r.v): (r.n, r.last, r.nxt, r.rk)
        for r in distinct.select(
            "g", "v", "n", "last",
            F.lead("v").over(up).alias("nxt"),
            (F.sum("n").over(down) - F.col("n") + 1).cast("int").alias("rk"),
        ).collect()
    }
    assert steps == expected


def test_value_steps_with_two_tiebreaks(spark):
    from tablewise.operators import value_steps

    # made-up rows: ties on the value and on the first tiebreak
    rows = [("g", 10.0, "b", 1), ("g", 10.0, "b", 7), ("g", 10.0, "a", 9), ("g", 20.0, "a", 2)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE, name STRING, id INT")
    got = {
        r.v: (r._n, tuple(r._last), r._next, r._rank_desc)
        for r in value_steps(df, ["g"], "v", ["name", "id"]).collect()
    }
    assert got == {10.0: (3, ("b", 7), 20.0, 2), 20.0: (1, ("a", 2), None, 1)}


def test_csv_keeps_text_to_the_character(spark, scratch):
    rows = [(1, " padded\t"), (2, ""), (3, None), (4, 'say "x", y'), (5, "\\"), (6, "4+")]
    df = spark.createDataFrame(rows, "n INT, t STRING")
    write_csv(df, f"{scratch}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{scratch}/csv", infer=True).collect())) == rows
    text = sorted(map(tuple, read_csv(spark, f"{scratch}/csv").collect()))
    assert text == [(str(n), t) for n, t in rows]


def test_space_only_lines_ending_in_other_white_space(spark):
    from tablewise.functions.strings import space_tokens

    lines = ["  \r", "  \u2028", "  ", " \u0085"]
    df = spark.createDataFrame([(t,) for t in lines], "v STRING")
    got = [r[0] for r in df.select(space_tokens("v")).collect()]
    assert got == [_java_space_split(t) for t in lines]
