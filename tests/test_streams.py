"""Streaming jobs: results equal the batch analyses, and restarts neither lose nor
repeat input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewise.plans import football, notes
from tablewise.sources.tables import read_table
from tablewise.streaming import ingest_matches, stream_top_scoring_teams, stream_word_counts
from tablewise.streaming.common import current_totals


def _split_table(spark, src_folder, name, dst_folder, parts):
    """Copy a table into ``parts`` Parquet files, in line_id ranges."""
    path = f"{dst_folder}/{name}.parquet"
    read_table(spark, src_folder, name).repartitionByRange(parts, "line_id").sortWithinPartitions(
        "line_id"
    ).write.parquet(path)
    return sorted(f for f in os.listdir(path) if f.endswith(".parquet"))


def _stage(src_dir, files, dst_dir):
    os.makedirs(dst_dir, exist_ok=True)
    for f in files:
        os.link(f"{src_dir}/{f}", f"{dst_dir}/{f}")


def test_ingest_resumes_without_loss_or_repeats(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    files = _split_table(spark, src, "match_lines", f"{scratch}/all", 4)
    live = f"{scratch}/live"
    out = f"{scratch}/out"
    _stage(f"{scratch}/all/match_lines.parquet", files[:1], f"{live}/match_lines.parquet")
    # the first run must know the header, which lies in the first file
    first = ingest_matches(spark, live, out, max_files_per_trigger=1).count()
    _stage(f"{scratch}/all/match_lines.parquet", files[1:], f"{live}/match_lines.parquet")
    ingest_matches(spark, live, out, max_files_per_trigger=1)
    final = ingest_matches(spark, live, out)  # nothing new: a no-op rerun
    expected = football.parse_matches(read_table(spark, src, "match_lines"))
    assert 0 < first < final.count()
    assert final.count() == final.select("line_id").distinct().count()
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == football.reject_lines(read_table(spark, src, "match_lines")).count()


def test_running_totals_survive_restarts(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    files = _split_table(spark, src, "match_lines", f"{scratch}/all", 3)
    live = f"{scratch}/live"
    out = f"{scratch}/out"
    for i in range(len(files)):
        _stage(f"{scratch}/all/match_lines.parquet", files[i : i + 1], f"{live}/match_lines.parquet")
        got = stream_top_scoring_teams(spark, live, out=out, max_files_per_trigger=1)
    expected = football.top_scoring_teams(football.parse_matches(read_table(spark, src, "match_lines")))
    assert got.collect() == expected.collect()


def test_word_counts_stream_equals_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    files = _split_table(spark, src, "note_lines", f"{scratch}/all", 3)
    live = f"{scratch}/live"
    out = f"{scratch}/out"
    _stage(f"{scratch}/all/note_lines.parquet", files[:2], f"{live}/note_lines.parquet")
    stream_word_counts(spark, live, out=out, max_files_per_trigger=1)
    _stage(f"{scratch}/all/note_lines.parquet", files[2:], f"{live}/note_lines.parquet")
    got = stream_word_counts(spark, live, out=out)
    expected = notes.word_counts(read_table(spark, src, "note_lines"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert got.filter(F.col("word") == "").count() <= 1


def test_replayed_batch_after_a_crash_counts_no_line_twice(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    files = _split_table(spark, src, "match_lines", f"{scratch}/all", 2)
    live = f"{scratch}/live"
    out = f"{scratch}/out"
    _stage(f"{scratch}/all/match_lines.parquet", files, f"{live}/match_lines.parquet")
    first = stream_top_scoring_teams(spark, live, out=out, max_files_per_trigger=1).collect()
    commits = f"{out}/_checkpoints/totals/commits"
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # simulate a stop after the batch was published but before Spark recorded it
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    again = stream_top_scoring_teams(spark, live, out=out, max_files_per_trigger=1).collect()
    assert again == first


def test_totals_are_those_of_the_latest_complete_batch(spark, scratch):
    path, schema = f"{scratch}/totals", "k STRING, v BIGINT"
    assert current_totals(spark, path, schema).count() == 0
    for batch in (2, 10):
        spark.createDataFrame([("a", batch)], schema).write.parquet(f"{path}/batch-{batch:012d}-x")
    os.makedirs(f"{path}/batch-{11:012d}-x")  # stopped while writing
    assert [tuple(r) for r in current_totals(spark, path, schema).collect()] == [("a", 10)]


def test_ingest_starts_after_a_stop_while_noting_the_header(spark, data_dir, scratch, monkeypatch):
    src, out = f"{data_dir}/sf0.001", f"{scratch}/out"

    class Stop(Exception):
        pass

    def stopped(spark, path, data):
        os.makedirs(out, exist_ok=True)
        open(f"{path}.1a2b3c4d.part", "w").close()  # what a cut-off write leaves
        raise Stop

    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr("tablewise.streaming.matches.write_bytes", stopped)
        ingest_matches(spark, src, out)
    expected = football.parse_matches(read_table(spark, src, "match_lines"))
    assert ingest_matches(spark, src, out).count() == expected.count()


def test_ingest_started_before_any_file_arrives(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    files = _split_table(spark, src, "match_lines", f"{scratch}/all", 2)
    live = f"{scratch}/live"
    out = f"{scratch}/out"
    os.makedirs(f"{live}/match_lines.parquet")
    assert ingest_matches(spark, live, out).count() == 0
    _stage(f"{scratch}/all/match_lines.parquet", files, f"{live}/match_lines.parquet")
    final = ingest_matches(spark, live, out)
    expected = football.parse_matches(read_table(spark, src, "match_lines"))
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_word_counts_stream_on_rocksdb_state(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    got = stream_word_counts(spark, src, out=f"{scratch}/out", state_store="rocksdb")
    expected = notes.word_counts(read_table(spark, src, "note_lines"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_single_file_table_is_streamed_from_a_uri(spark, data_dir, scratch):
    src = f"file://{data_dir}/sf0.001"
    got = ingest_matches(spark, src, f"{scratch}/out")
    expected = football.parse_matches(read_table(spark, src, "match_lines"))
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
