"""The stages one after the other on made-up documents and on the test tables."""

from __future__ import annotations

from corpus_pipeline import STAGES, drop_benchmark_texts, run


def test_stages_keep_the_columns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True)
    assert sizes[-1] > 0.5 * sizes[0]
    tokens = run(spark, folder)
    assert tokens.count() == sizes[-1]
    assert tokens.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]


def test_benchmark_passages_leave_the_kept_documents(spark, scratch):
    # Made-up texts: a long document quotes a whole benchmark item.
    item = " ".join(f"item{i}" for i in range(59))
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, f"{'word ' * 2000}{item} end", "en", "x", 0), (2, "clean text", "en", "x", 10), (3, item, "en", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT")
    out = drop_benchmark_texts(spark, docs, scratch)
    assert out.schema == docs.schema
    got = {r.doc_id: (r.text, r.n_chars) for r in out.collect()}
    assert got == {1: ("word " * 2000 + " end", 10_004), 2: ("clean text", 10)}


def test_odd_tables_go_through_all_stages(spark, scratch):
    # Made-up rows: repeated ones, null and empty texts, no id, and no language label at all.
    schema = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
    rows = [(1, "one short text\nof two lines", None, None, None)] * 3 + [(2, None, None, "x", 0), (3, "", None, "x", 0)]
    rows += [(None, "a text without an id", None, "x", 1), (5, "123 456", None, "x", 7)]
    spark.createDataFrame([(1, None)], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/a/benchmark.parquet")
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/a/documents.parquet")
    got = sorted((r.doc_id or 0, r.n_tokens) for r in run(spark, f"{scratch}/a").collect())
    assert [doc_id for doc_id, _ in got] == [0, 1, 1, 1, 2, 5]
    assert [n > 0 for _, n in got] == [True, True, True, True, False, True]
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/b/documents.parquet")
    spark.createDataFrame([], "item_id BIGINT, text STRING").write.parquet(f"{scratch}/b/benchmark.parquet")
    assert run(spark, f"{scratch}/b").count() == 0
