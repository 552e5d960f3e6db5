"""Held-out accuracy of the language model, and its answers to odd texts."""

from __future__ import annotations

from tablewise.llm.language_id import SLICE, document_languages, fit, identify, slices
from tablewise.sources.tables import read_table


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    labels = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").collect()}
    got = document_languages(spark, folder).collect()
    assert sorted(r.doc_id for r in got) == sorted(labels)
    held = [r for r in got if r.held_out and r.lang_pred != "und"]
    right = [r.lang_pred == labels[r.doc_id] for r in held]
    assert len(held) > 150 and sum(right) / len(right) > 0.95
    assert all(0 <= r.score <= 1 for r in got)
    assert sum(r.rejected for r in got) < 0.03 * len(got)


def test_odd_texts(spark):
    # Made-up texts in two invented languages.
    rows = [(i, "lorem ipsum dolor", "aa", 1) for i in range(40)]
    rows += [(i + 40, "ĝiŝ ĥoŭ ĵeĉ", "bb", 1) for i in range(40)]
    odd = [(90, None, None, 1), (91, "123 --- ½", "aa", 1), (92, "", "aa", 1), (93, "DOLOR ipsum " * 9000, None, 1)]
    docs = spark.createDataFrame([*rows, *odd, odd[3]], "doc_id INT, text STRING, lang STRING, score INT")
    out = identify(docs, fit(docs))
    assert out.columns == ["doc_id", "text", "lang", "score", "lang_pred", "rejected"]
    got = {r.doc_id: (r.lang_pred, r.rejected) for r in out.collect()}
    assert [got[i] for i in (0, 50, 90, 91, 92, 93)] == [
        ("aa", False), ("bb", False), ("und", True), ("und", True), ("und", True), ("aa", False),
    ]
    assert identify(docs.limit(0), fit(docs.limit(0))).count() == 0
    assert {r.lang_pred for r in identify(docs, fit(docs.limit(0))).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Made-up texts; one document in a thousand is in the second language.
    rows = [(i, "ĝiŝ ĥoŭ ĵeĉ" if i % 1000 == 7 else f"lorem ipsum dolor {i}", "bb" if i % 1000 == 7 else "aa") for i in range(20000)]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, lang STRING")
    model = fit(docs, max_rows=200)
    assert model.languages == ["aa", "bb"]
    assert (model.predict("ĵeĉ ĥoŭ")[0], model.predict("dolor lorem")[0]) == ("bb", "aa")
    long = "dolor ipsum " * 900_000 + "x" * 3 * SLICE
    assert model.predict(long)[0] == "aa"
    pieces = list(slices(long))
    assert b"".join(pieces).decode() == long and max(map(len, pieces)) <= SLICE
