"""Rearranged texts against plain Python slicing, and the exact way back."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewise.llm.fill_in_middle import BLOCK, BlockTree, fill_in_middle, rearranged_documents, restored
from tablewise.sources.tables import read_table

# Made-up texts: empty, marks inside, characters of one to four bytes, longer than many blocks.
ODD = [None, "", "a", "é", "<", "<P", "x<S>y", "🙂ž中a" * 3000, " a  b\n\nc ", "<P<S<M" * 50, "\0", "word " * 999]


def sliced(doc_id, text: str | None) -> tuple:
    """The expected result for characters, by slicing the text."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, keep, form = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or re.search("<[PSM]>", text) or keep % 100 >= 90:
        return text, "plain", n, None, None
    a, b = sorted((one % (n + 1), two % (n + 1)))
    parts = ["<P>" + text[:a], "<S>" + text[b:]]
    spm = form % 100 < 20
    return "".join(parts[::-1] if spm else parts) + "<M>" + text[a:b], "spm" if spm else "psm", n, a, b - a


def test_equals_plain_slicing(spark):
    rows = [(i, text, "kept", 5) for i, text in enumerate(ODD * 20)] + [(None, "no id", "kept", 5), (3, "again", "kept", 5)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, row STRING, form INT")
    out = fill_in_middle(docs)
    assert out.columns == ["doc_id", "text", "row", "form", "n_units", "prefix_chars", "middle_chars"]
    got = out.withColumn("back", restored(F.col("text"), F.col("form"))).collect()
    key = lambda r: str(r)
    assert sorted(((r.doc_id, r.text, r.form, *r[4:7]) for r in got), key=key) == sorted(
        ((r[0], *sliced(*r[:2])) for r in rows), key=key
    )
    assert sorted(r.back for r in got) == sorted(r[1] or "" for r in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"} and {r.row for r in got} == {"kept"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_documents_of_a_folder(spark, data_dir):
    folder, digest = f"{data_dir}/sf0.001", lambda t: hashlib.sha256(t.encode()).hexdigest()
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    expected = {i: (n, form, a, m, digest(out), digest(texts[i] or ""))
                for i, (out, form, n, a, m) in ((i, sliced(i, t)) for i, t in texts.items())}
    assert {r.doc_id: tuple(r)[1:] for r in rearranged_documents(spark, folder).collect()} == expected


@pytest.mark.parametrize("unit, pattern", [("character", r"(?s)."), ("word", r"^\s*\S*\s*|\S+\s*"), ("line", r"[^\n]*\n|[^\n]+$")])
def test_every_cut_falls_where_units_end(unit, pattern):
    text = ("žluť 🙂 kůň\n\n  a\tb " * (3 * BLOCK // 20)).lstrip()
    units = [u for u in re.findall(pattern, text, re.A) if u]
    assert "".join(units) == text
    tree = BlockTree(np.frombuffer(text.encode(), np.uint8), unit)
    assert (tree.n_units, tree.n_chars) == (len(units), len(text))
    ends = np.cumsum([0, *map(len, units)])
    for k in [*range(0, len(units), 37), len(units) - 1, len(units)]:
        assert tree.cut(k) == (len(text[: ends[k]].encode()), ends[k])
