"""SimHash fingerprints and groups against plain Python over all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tablewise.llm.components import connected
from tablewise.llm.pairs import in_cells
from tablewise.llm.common import workspace
from tablewise.llm.simhash_dedup import document_fingerprints, drop_near_duplicates, near_duplicates
from tablewise.sources.tables import read_table


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_documents_equal_all_pairs(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    prints = {r.doc_id: simhash(r.text) for r in read_table(spark, folder, "documents").collect()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    groups = smallest_reachable(prints, links)
    assert len(links) > 5
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in document_fingerprints(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}


def test_links_through_large_keys(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(350)] + [(i, i + 1) for i in range(500, 600)]
    df = spark.createDataFrame(links, "a BIGINT, b BIGINT")
    got = {r.id: r.component for r in connected(df, workspace(spark, "test")).collect()}
    want = smallest_reachable({i for link in links for i in link}, links)
    assert got == {i: c for i, c in want.items() if i != c}


def test_every_two_rows_of_a_key_meet_once(spark):
    rows = spark.createDataFrame([(k, i) for k, n in ((1, 30), (2, 4), (3, 1)) for i in range(n)], "k INT, i INT")
    cells = in_cells(rows, ["k"], "i", cell=8)
    a, b = cells.alias("a"), cells.alias("b")
    met = a.join(b, ["k", "low", "high"]).filter("a.i < b.i AND (low = high OR a.part <> b.part)")
    pairs = [(r.k, r.x, r.y) for r in met.selectExpr("k", "a.i x", "b.i y").collect()]
    assert len(pairs) == len(set(pairs)) == 30 * 29 // 2 + 6


def test_odd_rows(spark):
    # Made-up texts: copies, a near copy, texts without words, repeated and missing ids.
    text = " ".join(f"word{i}" for i in range(400))
    rows = [
        (5, text, "x"), (3, text.upper(), "x"), (9, text.replace("word399", "end"), None), (4, None, "x"),
        (2, " \n", "x"), (7, "one two", "x"), (7, "one two", "x"), (None, "three four five", "x"), (None, text, "x"),
        (8, "alone in this", "x"), (8, "another version", "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id INT, text STRING, component_id STRING")
    out = near_duplicates(docs)
    assert out.columns == ["doc_id", "text", "component_id", "fingerprint"]
    got = sorted(((str(r.doc_id), r.component_id) for r in out.collect()), key=str)
    assert got == sorted(
        [("5", 3), ("3", 3), ("9", 3), ("4", 2), ("2", 2), ("7", 7), ("7", 7), ("None", None), ("None", 3), ("8", 8), ("8", 8)],
        key=str,
    )
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "7", "7", "8", "8", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_id_link_by_text_only(spark):
    # Made-up texts: copies without an id of two documents, and a text of their own, twice.
    first, second, third = (" ".join(f"{w}{i}" for i in range(50)) for w in ("a", "b", "c"))
    rows = [(5, first), (7, second), (None, first), (None, second), (None, third), (None, third)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = [(r.text[0], r.component_id) for r in near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [("a", 5), ("a", 5), ("b", 7), ("b", 7), ("c", None), ("c", None)]
    kept = [(r.doc_id, r.text[0]) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [(5, "a"), (7, "b"), (None, "c")]
