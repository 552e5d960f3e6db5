"""Matched benchmark passages against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

from tablewise.llm.decontamination import contaminated_documents, decontaminate, match_items
from tablewise.sources.tables import read_table

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(texts, items, window=13):
    """Per document: words, words hit, items found."""
    windows = {}
    for item_id, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(item_id)
    out = {}
    for doc_id, text in texts:
        w, hit, found = words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if ids := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    found |= ids
        out[doc_id] = (len(w), len(hit), found)
    return out


def test_documents_equal_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, folder, "benchmark").collect()]
    want = {}
    for doc_id, (n, hit, found) in brute_force(docs, items).items():
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        want[doc_id] = (n, hit, len(found), digest, hit > 0 and 20 * hit >= n)
    got = {r.doc_id: tuple(r)[1:] for r in contaminated_documents(spark, folder).collect()}
    assert got == want
    assert any(r[-1] for r in want.values())


def test_random_words_several_automata(spark):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice("aAbc") for _ in range(n))
    items = [(i, some(rng.randint(0, 9))) for i in range(12)] + [(3, None), (None, "b b b b b b")]
    docs = [(i, some(rng.randint(0, 60))) for i in range(60)] + [(90, None), (91, "...")]
    want = brute_force(docs, items, 5)
    df = spark.createDataFrame(docs, "doc_id INT, text STRING")
    table = spark.createDataFrame(items, "item_id INT, text STRING")
    for limit in (1_000_000, 20):
        for r in match_items(df, table, 5, limit).collect():
            n, hit, found = want[r.doc_id]
            assert (r.n_words, r.n_hit, r.item_ids) == (n, hit, sorted(found - {None}))


def test_decontaminate(spark):
    # Made-up texts: one is a test item, one quotes it in passing, the rest are clean.
    item = "one two three four five six"
    docs = spark.createDataFrame(
        [(1, item, 7), (2, f"{'w ' * 200}, One two; three four five six!{' v' * 200}", 7), (3, None, 7), (4, "", 7)],
        "doc_id INT, text STRING, spans INT",
    )
    items = spark.createDataFrame([(1, item)], "item_id INT, text STRING")
    kept = decontaminate(docs, items, window=6)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    cut = {r.doc_id: r.text for r in decontaminate(docs, items, window=6, cut=True).collect()}
    assert cut[2] == f"{'w ' * 200}, !{' v' * 200}"
    assert decontaminate(docs, items.limit(0)).count() == 4
    assert decontaminate(docs.limit(0), items).count() == 0
