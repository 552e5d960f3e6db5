"""Removed passages against a plain dictionary of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tablewise.llm.passage_dedup import (
    _parts,
    documents_without_repeats,
    pack_places,
    remove_repeated_passages,
    unpack_places,
)
from tablewise.sources.tables import read_table


def brute_force(texts, window):
    """Per document: number of words, and the words that stay."""
    seen, out = set(), {}
    for doc_id, text in sorted(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone |= set(range(i, i + window))
            seen.add(key)
        out[doc_id] = (len(words), [w for i, w in enumerate(words) if i not in gone])
    return out


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_documents_equal_brute_force(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    texts = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    want = {
        i: (n, n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())
        for i, (n, kept) in brute_force(texts, 20).items()
    }
    got = {r.doc_id: tuple(r)[1:] for r in documents_without_repeats(spark, folder).collect()}
    assert got == want
    assert sum(r[1] for r in want.values()) > 1000


def test_few_words_many_repeats(spark):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(0, 40)))) for i in range(60)]
    texts += [(70, None), (71, ""), (72, "x " * 3000), (-5, "a b a b a b")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts], "doc_id INT, text STRING, id INT").repartition(5)
    out = remove_repeated_passages(docs, 6)
    assert out.columns == ["doc_id", "text", "id", "n_words", "n_removed"]
    got = {r.doc_id: (r.n_words, r.text) for r in out.collect()}
    assert got == {i: (n, " ".join(kept)) for i, (n, kept) in brute_force(texts, 6).items()}
    # Repeated rows are one document and keep their words.
    twice = spark.createDataFrame([(1, "a b c d e f g"), (1, "a b c d e f g"), (None, "a b c d e f h")], "doc_id INT, text STRING")
    assert sorted(r.text for r in remove_repeated_passages(twice, 6).collect()) == ["a b c d e f g", "a b c d e f g", "h"]
    # A cut in one row without an id leaves the others alone.
    apart = [(1, "a b c d e f g"), (None, "a b c d e f h"), (None, "p q r s t u v"), (None, None)]
    apart = spark.createDataFrame(apart, "doc_id INT, text STRING")
    assert sorted(r.text for r in remove_repeated_passages(apart, 6).collect()) == ["", "a b c d e f g", "h", "p q r s t u v"]
    assert remove_repeated_passages(docs.limit(0), 6).count() == 0


def test_common_prefixes_in_small_groups(spark):
    rng = random.Random(4)
    some = lambda n: " ".join(rng.choice("cdefgh") for _ in range(n))
    # A long passage that most texts share, between words of their own.
    shared = some(30)
    texts = [(i, f"{some(rng.randint(0, 9))} {shared} {some(rng.randint(0, 9))}") for i in range(300)]
    texts += [(i, some(50)) for i in range(300, 400)]
    docs = spark.createDataFrame(texts, "doc_id INT, text STRING").repartition(3)
    want = {i: (n, " ".join(kept)) for i, (n, kept) in brute_force(texts, 8).items()}
    for group in (4, 100, 10**6):
        got = {r.doc_id: (r.n_words, r.text) for r in remove_repeated_passages(docs, 8, group).collect()}
        assert got == want


def test_long_text_is_read_in_parts():
    text = b" ".join(b"%d" % (i * i) for i in range(900_000))
    parts = list(_parts(text, 20))
    assert len(parts) > 1
    assert [w for start, words in parts for w in (words if start == 0 else words[19:])] == text.split()
    assert all(text.split()[start] == words[0] for start, words in parts)


def test_places_round_trip():
    rng = np.random.default_rng(0)
    doc = np.sort(rng.integers(-5, 60, 500)) * 10**12
    start = rng.integers(0, 10**6, 500)
    order, count = np.lexsort((start, doc)), rng.integers(1, 1000, 500)
    got = unpack_places(pack_places(doc[order], start[order], count))
    assert (got[0] == doc[order]).all() and (got[1] == start[order]).all() and (got[2] == count).all()
