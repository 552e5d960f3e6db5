"""Repeated strings against a search of every string, and sorted suffixes on disk."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from tablewise.llm import string_dedup, suffix_sorting
from tablewise.llm.string_dedup import documents_without_repeated_strings, remove_repeated_strings
from tablewise.llm.suffix_sorting import SortedSuffixes
from tablewise.sources.tables import read_table


def searched(texts: list[str | None], length: int) -> list[tuple]:
    """``kept``, ``n_bytes``, ``n_removed`` and ``n_spans`` by counting every string."""
    data = [(t or "").encode() for t in texts]
    starts = [range(len(d) - length + 1) for d in data]
    counts = Counter(hash(d[i : i + length]) for d, own in zip(data, starts, strict=True) for i in own)
    found = []
    for d, own in zip(data, starts, strict=True):
        gone = np.zeros(len(d) + 1, bool)
        for i in own:
            if counts[hash(d[i : i + length])] > 1:
                gone[i : i + length] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        found.append((kept, len(d), int(gone.sum()), int((gone[1:] < gone[:-1]).sum())))
    return found


@pytest.mark.parametrize("chunk", [3, 1 << 18])
def test_sorted_suffixes_tell_what_repeats(monkeypatch, chunk):
    monkeypatch.setattr(suffix_sorting, "CHUNK", chunk)
    monkeypatch.setattr(suffix_sorting, "HELD", 5 * chunk)
    rng = random.Random(chunk)
    for _ in range(400):
        text = bytes(rng.choices(b"abcde"[: rng.randrange(1, 6)], k=rng.randrange(1, 90)))
        text += text[: rng.randrange(len(text))] + b"\xff" + text[rng.randrange(len(text)) :]
        most = rng.choice([1, 2, 5, 9, 20])
        counts = Counter(text[i : i + most] for i in range(len(text) - most + 1))
        expected = [i for i in range(len(text) - most + 1) if counts[text[i : i + most]] > 1]
        found = SortedSuffixes(np.frombuffer(text, np.uint8), most).repeated()
        assert np.flatnonzero(found).tolist() == expected


def test_long_repeats_are_not_compared_symbol_by_symbol(monkeypatch):
    passage = bytes(random.Random(3).choices(b"abcde", k=20_000))
    text = np.frombuffer(passage + b"\xff" + passage, np.uint8)
    compared, common = [], SortedSuffixes._common

    def counted(*args):
        compared.append(int((found := common(*args)).sum()))
        return found

    monkeypatch.setattr(SortedSuffixes, "_common", counted)
    found = SortedSuffixes(text, 400).repeated()
    assert np.flatnonzero(~found).tolist() == [*range(19_601, 20_001), *range(39_602, 40_001)]
    assert sum(compared) < 20 * len(text)


def test_equals_a_search_of_every_string(spark, monkeypatch):
    monkeypatch.setattr(string_dedup, "STARTS", 700)
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdž", k=rng.randrange(1, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(120))) for _ in range(60)]
    # Copies, passages in other surroundings, repeats within a text, long runs, odd texts.
    texts += texts[:5] * 3 + [a[:90] + b[40:200] + a[60:] for a, b in zip(texts, texts[7:], strict=False)]
    texts += [None, "", None, "=" * 500, "x" + "=" * 90, "ab" * 900, "é" * 60, texts[9][-30:], "🙂" * 10, "#" * 33]
    rows = [(i % 50 if i % 9 else None, text, "kept", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, row STRING, n_spans INT").repartition(5)
    # The clashing column is replaced, so rows are told apart by id and text.
    for length in (30, 31):
        out = remove_repeated_strings(docs, length)
        assert out.columns == ["doc_id", "text", "row", "n_spans", "kept", "n_bytes", "n_removed"]
        key = lambda r: str(r)
        got = [(r.doc_id, r.text, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in out.collect()]
        expected = [(*r[:2], *found) for r, found in zip(rows, searched(texts, length), strict=True)]
        assert sorted(got, key=key) == sorted(expected, key=key)
    assert remove_repeated_strings(docs.limit(0)).count() == 0


def test_documents_of_a_folder(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text for r in read_table(spark, folder, "documents").collect()}
    expected = {i: (n, gone, spans, hashlib.sha256(kept).hexdigest())
                for i, (kept, n, gone, spans) in zip(texts, searched(list(texts.values()), 400), strict=True)}
    assert {r.doc_id: tuple(r)[1:] for r in documents_without_repeated_strings(spark, folder).collect()} == expected
    assert sum(n for _, n, _, _ in expected.values()) > 0
