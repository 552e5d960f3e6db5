"""Packed rows: the exact way back to the documents, and how full they are."""

from __future__ import annotations

import random

import numpy as np

from tablewise.llm.token_packing import RoomTree, best_fit, pack_tokens, packed_documents


def unpack(rows, kind):
    """Token ids by document, put together from the packed pieces."""
    pieces = {}
    for r in rows:
        ids, places = np.frombuffer(r.input_ids, kind), np.frombuffer(r.position_ids, kind)
        assert r.cu_seqlens[-1] == r.n_tokens and (ids[r.n_tokens :] == 0).all()
        for doc, at, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert places[a:b].tolist() == list(range(b - a))
            pieces.setdefault(doc, []).append((at, ids[a:b].tolist()))
    return {doc: [i for _, ids in sorted(own) for i in ids] for doc, own in pieces.items()}


def test_round_trip(spark):
    rng = random.Random(4)
    for most, kind in ((50_000, "<u2"), (90_000, "<u4")):
        docs = {i: [rng.randint(most - 9, most) for _ in range(rng.choice([1, 5, 30, 64, 65, 700]))] for i in range(200)}
        rows = [(i, ids, 1) for i, ids in docs.items()] + [(900, None, 1), (901, [], 1)]
        df = spark.createDataFrame(rows, "doc_id INT, ids ARRAY<INT>, n_tokens INT")
        got = pack_tokens(df, 64).collect()
        assert unpack(got, kind) == docs
        assert len({r.pack_id for r in got}) == len(got)
        assert pack_tokens(df.limit(0)).count() == 0


def test_best_fit_equals_plain_search():
    rng = random.Random(1)
    sizes = [rng.randint(1, 50) for _ in range(500)]
    rooms, want = [], []
    for piece in sorted(range(500), key=lambda p: -sizes[p]):
        fits = [room for room in rooms if room >= sizes[piece]]
        room = min(fits, default=50)
        if fits:
            rooms.remove(room)
        rooms.append(room - sizes[piece])
        want.append(room)
    got = best_fit(sizes, 50)
    assert sorted(p for row in got for p in row) == list(range(500))
    assert sorted(50 - sum(sizes[p] for p in row) for row in got) == sorted(rooms)
    tree = RoomTree(8)
    tree.add(1, 8)
    tree.add(2, 5)
    assert [tree.take(4), tree.take(4), tree.take(1)] == [(2, 5), (1, 8), None]


def test_documents_fill_rows(spark, data_dir):
    rows = packed_documents(spark, f"{data_dir}/sf0.01").select("n_tokens").collect()
    assert sum(r.n_tokens for r in rows) / len(rows) > 0.9 * 2048
