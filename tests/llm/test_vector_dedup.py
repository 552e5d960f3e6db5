"""Near-duplicate vectors against all pairs in numpy."""

from __future__ import annotations

import numpy as np

from tablewise.llm.vector_dedup import near_vectors

from .test_simhash_dedup import smallest_reachable


def test_recall_against_all_pairs(spark):
    # Random vectors: pairs just above and below the limit, a dense group, exact copies.
    rng = np.random.default_rng(1)
    base = rng.normal(size=(900, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise = rng.normal(size=(900, 64)) / 8
    near = np.concatenate([base, base + noise * rng.uniform(0.28, 0.36, (900, 1))])
    dense = base[:1] + rng.normal(size=(300, 64)) / 8 * 0.15
    vectors = np.concatenate([near, dense, near[:40], near[:10] * 3]).astype(np.float32)
    order = rng.permutation(len(vectors))
    df = spark.createDataFrame(
        [(int(i), [float(x) for x in vectors[i]]) for i in order], "vec_id INT, embedding ARRAY<FLOAT>"
    )
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    got = {r.vec_id: r for r in near_vectors(df).collect()}
    counts = np.array([got[i].n_links for i in range(len(vectors))])
    assert (counts <= linked.sum(axis=1)).all()
    assert counts.sum() >= 0.995 * linked.sum()
    single = linked[:900, 900:1800].diagonal()
    assert 200 < single.sum() < 800
    groups = smallest_reachable(range(len(vectors)), np.argwhere(linked).tolist())
    right = [got[i].component_id == groups[i] for i in range(len(vectors))]
    assert sum(right) >= 0.99 * len(right)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, None, 1), (2, [0.0, 0.0], 1), (3, [1.0, None], 1), (4, [nan, 1.0], 1), (5, [inf, 1.0], 1), (6, [], 1),
        (7, [1.0, 0.0], 1), (8, [2.0, 0.01], 1), (9, [1.0, 0.0], 1), (9, [1.0, 0.0], 1), (10, [1.0, 0.0, 0.0], 1),
        (11, [-1.0, 0.0], 1), (None, [0.0, 5.0], 1), (12, [0.0, 1e-300], 1),
    ]
    df = spark.createDataFrame(rows, "vec_id INT, embedding ARRAY<DOUBLE>, node INT")
    out = near_vectors(df)
    assert out.columns == ["vec_id", "embedding", "node", "n_links", "component_id", "kept"]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in out.collect()}
    assert out.count() == len(rows)
    assert all(got[i] == (0, i, True) for i in (1, 2, 3, 4, 5, 6, 10, 11))
    assert got[7] == (3, 7, True) and got[8] == got[9] == (3, 7, False)
    assert got[12] == (1, 12, True) and got[None] == (1, 12, False)
    assert near_vectors(df.limit(0)).count() == 0


def test_vectors_without_id_link_by_value_only(spark):
    rows = [(5, [1.0, 0.0]), (7, [0.0, 1.0]), (None, [1.0, 0.01]), (None, [0.01, 1.0]), (None, [-1.0, 0.0]),
            (None, [-1.0, 0.01]), (None, None)]
    out = near_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")).collect()
    got = {str(r.embedding): (r.n_links, r.component_id) for r in out}
    assert [got[str(v)] for _, v in rows] == [(1, 5), (1, 7), (1, 5), (1, 7), (1, None), (1, None), (0, None)]
    assert [r.kept for r in out if r.component_id].count(True) == 2
    assert [r.kept for r in out if r.component_id is None].count(True) == 2
