import numpy as np

from quarry.llm import embedding_dedup
from quarry.llm.embedding_dedup import near_embeddings

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors):
    """Links and smallest reachable id by the full cosine matrix."""
    x = np.array([*vectors.values()], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close, ids = x @ x.T >= 0.95, np.array([*vectors])
    part = ids.copy()
    while (low := np.where(close, part, part.max()).min(axis=1)).tolist() != part.tolist():
        part = low
    return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, close.sum(axis=1), part)}


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 50)  # the large group takes several blocks
    rng = np.random.default_rng(6)
    vectors, ids = {}, iter(rng.permutation(2000).tolist())
    for size, noise in [(1, 0)] * 500 + [(2, 0.02), (3, 0.03), (5, 0.0)] * 40 + [(220, 0.03)]:
        center = rng.standard_normal(64)
        for _ in range(size):
            vectors[next(ids)] = (center + noise * np.linalg.norm(center) * rng.standard_normal(64)).tolist()
    found = near_embeddings(spark.createDataFrame([*vectors.items()], SCHEMA)).collect()
    expected = brute_force(vectors)
    assert len(found) == len(expected)
    links = sum(r.n_links for r in found)
    assert all(r.n_links <= expected[r.id][0] for r in found)
    assert links >= 0.99 * sum(n for n, _ in expected.values())
    assert sum(r.component == expected[r.id][1] for r in found) >= 0.99 * len(found)


def test_odd_vectors(spark):
    one, nan = [1.0, 2.0, 3.0], float("nan")
    rows = [
        (9, one), (4, one), (4, one), (5, [2.0, 4.0, 6.0]), (6, None), (7, []), (8, [0.0, 0.0, 0.0]), (10, [1.0, None, 3.0]),
        (11, [nan, 2.0, 3.0]), (12, [float("inf"), 2.0, 3.0]), (13, [0.0, 0.0, 0.0]), (14, [1.0, 2.0, 3.0, 0.0]), (None, one),
    ]
    found = near_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    alone = {(i, 0, i) for i in (6, 7, 8, 10, 11, 12, 13, 14, None)}
    assert {(r.id, r.n_links, r.component) for r in found} == alone | {(9, 2, 4), (4, 2, 4), (5, 2, 4)}
    assert len(found) == len(rows)
    assert near_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
