import hashlib
import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.llm.centroid_clusters import Nearest, cluster_report, cluster_vectors, moved, search, squared

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(rows, k=16, rounds=3):
    """(id, cluster, distance) and the centroids, by measuring every distance in Python's integers."""
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in rows]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]

    def assign():
        found = []
        for i, v in kept:
            found.append(min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)))
        return found

    for _ in range(rounds):
        groups = {}
        for (_, v), (_, n) in zip(kept, assign()):
            groups.setdefault(n, []).append(v)
        for n, vectors in groups.items():
            centroids[n] = [sum(column) // len(vectors) for column in zip(*vectors)]
    return sorted((i, n, d) for (i, _), (d, n) in zip(kept, assign())), centroids


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((6, 64))
    rows = [(int(i), (centers[i % 6] + 0.4 * rng.standard_normal(64)).tolist()) for i in rng.permutation(700)]
    # Coarse vectors lie at equal distances from several centroids.
    return rows + [(1000 + i, (rng.integers(0, 2, 64) / 64).tolist()) for i in range(100)] + [(2000 + i, [0.0] * 64) for i in range(9)]


def test_clusters_equal_brute_force(spark, vectors):
    found = cluster_vectors(spark.createDataFrame(vectors, SCHEMA))
    expected, centroids = brute_force(vectors)
    assert sorted(map(tuple, found.vectors.collect())) == expected
    assert found.centroids.tolist() == centroids


def test_report_over_a_stored_table(spark, vectors, tmp_path):
    odd = [(3001, None), (3002, [1.0]), (3003, [1.0] * 63 + [None]), (3004, [1.0] * 63 + [math.nan]), (3005, [math.inf] * 64)]
    table = spark.createDataFrame(vectors + odd, SCHEMA).withColumns({"cluster": F.lit("own"), "id": F.lit(0)})
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, centroids = brute_force(vectors)
    rows = cluster_report(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == expected
    for r in rows:
        assert r.cluster_inertia == sum(d for _, n, d in expected if n == r.cluster)
        assert r.inertia == sum(d for _, _, d in expected)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_search_from_old_bounds_is_exact():
    rng = np.random.default_rng(4)
    x, centroids = rng.integers(-9, 9, (500, 5)), rng.integers(-9, 9, (12, 5))
    centroids[7] = centroids[2]
    known = search(x, centroids, Nearest.unknown(len(x), 12))
    for _ in range(5):
        before, centroids = centroids, centroids + rng.integers(-2, 3, centroids.shape) * (rng.random((12, 1)) < 0.5)
        known = search(x, centroids, moved(known, np.sqrt(squared(centroids, before))))
        distances = squared(x[:, None], centroids[None])
        assert (known.cluster == distances.argmin(axis=1)).all()
        ranked = np.sqrt(np.sort(distances, axis=1))
        assert (known.upper >= ranked[:, 0] - 1e-6).all() and (known.lower <= ranked[:, 1] + 1e-6).all()


def test_few_odd_and_too_large_vectors(spark):
    one = [1.0] * 64
    few = spark.createDataFrame([(5, one), (5, one), (None, one), (6, None), (7, [0.5] * 64)], SCHEMA)
    assert {tuple(r) for r in cluster_vectors(few, rounds=1).vectors.collect()} == {(5, 0, 0), (None, 0, 0), (7, 1, 0)} or {
        tuple(r) for r in cluster_vectors(few, rounds=1).vectors.collect()
    } == {(5, 1, 0), (None, 1, 0), (7, 0, 0)}
    single = cluster_vectors(few, clusters=1).vectors.collect()
    assert len(single) == 4 and {r.cluster for r in single} == {0}
    assert cluster_vectors(few.limit(0)).vectors.count() == 0
    with pytest.raises(PySparkException, match="component beyond"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 64)], SCHEMA))
