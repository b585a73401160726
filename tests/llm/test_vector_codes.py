import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.vector_codes import distinct_sorted, encode_vectors, nearest_entries, vector_code_report

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, entries=256, rounds=4, parts=4):
    """id -> (code, error), and the codebooks, by the full matrix of distances."""
    ids = [r[0] for r in rows]
    x = np.array([[math.floor(1024 * float(np.float32(v))) for v in r[1]] for r in rows], np.int64)
    x = x.reshape(len(rows), parts, -1)
    codebooks = x[np.argsort(ids, kind="stable")[:entries]].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distances = ((x[:, :, None] - codebooks[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for part in range(parts) if left else []:
            for entry in set(codes[:, part]):
                members = x[codes[:, part] == entry, part]
                codebooks[part, entry] = members.sum(axis=0) // len(members)
    errors = distances.min(axis=2).sum(axis=1)
    return {i: ("".join(f"{c:02x}" for c in code), int(e)) for i, code, e in zip(ids, codes, errors)}, codebooks


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    rows = [(int(i), rng.standard_normal(16).tolist(), int(i) % 5 or None) for i in rng.permutation(600)]
    coarse = [(700 + i, (rng.integers(0, 2, 16) / 1024).tolist(), 9) for i in range(200)]
    return rows + coarse + [(1000 + i, rows[0][1], 1) for i in range(300)]


def test_report_equals_brute_force(spark, vectors, tmp_path):
    odd = [(3001, None, 1), (3002, [1.0] * 15 + [None], 1), (3003, [1.0] * 15 + [math.nan], 1), (3004, [], 1)]
    table = spark.createDataFrame(vectors + odd, SCHEMA).withColumns({"code": F.lit("own"), "group": F.lit(0), "size": F.lit(0)})
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected, codebooks = brute_force(vectors)
    rows = vector_code_report(spark, str(tmp_path)).collect()
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == len(vectors)
    labels = {i: label for i, _, label in vectors}
    totals = {label: sum(e for i, (_, e) in expected.items() if labels[i] == label) for label in {*labels.values()}}
    assert all(r.label_error == totals[labels[r.vec_id]] for r in rows)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in rows} == {digest}


def test_trie_finds_the_nearest_entries():
    rng = np.random.default_rng(2)
    for spread in (1, 3, 1000):
        parts, entries = rng.integers(-spread, spread, (900, 4)), rng.integers(-spread, spread, (40, 4))
        distinct, places = distinct_sorted(parts)
        assert (distinct[places] == parts).all() and len({*map(tuple, parts)}) == len(distinct)
        codes, distances = nearest_entries(distinct, entries)
        full = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (codes[places] == full.argmin(axis=1)).all() and (distances[places] == full.min(axis=1)).all()


def test_few_and_odd_vectors(spark):
    one = [1.0, 2.0, 3.0, 4.0]
    few = spark.createDataFrame([(4, one, 1), (4, one, 1), (None, one, None), (9, [1.0] * 8, 1), (6, None, 1)], SCHEMA)
    found = encode_vectors(few)
    assert [tuple(r) for r in found.vectors.select("id", "error").orderBy("id").collect()] == [(None, 0), (4, 0), (4, 0)]
    assert found.codebooks.shape == (4, 2, 1)
    assert encode_vectors(few.limit(0)).vectors.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        encode_vectors(few, parts=3)
