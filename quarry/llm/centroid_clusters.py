"""Clustering of embeddings around centroids by the Shallot search.

Each vector remembers its nearest and second-nearest centroid, an upper bound of its distance to the
first and a lower bound of its distance to all others. As long as the bounds don't cross, its
cluster can't change. Otherwise the search starts at the closer of the two remembered centroids and
visits the others by their distance from it, within a ball that shrinks with each closer find.
Distances that decide are compared as integers, so results don't depend on rounding.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import stored
from quarry.llm.vectors import complete, integer_vector, smallest_rows, stacked

# Widens balls and bounds by more than floating-point roots and sums can err.
SLACK = 1 + 1e-9

_SCHEMA = "id long, vector array<int>, cluster int, second int, upper double, lower double, distance long"


class Nearest(NamedTuple):
    """For each vector: nearest and second-nearest centroid and the bounds of their distances."""

    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, n: int, k: int) -> Nearest:
        return cls(np.zeros(n, int), np.full(n, min(1, k - 1)), np.full(n, np.inf), np.zeros(n))


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances of the rows of ``x`` and ``y``."""
    apart = x - y
    return np.einsum("...i,...i->...", apart, apart)


def moved(known: Nearest, shifts: np.ndarray) -> Nearest:
    """The bounds after each centroid moved by its part of ``shifts``."""
    farthest = np.argmax(shifts)
    others = np.full(len(shifts), shifts[farthest])
    others[farthest] = np.delete(shifts, farthest).max(initial=0)
    return known._replace(upper=known.upper + shifts[known.cluster], lower=known.lower - others[known.cluster])


def search(x: np.ndarray, centroids: np.ndarray, known: Nearest) -> Nearest:
    """The nearest centroid of each vector, the smaller number in a tie, from what is known of it."""
    gaps = np.sqrt(squared(centroids[:, None], centroids[None]).astype(float))
    cluster, second, upper, lower = (a.copy() for a in known)
    if len(centroids) == 1:
        return known._replace(upper=np.sqrt(squared(x, centroids[0])), lower=np.full(len(x), np.inf))
    unsure = np.flatnonzero(upper * SLACK >= lower)
    best, next_best = cluster[unsure], second[unsure]
    near, far = squared(x[unsure], centroids[best]), squared(x[unsure], centroids[next_best])
    turned = (far < near) | ((far == near) & (next_best < best))
    best, next_best = np.where(turned, next_best, best), np.where(turned, best, next_best)
    near, far = np.where(turned, far, near), np.where(turned, near, far)
    start = best.copy()
    for c in np.unique(start):
        inside = np.flatnonzero(start == c)
        to_start = np.sqrt(near[inside])
        for other in np.argsort(gaps[c], kind="stable"):
            # What is nearer than the second-nearest lies within this distance of the start.
            reach = (to_start + np.sqrt(far[inside])) * SLACK >= gaps[c, other]
            inside, to_start = inside[reach], to_start[reach]
            if not len(inside):
                break
            if other == c:
                continue
            distance = squared(x[unsure[inside]], centroids[other])
            first = (distance < near[inside]) | ((distance == near[inside]) & (other < best[inside]))
            rows = inside[first]
            next_best[rows], far[rows] = best[rows], near[rows]
            best[rows], near[rows] = other, distance[first]
            runner_up = ~first & (distance < far[inside])
            next_best[inside[runner_up]], far[inside[runner_up]] = other, distance[runner_up]
    cluster[unsure], second[unsure], upper[unsure], lower[unsure] = best, next_best, np.sqrt(near), np.sqrt(far)
    return Nearest(cluster, second, upper, lower)


def _assign(centroids: np.ndarray, before: np.ndarray | None) -> Callable:
    """A map over stored vectors to the same with their nearest centroids; ``before``: the last ones."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = stacked(batch["vector"])
            if before is None:
                known = Nearest.unknown(len(x), len(centroids))
            else:
                known = Nearest(*(batch[name].to_numpy().copy() for name in Nearest._fields))
                known = moved(known, np.sqrt(squared(centroids, before)) * SLACK)
            known = search(x, centroids, known)
            columns = {name: pa.array(a, batch_type) for name, a, batch_type in zip(known._fields, known, _TYPES)}
            distance = pa.array(squared(x, centroids[known.cluster]))
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "vector": batch["vector"], **columns, "distance": distance})

    return assign


_TYPES = (pa.int32(), pa.int32(), pa.float64(), pa.float64())


class Clusters(NamedTuple):
    vectors: DataFrame
    centroids: np.ndarray


def cluster_vectors(
    rows: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    *,
    clusters: int = 16,
    components: int = 64,
    scale: int = 64,
    rounds: int = 3,
    seed: int = 1,
) -> Clusters:
    """Clusters of the embeddings with ``components`` finite components; others are left out.

    Each component counts as the integer ``floor(scale * x)``. The first centroids are the vectors
    with the smallest SHA-256 of ``seed:id``. Each round assigns every vector to its nearest
    centroid, then moves each centroid to the rounded-down mean of its vectors; one without
    vectors stays. A last assignment follows.

    ``vectors`` holds id, cluster and the squared distance. Repeated rows count each. A row without an
    id takes part, but is no first centroid. With fewer vectors than clusters there are fewer
    clusters, without any the result is empty. Other columns are not read.
    """
    kept = rows.where(complete(embedding) & (F.size(embedding) == components))
    vectors = stored(
        kept.select(F.col(vec_id).cast("long").alias("id"), integer_vector(embedding, scale).alias("vector")), "vectors"
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids, before = smallest_rows(vectors.withColumn("order", order), "order", clusters), None
    if not len(centroids):
        empty = vectors.sparkSession.createDataFrame([], "id long, cluster int, distance long")
        return Clusters(empty, np.zeros((0, components), np.int64))
    sums = [F.sum(F.col("vector")[i].cast("long")) for i in range(components)]
    for left in range(rounds, -1, -1):
        vectors = stored(vectors.mapInArrow(_assign(centroids, before), _SCHEMA), "assigned")
        if left:
            before, centroids = centroids, centroids.copy()
            for row in vectors.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")).collect():
                centroids[row.cluster] = [total // row.n for total in row.sums]
    return Clusters(vectors.select("id", "cluster", "distance"), centroids)


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every complete embedding: its cluster, its distance and those of the cluster and of all."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    totals = {row.cluster: row.total for row in found.vectors.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    summary = spark.createDataFrame(
        [(c, total, sum(totals.values()), digests[c]) for c, total in totals.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.vectors.join(F.broadcast(summary), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
