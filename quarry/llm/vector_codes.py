"""Compression of embeddings to short codes: one codebook entry for each part of a vector.

The distances of all distinct parts to all entries are found on a trie over the parts' components.
A walk from the root adds up, for each entry, the squared differences of the components met so far.
Parts that begin alike share these sums; at a leaf, the smallest names the part's entry.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.groups import join_groups
from quarry.llm.text import stored
from quarry.llm.vectors import complete, integer_vector, smallest_rows, stacked

# Leaves of one node that are finished together, so that their sums stay in the processor's cache.
BLOCK = 1024


def distinct_sorted(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, and for each row its place among them."""
    order = np.lexsort(parts.T[::-1])
    ranked = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ranked[1:] != ranked[:-1]).any(axis=1)
    places = np.empty(len(parts), int)
    places[order] = np.cumsum(new) - 1
    return ranked[new], places


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first in a tie, and its squared distance.

    ``parts`` are distinct and in lexicographic order, so the parts below a node of the trie are a
    run of rows.
    """
    codes, distances = np.zeros(len(parts), int), np.zeros(len(parts), np.int64)
    by_component = np.ascontiguousarray(entries.T)

    def finish(rows: np.ndarray, depth: int, sums: np.ndarray) -> None:
        totals = np.tile(sums, (len(rows), 1))
        for i in range(depth, parts.shape[1]):
            apart = parts[rows, i, None] - by_component[i]
            apart *= apart
            totals += apart
        codes[rows] = totals.argmin(axis=1)
        distances[rows] = totals[np.arange(len(rows)), codes[rows]]

    def visit(start: int, end: int, depth: int, sums: np.ndarray) -> None:
        column = parts[start:end, depth]
        starts = start + np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        ends = np.append(starts[1:], end)
        leaves = starts[ends - starts == 1]
        for i in range(0, len(leaves), BLOCK):
            finish(leaves[i : i + BLOCK], depth, sums)
        for low, high in zip(starts, ends):
            if high - low > 1:
                visit(low, high, depth + 1, sums + (parts[low, depth] - by_component[depth]) ** 2)

    if len(parts):
        visit(0, len(parts), 0, np.zeros(len(entries), np.int64))
    return codes, distances


def _entry_sums(codebooks: np.ndarray) -> Callable:
    """A map over (position, part, weight) to the weighted sum of the parts nearest to each entry."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            positions, parts, weight = batch["position"].to_numpy(), stacked(batch["part"]), batch["weight"].to_numpy()
            for position in np.unique(positions):
                rows = np.flatnonzero(positions == position)
                distinct, places = distinct_sorted(parts[rows])
                codes = nearest_entries(distinct, codebooks[position])[0][places]
                np.add.at(sums[position], codes, parts[rows] * weight[rows, None])
                np.add.at(weights[position], codes, weight[rows])
        used = np.nonzero(weights)
        yield pa.RecordBatch.from_pydict(
            {
                "position": pa.array(used[0], pa.int32()),
                "entry": pa.array(used[1], pa.int32()),
                "weight": pa.array(weights[used]),
                "sums": pa.array(list(sums[used]), pa.list_(pa.int64())),
            }
        )

    return add_up


def _encode(codebooks: np.ndarray) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            parts = stacked(batch["vector"]).reshape(batch.num_rows, len(codebooks), -1)
            codes, error = np.zeros(parts.shape[:2], np.uint8), np.zeros(len(parts), np.int64)
            for position, entries in enumerate(codebooks):
                distinct, places = distinct_sorted(parts[:, position])
                nearest, distances = nearest_entries(distinct, entries)
                codes[:, position] = nearest[places]
                error += distances[places]
            code = pa.array([row.tobytes() for row in codes], pa.binary())
            yield pa.RecordBatch.from_pydict({"id": batch["id"], "group": batch["group"], "code": code, "error": pa.array(error)})

    return encode


class Codes(NamedTuple):
    vectors: DataFrame
    codebooks: np.ndarray


def encode_vectors(
    rows: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    group: str = "label",
    *,
    parts: int = 4,
    entries: int = 256,
    scale: int = 1024,
    rounds: int = 4,
) -> Codes:
    """A code of one byte a part for each complete embedding, and the codebooks that decode it.

    Each component counts as the integer ``floor(scale * x)``. A part's codebook starts as that part
    of the vectors with the smallest ids. Each round assigns every part to its nearest entry, then
    moves each entry to the rounded-down mean of its parts; an unused one stays.

    ``vectors`` holds id, the column ``group`` under that name, code and squared error. ``codebooks``
    is an array of (part, entry, component). All vectors have the length of the one with the smallest
    id; those of another length have no code and are left out, as are NULL vectors and those with
    NULL or non-finite components. Repeated rows count each. Rows without an id get a code, but don't
    start an entry. Without any vector the result is empty. Other columns are not read.
    """
    if entries > 256:
        raise ValueError("A code has one byte for each part, so a codebook has 256 entries at most.")
    kept = rows.where(complete(embedding) & (F.size(embedding) > 0)).select(
        F.col(vec_id).cast("long").alias("id"), F.col(group).alias("group"), integer_vector(embedding, scale).alias("vector")
    )
    vectors = stored(kept, "vectors")
    length = vectors.agg(F.min_by(F.size("vector"), "id")).first()[0]
    if not length:
        columns = f"id long, group {kept.schema['group'].dataType.simpleString()}, code binary, error long"
        return Codes(rows.sparkSession.createDataFrame([], columns), np.zeros((parts, 0, 0), np.int64))
    if length % parts:
        raise ValueError(f"Vectors of {length} components can't be cut into {parts} equal parts.")
    vectors = vectors.where(F.size("vector") == length)
    width = length // parts
    codebooks = smallest_rows(vectors, "id", entries).reshape(-1, parts, width).transpose(1, 0, 2).copy()

    # Equal parts are counted once. In lexicographic order, those that begin alike come together.
    cut = F.array(*[F.slice("vector", i * width + 1, width) for i in range(parts)])
    distinct = vectors.select(F.posexplode(cut).alias("position", "part")).groupBy("position", "part")
    distinct = distinct.agg(F.count(F.lit(1)).alias("weight")).repartitionByRange("position", "part")
    distinct = stored(distinct.sortWithinPartitions("position", "part"), "parts")
    means = [F.sum(F.col("sums")[i]) for i in range(width)]
    for _ in range(rounds):
        sums = distinct.mapInArrow(_entry_sums(codebooks), "position int, entry int, weight long, sums array<long>")
        for row in sums.groupBy("position", "entry").agg(F.sum("weight").alias("weight"), F.array(*means).alias("sums")).collect():
            codebooks[row.position, row.entry] = [total // row.weight for total in row.sums]
    columns = f"id long, group {kept.schema['group'].dataType.simpleString()}, code binary, error long"
    return Codes(vectors.mapInArrow(_encode(codebooks), columns), codebooks)


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every complete embedding: its code, its error and the error of all with its label."""
    found = encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    codes = stored(found.vectors, "codes")
    groups = stored(codes.groupBy("group").agg(F.sum("error").alias("group_error"), F.count(F.lit(1)).alias("size")), "labels")
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return join_groups(codes, groups, ["group"], "size").select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        F.col("group_error").alias("label_error"),
        F.lit(digest).alias("codebooks_sha256"),
    )
