"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are normalised and projected on random lines that are cut into steps. Vectors that share
the steps of all lines of a table fall into one bucket, and pairs from the buckets are checked by
their exact cosine. All links of a vector lie in its component, so they are counted there, by
products of bounded blocks of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, link_buckets
from quarry.llm.text import stored

MIN_COSINE = 0.95

# A pair at cosine 0.95 shares a bucket with probability 0.97, one at 0.97 with 0.999. Unrelated
# vectors meet in a table once in 300,000 pairs; ten times the vectors want about 2.5 lines more.
TABLES, LINES, STEP = 40, 14, 1.6

BLOCK = 1024

_SCHEMA = "id long, vector array<double>, buckets array<long>"


def _normalised(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None if it has no direction."""
    if vector is None or not len(vector):
        return None
    vector = np.asarray(vector, np.float64)
    if not np.isfinite(vector).all() or not vector.any():
        return None
    vector = vector / np.abs(vector).max()
    return vector / np.linalg.norm(vector)


def bucket_hashes(vectors: np.ndarray) -> np.ndarray:
    """One 64-bit bucket for each vector and table, from the steps its projections fall into."""
    rng = np.random.default_rng(vectors.shape[1])
    lines = rng.standard_normal((vectors.shape[1], TABLES * LINES))
    steps = np.floor((vectors @ lines) / STEP + rng.random(TABLES * LINES)).astype(np.int64).astype(np.uint64)
    steps = steps.reshape(len(vectors), TABLES, LINES)
    hashes = np.arange(1, TABLES + 1, dtype=np.uint64) + np.uint64(vectors.shape[1] << 8)
    for i in range(LINES):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + steps[:, :, i]
    return (hashes * np.uint64(0xBF58476D1CE4E5B9)).astype(np.int64)


def _hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, vectors = batch.column(0).to_pylist(), [_normalised(v) for v in batch.to_pandas()["vector"]]
        for size in {len(v) for v in vectors if v is not None}:
            rows = [i for i, v in enumerate(vectors) if v is not None and len(v) == size]
            for start in range(0, len(rows), BLOCK):
                some = rows[start : start + BLOCK]
                block = np.stack([vectors[i] for i in some])
                yield pa.RecordBatch.from_pydict(
                    {"id": [ids[i] for i in some], "vector": list(block), "buckets": list(bucket_hashes(block))}
                )


def _close(pairs: DataFrame, vectors: DataFrame, min_cosine: float) -> DataFrame:
    """The pairs (a, b) whose cosine is at least ``min_cosine``."""
    left = vectors.select(F.col("id").alias("a"), F.col("vector").alias("left"))
    right = vectors.select(F.col("id").alias("b"), F.col("vector").alias("right"))

    @F.pandas_udf("boolean")
    def close(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([len(x) == len(y) and x @ y >= min_cosine for x, y in zip(left, right)], dtype=bool)

    return pairs.join(left, "a").join(right, "b").where(close("left", "right")).select("a", "b")


def _count_links(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """(id, n_links) for vectors (id, component, weight, vector), counted within components."""
    sizes = vectors.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    placed = vectors.join(sizes, "component").withColumn("own", own)
    # Each block meets every other block of its component once, and itself.
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows[rows.own == rows.low.iloc[0]], rows[rows.own == rows.high.iloc[0]]
        if not len(low) or not len(high):
            return pd.DataFrame({"id": [], "n": []})
        close = np.stack(low.vector) @ np.stack(high.vector).T >= min_cosine
        found = [pd.DataFrame({"id": low.id, "n": close @ high.weight.to_numpy()})]
        if rows.low.iloc[0] != rows.high.iloc[0]:
            found.append(pd.DataFrame({"id": high.id, "n": low.weight.to_numpy() @ close}))
        return pd.concat(found)

    columns = ["component", "low", "high"]
    counted = placed.select(*columns, "own", "id", "weight", "vector").groupBy(*columns).applyInPandas(count, "id long, n long")
    return counted.groupBy("id").agg((F.sum("n") - 1).alias("n_links"))


def near_embeddings(
    rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """(id, n_links, component) for each row: other vectors linked directly, smallest id reachable.

    Vectors are linked when their cosine is at least ``min_cosine``; those of different lengths never
    are. NULL, empty and zero vectors and those with NULL or non-finite parts link with nothing. Equal
    vectors are compared once and counted by their ids, so a repeated row counts once. A row with a
    NULL id has a NULL component. Rows of one id with other vectors are judged by their own vectors.
    """
    rows = rows.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    rows = rows.withColumn("key", F.when(~F.exists("vector", lambda x: x.isNull()), F.xxhash64("vector")))
    classes = rows.dropna(subset=["id", "key"]).groupBy("key")
    classes = classes.agg(
        F.min("id").alias("first"), F.count_distinct("id").alias("weight"), F.any_value("vector").alias("vector")
    )
    classes = stored(classes, "vector_classes")
    hashed = stored(classes.select("key", "vector").mapInArrow(_hash_vectors, _SCHEMA), "vectors")

    buckets = hashed.select(F.explode("buckets").alias("bucket"), "id")
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stored(buckets.join(shared.select("bucket"), "bucket").distinct(), "members")
    found = connected_components(link_buckets(members, lambda pairs: _close(pairs, hashed, min_cosine)))

    sized = hashed.select("id", "vector").join(classes.select(F.col("key").alias("id"), "first", "weight"), "id")
    linked = stored(sized.join(found, "id"), "linked")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = linked.join(_count_links(linked, min_cosine), "id").join(smallest, "component")
    alone = sized.join(found, "id", "left_anti")
    judged = linked.select("id", "n_links", "smallest").union(alone.select("id", F.col("weight") - 1, "first"))
    named = F.col("id").isNotNull()
    return rows.select("id", "key").join(judged.toDF("key", "n_links", "smallest"), "key", "left").select(
        "id",
        F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(named, F.coalesce("smallest", "id")).alias("component"),
    )


def near_embedding_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every embedding: its direct links, its group and whether it is the one to keep."""
    found = near_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
    kept = F.col("id").eqNullSafe(F.col("component"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), kept.alias("kept"))
