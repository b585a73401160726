"""Embeddings as vectors of integers, so that distances and means are exact on every machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Squared distances of up to 64 such components fit in 64 bits.
LARGEST_COMPONENT = 1 << 27


def complete(embedding: str) -> Column:
    """Whether an embedding is there and has only finite components."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(embedding).isNotNull() & finite, F.lit(False))


def integer_vector(embedding: str, scale: int) -> Column:
    """The components times ``scale``, rounded down; raises on one beyond ``LARGEST_COMPONENT``."""
    refuse = F.raise_error(F.lit(f"An embedding times {scale} has a component beyond {LARGEST_COMPONENT}.")).cast("int")

    def whole(x: Column) -> Column:
        scaled = F.floor(x.cast("double") * scale)
        return F.when(F.abs(scaled) <= LARGEST_COMPONENT, scaled.cast("int")).otherwise(refuse)

    return F.transform(embedding, whole)


def smallest_rows(vectors: DataFrame, key: str, n: int) -> np.ndarray:
    """The column ``vector`` of the ``n`` rows with the smallest ``key``, in its order, as int64.

    Rows with a NULL key are passed over; those of equal key follow each other by their vectors.
    The keys are searched alone, so that tasks send keys to the driver, not vectors.
    """
    last = vectors.select(key).dropna().orderBy(key).limit(n).agg(F.max(key)).first()[0]
    rows = vectors.where(F.col(key) <= F.lit(last)).orderBy(key, "vector").limit(n).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def stacked(column) -> np.ndarray:
    """An Arrow column of int lists of one length as a matrix of int64."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)
