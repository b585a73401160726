"""Grouped totals and their incremental upkeep under inserted and deleted rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

COUNT = "record_count"

# Exact accumulator for float measures: a sum of doubles drifts under repeated add and
# subtract, so the stored totals keep the float measures as decimals and cast on read.
EXACT_FLOAT = DecimalType(38, 12)


def group_totals(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    *,
    exact_floats: Sequence[str] = (),
) -> DataFrame:
    """Sums of ``measures`` (output -> input column) and a row count per key; NULL keys group.

    Measures named in ``exact_floats`` are summed as exact decimals (``EXACT_FLOAT``).
    The aggregate is partial on each map task, so a hot key is reduced before the shuffle.
    """
    aggs = []
    for out, src in measures.items():
        c = F.col(src).cast(EXACT_FLOAT) if out in exact_floats else F.col(src)
        aggs.append(F.sum(c).alias(out))
    aggs.append(F.count(F.lit(1)).alias(COUNT))
    return df.groupBy(*keys).agg(*aggs)


def signed_delta(
    inserts: DataFrame | None,
    deletes: DataFrame | None,
    keys: Sequence[str],
    measures: Mapping[str, str],
    *,
    exact_floats: Sequence[str] = (),
) -> DataFrame:
    """One signed batch: inserted rows add their measures and one row, deleted rows subtract."""
    parts = []
    for rows, sign in ((inserts, 1), (deletes, -1)):
        if rows is None:
            continue
        cols = [F.col(k) for k in keys]
        for out, src in measures.items():
            c = F.col(src).cast(EXACT_FLOAT) if out in exact_floats else F.col(src)
            cols.append((c * F.lit(sign)).alias(out))
        cols.append(F.lit(sign).cast("bigint").alias(COUNT))
        parts.append(rows.select(*cols))
    delta = parts[0]
    for p in parts[1:]:
        delta = delta.unionByName(p)
    return delta.groupBy(*keys).agg(
        *[F.sum(out).alias(out) for out in measures], F.sum(COUNT).alias(COUNT)
    )


def refresh_totals(
    totals: DataFrame,
    delta: DataFrame,
    keys: Sequence[str],
    measure_types: Mapping[str, str],
) -> DataFrame:
    """Stored totals with a pre-aggregated signed ``delta`` applied.

    Both inputs hold one row per key with the measure columns and ``record_count``. They are
    unioned and re-aggregated (NULL keys match each other), and groups whose count reaches
    zero disappear. ``measure_types`` gives the stored type of each measure so that decimal
    sums keep their declared scale.
    """
    combined = totals.select(*keys, *measure_types, COUNT).unionByName(
        delta.select(*keys, *measure_types, COUNT)
    )
    return (
        combined.groupBy(*keys)
        .agg(
            *[F.sum(m).cast(t).alias(m) for m, t in measure_types.items()],
            F.sum(COUNT).cast("bigint").alias(COUNT),
        )
        .where(F.col(COUNT) > 0)
    )
