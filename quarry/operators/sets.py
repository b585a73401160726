"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Deduplicating union by column name (SQL ``UNION``); NULLs compare equal.

    All branches are unioned first and deduplicated once, so the plan has one aggregation
    instead of one per pair.
    """
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()
