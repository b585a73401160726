"""Join building blocks: size-checked broadcasts, first row per key and validity-range lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have and still be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the DataFrame is returned
    unmarked and the join falls back to a shuffle join that adaptive execution can still
    convert or split for skew.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The first row of each key group in ascending ``order_by`` order, NULLs first.

    Written as ``min(struct(order_by..., columns...))`` per key, which Spark evaluates as a
    partial aggregate on each map task before the shuffle, so a key holding a large share of
    the rows never lands whole in one task (a ``row_number`` window would). Struct ordering
    compares fields left to right with NULL before any value, and rows equal in every field
    are interchangeable.
    """
    columns = [c for c in (columns or []) if c not in keys and c not in order_by]
    fields = list(order_by) + columns
    best = F.min(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_first")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in fields])


def version_lists(versions: DataFrame, key: str, pick: str, *bounds: str) -> DataFrame:
    """(``key``, _versions): all versions of each key as one list of structs that start with ``pick``.

    A key has few versions, so a fact can choose among them in its own row (see ``first_version``)
    instead of meeting each of them in a join.
    """
    return versions.groupBy(key).agg(F.collect_list(F.struct(pick, *bounds)).alias("_versions"))


def first_version(valid: Callable[[Column], Column], pick: str) -> Column:
    """The smallest ``pick`` among the row's ``_versions`` for which ``valid`` holds; NULL without any."""
    return F.array_min(F.filter("_versions", valid))[pick]


# Share of a fact's rows above which a join key is handled as a hot key.
HOT_KEY_SUPPORT = 0.01


def hot_keys(df: DataFrame, key: str, support: float = HOT_KEY_SUPPORT) -> DataFrame:
    """Candidate key values that may hold more than ``support`` of the rows of ``df``, as a
    one-column DataFrame (computed lazily, as part of the plan that uses it).

    Uses the one-pass frequent-items sketch (``stat.freqItems``): no shuffle, no false
    negatives, and at most about ``1 / support`` candidates, so the result is bounded whatever
    the data size and can be broadcast without a size check. Candidates that turn out not to
    be hot do no harm to the callers below.
    """
    sketch = df.select(key).stat.freqItems([key], support)
    return sketch.select(F.explode(F.col(f"{key}_freqItems")).alias(key)).where(F.col(key).isNotNull())


def hot_key_list(df: DataFrame, key: str, support: float = HOT_KEY_SUPPORT) -> list:
    """The values of ``hot_keys`` as a list, found once so that all who use it split alike."""
    return [row[0] for row in hot_keys(df, key, support).distinct().collect()]


def skew_split_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    *,
    support: float = HOT_KEY_SUPPORT,
    hot: Sequence | None = None,
) -> DataFrame:
    """``fact.join(dim, key, how)`` with hot keys split off before the shuffle.

    ``dim`` holds at most one row per key (a dimension). Fact rows whose key is in ``hot`` are joined
    to a broadcast of just those keys' dimension rows, in place and without a shuffle. All other rows
    take the ordinary shuffle join. The two parts are disjoint by key, so the union is exactly the
    plain join; no row is dropped, capped or sampled. ``how`` is an equi-join type that keeps fact
    rows on the left (inner, left, left_semi, left_anti).

    ``hot`` is a list of ``hot_key_list``, at most about ``1 / support`` values. Joins of one fact can
    share it; without it, the key column of ``fact`` is read once to find it. Values that aren't hot
    do no harm.

    The broadcast slice of ``dim`` holds the hot keys' rows: about ``1 / support`` rows when the
    key is unique, as the warehouse loads check (a repeated dimension key is quarantined). A
    dimension whose keys repeat widely should be deduplicated before it is passed here.
    """
    hot = hot_key_list(fact, key, support) if hot is None else hot
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.coalesce(F.col(key).isin(*hot), F.lit(False))
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    return hot_part.unionByName(fact.where(~is_hot).join(dim, key, how))
