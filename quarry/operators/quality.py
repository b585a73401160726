"""Integrity checks that the warehouse declared as constraints: keys, references, column rules.

Each check is a single aggregate or anti join over the whole table and returns its findings as
rows, so a check of any size runs distributed and its output can be stored or joined back to
quarantine the offending rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from quarry.sources.tables import ColumnRules


def key_text(df: DataFrame, col: str | Column) -> Column:
    """A key part as text: timestamps as yyyy-MM-dd HH:mm:ss, NULL kept as NULL."""
    c = F.col(col) if isinstance(col, str) else col
    dtype = df.select(c).schema.fields[0].dataType if isinstance(col, str) else None
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def duplicate_keys(
    df: DataFrame,
    table_name: str,
    key_name: str,
    key_cols: Sequence[str | Column],
) -> DataFrame:
    """Key values held by two or more stored rows, with the number of rows holding each.

    NULL counts as a value, so two rows with NULL in the same key part collide.
    Output: ``table_name, key_name, key_value array<string>, row_count``.
    """
    parts = [key_text(df, c).alias(f"_k{i}") for i, c in enumerate(key_cols)]
    names = [f"_k{i}" for i in range(len(key_cols))]
    return (
        df.select(*parts)
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(key_name).alias("key_name"),
            F.array(*[F.col(n) for n in names]).alias("key_value"),
            "row_count",
        )
    )


def orphans(
    child: DataFrame,
    parent: DataFrame,
    *,
    child_table: str,
    fk_name: str,
    child_col: str,
    parent_col: str,
) -> DataFrame:
    """Non-NULL child values with no parent row, with the number of child rows holding each.

    The child is reduced to (value, count) before the anti join, so the join sees each
    distinct value once however often it repeats.
    """
    counts = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("orphan_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(F.col(parent_col).alias("orphan_value")).distinct()
    return counts.join(parents, "orphan_value", "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(fk_name).alias("fk_name"),
        F.col("orphan_value").cast("bigint").alias("orphan_value"),
        "row_count",
    )


def column_rule_violations(df: DataFrame, table_name: str, rules: ColumnRules) -> DataFrame:
    """Violations of required, maximum-length and 0..255 range rules, zero counts included.

    Rules are named ``not_null``, ``max_length`` (characters, not bytes) and ``range``
    (unsigned tiny integer, 0..255); NULL passes the last two.

    All rules of a table are counted in one pass (one ``count_if`` per rule) and then turned
    into one row per (column, rule).
    """
    specs: list[tuple[str, str, Column]] = []
    for c in rules.not_null:
        specs.append((c, "not_null", F.col(c).isNull()))
    for c, n in rules.max_length.items():
        specs.append((c, "max_length", F.char_length(F.col(c)) > n))
    for c in rules.tiny_unsigned:
        specs.append((c, "range", (F.col(c) < 0) | (F.col(c) > 255)))
    counts = df.agg(
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_v{i}") for i, (_, _, cond) in enumerate(specs)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"_v{i}").cast("bigint").alias("violations"),
            )
            for i, (c, rule, _) in enumerate(specs)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.rule", "r.violations"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate result sets with the same columns."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def composite_orphans(
    child: DataFrame,
    parent: DataFrame,
    *,
    child_table: str,
    fk_name: str,
    child_cols: Sequence[str],
    parent_cols: Sequence[str],
) -> DataFrame:
    """Composite (or self-referencing) reference values with no parent row, and their row counts.

    A child row with a NULL in any key part passes, as a declared foreign key lets it. The
    child is reduced to distinct key values with counts before the anti join. ``parent`` may be
    the child table itself, for a hierarchy such as employee -> manager.
    Output: ``child_table, fk_name, orphan_value array<string>, row_count``.
    """
    names = [f"_k{i}" for i in range(len(child_cols))]
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in child_cols])
    counts = (
        child.where(present)
        .groupBy(*[F.col(c).alias(n) for c, n in zip(child_cols, names)])
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    parents = parent.select(*[F.col(c).alias(n) for c, n in zip(parent_cols, names)]).distinct()
    return counts.join(parents, names, "left_anti").select(
        F.lit(child_table).alias("child_table"),
        F.lit(fk_name).alias("fk_name"),
        F.array(*[F.col(n).cast("string") for n in names]).alias("orphan_value"),
        "row_count",
    )
