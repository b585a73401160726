"""Splitting comma-separated integer lists held in a column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


class SplitResult(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def _without_zeros(token: Column) -> Column:
    """The token without blanks around it and without leading zeros, of which it can have any number."""
    return F.regexp_replace(F.trim(token), r"^([+-]?)0+(?=[0-9])", "$1")


def int_token_valid(token: Column) -> Column:
    """True when a token, blanks around it ignored, is empty or a 32-bit signed decimal integer.

    False for any other token, however long.
    """
    t = _without_zeros(token)
    return (t == "") | (
        t.rlike(r"^[+-]?[0-9]{1,10}$") & F.coalesce(t.try_cast("bigint").between(INT32_MIN, INT32_MAX), F.lit(False))
    )


def int_token_value(token: Column) -> Column:
    """The integer a valid token stands for (empty means 0), as bigint; NULL for invalid tokens."""
    t = _without_zeros(token)
    return F.when(t == "", F.lit(0)).otherwise(t.try_cast("int")).cast("bigint")


def split_int_list(df: DataFrame, id_col: str, list_col: str, out: str = "party_id") -> SplitResult:
    """One row per comma-separated token of ``list_col``, as 32-bit integers, repeats kept.

    Returns ``rows`` (``id_col``, ``position`` 1-based, ``out`` bigint) and ``rejects``
    (``id_col``, ``position``, ``token``). Blanks around a token are ignored and an empty
    token means 0. A row with any token that is not such an integer contributes no rows and
    is listed in ``rejects`` with each bad token. NULL lists give no rows.

    Each list is checked whole inside its own row (``forall`` over the split array) before
    it is exploded, so no join or second pass is needed to drop rejected rows.
    """
    lists = df.where(F.col(list_col).isNotNull()).select(
        id_col, F.split(F.col(list_col), ",", -1).alias("_tokens")
    ).withColumn("_list_ok", F.forall("_tokens", int_token_valid))
    rows = lists.where("_list_ok").select(
        id_col, F.posexplode("_tokens").alias("_pos", "_raw")
    ).select(id_col, (F.col("_pos") + 1).cast("int").alias("position"), int_token_value(F.col("_raw")).alias(out))
    rejects = (
        lists.where(~F.col("_list_ok"))
        .select(id_col, F.posexplode("_tokens").alias("_pos", "_raw"))
        .where(~int_token_valid(F.col("_raw")))
        .select(id_col, (F.col("_pos") + 1).cast("int").alias("position"), F.col("_raw").alias("token"))
    )
    return SplitResult(rows, rejects)
