"""Joining rows to the totals of their groups when a few groups hold a large share of the rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups that are broadcast. Any other group holds less than a thousandth of all rows.
LARGEST_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Each row with the columns of its group; NULL keys are equal, rows without a group are left out.

    ``groups`` has one row a key and its number of rows in column ``size``. The rows of the largest
    groups stay where they are and meet a broadcast of ``LARGEST_GROUPS`` rows; only the others are
    shuffled, so no task gets a large group whole. Both inputs are read twice: pass stored tables.
    """
    renamed = groups.withColumnsRenamed({key: f"_group_{key}" for key in keys})
    group_keys = [f"_group_{key}" for key in keys]
    same = reduce(and_, [rows[key].eqNullSafe(F.col(f"_group_{key}")) for key in keys])
    largest = renamed.orderBy(F.desc(size), *group_keys).limit(LARGEST_GROUPS)
    hot = rows.join(F.broadcast(largest), same)
    others = rows.join(F.broadcast(largest.select(group_keys)), same, "left_anti")
    return hot.union(others.join(renamed, same)).drop(*group_keys)
