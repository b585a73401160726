"""Reading a table from a relational database over JDBC, in parallel key ranges.

Spark opens ``num_partitions`` connections, each reading one range of a numeric key, so a large
table is read by many executors at once instead of through one connection. When the bounds are
not given they are read from the database with one small aggregate query.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest value of ``column`` in ``table``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return int(row[0] or 0), int(row[1] or 0)


def read_relational(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    column: str,
    num_partitions: int,
    lower: int | None = None,
    upper: int | None = None,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of the numeric ``column``.

    Rows outside the bounds are still read (by the first and last range); the bounds only
    decide the split.
    """
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if lower is None or upper is None:
        lower, upper = key_bounds(spark, url, table, column, props)
    return spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower,
        upperBound=max(upper, lower + 1),
        numPartitions=num_partitions,
        properties=props,
    )
