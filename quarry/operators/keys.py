"""Identity-style surrogate keys for newly arrived rows, assigned without a global window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import fresh_workspace

# Row number inside a partition, as encoded in the low 33 bits of monotonically_increasing_id.
_ROW_BITS = 33


def current_max_key(existing: DataFrame, key: str) -> int:
    """Largest key in ``existing`` (0 when empty): the value an identity column continues from."""
    value = existing.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_surrogate_keys(
    new_rows: DataFrame,
    order_by: Sequence[str],
    *,
    start_after: int,
    out: str = "new_key",
    partitions: int | None = None,
    scratch: str | None = None,
) -> DataFrame:
    """Give ``new_rows`` consecutive keys ``start_after + 1 ...`` in ``order_by`` order.

    ``order_by`` must identify rows uniquely. The rows are range-partitioned and sorted on
    ``order_by``, and each row's partition and position within it are recorded. They are
    written once to ``scratch``, a folder in the shared checkpoint folder by default, so later
    reads see exactly these positions even if tasks are re-run. Each partition's offset is the
    number of rows in all earlier partitions, computed from the per-partition counts (one row
    per partition). No window spans the whole table.
    """
    spark = new_rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch or fresh_workspace(spark, "surrogate_keys")
    (
        new_rows.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1))
        .write.mode("errorifexists")
        .parquet(path)
    )
    ordered = spark.read.parquet(path)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.lit(start_after) + F.col("_offset") + F.col("_row") + 1).cast("bigint"))
        .drop("_part", "_row", "_offset")
    )
