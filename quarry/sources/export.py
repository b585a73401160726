"""Report export: write report rows under a timestamped folder, one sub-folder per value of a key.

One run covers every requested parameter value: executors write the CSV files in parallel,
one sub-folder per key value, each with a header line. Write errors propagate to the caller;
a run never reports success for files it did not write.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Text is written and read back as it is: with blanks around it, quotes and line breaks.
_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


class Export(NamedTuple):
    folder: str
    manifest: DataFrame


def export_folder(base: str, prefix: str, run_ts: dt.datetime) -> str:
    """``<base>/<prefix>_<yyyyMMddHHmmss>`` for a run timestamp."""
    return f"{base.rstrip('/')}/{prefix}_{run_ts:%Y%m%d%H%M%S}"


def export_report(
    df: DataFrame, by: str, base: str, prefix: str, run_ts: dt.datetime, *, fmt: str = "csv"
) -> Export:
    """Write ``df`` as ``fmt`` files under a new timestamped folder, one sub-folder per ``by`` value.

    The folder must not exist yet. Rows are hash-partitioned on ``by`` first so that each
    sub-folder is written by one task. A manifest of the written sub-folders (``by`` value,
    sub-folder path, file count) is written to ``_manifest`` inside the folder, which readers
    of the report skip, and returned.
    """
    folder = export_folder(base, prefix, run_ts)
    writer = df.repartition(by).write.mode("errorifexists").partitionBy(by)
    if fmt == "csv":
        writer.options(**_CSV).csv(folder)
    else:
        writer.format(fmt).save(folder)
    files = df.sparkSession.read.format("binaryFile").option("pathGlobFilter", f"*.{fmt}*").load(folder)
    manifest = (
        files.select(F.regexp_extract("path", r"^(.*)/[^/]+$", 1).alias("sub_folder"))
        .groupBy("sub_folder")
        .agg(F.count(F.lit(1)).alias("file_count"))
        .withColumn(by, F.regexp_extract("sub_folder", rf"{by}=([^/]+)$", 1))
        .select(by, "sub_folder", "file_count")
    )
    manifest.coalesce(1).write.mode("errorifexists").option("header", True).csv(f"{folder}/_manifest")
    return Export(folder, df.sparkSession.read.option("header", True).csv(f"{folder}/_manifest"))


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read an exported CSV report back with its declared schema (partition column included)."""
    return spark.read.options(**_CSV, multiLine=True).schema(schema).csv(folder)
