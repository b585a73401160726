"""Product report: key and English name of each requested product, queried and exported.

Report parameters arrive as text, as a report server passes them. They are parsed and checked
on the driver (a parameter list, not data), turned into a small key table and semi-joined to
the product dimension. One export run writes every requested product's rows, one sub-folder
per product, to a folder named by the run's timestamp.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import collated_equals
from quarry.session import fresh_workspace
from quarry.sources.export import export_report, read_export
from quarry.sources.tables import Tables

KEYS = ["310", "1", " 2", "9999"]
PREFIX = "product_report"
RUN_TS = dt.datetime(2026, 1, 10, 9, 30, 0)
NAME_QUERY = "trail bottle 750 ML  "

REPORT_SCHEMA = "english_product_name string, product_key bigint"

_INTEGER = re.compile(r"\s*[+-]?\d+\s*")


def parse_keys(keys: Sequence[str]) -> list[int]:
    """Text parameters as integers (blanks around them ignored); anything else raises ValueError."""
    out = []
    for k in keys:
        if k is None or not _INTEGER.fullmatch(k):
            raise ValueError(f"report parameter is not an integer: {k!r}")
        out.append(int(k))
    return out


def product_report(spark: SparkSession, product: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(product_key, english_product_name) for each requested product; repeated keys give one row."""
    wanted = spark.createDataFrame([(k,) for k in sorted(set(parse_keys(keys)))], "product_key bigint")
    return product.join(F.broadcast(wanted), "product_key", "left_semi").select("product_key", "english_product_name")


def product_name_match(product: DataFrame, value: str, collation: str | None = None) -> DataFrame:
    """Products whose English name equals ``value`` ignoring case and trailing blanks.

    Accents and leading blanks stay significant. ``collation`` (e.g. ``UTF8_LCASE_RTRIM`` or a
    locale collation such as ``fr_CI``) compares with Spark's collations instead; the default
    compares lower-cased, right-trimmed copies, so that a letter never equals two others.
    """
    if collation:
        cond = F.collate(F.col("english_product_name"), collation) == F.lit(value)
    else:
        cond = collated_equals("english_product_name", value)
    return product.where(cond).select("product_key", "english_product_name")


# ---------------------------------------------------------------- jobs over a data folder


def product_report_job(spark: SparkSession, root: str, keys: Sequence[str] = KEYS) -> DataFrame:
    return product_report(spark, Tables(spark, root).dim_product, keys)


def product_report_export_job(
    spark: SparkSession,
    root: str,
    keys: Sequence[str] = KEYS,
    base: str | None = None,
    prefix: str = PREFIX,
    run_ts: dt.datetime = RUN_TS,
) -> DataFrame:
    """Export the report for all keys in one run and return what was written, read back.

    ``base`` is the folder that receives ``<prefix>_<yyyyMMddHHmmss>``; it defaults to a new
    folder under the shared checkpoint folder.
    """
    rows = product_report(spark, Tables(spark, root).dim_product, keys)
    export = export_report(rows, "product_key", base or fresh_workspace(spark, "reports"), prefix, run_ts)
    return read_export(spark, export.folder, spark.createDataFrame([], REPORT_SCHEMA).schema).select(
        "product_key", "english_product_name"
    )


def product_name_match_job(spark: SparkSession, root: str, value: str = NAME_QUERY) -> DataFrame:
    return product_name_match(Tables(spark, root).dim_product, value)
