"""Session defaults and the shared working folder.

Jobs that write tables (stored totals, published versions, exports, stream state) place them
under the folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so a lost executor never takes written data with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Session settings the jobs are written for: ANSI semantics, zone-free timestamps compared in
# UTC, adaptive execution for join strategy, skew splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "quarry", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Raises when none is configured: jobs must not fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, e.g. ``workspace(spark, 'totals')``."""
    return "/".join([checkpoint_root(spark), "quarry", *parts])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unique path under the shared checkpoint folder for one run of a job."""
    return workspace(spark, *parts, uuid.uuid4().hex)


def written(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written once to a new table in the shared folder and read back.

    For results that are read several times: none of them is computed again, even if an executor
    is lost.
    """
    path = fresh_workspace(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
