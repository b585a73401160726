"""Schema-change events logged continuously as they arrive.

Each micro-batch is appended to the audit log whole and once, with its rejected events beside it. A
batch replayed after a restart adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.audit import append_audit_log, read_log
from quarry.session import fresh_workspace
from quarry.streaming.common import run_batches, table_stream


def audit_log_stream(
    source: DataFrame,
    log_path: str,
    checkpoint: str,
    *,
    user: str | Column | None = None,
    posted_at: Column | None = None,
) -> DataFrame:
    """Append every micro-batch of ``source`` (event_id, xml_event, ...) to the log; return the log."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_audit_log(batch, log_path, batch_id=batch_id, user=user, posted_at=posted_at)

    run_batches(source, handle, checkpoint)
    return read_log(source.sparkSession, log_path)


def audit_log_stream_job(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Log the stored events as they arrive; ``folder`` holds the log and the stream's progress.

    All waiting events are appended as one batch, so the steps of an append are paid once for a backlog;
    ``max_files_per_trigger`` makes smaller batches.
    """
    folder = folder or fresh_workspace(spark, "audit_stream")
    return audit_log_stream(
        table_stream(spark, root, "change_event", max_files_per_trigger),
        f"{folder}/log",
        f"{folder}/checkpoint",
        user=F.col("database_user"),
        posted_at=F.col("posted_at"),
    )
