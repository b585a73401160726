"""Schema changes: an audit log of change events, and who last changed each object.

Each event is an XML document (root ``EVENT_INSTANCE``). A logged row carries the time it was posted,
the user, the event type, schema, object, command text and the raw XML. Log ids continue from the
largest id already in the log, as an identity column would. Events that aren't well-formed documents,
or lack an event type or command, are stored beside the log with the reason.

Batches are added whole and once. A batch that broke off half-way was never in the log and can be added
again; one that is in the log adds nothing when it is replayed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.keys import assign_surrogate_keys
from quarry.operators.xml_events import event_is_valid, reject_reason, shred_events
from quarry.session import fresh_workspace, written
from quarry.sources.store import BatchLog
from quarry.sources.tables import Tables

LOG_SCHEMA = (
    "database_log_id bigint, post_time timestamp_ntz, database_user string, event string, "
    "schema_name string, object_name string, tsql string, xml_event string, batch_id bigint"
)
REJECT_SCHEMA = "event_id bigint, reason string, xml_event string, batch_id bigint"


def shred_change_events(events: DataFrame, xml_col: str = "xml_event") -> DataFrame:
    """Events with event_type, schema_name, object_name, command and a ``type - schema.object`` summary."""
    return shred_events(events, xml_col)


def change_summary(shredded: DataFrame) -> DataFrame:
    """Number of events per (event type, schema, object)."""
    return shredded.groupBy("event_type", "schema_name", "object_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("event_count")
    )


# ---------------------------------------------------------------- the audit log


class Appended(NamedTuple):
    log: DataFrame
    rejects: DataFrame
    appended: bool


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """All logged events; none if there is no log yet."""
    return BatchLog(spark, log_path).read("events", LOG_SCHEMA)


def read_rejects(spark: SparkSession, log_path: str) -> DataFrame:
    """The events that weren't logged, with the reason and their documents."""
    return BatchLog(spark, log_path).read("rejects", REJECT_SCHEMA)


def append_audit_log(
    events: DataFrame,
    log_path: str,
    *,
    batch_id: int,
    user: str | Column | None = None,
    posted_at: dt.datetime | Column | None = None,
    order_by: str = "event_id",
    xml_col: str = "xml_event",
) -> Appended:
    """Append the valid events of one batch to the log at ``log_path`` and store the others as rejects.

    ``user`` and ``posted_at`` default to the session user and the current time. Log ids follow
    the largest id in the log, in ``order_by`` order. A ``batch_id`` already in the log appends
    nothing. Returns the log and its rejects read back, and whether rows were appended.
    """
    spark = events.sparkSession
    log = BatchLog(spark, log_path)
    appended = not log.has_batch(batch_id)
    if appended:
        _append(log, events, batch_id, user, posted_at, order_by, xml_col)
    return Appended(read_log(spark, log_path), read_rejects(spark, log_path), appended)


def _append(log, events, batch_id, user, posted_at, order_by, xml_col) -> None:
    user_col = user if isinstance(user, Column) else (F.lit(user) if user else F.current_user())
    if isinstance(posted_at, Column):
        time_col = posted_at
    elif posted_at is not None:
        time_col = F.lit(posted_at).cast("timestamp_ntz")
    else:
        time_col = F.localtimestamp()
    batch = F.lit(batch_id).cast("bigint").alias("batch_id")
    shredded = written(shred_change_events(events, xml_col), "audit_batch")
    valid = event_is_valid(shredded)
    start = log.last_key()
    keyed = assign_surrogate_keys(shredded.where(valid), [order_by], start_after=start, out="database_log_id")
    rows = keyed.select(
        "database_log_id",
        time_col.alias("post_time"),
        user_col.alias("database_user"),
        F.col("event_type").alias("event"),
        "schema_name",
        "object_name",
        F.col("command").alias("tsql"),
        F.col(xml_col).alias("xml_event"),
        batch,
    )
    rejects = shredded.where(~valid).select(
        F.col(order_by).cast("bigint").alias("event_id"), reject_reason().alias("reason"), F.col(xml_col).alias("xml_event"), batch
    )
    attempt = uuid.uuid4().hex
    log.write(attempt, "events", rows)
    log.write(attempt, "rejects", rejects)
    log.commit(attempt, batch_id, start + shredded.where(valid).count())


# ---------------------------------------------------------------- last change of each object


def read_invalid_events(spark: SparkSession, folder: str) -> DataFrame:
    """The events that ``schema_object_changes`` set aside in ``folder``, with their documents."""
    return spark.read.parquet(folder).where(~F.col("is_valid")).drop("is_valid")


def schema_object_changes(events: DataFrame, folder: str) -> DataFrame:
    """One row for each database object: how often it changed, and its latest change.

    ``events`` has event_id, posted_at, database_user and xml_event. The latest event is the one posted
    last, then the one with the largest id, so the order of arrival doesn't matter. Names are compared
    without regard to case and trailing blanks. Events that name no object are left out.

    The documents are read once and written to ``folder``, invalid ones apart from the others.
    """
    spark = events.sparkSession
    shredded = shred_events(events)
    reason = F.when(~event_is_valid(shredded), reject_reason())
    judged = shredded.withColumns({"reason": reason, "is_valid": event_is_valid(shredded)})
    judged.write.partitionBy("is_valid").parquet(folder)
    objects = spark.read.schema(judged.schema).parquet(folder).where(F.col("is_valid") & F.col("object_name").isNotNull())
    latest = F.max(
        F.struct("posted_at", "event_id", "schema_name", "object_name", "event_type", "command", "database_user")
    ).alias("latest")
    names = [F.lower(F.rtrim(c)).alias(f"_{c}") for c in ("schema_name", "object_name")]
    changes = objects.groupBy(*names).agg(F.count(F.lit(1)).alias("change_count"), latest)
    return changes.select(
        "latest.schema_name",
        "latest.object_name",
        "change_count",
        F.col("latest.event_type").alias("last_event_type"),
        F.col("latest.command").alias("last_command"),
        F.col("latest.posted_at").alias("last_changed_at"),
        F.col("latest.database_user").alias("last_changed_by"),
        F.startswith("latest.event_type", F.lit("DROP_")).alias("is_dropped"),
    )


# ---------------------------------------------------------------- jobs over a data folder


def shred_change_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Type, schema, object, command and summary of every stored event."""
    shredded = shred_change_events(Tables(spark, root).change_event)
    return shredded.select("event_id", "event_type", "schema_name", "object_name", "command", "summary")


def audit_log_append_job(spark: SparkSession, root: str, log_path: str | None = None) -> DataFrame:
    """Log all stored events as one batch; ``log_path`` defaults to a new log in the shared folder."""
    return append_audit_log(
        Tables(spark, root).change_event,
        log_path or fresh_workspace(spark, "audit_log"),
        batch_id=0,
        user=F.col("database_user"),
        posted_at=F.col("posted_at"),
    ).log


def schema_object_changes_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The latest change of each object; the events read go to ``folder``, a new one by default."""
    return schema_object_changes(Tables(spark, root).change_event, folder or fresh_workspace(spark, "schema_changes"))
