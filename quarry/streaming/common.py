"""Shared pieces of the streaming jobs: table sources and running a stream to completion.

Every continuous job is a Structured Streaming query whose sink is ``foreachBatch``. Each
micro-batch is merged into, or appended to, a table in the shared folder. The streaming
checkpoint records which files each batch covered, so a restarted query resumes after the
last committed batch. The sinks recognise a replayed batch id and change nothing for it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.tables import schema_of


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream the files of stored table ``name`` under ``root`` with its declared schema.

    The table may be a single Parquet file or a folder of them. The path is given as a glob that
    matches exactly ``<name>.parquet``, which the file source accepts in both cases. New files
    are picked up as they arrive, at most ``max_files_per_trigger`` per micro-batch. With None, a
    micro-batch takes all files that are waiting. Work that each batch repeats, such as reading the
    tables it is joined to, is then done once for a backlog of any size.
    """
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def folder_stream(spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def run_batches(
    source: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    *,
    query_name: str | None = None,
    until_caught_up: bool = True,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each micro-batch of ``source``.

    With ``until_caught_up`` the query processes everything available and stops (a scheduled
    catch-up run); otherwise it keeps running and the caller owns the returned query.
    """
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query
