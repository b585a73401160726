"""Sales totals kept current while fact rows stream in.

The stored totals are kept merge-on-read. Each micro-batch is aggregated to a signed delta (one
row per key it touches) and written on its own, so a batch costs work in proportion to the
batch, not to the whole aggregate. A small delta log records which batches are committed.
Readers combine the latest snapshot with the committed deltas written after it. Every
``compact_every`` batches the deltas are folded into a new snapshot (a new version of the
snapshot table), which bounds the work of a read.

No watermark is used: a row counts however late it arrives, because the state lives in the
stored tables rather than in the stream's state store. A replayed batch id is skipped, and the
totals are readable after every batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.totals import refresh_totals, signed_delta
from quarry.plans import warehouse as W
from quarry.session import fresh_workspace
from quarry.sources.store import VersionedTable
from quarry.streaming.common import run_batches, table_stream

DELTA_LOG_SCHEMA = "batch_id bigint, path string, committed_at timestamp_ntz"


class MergeOnReadTotals:
    """Sales totals under ``root``: snapshots (a versioned table) plus per-batch deltas."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.snapshots = VersionedTable(spark, f"{self.root}/snapshots")
        self.compact_every = compact_every

    def _delta_log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(DELTA_LOG_SCHEMA).parquet(f"{self.root}/_delta_commits")
        except AnalysisException:
            return None

    def _through(self) -> int:
        """Last batch id folded into the current snapshot (-1 when there is none)."""
        snap = self.snapshots.current()
        return -1 if snap is None or snap.batch_id is None else snap.batch_id

    def _pending(self, through: int) -> list[str]:
        log = self._delta_log()
        if log is None:
            return []
        rows = log.where(F.col("batch_id") > through).select("path").distinct().collect()
        return [r.path for r in rows]

    def has_batch(self, batch_id: int) -> bool:
        if batch_id <= self._through():
            return True
        log = self._delta_log()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def stored(self) -> DataFrame:
        """Current totals in stored form: the snapshot merged with the pending deltas."""
        through = self._through()
        parts = []
        current = self.snapshots.read()
        if current is not None:
            parts.append(current)
        pending = self._pending(through)
        if pending:
            parts.append(self.spark.read.parquet(*pending))
        if not parts:
            empty = self.spark.createDataFrame([], "order_date timestamp_ntz, customer_key bigint, currency_key bigint")
            for m, t in W.TOTAL_STORED_TYPES.items():
                empty = empty.withColumn(m, F.lit(None).cast(t))
            return empty.withColumn("record_count", F.lit(None).cast("bigint"))
        base, deltas = (parts[0], parts[1]) if len(parts) == 2 else (parts[0], parts[0].limit(0))
        return refresh_totals(base, deltas, W.TOTAL_KEYS, W.TOTAL_STORED_TYPES)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write the batch's signed delta and record it; compact every ``compact_every`` batches."""
        if self.has_batch(batch_id):
            return
        delta = signed_delta(batch, None, W.TOTAL_KEYS, W.TOTAL_MEASURES, exact_floats=["total_discount_amount"])
        delta = delta.select(
            *W.TOTAL_KEYS, *[F.col(m).cast(t).alias(m) for m, t in W.TOTAL_STORED_TYPES.items()], "record_count"
        )
        path = f"{self.root}/deltas/batch_id={batch_id}"
        delta.write.mode("overwrite").parquet(path)
        entry = self.spark.createDataFrame(
            [(batch_id, path, dt.datetime.now(dt.UTC).replace(tzinfo=None))], DELTA_LOG_SCHEMA
        )
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_delta_commits")
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def compact(self, through_batch: int) -> None:
        """Fold the snapshot and all committed deltas up to ``through_batch`` into a new snapshot."""
        merged = self.stored()
        self.snapshots.publish(merged.sortWithinPartitions(*W.TOTAL_KEYS), batch_id=through_batch)


def maintain_sales_totals(source: DataFrame, store: str, checkpoint: str, compact_every: int = 10) -> DataFrame:
    """Merge every micro-batch of ``source`` (sales rows) into the totals at ``store``."""
    totals = MergeOnReadTotals(source.sparkSession, store, compact_every)
    run_batches(source, totals.apply, checkpoint)
    return W.totals_view(totals.stored())


def sales_totals_stream_job(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    max_files_per_trigger: int | None = None,
    compact_every: int = 10,
) -> DataFrame:
    """Stream ``internet_sales`` from ``root`` into stored totals; return the totals afterwards.

    ``folder`` holds the totals and the stream checkpoint; rerunning with the same folder
    resumes after the last committed batch. A micro-batch takes all sales that are waiting, so its fixed
    costs are paid once for a backlog; ``max_files_per_trigger`` makes smaller batches.
    """
    folder = folder or fresh_workspace(spark, "streams", "sales_totals")
    source = table_stream(spark, root, "internet_sales", max_files_per_trigger)
    return maintain_sales_totals(source, f"{folder}/totals", f"{folder}/checkpoint", compact_every)
