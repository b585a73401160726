"""The monthly model-region series kept current while sales lines stream in.

Each micro-batch of sales lines is joined to the product and customer dimensions (read as
they are), reduced to its contribution per (model region, year, month), and merged into the
stored series by adding quantities and amounts. A line for an old month updates that month
whenever it arrives. Sums are additive, so the final series equals the batch computation
over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import warehouse as W
from quarry.session import fresh_workspace
from quarry.sources.store import VersionedTable
from quarry.sources.tables import Tables
from quarry.streaming.common import run_batches, table_stream

SERIES_KEYS = ["model_region", "calendar_year", "month"]


def merge_series(current: DataFrame | None, batch_series: DataFrame) -> DataFrame:
    """Add a batch's series rows to the stored series; NULL model regions match each other."""
    cols = ["model_region", "time_index", "quantity", "amount", "calendar_year", "month", "reporting_date"]
    combined = batch_series.select(*cols) if current is None else current.select(*cols).unionByName(batch_series.select(*cols))
    return combined.groupBy(*SERIES_KEYS, "time_index", "reporting_date").agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(19,4)").alias("amount"),
    ).select(*cols)


def maintain_series(source: DataFrame, product: DataFrame, customer: DataFrame, store: str, checkpoint: str) -> DataFrame:
    table = VersionedTable(source.sparkSession, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        merged = merge_series(table.read(), W.model_region_series(batch, product, customer))
        table.publish(merged, batch_id=batch_id)

    run_batches(source, handle, checkpoint)
    current = table.read()
    if current is None:
        empty = source.sparkSession.createDataFrame([], source.schema)
        return W.model_region_series(empty, product, customer)
    return current


def model_region_series_stream_job(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``internet_sales`` into the stored series; return the series afterwards.

    Each micro-batch reads the dimensions and rewrites the series, so it takes all sales that are waiting;
    ``max_files_per_trigger`` makes smaller batches.
    """
    folder = folder or fresh_workspace(spark, "streams", "model_region_series")
    t = Tables(spark, root)
    source = table_stream(spark, root, "internet_sales", max_files_per_trigger)
    return maintain_series(source, t.dim_product, t.dim_customer, f"{folder}/series", f"{folder}/checkpoint")
