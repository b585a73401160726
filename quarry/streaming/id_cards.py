"""ID-card requests resolved continuously as they arrive.

Each request is judged on its own (its parties, branches and key check involve only its own
rows), so a micro-batch of requests can be resolved against the policy tables independently
of other batches. Each batch's card rows and rejected requests are written to a folder named
by the batch id. A replayed batch overwrites its own folder with the same rows, so a restart
never duplicates or loses a request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quarry.plans import id_cards as C
from quarry.session import fresh_workspace
from quarry.sources.tables import Tables, schema_of
from quarry.streaming.common import run_batches, table_stream


def _resolve_stream(
    source: DataFrame,
    resolve: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
    folder: str,
) -> str:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows, rejects = resolve(batch)
        rows.write.mode("overwrite").parquet(f"{folder}/rows/batch_id={batch_id}")
        rejects.write.mode("overwrite").parquet(f"{folder}/rejects/batch_id={batch_id}")
        batch.unpersist()

    run_batches(source, handle, f"{folder}/checkpoint")
    return f"{folder}/rows"


def _read_rows(spark: SparkSession, path: str, resolve: Callable[[DataFrame], tuple[DataFrame, DataFrame]]) -> DataFrame:
    try:
        return spark.read.parquet(path).drop("batch_id")
    except AnalysisException:  # no request has arrived yet
        return resolve(spark.createDataFrame([], schema_of("id_card_request")))[0]


def id_card_insureds_stream_job(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``id_card_request`` from ``root``; return all insured rows resolved so far.

    As in ``id_cards_stream_job``, a batch takes all waiting requests unless it is limited.
    """
    folder = folder or fresh_workspace(spark, "streams", "id_card_insureds")
    t = Tables(spark, root)
    ins, dep, pv, im = t.policy_insured_detail, t.policy_dependant_detail, t.policy_version, t.insured_master

    def resolve(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        checked = C.insureds(batch, ins, dep, pv, im)
        return checked.rows, C.rejected_requests(batch, checked.rejects)

    path = _resolve_stream(table_stream(spark, root, "id_card_request", max_files_per_trigger), resolve, folder)
    return _read_rows(spark, path, resolve).select(*C.INSURED_COLUMNS)


def id_cards_stream_job(
    spark: SparkSession, root: str, folder: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``id_card_request`` from ``root``; return all card records produced so far.

    The requests that are waiting are resolved together, so the policy tables are read once for all of
    them; ``max_files_per_trigger`` makes smaller batches.
    """
    folder = folder or fresh_workspace(spark, "streams", "id_cards")
    t = Tables(spark, root)

    def resolve(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        return C.cards_and_rejects(batch, t)

    path = _resolve_stream(table_stream(spark, root, "id_card_request", max_files_per_trigger), resolve, folder)
    return _read_rows(spark, path, resolve).select(*C.CARD_COLUMNS)
