"""Continuous jobs: final results equal the batch jobs, with several batches, late rows and restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from quarry.plans import id_cards as C
from quarry.plans import warehouse as W
from quarry.session import fresh_workspace
from quarry.sources.tables import SCHEMAS, Tables
from quarry.streaming.audit import audit_log_stream_job
from quarry.streaming.id_cards import id_card_insureds_stream_job, id_cards_stream_job
from quarry.streaming.series import model_region_series_stream_job
from quarry.streaming.totals import sales_totals_stream_job
from tests.oracle import spark_rows


def _split_copy(spark, src: str, name: str, files: int, order: str, shuffle: bool = True) -> str:
    """A data folder holding table ``name`` split into ``files`` files, in a scrambled order."""
    root = fresh_workspace(spark, "test_stream_input").replace("file:", "")
    df = Tables(spark, src).__getattr__(name)
    key = F.xxhash64(order) if shuffle else F.col(order)
    df.repartitionByRange(files, key).write.parquet(f"{root}/{name}.parquet")
    for other in ("dim_product", "dim_customer", "policy_insured_detail", "policy_dependant_detail",
                  "policy_version", "insured_master", "agent", "property_product_value", "certificate_document"):
        shutil.copy(f"{src}/{other}.parquet", f"{root}/{other}.parquet")
    return root


def test_totals_stream_equals_batch_and_survives_restart(spark, sf0001):
    root = _split_copy(spark, sf0001, "internet_sales", 4, "sales_order_number")
    folder = fresh_workspace(spark, "test_totals_stream")
    first = sales_totals_stream_job(spark, root, folder, max_files_per_trigger=1)
    again = sales_totals_stream_job(spark, root, folder, max_files_per_trigger=1)
    batch = W.totals_view(W.sales_totals_stored(Tables(spark, sf0001).internet_sales))
    assert spark_rows(first) == spark_rows(batch)
    assert spark_rows(again) == spark_rows(batch)


def test_series_stream_equals_batch(spark, sf0001):
    root = _split_copy(spark, sf0001, "internet_sales", 3, "order_date_key")
    out = model_region_series_stream_job(spark, root, max_files_per_trigger=1)
    t = Tables(spark, sf0001)
    assert spark_rows(out) == spark_rows(W.model_region_series(t.internet_sales, t.dim_product, t.dim_customer))


def test_id_card_streams_equal_batch(spark, sf0001):
    root = _split_copy(spark, sf0001, "id_card_request", 3, "request_id")
    t = Tables(spark, sf0001)
    args = (t.id_card_request, t.policy_insured_detail, t.policy_dependant_detail, t.policy_version, t.insured_master)
    folder = fresh_workspace(spark, "test_card_stream")
    ins = id_card_insureds_stream_job(spark, root, folder, max_files_per_trigger=1)
    assert spark_rows(ins) == spark_rows(C.insureds(*args).rows)
    replay = id_card_insureds_stream_job(spark, root, folder, max_files_per_trigger=1)
    assert spark_rows(replay) == spark_rows(ins)
    cards = id_cards_stream_job(spark, root, max_files_per_trigger=2)
    assert spark_rows(cards) == spark_rows(C.id_cards(*args, C.stored_lookups(t)))


def test_card_jobs_store_all_rejected_requests(spark, odd):
    root = _split_copy(spark, odd, "id_card_request", 2, "request_id")
    # A request made up for the test, with a token that is no party id.
    bad = spark.createDataFrame([(-1, "C1", "7,x12", None)], SCHEMAS["id_card_request"])
    bad.write.mode("append").parquet(f"{root}/id_card_request.parquet")
    tokens = {(-1, "x12")}
    keys = {(r.request_id, r.party_id, r.seq_nbr) for r in C.id_card_key_violations_job(spark, root).collect()}
    assert keys
    for job in (id_card_insureds_stream_job, id_cards_stream_job, C.id_cards_job):
        folder = fresh_workspace(spark, "test_rejects")
        job(spark, root, folder)
        found = spark.read.parquet(f"{folder}/rejects").collect()
        assert {(r.request_id, r.token) for r in found if r.reason == "bad_party_list"} == tokens
        assert {(r.request_id, r.party_id, r.seq_nbr) for r in found if r.reason == "repeated_key"} == keys


def _batches(spark, folder: str) -> int:
    """Number of micro-batches that a stream with its checkpoint in ``folder`` has finished."""
    return spark.read.text(f"{folder}/checkpoint/commits").select("_metadata.file_name").distinct().count()


def test_cards_of_waiting_requests_are_resolved_together(spark, sf0001):
    root = _split_copy(spark, sf0001, "id_card_request", 3, "request_id")
    folder = fresh_workspace(spark, "test_card_backlog")
    cards = id_cards_stream_job(spark, root, folder)
    assert _batches(spark, folder) == 1
    assert spark_rows(cards) == spark_rows(C.id_cards_job(spark, sf0001))


@pytest.mark.parametrize(
    "job, table, key",
    [
        (model_region_series_stream_job, "internet_sales", "order_date_key"),
        (id_card_insureds_stream_job, "id_card_request", "request_id"),
        (audit_log_stream_job, "change_event", "event_id"),
        (sales_totals_stream_job, "internet_sales", "customer_key"),
    ],
)
def test_waiting_files_make_one_batch(spark, sf0001, job, table, key):
    root = _split_copy(spark, sf0001, table, 3, key)
    whole, limited = fresh_workspace(spark, "test_backlog"), fresh_workspace(spark, "test_backlog")
    rows = job(spark, root, whole)
    assert _batches(spark, whole) == 1
    in_three = job(spark, root, limited, max_files_per_trigger=1)
    assert _batches(spark, limited) == 3
    keep = [c for c in rows.columns if c not in ("batch_id", "database_log_id")]
    assert spark_rows(rows.select(keep)) == spark_rows(in_three.select(keep))
