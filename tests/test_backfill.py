"""Case-store jobs against their plain-SQL statements, and hand-worked cases of the claim backfill."""

from __future__ import annotations

import pytest

from quarry.functions.expressions import guid_key


def _claims(spark):
    # Made-up claims: three rows share form AP1 (one lower-case, one with a trailing blank).
    return spark.createDataFrame(
        [(1, "AP1", 14, None, None), (2, "ap1 ", 23, "old", None), (3, "AP1", 14, None, None), (4, "AP2", 14, None, None)],
        "claim_authorization_id long, form_id string, claim_source_id int, y_reg_num string, created_at timestamp_ntz",
    )


def test_store_load_strips_all_braces_once(spark):
    ids = spark.createDataFrame([("{{ab}}",), ("{ ab }",), (" ab",)], "id string")
    once = ids.select(guid_key("id").alias("id"))
    assert {r.id for r in once.collect()} == {r[0] for r in once.select(guid_key("id")).collect()} == {"AB"}
