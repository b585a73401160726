"""Card renewals of the whole portfolio against a comparison person by person."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.plans import renewals as R
from quarry.plans.id_cards import CARD_COLUMNS, cards_and_rejects, certificate_terms, stored_lookups
from quarry.session import fresh_workspace
from quarry.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_equal_a_comparison_in_python(spark, scale):
    root = data_dir(scale)
    t, folder = Tables(spark, root), fresh_workspace(spark, "unresolved")
    found = {(r.certificate_number, r.insured_party_id): tuple(r)[2:] for r in R.id_card_renewals_job(spark, root, folder).collect()}

    versions = {}
    for r in certificate_terms(t.policy_version, stored_lookups(t)).rows.select("certificate_number", "sequence_number").collect():
        versions.setdefault(r[0].rstrip(" ").upper(), set()).add(r[1])
    people = {}
    resolved = cards_and_rejects(R.portfolio_requests(t), t)
    for card in resolved.rows.collect():
        key = card.certificate_number.rstrip(" ").upper(), card.insured_party_id
        people.setdefault(key, {}).setdefault(card.certificate_sequence, []).append(card)
    expected = {}
    for key, cards in people.items():
        latest, previous = [*sorted(versions[key[0]], reverse=True), None][:2]
        now, before = cards.get(latest, []), cards.get(previous, [])
        if previous is None or not (now or before):
            continue
        columns = [c for c in sorted(CARD_COLUMNS) if c not in ("request_id", "certificate_sequence")]
        changed = [c for c in columns if {card[c] for card in now} != {card[c] for card in before}]
        if now and before and changed:
            expected[key] = (latest, previous, "replace", changed)
        elif not (now and before):
            expected[key] = (latest, previous, "new" if now else "withdraw", [])
    assert found == expected and {v[2] for v in found.values()} == {"new", "withdraw", "replace"}
    rejects = spark.read.parquet(folder)
    assert rejects.count() == resolved.rejects.count() and rejects.where("reason IS NULL OR cert_nbr IS NULL").count() == 0


def test_cards_of_wanted_versions_only(spark, sf0001):
    t = Tables(spark, sf0001)
    wanted = R.latest_two_versions(t.policy_version).select("certificate", F.col("latest").alias("seq_nbr"))
    versions = {tuple(r) for r in wanted.collect()}
    every, some = cards_and_rejects(t.id_card_request, t).rows, cards_and_rejects(t.id_card_request, t, wanted).rows
    expected = [tuple(c) for c in every.collect() if (c.certificate_number.upper(), c.certificate_sequence) in versions]
    assert 0 < len(expected) < every.count()
    assert sorted(map(str, map(tuple, some.collect()))) == sorted(map(str, expected))
