"""ID-card jobs against their plain-SQL statements, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions import expressions as X
from quarry.operators.lists import split_int_list
from quarry.plans import id_cards as C
from quarry.plans import reference_sql
from quarry.sources.tables import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_connection

JOBS = {
    "party_list_split": C.party_list_split_job,
    "id_card_parties": C.id_card_parties_job,
    "id_card_primary_insureds": C.id_card_primary_insureds_job,
    "id_card_dependants": C.id_card_dependants_job,
    "id_card_global_dependants": C.id_card_global_dependants_job,
    "id_card_insureds": C.id_card_insureds_job,
    "id_card_certificates": C.id_card_certificates_job,
    "id_card_send_flags": C.id_card_send_flags_job,
    "insured_network_dates": C.insured_network_dates_job,
    "card_volume_by_type": C.card_volume_by_type_job,
    "policy_tables_load": C.policy_tables_load_job,
    "id_card_request_validation": C.id_card_request_validation_job,
    "certificate_latest_sequence": C.certificate_latest_sequence_job,
    "certificate_latest_insureds": C.certificate_latest_insureds_job,
    "insured_member_ids": C.insured_member_ids_job,
    "certificate_terms": C.certificate_terms_job,
    "agent_contacts": C.agent_contacts_job,
}


def test_split_tokens(spark):
    # Made-up party lists covering empty tokens, repeats, blanks, signs and out-of-range values.
    df = spark.createDataFrame(
        [(1, "1,,2,2"), (2, None), (3, "x"), (4, " 7 , 8"), (5, "2147483648"), (6, "-2147483648"), (7, "")],
        "request_id long, party_list string",
    )
    res = split_int_list(df, "request_id", "party_list")
    rows = sorted((r.request_id, r.position, r.party_id) for r in res.rows.collect())
    assert rows == [(1, 1, 1), (1, 2, 0), (1, 3, 2), (1, 4, 2), (4, 1, 7), (4, 2, 8), (6, 1, -2147483648), (7, 1, 0)]
    assert sorted((r.request_id, r.token) for r in res.rejects.collect()) == [(3, "x"), (5, "2147483648")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sql_table_function_matches_split(spark, scale):
    from quarry.functions.sql import register_sql_functions
    from quarry.sources.tables import Tables

    assert "split_int_list" in register_sql_functions(spark)
    requests = Tables(spark, data_dir(scale)).id_card_request
    requests.createOrReplaceTempView("split_requests")
    got = spark.sql(
        "SELECT r.request_id, s.position, s.val FROM split_requests r, LATERAL split_int_list(r.party_list) s"
    )
    want = split_int_list(requests, "request_id", "party_list").rows
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # Made-up lists: a bad token or an out-of-range value empties the whole list.
    row = spark.sql(
        "SELECT (SELECT count(*) FROM split_int_list('1,x')), (SELECT count(*) FROM split_int_list('2147483648')),"
        " (SELECT sort_array(collect_list(struct(position, val))) FROM split_int_list(' 7 ,,7'))"
    ).first()
    assert (row[0], row[1], [tuple(x) for x in row[2]]) == (0, 0, [(1, 7), (2, 0), (3, 7)])


def test_card_formats(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 2, 5),)], "d timestamp_ntz")
    r = df.select(X.card_date("d"), X.numeric_date("d")).first()
    assert tuple(r) == ("05-FEB-2018", "05-02-2018")


def test_send_flag_examples(spark):
    df = spark.createDataFrame(
        [("GROUP", 0, "M"), ("GROUP", 0, "E"), ("GROUP", None, "M"), (None, 0, "M")], "t string, i int, f string"
    )
    assert [r[0] for r in df.select(X.can_send_card("t", "i", "f")).collect()] == [False, True, True, True]


def test_member_id_examples(spark):
    df = spark.createDataFrame([(42, None), (123456789012, None), (None, None), (None, 7)], "m long, o long")
    got = [r[0] for r in df.select(X.member_id("m", "o")).collect()]
    assert got == ["00000000042", "23456789012", "00000000000", "00000000007"]


def test_network_date_rule(spark):
    a, b = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    df = spark.createDataFrame([(a, None), (b, a), (a, b), (None, a)], "i timestamp_ntz, p timestamp_ntz")
    assert [r[0] for r in df.select(X.network_effective_date("i", "p")).collect()] == [a, b, b, a]


def test_batch_equals_single_requests(spark, sf001):
    """A batch of requests gives each request the rows it gets when run alone."""
    t = C.Tables(spark, sf001)
    req = t.id_card_request
    ids = [r.request_id for r in req.select("request_id").orderBy("request_id").limit(25).collect()]
    batch = C.insureds(req, t.policy_insured_detail, t.policy_dependant_detail, t.policy_version, t.insured_master).rows
    for rid in ids[:3]:
        alone = C.insureds(
            req.where(F.col("request_id") == rid), t.policy_insured_detail, t.policy_dependant_detail,
            t.policy_version, t.insured_master,
        ).rows
        assert sorted(map(str, alone.collect())) == sorted(map(str, batch.where(F.col("request_id") == rid).collect()))


def test_full_card_with_lookups(spark):
    # Made-up policy, agent and contact rows exercising every lookup of the card.
    ts = dt.datetime
    pv = spark.createDataFrame(
        [("GR1 ", 1, "GRP11", "NEW", "USD", 10, "Acme", 501, ts(2020, 1, 1), ts(2021, 1, 1), ts(2019, 12, 1),
          ts(2019, 11, 1), None, None, ts(2020, 2, 1), Decimal(0), "M", "URX1", "GROUP", "WANDER", "C77")],
        SCHEMAS["policy_version"],
    )
    ins = spark.createDataFrame(
        [(1, "GR1", 1, None, 900, ts(2020, 1, 5), ts(2021, 1, 1), 0)],
        SCHEMAS["policy_insured_detail"],
    )
    dep = spark.createDataFrame([], SCHEMAS["policy_dependant_detail"])
    im = spark.createDataFrame([(900, "DOE, Jane", ts(1980, 1, 1), "F", "X1")], SCHEMAS["insured_master"])
    req = spark.createDataFrame([(1, "gr1", None, ts(2020, 3, 1))], SCHEMAS["id_card_request"])
    lk = C.CardLookups(
        agents=spark.createDataFrame([(501, 77, None, "Agent Co")], "agent_id long, party_id long, agent_cntct_name string, agent_name string"),
        postal_addresses=spark.createDataFrame(
            [(77, "MKTG", "1 Main", None, "Town", "TX", 1, "75001"), (77, "HOME", "x", None, "y", "TX", 1, "0")],
            "party_id long, usage_code string, line1 string, line2 string, city string, state_code string, country_id int, postal_code string"),
        states=spark.createDataFrame([("TX", "Texas")], "state_cd string, state_desc string"),
        countries=spark.createDataFrame([(1, "United States")], "cntry_id int, cntry_desc string"),
        telephones=spark.createDataFrame(
            [(77, "PHONE", "BIZNIS", True, True, "555-1", "12"), (77, "FAX", "BIZNIS", True, True, "555-2", None),
             (77, "PHONE", "BIZNIS", False, True, "555-9", None)],
            "party_id long, type_code string, usage_code string, active boolean, primary boolean, phone_number string, extension string"),
        econtacts=spark.createDataFrame(
            [(77, "EMAIL", "BIZNIS", True, True, "p@x"), (77, "EMAIL", "BIZNIS", False, False, "n@x"),
             (77, "URL", "BIZNIS", False, False, "old.x"), (77, "URL", "BIZNIS", True, True, "www.x")],
            "party_id long, type_code string, usage_code string, active boolean, primary boolean, econtact string"),
        product_properties=spark.createDataFrame(
            [(5, 2, "GRP11", "WW", "Worldwide", ts(2010, 1, 1), ts(2011, 1, 1)),
             (6, 2, "GRP11", "EU", "Europe", None, None)],
            "id int, prop_id int, prod_cd string, value string, desc string, effect_dt timestamp_ntz, expire_dt timestamp_ntz"),
        documents=spark.createDataFrame([(1, "b.pdf"), (2, "a.pdf")], "doc_id int, doc_filename string"),
        document_versions=spark.createDataFrame([(1, 506), (2, 506)], "doc_ver_id int, doc_ver_type_cd_id int"),
        certificate_documents=spark.createDataFrame([(1, "GR1", 1), (2, "gr1", 1)], "doc_ver_id int, cert_nbr string, seq_nbr int"),
    )
    rows = C.id_cards(req, ins, dep, pv, im, lk).collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert len(r) == 52
    assert r["agent_name"] == "Agent Co" and r["agent_address_state"] == "Texas"
    assert r["agent_phone"] == "555-1" and r["agent_fax"] == "555-2" and r["agent_phone_extension"] == "12"
    assert r["agent_email"] == "n@x" and r["agent_url"] == "www.x"
    assert r["area_of_cover"] == "WW" and r["area_of_cover_description_full"] == "Europe"
    assert r["document_filename"] == "a.pdf"
    assert r["sub_plan"] == "Single-Trip" and r["group_number"] == "C77"
    assert r["can_send_id_card"] is False and r["member_id"] == "00000000900"
    assert r["certificate_group_id"] == "URX1" and r["network_effective_date"] == "01-FEB-2020"


def test_stored_lookups_fill_the_card(spark, sf001):
    """On the stored tables, the card's lookup columns equal a plain look-up by certificate version."""
    t = C.Tables(spark, sf001)

    def key(text):
        return text.rstrip(" ").upper() if text is not None else None

    agents = {r.agent_id: r for r in t.agent.collect()}
    documents = {}
    for r in t.certificate_document.where("type_cd_id = 506 AND doc_filename IS NOT NULL").collect():
        documents.setdefault((key(r.cert_nbr), r.seq_nbr), []).append(r.doc_filename)
    properties = sorted(t.property_product_value.collect(), key=lambda r: r.prop_val_id)
    sub_plans = {"WANDER": "Single-Trip", "WANDER_PLATINUM": "Platinum", "WANDER_MULTI": "Multi-Trip"}
    versions = {(key(r.cert_nbr), r.seq_nbr): r for r in C.load_policy_versions(t.policy_version).versions.collect()}

    def first(rows, field):
        return next((r[field] for r in rows), None)

    seen = {"agent_name": 0, "agent_address_city": 0, "agent_email": 0, "plan": 0, "area_of_cover": 0, "document_filename": 0, "sub_plan": 0}
    for card in C.id_cards_job(spark, sf001).collect():
        at = key(card.certificate_number), card.certificate_sequence
        v = versions[at]
        sold = v.sold_dt or v.create_dt
        of_product = [p for p in properties if key(p.prod_cd) == key(v.prod_cd)]
        valid = [p for p in of_product if (p.effect_dt is None or sold and p.effect_dt <= sold) and (p.expire_dt is None or sold and sold < p.expire_dt)]
        started = [p for p in of_product if p.prop_id == 2 and (p.expire_dt is None or p.effect_dt and sold and p.effect_dt <= sold)]
        assert card.plan == first((p for p in valid if p.prop_id == 66 and p.app_type and key(p.app_type) == key(v.app_type)), "value")
        assert card.area_of_cover == first(started, "value")
        assert card.area_of_cover_description_full == first((p for p in valid if p.prop_id == 2), "description")
        assert card.document_filename == min(documents.get(at, []), default=None)
        assert card.sub_plan == sub_plans.get(key(v.product_family_code), "")
        agent = agents.get(v.agent_id)
        names = [agent.contact_name, agent.agent_name] if agent else []
        assert card.agent_name == next((n for n in names if n is not None), "")
        cities = [a.city for a in (agent and agent.addresses) or [] if key(a.usage_code) == "MKTG"]
        assert card.agent_address_city in (cities or [None])
        mails = [(e.primary_ind is not None, e.primary_ind or 0, e.econtact is not None, e.econtact) for e in (agent and agent.econtacts) or []
                 if key(e.type_code) == "EMAIL" and key(e.usage_code) == "BIZNIS"]
        assert card.agent_email == (min(mails)[3] if mails else None)
        for name in seen:
            seen[name] += bool(card[name])
    assert all(seen.values()), seen


def test_bad_tokens_do_not_break_downstream_joins(spark):
    # Made-up requests: one lists a malformed party id, the other a valid one.
    ts = dt.datetime(2020, 1, 1)
    req = spark.createDataFrame([(1, "GR1", "x12,5", ts), (2, "GR1", "5", ts)], SCHEMAS["id_card_request"])
    pv = spark.createDataFrame(
        [("GR1", 1, "P", "NEW", "USD", 1, "G", 1, ts, ts, ts, ts, None, None, ts, Decimal(0), "M", None, "GROUP", None, None)],
        SCHEMAS["policy_version"],
    )
    ins = spark.createDataFrame([(5, "GR1", 1, None, 9, ts, ts, 1)], SCHEMAS["policy_insured_detail"])
    dep = spark.createDataFrame([], SCHEMAS["policy_dependant_detail"])
    im = spark.createDataFrame([(9, "DOE, J", ts, "F", None)], SCHEMAS["insured_master"])
    rows = C.insureds(req, ins, dep, pv, im).rows.collect()
    assert [(r.request_id, r.party_id) for r in rows] == [(2, 5)]
    rejects = C.request_parties(req, ins).rejects.collect()
    assert [(r.request_id, r.token) for r in rejects] == [(1, "x12")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,job",
    [("id_card_request_rejects", C.id_card_request_rejects_job), ("certificate_version_conflicts", C.certificate_version_conflicts_job)],
)
def test_reports_match_sql(spark, name, job, scale):
    root = data_dir(scale)
    assert_same(job(spark, root), duck_connection(root), reference_sql(name))


def test_key_violations_are_the_set_aside_requests(spark, odd):
    t = C.Tables(spark, odd)
    checked = C.insureds(t.id_card_request, t.policy_insured_detail, t.policy_dependant_detail, t.policy_version, t.insured_master)
    bad = {r.request_id for r in checked.rejects.collect()}
    assert bad and not bad & {r.request_id for r in checked.rows.select("request_id").distinct().collect()}


def _policy_frames(spark, versions, insured, dependant, people, requests):
    return (
        spark.createDataFrame(requests, SCHEMAS["id_card_request"]),
        spark.createDataFrame(insured, SCHEMAS["policy_insured_detail"]),
        spark.createDataFrame(dependant, SCHEMAS["policy_dependant_detail"]),
        spark.createDataFrame(versions, SCHEMAS["policy_version"]),
        spark.createDataFrame(people, SCHEMAS["insured_master"]),
    )


def _version(cert, seq, prod_type, master=None, group="G1", orig=None):
    ts = dt.datetime(2020, 1, 1)
    return (cert, seq, "P1", "NEW", "USD", 1, group, 1, ts, ts, ts, ts, master, orig, ts, Decimal(0), "M", None,
            prod_type, None, None)


def _insured(party, cert, seq, insrd):
    ts = dt.datetime(2020, 1, 1)
    return (party, cert, seq, None, insrd, ts, ts, 1)


def test_hand_worked_request_rules(spark):
    # Made-up policies, one per rule:
    # C1: GROUP with two versions whose group names differ, so the (party, cert, seq) key repeats.
    # C2: GLOBAL whose master certificate is NULL, so no primary or GLOBAL-dependant row.
    # C3: GLOBAL master with versions 1 and 2 and an insured only on 1; C4 points at C3.
    # C5: INDIVIDUAL with a person who is only in the dependant table.
    ts = dt.datetime(2020, 1, 1)
    versions = [
        _version("C1", 1, "GROUP", group="A"), _version("C1", 2, "GROUP", group="B"),
        _version("C2", 1, "GLOBAL", master=None),
        _version("C3", 1, "GLOBAL", master="C3"), _version("C3", 2, "GLOBAL", master="C3"),
        _version("C4", 1, "GLOBAL", master="C3"),
        _version("C5", 1, "INDIVIDUAL"),
    ]
    insured = [_insured(1, "C1", 1, 11), _insured(2, "C2", 1, 12), _insured(3, "C3", 1, 13),
               _insured(4, "C4", 1, 14), _insured(5, "C5", 1, 15)]
    dependant = [(6, "C5", 1, None, 16, 15, ts, ts, 1)]
    people = [(i, f"P{i}", ts, "U", None) for i in range(11, 17)]
    requests = [(1, None, None, ts), (2, "C1", None, ts), (3, "c2 ", None, ts), (4, "C4", None, ts),
                (5, "C5", None, ts), (6, "C5", "6", ts)]
    req, ins, dep, pv, im = _policy_frames(spark, versions, insured, dependant, people, requests)
    checked = C.insureds(req, ins, dep, pv, im)
    got = sorted((r.request_id, r.party_id, r.insured_type) for r in checked.rows.collect())
    # 1: NULL certificate, nothing. 2: C1 set aside (two group names at seq 1). 3: GLOBAL with
    # NULL master, nothing. 4: C4's master C3 has no insured at its latest sequence 2, nothing.
    # 5: only the insured-table person. 6: the listed dependant.
    assert got == [(5, 5, "I"), (6, 6, "D")]
    assert {r.request_id for r in checked.rejects.collect()} == {2}
    strict = C.primary_insureds(
        C._request_people(req, C.request_parties(req, ins).parties), ins, pv, im
    ).where("request_id = 2")
    assert strict.count() == 2


def test_options_widen_parties_and_match_sequences(spark):
    # Made-up policy: GROUP C1 with versions 1 and 2 in different groups, and a dependant-only person.
    ts = dt.datetime(2020, 1, 1)
    req, ins, dep, pv, im = _policy_frames(
        spark,
        [_version("C1", 1, "GROUP", group="A"), _version("C1", 2, "GROUP", group="B")],
        [_insured(1, "C1", 1, 11), _insured(1, "C1", 2, 11)],
        [(2, "C1", 1, None, 12, 11, ts, ts, 1)],
        [(11, "P11", ts, "U", None), (12, "P12", ts, "U", None)],
        [(1, "C1", None, ts)],
    )
    assert C.insureds(req, ins, dep, pv, im).rows.count() == 0
    strict = C.insureds(req, ins, dep, pv, im, match_sequence=True, include_dependants=True).rows
    assert sorted((r.party_id, r.seq_nbr, r.group_name) for r in strict.collect()) == [(1, 1, "A"), (1, 2, "B"), (2, 1, "A")]


def test_tokens_of_any_length_are_judged(spark):
    # Made-up lists: a number of 40 digits is reported, and zeros before a small one are not.
    df = spark.createDataFrame([(1, "9" * 40), (2, "0" * 40 + "7")], "request_id long, party_list string")
    found = split_int_list(df, "request_id", "party_list")
    assert [(r.request_id, r.token) for r in found.rejects.collect()] == [(1, "9" * 40)]
    assert [(r.request_id, r.party_id) for r in found.rows.collect()] == [(2, 7)]
    from quarry.functions.sql import register_sql_functions

    register_sql_functions(spark)
    counts = spark.sql(f"SELECT (SELECT count(*) FROM split_int_list('{'9' * 40}')), (SELECT max(val) FROM split_int_list('{'0' * 40}7'))")
    assert tuple(counts.first()) == (0, 7)
