"""Insurance ID cards in bulk: who gets a card for each request, and the full card record.

A request names a certificate and optionally a comma-separated list of party ids. The people to
print for are the listed parties, or everyone on the certificate's insured rows when the list
is NULL. Three branches collect insured people: primary insureds (type I), dependants from the
dependant table (type D) and dependants of GLOBAL certificates that point at another master
certificate (type D, master taken from the master's latest version). Their distinct union must
be unique per request on (party, certificate, sequence). A request that breaks this is set
aside with its offending keys, and the other requests go on. The certificate versions of the
requested certificates are loaded once, and the card joins the two with agent, plan,
area-of-cover and document lookups.

The policy tables are first reduced to the certificates that the requests can touch, so the work
grows with the requests, not with the portfolio.

All requests run as one plan. Certificates compare ignoring case and trailing blanks, through
the ``text_key`` join key. Lookups that depend only on the certificate version run on the
distinct requested versions, not on every card row.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import (
    can_send_card,
    card_date,
    member_id,
    network_effective_date,
    numeric_date,
    recode,
    text_key,
)
from quarry.operators.lists import split_int_list
from quarry.operators.sets import union_distinct
from quarry.operators.versions import separate_conflicts, unrepeated_keys
from quarry.session import fresh_workspace, written
from quarry.sources.tables import Tables

CERT = "_cert_key"

INSURED_COLUMNS = [
    "request_id",
    "party_id",
    "cert_nbr",
    "seq_nbr",
    "external_id_only",
    "insured_id",
    "insured_type",
    "group_name",
    "master_insured_id",
    "name",
    "date_of_birth",
    "effective_date",
    "expire_date",
    "id_card_indicator",
]
INSURED_KEY = ["request_id", "party_id", "cert_nbr", "seq_nbr"]

# Group id printed on every GLOBAL certificate's card instead of the version's own group id.
GLOBAL_GROUP_ID = "99990565"

# Product family codes that print a sub-plan name on the card; other families print ''.
SUB_PLANS = {
    "WANDER": "Single-Trip",
    "WANDER_PLATINUM": "Platinum",
    "WANDER_MULTI": "Multi-Trip",
}

# Property id of the area of cover and of the plan name in the product property table, and the
# document version type of the certificate wording document.
AREA_OF_COVER_PROPERTY = 2
PLAN_NAME_PROPERTY = 66
CARD_DOCUMENT_TYPE = 506


# ---------------------------------------------------------------- loading


class PolicyLoad(NamedTuple):
    versions: DataFrame
    quarantine: DataFrame


VERSION_KEY = ["cert_nbr", "seq_nbr"]


def _trimmed_versions(policy_version: DataFrame) -> DataFrame:
    return policy_version.withColumns({"cert_nbr": F.rtrim("cert_nbr"), "mst_cert_nbr": F.rtrim("mst_cert_nbr")})


def load_policy_versions(policy_version: DataFrame) -> PolicyLoad:
    """Versions with certificate numbers right-trimmed, one row per (certificate, sequence).

    Identical stored rows (after trimming) count once; a version stored as two different rows
    is removed from ``versions`` and returned, all its rows, in ``quarantine``.
    """
    rows, conflicts = separate_conflicts(_trimmed_versions(policy_version), VERSION_KEY)
    return PolicyLoad(rows, conflicts)


def sound_versions(policy_version: DataFrame) -> DataFrame:
    """Certificate number and sequence of the ``versions`` that ``load_policy_versions`` returns."""
    return unrepeated_keys(_trimmed_versions(policy_version), VERSION_KEY)


def trim_certificates(df: DataFrame) -> DataFrame:
    """Insured, dependant or request rows with ``cert_nbr`` right-trimmed."""
    return df.withColumn("cert_nbr", F.rtrim("cert_nbr"))


# ---------------------------------------------------------------- requests and parties


class Parties(NamedTuple):
    parties: DataFrame
    rejects: DataFrame


def request_validation(requests: DataFrame, policy_version: DataFrame) -> DataFrame:
    """Status of every request: no_certificate, bad_party_list, unknown_certificate or ok."""
    split = split_int_list(requests, "request_id", "party_list")
    bad = split.rejects.select("request_id").distinct().withColumn("_bad_list", F.lit(True))
    known = policy_version.select(text_key("cert_nbr").alias(CERT)).distinct().withColumn("_known", F.lit(True))
    r = requests.withColumn(CERT, text_key("cert_nbr"))
    r = r.join(bad, "request_id", "left").join(known, CERT, "left")
    status = (
        F.when(F.col("cert_nbr").isNull() | (F.trim("cert_nbr") == ""), "no_certificate")
        .when(F.col("_bad_list").isNotNull(), "bad_party_list")
        .when(F.col("_known").isNull(), "unknown_certificate")
        .otherwise("ok")
    )
    return r.select("request_id", status.alias("status"))


def request_parties(requests: DataFrame, insured: DataFrame, dependant: DataFrame | None = None) -> Parties:
    """(request_id, party_id) to print for: listed ids, or the certificate's insured parties.

    A list with a token that is not a 32-bit integer rejects the whole request; the rejects
    carry the token. By default a NULL list covers only the insured table's people; passing
    ``dependant`` widens it to the dependant table's people too.
    """
    split = split_int_list(requests, "request_id", "party_list")
    listed = split.rows.select("request_id", "party_id")
    on_certificate = insured.select(text_key("cert_nbr").alias(CERT), "party_id")
    if dependant is not None:
        on_certificate = on_certificate.unionByName(dependant.select(text_key("cert_nbr").alias(CERT), "party_id"))
    everyone = (
        requests.where(F.col("party_list").isNull() & F.col("cert_nbr").isNotNull())
        .select("request_id", text_key("cert_nbr").alias(CERT))
        .join(on_certificate.distinct(), CERT, "inner")
        .select("request_id", "party_id")
    )
    return Parties(union_distinct(listed, everyone), split.rejects)


class Policies(NamedTuple):
    insured: DataFrame
    dependant: DataFrame
    versions: DataFrame


def requested_policies(
    requests: DataFrame, insured: DataFrame, dependant: DataFrame, policy_version: DataFrame
) -> Policies:
    """The policy rows of the requested certificates and of the master certificates they point at.

    All steps of the card give the same result on these rows as on the whole tables. The list of
    certificates is written once and shared by all of them.
    """
    asked = requests.where(F.col("cert_nbr").isNotNull()).select(text_key("cert_nbr").alias(CERT)).distinct()
    own = policy_version.withColumn(CERT, text_key("cert_nbr")).join(asked, CERT, "left_semi")
    masters = own.where(F.col("mst_cert_nbr").isNotNull()).select(text_key("mst_cert_nbr").alias(CERT))
    wanted = written(union_distinct(asked, masters), "requested_certificates")

    def reduced(table: DataFrame) -> DataFrame:
        return table.withColumn(CERT, text_key("cert_nbr")).join(wanted, CERT, "left_semi").drop(CERT)

    return Policies(reduced(insured), reduced(dependant), reduced(policy_version))


def _request_people(requests: DataFrame, parties: DataFrame) -> DataFrame:
    """(request_id, party_id, certificate key) of every person asked for."""
    certs = requests.where(F.col("cert_nbr").isNotNull()).select("request_id", text_key("cert_nbr").alias(CERT))
    return parties.join(certs, "request_id", "inner")


def _insured_output(
    base: DataFrame,
    *,
    external_id: Column,
    insured_id: Column,
    insured_type: str,
    group_name: Column,
    master_insured_id: Column,
    effective_date: Column,
    expire_date: Column,
    indicator: Column,
) -> DataFrame:
    return base.select(
        "request_id",
        F.col("party_id").cast("bigint").alias("party_id"),
        F.rtrim(F.col("_own_cert")).alias("cert_nbr"),
        F.col("_own_seq").cast("int").alias("seq_nbr"),
        external_id.alias("external_id_only"),
        insured_id.cast("bigint").alias("insured_id"),
        F.lit(insured_type).alias("insured_type"),
        group_name.cast("string").alias("group_name"),
        master_insured_id.cast("bigint").alias("master_insured_id"),
        F.col("_m_name").alias("name"),
        F.col("_m_dob").alias("date_of_birth"),
        effective_date.alias("effective_date"),
        expire_date.alias("expire_date"),
        indicator.cast("smallint").alias("id_card_indicator"),
    ).distinct()


def _persons(insured_master: DataFrame, key: str) -> DataFrame:
    return insured_master.select(
        F.col("insrd_id").alias(key), F.col("name").alias("_m_name"), F.col("dob").alias("_m_dob")
    )


def _detail(detail: DataFrame) -> DataFrame:
    return detail.withColumns(
        {CERT: text_key("cert_nbr"), "_own_cert": F.col("cert_nbr"), "_own_seq": F.col("seq_nbr")}
    )


def primary_insureds(
    people: DataFrame,
    insured: DataFrame,
    policy_version: DataFrame,
    insured_master: DataFrame,
    *,
    match_sequence: bool = False,
) -> DataFrame:
    """Type I rows: insured-detail people of the certificate paired with each of its versions.

    GLOBAL products count only when the certificate is its own master and then take the
    version's original date, when there is one, as the effective date. Versions are reduced to
    the attributes the output uses before the pairing, so a certificate with many identical
    versions does not multiply rows needlessly. Every insured row pairs with every version of
    its certificate; ``match_sequence=True`` pairs it only with its own version instead.
    """
    versions = policy_version.select(
        text_key("cert_nbr").alias(CERT),
        F.col("seq_nbr").alias("_own_seq"),
        F.col("grp_name").alias("_grp_name"),
        (F.col("prod_type") == "GLOBAL").alias("_global"),
        F.col("orig_dt").alias("_orig_dt"),
        text_key("mst_cert_nbr").alias("_mst_key"),
        F.col("prod_type"),
    )
    versions = versions.where(
        (F.col("prod_type") != "GLOBAL") | ((F.col("prod_type") == "GLOBAL") & (F.col("_mst_key") == F.col(CERT)))
    )
    version_key = [CERT, "_own_seq"] if match_sequence else [CERT]
    versions = versions.select(
        *version_key, "_grp_name", "_global", F.when(F.col("_global"), F.col("_orig_dt")).alias("_orig_dt")
    ).distinct()
    base = (
        people.join(_detail(insured), [CERT, "party_id"], "inner")
        .join(versions, version_key, "inner")
        .join(_persons(insured_master, "insrd_id"), "insrd_id", "inner")
    )
    return _insured_output(
        base,
        external_id=F.col("ext_id"),
        insured_id=F.col("insrd_id"),
        insured_type="I",
        group_name=F.col("_grp_name"),
        master_insured_id=F.lit(None),
        effective_date=F.when(F.col("_global"), F.coalesce("_orig_dt", "computed_effect_dt")).otherwise(
            F.col("computed_effect_dt")
        ),
        expire_date=F.col("computed_expire_dt"),
        indicator=F.col("id_card_ind"),
    )


def dependants(people: DataFrame, dependant: DataFrame, policy_version: DataFrame, insured_master: DataFrame) -> DataFrame:
    """Type D rows from the dependant table at the dependant's own version, any product type."""
    versions = policy_version.select(
        text_key("cert_nbr").alias(CERT), F.col("seq_nbr").alias("_own_seq"), F.col("grp_name").alias("_grp_name")
    ).distinct()
    base = (
        people.join(_detail(dependant), [CERT, "party_id"], "inner")
        .join(versions, [CERT, "_own_seq"], "inner")
        .join(_persons(insured_master, "dpd_insrd_id"), "dpd_insrd_id", "inner")
    )
    return _insured_output(
        base,
        external_id=F.col("ext_id"),
        insured_id=F.col("dpd_insrd_id"),
        insured_type="D",
        group_name=F.col("_grp_name"),
        master_insured_id=F.col("mst_insrd_id"),
        effective_date=F.col("computed_effect_dt"),
        expire_date=F.col("computed_expire_dt"),
        indicator=F.col("id_card_ind"),
    )


def latest_sequences(policy_version: DataFrame) -> DataFrame:
    """Highest sequence and number of distinct sequences per certificate key."""
    return policy_version.groupBy(text_key("cert_nbr").alias("cert_nbr")).agg(
        F.max("seq_nbr").alias("latest_seq_nbr"),
        F.countDistinct("seq_nbr").cast("bigint").alias("version_count"),
    )


def global_dependants(people: DataFrame, insured: DataFrame, policy_version: DataFrame, insured_master: DataFrame) -> DataFrame:
    """Type D rows of GLOBAL certificates whose master is another certificate.

    The master's insured ids are those of the master certificate's insured rows at the master's
    highest sequence in the version table; no such row means no card row.
    """
    versions = policy_version.where(
        (F.col("prod_type") == "GLOBAL")
        & F.col("mst_cert_nbr").isNotNull()
        & (text_key("mst_cert_nbr") != text_key("cert_nbr"))
    ).select(
        text_key("cert_nbr").alias(CERT),
        F.col("seq_nbr").alias("_own_seq"),
        text_key("mst_cert_nbr").alias("_mst_key"),
        F.col("orig_dt").alias("_orig_dt"),
    ).distinct()
    latest = latest_sequences(policy_version).select(
        F.col("cert_nbr").alias("_mst_key"), F.col("latest_seq_nbr").alias("_mst_seq")
    )
    masters = insured.select(
        text_key("cert_nbr").alias("_mst_key"), F.col("seq_nbr").alias("_mst_seq"), F.col("insrd_id").alias("_master_id")
    ).join(latest, ["_mst_key", "_mst_seq"], "inner")
    base = (
        people.join(_detail(insured), [CERT, "party_id"], "inner")
        .join(versions, [CERT, "_own_seq"], "inner")
        .join(_persons(insured_master, "insrd_id"), "insrd_id", "inner")
        .join(masters, "_mst_key", "inner")
    )
    return _insured_output(
        base,
        external_id=F.col("ext_id"),
        insured_id=F.col("insrd_id"),
        insured_type="D",
        group_name=F.lit(None),
        master_insured_id=F.col("_master_id"),
        effective_date=F.coalesce("_orig_dt", "computed_effect_dt"),
        expire_date=F.col("computed_expire_dt"),
        indicator=F.col("id_card_ind"),
    )


class Checked(NamedTuple):
    rows: DataFrame
    rejects: DataFrame


def insureds(
    requests: DataFrame,
    insured: DataFrame,
    dependant: DataFrame,
    policy_version: DataFrame,
    insured_master: DataFrame,
    *,
    match_sequence: bool = False,
    include_dependants: bool = False,
) -> Checked:
    """Distinct union of the three branches, checked unique per request on (party, cert, seq).

    ``rejects`` lists each offending (request, party, certificate, sequence) with its row count;
    those requests contribute no rows. The union is found once and written to the shared folder; rows
    and rejects are both read from there. ``match_sequence`` and ``include_dependants`` are passed to
    ``primary_insureds`` and ``request_parties``.
    """
    insured, dependant, policy_version = requested_policies(requests, insured, dependant, policy_version)
    parties = request_parties(requests, insured, dependant if include_dependants else None).parties
    people = _request_people(requests, parties)
    union = union_distinct(
        primary_insureds(people, insured, policy_version, insured_master, match_sequence=match_sequence),
        dependants(people, dependant, policy_version, insured_master),
        global_dependants(people, insured, policy_version, insured_master),
    )
    union = written(union, "insureds")
    dup = union.groupBy(*INSURED_KEY).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
    rows = union.join(dup.select("request_id").distinct(), "request_id", "left_anti")
    return Checked(rows.select(*INSURED_COLUMNS), dup)


def rejected_requests(requests: DataFrame, violations: DataFrame) -> DataFrame:
    """Every rejected request with its ``reason``, one row per bad token or repeated key.

    'bad_party_list' rows carry the token and its position in the list, 'repeated_key' rows the key
    and its row count, as in the ``rejects`` of ``insureds``.
    """
    tokens = split_int_list(requests, "request_id", "party_list").rejects
    return violations.withColumn("reason", F.lit("repeated_key")).unionByName(
        tokens.withColumn("reason", F.lit("bad_party_list")), allowMissingColumns=True
    )


# ---------------------------------------------------------------- certificates

CERTIFICATE_COLUMNS = [
    "certificate_number",
    "sequence_number",
    "effective_date",
    "expire_date",
    "plan_effective_date",
    "product_code",
    "product_app_type",
    "currency_code",
    "sold_date",
    "deductible",
    "agent_id",
    "certificate_type",
    "invoice_frequency",
]


def requested_versions(requests: DataFrame, policy_version: DataFrame) -> PolicyLoad:
    """Loaded versions of the requested certificates and the conflicting ones among them."""
    wanted = requests.where(F.col("cert_nbr").isNotNull()).select(text_key("cert_nbr").alias(CERT)).distinct()
    asked = policy_version.withColumn(CERT, text_key("cert_nbr")).join(wanted, CERT, "left_semi").drop(CERT)
    return load_policy_versions(asked)


def _certificate_record() -> list[Column]:
    return [
        F.col("cert_nbr").alias("certificate_number"),
        F.col("seq_nbr").alias("sequence_number"),
        F.col("effect_dt").alias("effective_date"),
        F.col("expire_dt").alias("expire_date"),
        F.col("network_effect_dt").alias("plan_effective_date"),
        F.col("prod_cd").alias("product_code"),
        F.col("app_type").alias("product_app_type"),
        F.col("curr_cd").alias("currency_code"),
        F.coalesce("sold_dt", "create_dt").alias("sold_date"),
        F.col("deduct").alias("deductible"),
        F.col("agent_id").cast("bigint").alias("agent_id"),
        F.col("prod_type").alias("certificate_type"),
        F.col("pay_freq_cd").alias("invoice_frequency"),
    ]


def certificates_from_versions(versions: DataFrame) -> DataFrame:
    """The certificate record of each loaded version."""
    return versions.select(*_certificate_record())


def certificates(requests: DataFrame, policy_version: DataFrame) -> Checked:
    """One certificate record per version of each requested certificate; conflicts set aside."""
    load = requested_versions(requests, policy_version)
    return Checked(certificates_from_versions(load.versions), load.quarantine)


def _insured_with_certificate(ins: DataFrame, certs: DataFrame) -> DataFrame:
    """Insured rows joined to their certificate version; certificate dates become cert_*."""
    c = certs.withColumn(CERT, text_key("certificate_number")).withColumnsRenamed(
        {
            "sequence_number": "seq_nbr",
            "effective_date": "cert_effective_date",
            "expire_date": "cert_expire_date",
        }
    )
    return ins.withColumn(CERT, text_key("cert_nbr")).join(c, [CERT, "seq_nbr"], "inner")


def send_flags(ins: DataFrame, certs: DataFrame) -> DataFrame:
    """Whether each card may be sent (see ``can_send_card``)."""
    j = _insured_with_certificate(ins, certs)
    return j.select(
        *INSURED_KEY,
        can_send_card("certificate_type", "id_card_indicator", "invoice_frequency").alias("can_send_id_card"),
    )


def network_dates(ins: DataFrame, certs: DataFrame) -> DataFrame:
    """Card-formatted insured, network and certificate effective dates and the numeric expiry."""
    j = _insured_with_certificate(ins, certs)
    return j.select(
        *INSURED_KEY,
        card_date(F.col("effective_date")).alias("insured_effective_date"),
        card_date(network_effective_date("effective_date", "plan_effective_date")).alias("network_effective_date"),
        card_date("cert_effective_date").alias("certificate_effective_date"),
        numeric_date(F.col("expire_date")).alias("insured_expire_numeric"),
    )


def card_volume(ins: DataFrame, certs: DataFrame) -> DataFrame:
    """Cards, requests and sendable cards per certificate type and insured type."""
    j = _insured_with_certificate(ins, certs).withColumn(
        "_send", can_send_card("certificate_type", "id_card_indicator", "invoice_frequency")
    )
    return j.groupBy("certificate_type", "insured_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("card_count"),
        F.countDistinct("request_id").cast("bigint").alias("request_count"),
        F.count_if(F.col("_send")).cast("bigint").alias("sendable_count"),
    )


def latest_insureds(policy_version: DataFrame, insured: DataFrame) -> DataFrame:
    """Insured people on each certificate's latest version, the latest taken from the version table."""
    latest = latest_sequences(policy_version).select(F.col("cert_nbr").alias(CERT), "latest_seq_nbr")
    rows = insured.withColumn(CERT, text_key("cert_nbr")).join(latest, CERT, "inner")
    return (
        rows.where(F.col("seq_nbr") == F.col("latest_seq_nbr"))
        .select(F.rtrim("cert_nbr").alias("cert_nbr"), "latest_seq_nbr", "party_id", "insrd_id")
        .distinct()
    )


def dependant_member_ids(dependant: DataFrame) -> DataFrame:
    """Member id printed on each dependant's card."""
    return (
        dependant.select("party_id", "cert_nbr", "seq_nbr", "dpd_insrd_id", "mst_insrd_id")
        .distinct()
        .withColumn("member_id", member_id("mst_insrd_id", "dpd_insrd_id"))
    )


# ---------------------------------------------------------------- the full card


@dataclass
class CardLookups:
    """Optional reference tables behind the agent, plan, area-of-cover and document columns.

    Column names expected:

    - ``agents``: agent_id, party_id, agent_cntct_name, agent_name
    - ``postal_addresses``: party_id, usage_code, line1, line2, city, state_code, country_id, postal_code
    - ``states``: state_cd, state_desc; ``countries``: cntry_id, cntry_desc
    - ``telephones``: party_id, type_code, usage_code, active, primary, phone_number, extension
    - ``econtacts``: party_id, type_code, usage_code, active, primary, econtact
    - ``product_properties``: id, prop_id, prod_cd, value, desc, effect_dt, expire_dt
    - ``documents``: doc_id, doc_filename; ``document_versions``: doc_ver_id, doc_ver_type_cd_id;
      ``certificate_documents``: doc_ver_id, cert_nbr, seq_nbr
    - ``plan_names``: id, prop_id, prod_cd, app_type, value, effect_dt, expire_dt
    - ``agent_contacts``, used instead of the agent and contact tables: the columns of ``agent_contacts()``
    - ``card_documents``, used instead of the document tables: the columns of ``card_documents()``

    A table left as None yields NULL in its columns (and '' for the agent name).
    """

    agents: DataFrame | None = None
    postal_addresses: DataFrame | None = None
    states: DataFrame | None = None
    countries: DataFrame | None = None
    telephones: DataFrame | None = None
    econtacts: DataFrame | None = None
    product_properties: DataFrame | None = None
    documents: DataFrame | None = None
    document_versions: DataFrame | None = None
    certificate_documents: DataFrame | None = None
    plan_names: DataFrame | None = None
    agent_contacts: DataFrame | None = None
    card_documents: DataFrame | None = None


_AGENT_COLUMNS = {
    "_agent_name": "string",
    "agent_address_line1": "string",
    "agent_address_line2": "string",
    "agent_address_city": "string",
    "agent_address_state": "string",
    "agent_address_country": "string",
    "agent_address_postal_code": "string",
    "agent_phone": "string",
    "agent_fax": "string",
    "agent_phone_extension": "string",
    "agent_email": "string",
    "agent_url": "string",
}


def _first_contact(econtacts: DataFrame, type_code: str, *, active_only: bool, out: str) -> DataFrame:
    """First business contact of a type per party, non-primary before primary, then by value."""
    rows = econtacts.where((F.col("type_code") == type_code) & (F.col("usage_code") == "BIZNIS"))
    if active_only:
        rows = rows.where(F.col("active"))
    best = rows.groupBy("party_id").agg(F.min(F.struct(F.col("primary"), F.col("econtact"))).alias("_c"))
    return best.select(F.col("party_id").alias("_agent_party"), F.col("_c.econtact").alias(out))


def agent_details(lk: CardLookups) -> DataFrame | None:
    """Per agent id: name, marketing address, business phone and fax, email and URL.

    Address, phone and fax are left joins with their role filter in the join, so several
    matching rows multiply the agent's rows, as the card query does; email and URL take one row.
    """
    if lk.agent_contacts is not None:
        return lk.agent_contacts
    if lk.agents is None:
        return None
    a = lk.agents.select(
        "agent_id",
        F.col("party_id").alias("_agent_party"),
        F.coalesce("agent_cntct_name", "agent_name", F.lit("")).alias("_agent_name"),
    )
    if lk.postal_addresses is not None:
        addr = lk.postal_addresses.where(F.col("usage_code") == "MKTG").select(
            F.col("party_id").alias("_agent_party"),
            F.col("line1").alias("agent_address_line1"),
            F.col("line2").alias("agent_address_line2"),
            F.col("city").alias("agent_address_city"),
            "state_code",
            "country_id",
            F.col("postal_code").alias("agent_address_postal_code"),
        )
        if lk.states is not None:
            addr = addr.join(lk.states.withColumnRenamed("state_cd", "state_code"), "state_code", "left")
        else:
            addr = addr.withColumn("state_desc", F.lit(None).cast("string"))
        if lk.countries is not None:
            addr = addr.join(lk.countries.withColumnRenamed("cntry_id", "country_id"), "country_id", "left")
        else:
            addr = addr.withColumn("cntry_desc", F.lit(None).cast("string"))
        addr = addr.withColumnRenamed("state_desc", "agent_address_state").withColumnRenamed(
            "cntry_desc", "agent_address_country"
        ).drop("state_code", "country_id")
        a = a.join(addr, "_agent_party", "left")
    if lk.telephones is not None:
        biz = lk.telephones.where((F.col("usage_code") == "BIZNIS") & F.col("active") & F.col("primary"))
        phone = biz.where(F.col("type_code") == "PHONE").select(
            F.col("party_id").alias("_agent_party"),
            F.col("phone_number").alias("agent_phone"),
            F.col("extension").alias("agent_phone_extension"),
        )
        fax = biz.where(F.col("type_code") == "FAX").select(
            F.col("party_id").alias("_agent_party"), F.col("phone_number").alias("agent_fax")
        )
        a = a.join(phone, "_agent_party", "left").join(fax, "_agent_party", "left")
    if lk.econtacts is not None:
        a = a.join(_first_contact(lk.econtacts, "EMAIL", active_only=False, out="agent_email"), "_agent_party", "left")
        a = a.join(_first_contact(lk.econtacts, "URL", active_only=True, out="agent_url"), "_agent_party", "left")
    for name, dtype in _AGENT_COLUMNS.items():
        if name not in a.columns:
            a = a.withColumn(name, F.lit(None).cast(dtype))
    return a.select("agent_id", *_AGENT_COLUMNS)


CONTACT_COLUMNS = [
    "agent_id",
    "agent_name",
    "address_line1",
    "address_line2",
    "address_city",
    "address_state",
    "address_country",
    "address_postal_code",
    "phone",
    "phone_extension",
    "fax",
    "email",
    "url",
]


def agent_contacts(agent: DataFrame) -> DataFrame:
    """The columns of ``agent_details`` from the stored agent table, whose contacts are lists in the agent's row.

    Several matching addresses, phones or faxes give several rows; none gives NULLs.
    """

    def entries(column: str, *, usage: str, kind: str | None = None, flags: tuple[str, ...] = ()) -> Column:
        def wanted(x: Column) -> Column:
            found = text_key(x["usage_code"]) == usage
            if kind:
                found = found & (text_key(x["type_code"]) == kind)
            for flag in flags:
                found = found & (x[flag] == 1)
            return found

        return F.filter(column, wanted)

    def first_contact(kind: str, *flags: str) -> Column:
        found = entries("econtacts", usage="BIZNIS", kind=kind, flags=flags)
        return F.array_min(F.transform(found, lambda x: F.struct(x["primary_ind"], x["econtact"].alias("econtact"))))["econtact"]

    current = ("active_ind", "primary_ind")
    a = agent.withColumn("_address", F.explode_outer(entries("addresses", usage="MKTG")))
    a = a.withColumn("_phone", F.explode_outer(entries("phones", usage="BIZNIS", kind="PHONE", flags=current)))
    a = a.withColumn("_fax", F.explode_outer(entries("phones", usage="BIZNIS", kind="FAX", flags=current)))
    return a.select(
        "agent_id",
        F.coalesce("contact_name", "agent_name", F.lit("")).alias("_agent_name"),
        F.col("_address.line1").alias("agent_address_line1"),
        F.col("_address.line2").alias("agent_address_line2"),
        F.col("_address.city").alias("agent_address_city"),
        F.col("_address.state_desc").alias("agent_address_state"),
        F.col("_address.country_desc").alias("agent_address_country"),
        F.col("_address.postal_code").alias("agent_address_postal_code"),
        F.col("_phone.phone_number").alias("agent_phone"),
        F.col("_fax.phone_number").alias("agent_fax"),
        F.col("_phone.extension").alias("agent_phone_extension"),
        first_contact("EMAIL").alias("agent_email"),
        first_contact("URL", "active_ind").alias("agent_url"),
    ).distinct()


def _with_properties(vc: DataFrame, props: DataFrame, prop_id: int, *fields: str) -> DataFrame:
    """``vc`` with ``_properties``, the list of its product's properties of one kind."""
    rows = props.where(F.col("prop_id") == prop_id).groupBy(text_key("prod_cd").alias("_product"))
    lists = rows.agg(F.collect_list(F.struct("id", *fields, "effect_dt", "expire_dt")).alias("_properties"))
    return vc.withColumn("_product", text_key("product_code")).join(lists, "_product", "left").drop("_product")


def _valid_when_sold(p: Column) -> Column:
    return (p["effect_dt"].isNull() | (p["effect_dt"] <= F.col("sold_date"))) & (
        p["expire_dt"].isNull() | (p["expire_dt"] > F.col("sold_date"))
    )


def with_area_of_cover(vc: DataFrame, props: DataFrame, prop_id: int = AREA_OF_COVER_PROPERTY) -> DataFrame:
    """Certificate versions with the area of cover and its description.

    The area takes any property row that had started by the sold date or never ends (the
    lowest id wins); the description takes the lowest-id row valid on the sold date, NULL
    bounds open. The two can come from different rows.
    """
    started = F.filter("_properties", lambda p: (p["effect_dt"] <= F.col("sold_date")) | p["expire_dt"].isNull())
    return (
        _with_properties(vc, props, prop_id, "value", "desc")
        .withColumn("area_of_cover", F.array_min(started)["value"])
        .withColumn("area_of_cover_description_full", F.array_min(F.filter("_properties", _valid_when_sold))["desc"])
        .drop("_properties")
    )


def with_plan_name(vc: DataFrame, plans: DataFrame, prop_id: int = PLAN_NAME_PROPERTY) -> DataFrame:
    """Certificate versions with the plan name: lowest-id row of the application type valid when sold."""
    valid = F.filter(
        "_properties", lambda p: (text_key(p["app_type"]) == text_key("product_app_type")) & _valid_when_sold(p)
    )
    named = _with_properties(vc, plans, prop_id, "app_type", "value")
    return named.withColumn("plan", F.array_min(valid)["value"]).drop("_properties")


def card_documents(certificate_document: DataFrame, document_type: int = CARD_DOCUMENT_TYPE) -> DataFrame:
    """The columns of ``document_names`` from the stored table of certificate documents."""
    cards = certificate_document.where(F.col("type_cd_id") == document_type)
    return cards.groupBy(text_key("cert_nbr").alias(CERT), F.col("seq_nbr").alias("sequence_number")).agg(
        F.min("doc_filename").alias("document_filename")
    )


def stored_lookups(t: Tables) -> CardLookups:
    """The card's lookups from the stored agent, product property and certificate document tables."""
    properties = t.property_product_value.withColumnsRenamed({"prop_val_id": "id", "description": "desc"})
    return CardLookups(
        product_properties=properties,
        plan_names=properties,
        agent_contacts=agent_contacts(t.agent),
        card_documents=card_documents(t.certificate_document),
    )


def document_names(lk: CardLookups, document_type: int = CARD_DOCUMENT_TYPE) -> DataFrame | None:
    """Smallest file name of a document of the card type attached to each certificate version.

    The document version id doubles as the document id, as in the card query.
    """
    if lk.card_documents is not None:
        return lk.card_documents
    if lk.documents is None or lk.document_versions is None or lk.certificate_documents is None:
        return None
    dv = lk.document_versions.where(F.col("doc_ver_type_cd_id") == document_type).select("doc_ver_id")
    d = lk.documents.select(F.col("doc_id").alias("doc_ver_id"), "doc_filename")
    cdv = lk.certificate_documents.select(
        "doc_ver_id", text_key("cert_nbr").alias(CERT), F.col("seq_nbr").alias("sequence_number")
    )
    j = d.join(dv, "doc_ver_id").join(cdv, "doc_ver_id")
    return j.groupBy(CERT, "sequence_number").agg(F.min("doc_filename").alias("document_filename"))


CARD_COLUMNS = [
    "request_id",
    "insured_party_id",
    "insured_id",
    "certificate_number",
    "certificate_sequence",
    "product_code",
    "plan",
    "area_of_cover",
    "app_type",
    "insured_type",
    "certificate_effective_date",
    "certificate_expire_date",
    "plan_effective_date",
    "network_effective_date",
    "certificate_product_code",
    "certificate_group_id",
    "certificate_currency",
    "certificate_deductible",
    "insured_group_name",
    "primary_insured_id",
    "member_id",
    "insured_name",
    "insured_dob",
    "insured_gender",
    "insured_external_id",
    "insured_certificate_effective_date",
    "insured_certificate_expiration_date",
    "primary_insured_name",
    "primary_insured_external_id",
    "primary_insured_dob",
    "primary_insured_gender",
    "primary_insured_certificate_effective_date",
    "primary_insured_certificate_expiration_date",
    "insured_ssn_passport",
    "agent_name",
    "agent_address_line1",
    "agent_address_line2",
    "agent_address_city",
    "agent_address_state",
    "agent_address_country",
    "agent_address_postal_code",
    "agent_phone",
    "agent_fax",
    "agent_email",
    "agent_url",
    "agent_phone_extension",
    "document_filename",
    "area_of_cover_description_full",
    "sub_plan",
    "group_number",
    "certificate_original_effective_date",
    "can_send_id_card",
]


def version_terms(
    versions: DataFrame,
    lk: CardLookups,
    *,
    sub_plans: dict[str, str] = SUB_PLANS,
    global_group_id: str = GLOBAL_GROUP_ID,
) -> DataFrame:
    """Certificate records of the loaded versions with plan, area of cover, document, sub-plan and groups."""
    vc = versions.select(
        *_certificate_record(),
        text_key("cert_nbr").alias(CERT),
        recode(text_key("product_family_code"), sub_plans, F.lit("")).alias("sub_plan"),
        F.col("customer_number").alias("group_number"),
        F.when(text_key("prod_type") == "GLOBAL", F.lit(global_group_id))
        .otherwise(F.col("urx_group_id"))
        .alias("certificate_group_id"),
        F.col("orig_dt").alias("original_effective_date"),
    )
    if lk.plan_names is not None:
        vc = with_plan_name(vc, lk.plan_names)
    else:
        vc = vc.withColumn("plan", F.lit(None).cast("string"))
    if lk.product_properties is not None:
        vc = with_area_of_cover(vc, lk.product_properties)
    else:
        vc = vc.withColumns(
            {
                "area_of_cover": F.lit(None).cast("string"),
                "area_of_cover_description_full": F.lit(None).cast("string"),
            }
        )
    docs = document_names(lk)
    if docs is None:
        return vc.withColumn("document_filename", F.lit(None).cast("string"))
    return vc.join(docs, [CERT, "sequence_number"], "left")


TERM_COLUMNS = [
    *CERTIFICATE_COLUMNS,
    "plan",
    "area_of_cover",
    "area_of_cover_description_full",
    "document_filename",
    "sub_plan",
    "group_number",
    "certificate_group_id",
    "original_effective_date",
]


def certificate_terms(policy_version: DataFrame, lookups: CardLookups) -> Checked:
    """The terms of every certificate version, requested or not; conflicting versions set aside."""
    load = load_policy_versions(policy_version)
    return Checked(version_terms(load.versions, lookups).select(TERM_COLUMNS), load.quarantine)


def with_agents(vc: DataFrame, lk: CardLookups) -> DataFrame:
    """Certificate versions with the name and contacts of their agent."""
    agents = agent_details(lk)
    if agents is not None:
        vc = vc.join(agents, "agent_id", "left")
    else:
        vc = vc.withColumns({name: F.lit(None).cast(t) for name, t in _AGENT_COLUMNS.items()})
    return vc.withColumn("_agent_name", F.coalesce("_agent_name", F.lit("")))


def id_cards(
    requests: DataFrame,
    insured: DataFrame,
    dependant: DataFrame,
    policy_version: DataFrame,
    insured_master: DataFrame,
    lookups: CardLookups | None = None,
    *,
    sub_plans: dict[str, str] = SUB_PLANS,
    global_group_id: str = GLOBAL_GROUP_ID,
) -> DataFrame:
    """The distinct 51-column card record per request, insured person and certificate version."""
    vi = insureds(requests, insured, dependant, policy_version, insured_master).rows
    return card_records(
        vi, requests, insured, policy_version, insured_master, lookups, sub_plans=sub_plans, global_group_id=global_group_id
    )


def card_records(
    vi: DataFrame,
    requests: DataFrame,
    insured: DataFrame,
    policy_version: DataFrame,
    insured_master: DataFrame,
    lookups: CardLookups | None = None,
    *,
    wanted: DataFrame | None = None,
    sub_plans: dict[str, str] = SUB_PLANS,
    global_group_id: str = GLOBAL_GROUP_ID,
) -> DataFrame:
    """The cards of the checked insured rows ``vi`` of ``requests``.

    ``wanted`` limits them to some certificate versions: certificate (as a ``text_key``) and seq_nbr.

    People are looked up while the rows are narrow. The long terms of the certificate version come last,
    and identical cards are dropped where that join leaves them, so a finished card isn't shuffled.
    """
    lk = lookups or CardLookups()
    versions = requested_versions(requests, policy_version).versions
    if wanted is not None:
        keys = wanted.select(F.col("certificate").alias(CERT), "seq_nbr")
        versions = versions.withColumn(CERT, text_key("cert_nbr")).join(keys, [CERT, "seq_nbr"], "left_semi").drop(CERT)
    vc = with_agents(version_terms(versions, lk, sub_plans=sub_plans, global_group_id=global_group_id), lk)
    vc = vc.withColumnsRenamed(
        {
            "sequence_number": "seq_nbr",
            "effective_date": "cert_effective_date",
            "expire_date": "cert_expire_date",
        }
    )
    # Most people have no master. They match nobody, so they get keys that spread them over the tasks.
    has_master = F.col("master_insured_id").isNotNull()
    spread = F.coalesce("master_insured_id", F.xxhash64("request_id", "party_id"))
    people = vi.withColumns({CERT: text_key("cert_nbr"), "_has_master": has_master, "_master_key": spread})
    mi = insured_master.select(
        F.lit(True).alias("_has_master"),
        F.col("insrd_id").alias("_master_key"),
        F.col("insrd_id").alias("_master"),
        F.col("name").alias("primary_insured_name"),
        F.col("dob").alias("primary_insured_dob"),
        F.col("gender").alias("primary_insured_gender"),
    )
    mpd = insured.select(
        F.col("insrd_id").alias("_master"),
        text_key("cert_nbr").alias(CERT),
        "seq_nbr",
        F.col("ext_id").alias("primary_insured_external_id"),
        F.col("computed_effect_dt").alias("_mpd_effect"),
        F.col("computed_expire_dt").alias("_mpd_expire"),
    )
    ti = insured_master.select(
        F.col("insrd_id").alias("insured_id"),
        F.col("gender").alias("insured_gender"),
        F.col("ssn_passport").alias("insured_ssn_passport"),
    )
    people = (
        people.join(mi, ["_has_master", "_master_key"], "left")
        .join(ti, "insured_id", "left")
        .join(mpd, ["_master", CERT, "seq_nbr"], "left")
    )
    out = people.join(vc, [CERT, "seq_nbr"], "inner").select(
        CERT,
        "request_id",
        F.col("party_id").alias("insured_party_id"),
        F.coalesce("external_id_only", F.col("insured_id").cast("string")).alias("insured_id"),
        "certificate_number",
        F.col("seq_nbr").alias("certificate_sequence"),
        "product_code",
        "plan",
        "area_of_cover",
        F.col("product_app_type").alias("app_type"),
        "insured_type",
        card_date("cert_effective_date").alias("certificate_effective_date"),
        card_date("cert_expire_date").alias("certificate_expire_date"),
        card_date("plan_effective_date").alias("plan_effective_date"),
        card_date(network_effective_date("effective_date", "plan_effective_date")).alias("network_effective_date"),
        F.col("product_code").alias("certificate_product_code"),
        "certificate_group_id",
        F.col("currency_code").alias("certificate_currency"),
        F.col("deductible").alias("certificate_deductible"),
        F.col("group_name").alias("insured_group_name"),
        F.coalesce(
            "primary_insured_external_id",
            F.col("master_insured_id").cast("string"),
            "external_id_only",
            F.col("insured_id").cast("string"),
        ).alias("primary_insured_id"),
        member_id("master_insured_id", "insured_id").alias("member_id"),
        F.col("name").alias("insured_name"),
        F.col("date_of_birth").alias("insured_dob"),
        "insured_gender",
        F.col("external_id_only").alias("insured_external_id"),
        card_date("effective_date").alias("insured_certificate_effective_date"),
        card_date("expire_date").alias("insured_certificate_expiration_date"),
        "primary_insured_name",
        "primary_insured_external_id",
        "primary_insured_dob",
        "primary_insured_gender",
        numeric_date("_mpd_effect").alias("primary_insured_certificate_effective_date"),
        numeric_date("_mpd_expire").alias("primary_insured_certificate_expiration_date"),
        "insured_ssn_passport",
        F.col("_agent_name").alias("agent_name"),
        "agent_address_line1",
        "agent_address_line2",
        "agent_address_city",
        "agent_address_state",
        "agent_address_country",
        "agent_address_postal_code",
        "agent_phone",
        "agent_fax",
        "agent_email",
        "agent_url",
        "agent_phone_extension",
        "document_filename",
        "area_of_cover_description_full",
        "sub_plan",
        "group_number",
        card_date("original_effective_date").alias("certificate_original_effective_date"),
        can_send_card("certificate_type", "id_card_indicator", "invoice_frequency").alias("can_send_id_card"),
    )
    return out.distinct().drop(CERT)


# ---------------------------------------------------------------- jobs over a data folder


def _policy(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.id_card_request, t.policy_insured_detail, t.policy_dependant_detail, t.policy_version, t.insured_master


def load_policy_tables(spark: SparkSession, t: Tables, folder: str) -> dict[str, str]:
    """Write the loaded versions, the quarantined versions (all their rows) and the insured,
    dependant and person tables with certificate numbers right-trimmed; returns their paths."""
    load = load_policy_versions(t.policy_version)
    outputs = {
        "policy_version": load.versions,
        "policy_version_quarantine": load.quarantine,
        "policy_insured_detail": trim_certificates(t.policy_insured_detail),
        "policy_dependant_detail": trim_certificates(t.policy_dependant_detail),
        "insured_master": t.insured_master,
    }
    paths = {}
    for name, df in outputs.items():
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        paths[name] = path
    return paths


def policy_tables_load_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the policy tables into ``folder`` (a new folder under the shared checkpoint folder by
    default); return the loaded certificate versions read back."""
    paths = load_policy_tables(spark, Tables(spark, root), folder or fresh_workspace(spark, "policy_tables"))
    return spark.read.parquet(paths["policy_version"])


def id_card_request_validation_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return request_validation(t.id_card_request, t.policy_version)


def certificate_latest_sequence_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_sequences(Tables(spark, root).policy_version)


def party_list_split_job(spark: SparkSession, root: str) -> DataFrame:
    return split_int_list(Tables(spark, root).id_card_request, "request_id", "party_list").rows


def id_card_parties_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return request_parties(t.id_card_request, t.policy_insured_detail).parties


def _people(spark: SparkSession, root: str):
    req, ins, dep, pv, im = _policy(spark, root)
    ins, dep, pv = requested_policies(req, ins, dep, pv)
    people = _request_people(req, request_parties(req, ins).parties)
    return people, ins, dep, pv, im


def id_card_primary_insureds_job(spark: SparkSession, root: str) -> DataFrame:
    people, ins, _, pv, im = _people(spark, root)
    return primary_insureds(people, ins, pv, im)


def id_card_dependants_job(spark: SparkSession, root: str) -> DataFrame:
    people, _, dep, pv, im = _people(spark, root)
    return dependants(people, dep, pv, im)


def id_card_global_dependants_job(spark: SparkSession, root: str) -> DataFrame:
    people, ins, _, pv, im = _people(spark, root)
    return global_dependants(people, ins, pv, im)


def id_card_insureds_job(spark: SparkSession, root: str) -> DataFrame:
    return insureds(*_policy(spark, root)).rows


def id_card_certificates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return certificates(t.id_card_request, t.policy_version).rows


def _insureds_and_certificates(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    req, ins, dep, pv, im = _policy(spark, root)
    return insureds(req, ins, dep, pv, im).rows, certificates(req, pv).rows


def id_card_send_flags_job(spark: SparkSession, root: str) -> DataFrame:
    return send_flags(*_insureds_and_certificates(spark, root))


def insured_network_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return network_dates(*_insureds_and_certificates(spark, root))


def card_volume_by_type_job(spark: SparkSession, root: str) -> DataFrame:
    return card_volume(*_insureds_and_certificates(spark, root))


def certificate_latest_insureds_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return latest_insureds(t.policy_version, t.policy_insured_detail)


def insured_member_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return dependant_member_ids(Tables(spark, root).policy_dependant_detail)


def id_card_request_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests rejected for a party-list token that is not a 32-bit integer, with the token."""
    t = Tables(spark, root)
    return request_parties(t.id_card_request, t.policy_insured_detail).rejects


def id_card_key_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Requests set aside because a (party, certificate, sequence) key repeats, with the keys."""
    return insureds(*_policy(spark, root)).rejects


def certificate_version_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Certificate versions stored as two or more different rows (all their rows)."""
    return load_policy_versions(Tables(spark, root).policy_version).quarantine


def cards_and_rejects(requests: DataFrame, t: Tables, wanted: DataFrame | None = None) -> Checked:
    """Card records of ``requests`` from the stored tables, and the rejected requests with the reason.

    ``wanted`` limits the cards, not the rejects, to some certificate versions (see ``card_records``).
    """
    ins, pv, im = t.policy_insured_detail, t.policy_version, t.insured_master
    checked = insureds(requests, ins, t.policy_dependant_detail, pv, im)
    cards = card_records(checked.rows, requests, ins, pv, im, stored_lookups(t), wanted=wanted)
    return Checked(cards, rejected_requests(requests, checked.rejects))


def id_cards_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the cards of every request in ``root`` and, next to them, the rejected requests; return the cards.

    They go to ``rows`` and ``rejects`` in ``folder``, by default a new one under the shared checkpoint folder.
    """
    folder = folder or fresh_workspace(spark, "id_cards")
    t = Tables(spark, root)
    found = cards_and_rejects(t.id_card_request, t)
    found.rows.write.mode("errorifexists").parquet(f"{folder}/rows")
    found.rejects.write.mode("errorifexists").parquet(f"{folder}/rejects")
    return spark.read.schema(found.rows.schema).parquet(f"{folder}/rows")


def certificate_terms_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The terms of all certificate versions; versions with conflicting rows are written to ``folder``.

    ``folder`` is a new one under the shared checkpoint folder by default.
    """
    t = Tables(spark, root)
    found = certificate_terms(t.policy_version, stored_lookups(t))
    found.rejects.write.parquet(folder or fresh_workspace(spark, "conflicting_versions"))
    return found.rows


def agent_contacts_job(spark: SparkSession, root: str) -> DataFrame:
    """Name, marketing address, business phone and fax, e-mail and web address of every agent."""
    contacts = agent_contacts(Tables(spark, root).agent).withColumnRenamed("_agent_name", "agent_name")
    short = {c: c.removeprefix("agent_") for c in contacts.columns if c not in ("agent_id", "agent_name")}
    return contacts.withColumnsRenamed(short).select(CONTACT_COLUMNS)
