"""Who needs a new, replaced or withdrawn ID card after the latest version of their certificate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import text_key
from quarry.plans.id_cards import CARD_COLUMNS, cards_and_rejects, sound_versions
from quarry.session import fresh_workspace, written
from quarry.sources.tables import Tables

# Card columns that differ between versions without changing what is printed for the person.
NOT_COMPARED = {"request_id", "certificate_sequence", "insured_party_id"}


def portfolio_requests(t: Tables) -> DataFrame:
    """One card request for each certificate, listing everyone insured on it or depending on it."""
    people = t.policy_insured_detail.select("cert_nbr", "party_id").union(t.policy_dependant_detail.select("cert_nbr", "party_id"))
    listed = people.groupBy(text_key("cert_nbr").alias("cert_nbr")).agg(F.collect_set("party_id").alias("parties"))
    certificates = t.policy_version.select(text_key("cert_nbr").alias("cert_nbr")).distinct()
    requests = certificates.join(listed, "cert_nbr").select(
        F.monotonically_increasing_id().alias("request_id"),
        "cert_nbr",
        F.array_join(F.array_sort("parties").cast("array<string>"), ",").alias("party_list"),
    )
    return written(requests, "portfolio_requests")  # so that a request keeps its id


def latest_two_versions(policy_version: DataFrame) -> DataFrame:
    """(certificate, latest, previous) of each certificate that has two sound versions or more."""
    versions = sound_versions(policy_version)
    sequences = F.sort_array(F.collect_set("seq_nbr"), asc=False)
    found = versions.groupBy(text_key("cert_nbr").alias("certificate")).agg(sequences.alias("sequences"))
    return found.where(F.size("sequences") > 1).select(
        "certificate", F.col("sequences")[0].alias("latest"), F.col("sequences")[1].alias("previous")
    )


def card_changes(cards: DataFrame, versions: DataFrame) -> DataFrame:
    """One row for each person whose cards differ between the two latest versions of a certificate.

    ``action`` is 'new' for someone with cards at the latest version only, 'withdraw' at the one before
    only, and else 'replace'; then ``changed_columns`` names the card columns whose set of values differs.
    """
    compared = sorted(set(CARD_COLUMNS) - NOT_COMPARED)
    card = F.struct(*compared)
    sequence = F.col("certificate_sequence")
    people = (
        cards.withColumn("certificate", text_key("certificate_number"))
        .join(versions, "certificate")
        .where((sequence == F.col("latest")) | (sequence == F.col("previous")))
        .groupBy("certificate", "insured_party_id", "latest", "previous")
        .agg(
            F.collect_set(F.when(sequence == F.col("latest"), card)).alias("now"),
            F.collect_set(F.when(sequence == F.col("previous"), card)).alias("before"),
        )
    )

    def values(side: str, column: str) -> Column:
        return F.array_sort(F.array_distinct(F.transform(side, lambda x: x[column])))

    changed = [F.when(~values("now", c).eqNullSafe(values("before", c)), F.lit(c)) for c in compared]
    action = F.when(F.size("before") == 0, "new").when(F.size("now") == 0, "withdraw").otherwise("replace")
    nothing = F.array().cast("array<string>")
    people = people.withColumn("action", action)
    people = people.withColumn("changed_columns", F.when(F.col("action") == "replace", F.array_compact(F.array(*changed))).otherwise(nothing))
    return people.where((F.col("action") != "replace") | (F.size("changed_columns") > 0)).select(
        F.col("certificate").alias("certificate_number"),
        "insured_party_id",
        F.col("latest").alias("latest_sequence"),
        F.col("previous").alias("previous_sequence"),
        "action",
        "changed_columns",
    )


def id_card_renewals_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Compare the cards of the whole portfolio between the two latest versions of each certificate.

    Cards of older versions are never compared, so they aren't made.

    Certificates whose cards can't be resolved are written to ``folder`` with the reason; it is a new
    one under the shared checkpoint folder by default.
    """
    t = Tables(spark, root)
    requests = portfolio_requests(t)
    versions = written(latest_two_versions(t.policy_version), "latest_versions")
    compared = versions.select("certificate", F.explode(F.array("latest", "previous")).alias("seq_nbr"))
    found = cards_and_rejects(requests, t, compared)
    rejects = found.rejects.drop("cert_nbr").join(requests.select("request_id", "cert_nbr"), "request_id")
    rejects.write.parquet(folder or fresh_workspace(spark, "unresolved_certificates"))
    return card_changes(found.rows, versions)
