"""Unbroken periods of insurance cover per person, over all certificates and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.expressions import text_key
from quarry.sources.tables import Tables


def cover_stretches(insured: DataFrame, dependant: DataFrame) -> DataFrame:
    """(insured_id, start, end, certificate) of every row that covers a person; an open end is NULL.

    Both days belong to the stretch. Rows without a person or start, or that end before they start,
    cover nobody.
    """
    own = insured.withColumnRenamed("insrd_id", "insured_id")
    other = dependant.withColumnRenamed("dpd_insrd_id", "insured_id")
    columns = [
        "insured_id",
        F.to_date("computed_effect_dt").alias("start"),
        F.to_date("computed_expire_dt").alias("end"),
        text_key("cert_nbr").alias("certificate"),
    ]
    rows = own.select(columns).union(other.select(columns))
    return rows.where("insured_id IS NOT NULL AND start IS NOT NULL AND (end IS NULL OR end >= start)")


def coverage_periods(stretches: DataFrame) -> DataFrame:
    """Each person's longest runs of covered days, the gap before each, and its certificates.

    Stretches that overlap or follow each other without an uncovered day are one period. A person's
    stretches are first reduced to the longest for each start day, so even someone with very many
    rows has no more of them to put in order than there are days.
    """
    # An open end comes after every date.
    last = F.struct(F.col("end").isNull().alias("open"), "end")
    days = stretches.groupBy("insured_id", "start").agg(F.max(last).alias("last"))
    person = Window.partitionBy("insured_id").orderBy("start")
    before = F.max("last").over(person.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("before", before)
    touches = F.col("before.open") | (F.col("start") <= F.date_add("before.end", 1))
    opens = ~F.coalesce(touches, F.lit(False))
    days = days.withColumn("period_start", F.max(F.when(opens, F.col("start"))).over(person))
    gap = F.when(opens, F.datediff("start", "before.end") - 1)
    periods = days.groupBy("insured_id", "period_start").agg(F.max("last").alias("last"), F.max(gap).alias("gap_days"))

    held = stretches.select("insured_id", "start", "certificate").distinct()
    held = held.join(days.select("insured_id", "start", "period_start"), ["insured_id", "start"])
    held = held.groupBy("insured_id", "period_start").agg(F.count_distinct("certificate").alias("certificate_count"))
    return periods.join(held, ["insured_id", "period_start"]).select(
        "insured_id", "period_start", F.col("last.end").alias("period_end"), "gap_days", "certificate_count"
    )


def insured_coverage_periods_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage_periods(cover_stretches(t.policy_insured_detail, t.policy_dependant_detail))
