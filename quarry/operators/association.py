"""Association rules: which items come together in baskets more often than others."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import written

RULE_SCHEMA = (
    "antecedent array<string>, consequent string, order_count bigint, support double, confidence double, lift double"
)


def least_count(min_support: float, baskets: int, min_count: int) -> int:
    """The smallest count, ``min_count`` at least, whose share of ``baskets`` reaches ``min_support``."""
    count = max(min_count, math.floor(min_support * baskets) - 1)
    while count / baskets < min_support:
        count += 1
    return count


def frequent_sets(baskets: DataFrame, n_baskets: int, min_count: int) -> DataFrame:
    """(items, freq) for each set of items that ``min_count`` baskets or more contain; items ascend.

    ``baskets`` has a column ``items`` of distinct strings. Sets grow only from frequent ones, on trees
    that hold equal beginnings of baskets once, so common baskets cost no more than rare ones.
    """
    # Half a basket less than the count, so that rounding of the share can't move the limit.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / n_baskets), minConfidence=1.0)
    return growth.fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), "freq")


def association_rules(
    baskets: DataFrame, *, min_support: float, min_confidence: float, min_count: int = 2
) -> DataFrame:
    """Rules "who has all of ``antecedent`` also has ``consequent``" over baskets of distinct ``items``.

    The antecedent is a set of any size, ascending; the consequent is one further item.
    ``order_count`` baskets hold all of them, which is the share ``support`` of all baskets and the
    share ``confidence`` of those with the antecedent. ``lift`` divides the confidence by the
    consequent's own share. Rules below a limit are left out.

    The baskets are written once to the shared folder, since they are read several times.
    """
    baskets = written(baskets.select("items"), "baskets")
    n = baskets.count()
    if not n:
        return baskets.sparkSession.createDataFrame([], RULE_SCHEMA)
    sets = written(frequent_sets(baskets, n, least_count(min_support, n, min_count)), "frequent_sets")
    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    # Every part of a frequent set is frequent too, so both counts are among the sets.
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_count"))
    singles = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("freq").alias("consequent_count")
    )
    confidence = F.col("order_count") / F.col("antecedent_count")
    return (
        rules.withColumnRenamed("freq", "order_count")
        .join(antecedents, "antecedent")
        .where(confidence >= min_confidence)
        .join(singles, "consequent")
        .select(
            "antecedent",
            "consequent",
            "order_count",
            (F.col("order_count") / n).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("consequent_count") / n)).alias("lift"),
        )
    )
