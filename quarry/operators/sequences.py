"""Clusters of sequences by what they start with and what follows what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.lookups import bounded_broadcast
from quarry.session import written

# Rounds end when no more than this share of the sequences would rather be in another cluster.
UNSETTLED_SHARE = 0.005
MOST_ROUNDS = 60


def _steps(sequences: DataFrame) -> DataFrame:
    """(sequence, weight, before, item) for each item; ``before`` is NULL for the first one."""
    nothing = F.array(F.lit(None).cast("string"))
    earlier = F.concat(nothing, F.slice("items", 1, F.size("items") - 1))
    pairs = F.arrays_zip(earlier.alias("before"), F.col("items").alias("item"))
    return sequences.select("sequence", "weight", F.inline(pairs).alias("before", "item"))


def _each(clusters: int, make) -> Column:
    return F.array(*[make(i) for i in range(clusters)])


def _log_probabilities(placed: DataFrame, clusters: int, n_items: int) -> DataFrame:
    """(before, item, logs): the log-probability of each step in each cluster, every item seen once more."""
    weight = _each(clusters, lambda i: F.sum(F.when(F.col("cluster") == i, F.col("weight")).otherwise(0)))
    counts = placed.groupBy("before", "item").agg(weight.alias("n"))
    totals = placed.groupBy(F.col("before").alias("from")).agg(weight.alias("total"))
    logs = _each(clusters, lambda i: F.log((F.col("n")[i] + 1) / (F.col("total")[i] + n_items)))
    return counts.join(totals, F.col("before").eqNullSafe(F.col("from"))).select("before", "item", logs.alias("logs"))


def cluster_sequences(rows: DataFrame, key: str, clusters: int = 10) -> DataFrame:
    """(``key``, cluster, log_probability) for rows of ``key`` and ``items``, a list of at least one string.

    Each cluster is a Markov chain: a sequence has the probability of its first item times that of each
    item after the one before it, by the counts of the cluster's own sequences and one more for each
    item. Sequences start in the cluster of their first item, if that is a frequent one. In each round
    they move to the cluster that makes them most probable, until hardly any wants to move.

    Equal sequences are counted once, with a weight. The tables of a chain hold one row for each pair of
    items that follow each other, so their size follows the assortment and not the number of sequences.
    """
    sequences = rows.groupBy("items").agg(F.count(F.lit(1)).alias("weight"))
    sequences = written(sequences.withColumn("sequence", F.monotonically_increasing_id()), "sequences")
    steps = written(_steps(sequences), "steps")
    n_items = steps.select("item").distinct().count()
    first = F.col("items")[0]
    frequent = sequences.groupBy(first.alias("item")).agg(F.sum("weight").alias("n")).orderBy(F.desc("n"), "item").limit(clusters - 1)
    start = F.lit(clusters - 1)
    for i, row in enumerate(frequent.collect()):
        start = F.when(first == row.item, i).otherwise(start)
    placed = sequences.select("sequence", "weight", start.alias("cluster"))

    for _ in range(MOST_ROUNDS):
        chains = _log_probabilities(steps.join(placed.select("sequence", "cluster"), "sequence"), clusters, n_items)
        chains = bounded_broadcast(written(chains, "chains"))
        logs = steps.join(chains, steps.before.eqNullSafe(chains.before) & (steps.item == chains.item))
        scores = logs.groupBy("sequence").agg(_each(clusters, lambda i: F.sum(F.col("logs")[i])).alias("scores"))
        own = F.element_at("scores", F.col("cluster") + 1)
        best = F.when(own >= F.array_max("scores"), F.col("cluster"))
        best = F.coalesce(best, (F.array_position("scores", F.array_max("scores")) - 1).cast("int"))
        judged = placed.join(scores, "sequence").select(
            "sequence", "weight", "cluster", own.alias("log_probability"), best.alias("best")
        )
        judged = written(judged, "judged")
        moving = F.sum(F.when(F.col("best") != F.col("cluster"), F.col("weight")).otherwise(0))
        n_moving, n = judged.agg(moving, F.sum("weight")).first()
        if not n or n_moving <= UNSETTLED_SHARE * n:
            break
        placed = judged.select("sequence", "weight", F.col("best").alias("cluster"))
    found = sequences.select("sequence", "items").join(judged, "sequence")
    return rows.join(found, "items").select(key, (F.col("cluster") + 1).alias("cluster"), "log_probability")
