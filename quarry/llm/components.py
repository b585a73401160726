"""Connected components of links, and the links that connect the members of hash buckets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.text import stored

# Pivots are tried so often before the components left in a bucket are compared with each other.
PIVOT_ROUNDS = 4

# Few links left over many partitions would cost more in files than in work.
LINKS_PER_TASK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (id, component) for every id in ``links(a, b)``; the component is its smallest id.

    Each round hangs larger neighbours, then smaller ones, on the smallest neighbour known. Links
    only ever get replaced by links to smaller ids, so the table doesn't grow, and the number of
    rounds follows the logarithm of the longest path. No round gathers a component in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    before, state = None, _fingerprint(edges := stored(edges, "edges"))
    while before != state:
        edges = edges.coalesce(1 + state[0] // LINKS_PER_TASK)
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(smallest, "a").where("b > a")
        edges = large.select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        small = edges.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), "low")
        edges = stored(small.where("a <> low").select("a", F.col("low").alias("b")).distinct(), "edges")
        before, state = state, _fingerprint(edges)
    edges = edges.coalesce(1 + state[0] // LINKS_PER_TASK)
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(edges.select("b", "b").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and an order-free hash: equal for equal tables."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 1))")).first())


def link_buckets(members: DataFrame, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that connect whatever the links among members of each bucket connect.

    ``members`` has the columns bucket and id; ``confirm`` returns those of the pairs (a, b) it gets
    that are links. Each round compares members with one pivot of their bucket, at first the one that
    meets most others in all its buckets. Members of the same component need no more comparisons, so
    a large group of copies takes a few for each member and not one for each pair. Of all links that
    are found, one for each member is kept.

    In the end the members outside of a bucket's largest component are compared with all others, so
    no connection is missed.
    """
    links = tested = members.sparkSession.createDataFrame([], "a long, b long")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    ids = stored(members.join(sizes, "bucket").groupBy("id").agg(F.sum("size").alias("met")), "met")
    parts = ids.withColumn("component", F.col("id"))
    for turn in range(PIVOT_ROUNDS + 1):
        placed = members.join(parts, "id")
        order = F.xxhash64("id", F.lit(turn)) if turn else -F.col("met")
        pivot = F.min(F.struct(order, "id")).alias("pivot")
        sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), pivot)
        buckets = sizes.groupBy("bucket").agg(
            F.max_by(F.struct("component", "pivot.id"), F.struct("n", "component")).alias("main"),
            F.sum("n").alias("size"),
            F.max("n").alias("most"),
        )
        buckets = buckets.where("size > most").select(
            "bucket", F.col("main.component").alias("main"), F.col("main.id").alias("pivot"), "size", "most"
        )
        buckets = stored(buckets, "buckets")
        work = buckets.agg(F.sum(F.expr("(size - most) * size")).alias("pairs"), F.sum("size").alias("members")).first()
        if not work.members:
            break
        last = turn == PIVOT_ROUNDS or work.pairs <= 8 * work.members
        rest = placed.join(buckets, "bucket").where("component <> main")
        if last:
            rest = rest.select("bucket", F.col("id").alias("other"), F.col("component").alias("part"))
            pairs = placed.join(rest, "bucket").where("component <> part").select("id", "other")
        else:
            pairs = rest.select("id", F.col("pivot").alias("other"))
        pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        pairs = stored(pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        links = stored(links.union(confirm(pairs)), "links")
        if last:
            break
        tested = tested.union(pairs)
        found = ids.join(connected_components(links), "id", "left")
        parts = stored(found.select("id", "met", F.coalesce("component", "id").alias("component")), "parts")
        links = parts.where("id <> component").select(F.col("id").alias("a"), F.col("component").alias("b"))
    return links
