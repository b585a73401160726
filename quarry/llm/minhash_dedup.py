"""Near-duplicate documents by min-max hashing.

Each permutation of a document's shingles gives two signature values, its minimum and its maximum.
Both agree between two documents as often as their Jaccard similarity says, so half the hash
evaluations fill a signature. Bands of values that agree make candidates, and every link is
confirmed on the full shingle sets. Documents with equal sets are one class from the start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.text import Memo, lower_words, stable_hash, stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# 32 bands of 5 values miss a pair at similarity 0.8 once in 300,000 times.
BANDS, ROWS = 32, 5
_PERMUTATIONS = BANDS * ROWS // 2
_FACTORS, _SHIFTS = np.random.default_rng(7).integers(0, 2**32, (2, _PERMUTATIONS, 1), np.uint32)
_FACTORS |= np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)

# Shingles are counted in so many slots to tell frequent ones from rare ones.
COUNT_SLOTS = 1 << 18

# Bits that tell which ids have a candidate, 8 MB in all.
ID_SLOTS = 1 << 26

_word_hashes = Memo(stable_hash)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``size`` words; a shorter text is one run."""
    words = lower_words(text)
    hashes = np.fromiter(map(_word_hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return hashes
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX + hashes[i : len(words) - size + 1 + i]
    return np.unique(runs * _MIX)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each band of the min-max signature."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(_PERMUTATIONS, 2**32 - 1, np.uint32)
    highest = np.zeros(_PERMUTATIONS, np.uint32)
    for start in range(0, len(low), 4096):
        permuted = _FACTORS * low[start : start + 4096] + _SHIFTS
        np.minimum(lowest, permuted.min(axis=1), out=lowest)
        np.maximum(highest, permuted.max(axis=1), out=highest)
    values = np.append(lowest, highest).reshape(BANDS, ROWS).astype(np.uint64)
    bands = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        bands = (bands ^ (bands >> np.uint64(29))) * _MIX + values[:, i]
    return (bands * _MIX).astype(np.int64)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, set_hash, bands) of each document; set_hash is NULL without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                shingles = shingle_hashes(text, size)
                found = len(shingles) > 0
                digest = xxhash.xxh3_128_digest(shingles.tobytes()) if found else None
                rows.append((len(shingles), digest, band_hashes(shingles) if found else None))
            counts, digests, bands = zip(*rows) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(bands, pa.list_(pa.int64()))], ["id", "n_shingles", "set_hash", "bands"]
            )

    return docs.mapInArrow(sketch, "id long, n_shingles long, set_hash binary, bands array<long>")


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``percent`` or more; empty ones never do."""
    short, long = sorted((left, right), key=len)
    if not len(short) or 100 * len(short) < percent * len(long):
        return False
    shared = int((long[np.minimum(np.searchsorted(long, short), len(long) - 1)] == short).sum())
    return 100 * shared >= percent * (len(left) + len(right) - shared)


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Compressed texts are sent and not their shingles, which take many times the space.
    """
    sets = Memo(lambda packed: shingle_hashes(_unpack(packed), size), 200)  # a pivot comes again and again

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([_similar(sets[a], sets[b], percent) for a, b in zip(left, right)], dtype=bool)

    left = texts.select(F.col("id").alias("a"), F.col("packed").alias("left"))
    right = texts.select(F.col("id").alias("b"), F.col("packed").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")


def _pack(text: str | None) -> bytes:
    return zstandard.compress((text or "").encode(), 3)


def _unpack(packed: bytes) -> str:
    return zstandard.decompress(packed).decode()


def _texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, packed): the compressed texts of ``docs`` whose id is among ``ids``, and few others.

    A bit map of the ids, of a fixed size, tells them apart without a shuffle of texts.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(ID_SLOTS))
    places = ids.select(slot.alias("slot")).select(
        F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit")
    )
    found = places.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    bitmap = np.zeros(ID_SLOTS // 64, np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def listed(slots: pd.Series) -> pd.Series:
        return pd.Series((sent.value[slots // 64] >> (slots % 64).to_numpy()) & 1 == 1)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(_pack)

    return docs.where(F.col("id").isNotNull() & listed(slot)).select("id", packed("text").alias("packed"))


def _pairs_with_hubs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of each member (bucket, id, size) and the hub of its bucket.

    A bucket's hub is the member that meets most others in all its buckets: of a text and its edited
    copies most likely the text itself.
    """
    met = members.join(members.groupBy("id").agg(F.sum("size").alias("met")), "id")
    hubs = met.groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("hub"))
    pairs = members.join(hubs, "bucket").select(F.col("id").alias("a"), F.col("hub.id").alias("b"))
    return pairs.where("a <> b").distinct()


def _unsettled(members: DataFrame, parts: DataFrame) -> DataFrame:
    """(id, component, apart) of all members of buckets in which several components meet.

    ``apart`` are those outside of the largest component of such a bucket.
    """
    placed = members.join(parts, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("parts"))
    mixed = mixed.where("parts > 1").select("bucket", F.col("main.component").alias("main"))
    apart = F.max(F.col("component") != F.col("main")).alias("apart")
    return placed.join(mixed, "bucket").groupBy("id", "component").agg(apart)


def _similar_in_rare_shingles(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may reach the similarity, one of them ``apart``.

    Sets that are similar enough share one of their rarest shingles: the part of a set that it could do
    without. Copies with many edits of their own begin with those, so they meet nobody, however many
    copies there are. The place of the shared shingle bounds what can follow, which excludes most others.

    Any order of shingles gives the same links; counts in a bounded number of slots make a good one.
    """
    sets = stored(members.join(texts, "id"), "sets")

    @F.pandas_udf("array<int>")
    def slots(packed: pd.Series) -> pd.Series:
        return pd.Series([(shingle_hashes(_unpack(t), size) % COUNT_SLOTS).astype(np.int32) for t in packed], dtype=object)

    found = sets.select(F.explode(slots("packed")).alias("slot")).groupBy("slot").count().toArrow()
    counts = np.zeros(COUNT_SLOTS, np.int64)
    counts[found["slot"].to_numpy()] = found["count"].to_numpy()
    sent = members.sparkSession.sparkContext.broadcast(counts)

    @F.pandas_udf("n int, first array<long>")
    def rarest(packed: pd.Series) -> pd.DataFrame:
        rows = []
        for text in packed:
            x = shingle_hashes(_unpack(text), size)
            needed = -(-len(x) * percent // 100)
            order = np.lexsort((x, sent.value[x % COUNT_SLOTS]))
            rows.append((len(x), x[order[: len(x) - needed + 1]].astype(np.int64)))
        return pd.DataFrame(rows, columns=["n", "first"])

    placed = sets.select("id", "component", "apart", rarest("packed").alias("set"))
    placed = placed.select("id", "component", "apart", "set.n", F.posexplode("set.first").alias("at", "shingle"))
    placed = stored(placed, "rare")
    others = placed.select(*[F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "at")], "shingle")
    shared = F.least(F.col("n") - F.col("at"), F.col("other_n") - F.col("other_at"))
    enough = shared * (100 + percent) >= percent * (F.col("n") + F.col("other_n"))
    same = placed.shingle == others.shingle
    pairs = placed.where("apart").join(others, same & (F.col("component") != F.col("other_component")) & enough)
    return pairs.select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """(id, n_shingles, component) for each document; the component is the smallest id in it.

    Documents are linked when their shingle sets have a Jaccard similarity of ``percent`` or more.
    Words lie between ASCII white space, A-Z lower-cased. A text of fewer words is one shingle;
    without words or with a NULL text it links with nothing. Rows that repeat an id are one document
    that links with what any of them links with; a row with a NULL id has a NULL component.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(_sketches(docs, shingle_words), "sketches")
    alike = sketches.where("set_hash IS NOT NULL AND id IS NOT NULL")
    classes = alike.groupBy("set_hash").agg(F.min("id").alias("first"), F.any_value("bands").alias("bands"))

    # Dealt by bucket once, for counting as well as for picking the shared ones.
    buckets = classes.select(F.explode("bands").alias("bucket"), F.col("first").alias("id")).repartition("bucket")
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("size"))
    members = stored(buckets.join(shared.where("low < high").select("bucket", "size"), "bucket"), "members")
    texts = stored(_texts_of(docs, members.select("id")), "texts")

    # Most copies are linked with the hubs of their buckets. What that leaves apart is compared by rare shingles.
    links = stored(_confirm(_pairs_with_hubs(members), texts, shingle_words, percent), "links")
    parts = connected_components(links)
    pairs = _similar_in_rare_shingles(_unsettled(members, parts), texts, shingle_words, percent)
    links = links.union(_confirm(pairs, texts, shingle_words, percent))
    # Equal sets under several ids are one link each to their first id.
    firsts = alike.groupBy("set_hash").agg(F.min("id").alias("first"))
    same = alike.join(firsts, "set_hash").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.union(same.where("a <> b")))
    return sketches.join(found, "id", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **settings: int) -> DataFrame:
    """The document of smallest id of each group of near duplicates; rows without an id stay.

    A repeated row stays once. Different texts under one id stay or go together.
    """
    found = near_duplicates(docs, doc_id, text, **settings)
    gone = found.where("id <> component").select(F.col("id").alias(doc_id)).distinct()
    named = docs.where(F.col(doc_id).isNotNull()).join(gone, doc_id, "left_anti").dropDuplicates([doc_id, text])
    return named.select(docs.columns).union(docs.where(F.col(doc_id).isNull()))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates by pairs of words, and whether it is the one to keep."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
    kept = F.col("id").eqNullSafe(F.col("component"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), kept.alias("kept"))
