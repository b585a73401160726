"""Exact duplicates among texts: grouped by a 128-bit hash, told apart by their bytes.

Texts are equal when they are identical after each run of ASCII white space is replaced by one
space. Everything is built-in functions, so no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.groups import join_groups
from quarry.llm.text import stored


def content_hash(text: Column) -> Column:
    """The 128-bit MD5 of a text as 16 bytes."""
    return F.unhex(F.md5(text))


def _normalised(text: str) -> Column:
    """The text with one space for each run of white space; NULL counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _classes(texts: DataFrame) -> DataFrame:
    """Rows (id, hash, text) grouped by hash, and within a hash by the bytes of the text.

    Copies are counted where they are read, so a text that fills a third of the table is
    shuffled once a task.
    """
    return texts.groupBy("hash", "text").agg(F.min("id").alias("keep"), F.count(F.lit(1)).alias("size"))


def exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", hash_text: Callable[[Column], Column] = content_hash
) -> DataFrame:
    """(id, keep, size, sha256) for each row: the smallest id with this text, its rows, its SHA-256.

    The digest is that of the normalised text in UTF-8. NULL texts count as empty ones. Repeated rows
    count each in ``size`` and share the verdict of their id. ``keep`` is NULL only if no row with
    this text has an id. Texts may be as long as a row can be. Other columns are not read.

    MD5 collisions can be made on purpose. If two texts share a hash, their rows are matched by the
    texts themselves; all other rows are matched by hash.
    """
    texts = docs.select(F.col(doc_id).alias("id"), _normalised(text).alias("text"))
    texts = texts.select("id", hash_text(F.col("text")).alias("hash"), "text")
    columns = ["id", "keep", "size", "sha256"]
    digest = F.sha2("text", 256).alias("sha256")
    classes = stored(_classes(texts).select("hash", "keep", "size", digest), "text_classes")
    hashes = stored(texts.select("id", "hash"), "text_hashes")
    clashes = classes.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    if clashes.isEmpty():
        return join_groups(hashes, classes, ["hash"], "size").select(columns)
    single = classes.join(clashes, "hash", "left_anti")
    clashing = texts.join(clashes, "hash", "left_semi")
    told_apart = clashing.join(_classes(clashing), ["hash", "text"]).withColumn("sha256", digest)
    return join_groups(hashes, single, ["hash"], "size").select(columns).union(told_apart.select(columns))


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One whole row for each distinct text, that of the smallest id; columns and texts unchanged.

    A row without an id stays only if no row with its text has one. Of repeated rows one stays.
    """
    normalised = _normalised(text)
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id))
    kept = docs.groupBy(content_hash(normalised), normalised).agg(F.min_by(F.struct(*docs.columns), order).alias("_row"))
    return kept.select("_row.*")


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: which copy of its text stays, and how many rows have that text."""
    found = exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )
