"""Cleaning of a document corpus, from toxicity to token ids.

Each stage takes all that the one before kept. ``run`` writes every stage's result to the shared
folder and reads it back, so a lost executor never costs more than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, decontamination, line_dedup, minhash_dedup, toxicity
from quarry.llm.text import bound_batches, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't take for toxic."""
    bound_batches(spark)
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, each without the lines that documents of larger id repeat."""
    bound_batches(spark)
    # The other columns travel under one name, so that none can clash with the operator's own.
    others = F.struct(F.lit(0), *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("others")
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others))
    columns = {c: F.col(c) if c in ("doc_id", "text") else F.col("others")[c] for c in docs.columns}
    if "n_chars" in columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_dropped") > 0, length).otherwise(columns["n_chars"])
    return kept.select([column.alias(name) for name, column in columns.items()])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words."""
    bound_batches(spark)
    return minhash_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth stands in the benchmark's items."""
    bound_batches(spark)
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as unsigned 32-bit integers, instead of its text.

    ``decoded_sha256`` is the SHA-256 of the bytes that the ids decode to.
    """
    bound_batches(spark)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = byte_bpe.decode_ids(byte_bpe.encode_texts(docs.select("doc_id", "text"), ranks), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    return coded.select("doc_id", n_tokens, "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
