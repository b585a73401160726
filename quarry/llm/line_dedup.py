"""Removal of lines that many documents repeat.

Line keys are hashed, range-partitioned by hash and sorted by document and position, so each
partition is one stream in which a line's first occurrence comes first. The ranges also cut
through a line that a large share of all documents holds; such lines at partition edges are
settled by counts, all others while streaming. The result is a compressed bitmap of kept lines
for each document, not the text.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm.text import ASCII_LOWER

MIN_CHARS = 20
MIN_DOCS = 3

_BLANKS = " \t\n\x0b\x0c\r"
_KEY = ["hash", "hash2"]
_PLACE = ["doc", "row", "line", "n_lines"]


def _doc(doc_id: str) -> Column:
    """The document's id, with NULL as the smallest."""
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63)))


def _occurrences(docs: DataFrame, doc_id: str, text: str, min_chars: int) -> DataFrame:
    """Every line whose key has ``min_chars`` or more: the key's hashes, the row and the position."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc, row, text in zip(*batch.to_pydict().values()):
                lines = text.split("\n") if text else []
                for place, line in enumerate(lines):
                    if len(key := line.strip(_BLANKS)) >= min_chars:
                        digest = xxhash.xxh3_128_digest(key.encode().translate(ASCII_LOWER))
                        found.append((*struct.unpack("<qq", digest), doc, row, place, len(lines)))
            columns = np.array(found, np.int64).reshape(-1, 6).T
            columns = [*map(pa.array, columns[:4]), *(pa.array(c.astype(np.int32)) for c in columns[4:])]
            yield pa.RecordBatch.from_arrays(columns, [*_KEY, *_PLACE])

    rows = docs.select(_doc(doc_id).alias("doc"), F.xxhash64(text).alias("row"), F.col(text).alias("text"))
    return rows.mapInArrow(keys, "hash long, hash2 long, doc long, row long, line int, n_lines int")


def _edge_lines(lines: DataFrame, min_docs: int) -> dict[tuple[int, int], int | None]:
    """For the first and last line of each partition: the document that keeps it, None if all do."""
    key = F.struct(*_KEY)
    edges = lines.groupBy("part").agg(F.min(key).alias("first"), F.max(key).alias("last"))
    edges = edges.select(F.explode(F.array("first", "last")).alias("key")).select("key.*").distinct()
    holders = lines.join(F.broadcast(edges), _KEY).groupBy(*_KEY, "doc").count()  # two keys a partition
    found = holders.groupBy(*_KEY).agg(F.count("*").alias("docs"), F.max("doc").alias("keeper")).collect()
    return {(r.hash, r.hash2): r.keeper if r.docs >= min_docs else None for r in found}


def _repeats(columns: list[np.ndarray], min_docs: int) -> np.ndarray:
    """In sorted occurrences of whole groups: which are repeats that go."""
    hashes, hashes2, docs = columns[:3]
    new_key = np.append(True, (hashes[1:] != hashes[:-1]) | (hashes2[1:] != hashes2[:-1]))
    new_doc = new_key | np.append(True, docs[1:] != docs[:-1])
    group, nth_doc = np.cumsum(new_key) - 1, np.cumsum(new_doc)
    starts = nth_doc[new_key]
    n_docs = np.append(starts[1:], nth_doc[-1] + 1) - starts
    return (n_docs[group] >= min_docs) & (nth_doc > starts[group])


def repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Places of the lines to drop; ``row`` is the hash of a text, which tells rows of one id apart.

    A line's key is the line without outer white space, A-Z lower-cased. A key of ``min_chars`` or
    more characters in ``min_docs`` or more documents stays only in the document of largest id.
    """
    order = [F.col("hash"), F.col("hash2"), F.desc("doc"), F.col("row"), F.col("line")]
    lines = _occurrences(docs, doc_id, text, min_chars)
    lines = lines.repartitionByRange(*order).sortWithinPartitions(*order)
    # The checkpoint keeps partitions and their order as they are, also when an executor is lost.
    lines = lines.withColumn("part", F.spark_partition_id()).checkpoint()
    edges = _edge_lines(lines, min_docs)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(6)]
            if rest is not None:
                columns = [np.append(a, b) for a, b in zip(rest, columns)]
            if not len(columns[0]):
                continue
            # The last group may go on in the next batch.
            last = np.flatnonzero((columns[0] != columns[0][-1]) | (columns[1] != columns[1][-1]))
            end = last[-1] + 1 if len(last) else 0
            if (key := (int(columns[0][-1]), int(columns[1][-1]))) in edges:
                end = len(columns[0])  # its fate is known
            yield from drop([c[:end] for c in columns])
            rest = [c[end:] for c in columns]
        if rest is not None:
            yield from drop(rest)

    def drop(columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if not len(columns[0]):
            return
        gone = _repeats(columns, min_docs)
        for end in (0, -1):  # edge lines are the first and the last of a partition
            key = int(columns[0][end]), int(columns[1][end])
            if key in edges:
                same = (columns[0] == key[0]) & (columns[1] == key[1])
                gone[same] = edges[key] is not None and columns[2][same] != edges[key]
        yield pa.RecordBatch.from_arrays([pa.array(c[gone]) for c in columns[2:]], _PLACE)

    return lines.select(*_KEY, *_PLACE).mapInArrow(stream, "doc long, row long, line int, n_lines int")


def line_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """For each document that loses lines, a compressed bitmap with a set bit for each line it keeps."""

    @F.pandas_udf("binary")
    def pack(dropped: pd.Series, n_lines: pd.Series) -> pd.Series:
        bitmaps = []
        for lines, n in zip(dropped, n_lines):
            kept = np.ones(n, bool)
            kept[lines] = False
            bitmaps.append(zlib.compress(np.packbits(kept).tobytes()))
        return pd.Series(bitmaps, dtype=object)

    dropped = repeated_lines(docs, doc_id, text, **limits).groupBy("doc", "row")
    dropped = dropped.agg(F.collect_set("line").alias("lines"), F.first("n_lines").alias("n_lines"))
    return dropped.select("doc", "row", F.size("lines").alias("n_dropped"), pack("lines", "n_lines").alias("kept"))


@F.pandas_udf(StringType())
def _kept_text(texts: pd.Series, bitmaps: pd.Series) -> pd.Series:
    def keep(text: str | None, bitmap: bytes | None) -> str | None:
        if bitmap is None:
            return text
        kept = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        return "\n".join(line for line, stays in zip(text.split("\n"), kept) if stays)

    return pd.Series(map(keep, texts, bitmaps), dtype=object)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """The documents with repeated lines taken out of the text, and ``n_dropped``, how many those were.

    A NULL text stays NULL and an empty one empty; a document that loses every line gets an empty
    text. Rows that repeat an id count as one document, and identical rows are treated alike. A NULL
    id is the smallest. Line ends other than ``\\n`` are part of the line.
    """
    bitmaps = line_bitmaps(docs, doc_id, text, **limits)
    join = (_doc(doc_id) == bitmaps.doc) & (F.xxhash64(docs[text]) == bitmaps.row)
    others = [docs[c] for c in docs.columns if c not in (text, "n_dropped")]
    return docs.join(bitmaps, join, "left").select(
        *others,
        _kept_text(docs[text], bitmaps.kept).alias(text),
        F.coalesce(bitmaps.n_dropped, F.lit(0)).cast("long").alias("n_dropped"),
    )


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its lines, how many of them repeat elsewhere, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    line_ends = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n")))
    docs = docs.withColumn("n_lines", (line_ends + 1).cast("long"))
    kept = drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
