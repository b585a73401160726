"""Token-id files: documents as compressed id arrays that can be read one at a time.

A file table is a folder with three Parquet tables. ``blocks`` holds about a megabyte of
documents a row: their ids, each one compressed on its own with a dictionary that all share, and
an index of where each document's frame ends, so a short document costs one small read.
``parts`` has the number of token ids before each part of the table, and ``dictionary`` the
shared dictionary under its hash, which every block names.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterable, Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarry.llm.text import lower_words, Memo, sampled_texts
from quarry.session import fresh_workspace

# The dictionary is trained on so many documents, those whose hashes are smallest.
SAMPLE_DOCS = 500
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20

_BLOCKS = (
    "part int, start long, first_id long, last_id long, doc_ids array<long>, n_tokens array<int>, "
    "ends array<int>, dictionary string, data binary"
)


# Marks that never share a piece with a letter or digit before them.
_MARKS = b""".,:;!?%&$*#|-+=/()[]{}<>"_"""


class WordEncoder:
    """Encodes texts with a tokenizer that ignores case and drops white space.

    The tokenizer splits texts at white space and between letters and marks. So it is asked once
    for each new word, and the ids of the latest words are kept.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.byte_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.end = np.array([end_id], "<u4").tobytes()
        self.known = Memo(self._encode_word, 1_000_000)

    def _encode_word(self, word: bytes) -> bytes:
        core, text = word.rstrip(_MARKS), word.decode()
        # Lower-casing can end a word in a mark of its own, which belongs to those after it.
        if core and len(core) < len(word) and core.decode().lower()[-1].isalnum():
            return self.known[core] + self.known[word[len(core) :]]
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            # A plain word is one piece as it stands: the merges alone decide.
            piece = text if text.isascii() else self.byte_letters(text)[0][0]
            ids = [token.id for token in self.model.tokenize(piece)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text and the end id, packed as little-endian unsigned 32-bit integers."""
        return b"".join([*map(self.known.__getitem__, lower_words(text)), self.end])


_encoders: dict[tuple[str, int], WordEncoder] = {}


def _encoder(definition: str, end_id: int) -> WordEncoder:
    """One encoder for each worker process, kept from task to task with the words it knows."""
    key = hashlib.sha256(definition.encode()).hexdigest(), end_id
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(definition, end_id)
    return _encoders[key]


def _train_dictionary(docs: DataFrame, encoder: WordEncoder) -> bytes:
    """A dictionary for serialised id arrays; empty if the sample is too small for one."""
    texts = sampled_texts(docs, "text", SAMPLE_DOCS)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [encoder.encode(text) for text in texts]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode ``docs`` and write them to the new folder ``path`` in ascending order of id.

    NULL and empty texts have the end id only. Rows that repeat an id are all written, in the order
    of their texts' hashes; a NULL id comes first.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    dictionary = _train_dictionary(docs, _encoder(definition, end_id))
    name = hashlib.sha256(dictionary).hexdigest()
    shared = spark.sparkContext.broadcast((definition, dictionary))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, dictionary = shared.value
        encoder, part, start = _encoder(definition, end_id), TaskContext.get().partitionId(), 0
        compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        ids, counts, frames, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in frames])
            known = [x for x in ids if x is not None]
            row = part, start, min(known, default=None), max(known, default=None), ids, counts, ends, name, b"".join(frames)
            return pa.RecordBatch.from_pylist([dict(zip(_SCHEMA.names, row))], schema=_SCHEMA)

        for batch in batches:
            for doc, text in zip(*batch.to_pydict().values()):
                packed = encoder.encode(text)
                ids.append(doc)
                counts.append(len(packed) // 4)
                frames.append(compress(packed))
                size += len(frames[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    start += sum(counts)
                    ids, counts, frames, size = [], [], [], 0
        if ids:
            yield block()

    order = ["doc_id", F.xxhash64("text")]
    blocks = docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pack, _BLOCKS)
    blocks.write.parquet(f"{path}/blocks")

    total = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(total).alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *(r.n for r in sizes)]).tolist()  # one number for each part
    parts = [(r.part, n) for r, n in zip(sizes, before)]
    spark.createDataFrame(parts, "part int, before long").coalesce(1).write.parquet(f"{path}/parts")
    spark.createDataFrame([(name, dictionary)], "dictionary string, data binary").coalesce(1).write.parquet(
        f"{path}/dictionary"
    )


_SCHEMA = pa.schema(
    [
        ("part", pa.int32()), ("start", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
        ("dictionary", pa.string()), ("data", pa.binary()),
    ]
)


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """Documents as (doc_id, start, ids): ids packed as unsigned 32-bit integers, start counted over all.

    With ``doc_ids``, only blocks that can hold them are read and only their frames decompressed.
    """
    dictionaries = {r.dictionary: bytes(r.data) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    wanted = None if doc_ids is None else set(doc_ids)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    if wanted is not None:
        ranges = [(F.col("first_id") <= x) & (F.col("last_id") >= x) for x in sorted(wanted)]
        blocks = blocks.where(F.exists(F.array(*ranges), lambda x: x) if ranges else F.lit(False))
    parts = spark.read.parquet(f"{path}/parts")
    blocks = blocks.join(F.broadcast(parts), "part")  # a row for each part
    blocks = blocks.withColumn("start", F.col("start") + F.col("before")).drop("part", "before", "first_id", "last_id")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {
            name: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data)).decompress
            for name, data in dictionaries.items()
        }
        for batch in batches:
            for block in batch.to_pylist():
                starts = block["start"] + np.cumsum([0, *block["n_tokens"]])
                ends = [0, *block["ends"]]
                rows = [i for i, doc in enumerate(block["doc_ids"]) if wanted is None or doc in wanted]
                read, data = readers[block["dictionary"]], block["data"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block["doc_ids"][i] for i in rows], pa.int64()),
                        pa.array(starts[rows], pa.int64()),
                        pa.array([read(data[ends[i] : ends[i + 1]]) for i in rows], pa.binary()),
                    ],
                    ["doc_id", "start", "ids"],
                )

    return blocks.mapInArrow(unpack, "doc_id long, start long, ids binary")


def token_file_report(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back and describe each document's ids."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = fresh_workspace(spark, "llm", "token_files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_path, end_id=1)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, path).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
