"""Byte-level BPE encoding and decoding by tree reduction.

The encodings of two neighbouring texts combine into the encoding of both: only tokens near the seam
can change. That makes encodings a monoid, so a text is halved down to small leaves whose encodings are
joined up a tree, and decoding is plain concatenation.

A join encodes a window over the seam anew and takes all other tokens as they are. The window grows
until nothing outside of it can change. For texts that is so at white space after another character,
which always ends a match of the split pattern. Within one long match, a token sequence is the
encoding of its bytes exactly when each neighbouring pair is the encoding of its own bytes; there the
window grows until the pairs at both of its edges hold.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import Memo

# How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A place where white space follows another character, and the last such place before an end.
_CUT = regex.compile(r"(?<=\P{White_Space})\p{White_Space}")
_LAST_CUT = regex.compile(r"(?r)(?<=\P{White_Space})\p{White_Space}")

# Texts of up to so many characters, and matches of so many bytes, are encoded directly; longer ones are
# halved.
LEAF = 1024


class ByteBpe:
    """Encoder and decoder for one table of token ranks.

    Every token must be what its own bytes merge to, as in any vocabulary made by merging.
    """

    def __init__(self, rank_lines: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.matches = regex.compile(SPLIT_PATTERN)
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.merge, self.encode_leaf = encoding._encode_single_piece, encoding.encode_to_numpy
        self.sizes = np.zeros(max(self.tokens, default=0) + 1, np.int64)
        self.sizes[[*self.tokens]] = [*map(len, self.tokens.values())]
        self.holds = Memo(lambda pair: self.merge(self.bytes_of(pair)) == [*pair], 100_000)

    def bytes_of(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of two neighbouring encoded parts of one match."""
        width = 1
        while True:
            start, end = max(len(left) - width, 0), min(width, len(right))
            window = self.merge(self.bytes_of(left[start:] + right[:end]))
            if (start == 0 or self.holds[left[start - 1], window[0]]) and (
                end == len(right) or self.holds[window[-1], right[end]]
            ):
                return left[:start] + window + right[end:]
            width *= 2

    def encode_match(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if len(data) <= LEAF:
            return self.merge(data)
        middle = len(data) // 2
        return self.join(self.encode_match(data[:middle]), self.encode_match(data[middle:]))

    def _tokens_of(self, ids: np.ndarray, size: int) -> int:
        """How many of the first ids stand for ``size`` bytes."""
        return int(np.searchsorted(np.cumsum(self.sizes[ids[:size]]), size)) + 1 if size else 0

    def join_texts(self, left: np.ndarray, before: str, after: str, right: np.ndarray) -> np.ndarray:
        """The encoding of two neighbouring encoded texts.

        ``before`` and ``after`` are the texts from the seam to the nearest places beyond which no token
        can change.
        """
        if not after:
            return np.concatenate([left, right])
        stays = len(left) - self._tokens_of(left[::-1], len(before.encode()))
        goes = self._tokens_of(right, len(after.encode()))
        return np.concatenate([left[:stays], self.encode_leaf(before + after, disallowed_special=()), right[goes:]])

    def _encode(self, text: str) -> np.ndarray:
        if len(text) <= LEAF:
            return self.encode_leaf(text, disallowed_special=())
        middle = len(text) // 2
        start, end = _LAST_CUT.search(text, max(0, middle - LEAF), middle), _CUT.search(text, middle, middle + LEAF)
        if start and end:
            left, right = self._encode(text[:middle]), self._encode(text[middle:])
            return self.join_texts(left, text[start.start() : middle], text[middle : end.start()], right)
        # A very long word lies across the middle: the text is cut beside it, or is one word itself.
        if cut := end or start or _CUT.search(text, middle) or _LAST_CUT.search(text, 0, middle):
            return np.concatenate([self._encode(text[: cut.start()]), self._encode(text[cut.start() :])])
        return np.concatenate([np.array(self.encode_match(m.encode()), np.uint32) for m in self.matches.findall(text)])

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers; NULL has none."""
        return self._encode(text).astype("<u4").tobytes() if text else b""

    def decode(self, ids: bytes | None) -> bytes:
        """The bytes that packed ids stand for."""
        return self.bytes_of(np.frombuffer(ids, "<u4").tolist()) if ids else b""


_loaded: dict[int, ByteBpe] = {}


def _coder(ranks) -> ByteBpe:
    """The coder of a broadcast rank table, built once in each worker process."""
    if ranks.id not in _loaded:
        _loaded.clear()
        _loaded[ranks.id] = ByteBpe(ranks.value)
    return _loaded[ranks.id]


class _Ranks:
    """A broadcast value with a name by which workers recognise it."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            data = file.read()
        self.id = hash((path, len(data)))
        self._broadcast = spark.sparkContext.broadcast(data)

    @property
    def value(self) -> bytes:
        return self._broadcast.value


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids``: the text's token ids, packed as little-endian unsigned 32-bit integers.

    NULL and empty texts get an empty value. Other columns stay; one named ``ids`` is replaced.
    """
    ranks = _Ranks(df.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(_coder(ranks).encode)

    return df.withColumn(ids, encode(F.col(text)))


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add column ``decoded``: the UTF-8 bytes that packed token ids stand for."""
    ranks = _Ranks(df.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        return packed.map(_coder(ranks).decode)

    return df.withColumn(decoded, decode(F.col(ids)))


def token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode all documents: token count and SHA-256 of the ids and of the decoded bytes."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = decode_ids(encode_texts(docs, ranks_path), ranks_path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
