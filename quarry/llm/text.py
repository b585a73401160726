"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_workspace

# Byte table that lower-cases A-Z and leaves every other byte, so UTF-8 stays valid.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

# Bytes of words (0-9, a-z, all of UTF-8 beyond ASCII) with A-Z lower-cased; others are blanks.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def lower_words(text: str | None) -> list[bytes]:
    """Words of a text between ASCII white space, A-Z lower-cased; NULL has none."""
    return text.encode().translate(ASCII_LOWER).split() if text else []


def coded_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of some texts, each word's place among them in order, and the words of each text.

    Words are those of ``lower_words``. Arrow splits the texts, so Python meets each distinct word once.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    words = lists.flatten().dictionary_encode()
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    distinct = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    return distinct, words.indices.to_numpy().astype(np.int64), lengths


def portions(batches: Iterator[pa.RecordBatch], size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of batches with about ``size`` bytes of text in their first column, or one longer text."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(0)).fill_null(0).to_numpy(zero_copy_only=False)
        portion = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), len(batch)]
        for start, end in zip(cuts, cuts[1:]):
            if start < end:
                yield batch.slice(start, end - start)


def normalised_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII; NULL has none."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def stable_hash(data: bytes) -> int:
    """A 64-bit hash that is the same in every process."""
    return xxhash.xxh3_64_intdigest(data)


class Memo(dict):
    """A memo of a pure function that starts anew when it holds ``limit`` results.

    Text repeats its words, so most look-ups need no call. The limit bounds memory only.
    """

    def __init__(self, make: Callable, limit: int = 150_000):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self[key] = self.make(key)
        return value


# Rows of texts that a task hands to Python at once.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Let this session hand texts to Python in batches of at most BATCH_ROWS rows.

    Spark's own 10,000 rows can be gigabytes of long texts. A smaller setting stays as it is.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def sampled_texts(df: DataFrame, text: str, n: int) -> list[str]:
    """``n`` distinct texts of a column, those whose hashes are smallest; fewer if there are not as many.

    The hashes are searched alone, so that the driver gets no texts but the chosen ones.
    """
    hashed = df.select(text, F.xxhash64(text).alias("hash")).where(F.col(text).isNotNull())
    last = hashed.select("hash").distinct().orderBy("hash").limit(n).agg(F.max("hash")).first()[0]
    chosen = hashed.where(F.col("hash") <= F.lit(last)).distinct().orderBy("hash", text)
    return [row[0] for row in chosen.collect()]


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    It cuts the lineage: a lost executor costs a read of the table, not the work before it.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_workspace(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
