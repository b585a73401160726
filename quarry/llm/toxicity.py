"""Toxicity scores by compression distance.

Two zstandard dictionaries are built from labelled texts: one holds word beginnings that mark toxic
texts, the other frequent beginnings of ordinary words. Each word is compressed with both; what the
toxic dictionary saves over the ordinary one is its gain. The two words of a text that gain most make
its window, since one marked word may be chance. How likely a text is toxic at each gain is measured on
labelled texts that were kept aside.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import Memo, normalised_words, stable_hash

# Texts of each class to learn from, those whose ids' hashes are smallest.
TOXIC_SAMPLE, ORDINARY_SAMPLE = 1500, 4500

# A word beginning marks toxic texts if it is so many times as frequent there.
MIN_RATIO = 5
BEGINNING_BYTES = range(5, 13)
DICTIONARY_SIZE = 256

# One in so many labelled texts is kept aside to measure what a gain means.
ASIDE = 3

# Every dictionary entry and every window starts with these bytes, so that a window and the entry
# most like it are one match, which ends where they differ.
_HEAD = bytes(range(128, 144))

_MODEL = pa.schema(
    {"toxic": pa.list_(pa.binary()), "ordinary": pa.list_(pa.binary()), "scores": pa.list_(pa.float64())}
)


def _framed(text: bytes) -> list[bytes]:
    return [b" " + word + b" " for word in text.split()]


def _beginnings(text: bytes) -> set[bytes]:
    return {word[:n] for word in _framed(text) for n in BEGINNING_BYTES if n <= len(word)}


def _frequent_beginnings(texts: list[bytes]) -> Counter:
    """In how many texts each beginning occurs, for those in more than two.

    A beginning is only counted if the shorter one before it is frequent, which saves most memory.
    """
    found, shorter = Counter(), None
    for n in BEGINNING_BYTES:
        level = Counter(
            x
            for text in texts
            for x in {w[:n] for w in _framed(text) if n <= len(w) and (shorter is None or w[: n - 1] in shorter)}
        )
        shorter = {x: count for x, count in level.items() if count > 2}
        found.update(shorter)
    return found


def _cover(texts: list[set[bytes]], allowed: set[bytes]) -> list[bytes]:
    """Few beginnings that together occur in most of the texts; of equally frequent ones the longest."""
    holders: dict[bytes, set[int]] = {}
    for i, found in enumerate(texts):
        for beginning in found & allowed:
            holders.setdefault(beginning, set()).add(i)
    heap = [(-len(rows), -len(beginning), beginning) for beginning, rows in holders.items()]
    heapq.heapify(heap)
    chosen, covered = [], set()
    while heap and len(chosen) < DICTIONARY_SIZE:
        count, size, beginning = heapq.heappop(heap)
        left = len(holders[beginning] - covered)
        if left == -count:
            chosen.append(beginning)
            covered |= holders[beginning]
        elif left > 1:
            heapq.heappush(heap, (-left, size, beginning))
    return chosen


def _entries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[list[bytes], list[bytes]]:
    """The beginnings that fill the toxic and the ordinary dictionary, from the distinct words of texts."""
    n_bad = _frequent_beginnings(toxic)
    n_good = Counter(x for text in ordinary for x in _beginnings(text) if x in n_bad)
    weight = len(ordinary) / max(len(toxic), 1)
    marks = {x for x, n in n_bad.items() if n * weight >= MIN_RATIO * (n_good[x] + 0.5)}
    chosen = _cover([_beginnings(text) & marks for text in toxic], marks)
    # Ordinary beginnings that a toxic entry could be taken for would hide its gain.
    shortest = BEGINNING_BYTES[0]
    alike = {x[:shortest] for x in chosen}
    n_good = Counter(x for text in ordinary for x in {w[:shortest] for w in _framed(text)} if len(x) == shortest and x not in alike)
    return chosen, [x for x, n in n_good.most_common(DICTIONARY_SIZE) if n > 1]


def _rising_shares(gains: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """The share of toxic texts at each gain, pooled so that it never falls with the gain."""
    size = int(gains.max(initial=0)) + 1
    # Every gain starts as half a text of average toxicity, so that few texts prove little.
    average = (toxic.sum() + 0.01) / (len(toxic) + 1)
    steps = zip(np.bincount(gains[toxic], minlength=size) + average / 2, np.bincount(gains, minlength=size) + 0.5)
    pools: list[tuple[float, float, int]] = []
    for bad, total in steps:
        width = 1
        while pools and pools[-1][0] * total >= bad * pools[-1][1]:
            bad, total, width = bad + pools[-1][0], total + pools[-1][1], width + pools.pop()[2]
        pools.append((bad, total, width))
    return np.concatenate([np.full(width, bad / total) for bad, total, width in pools])


class ToxicityModel:
    """Dictionaries of both classes and the calibrated score of each gain."""

    def __init__(self, toxic: list[bytes], ordinary: list[bytes], scores: np.ndarray):
        self.entries, self.scores = (toxic, ordinary), scores
        self._load()

    @classmethod
    def learn(cls, toxic: list[bytes], ordinary: list[bytes]) -> ToxicityModel:
        """Learn from the distinct words, parted by blanks, of toxic and of ordinary texts."""
        model = cls(*_entries(*[[t for i, t in enumerate(kind) if i % ASIDE] for kind in (toxic, ordinary)]), np.zeros(1))
        aside = toxic[::ASIDE], ordinary[::ASIDE]
        gains = np.array([model.gain(text.split()) for kind in aside for text in kind], int)
        is_toxic = np.arange(len(gains)) < len(aside[0])
        model.scores = _rising_shares(gains, is_toxic)
        return model

    def _load(self) -> None:
        settings = zstandard.ZstdCompressionParameters(
            window_log=15, chain_log=15, hash_log=10, search_log=9, min_match=5, target_length=64,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        self._compress = []
        for entries in self.entries:
            content = b"".join(_HEAD + x for x in reversed(entries)) + bytes(16)
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            self._compress.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
        self._gains = Memo(self._window_gain)

    def _window_gain(self, word: bytes) -> int:
        window = _HEAD + b" " + word + b" "
        with_toxic, with_ordinary = (len(compress(window)) for compress in self._compress)
        return max(0, with_ordinary - with_toxic)

    def gain(self, words: Iterable[bytes]) -> int:
        """What the two words of a text that gain most gain together."""
        return sum(heapq.nlargest(2, map(self._gains.__getitem__, words)))

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, from 0 to 1."""
        return float(self.scores[min(self.gain(set(normalised_words(text))), len(self.scores) - 1)])

    def __reduce__(self) -> tuple:
        return ToxicityModel, (*self.entries, self.scores)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``docs(doc_id, text)`` as ``labels(doc_id, toxic)`` marks them.

    At most TOXIC_SAMPLE and ORDINARY_SAMPLE ids are used, whatever the size of the tables. One task
    learns from their words; only the finished dictionaries come to the driver. Rows without a label,
    id or text teach nothing, and texts with the same words count once. Without any toxic text every
    score is near 0.
    """
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    samples = [
        labels.where(F.col("toxic") == toxic).orderBy(order).limit(n) for toxic, n in ((1, TOXIC_SAMPLE), (0, ORDINARY_SAMPLE))
    ]

    @F.pandas_udf("binary")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: b" ".join(sorted(set(normalised_words(text)))))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = {(row["toxic"], row["words"]) for batch in batches for row in batch.to_pylist()}
        kinds = [[words for toxic, words in sorted(texts, key=_mixed) if toxic == kind] for kind in (1, 0)]
        model = ToxicityModel.learn(*kinds)
        toxic, ordinary = model.entries
        yield pa.RecordBatch.from_pydict({"toxic": [toxic], "ordinary": [ordinary], "scores": [model.scores]}, _MODEL)

    chosen = docs.select("doc_id", "text").dropna().join(F.broadcast(samples[0].union(samples[1])), "doc_id")
    words = chosen.select(F.col("toxic").cast("int").alias("toxic"), distinct_words("text").alias("words"))
    found = words.repartition(1).mapInArrow(learn, "toxic array<binary>, ordinary array<binary>, scores array<double>").collect()
    if not found:
        return ToxicityModel.learn([], [])
    return ToxicityModel([*map(bytes, found[0].toxic)], [*map(bytes, found[0].ordinary)], np.array(found[0].scores))


def _mixed(row: tuple[int, bytes]) -> int:
    """An order of labelled texts that has nothing to do with their contents."""
    return stable_hash(row[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add column ``score``; NULL and empty texts get the score of texts without any gain."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(text) for text in texts], dtype=float)

    return docs.withColumn(score, scores(F.col(text)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents whose score stays below ``limit``, unchanged."""
    return score_toxicity(docs.select(F.struct("*").alias("doc"), "text"), model).where(F.col("score") < limit).select("doc.*")


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model that never saw a fifth of them, and tell which those are."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
