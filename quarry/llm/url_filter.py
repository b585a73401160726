"""URL allow and block lists as cascades of Bloom filters.

A rule is a host and a path; it fits URLs of that host and its subdomains whose path starts with
the rule's. A URL's possible rules, its keys, are therefore few. A Bloom filter of the listed keys
errs on some keys of the corpus; a second filter holds exactly those, a third the listed keys that
the second errs on, and so on until no error is left. The filters take a few bits a rule and decide
each key of the corpus exactly, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import stored

# The site rules of the page corpus: host, path and verdict.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, url.substr(start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, path_lengths: Iterable[int]) -> Column:
    """All rules that could fit a URL, longest first: the host or a domain above it, and a path's start."""
    labels = F.split(host, r"\.", -1)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = [F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in sorted(path_lengths)]
    starts = F.array_compact(F.array(*starts)) if starts else F.array().cast("array<string>")
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))
    sized = F.transform(keys, lambda key: F.struct((-F.length(key)).alias("size"), key.alias("key")))
    return F.transform(F.array_sort(sized), lambda x: x.key)


class BloomCascade:
    """Levels of Bloom filters over 64-bit key hashes; odd levels hold listed keys, even ones errors."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, int]] = []

    @staticmethod
    def places(hashes: np.ndarray, level: int, n_hashes: int, n_words: int) -> np.ndarray:
        """The bits of each key in one level, as an array of (keys, hashes)."""
        seeds = np.arange(1, n_hashes + 1, dtype=np.uint64) + np.uint64(64 * level)
        x = hashes.astype(np.uint64)[:, None] ^ (seeds * np.uint64(0x9E3779B97F4A7C15))
        for shift in (30, 27):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
        return (x ^ (x >> np.uint64(31))) % np.uint64(64 * n_words)

    def passes(self, hashes: np.ndarray, level: int) -> np.ndarray:
        words, n_hashes = self.levels[level]
        places = self.places(hashes, level, n_hashes, len(words))
        return ((words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(axis=1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Which keys are listed: those that pass an odd number of levels in a row."""
        listed, left = np.zeros(len(hashes), bool), np.arange(len(hashes))
        for level in range(len(self.levels)):
            left = left[self.passes(hashes[left], level)]
            listed[left] = level % 2 == 0
        return listed

    def add_level(self, held: DataFrame, n_held: int, error_rate: float) -> None:
        """Build the next level on Spark from a column ``hash``; only its finished bits come here."""
        level, n_hashes = len(self.levels), max(1, round(-math.log2(error_rate)))
        n_words = max(1, math.ceil(n_held * n_hashes / math.log(2) / 64))

        @F.pandas_udf("array<long>")
        def places(hashes: pd.Series) -> pd.Series:
            found = self.places(hashes.to_numpy().astype(np.int64), level, n_hashes, n_words)
            return pd.Series(list(found.astype(np.int64)), dtype=object)

        bits = held.select(F.explode(places("hash")).alias("bit")).select(
            F.shiftright("bit", 6).alias("word"), F.expr("shiftleft(1L, cast(bit & 63 as int))").alias("mask")
        )
        words = np.zeros(n_words, np.uint64)
        for row in bits.groupBy("word").agg(F.bit_or("mask").alias("mask")).toLocalIterator():
            words[row.word] = np.array(row["mask"], np.int64).astype(np.uint64)
        self.levels.append((words, n_hashes))


def build_cascade(listed: DataFrame, universe: DataFrame) -> BloomCascade:
    """A cascade exact on the listed keys and on all of ``universe``; both have one column ``hash``."""
    cascade = BloomCascade()
    held = stored(listed.distinct(), "listed")
    others = universe.join(held, "hash", "left_anti")
    n_held, n_others = held.count(), others.count()
    # The first level errs on fewer keys than are listed, so that no level grows with the corpus.
    error_rate = min(0.5, n_held / (math.sqrt(2) * max(n_others, 1)))
    while n_held:
        cascade.add_level(held, n_held, error_rate)
        errors = stored(others.where(_passes_last(cascade)("hash")), "errors")
        held, others, n_held, error_rate = errors, held, errors.count(), 0.5
    return cascade


def _passes_last(cascade: BloomCascade):
    @F.pandas_udf("boolean")
    def passes(hashes: pd.Series) -> pd.Series:
        return pd.Series(cascade.passes(hashes.to_numpy().astype(np.int64), len(cascade.levels) - 1))

    return passes


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the longest that fits, else NULL) and ``verdict``.

    ``rules`` has the columns host, path and verdict (allow or block); a rule listed with both
    allows. A URL that no rule fits gets the default verdict, as do NULL URLs and those without
    ``://``. Keys are told apart by 64-bit hashes. Existing columns of the new names are replaced.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("n"), "verdict").dropna()
    lengths = [r.n for r in rules.select("n").distinct().collect()]  # at most one for each length of a path
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    keys = pages.select(F.explode(rule_keys(F.col("host"), F.col("path"), lengths)).alias("key"))
    universe = stored(keys.select(F.xxhash64("key").alias("hash")).distinct(), "url_keys")
    cascades = {
        verdict: build_cascade(rules.where(F.col("verdict") == verdict).select(F.xxhash64("key").alias("hash")), universe)
        for verdict in ("allow", "block")
    }
    sent = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("place int, verdict string")
    def longest_listed(hashes: pd.Series) -> pd.DataFrame:
        sizes = hashes.map(len).to_numpy(int)
        flat = np.concatenate([*hashes, np.empty(0, np.int64)]).astype(np.int64)
        row = np.repeat(np.arange(len(hashes)), sizes)
        place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        found = pd.DataFrame({"place": [None] * len(hashes), "verdict": [None] * len(hashes)}, dtype=object)
        listed = {verdict: cascade.contains(flat) for verdict, cascade in sent.value.items()}
        hits = np.flatnonzero(listed["allow"] | listed["block"])
        first = hits[np.unique(row[hits], return_index=True)[1]]
        found.loc[row[first], "place"] = place[first]
        found.loc[row[first], "verdict"] = np.where(listed["allow"][first], "allow", "block")
        return found

    judged = pages.withColumn("rule", rule_keys(F.col("host"), F.col("path"), lengths))
    judged = judged.withColumn("verdict", longest_listed(F.transform("rule", lambda key: F.xxhash64(key))))
    return judged.withColumns(
        {"rule": F.get("rule", F.col("verdict.place")), "verdict": F.coalesce("verdict.verdict", F.lit(default))}
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the site rules."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
