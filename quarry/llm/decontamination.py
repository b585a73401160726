"""Benchmark decontamination with a suffix automaton over the test items.

All items' normalised words go into one generalised suffix automaton. A document's words are
streamed through it; after each word the automaton knows the longest run of words ending there
that also occurs in an item. Runs as long as a window (13 words, or a whole shorter item) are
hits. Only words in chains of item word pairs can reach that length, so the others are skipped
with two array look-ups.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.llm.text import WORD_BYTES, normalised_words

WINDOW = 13

# A document is contaminated when at least this share of its words is hit.
COVERAGE = 0.05

# One automaton holds the items of about so many bytes (some 100 MB of memory); more take more passes.
BLOCK_BYTES = 1_000_000


class ItemAutomaton:
    """Generalised suffix automaton of word sequences that reports windows of its items."""

    def __init__(self, items: Iterable[tuple[int, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        sequences = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items if words]
        for _, words in sequences:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.items: dict[int, set[int]] = {}
        for item, words in sequences:
            self._mark(item, words)
        self.shortest = min((min(len(words), window) for _, words in sequences), default=window)
        pairs = {a * len(self.ids) + b for _, words in sequences for a, b in zip(words, words[1:])}
        self.pairs = np.array([*sorted(pairs), 1 << 62], np.int64)

    def _extend(self, last: int, word: int) -> int:
        """Append a word to the sequence that ends in state ``last``; return its new state."""
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        state = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[state] = known if exact else self._split(last, word, known)
        else:
            self.link[state] = 0
        return state

    def _split(self, last: int, word: int, known: int) -> int:
        """Give the shorter runs of state ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[last] + 1)
        self.link[copy], self.link[known] = self.link[known], copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, following: dict[int, int], length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _mark(self, item: int, words: list[int]) -> None:
        """Note the item at the state of each of its windows."""
        size = min(len(words), self.window)
        for end, state, length in self._stream(words):
            if end + 1 >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                self.items.setdefault((state, size), set()).add(item)

    def _stream(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """For each word: its position, the state and the length of the longest run ending there."""
        state = length = 0
        for position, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield position, state, length

    def _windows_at(self, state: int, length: int) -> tuple[int, set[int]]:
        """Longest window that ends in a run of this length, and the items of all such windows."""
        longest, found = 0, set()
        while length >= self.shortest:
            for size in range(max(self.shortest, self.length[self.link[state]] + 1), min(length, self.window) + 1):
                if items := self.items.get((state, size)):
                    longest = max(longest, size)
                    found |= items
            state = self.link[state]
            length = self.length[state]
        return longest, found

    def hits(self, words: list[bytes]) -> tuple[np.ndarray, set[int]]:
        """Which words lie in an occurrence of a window, and the items whose windows occur."""
        hit = np.zeros(len(words), bool)
        found: set[int] = set()
        ids = np.fromiter(map(self.ids.get, words, repeat(-1)), np.int64, len(words))
        for start, end in self._candidates(ids):
            for position, state, length in self._stream(ids[start:end].tolist()):
                if length >= self.shortest:
                    size, items = self._windows_at(state, length)
                    if size:
                        hit[start + position + 1 - size : start + position + 1] = True
                        found |= items
        return hit, found

    def _candidates(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of words, each pair of neighbours known, that are long enough for a window."""
        keys = np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * len(self.ids) + ids[1:], -1)
        joined = np.append(False, self._is_pair(keys))[: len(ids)]
        starts = np.flatnonzero(~joined)
        ends = np.append(starts[1:], len(ids))
        for i in np.flatnonzero((ends - starts >= self.shortest) & (ids[starts] >= 0)):
            yield int(starts[i]), int(ends[i])

    def _is_pair(self, keys: np.ndarray) -> np.ndarray:
        """Which keys stand for two words that follow each other in an item."""
        return self.pairs[np.searchsorted(self.pairs, keys)] == keys


_built: dict[int, ItemAutomaton] = {}


def _automaton(block) -> ItemAutomaton:
    """The automaton of a broadcast block of items, built once in each worker process."""
    key, items = block.value
    if key not in _built:
        _built.clear()
        _built[key] = ItemAutomaton((item, normalised_words(text)) for item, text in items)
    return _built[key]


def _blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str]]]:
    """The items with text in blocks of bounded size, read one partition at a time; one block at least."""
    block, size, full = [], 0, 0
    for item, words in items.select(F.col(item_id).cast("string"), text).dropna(subset=[text]).toLocalIterator():
        block.append((item, words))
        size += len(words)
        if size >= BLOCK_BYTES:
            yield block
            block, size, full = [], 0, full + 1
    if block or not full:
        yield block


def mark_contamination(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Add column ``contamination``: what a document's words share with the test items.

    Its fields: ``n_words``; ``n_hit``, the words that lie in an occurrence of a window; ``hit``, one
    bit for each word; ``items``, the ids of the items whose windows occur, sorted as strings. A
    window is 13 consecutive words of an item, or a shorter item whole. NULL and empty texts have no
    words, and items without words match nothing. An item without an id can hit words but is not
    listed. Repeated rows are marked alike. The items are sent to every task in blocks of bounded
    size, so any number of them can be used.
    """
    marked = docs.withColumn("contamination", F.lit(None).cast(f"struct<{_FIELDS}>"))
    for block in _blocks(items, item_id, item_text):
        sent = docs.sparkSession.sparkContext.broadcast((hash(tuple(block)), block))
        marked = marked.withColumn("contamination", _marker(sent)(text, "contamination"))
    return marked


_FIELDS = "n_words long, n_hit long, hit binary, items array<string>"


def _marker(block):
    @F.pandas_udf(_FIELDS)
    def mark(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
        automaton, rows = _automaton(block), []
        for text, old_hit, old_items in zip(texts, before["hit"], before["items"]):
            hit, found = automaton.hits(normalised_words(text))
            if old_hit is not None:
                hit |= np.unpackbits(np.frombuffer(old_hit, np.uint8), count=len(hit)).astype(bool)
                found |= set(old_items)
            rows.append((len(hit), hit.sum(), np.packbits(hit).tobytes(), sorted(x for x in found if x is not None)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "hit", "items"])

    return mark


def is_contaminated(coverage: float = COVERAGE) -> Column:
    """Whether hit words make up at least ``coverage`` of a marked document."""
    found = F.col("contamination")
    return (found.n_hit > 0) & (found.n_hit >= found.n_words * F.lit(str(coverage)).cast("decimal(9,6)"))


@F.pandas_udf(StringType())
def cut_hits(texts: pd.Series, found: pd.DataFrame) -> pd.Series:
    """The text of marked documents without the words that are hit, for keeping their remainder."""

    def cut(text: str | None, hit: bytes) -> str | None:
        if not text or not any(hit):
            return text
        data, kept, end = text.encode(), [], 0
        words = re.finditer(rb"[^ ]+", data.translate(WORD_BYTES))
        for word, gone in zip(words, np.unpackbits(np.frombuffer(hit, np.uint8))):
            if gone:
                kept.append(data[end : word.start()])
                end = word.end()
        return b"".join([*kept, data[end:]]).decode()

    return pd.Series(map(cut, texts, found["hit"]), dtype=object)


def remove_contaminated(docs: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents, unchanged, whose hit words stay below ``coverage``."""
    marked = mark_contamination(docs.select(F.struct("*").alias("doc"), "text"), items)
    return marked.where(~is_contaminated(coverage)).select("doc.*")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark items, with a digest of the items' ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    marked = mark_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return marked.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "contamination.items"), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
