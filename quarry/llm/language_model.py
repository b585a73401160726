"""Scores of texts by a log-bilinear language model.

The model predicts each token from the two before it. Frequent words are symbols of their own;
all others share symbols by their endings. A symbol's probability comes from a log-bilinear model:
a softmax over the products of symbol vectors and a prediction made from the context's vectors. A
word's share of its symbol comes from a second softmax, over all words of the symbol: each word of
the corpus has a vector of its own, which meets that of the symbol before it. The symbols' vectors are trained by
noise-contrastive estimation, on every partition at once, and averaged. As contexts are pairs of
few symbols, one batch of matrix products gives the exact normalising sums of all contexts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text import coded_words, portions, stable_hash, stored

# Words with a symbol of their own, and symbols that the others share by their last letters.
OWN_SYMBOLS, SHARED_SYMBOLS = 447, 64
END = OWN_SYMBOLS + SHARED_SYMBOLS
SYMBOLS = END + 1

# The counts of at most so many frequent words are sent to every task (some 10 MB); the others are
# joined. The number changes the work, not the results.
SENT_WORDS = 200_000

# Pull of a word's vector towards zero, in occurrences: words seen a few times stay near their counts.
PRIOR = 20.0

DIMENSIONS, NOISE, BATCH, RATE = 16, 64, 2048, 0.02

# Bytes of text whose words are counted together: the more, the fewer rows are shuffled.
COUNTED = 16_000_000
_END_HASH = 0


def _word_keys(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each word's 64-bit hash and its shared symbol, given by its last letters."""
    hashes = np.fromiter(map(stable_hash, words), np.uint64, len(words)).view(np.int64)
    endings = pc.utf8_slice_codeunits(pa.array(words, pa.binary()).cast(pa.string()), -3).dictionary_encode()
    shared = [OWN_SYMBOLS + stable_hash(ending.encode()) % SHARED_SYMBOLS for ending in endings.dictionary.to_pylist()]
    return hashes, np.array(shared, np.int64)[endings.indices.to_numpy()]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(hash, shared, n): how often each word occurs; the end of a text has the hash 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, COUNTED):
            words, places, _ = coded_words(batch.column(0))
            hashes, shared = _word_keys(words)
            n = np.bincount(places, minlength=len(words))
            columns = [np.append(hashes, _END_HASH), np.append(shared, END), np.append(n, len(batch))]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["hash", "shared", "n"])

    return docs.select(text).mapInArrow(count, "hash long, shared long, n long").groupBy("hash", "shared").agg(F.sum("n").alias("n"))


class BilinearModel:
    """Symbol vectors, one weight vector for each place in the context, and symbol biases."""

    def __init__(self, symbol_counts: np.ndarray):
        rng = np.random.default_rng(3)
        self.noise = (symbol_counts + 1) / (symbol_counts + 1).sum()
        self.context = [rng.normal(0, 0.1, (SYMBOLS, DIMENSIONS)).astype(np.float32) for _ in range(2)]
        self.target = rng.normal(0, 0.1, (SYMBOLS, DIMENSIONS)).astype(np.float32)
        self.bias = np.log(self.noise).astype(np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [*self.context, self.target, self.bias]

    @np.errstate(over="ignore")
    def train(self, symbols: np.ndarray) -> None:
        """One pass of noise-contrastive estimation over a stream of symbols."""
        rng = np.random.default_rng(5)
        sums = [np.full(p.shape, 1e-2, np.float32) for p in self.parameters()]
        log_noise = np.log(self.noise * NOISE).astype(np.float32)
        cumulative = np.cumsum(self.noise) / np.cumsum(self.noise)[-1]
        for start in range(2, len(symbols), BATCH):
            end = min(start + BATCH, len(symbols))
            before, last, word = symbols[start - 2 : end - 2], symbols[start - 1 : end - 1], symbols[start:end]
            cells = _cells(symbols[start - 2 : end])
            predicted = self.context[0].take(before, axis=0) + self.context[1].take(last, axis=0)
            drawn = cumulative.searchsorted(rng.random(NOISE), side="right")
            targets, noise_targets = self.target.take(word, axis=0), self.target[drawn]
            score = np.einsum("ij,ij->i", predicted, targets) + (self.bias - log_noise)[word]
            wrong = 1 / (1 + np.exp(score))  # how far a real word is from being told from noise
            taken = predicted @ -noise_targets.T  # in place from here on, as it is the largest array
            taken -= (self.bias - log_noise)[drawn]
            np.exp(taken, out=taken)
            taken += 1
            np.divide(-1, taken, out=taken)
            for_context = wrong[:, None] * targets + taken @ noise_targets
            gradients = [
                _sum_rows(cells[:-2], for_context),
                _sum_rows(cells[1:-1], for_context),
                _sum_rows(cells[2:], wrong[:, None] * predicted) + _sum_rows(_cells(drawn), taken.T @ predicted),
                np.bincount(word, wrong, SYMBOLS) + np.bincount(drawn, np.ones(len(word), np.float32) @ taken, SYMBOLS),
            ]
            for parameter, total, gradient in zip(self.parameters(), sums, gradients):
                gradient = gradient / len(word) ** 0.5
                total += gradient**2
                parameter += (RATE * gradient / np.sqrt(total)).astype(np.float32)

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of (earlier, word) and (last, word), and the log sum over words for each context."""
        earlier = self.context[0] @ self.target.T
        last = self.context[1] @ self.target.T + self.bias
        sums = np.empty((SYMBOLS, SYMBOLS), np.float32)
        exp_last = np.exp(last.astype(np.float64))
        for start in range(0, SYMBOLS, 64):
            sums[start : start + 64] = np.log(np.exp(earlier[start : start + 64].astype(np.float64)) @ exp_last.T)
        return earlier, last, sums


def _cells(symbols: np.ndarray) -> np.ndarray:
    """Where the components of each symbol's vector stand in a flat table of vectors."""
    return symbols[:, None] * DIMENSIONS + np.arange(DIMENSIONS)


def _sum_rows(cells: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows summed by symbol, given by the cells of the symbols."""
    return np.bincount(cells.ravel(), rows.ravel(), SYMBOLS * DIMENSIONS).reshape(SYMBOLS, DIMENSIONS).astype(np.float32)


def _level(n: str) -> Column:
    """Words of about one frequency, eight levels for each doubling."""
    return F.floor(F.log2(n) * 8)


class Vocabulary:
    """Counts of frequent words and of symbols, as every task needs them."""

    def __init__(self, own: list, frequent: pa.Table, end_count: int, totals: list, level: float):
        # Sorted hashes, to be searched; the -1 at the end is what a word without a place gets.
        hashes, n = np.array([r.hash for r in own], np.int64), np.array([r.n for r in own], np.int64)
        self.own, self.own_symbols = np.sort(hashes), np.append(np.argsort(hashes), -1)
        self.hashes, first = np.unique(np.concatenate([hashes, frequent["hash"].to_numpy()]), return_index=True)
        self.counts = np.append(np.concatenate([n, frequent["n"].to_numpy()])[first], -1)
        self.end_count, self.level = end_count, level
        shared = {r.shared: r for r in totals}
        self.tokens = sum(r.n for r in totals)
        self.words = sum(r.words for r in totals)
        self.symbol_counts = np.zeros(SYMBOLS)
        once = np.zeros(SYMBOLS)
        for symbol, row in shared.items():
            self.symbol_counts[symbol], once[symbol] = row.n, row.once
        for symbol, row in enumerate(own):
            self.symbol_counts[symbol] = row.n
            self.symbol_counts[row.shared] -= row.n
            once[row.shared] -= row.n == 1
        # New words of a symbol are as likely as those seen once.
        self.unseen = once + 0.5
        self.base_total = math.log10(self.tokens + 0.1 * (self.words + 1))

    def tokens_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct tokens' hashes, symbols and counts; each token's place there; each text's first token.

        Tokens are the words of all texts in order, with an end after each text. A count that is not
        at hand is -1.
        """
        words, places, lengths = coded_words(texts)
        hashes, shared = _word_keys(words)
        own = self.own_symbols[_places(self.own, hashes)]
        symbols = np.append(np.where(own < 0, shared, own), END)
        counts = np.append(self.counts[_places(self.hashes, hashes)], self.end_count)
        ends = np.cumsum(lengths, dtype=np.int64)
        starts = ends - lengths + np.arange(len(lengths))
        return np.append(hashes, _END_HASH), symbols, counts, np.insert(places, ends, len(words)), starts


def _places(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where numbers stand among sorted keys, or -1."""
    if not len(keys):
        return np.full(len(asked), -1)
    places = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[places] == asked, places, -1)


def _vocabulary(counts: DataFrame) -> Vocabulary:
    words = counts.where(F.col("hash") != _END_HASH)
    own = words.orderBy(F.desc("n"), "hash").limit(OWN_SYMBOLS).collect()
    # Whole levels are sent, from the most frequent words down, so no task has to sort its words.
    level, sent = math.inf, 0
    for row in sorted(words.groupBy(_level("n").alias("level")).count().collect(), reverse=True):
        sent += row["count"]
        if sent > SENT_WORDS:
            break
        level = row.level
    frequent = words.where(_level("n") >= F.lit(level)).select("hash", "n").toArrow()
    once = F.sum((F.col("n") == 1).cast("long"))
    totals = counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count("*").alias("words"), once.alias("once")).collect()
    end_count = sum(row.n for row in totals if row.shared == END)
    return Vocabulary(own, frequent, end_count, totals, level)  # totals: a row for each shared symbol


def train_model(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> tuple[BilinearModel, np.ndarray]:
    """Train on all documents: each partition makes one pass, and the models are averaged by size.

    Also returns how often each shared symbol occurs after each symbol.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, size, pairs = BilinearModel(sent.value.symbol_counts), 0, np.zeros(SYMBOLS * SYMBOLS)
        for batch in portions(batches):
            _, symbols, _, places, starts = sent.value.tokens_of(batch.column(0))
            # Ends stand twice, so that no context reaches back over an end.
            stream = np.concatenate(([END], np.insert(symbols[places], starts, END), [END]))
            model.train(stream)
            pairs += np.bincount(stream[1:] * SYMBOLS + stream[:-1], minlength=len(pairs))
            size += len(stream)
        if size:
            weighted = np.concatenate([p.ravel() for p in model.parameters()]).astype(np.float64) * size
            sums = np.append(weighted, pairs[OWN_SYMBOLS * SYMBOLS : END * SYMBOLS])
            yield pa.RecordBatch.from_pydict({"size": [size], "sums": [sums.tobytes()]})

    fitted = docs.select(text).mapInArrow(fit, "size long, sums binary").rdd
    parts = fitted.map(lambda row: (row["size"], np.frombuffer(row["sums"])))
    model, contexts = BilinearModel(vocabulary.symbol_counts), np.zeros((SHARED_SYMBOLS, SYMBOLS))
    size, sums = parts.treeAggregate((0, 0.0), _add, _add) if parts.getNumPartitions() else (0, 0.0)
    if size:
        contexts = sums[-contexts.size :].reshape(contexts.shape)
        values, at = sums / size, 0
        for parameter in model.parameters():
            parameter[...] = values[at : at + parameter.size].reshape(parameter.shape)
            at += parameter.size
    return model, contexts


def _add(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


class WordModel:
    """Chances of the words within each shared symbol, given the symbol before them.

    A word's weight is its count times the exponential of its vector's product with the context's.
    Given the context vectors, the noise-contrastive objective falls apart into one for each word,
    so that words are fitted independently, from their counts by context and without drawing noise.
    """

    def __init__(self, model: BilinearModel, contexts: np.ndarray, unseen: np.ndarray):
        self.contexts = contexts  # occurrences of each shared symbol after each symbol
        plain = np.column_stack([np.ones(SYMBOLS), model.context[1]])
        self.features = np.empty((SHARED_SYMBOLS, *plain.shape), np.float32)
        for symbol, n in enumerate(contexts):
            # Uncorrelated features of unit size, with which few steps fit a word.
            spread = (plain * n[:, None]).T @ plain / max(n.sum(), 1) + 1e-3 * np.eye(plain.shape[1])
            self.features[symbol] = np.linalg.solve(np.linalg.cholesky(spread), plain.T).T
        self.sums = np.repeat(unseen[OWN_SYMBOLS:END, None], SYMBOLS, axis=1)
        # Most words occur once: their vectors depend on the symbol before them only.
        self.once = np.zeros((SHARED_SYMBOLS, SYMBOLS, plain.shape[1]), np.float32)
        for symbol in np.flatnonzero(contexts.sum(axis=1)):
            self.once[symbol] = self.fit(symbol, np.eye(SYMBOLS, dtype=np.float32))

    def fit(self, symbol: int, seen: np.ndarray) -> np.ndarray:
        """Vectors of words of a shared symbol from their counts after each symbol."""
        features, n = self.features[symbol], seen.sum(axis=1, keepdims=True)
        both = seen / NOISE + n * (self.contexts[symbol] / self.contexts[symbol].sum()).astype(np.float32)  # with noise
        vectors, seen_features = np.zeros((len(seen), features.shape[1]), np.float32), seen @ features
        for _ in range(8):
            real = np.clip(vectors @ -features.T, -30, 30)  # in place from here on, as it is large
            np.exp(real, out=real)
            real += 1 / NOISE
            np.divide(both, real, out=real)
            gradient = seen_features - real @ features - PRIOR * vectors
            vectors += 0.7 * gradient / (n * (NOISE / (NOISE + 1)) + PRIOR)
        return vectors

    def log_weights(self, vectors: np.ndarray, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's weight in its context, without its count."""
        features = self.features.reshape(-1, DIMENSIONS + 1).take((symbols - OWN_SYMBOLS) * SYMBOLS + last, axis=0)
        return np.clip(np.einsum("ij,ij->i", vectors, features), -30, 30)


def _whole_words(batches: Iterator[pa.RecordBatch], rows: int = 50_000) -> Iterator[pa.RecordBatch]:
    """Batches sorted by hash, joined to at least ``rows`` rows and cut so that all rows of a word are in one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            whole = _joined(held)
            hashes = whole.column(0).to_numpy()
            cut = int(np.searchsorted(hashes, hashes[-1]))
            if cut:
                yield whole.slice(0, cut)
            held = [whole.slice(cut)]
    if any(map(len, held)):
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def fit_words(docs: DataFrame, vocabulary: Vocabulary, model: BilinearModel, contexts: np.ndarray) -> tuple[DataFrame, WordModel]:
    """(hash, shared, n, vector) of every word of a shared symbol, and the model they belong to."""
    context = docs.sparkSession.sparkContext
    sent = context.broadcast(vocabulary)
    words = WordModel(model, contexts, vocabulary.unseen)
    sent_words = context.broadcast(words)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each word, with its counts after each symbol: n * SYMBOLS + symbol."""
        for batch in portions(batches, COUNTED):
            hashes, symbols, _, places, _ = sent.value.tokens_of(batch.column(0))
            of_token = symbols[places]
            shared = (of_token >= OWN_SYMBOLS) & (of_token < END)
            met = places[shared] * SYMBOLS + np.append(END, of_token)[:-1][shared]
            met, n = np.unique(met, return_counts=True)
            word, last = np.divmod(met, SYMBOLS)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            seen = pa.ListArray.from_arrays(np.append(starts, len(word)).astype(np.int32), n * SYMBOLS + last)
            columns = [pa.array(hashes[word[starts]]), pa.array(symbols[word[starts]]), seen]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "shared", "seen"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_words(batches):
            hashes, symbols, lists = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            is_first = np.append(True, hashes[1:] != hashes[:-1])
            word = np.repeat(np.cumsum(is_first) - 1, lists.value_lengths().to_numpy())
            times, last = np.divmod(lists.flatten().to_numpy(), SYMBOLS)
            hashes, symbols, n = hashes[is_first], symbols[is_first], np.bincount(word, times).astype(np.int64)
            sizes = np.bincount(word)
            starts = np.cumsum(sizes) - sizes
            vectors = sent_words.value.once[symbols - OWN_SYMBOLS, last[starts]]
            for symbol in np.unique(symbols[n > 1]):
                of_symbol = np.flatnonzero((symbols == symbol) & (n > 1))
                for own in np.split(of_symbol, range(256, len(of_symbol), 256)):  # tables that fit a core's cache
                    row = np.repeat(np.arange(len(own)), sizes[own])
                    met = np.arange(len(row)) + np.repeat(starts[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own])
                    counts = np.bincount(row * SYMBOLS + last[met], times[met], len(own) * SYMBOLS)
                    counts = counts.reshape(-1, SYMBOLS).astype(np.float32)
                    vectors[own] = sent_words.value.fit(symbol - OWN_SYMBOLS, counts)
            packed = pa.array([v.tobytes() for v in vectors], pa.binary())
            columns = [pa.array(hashes), pa.array(symbols), pa.array(n), packed]
            yield pa.RecordBatch.from_arrays(columns, ["hash", "shared", "n", "vector"])

    seen = docs.select("text").mapInArrow(pairs, "hash long, shared long, seen array<long>")
    by_word = seen.repartition("hash").sortWithinPartitions("hash")
    fitted = stored(by_word.mapInArrow(fit, "hash long, shared long, n long, vector binary"), "word_vectors")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((SHARED_SYMBOLS, SYMBOLS))
        for batch in batches:
            symbols, n = batch.column(0).to_numpy() - OWN_SYMBOLS, batch.column(1).to_numpy()
            vectors = _unpacked(batch.column(2).to_pylist())
            for symbol in np.unique(symbols):
                own = symbols == symbol
                weights = np.exp(np.clip(vectors[own] @ sent_words.value.features[symbol].T, -30, 30))
                sums[symbol] += n[own] @ weights
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    parts = fitted.select("shared", "n", "vector").mapInArrow(add_up, "sums binary").rdd.map(lambda row: np.frombuffer(row["sums"]))
    if parts.getNumPartitions():
        words.sums = words.sums + np.reshape(parts.treeAggregate(np.zeros(words.sums.size), np.add, np.add), words.sums.shape)
    return fitted, words


def _unpacked(vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float32).reshape(-1, DIMENSIONS + 1)


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score all documents by a model of those for which ``training`` is true.

    Returns the id, ``held_out``, ``n_tokens`` (words and an end), ``n_known``, ``train_tokens``,
    ``base_score``, the log10 probability by smoothed word counts, and ``score``, that by the model.
    NULL and empty texts are an end only. Words unseen in training are one event for each symbol, as
    they are one event in the base. Every row is scored by itself, also where ids repeat.
    """
    docs = docs.select(F.col(text).alias("text"), F.col(doc_id).alias("doc_id"), F.coalesce(training, F.lit(True)).alias("training"))
    learn = docs.where("training")
    counts = stored(count_words(learn), "word_counts")
    vocabulary = _vocabulary(counts)
    model, contexts = train_model(learn, vocabulary)
    fitted, words = fit_words(learn, vocabulary, model, contexts)
    # Vectors of all words whose counts are at hand, by hash.
    frequent = fitted.where(_level("n") >= F.lit(vocabulary.level)).select("hash", "vector").toArrow().sort_by("hash")
    at_hand = frequent["hash"].to_numpy(), _unpacked(frequent["vector"].to_pylist())
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, model.tables(), words, at_hand))
    schema = (
        "doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double, "
        "rare array<struct<hash:long,last:long,shared:long,unseen:double>>"
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, (earlier, last, sums), words, (word_hashes, vectors) = sent.value
        log_sums = np.log10(words.sums)
        log_unseen = np.log10(vocabulary.unseen)
        for batch in portions(batches):
            hashes, symbols, n, places, starts = vocabulary.tokens_of(batch.column(0))
            found, log_n = np.searchsorted(word_hashes, hashes), np.log10(np.maximum(n, 1))
            base = np.where(n < 0, 0, np.log10(np.maximum(n, 0) + 0.1)) - vocabulary.base_total
            base, symbols, n = base[places], symbols[places], n[places]
            middle = np.append(END, symbols)[:-1]
            before = np.append(END, middle)[:-1]
            before[starts] = END
            total = earlier.take(before * SYMBOLS + symbols) + last.take(middle * SYMBOLS + symbols)
            total -= sums.take(before * SYMBOLS + middle)
            total = (total / math.log(10)).astype(np.float64)
            # A word's share of its symbol; own symbols hold one word.
            shared = np.flatnonzero((symbols >= OWN_SYMBOLS) & (symbols < END))
            total[shared] -= log_sums.take((symbols[shared] - OWN_SYMBOLS) * SYMBOLS + middle[shared])
            near = shared[n[shared] > 0]
            weights = words.log_weights(vectors.take(found[places[near]], axis=0), symbols[near], middle[near])
            total[near] += log_n[places[near]] + weights / math.log(10)
            rare = np.flatnonzero(n < 0)
            far = [hashes[places[rare]], middle[rare], symbols[rare], log_unseen[symbols[rare]]]
            far = pa.StructArray.from_arrays([*map(pa.array, far)], ["hash", "last", "shared", "unseen"])
            offsets = np.append(0, np.cumsum(np.add.reduceat(n < 0, starts, dtype=np.int32)))
            sizes = np.diff(np.append(starts, len(places)))
            columns = [sizes, np.add.reduceat(n > 0, starts, dtype=np.int64), np.add.reduceat(base, starts), np.add.reduceat(total, starts)]
            arrays = [batch.column(1), batch.column(2), *map(pa.array, columns), pa.ListArray.from_arrays(offsets.astype(np.int32), far)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "training", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = docs.select("text", "doc_id", "training").mapInArrow(score, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    # The words whose counts were not at hand: one row for each of their occurrences.
    @F.pandas_udf("double")
    def log_weight(vector: pd.Series, shared: pd.Series, last: pd.Series) -> pd.Series:
        result, known = np.zeros(len(vector)), vector.notna().to_numpy()
        found = _unpacked(vector[known].tolist())
        result[known] = sent.value[2].log_weights(found, shared[known].to_numpy(), last[known].to_numpy()) / math.log(10)
        return pd.Series(result)

    rare = scored.select("row", F.inline("rare")).join(fitted.select("hash", "n", "vector"), "hash", "left")
    rare = rare.withColumn("weight", log_weight("vector", "shared", "last"))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("base"),
        F.sum(F.coalesce(F.log10("n") + F.col("weight"), "unseen")).alias("total"),
    )
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("total", zero)).alias("score"),
    )


def language_model_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model that learned from nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0)
