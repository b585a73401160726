import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import language_model
from quarry.llm.language_model import END, OWN_SYMBOLS, SYMBOLS, BilinearModel, language_model_report, score_texts
from quarry.llm.text import coded_words, lower_words, portions
from tests.conftest import data_dir


def check_base(found, rows, is_training):
    """Compare counts and base scores with a plain count of all training words."""
    words = {doc: [*(text or "").lower().split(), None] for doc, text in rows}
    counts = Counter(w for doc, found_words in words.items() if is_training(doc) for w in found_words)
    total = counts.total()
    for r in found:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (not is_training(r.doc_id), len(own), total)
        assert r.n_known == sum(counts[w] > 0 for w in own)
        assert math.isclose(r.base_score, base, abs_tol=1e-6) and r.score < 0


def test_scores_and_base(spark, texts, monkeypatch):
    rows = [(i, f"The cat {'sat on' if i % 2 else 'ran to'} mat{i % 7} Number{i} ") for i in range(300)]
    rows += [(300, None), (301, ""), (303, "the " * 30_000)]
    for sent in (200_000, 5):  # with all counts at hand, and with most of them joined
        monkeypatch.setattr(language_model, "SENT_WORDS", sent)
        found = score_texts(texts(rows), F.col("doc_id") % 10 != 3).collect()
        assert len(found) == len(rows)
        check_base(found, rows, lambda doc: doc % 10 != 3)


def test_scores_do_not_depend_on_what_is_sent(spark, texts, monkeypatch):
    """The end of a text is rarer than most words here, as in few and long documents."""
    rows = [(i, " ".join(f"word{j % (7 + i)}" for j in range(40))) for i in range(3)]
    scores = []
    for sent in (200_000, 5, 0):
        monkeypatch.setattr(language_model, "SENT_WORDS", sent)
        found = score_texts(texts(rows), F.col("doc_id") != 2).collect()
        check_base(found, rows, lambda doc: doc != 2)
        scores.append(sorted((r.doc_id, round(r.score, 3)) for r in found))
    assert scores[0] == scores[1] == scores[2]


def test_python_meets_each_distinct_word_once():
    values = ["The cat\tthe  CAT \n", None, "", " \x0b\x0c\r ", "\x1cÄ\u00a0b\x85 the\x00", "cat"]
    words, places, lengths = coded_words(pa.array(values, pa.string()))
    assert len(words) == len(set(words))
    assert [words[i] for i in places] == [word for value in values for word in lower_words(value)]
    assert lengths.tolist() == [len(lower_words(value)) for value in values]
    table = pa.RecordBatch.from_pydict({"text": pa.array(values, pa.string())})
    assert [v for part in portions(iter([table]), 5) for v in part.column(0).to_pylist()] == values


def test_empty_tables(spark, texts):
    assert score_texts(texts([]), F.lit(True)).count() == 0
    found = score_texts(texts([(1, "only held out")]), F.lit(False)).first()
    assert (found.train_tokens, found.n_known, found.n_tokens) == (0, 0, 4)


def test_context_probabilities_sum_to_one():
    model = BilinearModel(np.arange(SYMBOLS))
    model.train(np.random.default_rng(1).integers(0, SYMBOLS, 20_000))
    earlier, last, sums = model.tables()
    for a, b in ((0, 0), (5, 99), (SYMBOLS - 1, 3)):
        assert math.isclose(np.exp(earlier[a] + last[b] - sums[a, b]).sum(), 1, rel_tol=1e-4)


def test_words_are_fitted_from_one_row_a_word_and_partition(spark, texts):
    """Training counts the contexts of symbols, so the words' own counts are shuffled once and never stored."""
    common = " ".join(f"common{i}" for i in range(OWN_SYMBOLS))
    rows = [(i, f"{common} {common} rare{i % 7} other{i % 3} once{i}") for i in range(40)]
    plain = Counter(word for _, text in rows for word in text.split() if not word.startswith("common"))
    vectors = []
    for partitions in (1, 5):
        docs = texts(rows).repartition(partitions).select("text")
        vocabulary = language_model._vocabulary(language_model.count_words(docs))
        model, contexts = language_model.train_model(docs, vocabulary)
        assert contexts.sum() == sum(plain.values()) and contexts[:, END].sum() == 0
        model = BilinearModel(vocabulary.symbol_counts)  # the same one for both
        fitted, _ = language_model.fit_words(docs, vocabulary, model, contexts)
        found = fitted.orderBy("hash").collect()
        assert sorted(r.n for r in found) == sorted(plain.values())
        vectors.append(np.array([np.frombuffer(r.vector, np.float32) for r in found]))
    assert np.allclose(*vectors, atol=1e-4)


def test_all_rows_of_a_word_come_together():
    hashes = [[-5, -5], [-5, 1], [], [1], [1, 2, 3], [3]]
    batches = [pa.RecordBatch.from_pydict({"hash": pa.array(h, pa.int64())}) for h in hashes]
    for rows in (1, 3, 100):
        found = [b.column(0).to_pylist() for b in language_model._whole_words(iter(batches), rows)]
        assert sum(found, []) == sum(hashes, [])
        assert sum(len(set(part)) for part in found) == 4


def test_rare_words_depend_on_their_context(spark, texts, monkeypatch):
    """Two words made up for the test share an ending and a count, and differ by the word before them."""
    common = " ".join(f"common{i}" for i in range(500))
    rows = [(i, f"{common} one redabc two bigabc one two") for i in range(60)] + [(i, common) for i in range(60, 90)]
    asked = [(1000, "one redabc"), (1001, "one bigabc"), (1002, "two bigabc"), (1003, "two redabc")]
    for sent in (200_000, 480):
        monkeypatch.setattr(language_model, "SENT_WORDS", sent)
        score = {r.doc_id: r.score for r in score_texts(texts(rows + asked), F.col("doc_id") < 1000).collect()}
        assert score[1000] > score[1001] + 0.2 and score[1002] > score[1003] + 0.2


def test_beats_word_counts_on_held_out_texts(spark):
    held_out = language_model_report(spark, data_dir("sf0.01")).where("held_out")
    score, base = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
