import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.toxicity import _rising_shares, drop_toxic, score_toxicity, toxicity_report, train_toxicity
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet").dropna()
    found = toxicity_report(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").dropna()
    right, caught, toxic, clean = found.agg(
        F.avg((F.col("predicted") == F.col("toxic")).cast("int")),
        F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))),
        F.sum("toxic"),
        F.avg(F.when(F.col("toxic") == 0, 1 - F.col("predicted"))),
    ).first()
    assert toxic > 50
    assert right > 0.96 and caught > 0.75 and clean > 0.99


@pytest.fixture
def model(spark, texts):
    """Texts and labels made up for the test: 'zounds' marks a toxic text. Rows and ids repeat."""
    docs = [(i, f"word{i} plain text {'zounds' if i % 4 == 0 else 'fine'} and more") for i in range(120)]
    docs += [docs[4], docs[4], (7, "another text under the same id"), (None, "zounds"), (9, None)]
    labels = [(i, int(i % 4 == 0)) for i in range(120)] + [(5, None), (4, 1), (None, 1), (999, 1)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    return train_toxicity(texts(docs), labels)


def test_odd_rows(spark, model):
    rows = [(1, "You Zounds!", "a"), (2, "plain words", "b"), (3, None, None), (4, "", "c"), (None, "zounds " * 50_000, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = {r.doc_id: r.score >= 0.5 for r in score_toxicity(docs, model).collect()}
    assert found == {1: True, 2: False, 3: False, 4: False, None: True}
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and {r.score for r in kept.collect()} == {"b", None, "c"}


def test_nothing_to_learn_from(spark, texts):
    model = train_toxicity(texts([]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score("any text") < 0.5


def test_empty_documents(spark, texts, model):
    assert score_toxicity(texts([]), model).count() == 0 and drop_toxic(texts([]), model).count() == 0


def test_shares_never_fall():
    gains, toxic = np.array([0, 0, 0, 1, 1, 2, 2, 3, 5]), np.array([0, 0, 1, 0, 1, 0, 0, 1, 1], bool)
    shares = _rising_shares(gains, toxic)
    assert len(shares) == 6 and (np.diff(shares) >= 0).all() and 0 < shares[0] < shares[5] < 1
