import hashlib

import numpy as np

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_keep_columns_and_clean_documents(spark):
    """Two documents made up for the test are copies, one quotes a benchmark item, one is clean."""
    folder = data_dir("sf0.001")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").orderBy("item_id").first().text
    clean = " ".join(f"clean{i}" for i in range(80))
    rows = [(-5, clean, "a"), (-4, clean + " end", "b"), (-3, f"quoted {item}", "c"), (-2, None, "d")]
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    given = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.union(given.select(docs.columns))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == given.columns, name
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    assert {-5, -2} <= ids and not {-4, -3} & ids


def test_whole_run(spark):
    found = corpus_pipeline.run(spark, data_dir("odd")).collect()
    assert 300 < len(found) < 1000
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in found)


def test_last_stage_decodes_its_ids(spark, texts):
    rows = {1: "Été  12\n", 2: "", 3: None}
    found = corpus_pipeline.encode(spark, texts([*rows.items()]), "").collect()
    assert {r.doc_id: r.decoded_sha256 for r in found} == {
        i: hashlib.sha256((text or "").encode()).hexdigest() for i, text in rows.items()
    }
