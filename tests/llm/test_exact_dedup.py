import hashlib
import re

from pyspark.sql import functions as F

from quarry.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_report, exact_duplicates

ROWS = [
    (7, "one two\tthree"), (3, "one  two three"), (5, "One two three"), (9, None), (2, ""), (4, " "), (6, "\n\x0b"),
    (8, "one two three"), (8, "one two three"), (8, "one two three"), (None, "one two three"), (None, "alone"),
    (11, "long " * 200_000), (10, "long\n" * 200_000), (12, "long " * 200_000 + "x"),
]


def brute_force(rows):
    """(id, smallest id, rows, digest) of each row, by comparing all normalised texts."""
    texts = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for _, text in rows]
    found = []
    for (doc_id, _), text in zip(rows, texts):
        same = [other for (other, _), t in zip(rows, texts) if t == text]
        keep = min((i for i in same if i is not None), default=None)
        found.append((doc_id, keep, len(same), hashlib.sha256(text.encode()).hexdigest()))
    return sorted(found, key=str)


def test_groups_equal_brute_force(texts):
    docs = texts(ROWS)
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=str) == brute_force(ROWS)
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_texts_with_one_hash_are_told_apart(texts):
    found = exact_duplicates(texts(ROWS), hash_text=lambda text: F.length(text) % 2)
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(ROWS)
    few = exact_duplicates(texts(ROWS), hash_text=lambda text: F.substring(text, 1, 9))
    assert sorted(map(tuple, few.collect()), key=str) == brute_force(ROWS)


def test_one_whole_row_stays_for_each_text(texts):
    docs = texts(ROWS).withColumns({"hash": F.lit("own"), "keep": F.col("doc_id"), "id": F.lit(1)})
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    rows = [(r.doc_id, r.text) for r in kept.collect()]
    expected = {(keep, digest) for _, keep, _, digest in brute_force(ROWS)}
    digests = [(i, hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()) for i, t in rows]
    assert len(rows) == len(expected) and set(digests) == expected
    assert all(pair in ROWS for pair in rows)


def test_report_over_a_stored_table(spark, texts, tmp_path):
    texts(ROWS).withColumn("size", F.lit("own")).write.parquet(f"{tmp_path}/documents.parquet")
    report = exact_duplicate_report(spark, str(tmp_path))
    assert report.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    found = [(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in report.collect()]
    assert sorted(found, key=str) == brute_force(ROWS)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in report.collect())
