import random

from pyspark.sql import functions as F

from quarry.llm.decontamination import (
    ItemAutomaton,
    cut_hits,
    is_contaminated,
    mark_contamination,
    normalised_words,
    remove_contaminated,
)


def brute_force(words, items, window):
    hit, found = [False] * len(words), set()
    for item, text in items:
        size = min(len(text), window)
        windows = {tuple(text[i : i + size]) for i in range(len(text) - size + 1)} if text else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit[i : i + size] = [True] * size
                found.add(item)
    return hit, found


def test_automaton_equals_brute_force():
    rnd = random.Random(3)
    for _ in range(400):
        alphabet = [b"a", b"b", b"c", b"d"][: rnd.randint(1, 4)]
        items = [(i, rnd.choices(alphabet, k=rnd.randint(0, 9))) for i in range(rnd.randint(0, 6))]
        words = rnd.choices([*alphabet, b"x"], k=rnd.randint(0, 40))
        window = rnd.randint(1, 6)
        hit, found = ItemAutomaton(items, window).hits(words)
        assert (hit.tolist(), found) == brute_force(words, items, window)


def test_words_are_letters_digits_and_all_beyond_ascii():
    assert normalised_words("Él-Est 2x_ÀB\n") == ["Él".encode(), b"est", b"2x", "Àb".encode()]
    assert normalised_words(None) == normalised_words("  ...") == []


def test_marks_documents(spark, texts, monkeypatch):
    long_item = " ".join(f"w{i}" for i in range(20))
    items = spark.createDataFrame(
        [(10, long_item), (9, "Short item"), (9, "short, item"), (7, None), (6, " .."), (None, "nameless thing")],
        "item_id long, text string",
    )
    filler = " ".join(f"f{i}" for i in range(300))
    rows = [
        (1, " ".join(f"W{i}," for i in range(3, 17))),
        (2, f"{filler} short ITEM"),
        (3, None),
        (4, ""),
        (5, " ".join(f"w{i}" for i in range(12))),
        (6, "a nameless thing"),
        (1, " ".join(f"W{i}," for i in range(3, 17))),
        (8, f"short item {long_item}"),
    ]
    expected = {
        (1, 14, 14, ("10",), True),
        (2, 302, 2, ("9",), False),
        (3, 0, 0, (), False),
        (4, 0, 0, (), False),
        (5, 12, 0, (), False),
        (6, 3, 2, (), True),
        (8, 22, 22, ("10", "9"), True),
    }
    for size in (10**6, 1):  # in one block of items, and each item in a block of its own
        monkeypatch.setattr("quarry.llm.decontamination.BLOCK_BYTES", size)
        marked = mark_contamination(texts(rows), items)
        found = marked.select("doc_id", "contamination.*", is_contaminated().alias("bad")).collect()
        assert {(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.bad) for r in found} == expected
        assert len(found) == len(rows)
    kept = remove_contaminated(texts(rows), items)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    cut = marked.where("doc_id in (3, 6, 5)").select(cut_hits(F.col("text"), F.col("contamination")).alias("t"))
    assert {r.t for r in cut.collect()} == {None, "a  ", rows[4][1]}


def test_no_items_and_no_documents(spark, texts):
    none = spark.createDataFrame([], "item_id long, text string")
    marked = mark_contamination(texts([(1, "some words")]), none).select("contamination.*").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in marked] == [(2, 0, [])]
    assert mark_contamination(texts([]), none).count() == 0
