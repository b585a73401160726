import random
from collections import defaultdict

from quarry.llm.line_dedup import drop_repeated_lines, line_bitmaps


def expected(rows, min_chars=20, min_docs=3):
    """The kept text by the plain rule, one row at a time."""
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    gone = lambda doc, k: len(k) >= min_chars and len(holders[k]) >= min_docs and doc != max(holders[k])
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not gone(-1 if doc is None else doc, key(x))]
        result.append((doc, "\n".join(kept) if text is not None else None, len(lines) - len(kept)))
    return sorted(result, key=repr)


def found(df):
    return sorted(((r.doc_id, r.text, r.n_dropped) for r in df.collect()), key=repr)


def test_equals_the_plain_rule(spark, texts):
    rnd = random.Random(2)
    pool = [f"  This line number {i} is Repeated {'É' * (i % 3)}\t" for i in range(40)] + ["short", "", " "]
    hot = "A line that nearly every document holds somewhere"
    rows = [(1, None), (2, ""), (3, "\n"), (None, f"{hot}\nown text"), (5, f"{hot.upper()} \n{hot}")]
    for doc in range(6, 700):
        lines = rnd.choices(pool, k=rnd.randint(0, 9)) + [hot] * rnd.choice([0, 1, 1, 2])
        rows.append((doc, "\n".join(rnd.sample(lines, len(lines)))))
    rows += rows[5:9]  # whole rows again
    rows.append((600, f"another text under a known id\n{hot}"))
    assert found(drop_repeated_lines(texts(rows))) == expected(rows)


def test_exact_limits(spark, texts):
    line = "é" * 20
    rows = [(1, line), (2, line), (3, line + "\nx"), (4, "y" * 19), (5, "y" * 19), (6, "y" * 19)]
    assert found(drop_repeated_lines(texts(rows))) == expected(rows)
    assert found(drop_repeated_lines(texts(rows[:2]))) == expected(rows[:2])
    assert line_bitmaps(texts(rows)).count() == 2


def test_empty_table_and_clashing_columns(spark, texts):
    assert drop_repeated_lines(texts([])).count() == 0
    named = spark.createDataFrame([(1, "a", 7, "b", 2)], "doc_id long, text string, row long, kept string, doc int")
    assert drop_repeated_lines(named).collect()[0].asDict() == {
        "doc_id": 1, "row": 7, "kept": "b", "doc": 2, "text": "a", "n_dropped": 0,
    }
