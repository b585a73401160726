import random

import numpy as np

from quarry.llm import minhash_dedup
from quarry.llm.components import connected_components
from quarry.llm.minhash_dedup import band_hashes, drop_near_duplicates, near_duplicates


def plain_components(ids, links):
    part = {i: i for i in ids}
    while True:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            changed |= part[a] != low or part[b] != low
            part[a] = part[b] = low
        if not changed:
            return part


def plain_groups(rows, size):
    sets = {}
    for doc, text in rows:
        words = (text or "").lower().split()
        n = min(size, len(words))
        sets[doc] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()
    alike = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    links = [(a, b) for a in sets for b in sets if a < b and alike(sets[a], sets[b])]
    return {doc: (len(sets[doc]), part) for doc, part in plain_components(sets, links).items()}


def test_components(spark):
    rnd = random.Random(8)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 400)]
    links += [(rnd.randint(500, 900), rnd.randint(500, 900)) for _ in range(250)] + [(2000, 2000)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    ids = {x for a, b in links if a != b for x in (a, b)}
    assert {r.id: r.component for r in found.collect()} == plain_components(ids, [x for x in links if x[0] != x[1]])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_equal_brute_force(spark, texts):
    """Copies with edits around the limit, among them a group whose members differ from each other."""
    rnd = random.Random(11)
    word = lambda: f"w{rnd.randint(0, 5000)}"
    rows = [(900, None), (901, ""), (902, " \n"), (903, "one"), (904, "ONE"), (905, "a b"), (906, "b a")]
    for group in range(25):
        base = [word() for _ in range(rnd.choice([3, 30, 120]))]
        for _ in range(60 if group == 0 else rnd.randint(1, 12)):
            copy = [word() if rnd.random() < rnd.choice([0, 0.03, 0.06]) else w for w in base]
            rows.append((len(rows) * 7 % 887, " ".join(copy)))
    rows = list({doc: (doc, text) for doc, text in rows}.values())
    found = near_duplicates(texts(rows), shingle_words=2).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == plain_groups(rows, 2)


def test_many_edited_copies_of_one_text(spark, texts, monkeypatch):
    """Most copies are too different from each other to be links, yet they meet in many buckets."""
    compared = []
    narrowed = minhash_dedup._similar_in_rare_shingles
    monkeypatch.setattr(minhash_dedup, "_similar_in_rare_shingles", lambda *a: compared.append(narrowed(*a)) or compared[-1])
    rnd = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    rows = [(0, " ".join(base))]
    for i in range(1, 260):
        share = rnd.choice([0.02, 0.05, 0.08, 0.12])
        rows.append((i, " ".join(f"x{rnd.randint(0, 9999)}" if rnd.random() < share else w for w in base)))
    found = near_duplicates(texts(rows), shingle_words=2).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == plain_groups(rows, 2)
    assert compared and compared[0].distinct().count() < 260 * 10


def test_links_of_copies_take_few_jobs(spark, texts):
    """A large group of edited copies takes as many jobs as a small one."""
    rnd = random.Random(5)
    base = [f"w{i}" for i in range(150)]

    def jobs(copies):
        rows = [(i, " ".join(f"x{rnd.randint(0, 9999)}" if rnd.random() < 0.07 else w for w in base)) for i in range(copies)]
        group = f"copies-{copies}"
        spark.sparkContext.setJobGroup(group, group)
        near_duplicates(texts(rows), shingle_words=2).count()
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(300) < 1.5 * jobs(20)


def test_signature_agreement_is_the_similarity():
    rnd = np.random.default_rng(1)
    agree = []
    for _ in range(300):
        items = rnd.integers(0, 2**63, 110).astype(np.uint64)
        agree.append((band_hashes(items[:100]) == band_hashes(items[10:])).mean())
    assert abs(np.mean(agree) - (90 / 110) ** 5) < 0.03


def test_drops_all_but_one(spark):
    schema = "doc_id long, text string, component string, id int"
    text = "the same few words in a row"
    rows = [(3, text, "x", 1), (2, text, "y", 2), (2, text, "y", 2), (5, None, None, 3), (None, text, "z", 4), (None, text, "z", 5)]
    rows += [(8, "one text of an id that two documents have", "x", 6), (8, "and quite another one, which stays too", "x", 7)]
    rows += [(9, "long " * 100_000, "x", 8), (11, "long  " * 100_000, "x", 9)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, schema))
    assert kept.columns == ["doc_id", "text", "component", "id"]
    assert sorted(r.id for r in kept.collect()) == [2, 3, 4, 5, 6, 7, 8]
    assert drop_near_duplicates(spark.createDataFrame([], schema)).count() == 0
