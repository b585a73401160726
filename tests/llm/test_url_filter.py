import random

import numpy as np

from quarry.llm.url_filter import SITE_RULES, build_cascade, judge_urls

SCHEMA = "host string, path string, verdict string"


def plain_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        host, rest = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), rest[end:]
        path = rest[: min([rest.find(c) for c in "?#" if c in rest] or [len(rest)])]
    fits = [r for r in rules if ("." + host).endswith("." + r[0]) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_equal_the_plain_rule(spark):
    urls = [None, "", "no scheme.com/", "http://", "x://com/", "http://COM", "http://a.com?x=/en/", "http://É.com/é#/"]
    rnd = random.Random(4)
    for _ in range(3000):
        host = ".".join(rnd.choices(["www", "example", "com", "net", "m", "Ads", "xcom"], k=rnd.randint(1, 4)))
        urls.append(f"https://{host}{rnd.choice(['', '/', '/en/', '/es/1', '/fr', '/fr/x/', '/en'])}{rnd.choice(['', '?a', '#/b'])}")
    pages = spark.createDataFrame([(u, "kept", "old") for u in urls], "url string, extra string, verdict string")
    found = judge_urls(pages, spark.createDataFrame(SITE_RULES, SCHEMA)).collect()
    assert len(found) == len(urls) and {r.extra for r in found} == {"kept"}
    for row in found:
        assert (row.host, row.path, row.rule, row.verdict) == plain_verdict(row.url, SITE_RULES)


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([("http://a.com/",)], "url string")
    none = spark.createDataFrame([], SCHEMA)
    assert [(r.rule, r.verdict) for r in judge_urls(pages, none, default="block").collect()] == [(None, "block")]
    assert judge_urls(pages.limit(0), spark.createDataFrame(SITE_RULES, SCHEMA)).count() == 0


def test_cascade_is_exact_on_the_universe(spark):
    universe = spark.range(200_000).selectExpr("xxhash64(id) AS hash")
    listed = spark.range(0, 200_000, 67).selectExpr("xxhash64(id) AS hash")
    cascade = build_cascade(listed, universe)
    hashes = np.array([r.hash for r in universe.collect()])
    assert set(hashes[cascade.contains(hashes)]) == {r.hash for r in listed.collect()}
    assert len(cascade.levels) > 2
    assert sum(len(words) for words, _ in cascade.levels) * 64 < 20 * 200_000 / 67
