"""The reports over stored tables against plain Python, digests included."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from quarry.llm.byte_bpe import SPLIT_PATTERN, token_digests
from quarry.llm.decontamination import contamination_report
from quarry.llm.embedding_dedup import near_embedding_report
from quarry.llm.line_dedup import line_dedup_report
from quarry.llm.minhash_dedup import near_duplicate_report
from quarry.llm.token_files import token_file_report
from quarry.llm.url_filter import SITE_RULES, url_verdicts
from tests.llm.test_embedding_dedup import brute_force as embedding_groups
from tests.llm.test_minhash_dedup import plain_groups

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ITEMS = [("i1", "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"), ("i2", "Short item!"), ("i3", "...")]


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def documents():
    """Made-up documents with copies, repeated lines, benchmark passages and odd texts."""
    rnd = random.Random(12)
    line = "This very line stands in many documents"
    docs = {0: None, 1: "", 2: " \n\t ", 3: f"{line}\n  {line.upper()} \nshort", 4: ITEMS[0][1] + " and more", 5: "a short ITEM, then " + "x " * 50}
    for i in range(6, 90):
        words = [f"w{rnd.randint(0, 400)}" for _ in range(rnd.randint(1, 80))]
        copy = docs[i - 1].split(" ") if i % 4 == 0 and i > 8 else words
        docs[i] = " ".join(w if rnd.random() > 0.02 else "é" for w in copy) + (f"\n{line}" if i % 9 == 0 else "")
    return docs


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*documents.items()], "doc_id long, text string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_token_files(spark, folder, documents):
    tokenizer, start, expected = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json"), 0, []
    for doc, text in sorted(documents.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_file_report(spark, folder).collect())) == expected


def test_byte_tokens(spark, folder, documents):
    with open(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encode = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    expected = []
    for doc, text in sorted(documents.items()):
        ids = np.array(encode(text or ""), "<u4")
        expected.append((doc, len(ids), sha256(ids.tobytes()), sha256((text or "").encode())))
    assert sorted(map(tuple, token_digests(spark, folder).collect())) == expected


def test_contamination(spark, folder, documents):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in ITEMS:
        words = split(text)
        windows[item] = {tuple(words[i : i + 13]) for i in range(max(1, len(words) - 12))} if words else set()
    expected = []
    for doc, text in sorted(documents.items()):
        words, hit, items = split(text), set(), set()
        for item, of_item in windows.items():
            for window in of_item:
                for i in range(len(words) - len(window) + 1):
                    if tuple(words[i : i + len(window)]) == window:
                        hit |= {*range(i, i + len(window))}
                        items.add(item)
        bad = len(hit) > 0 and 20 * len(hit) >= len(words)
        expected.append((doc, len(words), len(hit), len(items), sha256(",".join(sorted(items)).encode()), bad))
    assert sorted(map(tuple, contamination_report(spark, folder).collect())) == expected
    assert {(row[2] > 0, row[5]) for row in expected} == {(True, True), (True, False), (False, False)}


def test_repeated_lines(spark, folder, documents):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    holders = defaultdict(set)
    for doc, text in documents.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    expected = []
    for doc, text in sorted(documents.items()):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode())))
    assert sorted(map(tuple, line_dedup_report(spark, folder).collect())) == expected
    assert sum(row[2] for row in expected) > 5


def test_near_duplicates(spark, folder, documents):
    groups = plain_groups(documents.items(), 2)
    expected = [(doc, n, part, doc == part) for doc, (n, part) in sorted(groups.items())]
    assert sorted(map(tuple, near_duplicate_report(spark, folder).collect())) == expected
    assert sum(not row[3] for row in expected) > 5


def test_near_embeddings(spark, tmp_path):
    rng = np.random.default_rng(9)
    base = rng.standard_normal((20, 64))
    vectors = {i: (base[i % 20] + 0.05 * rng.standard_normal(64)).tolist() for i in range(60)}
    spark.createDataFrame([*vectors.items()], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(i, n, part, i == part) for i, (n, part) in sorted(embedding_groups(vectors).items())]
    assert sorted(map(tuple, near_embedding_report(spark, str(tmp_path)).collect())) == expected


def test_url_rules(spark, tmp_path):
    urls = [None, "", "no scheme", "http://Example.COM/en/a?x#y", "https://www.example.com/en/", "http://a.www.example.com/en/b",
            "http://shop.net/es/x", "http://shop.net/de/", "http://net/fr/", "http://internet/fr/", "ftp://b.com", "http://b.com/#/en/",
            "http://b.com/" + "long/" * 20_000]
    spark.createDataFrame([*enumerate(urls * 2)], "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in url_verdicts(spark, str(tmp_path)).collect()}
    for i, url in enumerate(urls * 2):
        host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups(default="")
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in SITE_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict or (rule is None and found[i].verdict in ("allow", "block"))
    assert len(found) == 2 * len(urls)
