import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from quarry.llm import byte_bpe
from quarry.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decode_ids, encode_texts

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("reference", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_tree_gives_the_sequential_encoding(reference, monkeypatch):
    """With tiny leaves nearly every token comes out of a join."""
    monkeypatch.setattr(byte_bpe, "LEAF", 3)
    with open(RANKS, "rb") as file:
        coder = ByteBpe(file.read())
    rnd = random.Random(5)
    pieces = ["a", "b", "é", "=", "-", "  ", "\n", "\t", " ", "'s", "23", "　", "\x1c", "the", "tion", "ñ", "😀"]
    samples = ["".join(rnd.choices(pieces[: rnd.randint(1, 17)], k=rnd.randint(0, 60))) for _ in range(1500)]
    for text in [*samples, "a" * 5000, "=" * 3001, "abcde" * 900]:
        ids = coder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert coder.decode(ids).decode() == text


def test_ordinary_documents_are_joined(reference, monkeypatch):
    """Texts of a page or two come out of joins whose windows hold a few words."""
    with open(RANKS, "rb") as file:
        coder = ByteBpe(file.read())
    windows, join = [], coder.join_texts
    monkeypatch.setattr(coder, "join_texts", lambda left, *parts: windows.append(parts[0] + parts[1]) or join(left, *parts))
    rnd = random.Random(2)
    for _ in range(40):
        words = ["".join(rnd.choices("abcdeéßñ'  12.\n日本", k=rnd.randint(1, 12))) for _ in range(900)]
        text = " ".join(words)
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == reference.encode_ordinary(text)
    assert len(windows) >= 40 * 3 and max(map(len, windows)) < 100


def test_round_trip_of_a_table(spark, reference):
    rows = [(1, None, "old"), (2, "", "old"), (3, "Été  <|endoftext|> 12\n", "x"), (3, "word " * 40_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert len(found) == 4
    for row in found:
        assert row.decoded == (row.text or "").encode()
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode_ordinary(row.text or "")
    assert encode_texts(docs.limit(0), RANKS).count() == 0
    assert hashlib.sha256(found[0].ids).hexdigest() == hashlib.sha256(b"").hexdigest()
