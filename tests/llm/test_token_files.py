import os
import uuid

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import token_files
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.session import fresh_workspace

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def expected(rows):
    tokenizer, start, result = Tokenizer.from_file(TOKENIZER), 0, []
    for doc, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        result.append((doc, start, ids))
        start += len(ids)
    return result


def found(df):
    return sorted(((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in df.collect()), key=lambda r: r[1])


def test_round_trip_in_order(spark, texts, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 3000)
    odd = ["It's  ΣΑΣ é x\x1c.", "", None, "ALİ. İ, İ x", "１２ don't\t… end", "long " * 30_000 + "y" * 5000]
    rows = [(i * 3, odd[i] if i < len(odd) else f"Document {i}, of {uuid.UUID(int=i)}! " * (i % 40)) for i in range(400)]
    path = fresh_workspace(spark, "test")
    write_token_files(texts(rows[::-1]), path, TOKENIZER, end_id=1)
    assert found(read_token_files(spark, path)) == expected(rows)
    some = [r for r in expected(rows) if r[0] in (0, 6, 600)]
    assert found(read_token_files(spark, path, [0, 6, 600, 601])) == some
    assert read_token_files(spark, path, []).count() == 0


def test_repeated_and_missing_ids(spark, texts):
    path = fresh_workspace(spark, "test")
    write_token_files(texts([(4, "b"), (None, "n"), (4, "b"), (2, None)]), path, TOKENIZER, end_id=1)
    assert [r[0] for r in found(read_token_files(spark, path))] == [None, 2, 4, 4]


def test_empty_table(spark, texts):
    path = fresh_workspace(spark, "test")
    write_token_files(texts([]), path, TOKENIZER, end_id=1)
    assert read_token_files(spark, path).count() == 0
