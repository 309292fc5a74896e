from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from caretrail.llm import token_tables
from caretrail.llm.token_tables import WordEncoder, ids_crc32, read_tokens, write_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def odd_texts() -> list[str | None]:
    """Made-up texts with punctuation, other scripts, odd spaces and names of special tokens."""
    rng = random.Random(1)
    parts = ["The", "the,", "Über.", "it's", "DON'T.", "<|endoftext|>", "<|EndOfText|>,", "a.b,", "é,", "x..", "12.5,", "́a", "ΣΑΣ.", "日本", " ", "\x1c", "a b", "!!,", "w,", ",", "."]
    return [None, "", " \n", "word " * 3000] + ["".join(rng.choice(parts) + rng.choice([" ", "\n", "\t ", "\x0b"]) for _ in range(30)) for _ in range(60)]


def test_ids_equal_those_of_whole_texts(monkeypatch):
    monkeypatch.setattr(token_tables, "REMEMBERED_WORDS", 40)
    plain = Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), 2)
    texts = odd_texts()
    for part in (texts[:20], texts[20:], texts[:1]):
        ids, counts = encoder.encode(part)
        expected = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in part]
        assert counts.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])


def test_repeated_words_are_looked_at_once(monkeypatch):
    seen, closing = [], token_tables.CLOSING

    class Watched:
        def sub(self, by: bytes, text: bytes) -> bytes:
            seen.append(len(text))
            return closing.sub(by, text)

    monkeypatch.setattr(token_tables, "CLOSING", Watched())
    with open(FILE, encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), 2)
    ids, counts = encoder.encode(["Some words, again. " * 500] * 3)
    assert counts.tolist() == [2501] * 3 and len(ids) == 7503
    assert 0 < sum(seen) < 100


def test_table_reads_back_in_order(spark, tmp_path):
    texts = odd_texts()
    rows = [(i * 37 % 1000 if i else None, t, "x") for i, t in enumerate(texts)] + [(37, "again", "y")]
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(6), str(tmp_path / "t"), FILE, 2)
    result = read_tokens(spark, str(tmp_path / "t")).withColumn("crc", ids_crc32("ids")).orderBy("start").collect()
    plain = Tokenizer.from_file(FILE)
    expected = sorted((str(i), plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t, _ in rows)
    assert sorted((str(r.doc_id), r.ids) for r in result) == expected
    at = 0
    for before, r in zip([None, *result], result, strict=False):
        assert before is None or before.doc_id is None or before.doc_id <= r.doc_id
        assert (r.start, r.n_tokens) == (at, len(r.ids)) and r.crc == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        at += r.n_tokens


@pytest.mark.parametrize("column", ["doc_id", "ids"])
def test_no_rows(spark, tmp_path, column):
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), FILE, 2)
    assert read_tokens(spark, str(tmp_path / "t")).select(column).collect() == []
