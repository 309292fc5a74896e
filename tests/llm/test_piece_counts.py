from __future__ import annotations

import itertools
import os
import random

from caretrail.llm import piece_counts as module
from caretrail.llm.piece_counts import WORD_START, PieceCounter, piece_counts, piece_scores


def best_cut(text: str, counter: PieceCounter) -> int:
    """The number of pieces of the best of all ways to cut ``text``."""
    best = None
    for cuts in itertools.product([False, True], repeat=len(text) - 1):
        parts = "".join(c + "\n" * cut for c, cut in zip(text, [*cuts, False], strict=True)).split("\n")
        total, count = 0.0, 0
        for part in parts:
            if part in counter.scores:
                total, count = total + counter.scores[part], count + 1
            elif len(part) == 1:
                total, count = total + len(part.encode()) * counter.byte_score, count + len(part.encode())
            else:
                break
        else:
            if best is None or total > best[0]:
                best = (total, count)
    return best[1]


def test_counts_equal_the_best_of_all_cuts(monkeypatch):
    monkeypatch.setattr(module, "REMEMBERED_WORDS", 20)
    rng = random.Random(1)
    pieces = {"".join(rng.choice("abc") for _ in range(rng.randint(1, 4))) for _ in range(25)} | {WORD_START, WORD_START + "ab"}
    counter = PieceCounter({p: -rng.random() * 9 for p in sorted(pieces)})
    for _ in range(30):
        words = ["".join(rng.choice("abcé") for _ in range(rng.randint(1, 8))) for _ in range(10)]
        assert counter.count([" ".join(words), None, ""]) == [sum(best_cut(WORD_START + w, counter) for w in words), 0, 0]


def test_every_row_has_its_count(spark):
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = [(1, "the of", 5), (1, "the of", 5), (None, None, 5), (2, "x" * 20_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    result = sorted(map(tuple, piece_counts(docs, scores).collect()), key=str)
    assert result[:2] == [(1, 2, 2), (1, 2, 2)] and result[3] == (None, 0, 0) and result[2][1] == 1
    assert piece_counts(docs.where("false"), scores).collect() == []
