"""Token counts under a unigram piece model, computed once for each shared beginning of words.

A unigram tokenizer cuts a word into the pieces with the highest total score. The best score of a
beginning doesn't depend on what follows, so all words that start alike share it. The distinct words
of many texts are taken in sorted order, which walks the trie that holds them branch by branch: at
each word the scores of the beginning it shares with the word before are still at hand, and only the
rest is computed. The number of pieces where a word ends is kept and added up over texts.
"""

from __future__ import annotations

import os.path
from collections.abc import Iterator
from functools import lru_cache
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.words import in_pieces

WORD_START = "▁"
#: Words whose counts a worker process remembers, about 150 bytes each; beyond it, it starts afresh.
REMEMBERED_WORDS = 600_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probabilities for the pieces of a vocabulary file, most frequent first, by Zipf's law."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -log(rank) - total for rank, piece in enumerate(pieces, 1)}


class PieceCounter:
    """Counts the pieces of words. A character in no piece counts one for each of its UTF-8 bytes."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10
        self.counts: dict[str, int] = {}

    def learn(self, words: set[str]) -> None:
        get, longest = self.scores.get, self.longest
        best, pieces, before = [0.0], [0], ""  # for each beginning of the last word
        for word in sorted(words):
            text = WORD_START + word
            same = len(os.path.commonprefix((before, text)))
            del best[same + 1 :], pieces[same + 1 :]
            for end in range(same + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "surrogatepass"))
                top, count = best[end - 1] + size * self.byte_score, pieces[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = get(text[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, pieces[start] + 1
                best.append(top)
                pieces.append(count)
            self.counts[word] = pieces[-1]
            before = text

    def count(self, texts: list[str | None]) -> list[int]:
        """The pieces of each text; words are parted by white space."""
        words = [(t or "").split() for t in texts]
        if len(self.counts) > REMEMBERED_WORDS:
            self.counts = {}
        self.learn({w for text in words for w in text} - self.counts.keys())
        return [sum(map(self.counts.__getitem__, text)) for text in words]


@lru_cache(maxsize=1)
def _counter(scores: tuple[tuple[str, float], ...]) -> PieceCounter:
    """The counter of a worker process: tasks that follow each other there share the words it knows."""
    return PieceCounter(dict(scores))


def piece_counts(docs: DataFrame, scores: dict[str, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_words, n_tokens)`` for every row of ``docs``; a null text has none. Other columns are left out."""

    pieces = tuple(scores.items())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(pieces)
        for batch in in_pieces(batches, "text"):
            texts = batch.column("text").to_pylist()
            words = [len((t or "").split()) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(words, pa.int64()), pa.array(counter.count(texts), pa.int64())], ["id", "n_words", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(counted, f"id {kind}, n_words bigint, n_tokens bigint").withColumnRenamed("id", id_column)
