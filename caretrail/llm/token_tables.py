"""Documents as token ids in Parquet tables made for selective reads.

A table holds one row for each document, in ascending id order: ``position`` (its file and row),
``before`` (the tokens of earlier rows in that file), ``doc_id``, ``n_tokens`` and ``ids``. Token ids are a list column with dictionary encoding: a
vocabulary of up to 65,536 pieces takes two bytes a token before compression. ``position`` and
``before`` ascend and use delta encoding. Row groups and pages have set sizes, and page indexes let a reader that
wants some documents, or only the metadata, skip the rest.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from caretrail.llm.words import in_pieces

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
#: Distinct words whose ids a worker process keeps in memory, about 200 bytes each; beyond it, new ones are forgotten after use.
REMEMBERED_WORDS = 200_000
#: Words given to the tokenizer in one call.
LEARNED_AT_ONCE = 100
#: Bytes of text encoded at a time. Each distinct word in them is looked at once, so more bytes take less time and more memory.
PIECE_BYTES = 4 << 20
#: ASCII punctuation between a letter (a to z, or one of Latin-1 in UTF-8) and white space or the end.
#: What stands before is looked at after the first mark, as a search for marks alone is fast.
CLOSING = re.compile(rb"[!-/:-@\[-`{-~](?:(?<=[a-z].)|(?<=\xc3[\x80-\x96\x98-\xb6\xb8-\xbf].))[!-/:-@\[-`{-~]*(?=\s|\Z)")


class _Numbers(dict):
    """Words numbered in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    For tokenizers that never join text across white space and ignore case, such as BPE with word
    ends: a text's ids are then those of its words in turn. Letters A to Z are lower-cased, and ASCII
    punctuation that ends a word after such a letter is taken as a word of its own, which leaves fewer
    distinct words. Texts holding ``<|`` may name special tokens and keep their case.
    """

    END = b"\n"

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.number = _Numbers({self.END: 0})
        self.ids, self.ends = array("i", [end_id]), array("q", [0, 1])

    def _learn(self, words: list[bytes]) -> None:
        for start in range(0, len(words), LEARNED_AT_ONCE):
            texts = [w.decode() for w in words[start : start + LEARNED_AT_ONCE]]
            # One text of many words takes less time than many texts; tokens tell where in it they start.
            found = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
            starts = np.cumsum([len(t) + 1 for t in texts])
            ends = np.searchsorted([start for start, _ in found.offsets], starts)
            self.ends.extend((len(self.ids) + ends).tolist())
            self.ids.extend(found.ids)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, each word closed by the end id, and the number of ids of each word."""
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " \n ")[0].as_py().encode()
        if b"<|" in joined:
            parts = b" ".join(w if b"<|" in w else CLOSING.sub(rb" \g<0>", w) for w in joined.split(b" ")).split(b" ")
        else:
            parts = CLOSING.sub(rb" \g<0>", joined).split(b" ")
        parts.append(self.END)
        known = len(self.number)
        numbers = np.fromiter(map(self.number.__getitem__, parts), np.int64, len(parts))
        missing = [*islice(reversed(self.number), len(self.number) - known)][::-1]
        self._learn(missing)
        ends, ids = np.array(self.ends), np.array(self.ids)
        starts, lengths = ends[numbers], ends[numbers + 1] - ends[numbers]
        if known > REMEMBERED_WORDS:  # the words known by now are the frequent ones; later ones go again
            for word in missing:
                del self.number[word]
            del self.ids[self.ends[known] :], self.ends[known + 1 :]
        return _runs(ids, starts, lengths), np.diff(np.cumsum(lengths)[numbers == 0], prepend=0)

    def encode(self, texts: pa.Array | list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by the end id, and the number of ids of each text."""
        texts = pc.fill_null(pa.array(texts, pa.string()), "")
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        # Each distinct word of these texts is looked at once.
        words = split.values.dictionary_encode()
        ids, counts = self._encode_words(words.dictionary)
        # After the last word of a text stands one that has the end id alone, the last of ``ids``.
        starts, lengths = np.r_[np.cumsum(counts) - counts, len(ids) - 1], np.r_[counts - 1, 1]
        ends = split.offsets.to_numpy()[1:]
        numbers = np.insert(words.indices.to_numpy(), ends, len(counts))
        total = np.cumsum(lengths[numbers])
        return _runs(ids, starts[numbers], lengths[numbers]), np.diff(total[ends + np.arange(len(ends))], prepend=0)


def _runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of all runs, one after the other; a run begins at ``starts`` and has ``lengths`` values."""
    total = np.cumsum(lengths)
    return values[np.repeat(starts - total + lengths, lengths) + np.arange(total[-1] if len(total) else 0)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """The encoder of a worker process: tasks that follow each other there share the words it knows."""
    return WordEncoder(tokenizer_json, end_id)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text of ``docs`` and write the token table to the folder ``path``, replacing a table there.

    A null text counts as empty and gives the end id alone. Rows are dealt into ranges of ids; rows
    that share an id all stay, next to each other, and null ids come first. Other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, written = _encoder(tokenizer_json, end_id), 0
        for batch in in_pieces(batches, "text", PIECE_BYTES):
            ids, counts = encoder.encode(batch.column("text"))
            before = written + np.cumsum(counts) - counts
            written += len(ids)
            lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), ids)
            yield pa.RecordBatch.from_arrays([pa.array(before), batch.column("doc_id"), pa.array(counts), lists], ["before", "doc_id", "n_tokens", "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(encoded, f"before bigint, doc_id {kind}, n_tokens bigint, ids array<int>")
    (
        rows.select(F.monotonically_increasing_id().alias("position"), "before", "doc_id", "n_tokens", "ids")
        .write.mode("overwrite")
        .option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "true")
        .option("parquet.enable.dictionary#position", "false")
        .option("parquet.enable.dictionary#before", "false")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.size", PAGE_BYTES)
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``; ``start`` is the number of ids of all documents before.

    Select columns or filter ids as needed: ids that aren't asked for are not read.
    """
    rows = spark.read.parquet(path).withColumn("part", F.shiftright("position", 33))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("offset"))
    # One row for each file of the table, small enough to send to every task.
    return rows.join(F.broadcast(offsets), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of ids written as little-endian unsigned 32-bit integers; 0 for a null."""
    _encoder.cache_clear()  # this worker process may have encoded texts before
    data = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
    ends = (4 * ids.offsets.to_numpy()).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.int64())
