"""Repeated lines, exact or one edit apart, of which the earliest is kept.

An edit replaces, adds or leaves out one unit: a word, or a character in lines of less than
``LEAST_UNITS`` words. Equal lines meet by a hash of their words. Lines that differ by one edit
become equal when the right unit is left out of either or both: every line emits the hashes of itself
and of all its variants with one unit less, and equal variants meet. Only lines that can have such a
partner emit variants: one edit leaves either the first or the second half of a line untouched, so a
line needs a half in common with another.

Lines are ordered by document id and place. A line is repeated if an earlier one equals it, or if an
earlier distinct line is one edit apart; the earlier line need not be one that is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.words import SEPARATORS, hash_words, in_pieces, mixed
from caretrail.session import stored

#: Lines of fewer words are compared by characters, and those of fewer characters exactly: there one edit is too much of a line.
LEAST_UNITS = 8

_STEP = 0xD1342543DE82EF95


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Index of the text and number (from 0) of every line, and the lines."""
    lines = pa.compute.split_pattern(texts.cast(pa.large_string()).fill_null(""), "\n")
    sizes = pa.compute.list_value_length(lines).to_numpy(zero_copy_only=False)
    text = np.repeat(np.arange(len(texts)), sizes)
    return text, np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes), lines.flatten()


class _Runs:
    """Hashes of runs of units, from sums over all units so far."""

    def __init__(self, words: np.ndarray):
        count = len(words) + 1
        up, down = np.full(count, _STEP, np.uint64), np.full(count, pow(_STEP, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        self.total = np.zeros(count, np.uint64)
        np.cumsum(words * self.up[:-1], out=self.total[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.down[start]

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed(self.raw(start, end) + (end - start).astype(np.uint64))

    def without(self, start: np.ndarray, end: np.ndarray, left_out: np.ndarray) -> np.ndarray:
        """Of each run, the hash that it has without one of its units."""
        rest = self.raw(left_out + 1, end) * self.up[left_out - start]
        return mixed(self.raw(start, left_out) + rest + (end - start - 1).astype(np.uint64))


def _units(lines: pa.Array) -> tuple[_Runs, np.ndarray, np.ndarray, np.ndarray]:
    """Words and characters as one row of units, where the words of each line start, and where its units start and end."""
    words, first = hash_words(lines)
    start, end = first[:-1].copy(), first[1:].copy()
    short = np.flatnonzero((end > start) & (end - start < LEAST_UNITS))
    written = pa.compute.replace_substring_regex(pa.compute.ascii_lower(lines.take(pa.array(short))), SEPARATORS, " ")
    written = pa.compute.ascii_trim(written, " ")
    characters = np.frombuffer("".join(written.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = pa.compute.utf8_length(written).to_numpy(zero_copy_only=False)
    end[short] = len(words) + np.cumsum(sizes)
    start[short] = end[short] - sizes
    return _Runs(np.r_[words, mixed(characters + np.uint64(_STEP))]), first, start, end


def _lines(texts: DataFrame) -> DataFrame:
    """Every line with a word: its place, its hash, and the hashes of its halves."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            text, number, lines = _split(batch.column("text"))
            runs, first, start, end = _units(lines)
            used = np.flatnonzero(end > start)
            start, end = start[used], end[used]
            n = end - start
            # A partner may have a unit more or less, so both ways to halve a line count.
            halves = [runs.hashes(start, start + h) & ~np.uint64(1) for h in (n // 2, (n - 1) // 2)]
            halves += [runs.hashes(end - h, end) | np.uint64(1) for h in (n - n // 2, n - 1 - (n - 1) // 2)]
            halves = np.stack(halves, axis=1)
            long = n >= LEAST_UNITS
            ends = np.r_[0, np.cumsum(np.where(long, 4, 0))].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(text[used])), pa.array(number[used].astype(np.int32)), _signed(runs.hashes(first[used], first[used + 1])), pa.ListArray.from_arrays(ends, _signed(halves[long].ravel()))],
                ["id", "line", "line_key", "halves"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(hashed, f"id {kind}, line int, line_key bigint, halves array<bigint>")


def _variants(texts: DataFrame) -> DataFrame:
    """``(line_key, variant, left_out)`` for the lines of ``texts(text, wanted)`` whose hash is wanted.

    ``left_out`` is the place of the unit that the variant lacks, -1 for the line itself.
    """

    def varied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            text, _, lines = _split(batch.column("text"))
            runs, first, starts, ends = _units(lines)
            keys = runs.hashes(first[:-1], first[1:])
            wanted = pa.compute.list_flatten(batch.column("wanted")).to_numpy().view(np.uint64)
            chosen = np.flatnonzero(np.isin(keys, wanted) & (first[1:] > first[:-1]))
            _, once = np.unique(keys[chosen], return_index=True)
            chosen = chosen[once]
            start, end = starts[chosen], ends[chosen]
            n = end - start
            run = np.repeat(np.arange(len(chosen)), n)
            place = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
            variants = runs.without(start[run], end[run], start[run] + place)
            yield pa.RecordBatch.from_arrays(
                [_signed(np.r_[keys[chosen], keys[chosen][run]]), _signed(np.r_[runs.hashes(start, end), variants]), pa.array(np.r_[np.full(len(chosen), -1), place].astype(np.int32))],
                ["line_key", "variant", "left_out"],
            )

    return texts.mapInArrow(varied, "line_key bigint, variant bigint, left_out int").distinct()


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_lines, repeated)`` for each id: its lines that have a word, and the numbers of those that repeat.

    Lines are numbered from 0, blank ones included. Ids without any such line, null texts included,
    are left out. Rows that share an id, or have none, are versions of one document: a line at the
    same place there doesn't repeat itself. Other columns are left out.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lines = stored(_lines(texts))
    distinct = stored(lines.groupBy("line_key").agg(F.min(F.struct("id", "line")).alias("first"), F.first("halves").alias("halves")))

    halves = distinct.select("line_key", F.explode(F.array_distinct("halves")).alias("half"))
    met = halves.groupBy("half").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high")).where("low <> high")
    partnered = halves.join(met.select("half"), "half").select("line_key").distinct()
    wanted = distinct.join(partnered, "line_key").groupBy("first.id").agg(F.collect_list("line_key").alias("wanted"))
    sources = texts.alias("t").join(wanted.alias("w"), F.expr("t.id <=> w.id")).select("text", "wanted")
    variants = stored(_variants(sources).join(distinct.select("line_key", "first"), "line_key"))

    # A unit replaced: the same variant with the unit at the same place left out.
    replaced = variants.where("left_out >= 0").groupBy("variant", "left_out").agg(F.min("first").alias("earliest"), F.max("first").alias("latest")).where("earliest < latest")
    near = variants.join(replaced, ["variant", "left_out"]).where("earliest < first").select("line_key")
    # A unit added or left out: one line equals a variant of the other.
    whole, part = F.when(F.col("left_out") < 0, F.col("first")), F.when(F.col("left_out") >= 0, F.col("first"))
    added = variants.groupBy("variant").agg(F.min(whole).alias("whole"), F.min(part).alias("part")).where("whole is not null and part is not null")
    earlier = F.when(F.col("left_out") < 0, F.col("part")).otherwise(F.col("whole"))
    near = near.union(variants.join(added, "variant").where(earlier < F.col("first")).select("line_key")).distinct().withColumn("near", F.lit(True))

    repeats = F.coalesce("near", F.lit(False)) | (F.col("first") < F.struct("id", "line"))
    marked = lines.join(distinct.select("line_key", "first"), "line_key").join(near, "line_key", "left").select("id", "line", repeats.alias("repeats")).distinct()
    return (
        marked.groupBy("id").agg(F.count("*").alias("n_lines"), F.array_sort(F.collect_list(F.when(F.col("repeats"), F.col("line")))).alias("repeated"))
        .withColumnRenamed("id", id_column)
    )


def without_lines(text: Column, repeated: Column) -> Column:
    """A text without the lines whose numbers ``repeated`` lists; a null list leaves it as it is."""
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.array_contains(repeated, i))
    return F.when(repeated.isNull(), text).otherwise(F.array_join(kept, "\n"))
