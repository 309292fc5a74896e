"""Ranked lexical search: the best documents of a corpus for each item of a query table, exactly.

A term scores more the rarer it is and the more often a document of given length holds it. Scores are
whole numbers, so results don't depend on the order in which they are added.

Documents are indexed and searched where they lie, some hundred thousand at a time. An index holds
each document's terms, for direct access, and for each term an impact list: its documents from the
highest impact down. A search follows the Best Position Algorithm. It reads the lists of an item's
terms side by side and looks up every document met there in full, which also tells where that document
stands in the other lists. A list's best position is the end of its unbroken run of places seen so far,
whether read in order or found by direct access. No document still unseen can score more than what
stands next after the best positions adds up to; once that lies strictly below the k-th best score, the
search ends with nothing missed, ties included. Only the k best of each index go on to the final ranking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caretrail.llm.words import PUNCTUATION, hash_words, in_pieces
from caretrail.session import checkpointed

#: Occurrences of query terms in one index, about 60 bytes each while it is searched.
INDEX_POSTINGS = 2_000_000
#: Characters of items searched for in one pass over the documents, which bounds what each task is sent.
PASS_CHARACTERS = 4_000_000
#: Places read from every list before the first look at the threshold; doubled each time.
FIRST_READ = 8

#: Impacts are below this power of two.
_IMPACT_BITS = 21


class ImpactIndex:
    """The postings of some documents, by document and by falling impact.

    ``terms`` and ``counts`` hold the distinct terms of document 0 and how often each occurs there, then
    those of document 1, and so on; ``first`` says where each document starts, and ends with the total.
    ``lengths`` are the norms of the documents (100 for one of mean length).
    """

    def __init__(self, first: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray, vocabulary: int):
        self.first, self.terms = first, terms
        document = np.repeat(np.arange(len(first) - 1, dtype=np.int32), np.diff(first))
        self.impact = (1_000_000_000 * counts) // (1000 * counts + 8 * lengths[document])
        order = np.argsort((terms.astype(np.int64) << _IMPACT_BITS) - self.impact, kind="stable")
        self.listed, self.listed_impact = document[order], self.impact[order]
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.list_start = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that score ``least`` or more, and their scores; of equal ones the first."""
        weight = np.zeros(len(self.list_start) - 1, np.int64)
        weight[terms] = weights
        at, end = self.list_start[terms].copy(), self.list_start[terms + 1]
        best = at.copy()
        unseen = np.ones(len(self.place) + 1, bool)
        scored = np.zeros(len(self.first) - 1, bool)
        found, scores, read = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], FIRST_READ
        kth = least
        while True:
            upto = np.minimum(at + read, end)
            met = np.unique(np.concatenate([self.listed[a:b] for a, b in zip(at, upto, strict=True)] or [np.zeros(0, np.int32)]))
            met = met[~scored[met]]
            at, read = upto, read * 2
            if len(met):
                scored[met] = True
                sizes = self.first[met + 1] - self.first[met]
                starts = np.cumsum(sizes) - sizes
                postings = np.repeat(self.first[met] - starts, sizes) + np.arange(starts[-1] + sizes[-1])
                gain = weight[self.terms[postings]]
                unseen[self.place[postings[gain > 0]]] = False
                found.append(met)
                scores.append(np.add.reduceat(gain * self.impact[postings], starts))
                top = np.concatenate(scores)
                if len(top) >= k:
                    kth = max(kth, int(np.partition(top, len(top) - k)[len(top) - k]))
            for i, (place, last) in enumerate(zip(best.tolist(), end.tolist(), strict=True)):
                step = int(np.argmax(unseen[place:last])) if place < last else 0
                best[i] = place + step if place < last and unseen[place + step] else last
            open_lists = best < end
            bound = int((weights[open_lists] * self.listed_impact[best[open_lists]]).sum())
            if bound < kth or not open_lists.any():
                break
        found, scores = np.concatenate(found), np.concatenate(scores)
        kept = np.flatnonzero(scores >= kth)
        kept = kept[np.lexsort((found[kept], -scores[kept]))[:k]]
        return found[kept], scores[kept]


def _postings(texts: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``(id, n_terms, terms, counts)`` of every text that has a term: all its terms, and those in the sorted ``vocabulary``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            words, first = hash_words(batch.column("text"), PUNCTUATION)
            place = np.searchsorted(vocabulary, words)
            place[place == len(vocabulary)] = 0
            known = np.flatnonzero(vocabulary[place] == words)
            text = np.searchsorted(first, known, "right") - 1
            held, counts = np.unique(text * len(vocabulary) + place[known], return_counts=True)
            ends = np.searchsorted(held, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (held % len(vocabulary), counts)]
            rows = pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(first)), *lists], ["id", "n_terms", "terms", "counts"])
            yield rows.filter(pa.array(np.diff(first) > 0))

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(counted, f"id {kind}, n_terms bigint, terms array<int>, counts array<int>")


def _holders(postings: DataFrame, vocabulary: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(zero_copy_only=False), minlength=vocabulary)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    holders = np.zeros(vocabulary, np.int64)
    sums = postings.select("terms").mapInArrow(summed, "term bigint, documents bigint").groupBy("term").agg(F.sum("documents").alias("documents"))
    found = sums.toArrow()  # at most one row for each term of this pass
    holders[found["term"].to_numpy()] = found["documents"].to_numpy()
    return holders


def _indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows gathered into tables of about ``INDEX_POSTINGS`` postings, sorted by id, null last."""
    held, size = [], 0
    for batch in batches:
        ends = np.cumsum(pa.compute.list_value_length(batch.column("terms")).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + INDEX_POSTINGS - size, "right")))
            held.append(batch.slice(start, stop - start))
            size += int(ends[stop - 1] - before)
            start = stop
            if size >= INDEX_POSTINGS or start < batch.num_rows:
                yield pa.Table.from_batches(held).sort_by("id")
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).sort_by("id")


def _search_pass(texts: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """The ``k`` best rows of ``texts(id, text)`` for each of ``items(item, text)``, which fit the driver and every task."""
    words, first = hash_words(items["text"].combine_chunks(), PUNCTUATION)
    vocabulary, place = np.unique(words, return_inverse=True)
    queries = [np.unique(place[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
    names = items["item"].combine_chunks()

    postings = checkpointed(_postings(texts, vocabulary if len(vocabulary) else np.zeros(1, np.uint64)))
    totals = postings.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    holders = _holders(postings, max(1, len(vocabulary)))
    weights = np.floor(1000 * np.log((2 * totals.documents + 2) / (2 * holders + 1))).astype(np.int64)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((len(queries), k), np.int64)  # scores found by this task, lowest first
        for rows in _indexes(batches):
            terms, counts = (rows[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
            ends = np.r_[0, np.cumsum(pa.compute.list_value_length(rows["terms"]).to_numpy())]
            lengths = 25 + 75 * rows["n_terms"].to_numpy() * totals.documents // totals.terms
            index = ImpactIndex(ends, terms, counts.astype(np.int64), lengths, len(weights))
            found = [(np.zeros(0, np.int64),) * 3]
            for i, (held, repeats) in enumerate(queries):
                documents, scores = index.search(held, weights[held] * repeats, k, max(1, int(best[i, 0])))
                best[i] = np.sort(np.r_[best[i], scores])[-k:]
                found.append((np.full(len(documents), i), documents, scores))
            item, document, score = map(np.concatenate, zip(*found, strict=True))
            columns = [pa.array(item), names.take(pa.array(item)), rows["id"].combine_chunks().take(pa.array(document)), pa.array(score)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "item", "id", "score"])

    kinds = [f"item {items.schema.metadata[b'item'].decode()}", f"id {postings.schema['id'].dataType.simpleString()}"]
    found = postings.mapInArrow(searched, f"query bigint, {', '.join(kinds)}, score bigint")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))))
    return checkpointed(ranked.where(F.col("rank") <= k).select("item", "rank", "id", "score"))


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text"
) -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` best documents for each item, or all that share a term with it.

    Terms are runs of letters and digits; all characters beyond ASCII count as letters, and only A to Z are
    lower-cased. Of documents with equal scores the smaller id comes first, null last. Null and empty texts
    have no terms and never appear; repeated documents all do. Items repeated with the same text count once;
    different texts under one id, null included, are ranked each on its own. Items are searched for
    in passes of ``PASS_CHARACTERS``, of which the driver holds one at a time. Other columns are left out.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    queries = items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text is not null").distinct()
    size = queries.agg(F.sum(F.length("text") + 20)).first()[0] or 0
    passes = size // PASS_CHARACTERS + 1
    kind = queries.schema["item"].dataType.simpleString()
    found = None
    for i in range(passes):
        chosen = queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i).toArrow()
        part = _search_pass(texts, chosen.replace_schema_metadata({"item": kind}), k)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")
