"""Near-duplicate documents: an exact Jaccard join of word-shingle sets through prefix trees.

Two documents link when the Jaccard similarity of their sets of word shingles reaches a
threshold. The join runs in four steps, none of which compares all pairs or gathers all
documents in one place:

1. Documents with equal sets collapse into one set, known by a fingerprint.
2. Shingles meet by hash to learn in how many sets they occur. One occurring in a single set
   cannot help a link, so a set needs at least ``threshold`` of its shingles to be shared ones;
   most documents of a corpus end here. The others keep their shared shingles in a global order,
   rarest first.
3. Linked sets must share one of their rarest few shingles (as many as may be missing, plus one).
   Sets connected through such shingles form groups.
4. Each group stores its sets in a trie. A set is looked up by walking the trie: overlap counted
   on a shared path counts for all sets below it, and a subtree is left as soon as the shingles
   that remain cannot reach the threshold. Sets found are taken out of the trie and looked up in
   turn, so a group of many copies costs one lookup for each of them and no list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.llm.components import components
from caretrail.llm.words import in_pieces, mixed, shingle_sets
from caretrail.session import checkpointed

#: Shingles that meet in one group, about, whatever the size of the corpus; one takes some 30 bytes of a task's memory.
GROUP_SHINGLES = 4_000_000


def _fingerprint(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a set, the same for equal sets."""
    return int(mixed(mixed(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def set_sizes(texts: DataFrame, width: int) -> DataFrame:
    """``(id, n_shingles, set_key)`` for each row of ``texts(id, text)``; no key for an empty set."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            keys = pa.array([_fingerprint(s) if len(s) else None for s in sets], pa.int64())
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, keys], ["id", "n_shingles", "set_key"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(measured, f"id {kind}, n_shingles bigint, set_key bigint")


def _packed(owner: np.ndarray, items: np.ndarray, name: str, place: np.ndarray) -> pa.Table:
    """Items as one row for each place that they go to, each run of one owner's items with its length."""
    order = np.argsort(place.astype(np.uint16) if len(place) and place.max() < 1 << 16 else place, kind="stable")
    place, owner, items = place[order], owner[order], items[order]
    change = np.r_[True, place[1:] != place[:-1]][: len(place)]
    run = np.flatnonzero(change | np.r_[True, owner[1:] != owner[:-1]][: len(place)])
    first = np.flatnonzero(change)
    runs = np.r_[np.searchsorted(run, first), len(run)].astype(np.int32)
    lengths = np.diff(np.r_[run, len(items)]).astype(np.int32)
    lists = [pa.ListArray.from_arrays(runs, owner[run]), pa.ListArray.from_arrays(runs, lengths), pa.ListArray.from_arrays(np.r_[first, len(items)].astype(np.int32), items)]
    return pa.Table.from_arrays([pa.array(place[first]), *lists], [name, "set_keys", "lengths", "items"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The owner of each item, and the items."""
    owners, lengths, items = (table[c].combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("set_keys", "lengths", "items"))
    return np.repeat(owners, lengths), items


def shared_shingles(texts: DataFrame, width: int, buckets: int) -> DataFrame:
    """``(set_key, shingles)``: of every set, the shingles that occur in other sets too, rarest first.

    Shingles travel in packed arrays, one for each bucket of hashes and batch of documents: a third
    of the bytes that a row for each would take. A shingle is known by its bucket and 32 bits; above
    them stands the magnitude of its count, which makes the plain order of the numbers the global one.
    """

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            sets = {_fingerprint(s): s for s in shingle_sets(batch.column("text"), width) if len(s)}
            if not sets:
                continue
            keys = np.fromiter(sets, np.int64, len(sets))
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
            hashes = np.concatenate(list(sets.values()))
            bucket = ((hashes >> np.uint64(33)) % np.uint64(buckets)).astype(np.int32)
            yield from _packed(keys[owner], hashes.astype(np.uint32).view(np.int32), "bucket", bucket).to_batches()

    def met(table: pa.Table) -> pa.Table:
        owner, low = _unpacked(table)
        low = low.view(np.uint32)
        order = np.argsort(low)
        start = np.flatnonzero(np.r_[True, np.diff(low[order]) != 0])
        count = np.diff(np.r_[start, len(low)])
        owners = owner[order]
        several = np.minimum.reduceat(owners, start) != np.maximum.reduceat(owners, start)
        weight = np.empty(len(low), np.uint64)
        weight[order] = np.repeat(np.where(several, np.log2(count).astype(np.uint64) + 1, 0).astype(np.uint64), count)
        at = np.flatnonzero(weight)
        bucket = np.uint64(table["bucket"][0].as_py())
        token = (weight[at] << np.uint64(57) | bucket << np.uint64(32) | low[at]).view(np.int64)
        return _packed(owner[at], token, "home", (owner[at] % buckets).astype(np.int32))

    def gathered(table: pa.Table) -> pa.Table:
        owner, token = _unpacked(table)
        order = np.lexsort((token, owner))
        owner, token = owner[order], token[order]
        once = np.r_[True, (owner[1:] != owner[:-1]) | (token[1:] != token[:-1])]  # copies of a text send the same
        owner, token = owner[once], token[once]
        first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        return pa.table({"set_key": owner[first], "shingles": pa.ListArray.from_arrays(np.r_[first, len(owner)].astype(np.int32), token)})

    columns = "set_keys array<bigint>, lengths array<int>, items"
    packed = texts.select("text").mapInArrow(dealt, f"bucket int, {columns} array<int>")
    found = packed.groupBy("bucket").applyInArrow(met, f"home int, {columns} array<bigint>")
    return found.groupBy("home").applyInArrow(gathered, "set_key bigint, shingles array<bigint>")


class _Node:
    """A path of a trie: the items on it, what lies below, and how many sets are still to be found there."""

    __slots__ = ("items", "above", "below", "sets", "left", "least_size", "most_below")

    def __init__(self, items: np.ndarray, above: _Node | None):
        self.items, self.above = items, above
        self.below: dict[int, _Node] = {}
        self.sets: list[int] = []
        self.left, self.least_size, self.most_below = 0, 1 << 62, 0


def linked_sets(sets: list[np.ndarray], sizes: list[int], percent: int) -> list[int]:
    """For each set the index of the first set of its component under Jaccard links.

    ``sets`` hold sorted items (the shared ones), ``sizes`` the numbers of all items. Sets link when
    ``100 * common >= percent * (items of both)``.
    """
    root = _Node(np.zeros(0, np.int64), None)
    ends: list[_Node] = []
    for items, size in zip(sets, sizes, strict=True):
        node, at = root, 0
        while at < len(items):
            child = node.below.get(int(items[at]))
            if child is None:
                child = node.below[int(items[at])] = _Node(items[at:], node)
                node, at = child, len(items)
                break
            n = min(len(child.items), len(items) - at)
            differ = np.flatnonzero(child.items[:n] != items[at : at + n])
            same = int(differ[0]) if len(differ) else n
            if same < len(child.items):  # the path forks here
                fork = _Node(child.items[:same], node)
                fork.left, fork.least_size = child.left, child.least_size
                fork.most_below = child.most_below + len(child.items) - same
                node.below[int(items[at])] = fork
                child.items, child.above = child.items[same:], fork
                fork.below[int(child.items[0])] = child
                child = fork
            node, at = child, at + same
        node.sets.append(len(ends))
        ends.append(node)
        under = 0
        while node is not None:
            node.left += 1
            node.least_size, node.most_below = min(node.least_size, size), max(node.most_below, under)
            under += len(node.items)
            node = node.above

    first = [-1] * len(sets)
    present = np.zeros(1 + max((int(s[-1]) for s in sets if len(s)), default=0), bool)

    def take(i: int, start: int) -> None:
        first[i] = start
        node = ends[i]
        while node is not None:
            node.left -= 1
            node = node.above

    for start in range(len(sets)):
        if first[start] >= 0:
            continue
        take(start, start)
        queue = [start]
        while queue and root.left:
            probe = queue.pop()
            items, size = sets[probe], sizes[probe]
            present[items] = True
            walk = [(node, 0) for node in root.below.values()]
            while walk:
                node, common = walk.pop()
                if not node.left:
                    continue
                common += int(np.count_nonzero(present[node.items]))
                ahead = len(items) - int(np.searchsorted(items, node.items[-1], "right"))
                if (100 + percent) * (common + min(ahead, node.most_below)) < percent * (size + node.least_size):
                    continue
                for i in node.sets:
                    if first[i] < 0 and (100 + percent) * common >= percent * (size + sizes[i]):
                        take(i, start)
                        queue.append(i)
                walk += [(child, common) for child in node.below.values()]
            present[items] = False
    return first


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80, block: int = 4096
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Words are lower-cased (A to Z). Documents link when ``100 * common >= percent * union`` over
    their sets of ``width``-word shingles; ``component_id`` is the smallest id reachable by links.
    A text without words, or a null, links with nothing. Rows with a null id keep their size, take
    part in links, and get the smallest id found there, null if there is none. Repeated rows are
    members of one component. Other columns of ``docs`` are neither read nor returned.

    Groups above ``block`` sets are split into blocks, every two of which meet in a task of their own.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sizes = checkpointed(set_sizes(texts, width))
    sets = sizes.where("set_key is not null").groupBy("set_key").agg(F.first("n_shingles").alias("n"), F.min("id").alias("first_id"))

    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // GROUP_SHINGLES))
    needed = F.ceil(F.col("n") * percent / 100).cast("int")
    shared = checkpointed(
        shared_shingles(texts, width, buckets).join(sets.select("set_key", "n"), "set_key").where(F.size("shingles") >= needed)
    )
    rare = shared.select("set_key", F.explode(F.slice("shingles", 1, F.size("shingles") - needed + 1)).alias("shingle"))
    lowest = rare.groupBy("shingle").agg(F.min("set_key").alias("b"), F.max("set_key").alias("top")).where("b <> top")
    near = rare.join(lowest, "shingle").select(F.col("set_key").alias("a"), "b").where("a <> b").distinct()
    groups = components(near).withColumnRenamed("node", "set_key")

    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    met = (
        shared.join(groups, "set_key").join(blocks, "component")
        .select("component", "set_key", "n", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_key", "n", "shingles")
    )

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("set_key")
        keys, n = table["set_key"].to_numpy(), table["n"].to_pylist()
        lists = table["shingles"].combine_chunks()
        flat, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())
        items, rank = np.unique(flat, return_inverse=True)
        # Most frequent first: copies then share long paths from the root.
        rank = len(items) - 1 - rank
        first = linked_sets([np.sort(s) for s in np.split(rank, ends[:-1])], n, percent)
        return pa.table({"a": keys, "b": keys[first]})

    links = met.groupBy("component", "i", "j").applyInArrow(link, "a bigint, b bigint")
    linked = components(links).withColumnRenamed("node", "set_key")
    named = sets.join(linked, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(least, "component").select("set_key", "component_id")
    return sizes.join(members, "set_key", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )
