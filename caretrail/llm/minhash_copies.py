"""Near copies of documents, found through MinHash tables whose keys are combined from few hashes.

Two documents link when the Jaccard similarity of their sets of word shingles reaches a threshold.
A table of locality-sensitive hashing brings together sets that agree in all minhashes of its key.
Many tables are needed to lose no link, and each would need minhashes of its own. Tensored banding
gets by with about the square root of them: it computes two small collections of half keys, and
combines every half key of the first with every one of the second. 24 half keys of 3 minhashes stand for
144 tables of 6. Sets that are 0.85 alike miss each other in all tables once in 45,000 times.

1. Documents with equal sets collapse into one set.
2. Half keys that only one set holds are dropped, and the others combined. Most documents end here.
3. Sets that meet in a table, directly or through others, form a group. A group is looked up in one task:
   each set that is reached checks those it meets in a table, on all their shingles.
4. A group too large for one task is dealt into blocks. Each block also gets the group's most central sets,
   as a family of copies hangs together through its original. The largest component that comes of it is settled.
   Only the sets outside it still meet all blocks, so the work grows with the family and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.llm.components import components
from caretrail.llm.words import in_pieces, mixed, shingle_sets
from caretrail.session import checkpointed

#: Half keys in each of the two collections, and minhashes in a half key.
HALF_KEYS = 12
MINHASHES = 3
#: Shingles that one task compares at a time, about 100 bytes each.
BLOCK_SHINGLES = 500_000
#: Central sets of a large group that each of its blocks gets.
CENTRAL_SETS = 16

_SEEDS = mixed(np.arange(1, 2 * HALF_KEYS * MINHASHES + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def half_keys(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The half keys of each set, first those of one collection, then those of the other.

    ``shingles`` holds the hashed shingles of all sets in turn, none of them empty; ``starts`` says where each starts.
    """
    keys = np.empty((len(starts), 2 * HALF_KEYS), np.uint64)
    for i in range(2 * HALF_KEYS):
        key = np.full(len(starts), i, np.uint64)
        for seed in _SEEDS[i * MINHASHES : (i + 1) * MINHASHES]:
            key = mixed(key + np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), starts))
        keys[:, i] = key
    return keys.view(np.int64)


def _sketched(texts: DataFrame, width: int) -> DataFrame:
    """``(id, text_hash, n_shingles, set_key, halves)`` of every text; no key and no half keys for an empty set."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_pieces(batches, "text"):
            sets = shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            keys = np.zeros(len(sets), np.int64)
            lists = np.zeros((0, 2 * HALF_KEYS), np.int64)
            if len(full):
                shingles, starts = np.concatenate(sets), np.cumsum(sizes)[full] - sizes[full]
                keys[full] = mixed(np.add.reduceat(mixed(shingles + np.uint64(1)), starts)).view(np.int64)
                lists = half_keys(shingles, starts)
            ends = np.r_[0, np.cumsum(sizes > 0) * 2 * HALF_KEYS].astype(np.int32)
            columns = [batch.column("id"), batch.column("text_hash"), pa.array(sizes), pa.array(keys, mask=sizes == 0), pa.ListArray.from_arrays(ends, pa.array(lists.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "n_shingles", "set_key", "halves"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(sketched, f"id {kind}, text_hash bigint, n_shingles bigint, set_key bigint, halves array<bigint>")


def _groups(sets: DataFrame) -> DataFrame:
    """``(set_key, component, holders)``: sets connected by tables, and in how many sets their half keys occur."""
    halves = sets.select("set_key", F.posexplode("halves").alias("place", "half"))
    repeated = halves.groupBy("half").agg(F.count("*").alias("holders")).where("holders > 1")
    side = [F.collect_list(F.when((F.col("place") < HALF_KEYS) == first, F.col("half"))) for first in (True, False)]
    held = halves.join(repeated, "half").groupBy("set_key").agg(side[0].alias("left"), side[1].alias("right"), F.sum("holders").alias("holders"))
    held = checkpointed(held.where((F.size("left") > 0) & (F.size("right") > 0)))
    # The most central set of a table stands for it: that is the same one in most tables of a family, which keeps edges few.
    member = F.struct((-F.col("holders")).alias("rank"), "set_key").alias("member")
    tables = held.select(member, F.explode("left").alias("left"), "right").select("member", "left", F.explode("right").alias("right"))
    tables = tables.select("member", F.xxhash64("left", "right").alias("table_key"))
    met = tables.groupBy("table_key").agg(F.min("member").alias("hub"), F.max("member").alias("last")).where("hub <> last")
    edges = tables.join(met, "table_key").where("member <> hub").select(F.col("member.set_key").alias("a"), F.col("hub.set_key").alias("b")).distinct()
    return components(edges).withColumnRenamed("node", "set_key").join(held.select("set_key", "holders"), "set_key")


def linked_sets(sets: list[np.ndarray], halves: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of the first set of its component, where sets that meet in a table may link."""
    first, left = np.arange(len(sets)), np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    while len(left):
        start, left = left[0], left[1:]
        reached = [start]
        while reached and len(left):
            probe = reached.pop()
            same = halves[left] == halves[probe]
            alike = 100 * np.minimum(sizes[left], sizes[probe]) >= percent * np.maximum(sizes[left], sizes[probe])
            met = left[same[:, :HALF_KEYS].any(axis=1) & same[:, HALF_KEYS:].any(axis=1) & alike]
            if not len(met):
                continue
            items = np.concatenate([sets[i] for i in met])
            place = np.minimum(np.searchsorted(sets[probe], items), sizes[probe] - 1)
            common = np.add.reduceat((sets[probe][place] == items).astype(np.int64), np.cumsum(sizes[met]) - sizes[met])
            found = met[100 * common >= percent * (sizes[met] + sizes[probe] - common)]
            first[found] = start
            reached += found.tolist()
            left = np.setdiff1d(left, found, assume_unique=True)
    return first


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 3, percent: int = 85) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are lower-cased (A to Z). Documents link when ``100 * common >= percent * union`` over their
    sets of ``width``-word shingles; a text of fewer words has its whole sequence as one shingle.
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the rows that have it. A text without
    words, or a null, links with nothing. Rows without an id take part in links and get the smallest id
    found there; if there is none, they are kept. Rows that share an id are kept or not together. Other
    columns of ``docs`` are neither read nor returned. The tables suit thresholds of 80 percent and more.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash"))
    rows = checkpointed(_sketched(texts, width))
    source = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("source")
    sets = checkpointed(rows.where("set_key is not null").groupBy("set_key").agg(source, F.first("n_shingles").alias("n"), F.first("halves").alias("halves")))
    groups = checkpointed(_groups(sets).join(sets, "set_key"))

    # The text of one document for each set that met another.
    wanted = groups.select("set_key", F.col("source.id").alias("source_id"), F.col("source.text_hash").alias("source_hash"))
    same = F.col("id").eqNullSafe(F.col("source_id")) & (F.col("text_hash") == F.col("source_hash"))
    found = texts.join(wanted, same).groupBy("set_key").agg(F.first("text").alias("text"))

    sizes = groups.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.sum("n").alias("total"))
    sizes = checkpointed(sizes)
    small = sizes.where("blocks = 1").agg(F.sum("total")).first()[0] or 0
    shared_places = small // BLOCK_SHINGLES + 1
    dealt = groups.join(sizes, "component").select("set_key", "component", "holders", "n", "halves", "blocks")
    members = checkpointed(dealt.join(found, "set_key").withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("component", "ascending"), ("set_key", "ascending")])
        keys, component = table["set_key"].to_numpy(), table["component"].to_numpy()
        once = np.r_[True, keys[1:] != keys[:-1]]
        table, keys, component = table.filter(pa.array(once)), keys[once], component[once]
        halves = table["halves"].combine_chunks().flatten().to_numpy().reshape(-1, 2 * HALF_KEYS)
        shingles = shingle_sets(table["text"].combine_chunks(), width)
        starts = np.flatnonzero(np.r_[True, component[1:] != component[:-1]])
        ends = np.r_[starts[1:], len(keys)]
        first = [a + linked_sets(shingles[a:b], halves[a:b], percent) for a, b in zip(starts, ends, strict=True)]
        return pa.table({"a": keys, "b": keys[np.concatenate(first)]})

    def linked(dealt: DataFrame) -> DataFrame:
        return checkpointed(dealt.groupBy("large", "i", "j").applyInArrow(link, "a bigint, b bigint"))

    def placed(chosen: DataFrame, large: Column, i: Column, j: Column) -> DataFrame:
        """The sets of ``chosen`` at a place of the given three numbers, or at several if one of them is a list."""
        at = chosen.select("set_key", "component", "halves", "text", large.cast("bigint").alias("large"), i.alias("i"), j.alias("j"))
        for name in ("i", "j"):
            at = at.withColumn(name, F.explode(name)) if at.schema[name].dataType.typeName() == "array" else at
        return at.withColumn("i", F.col("i").cast("bigint"))

    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    zero = F.lit(0)
    large = members.where("blocks > 1")
    ranked = large.withColumn("rank", F.row_number().over(Window.partitionBy("component").orderBy(F.desc("holders"), "set_key")))
    central = ranked.where(F.col("rank") <= CENTRAL_SETS)
    links = linked(
        placed(members.where("blocks = 1"), F.lit(None), F.pmod(F.xxhash64("component"), F.lit(shared_places)), zero)
        .unionByName(placed(large, F.col("component"), F.col("block"), zero)).unionByName(placed(central, F.col("component"), every("blocks"), zero))
    )
    if not sizes.where("blocks > 1").isEmpty():
        labels = components(links).select(F.col("node").alias("set_key"), F.col("component").alias("label"))
        labelled = large.select("set_key", "component", "n").join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))
        settled = labelled.groupBy("component", "label").count().groupBy("component").agg(F.max_by("label", F.struct("count", "label")).alias("settled"))
        outside = checkpointed(labelled.join(settled, "component").where("label <> settled").select("set_key", "component", "n"))
        parts = outside.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("parts"))
        part = F.pmod(F.xxhash64("set_key", F.lit(1)), F.col("parts")).cast("int")
        again = large.join(parts, "component")
        rest = again.join(outside.select("set_key"), "set_key")
        links = links.unionByName(linked(placed(again, F.col("component"), every("parts"), F.col("block")).unionByName(placed(rest, F.col("component"), part, every("blocks")))))

    named = sets.select("set_key", "source").join(components(links).withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    least = named.groupBy("component").agg(F.min("source.id").alias("component_id"))
    copies = rows.select("id", "n_shingles", "set_key").join(named.join(least, "component").select("set_key", "component_id"), "set_key", "left")
    component = F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return copies.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
