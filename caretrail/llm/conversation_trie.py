"""A prefix trie of conversations: how much of their turns conversations share, and where they part.

A node stands for a distinct sequence of first turns. Tasks read conversations in order and insert them
in batches into a z-fast trie, which keeps one compacted node for each run of turns that all its
conversations share. Compacted nodes are found by hash: each is filed under its handle, the prefix
whose length is the number divisible by the highest power of two between its parent's depth and its
own. A fat binary search probes such lengths and finds where a conversation leaves the trie with about
as many probes as its number of turns has bits, however much it shares.

When a batch is full, its compacted nodes are expanded into a row for each turn on their edges. So a
first turn that a third of all conversations share leaves a task as one row for each batch, and the rows
of all batches are then summed by prefix. Sums over subtrees take one pass for each doubling of depth:
a node adds its sum to the ancestor 1, 2, 4, ... turns above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretrail.session import checkpointed

#: Turns that one batch keeps, about 200 bytes each; a longer conversation is a batch of its own.
BATCH_TURNS = 200_000

ROOT = b"\0" * 16


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    return high & -1 << (low ^ high).bit_length() - 1


class _Node:
    """A run of turns shared by all conversations below, which ends where they part or one of them ends."""

    __slots__ = ("path", "sizes", "top", "depth", "above", "below", "ends", "least")

    def __init__(self, path: list[bytes], sizes: list[int], top: int, depth: int, above: _Node | None):
        #: ``path[d]`` names the first d turns of a conversation here; ``sizes[d]`` is the length of turn d.
        self.path, self.sizes = path, sizes
        self.top, self.depth, self.above = top, depth, above
        self.below: dict[bytes, _Node] = {}
        #: Conversations that end at this depth, and the smallest id of any here.
        self.ends, self.least = 0, None


class ZFastTrie:
    """Conversations as paths of prefix hashes, inserted by fat binary search."""

    def __init__(self):
        self.root = _Node([ROOT], [0], -1, 0, None)
        self.handles: dict[bytes, _Node] = {}
        self.turns = 0

    def _file(self, node: _Node) -> None:
        self.handles[node.path[fattest(node.top, node.depth)]] = node

    def exit_node(self, path: list[bytes]) -> _Node:
        """The deepest node of which ``path`` holds all turns, or the one on whose edge it leaves the trie."""
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            probe = fattest(low, high)
            found = self.handles.get(path[probe])
            if found is None:
                high = probe - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                node, low = found, found.depth
            else:
                return found
        return node.below.get(path[node.depth + 1], node) if node.depth + 1 < len(path) else node

    def insert(self, path: list[bytes], sizes: list[int], conversation: int | str | None) -> None:
        node, length = self.exit_node(path), len(path) - 1
        low, high = max(node.top, 0), min(node.depth, length)
        while low < high:  # how far the path follows the node's edge
            middle = (low + high + 1) // 2
            low, high = (middle, high) if node.path[middle] == path[middle] else (low, middle - 1)
        if low < node.depth:
            upper = _Node(node.path, node.sizes, node.top, low, node.above)
            node.above.below[node.path[node.top + 1]] = upper
            upper.below[node.path[low + 1]] = node
            node.top, node.above, upper.least = low, upper, node.least
            self._file(upper)
            self._file(node)
            node = upper
        if low < length:
            leaf = _Node(path, sizes, low, length, node)
            node.below[path[low + 1]] = leaf
            self._file(leaf)
            self.turns += length - low
            node = leaf
        node.ends += 1
        if conversation is not None and (node.least is None or conversation < node.least):
            node.least = conversation

    def expanded(self) -> Iterator[tuple[_Node, int, int]]:
        """Every node of every edge: its compacted node, its depth and the number of conversations there."""
        order = [self.root]
        for node in order:
            order += node.below.values()
        counts: dict[int, int] = {}
        for node in reversed(order):
            counts[id(node)] = node.ends + sum(counts.pop(id(child)) for child in node.below.values())
            leasts = [child.least for child in node.below.values() if child.least is not None]
            node.least = min(leasts + ([] if node.least is None else [node.least]), default=None)
            for depth in range(node.top + 1, node.depth + 1):
                yield node, depth, counts[id(node)]


def _prefix_nodes(turns: DataFrame) -> DataFrame:
    """A row for each node of each batch, and with ``ends`` set one for each conversation, at the node where it ends.

    ``turns(conversation, real, role, text)`` come sorted, each conversation within one task.
    """
    kind = turns.schema["conversation"].dataType.simpleString()
    schema = pa.schema([
        ("node", pa.binary()), ("depth", pa.int64()), ("above", pa.list_(pa.binary())), ("size", pa.int64()),
        ("conversations", pa.int64()), ("least", turns.select("conversation").limit(0).toArrow().schema[0].type), ("ends", pa.bool_()),
    ])

    def inserted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, ends = ZFastTrie(), []
        path, sizes, current, started = [ROOT], [0], None, False

        def packed(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            held = []
            for row in rows:
                held.append(row)
                if len(held) == 10_000:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
                    held = []
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)

        def flushed() -> Iterator[pa.RecordBatch]:
            def rows() -> Iterator[tuple]:
                for node, depth, count in trie.expanded():
                    above = [node.path[depth - (1 << k)] for k in range(depth.bit_length())]
                    yield node.path[depth], depth, above, node.sizes[depth], count, node.least, False
                for name, conversation in ends:
                    yield name, None, None, None, None, conversation, True

            yield from packed(rows())

        for batch in batches:
            for conversation, real, role, text in zip(*(batch.column(c).to_pylist() for c in ("conversation", "real", "role", "text")), strict=True):
                if not started or conversation != current:
                    if started:
                        trie.insert(path, sizes, current)
                        ends.append((path[-1], current))
                        if trie.turns + len(ends) >= BATCH_TURNS:
                            yield from flushed()
                            trie, ends = ZFastTrie(), []
                    path, sizes, current, started = [ROOT], [0], conversation, True
                if real:
                    role = role.encode()
                    path.append(hashlib.blake2b(b"%s%d %s%s" % (path[-1], len(role), role, text.encode()), digest_size=16).digest())
                    sizes.append(len(text))
        if started:
            trie.insert(path, sizes, current)
            ends.append((path[-1], current))
            yield from flushed()

    columns = f"node binary, depth bigint, above array<binary>, size bigint, conversations bigint, least {kind}, ends boolean"
    return turns.mapInArrow(inserted, columns)


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)`` from ``ends(node, id)``: the hash of each node's ids, ascending and joined by commas.

    Ids are first sorted and joined piece by piece in all tasks, so that a node where very many conversations
    end is left to one task only as some long pieces, of which it holds one at a time.
    """
    kind = ends.schema["id"].dataType.simpleString()

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, ids = batch.column("node").to_pylist(), batch.column("id")
            starts = [i for i in range(len(nodes)) if not i or nodes[i] != nodes[i - 1]]
            written = ids.to_pylist()
            pieces = [",".join(map(str, written[a:b])) for a, b in zip(starts, starts[1:] + [len(nodes)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in starts], pa.binary()), ids.take(pa.array(starts, pa.int64())), pa.array(pieces, pa.string())], ["node", "first", "piece"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist(), strict=True):
                if node != current:
                    if current is not None:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256(piece.encode())
                else:
                    state.update(b"," + piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    pieces = ends.repartitionByRange("node", "id").sortWithinPartitions("node", "id").mapInArrow(joined, f"node binary, first {kind}, piece string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, ends_sha256 string")


def conversation_trie(
    turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role", text_column: str = "text", ids: DataFrame | None = None
) -> DataFrame:
    """The nodes of the prefix trie of all conversations.

    Columns: ``conv_id``, the smallest id of a conversation that starts with the node's turns; ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the nodes without children in its subtree, itself
    included; ``saved_tokens``, the characters that need no second pass if shared turns are read once, summed over
    the subtree; and ``ends_sha256``, the hash of the ids of the conversations that end there.

    A conversation's turns are ordered by ``order_column``, null first, then by role and text. A null role or text
    counts as empty. Turns without an id form one conversation, which counts but gives no id. ``ids`` may name all
    conversations, so that those without turns count too; they end at the root. Without any conversation there are no
    rows. Other columns are left out. One task holds the hashes of all turns of one conversation, not their texts.
    """
    empty = F.lit("")
    rows = turns.select(
        F.col(id_column).alias("conversation"), F.lit(True).alias("real"), F.col(order_column).alias("place"),
        F.coalesce(role_column, empty).alias("role"), F.coalesce(text_column, empty).alias("text"),
    )
    if ids is not None:
        none = F.lit(None).cast(rows.schema["place"].dataType)
        rows = rows.unionByName(ids.select(F.col(id_column).alias("conversation"), F.lit(False).alias("real"), none.alias("place"), empty.alias("role"), empty.alias("text")))
    ordered = rows.repartition("conversation").sortWithinPartitions("conversation", "real", F.asc_nulls_first("place"), "role", "text")
    found = checkpointed(_prefix_nodes(ordered.drop("place")))

    nodes = found.where("not ends").groupBy("node").agg(
        F.first("depth").alias("depth"), F.first("above").alias("above"), F.first("size").alias("size"),
        F.sum("conversations").alias("n_convs"), F.min("least").alias("conv_id"),
    )
    nodes = checkpointed(nodes)
    children = nodes.where("depth > 0").groupBy(F.col("above")[0].alias("node")).agg(F.count("*").alias("n_children"))
    summed = checkpointed(
        nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("bigint")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("size"))
    )
    deepest, step = summed.agg(F.max("depth")).first()[0] or 0, 0
    while 1 << step <= deepest:
        below = summed.where(F.col("depth") >= 1 << step).groupBy(F.col("above")[step].alias("node"))
        more = below.agg(F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        summed = checkpointed(
            summed.join(more, "node", "left")
            .withColumn("n_leaves", F.col("n_leaves") + F.coalesce("leaves", F.lit(0)))
            .withColumn("saved_tokens", F.col("saved_tokens") + F.coalesce("saved", F.lit(0))).drop("leaves", "saved")
        )
        step += 1

    ends = checkpointed(found.where("ends and least is not null").select("node", F.col("least").alias("id")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        summed.withColumn("parent", F.when(F.col("depth") > 0, F.col("above")[0])).join(parents, "parent", "left").join(_hashed_ids(ends), "node", "left")
        .select(
            F.col("conv_id").alias(id_column), "depth", F.col("parent_conv_id").alias(f"parent_{id_column}"), "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(empty.cast("binary"), 256)).alias("ends_sha256"),
        )
    )
