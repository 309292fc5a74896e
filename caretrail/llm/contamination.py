"""Benchmark contamination: test items that occur in documents, verbatim or with few edits.

An item that may hold up to ``k`` edits is cut into ``k + 1`` pieces. Whatever the edits, one piece
stays whole, so every occurrence holds an exact piece. All pieces go into one automaton, which finds
their hits in a single pass over a text; around each hit Myers' bit-parallel algorithm computes the
edit distance of the whole item.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from caretrail.session import checkpointed

#: Characters of test items that one pass over the documents looks for; more items take more passes.
PASS_CHARACTERS = 2_000_000
EDITS_PER_HUNDRED = 6


def best_match(item: str, masks: dict[str, int], text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where that part ends.

    ``masks`` has, for each character of the item, the bits of its places.
    """
    top, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    plus, minus, distance = full, 0, len(item)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        equal = masks.get(character, 0)
        across = (((equal & plus) + plus) ^ plus) | equal | minus
        up = minus | (full & ~(across | plus))
        down = plus & across
        distance += 1 if up & top else -1 if down & top else 0
        if distance < best[0]:
            best = (distance, end)
        up, down = up << 1, down << 1
        plus = full & (down | ~(across | up))
        minus = up & across & full
    return best


class ItemFinder:
    """Finds test items in texts, each within its own number of edits."""

    def __init__(self, items: list[tuple[object, str]], edits_per_hundred: int):
        import ahocorasick

        self.items = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (item_id, text) in enumerate(items):
            edits = len(text) * edits_per_hundred // 100
            places: dict[str, int] = {}
            for i, character in enumerate(text):
                places[character] = places.get(character, 0) | 1 << i
            self.items.append((item_id, text, places, edits))
            cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(text[start:end], []).append((number, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[object, tuple[int, int]]:
        """For each item in ``text`` its id, the least number of edits, and where that match ends."""
        spans: dict[int, list[list[int]]] = {}
        for last, places in self.automaton.iter(text):
            for number, end in places:
                _, item, _, edits = self.items[number]
                start = max(0, last + 1 - end - edits)
                stop = last + 1 - end + len(item) + edits
                known = spans.setdefault(number, [])
                if known and start <= known[-1][1]:
                    known[-1][0], known[-1][1] = min(start, known[-1][0]), max(stop, known[-1][1])
                else:
                    known.append([start, stop])
        found = {}
        for number, ranges in spans.items():
            item_id, item, places, edits = self.items[number]
            matches = [(d, start + end) for start, stop in ranges for d, end in [best_match(item, places, text[start:stop])] if d <= edits]
            if matches:
                found[item_id] = min([*matches, found.get(item_id, matches[0])])
        return found


def normalised(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def _passes(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items in lists of about ``PASS_CHARACTERS`` characters, those of one id together; empty items are left out."""
    passes = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS + 1
    for i in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i).collect()
        yield [(r.item_id, text) for r in rows if (text := normalised(r.text))]


def contaminated(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", edits_per_hundred: int = EDITS_PER_HUNDRED
) -> DataFrame:
    """``(id, item_id, edits)`` for every test item that a document holds.

    ``items(item_id, text)`` are compared in lower case with white space as single spaces, allowing
    ``edits_per_hundred`` edits for every hundred characters of the item; ``edits`` is the least
    number found. Null and empty texts on either side match nothing. Items with the same id count
    as one, with the fewest edits of any; rows that repeat a document are reported each. Documents pass through tasks as they are
    stored, without a shuffle.
    """
    kind, item_kind = docs.schema[id_column].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    result = None
    for chosen in _passes(items.select("item_id", "text")):

        def found(batches: Iterator[pa.RecordBatch], chosen: list = chosen) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(chosen, edits_per_hundred) if chosen else None
            for batch in batches:
                rows: tuple[list, list, list] = ([], [], [])
                for at, text in enumerate(batch.column("text").to_pylist()):
                    for item_id, (edits, _) in (finder.find(normalised(text)) if finder and text else {}).items():
                        for column, value in zip(rows, (at, item_id, edits), strict=True):
                            column.append(value)
                ids = batch.column("id").take(pa.array(rows[0], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows[1], item_type), pa.array(rows[2], pa.int32())], ["id", "item_id", "edits"])

        item_type = to_arrow_type(items.schema["item_id"].dataType)
        # Each pass is stored before the next items are read, so that the driver holds one list at a time.
        part = checkpointed(texts.mapInArrow(found, f"id {kind}, item_id {item_kind}, edits int"))
        result = part if result is None else result.union(part)
    return result.withColumnRenamed("id", id_column)
