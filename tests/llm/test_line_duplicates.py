from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from caretrail.llm.line_duplicates import LEAST_UNITS, repeated_lines, without_lines


def one_edit_apart(a: tuple, b: tuple) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def units(words: tuple) -> tuple:
    return words if len(words) >= LEAST_UNITS else tuple(" ".join(words))


def near(a: tuple, b: tuple) -> bool:
    """Whether lines are one word apart, or one character if both have few words."""
    same_kind = (len(a) >= LEAST_UNITS) == (len(b) >= LEAST_UNITS)
    return same_kind and min(len(units(a)), len(units(b))) >= LEAST_UNITS and one_edit_apart(units(a), units(b))


def brute_force(rows: list[tuple]) -> dict:
    lines = []
    for doc, text in sorted(rows):
        for number, line in enumerate((text or "").split("\n")):
            if words := tuple(re.findall(r"[^\x20\x09-\x0D]+", line.lower())):
                lines.append((doc, number, words))
    firsts: dict[tuple, int] = {}
    for i, (_, _, words) in enumerate(lines):
        firsts.setdefault(words, i)
    result: dict = {}
    for i, (doc, number, words) in enumerate(lines):
        count, repeated = result.setdefault(doc, (0, []))
        close = any(j < firsts[words] and near(words, other) for other, j in firsts.items())
        result[doc] = (count + 1, repeated + [number] * (close or firsts[words] < i))
    return result


def test_repeated_lines_equal_those_of_all_pairs(spark):
    rng = random.Random(1)
    families = [[rng.choice("abcdefgh") for _ in range(rng.choice([1, 3, 8, 9, 15, 30]))] for _ in range(40)]
    rows = [(900, None), (901, ""), (902, "\n \n")]
    for doc in range(150):
        lines = []
        for _ in range(rng.randint(1, 6)):
            words = list(rng.choice(families))
            for _ in range(rng.choice([0, 1, 1, 2])):
                at = rng.randrange(len(words) + 1)
                words[at : at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["x"]])
            lines.append(rng.choice([" ", "  "]).join(words))
        rows.append((doc * 7 % 150, "\n".join(lines)))
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, line int").repartition(4)
    result = {r.doc_id: (r.n_lines, r.repeated) for r in repeated_lines(docs).collect()}
    assert result == brute_force(rows)
    assert repeated_lines(docs.where("false")).collect() == []


def test_repeated_rows_and_null_ids(spark):
    line = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(1, line), (1, line), (None, "short"), (2, f"x\n{line} ten\nshort")], "doc_id long, text string")
    assert {r.doc_id: (r.n_lines, r.repeated) for r in repeated_lines(docs).collect()} == {None: (1, []), 1: (1, []), 2: (3, [1, 2])}
    texts = spark.createDataFrame([("a\nb\n\nc", [1, 3]), ("a", None), (None, [0])], "text string, lines array<int>")
    assert [r.t for r in texts.select(without_lines(F.col("text"), F.col("lines")).alias("t")).collect()] == ["a\n", "a", None]


def test_short_lines_one_character_apart(spark):
    rows = [(1, "the thertion."), (2, "The,  thertion."), (3, "caf\u00e9 au lait"), (4, "cafe au lait\nshort"), (5, "shirt\nthe thirtian.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.repeated for r in repeated_lines(docs).collect()} == {1: [], 2: [0], 3: [], 4: [0], 5: []}
