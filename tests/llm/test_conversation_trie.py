from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from caretrail.llm import conversation_trie as module
from caretrail.llm.conversation_trie import ZFastTrie, conversation_trie, fattest


def brute_force(conversations: dict) -> list[tuple]:
    """All prefixes of all conversations, each with its members, compared one by one."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    least = lambda node: min((c for c in members[node] if c is not None), default=None)
    rows = []
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if c is not None and len(conversations[c]) == len(node))
        rows.append((
            least(node), len(node), least(node[:-1]) if node else None, len(convs), sum(n != () and n[:-1] == node for n in members),
            sum(n not in inner for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def made_up_conversations(seed: int, count: int) -> dict:
    """Chats invented for this test, many of which share their first turns or end where others go on."""
    rng = random.Random(seed)
    conversations = {}
    for c in rng.sample(range(10 * count), count):
        turns = []
        if conversations and rng.random() < 0.8:
            turns = rng.choice([*conversations.values()])
            turns = turns[: rng.randint(0, len(turns))]
        turns = turns + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "é", "yes", "no thanks", "why?"])) for _ in range(rng.choice([0, 0, 1, 2, 9]))]
        conversations[c] = turns
    return conversations


@pytest.mark.parametrize("batch", [200_000, 30])
def test_nodes_equal_those_of_all_prefixes(spark, monkeypatch, batch):
    monkeypatch.setattr(module, "BATCH_TURNS", batch)
    conversations = made_up_conversations(1, 250) | {None: [("user", "yes"), ("", "no id")]}
    rows = [(c, i if i else None, r or None, t or None, 5) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    result = [tuple(r) for r in conversation_trie(turns, ids=ids).collect()]
    assert sorted(result, key=str) == sorted(brute_force(conversations), key=str)


def test_no_turns_give_no_nodes_and_ids_may_be_text(spark):
    turns = spark.createDataFrame([("b", 1, "user", "x"), ("a", 1, "user", "x"), ("a", 1, "user", "x")], "c string, n int, role string, text string")
    assert conversation_trie(turns.where("false"), "c", "n").collect() == []
    result = sorted(tuple(r)[:7] for r in conversation_trie(turns, "c", "n").collect())
    assert result == [("a", 0, None, 2, 1, 1, 1), ("a", 1, "a", 2, 1, 1, 1), ("a", 2, "a", 1, 0, 1, 0)]


def test_a_long_conversation_is_found_with_few_probes():
    assert [fattest(0, 7), fattest(4, 7), fattest(5, 7), fattest(7, 9), fattest(-1, 0)] == [4, 6, 6, 8, 0]
    trie, names = ZFastTrie(), lambda text: [module.ROOT] + [text[: i + 1].encode() for i in range(len(text))]
    long = "ab" * 2000
    for i, text in enumerate([long, long[:1500], long[:1500] + "x", "b", long[:3000] + "y"]):
        trie.insert(names(text), [1] * (len(text) + 1), i)
    probes = []
    trie.handles = type("Counted", (dict,), {"get": lambda self, key: (probes.append(key), dict.get(self, key))[1]})(trie.handles)
    node = trie.exit_node(names(long[:2500]))
    assert (node.top, node.depth) == (1500, 3000) and len(probes) <= 12
