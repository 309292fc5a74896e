from __future__ import annotations

import random
import re

from caretrail.llm.secrets import BASE_RULES, Rule, scan_secrets

#: The same rules for Python, with the least length of what counts.
PLAIN = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"(AKIA[A-Z0-9]+)", 1, 20),
    "hex": (r"([0-9a-f]+)", 1, 24),
}


def expected(text: str | None) -> list[tuple]:
    found = [(m.start(), i, m.end(), kind) for i, (kind, (p, g, n)) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if len(m[g]) >= n]
    return sorted(found)


def made_up_texts() -> list[str | None]:
    """Made-up texts full of things that look like credentials; none is real."""
    rng = random.Random(1)
    parts = ["password", "Token", "SECRET", "api_key", "APIKEY", "=", ": ", '"', "'", " ", "\n", "é\U0001f600", "abc", "abcdef", "AKIA", "Q7" * 8, "0123456789abcdef", "token=token:abcdefgh", "x"]
    return [None, "", "f" * 30_000] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(300)]


def test_spans_equal_those_of_plain_search(spark, tmp_path):
    texts = made_up_texts()
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)] + [(1000 + i, t, "x") for i, t in enumerate(texts[:50])] + [(5, texts[5], "x")]
    versions = spark.createDataFrame(rows, "path long, text string, blob string").repartition(4)
    result = scan_secrets(versions, str(tmp_path / "ledger"), ["path"], rules=BASE_RULES).collect()
    assert sorted((str(r.path), [tuple(s) for s in r.spans]) for r in result) == sorted((str(i), expected(t)) for i, t, _ in rows)
    assert sum(len(r.spans) for r in result) > 300


def test_only_unseen_texts_and_rules_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    table = lambda rows: spark.createDataFrame(rows, "path string, text string")
    scanned = lambda: sorted((r.blob[:4], sorted(x.split("-")[0] for x in r.rules)) for r in spark.read.parquet(ledger).collect())
    word = Rule("word", "made-up-[a-z]+")
    scan_secrets(table([("a", "made-up-one"), ("b", "made-up-one"), ("c", "two")]), ledger, ["path"], rules=(word,)).collect()
    assert [r for _, r in scanned()] == [["word"]] * 2
    result = scan_secrets(table([("a", "made-up-one"), ("d", "two"), ("e", "three")]), ledger, ["path"], rules=(word, BASE_RULES[2])).collect()
    assert sorted(r for _, r in scanned()) == [["hex"]] * 2 + [["hex", "word"]] + [["word"]] * 2
    assert {r.path: len(r.spans) for r in result} == {"a": 1, "d": 0, "e": 0}
    assert scan_secrets(table([]), str(tmp_path / "new"), ["path"]).collect() == []


def test_a_changed_rule_leaves_no_old_findings(spark, tmp_path):
    table = spark.createDataFrame([("a", "made-up-one made-up-22")], "path string, text string")
    spans = lambda pattern: [(s.start, s.end) for s in scan_secrets(table, str(tmp_path / "ledger"), ["path"], rules=(Rule("word", pattern),)).first().spans]
    assert spans("made-up-[a-z]+") == [(0, 11)]
    assert spans("made-up-[0-9]+") == [(12, 22)]
    assert spans("made-up-[a-z]+") == [(0, 11)]


def test_many_findings_in_one_text(spark, tmp_path):
    """A made-up text of 60,000 keys; time that grew with the square of their number would take many minutes."""
    text = "".join(f"token={i:06} é " for i in range(60_000))
    found = scan_secrets(spark.createDataFrame([(1, text)], "path int, text string"), str(tmp_path / "ledger"), ["path"]).first().spans
    assert [(s.start, s.end) for s in found] == [(15 * i, 15 * i + 12) for i in range(60_000)]


def test_keys_and_tokens_of_the_other_rules(spark, tmp_path):
    """Headers and tokens made up for this test."""
    token = "ghp_" + "a1B2" * 9
    text = f"-----BEGIN RSA PRIVATE KEY-----\n{token}\n{token[:-1]} -----BEGIN PRIVATE KEY----- -----BEGIN PUBLIC KEY-----"
    found = scan_secrets(spark.createDataFrame([(1, text)], "path int, text string"), str(tmp_path / "ledger"), ["path"]).first().spans
    assert [(s.kind, text[s.start : s.end]) for s in found] == [
        ("pem", "-----BEGIN RSA PRIVATE KEY-----"), ("host", token), ("pem", "-----BEGIN PRIVATE KEY-----"),
    ]
