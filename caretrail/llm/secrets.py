"""Secrets in every version of every text, each distinct text scanned once.

A text is known by its SHA-256 digest, like a blob of a version store. A ledger, a Parquet table that
outlives the run, records which rules each blob has been scanned with and what they found. A run scans
only blobs and rules that the ledger doesn't have together, appends to it, and joins the findings back
to every place where a blob occurs. A changed rule has another version and is scanned anew.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.session import checkpointed, read_parquet_or_empty


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and not overlapping; those whose ``group`` has fewer than ``least`` characters are left out."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr((self.pattern, self.group, self.least)).encode()).hexdigest()[:12]}"


#: Values given to names that mean secrets, cloud access keys, and long runs of hexadecimal digits.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]{16,}"),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: Headers of private keys, and tokens that code hosts issue.
MORE_RULES = (
    Rule("pem", "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("host", "gh[opsur]_[A-Za-z0-9]{36,}"),
)
SPANS = "array<struct<start: bigint, rule: int, end: bigint, kind: string, version: string>>"
#: Matches whose places are added up in one go; a text with more takes several.
MATCHES = 256
LEDGER = f"blob string, rules array<string>, spans {SPANS}"


def spans(text: Column, rule: Rule, number: int) -> Column:
    """What ``rule`` finds in ``text``, with places in characters. ``number`` ranks rules that start at one place."""
    pattern = F.lit(rule.pattern)
    # Texts between the matches, the matches and their values: lengths add up to places.
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("value"),
    )

    def walk(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + part["match"]
        found = F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"))
        return F.struct(end.alias("at"), F.when(part["value"] >= rule.least, F.concat(state["spans"], F.array(found))).otherwise(state["spans"]).alias("spans"))

    def walk_some(state: Column, first: Column) -> Column:
        # Adding to a long list copies it, so a text's findings are joined some hundred at a time.
        start = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
        some = F.aggregate(F.slice(state["parts"], first, F.lit(MATCHES)), start, walk)
        return F.struct(some["at"].alias("at"), F.concat(state["spans"], some["spans"]).alias("spans"), state["parts"].alias("parts"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"), parts.alias("parts"))
    firsts = F.sequence(F.lit(1), F.size(parts), F.lit(MATCHES))
    # Most texts hold nothing; they cost one search.
    return F.when(text.rlike(rule.pattern), F.aggregate(firsts, start, walk_some, lambda s: s["spans"])).otherwise(none)


def scan_secrets(
    versions: DataFrame, ledger: str, key_columns: list[str], text_column: str = "text", rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES
) -> DataFrame:
    """``key_columns``, ``blob`` and ``spans`` (by start, then in the order of ``rules``) for every row of ``versions``.

    ``ledger`` is a folder that this function alone writes to. A null text counts as empty. Rows may
    repeat, and keys may be null; every row is returned. Other columns are left out.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = read_parquet_or_empty(spark, ledger, LEDGER)
    scanned = known.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("scanned"))
    due = F.array_except(F.array(*[F.lit(r.version) for r in rules]), F.coalesce("scanned", F.array().cast("array<string>")))
    seen = versions.select(F.sha2(text, 256).alias("blob")).distinct()
    unseen = checkpointed(seen.join(scanned, "blob", "left").select("blob", due.alias("due")).where(F.size("due") > 0))
    if not unseen.isEmpty():
        contents = versions.select(F.sha2(text, 256).alias("blob"), text.alias("content")).groupBy("blob").agg(F.first("content").alias("content"))
        found = [F.when(F.array_contains("due", r.version), spans(F.col("content"), r, i)).otherwise(F.array().cast(SPANS)) for i, r in enumerate(rules)]
        contents.join(unseen, "blob").select("blob", F.col("due").alias("rules"), F.concat(*found).alias("spans")).write.mode("append").parquet(ledger)

    current = F.filter(F.flatten(F.collect_list("spans")), lambda s: s["version"].isin([r.version for r in rules]))
    kept = F.transform(current, lambda s: F.struct(*[s[c].alias(c) for c in ("start", "rule", "end", "kind")]))
    findings = read_parquet_or_empty(spark, ledger, LEDGER).groupBy("blob").agg(F.array_sort(F.array_distinct(kept)).alias("spans"))
    return versions.select(*key_columns, F.sha2(text, 256).alias("blob")).join(findings, "blob").select(*key_columns, "blob", "spans")
