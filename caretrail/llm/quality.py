"""Quality rules: plain counts, and the likelihood of a text under trusted texts against the raw corpus.

Words and word pairs are hashed to buckets. How often each bucket occurs in texts known to be good,
and how often in all texts, gives two multinomial models. The mean logarithm of their ratio over the
words and pairs of a text says which model it resembles, whatever its length. Every text is then kept
or not by the same threshold. All texts marked as good make the trusted model, and all labelled ones set the threshold.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.llm.words import SEPARATORS
from caretrail.operators.membership import part_by_keys

BUCKETS = 10_000
#: Words of the raw corpus that the trusted model starts from, so that rare buckets say little.
PRIOR = 1_000
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def bound(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text in order; none for a null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of three words that occurs at least twice in the text."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        places = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = bound(places, lambda p: F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])))
        in_order = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        # Windows that overlap share words: each adds what lies beyond the one before.
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("words"))
        step = lambda s, i: F.struct(i.alias("last"), (s["words"] + F.least(i - s["last"], F.lit(3))).alias("words"))
        return F.aggregate(in_order, start, step, lambda s: s["words"])

    return bound(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` in place of the text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = bound(
        words_of(F.col(text_column)),
        lambda words: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            repeated_words(words).cast("bigint").alias("n_repeat_words"),
        ),
    )
    return docs.select(
        *[c for c in docs.columns if c != text_column],
        counts.alias("counts"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))).cast("bigint").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    )


def ngram_buckets(words: Column) -> Column:
    """The bucket of each word, then of each pair of neighbours."""
    pairs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)), F.lit(BUCKETS)).cast("int"))
    return F.concat(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")), pairs)


def mark_trusted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``docs`` with ``trusted``: true if ``trusted_ids(id)`` has the id, else null.

    Only texts whose id may be among them are shuffled to meet the ids; the others stay where they are.
    """
    ids = trusted_ids.select("id").distinct()
    candidates, others = part_by_keys(docs, "id", ids)
    return candidates.join(ids.withColumn("trusted", F.lit(True)), "id", "left").unionByName(others, allowMissingColumns=True)


def log_ratios(docs: DataFrame, trusted_ids: DataFrame) -> list[float]:
    """For each bucket the log ratio of its share in trusted texts to its share in all of ``docs(id, text)``.

    ``trusted_ids(id)`` says which texts are good. Without any, all ratios are 0 and so are all scores.
    """
    buckets = mark_trusted(docs, trusted_ids).select("trusted", F.explode(bound(words_of(F.col("text")), ngram_buckets)).alias("bucket"))
    counts = {r.bucket: (r.raw, r.target) for r in buckets.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target")).collect()}
    raw_total, target_total = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not target_total:
        return [0.0] * BUCKETS
    ratios = []
    for raw, target in (counts.get(b, (0, 0)) for b in range(BUCKETS)):
        share = (raw + 1) / (raw_total + BUCKETS)
        ratios.append(log((target + PRIOR * share) / (target_total + PRIOR) / share))
    return ratios


def mean_log_ratio(text: Column, ratios: list[float]) -> Column:
    """The mean of ``ratios`` over the words and word pairs of a text; 0 without words."""
    table = F.from_json(F.lit(str(ratios)), "array<double>")
    total = lambda buckets: F.aggregate(buckets, F.lit(0.0), lambda s, b: s + F.get(table, b)) / F.greatest(F.size(buckets), F.lit(1))
    return bound(bound(words_of(text), ngram_buckets), total)


def least_ratio(docs: DataFrame, labels: DataFrame, ratios: list[float]) -> float:
    """The mean log ratio that parts good texts from others, from ``docs(id, text)`` and ``labels(id, good)``."""
    return parting_ratio(quality(docs.select("id", "text"), ratios), labels)


def parting_ratio(scored: DataFrame, labels: DataFrame) -> float:
    """The mean log ratio that parts good texts from others, from rows of ``quality`` with an ``id`` and ``labels(id, good)``.

    Of all steps of a thousandth it is the one where the shares of good texts below and of others above sum to least,
    the middle one if several do. Texts that fail by their counts alone say nothing. Without texts of both kinds it
    is 0, where a text is as likely under either model.
    """
    steps = scored.where("not base_failed").select("id", F.floor(1000 * F.col("log_ratio")).alias("step"))
    scored = steps.join(labels.where("id is not null and good is not null").select("id", "good").distinct(), "id")
    counts = {r.step: (r.good, r.other) for r in scored.groupBy("step").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("other")).collect()}
    good, other = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not good or not other:
        return 0.0
    wrong, below, above = {}, 0, other
    for step in range(min(counts), max(counts) + 2):
        wrong[step] = below * other + above * good
        below, above = below + counts.get(step, (0, 0))[0], above - counts.get(step, (0, 0))[1]
    best = [step for step, n in wrong.items() if n == min(wrong.values())]
    return best[len(best) // 2] / 1000


def passes(least: float) -> Column:
    """Whether a text is kept: it doesn't fail by its counts, and its log ratio is ``least`` or more."""
    return ~F.col("base_failed") & (F.col("log_ratio") >= least)


def quality(docs: DataFrame, ratios: list[float], least: float = 0.0, text_column: str = "text") -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``log_ratio`` and ``kept`` in place of the text.

    ``base_failed`` marks texts of fewer than ``LEAST_WORDS`` words and those in which more than
    ``MOST_REPEATED_PERCENT`` of words repeat; others are kept if their log ratio is ``least`` or more. A null text counts as empty and fails. Every row is
    returned, repeated ones too.
    """
    counted = text_counts(docs.withColumn("log_ratio", mean_log_ratio(F.col(text_column), ratios)), text_column)
    rest = [c for c in counted.columns if c not in ("counts", "log_ratio")]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        counted.select(*rest, "counts.*", "log_ratio").withColumn("base_failed", failed)
        .withColumn("kept", passes(least))
    )
