"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix should hold it. Among all rates that give
each source its target number of words, with no document above ``MOST_COPIES``, those closest to
"once each" in relative entropy are ``min(MOST_COPIES, exp(multiplier * size))``, with one multiplier
for each source: rates tilt exponentially with the size of a document. Newton's method finds the
multipliers from the convex dual problem. The rates are then rounded into whole copies so that the
words of each source stay near its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretrail.llm.words import SEPARATORS
from caretrail.session import checkpointed

MOST_COPIES = 2
WEIGHTS = (3, 1, 2)
SHARE_PERCENT = 150
MAX_STEPS = 60


def word_count(text: Column) -> Column:
    """Words of a text; 0 for a null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")).cast("bigint")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share_percent: int = SHARE_PERCENT) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size)``, one row for each source.

    Sources take the weights in turn, by code point, null last. Together they get ``share_percent``
    of all words; none gets more than ``MOST_COPIES`` times its own, and what is cut off goes to the
    others by weight. The level (words for each unit of weight) at which that comes out even follows
    from the sources in the order in which they reach their limits.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    named = Window.orderBy(F.col("source").isNull(), "source")
    limit = F.col("source_size") * MOST_COPIES
    reached = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before, after = reached.rowsBetween(Window.unboundedPreceding, -1), reached.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(named) - 1) % len(weights) + 1).cast("int"))
    level = (F.sum("source_size").over(everything) * share_percent / 100 - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    # The first source in that order that the level does not fill sets it for all later ones.
    levels = sources.withColumn("weight", weight).withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= limit)
    common = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return levels.withColumn("common", common).select(
        "source", "source_size", F.least(limit.cast("double"), F.coalesce(F.col("common") * F.col("weight"), limit.cast("double"))).alias("target")
    )


def balanced_rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``(source, size, n, rate)`` from the counts ``(source, size, n)`` of documents by size.

    Newton steps run on all sources at once, each step one aggregation. A step that would leave the
    range known to hold the multiplier halves that range instead. Rates that don't settle are an error.
    """
    same = F.col("t.source").eqNullSafe(F.col("s.source"))
    # A size relative to the mean keeps multipliers near 1 whatever the length of texts.
    relative = F.try_divide(F.col("size") * F.col("documents"), F.col("source_size"))
    full = F.col("target") >= MOST_COPIES * F.col("source_size")
    capped = full | (F.col("m") * relative >= F.log(F.lit(float(MOST_COPIES))))
    # A source without words has nothing to balance: its documents stay as they are.
    rate = F.when(F.col("source_size") == 0, 1.0).when(capped, F.lit(float(MOST_COPIES))).otherwise(F.exp(F.col("m") * relative))
    words = F.col("n") * F.col("size") * rate
    documents = sizes.groupBy("source").agg(F.sum("n").alias("documents"))
    state = checkpointed(
        targets.alias("t").join(documents.alias("s"), same)
        .select("t.source", "source_size", "target", "documents", F.lit(0.0).alias("m"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high"))
    )
    for _ in range(MAX_STEPS):
        sums = (
            sizes.alias("s").join(state.alias("t"), same).groupBy("t.source", "source_size", "target", "documents", "m", "low", "high")
            .agg(F.sum(words).alias("words"), F.sum(F.when(~capped, words * relative).otherwise(0.0)).alias("slope"))
        )
        excess = F.col("words") - F.col("target")
        low, high = F.when(excess > 0, F.col("low")).otherwise(F.col("m")), F.when(excess > 0, F.col("m")).otherwise(F.col("high"))
        newton = F.col("m") - F.try_divide(excess, F.col("slope"))
        done = full | (F.abs(excess) <= 1e-6 * F.col("target"))
        step = F.when(done, F.col("m")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        state = checkpointed(sums.select("source", "source_size", "target", "documents", step.alias("m"), low.alias("low"), high.alias("high"), done.alias("done")))
        if state.where("not done").isEmpty():
            break
    else:
        raise RuntimeError(f"the rates of some sources did not settle in {MAX_STEPS} steps")
    return sizes.alias("s").join(state.alias("t"), same).select("s.source", "size", "n", rate.alias("rate"))


def mixed_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", salts: int = 256, order_column: str | None = None
) -> DataFrame:
    """``(id, source, size, source_size, target, copies)`` for every row of ``docs``; the mix takes ``copies`` of it.

    A source's documents line up by size, and rates add up along the line; a document gets as many
    copies as whole numbers the sum passes at its place. Any stretch of the line thus has its due
    number of copies, which keeps the words of a source within about one long document of its
    target. Equal sizes line up by a hash of ``order_column`` (the id unless given), in ``salts`` groups,
    so that no task holds all documents of one size. The result depends on the rows alone, not on their order.

    A null text has size 0; a null source is a source of its own. Texts without words keep one copy
    or so and take nothing. Repeated rows are documents of their own.
    """
    order = F.xxhash64(F.col(order_column or id_column).cast("string")).alias("order")
    rows = checkpointed(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), order)
        .withColumn("salt", F.pmod("order", F.lit(salts)).cast("int"))
    )
    groups = checkpointed(rows.groupBy("source", "size", "salt").agg(F.count("*").alias("members")))
    sizes = checkpointed(groups.groupBy("source", "size").agg(F.sum("members").alias("n")))
    sources = sizes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = checkpointed(source_targets(sources))

    line = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    starts = balanced_rates(sizes, targets).withColumn("start", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(line), F.lit(0.0)))
    earlier = Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("earlier", F.coalesce(F.sum("members").over(earlier), F.lit(0)))

    def match(left: str, right: str, *columns: str) -> Column:
        return F.expr(" and ".join(f"{left}.{c} <=> {right}.{c}" for c in columns))

    places = (
        groups.alias("g").join(starts.alias("s"), match("g", "s", "source", "size"))
        .join(targets.alias("t"), match("g", "t", "source"))
        .select("g.source", "g.size", "salt", "earlier", "rate", "start", "source_size", "target")
    )
    number = F.row_number().over(Window.partitionBy("source", "size", "salt").orderBy("order", "id"))
    place = F.col("start") + (F.col("earlier") + F.col("number") - 1) * F.col("rate")
    # Half a copy ahead, so that the first document of a line isn't always the one left out.
    copies = F.floor(place + F.col("rate") + 0.5) - F.floor(place + 0.5)
    return (
        rows.withColumn("number", number).alias("r").join(places.alias("p"), match("r", "p", "source", "size", "salt"))
        .select(F.col("id").alias(id_column), F.col("r.source").alias(source_column), "r.size", "source_size", "target", F.least(copies, F.lit(MOST_COPIES)).cast("int").alias("copies"))
    )
