"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams, hashed to slots. From labelled texts come, for each slot,
the number of toxic and of other texts that hold it; the logarithm of the ratio of both shares says
how far a slot speaks for either side. The strongest slots become features with that ratio as their
value, and logistic regression weighs them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.session import checkpointed

#: Lengths of the character n-grams, and the slots that they are hashed to.
LENGTHS = (4, 6)
SLOTS = 1 << 21
#: Training reads at most this many labelled texts, those of lowest hash; more labels change little.
MAX_TRAINING_TEXTS = 20_000
MAX_FEATURES = 1_000
#: Tasks that the sample is spread over.
TRAINING_TASKS = 16
_PIECE = 1 << 18


def slots_of(text: str | None) -> Iterator[np.ndarray]:
    """The slots of all n-grams of a lower-cased text, piece by piece, with repeats."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    codes = (codes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    longest = max(LENGTHS)
    for at in range(0, max(1, len(codes) - 2), _PIECE):
        piece = codes[at : at + _PIECE + longest - 1]
        for n in LENGTHS:
            if len(piece) >= n:
                total = np.zeros(len(piece) - n + 1, np.uint64)
                for i in range(n):
                    total *= np.uint64(0x2545F4914F6CDD1D)
                    total += piece[i : i + len(total)]
                yield (total >> np.uint64(64 - 21)).astype(np.int64)


@dataclass
class ToxicityModel:
    """``weights[feature_of[slot]]`` is what a text gains by holding a slot; feature 0 is none."""

    feature_of: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic, 0 to 1; a null counts as an empty text."""
        feature_of, weights, intercept = self.feature_of, self.weights, self.intercept

        @F.pandas_udf("double")
        def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lookup = np.zeros(SLOTS, np.int16)
            lookup[feature_of] = np.arange(1, len(feature_of) + 1)
            for batch in texts:
                yield pd.Series([1 / (1 + np.exp(-np.clip(intercept + weights[present(t, lookup)].sum(), -30, 30))) for t in batch], dtype="float64")

        return scored(text)


def present(text: str | None, lookup: np.ndarray) -> np.ndarray:
    """The features that a text holds, numbered from 0."""
    found = [f[f > 0] for f in (lookup[s] for s in slots_of(text))]
    return np.unique(np.concatenate(found)) - 1 if found else np.zeros(0, np.int64)


def train(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TRAINING_TEXTS) -> ToxicityModel:
    """A model from the texts of ``docs(id, text)`` that ``labels(id, toxic)`` marks; null labels are left out.

    The sample is chosen among the labels, so only its texts move between machines. With no toxic
    text, or none but toxic ones, every text scores the share of toxic labels.
    """
    chosen = labels.where("toxic is not null").select("id", F.col("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("id"), "id").limit(max_texts)
    sample = checkpointed(docs.select("id", "text").join(F.broadcast(chosen), "id").select("text", "toxic").repartition(TRAINING_TASKS))
    texts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, other = texts.get(1, 0), texts.get(0, 0)
    if not toxic or not other:
        share = (toxic + 1) / (toxic + other + 2)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each slot, how many texts of either label hold it, summed over a partition."""
        counts = np.zeros((2, SLOTS), np.int32)
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                counts[label][np.unique(np.concatenate(list(slots_of(text)) or [np.zeros(0, np.int64)]))] += 1
        slots = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[1][slots]), pa.array(counts[0][slots])], ["slot", "toxic", "other"])

    sides = sample.mapInArrow(counted, "slot bigint, toxic int, other int").groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    p, q = (F.col("toxic") + 1) / (toxic + 2), (F.col("other") + 1) / (other + 2)
    ratio = F.log(p / q)
    # How surely the shares differ: the ratio in units of its standard error.
    sure = F.abs(ratio) / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    best = sides.select("slot", ratio.alias("ratio"), sure.alias("sure")).orderBy(F.desc("sure"), "slot").limit(MAX_FEATURES).collect()
    feature_of, ratios = np.array([r.slot for r in best], np.int64), np.array([r.ratio for r in best])

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        lookup = np.zeros(SLOTS, np.int16)
        lookup[feature_of] = np.arange(1, len(feature_of) + 1)
        rows = []
        for text in texts:
            row = np.zeros(len(ratios))
            held = present(text, lookup)
            row[held] = ratios[held]
            rows.append(row)
        return pd.Series(rows)

    rows = checkpointed(sample.select(array_to_vector(features("text")).alias("features"), F.col("toxic").alias("label")))
    fitted = LogisticRegression(regParam=0.0003, standardization=False, maxIter=60).fit(rows)
    return ToxicityModel(feature_of, ratios * np.array(fitted.coefficients.toArray()), float(fitted.intercept))
