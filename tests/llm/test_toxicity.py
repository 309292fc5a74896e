from __future__ import annotations

import os

from pyspark.sql import functions as F

from caretrail.llm.queries import documents_toxicity
from caretrail.llm.toxicity import train
from tests.conftest import data_dir


def test_held_out_documents_are_told_apart(spark):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    rows = documents_toxicity(spark, data_dir("sf0.1")).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    # About one toxic label in ten stands on a text that holds nothing toxic.
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.8
    assert n[0, 0] / (n[0, 0] + n.get((0, 1), 0)) > 0.99


def test_odd_texts_get_scores(spark):
    rows = [(i, f"you are a zzgrub {i}" if i % 4 == 0 else f"a calm day {i}", int(i % 4 == 0)) for i in range(200)] + [(300, None, 0), (None, "x", 1), (301, "y", None), (302, "", 0)]
    labelled = spark.createDataFrame(rows, "id long, text string, toxic int")
    model = train(labelled.drop("toxic"), labelled.drop("text"))
    texts = spark.createDataFrame([("zzgrub",), ("such a calm day",), ("",), (None,), ("x" * 600_000,), ("\U0001f600",)], "text string")
    scores = [r.s for r in texts.coalesce(1).select(model.score(F.col("text")).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] > 0.5 > scores[1] and scores[2] == scores[3]


def test_labels_of_one_kind_or_none(spark):
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 0)], "id long, text string, toxic int")
    for labelled, expected in ((rows, 0.25), (rows.where("false"), 0.5)):
        scores = rows.select(train(labelled.drop("toxic"), labelled.drop("text")).score(F.col("text")).alias("s")).collect()
        assert [round(r.s, 6) for r in scores] == [expected] * 2
