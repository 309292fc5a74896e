"""From raw documents to a token table for training, in five stages.

Each stage is a function of a session, the documents that the stage before has kept, and the folder
of the other tables; it returns documents with the same columns, the last one the token table's rows.
``run`` applies them all, storing what each returns in the shared folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm import contamination, mixing, near_duplicates, queries, token_tables
from caretrail.session import read_table, shared_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches 0.5."""
    model = queries.toxicity_model(spark, docs, sf_dir)
    return docs.where(model.score(F.col("text")) < 0.5)


def _stored_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(row, doc, content)`` of every document: a number of its own, all its columns, and what tells its text from others.

    Document ids may be null or repeat, so decisions about documents go by ``row``. The numbers are
    stored with the documents, as they could differ if they were computed again. ``content`` is the
    same in every run, so choices that follow it are too.
    """
    path = os.path.join(shared_dir(spark), "caretrail", "pipeline_rows", uuid.uuid4().hex)
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.option("compression", "zstd").parquet(path)
    content = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("doc_id"), F.xxhash64("doc.text").alias("text_hash"))
    return spark.read.parquet(path).withColumn("content", content)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each component of near duplicates, one without an id only if none has any."""
    rows = _stored_rows(spark, docs)
    found = near_duplicates.near_duplicates(rows.select(F.struct("content", "row").alias("doc_id"), "doc.text"))
    repeated = found.where("doc_id.row <> component_id.row").select("doc_id.row")
    return rows.join(repeated, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    rows = _stored_rows(spark, docs)
    found = contamination.contaminated(rows.select("row", "doc.text"), read_table(spark, sf_dir, "benchmark"), id_column="row")
    return rows.join(found.select("row").distinct(), "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    rows = _stored_rows(spark, docs)
    mixed = mixing.mixed_copies(rows.select("row", "content", "doc.text", "doc.source"), id_column="row", order_column="content")
    copies = mixed.where("copies > 0").select("row", "copies")
    return rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def write_token_table(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as a token table and return its rows."""
    return token_tables.read_tokens(spark, queries.token_table(spark, docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("contamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_table", write_token_table),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token table of ``documents`` after all stages: ``doc_id``, ``start``, ``n_tokens`` and ``ids``."""
    folder = os.path.join(shared_dir(spark), "caretrail", "pipeline", uuid.uuid4().hex)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
