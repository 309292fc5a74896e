"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

Every function takes a session and the folder of the tables. ``documents`` has ``doc_id``, ``text``
and ``source``; ``labels`` marks some documents as toxic or not and of high or low quality;
``benchmark`` holds test items that no training text should contain.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.llm import contamination, lexical_search, licenses, line_duplicates, minhash_copies, mixing, near_duplicates
from caretrail.llm import piece_counts, quality, secrets, token_tables, toxicity
from caretrail.session import job_dir, read_table, shared_dir, stored


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, to measure models on it: one in five, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """A model trained on those of ``docs`` that are labelled and not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.train(docs.select(F.col("doc_id").alias("id"), "text"), labels.select(F.col("doc_id").alias("id"), "toxic"))


def documents_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model trained on the labelled ones that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxicity_model(spark, docs, tables_dir)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-duplicate documents that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The test items found in each document."""
    return contamination.contaminated(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of sources takes from each document."""
    copies = mixing.mixed_copies(read_table(spark, tables_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


#: The tokenizer of the token jobs, a file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def token_table(spark: SparkSession, docs: DataFrame) -> str:
    """Write ``docs`` as a token table into a new folder under the shared one; returns the folder."""
    path = os.path.join(shared_dir(spark), "caretrail", "tokens", uuid.uuid4().hex)
    token_tables.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), END_ID)
    return path


def documents_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as a token table and report, from that table, where each stands and a checksum of its ids."""
    rows = token_tables.read_tokens(spark, token_table(spark, read_table(spark, tables_dir, "documents")))
    return rows.select("doc_id", "start", "n_tokens", token_tables.ids_crc32("ids").alias("ids_crc32"))


def documents_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document, scanned through a ledger that belongs to this folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.scan_secrets(docs, job_dir(spark, "secret_findings", tables_dir), ["doc_id"])
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in secrets.BASE_RULES]))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{r.kind}')) as bigint)").alias(f"n_{r.kind}") for r in secrets.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def documents_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a verdict for every document; documents labelled as good, unless held out, are the trusted ones.

    Labels of documents that are not held out also set the threshold.
    """
    texts = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    ratios = quality.log_ratios(texts, labels.where("good").select("id"))
    # Every text is scored once: the threshold and the verdicts both read the stored scores.
    scored = stored(quality.quality(texts, ratios))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio"]
    return scored.withColumn("kept", quality.passes(quality.parting_ratio(scored, labels))).withColumnRenamed("id", "doc_id").select(*columns)


#: The vocabulary of the piece counts, a file in the folder that TOKENIZER_DIR names.
PIECES_FILE = "piece_bpe_32k.model"


def documents_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    scores = piece_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE))
    return piece_counts.piece_counts(read_table(spark, tables_dir, "documents"), scores)


def documents_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices that documents hold."""
    return licenses.license_notices(read_table(spark, tables_dir, "documents"))


def documents_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus, exactly or but for one word, in short lines one character."""
    return line_duplicates.repeated_lines(read_table(spark, tables_dir, "documents"))


def documents_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each item of the benchmark."""
    return lexical_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to, and whether it is the one to keep."""
    return minhash_copies.near_copies(read_table(spark, tables_dir, "documents"))
