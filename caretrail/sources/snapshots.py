"""Stored tables that are replaced together, all or none.

A store is a folder. Each write puts its tables into a new subfolder and then adds one line to the store's log,
which names that subfolder; only then do readers see the new tables. A write that stops part way leaves the
earlier tables in force, and running it again starts afresh. One writer at a time may use a store. Earlier
versions stay until their owner removes them.
"""

from __future__ import annotations

import os
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretrail.session import read_parquet_or_empty, run_concurrently
from caretrail.sources.files import write_table

LOG_DDL = "version bigint, folder string, tables array<string>"


def _latest(spark: SparkSession, store: str):
    log = read_parquet_or_empty(spark, os.path.join(store, "log"), LOG_DDL)
    return log.orderBy(F.desc("version")).first()


def replace_tables(spark: SparkSession, store: str, tables: dict[str, DataFrame]) -> None:
    """Write ``tables`` and let them take the place of all that the store held. They may read from the store."""
    latest = _latest(spark, store)
    version = latest.version + 1 if latest else 1
    folder = f"v{version}-{uuid.uuid4().hex[:12]}"
    run_concurrently([partial(write_table, df, os.path.join(store, folder, name)) for name, df in tables.items()])
    line = spark.range(1).select(F.lit(version).cast("bigint").alias("version"), F.lit(folder).alias("folder"), F.array(*map(F.lit, tables)).alias("tables"))
    line.coalesce(1).write.mode("append").parquet(os.path.join(store, "log"))


def stored_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The tables now in force, by name; none if nothing was ever stored."""
    latest = _latest(spark, store)
    return {name: spark.read.parquet(os.path.join(store, latest.folder, name)) for name in latest.tables} if latest else {}
