"""Where jobs read their tables and write their outputs."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    When the session names none and runs in local mode, a fresh folder is made and set as the
    checkpoint folder; on a cluster a missing setting is an error, since executors cannot share
    a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="caretrail-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Output folder of ``job`` run over ``source``, stable across reruns of the same input.

    A rerun over the same input lands in the same folder and replaces what is there; another
    input gets its own folder, so streams never resume from a checkpoint of other data.
    """
    # A URI is taken as written; a local path is made absolute so the working folder does not matter.
    name = source if "://" in source else os.path.abspath(source)
    key = hashlib.sha1(name.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return os.path.join(shared_dir(spark), "caretrail", job, key)


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet data at ``path``, or an empty frame of ``schema`` when nothing was written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
        return spark.createDataFrame([], schema)


@contextmanager
def staged(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``df`` written to a new folder under ``folder``, which is removed when the block ends.

    For rows that several outputs read: they are computed once, and a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = os.path.join(folder, f"_staged-{uuid.uuid4().hex}")
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def cores(spark: SparkSession) -> int:
    """How many tasks the cluster runs at once (the shuffle partition count when it cannot tell)."""
    try:
        return spark.sparkContext.defaultParallelism
    except (AttributeError, NotImplementedError):
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many partitions as the cluster has cores.

    Raw bundle files and export lines are few, heavy rows: parsing them is the costly step,
    and an input that arrives as one or two splits would parse on one or two cores. When the
    input already has enough splits, as at scale, the plan is left as it is.
    """
    target = cores(df.sparkSession)
    try:
        splits = df.rdd.getNumPartitions()
    except (AttributeError, NotImplementedError):
        return df  # sessions without RDD access plan the input as it is
    return df if splits >= target else df.repartition(target)


def run_concurrently(actions: list, max_workers: int = 8) -> list:
    """Run independent Spark actions (zero-argument callables) as concurrent jobs.

    Each output of a multi-table load is its own job; submitting them together lets the
    scheduler fill idle cores with one table's tasks while another's are finishing.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        return list(pool.map(lambda action: action(), actions))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the shared folder, its lineage cut.

    For a small intermediate read more than once: later reads, and tasks retried after an
    executor is lost, use the saved copy instead of recomputing the plan above it.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(os.path.join(shared_dir(df.sparkSession), "checkpoints"))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in a new folder under the shared one and read back, its lineage cut.

    Takes about half the disk of ``checkpointed``, and readers take only the columns they need.
    """
    path = os.path.join(shared_dir(df.sparkSession), "caretrail", "stored", uuid.uuid4().hex)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
