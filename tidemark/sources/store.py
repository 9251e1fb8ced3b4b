"""Where jobs keep their tables, and the writers and readers for them.

A caller names the folder of a run with ``run_dir``; calling a job again with
the same folder resumes or replaces what that job stored there. Without it,
the run gets a fresh folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach and which survives
the loss of any one of them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    If none is set, a session on a single machine uses its warehouse folder;
    on a cluster that folder may be local to one host, so the job stops.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or pass run_dir")
    folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tidemark-runs"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str, run_dir: str | None = None) -> str:
    """``run_dir`` if the caller named one, else a folder for one run of ``job`` that no other run uses."""
    return run_dir.rstrip("/") if run_dir else f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Parquet at ``path``, optionally partitioned."""
    writer = df.write.mode(mode).format("parquet").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.format("parquet")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_and_reread(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = (),
    columns: tuple[str, ...] | None = None,
) -> DataFrame:
    """Write ``df`` and return the stored table, columns in ``df``'s order.

    Reading the written table back cuts the lineage: later steps start from
    the stored files instead of recomputing the plan.
    """
    write_table(df, path, partition_by)
    cols = list(columns or df.columns)
    return read_table(spark, path).select(*cols)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``; any error but a missing path is raised."""
    try:
        spark.read.schema("any string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def store_once(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """The table that an earlier call stored under ``path``, else ``df``, stored now.

    A table counts as stored once its name is in the list ``stored`` beside
    it, so one that was cut short by a stop is never read.
    """
    done = f"{path}/stored"
    found = spark.read.schema("name string").parquet(done).first() if exists(spark, done) else None
    name = found[0] if found else f"rows-{uuid.uuid4().hex}"
    if not found:
        write_table(df, f"{path}/{name}")
        write_table(spark.createDataFrame([(name,)], "name string").coalesce(1), done, mode="append")
    return read_table(spark, f"{path}/{name}").select(*df.columns)


def stager(spark: SparkSession, run_dir: str):
    """A ``stage(df, name)`` callable storing intermediate results under ``run_dir``."""

    def stage(df: DataFrame, name: str) -> DataFrame:
        return write_and_reread(spark, df, f"{run_dir}/stage-{name}")

    return stage
