"""Writing a table's next state.

Parquet tables cannot be updated in place, and overwriting a path while a plan still reads it
deletes the input before the job fails. Every run therefore writes to a new folder under the
cluster's shared folder (``spark.checkpoint.dir``) or to a folder the caller names. A folder that
exists, and so every input of the plan, is refused.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

_SUBDIR = "nightjar"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Outputs and streaming checkpoints go here because executors on every host can reach it.
    """
    try:
        context = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) expose the setting as a conf.
        context = None
    folder = context.getConf().get("spark.checkpoint.dir", None) if context is not None else None
    if not folder and context is not None:
        folder = context.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's copy of ``name``; runs never share or overwrite a folder."""
    return f"{shared_folder(spark)}/{_SUBDIR}/{name}/run-{uuid.uuid4().hex}"


def write_next_state(df: DataFrame, path: str | None = None, name: str = "table") -> DataFrame:
    """Write ``df`` as a new Parquet table and return a scan of what was written.

    Reading the written copy back cuts the lineage: later steps and reruns see stable data, and a
    lost executor recomputes from the written files rather than from the whole plan.
    """
    spark = df.sparkSession
    target = path or new_output_folder(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10000) -> None:
    """Write a next state to a new database table in batches; the live table is never overwritten."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in properties.items():
        writer = writer.option(k, v)
    writer.mode("errorifexists").save()
