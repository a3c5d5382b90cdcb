"""An exactly-once changelog sink for streaming aggregates.

A streaming aggregate in ``update`` mode emits, per micro-batch, the new value of every key that
changed. ``foreachBatch`` writes those rows once per attempt to a new folder
``<folder>/batch_id=<n>/attempt=<id>``; nothing is ever overwritten or deleted. The current value of
a key is its value in the latest batch that touched it. A batch replayed after a restart recomputes
the same values from the checkpointed state and offsets, so a second attempt, or the part of an
attempt that a crash cut short, can only repeat values that are already right.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"
ATTEMPT = "attempt"

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
IN_MEMORY_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ON_DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk rather than on the heap, as it grows with the table.

    A query copies the session's settings when it starts, so the old setting is back for all others.
    """
    before = spark.conf.get(STATE_STORE_KEY, None)
    if before not in (None, IN_MEMORY_STORE):
        yield
        return
    spark.conf.set(STATE_STORE_KEY, ON_DISK_STORE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_KEY)
        else:
            spark.conf.set(STATE_STORE_KEY, before)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())])


def attempt_folder(folder: str, batch_id: int) -> str:
    """A new folder for one attempt at writing ``batch_id``."""
    return f"{folder}/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}"


def start_changelog(updates: DataFrame, folder: str, checkpoint: str, processing_time: str | None = None,
                    query_name: str | None = None, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Run ``updates`` (a streaming aggregate) in update mode into a changelog folder.

    With ``processing_time`` the query runs continuously at that interval; otherwise it processes
    the data available now and stops. ``prepare`` turns the rows of each batch into those to write.
    """
    spark = updates.sparkSession
    # An empty seed batch makes the folder readable before the first micro-batch lands.
    prepare(spark.createDataFrame([], updates.schema)).write.mode("errorifexists").parquet(attempt_folder(folder, -1))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        prepare(batch).write.mode("errorifexists").parquet(attempt_folder(folder, batch_id))

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _latest_snapshot(spark: SparkSession, snapshots: str, schema: T.StructType) -> tuple[DataFrame | None, int]:
    """The newest compacted snapshot and the last batch it covers, or (None, -1) without one."""
    stored = T.StructType(list(schema.fields) + [T.StructField("upto", T.LongType()), T.StructField(ATTEMPT, T.StringType())])
    try:
        snaps = spark.read.schema(stored).parquet(snapshots)
        upto = snaps.agg(F.max("upto")).first()[0]
    except AnalysisException:
        # No snapshot folder yet: the changelog has never been compacted.
        return None, -1
    if upto is None:
        return None, -1
    return snaps.where(F.col("upto") == upto).drop(ATTEMPT).withColumnRenamed("upto", BATCH), int(upto)


def read_latest(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str],
                snapshots: str | None = None) -> DataFrame:
    """The current value of every key: the row from the latest batch that emitted it.

    With a ``snapshots`` folder, the newest compacted snapshot stands in for every batch it covers,
    and only later batches are read (the ``batch_id`` filter prunes the older folders).
    """
    changes = spark.read.schema(_with_batch(schema)).parquet(folder).drop(ATTEMPT)
    if snapshots is not None:
        snap, upto = _latest_snapshot(spark, snapshots, schema)
        if snap is not None:
            changes = snap.unionByName(changes.where(F.col(BATCH) > upto))
    values = [c for c in schema.names if c not in keys]
    latest = F.max_by(F.struct(*values), F.col(BATCH)).alias("__nj_v")
    return changes.groupBy(*keys).agg(latest).select(*keys, *[F.col("__nj_v")[v].alias(v) for v in values])


def read_totals(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str], value: str) -> DataFrame:
    """The sum of ``value`` over all batches, for changelogs of differences.

    A batch holds one row per key, so attempts at the same batch repeat it and count once.
    """
    changes = spark.read.schema(_with_batch(schema)).parquet(folder)
    return (changes.groupBy(*keys, BATCH).agg(F.max(value).alias(value))
            .groupBy(*keys).agg(F.sum(value).alias(value)))


def compact(spark: SparkSession, folder: str, schema: T.StructType, keys: list[str], snapshots: str) -> int:
    """Write the current value of every key as a snapshot covering all batches landed so far.

    Readers then skip the covered batch folders. Nothing is deleted; old folders can be expired
    by the storage's own retention. Returns the last batch id the snapshot covers.
    """
    upto = spark.read.schema(_with_batch(schema)).parquet(folder).agg(F.max(BATCH)).first()[0]
    upto = -1 if upto is None else int(upto)
    # Read after ``upto`` was fixed, so the snapshot holds values as of ``upto`` or later; a batch
    # after ``upto`` that lands meanwhile is read again later and re-states the same values.
    current = read_latest(spark, folder, schema, keys, snapshots)
    current.write.mode("errorifexists").parquet(f"{snapshots}/upto={upto}/{ATTEMPT}={uuid.uuid4().hex}")
    return upto
