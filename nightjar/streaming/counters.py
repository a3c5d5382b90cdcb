"""Counters kept current from streams of child rows.

Every ``run_stream_*`` job processes the rows that have arrived and returns the current counts;
with ``processing_time`` (e.g. ``"1 minute"``) it instead leaves the query running (see
``spark.streams``). ``current(spec, spark, tables_dir, out_dir)`` reads the counts as of the
latest finished micro-batch at any time.

Each stream filters live children, removes redeliveries with a streaming de-duplication (its state
holds the keys seen so far, so a copy arriving in a later batch or after a restart is still caught;
no watermark drops late rows), and counts per parent key in ``update`` mode into a changelog
(``streaming.changelog``). The final table joins the latest counts to the parent read as a table,
with the same parent-live gate and zero default as the batch counters.

The de-duplication and aggregation state lives in the checkpoint under ``spark.checkpoint.dir``;
for large state configure the RocksDB state store provider on the session.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nightjar.functions import is_live, wall_date
from nightjar.sources.sinks import new_output_folder
from nightjar.sources.tables import table_path
from nightjar.streaming.changelog import compact, read_latest, start_changelog, state_on_disk

COUNT_SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("n", T.LongType())])


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream of its files, in arrival order.

    A table stored as a folder is watched as that folder. A table stored as a single file is
    watched through its parent folder with a filter on the file name, since the file source
    watches folders.
    """
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    first = static.select("_metadata.file_name").first()
    if first is not None and first[0] == name:
        parent = path.rstrip("/").rsplit("/", 1)[0]
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def distinct_count_updates(child: DataFrame, key: str, distinct: list[str]) -> DataFrame:
    """Streaming: per ``key``, the number of distinct non-NULL ``distinct`` tuples among live children."""
    ident = [key] + [c for c in distinct if c != key]
    live = child.where(is_live("del_yn"))
    for c in ident:
        live = live.where(F.col(c).isNotNull())
    unique = live.select(*ident).dropDuplicates(ident)
    return unique.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def gated_counts(parent: DataFrame, parent_key: str, counts: DataFrame, out: str, require_live_parent: bool) -> DataFrame:
    """Parent keys with the latest counts; 0 when missing or when a required-live parent is not live."""
    p = parent.select(parent_key, "del_yn")
    j = p.join(counts, p[parent_key] == counts["key"], "left")
    value = F.coalesce(counts["n"], F.lit(0)).cast("bigint")
    if require_live_parent:
        value = F.when(is_live(p["del_yn"]), value).otherwise(F.lit(0).cast("bigint"))
    return j.select(p[parent_key], value.alias(out))


@dataclass(frozen=True)
class StreamCounter:
    """A streaming counter: its source table, its streaming aggregate and how its final table is read.

    ``updates`` turns the stream of source rows into a streaming aggregate whose rows have
    ``schema``; ``keys`` are its grouping columns; ``finish`` turns the latest values into the
    result table, given the tables folder.
    """

    name: str
    source_table: str
    updates: Callable[[DataFrame], DataFrame]
    schema: T.StructType
    keys: tuple[str, ...]
    finish: Callable[[SparkSession, str, DataFrame], DataFrame]


def _changes(out_dir: str) -> str:
    return f"{out_dir}/changes"


def _snapshots(out_dir: str) -> str:
    return f"{out_dir}/snapshots"


def current(spec: StreamCounter, spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The counter's result as of the latest finished micro-batch (the changelog is listed now)."""
    latest = read_latest(spark, _changes(out_dir), spec.schema, list(spec.keys), _snapshots(out_dir))
    return spec.finish(spark, tables_dir, latest)


def compact_counter(spec: StreamCounter, spark: SparkSession, out_dir: str) -> int:
    """Fold the counter's changelog into a snapshot so later reads skip the covered batches.

    Safe while the stream runs. Returns the last batch id the snapshot covers.
    """
    return compact(spark, _changes(out_dir), spec.schema, list(spec.keys), _snapshots(out_dir))


def run_stream(spec: StreamCounter, spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               source: str | None = None, max_files_per_trigger: int | None = None,
               processing_time: str | None = None) -> DataFrame:
    """Start the counter's stream over ``source`` (default: its table in ``tables_dir``).

    Without ``processing_time`` the rows available now are processed and the query stops; with it
    the query keeps running. Progress lives in ``<out_dir>/checkpoint``: running again with the same
    ``out_dir`` continues where the last run stopped.
    """
    out = out_dir or new_output_folder(spark, spec.name)
    rows = read_stream(spark, source or table_path(tables_dir, spec.source_table), max_files_per_trigger)
    with state_on_disk(spark):
        query = start_changelog(spec.updates(rows), _changes(out), f"{out}/checkpoint", processing_time=processing_time)
    if processing_time is None:
        query.awaitTermination()
    return current(spec, spark, tables_dir, out)


def _parent_counts(parent_table: str, parent_key: str, out: str, require_live_parent: bool):
    def finish(spark: SparkSession, tables_dir: str, latest: DataFrame) -> DataFrame:
        parent = spark.read.parquet(table_path(tables_dir, parent_table))
        return gated_counts(parent, parent_key, latest, out, require_live_parent)
    return finish


FOLLOW_SCHEMA = T.StructType([T.StructField("role", T.StringType()), T.StructField("key", T.LongType()),
                              T.StructField("n", T.LongType())])


def follow_updates(follow: DataFrame) -> DataFrame:
    """Streaming: out- and in-degree over distinct live edges, as (role, key, n) in one aggregate.

    Each distinct edge contributes to its source's following count and its target's follower count;
    tagging the two roles lets one streaming aggregate keep both.
    """
    edges = (follow.where(is_live("del_yn") & F.col("uid").isNotNull() & F.col("following_uid").isNotNull())
             .select("uid", "following_uid").dropDuplicates(["uid", "following_uid"]))
    roles = edges.select(F.inline(F.array(
        F.struct(F.lit("following").alias("role"), F.col("uid").alias("key")),
        F.struct(F.lit("follower").alias("role"), F.col("following_uid").alias("key")))))
    return roles.groupBy("role", "key").agg(F.count(F.lit(1)).alias("n"))


def _follow_finish(spark: SparkSession, tables_dir: str, latest: DataFrame) -> DataFrame:
    users = spark.read.parquet(table_path(tables_dir, "users")).select("uid")
    following = latest.where(F.col("role") == "following").select(F.col("key").alias("__nj_k1"), F.col("n").alias("__nj_n1"))
    follower = latest.where(F.col("role") == "follower").select(F.col("key").alias("__nj_k2"), F.col("n").alias("__nj_n2"))
    j = users.join(following, users["uid"] == following["__nj_k1"], "left").join(
        follower, users["uid"] == follower["__nj_k2"], "left")
    return j.select("uid", F.coalesce("__nj_n1", F.lit(0)).cast("bigint").alias("following_num"),
                    F.coalesce("__nj_n2", F.lit(0)).cast("bigint").alias("follower_num"))


PUSH_SCHEMA = T.StructType([T.StructField("uid", T.LongType()), T.StructField("day", T.DateType()),
                            T.StructField("push_type", T.StringType()), T.StructField("n", T.LongType())])


def push_updates(pushes: DataFrame) -> DataFrame:
    """Streaming: rows per (uid, day, push_type); repeated rows count, as in the batch report.

    No watermark evicts a day, so a row arriving late for an earlier day still lands on that day.
    """
    return (pushes.where(F.col("uid").isNotNull() & F.col("sent_dt").isNotNull())
            .groupBy("uid", wall_date("sent_dt").alias("day"), "push_type").agg(F.count(F.lit(1)).alias("n")))


def _push_finish(spark: SparkSession, tables_dir: str, latest: DataFrame) -> DataFrame:
    return latest.groupBy("uid", "day").agg(F.sum("n").cast("bigint").alias("n_pushes"),
                                            F.count("push_type").alias("n_types"))


DAY_USER_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("uid", T.LongType()),
                                T.StructField("n", T.LongType())])


def day_user_updates(activity: DataFrame) -> DataFrame:
    """Streaming: distinct live activity ids per (day, uid); a day sums over its authors."""
    live = (activity.where(is_live("del_yn") & F.col("reg_dt").isNotNull() & F.col("id").isNotNull())
            .select("id", "uid", "reg_dt").dropDuplicates(["id"]))
    return live.groupBy(wall_date("reg_dt").alias("day"), "uid").agg(F.count(F.lit(1)).alias("n"))


def _day_finish(spark: SparkSession, tables_dir: str, latest: DataFrame) -> DataFrame:
    return latest.groupBy("day").agg(F.sum("n").cast("bigint").alias("n_activity"), F.count("uid").alias("n_users"))


ACTIVITY_LIKES_STREAM = StreamCounter(
    "stream_activity_like_counts", "activity_like", lambda rows: distinct_count_updates(rows, "activity_id", ["id"]),
    COUNT_SCHEMA, ("key",), _parent_counts("activity", "id", "like_cnt", True))
ACTIVITY_REPLIES_STREAM = StreamCounter(
    "stream_activity_reply_counts", "reply", lambda rows: distinct_count_updates(rows, "activity_id", ["id"]),
    COUNT_SCHEMA, ("key",), _parent_counts("activity", "id", "reply_cnt", True))
CONTENT_LIKES_STREAM = StreamCounter(
    "stream_content_like_counts", "content_like",
    lambda rows: distinct_count_updates(rows, "content_id", ["content_id", "uid"]),
    COUNT_SCHEMA, ("key",), _parent_counts("contents", "id", "like_cnt", True))
USER_ACTIVITY_STREAM = StreamCounter(
    "stream_user_activity_counts", "activity", lambda rows: distinct_count_updates(rows, "uid", ["id"]),
    COUNT_SCHEMA, ("key",), _parent_counts("users", "uid", "activity_num", True))
FOLLOW_STREAM = StreamCounter("stream_follow_counts", "follow", follow_updates, FOLLOW_SCHEMA, ("role", "key"),
                              _follow_finish)
DAILY_PUSH_STREAM = StreamCounter("stream_daily_push_counts", "push_fatigue", push_updates, PUSH_SCHEMA,
                                  ("uid", "day", "push_type"), _push_finish)
DAILY_ACTIVITY_STREAM = StreamCounter("stream_daily_activity_counts", "activity", day_user_updates, DAY_USER_SCHEMA,
                                      ("day", "uid"), _day_finish)


def run_stream_activity_like_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Like counts kept current from the activity_like stream: (id, like_cnt) per activity."""
    return run_stream(ACTIVITY_LIKES_STREAM, spark, tables_dir, out_dir, **options)


def run_stream_activity_reply_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Reply counts kept current from the reply stream: (id, reply_cnt) per activity."""
    return run_stream(ACTIVITY_REPLIES_STREAM, spark, tables_dir, out_dir, **options)


def run_stream_content_like_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Distinct likers per content kept current from the content_like stream: (id, like_cnt)."""
    return run_stream(CONTENT_LIKES_STREAM, spark, tables_dir, out_dir, **options)


def run_stream_user_activity_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Live activity per user kept current from the activity stream: (uid, activity_num)."""
    return run_stream(USER_ACTIVITY_STREAM, spark, tables_dir, out_dir, **options)


def run_stream_follow_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Following and follower counts kept current from the follow stream: (uid, following_num, follower_num)."""
    return run_stream(FOLLOW_STREAM, spark, tables_dir, out_dir, **options)


def run_stream_daily_push_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Pushes per user per day kept current from the push log stream: (uid, day, n_pushes, n_types)."""
    return run_stream(DAILY_PUSH_STREAM, spark, tables_dir, out_dir, **options)


def run_stream_daily_activity_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Live activity and distinct authors per day kept current from the activity stream."""
    return run_stream(DAILY_ACTIVITY_STREAM, spark, tables_dir, out_dir, **options)
