"""Counters kept current from a stream in which links are also withdrawn.

People take back likes, delete replies and unfollow, and every later copy of a link says whether it still
stands. Only a link's newest copy counts, however late an older one arrives. The stream therefore keeps
per link the date of its newest copy and the parents for which that copy is live. When these
change, the link adds 1 to the counters it joins and takes 1 from those it leaves. A micro-batch writes
the sum of these differences once per counter, and a counter's value is their total.

Spark's built-in streaming aggregates can't take a value back, so the state is kept by a small processor
of its own; everything before and after it is plain column expressions. Asking for a state costs far more
than comparing a few links, so links are dealt by hash into ``GROUPS`` states per kind. A micro-batch
writes the whole state of every group that it changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from nightjar.functions import is_live
from nightjar.sources.sinks import new_output_folder
from nightjar.sources.tables import Tables
from nightjar.streaming.changelog import read_totals, start_changelog, state_on_disk
from nightjar.streaming.counters import read_stream

# A link by its kind and the two numbers that identify it; likes and replies have one.
LINK = ["kind", "a", "b"]
# What is kept of a link's copy; ``parent`` is 0 unless the copy is live.
COPY = ["a", "b", "day", "live", "parent"]
GROUPS = 2048
COUNTER = ["table_name", "column_name", "parent_id"]
CHANGES = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
                        T.StructField("parent_id", T.LongType()), T.StructField("value", T.LongType())])


class NewestCopies(StatefulProcessor):
    """Per group of links: ``parent, change`` rows whenever a link's newest copy joins or leaves a parent."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "copies binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        before = np.frombuffer(self.newest.get()[0] if self.newest.exists() else b"", dtype=np.int64).reshape(-1, len(COPY))
        copies = _distinct(np.concatenate([before, *(part[COPY].to_numpy(dtype=np.int64) for part in rows)]))[0]
        # Ordered by link and day, so a link's last copy has its newest day.
        last = np.flatnonzero(np.append((copies[1:, :2] != copies[:-1, :2]).any(axis=1), True))
        after = copies[copies[:, 2] == np.repeat(copies[last, 2], np.diff(last, prepend=-1))]
        if not np.array_equal(before, after):
            self.newest.update((after.tobytes(),))
        left, joined = (c[c[:, 3] == 1][:, [0, 1, 4]] for c in (before, after))
        links, first, order = _distinct(np.concatenate([left, joined]))
        if len(links):
            change = np.add.reduceat(np.repeat([-1, 1], [len(left), len(joined)])[order], first)
            found = pd.DataFrame(links[change != 0], columns=["a", "b", "parent"]).assign(change=change[change != 0])
            found.insert(0, "kind", key[0])
            yield found

    def close(self) -> None:
        pass


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in order, where each begins in the ordered input, and that order."""
    order = np.lexsort(rows.T[::-1])
    ordered = rows[order]
    first = np.flatnonzero(np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))[:len(rows)])
    return ordered[first], first, order


def link_changes(links: DataFrame) -> DataFrame:
    """Streaming: the counters that each link joins (+1) or leaves (-1) for good.

    Links without one of their own numbers never count.
    """
    owned = F.col("kind").isin("activity_like", "reply")
    first = F.when(owned, F.col("id")).when(F.col("kind") == "content_like", F.col("post_id")).otherwise(F.col("uid"))
    second = (F.when(owned, F.lit(0)).when(F.col("kind") == "content_like", F.col("uid")).otherwise(F.col("following_uid")))
    parent = F.when(is_live("del_yn"), F.when(F.col("kind") == "follow", F.col("uid")).otherwise(F.col("post_id")))
    copies = links.select(
        "kind", first.cast("long").alias("a"), second.cast("long").alias("b"), F.unix_date("run_date").cast("long").alias("day"),
        parent.isNotNull().cast("long").alias("live"), F.coalesce(parent, F.lit(0)).cast("long").alias("parent")).dropna(subset=[*LINK, "day"])
    return copies.withColumn("group", F.pmod(F.xxhash64("a", "b"), F.lit(GROUPS))).groupBy("kind", "group").transformWithStateInPandas(
        NewestCopies(), "kind string, a bigint, b bigint, parent bigint, change bigint", "Update", "None")


def counter_changes(changes: DataFrame) -> DataFrame:
    """The difference that one micro-batch makes to each counter."""
    def entry(table: str, column: str, parent: str):
        return F.struct(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(parent).alias("parent_id"))

    counters = (F.when(F.col("kind") == "activity_like", F.array(entry("activity", "like_cnt", "parent")))
                .when(F.col("kind") == "reply", F.array(entry("activity", "reply_cnt", "parent")))
                .when(F.col("kind") == "content_like", F.array(entry("contents", "like_cnt", "parent")))
                .when(F.col("kind") == "follow", F.array(entry("users", "following_num", "a"), entry("users", "follower_num", "b"))))
    return (changes.select("change", F.inline(counters)).groupBy(*COUNTER).agg(F.sum("change").alias("value"))
            .where("value <> 0"))


def with_parents(users: DataFrame, posts: DataFrame, totals: DataFrame) -> DataFrame:
    """Every user's and post's counters: 0 without links, and for posts whose newest copy is not live."""
    def counters(table: str, *columns: str):
        return F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name")) for c in columns])

    people = users.select(F.col("uid").alias("parent_id")).distinct().select(
        F.inline(counters("users", "following_num", "follower_num")), "parent_id", F.lit(True).alias("stands"))
    newest = posts.groupBy("kind", "id").agg(F.max(F.struct("run_date", F.coalesce(is_live("del_yn"), F.lit(False)).alias("live")))["live"].alias("stands"))
    likes_and_replies = newest.where("kind = 'activity'").select(
        F.inline(counters("activity", "like_cnt", "reply_cnt")), F.col("id").alias("parent_id"), "stands")
    content_likes = newest.where("kind = 'contents'").select(
        F.inline(counters("contents", "like_cnt")), F.col("id").alias("parent_id"), "stands")
    parents = people.unionByName(likes_and_replies).unionByName(content_likes)
    value = F.when(F.col("stands"), F.coalesce("value", F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return parents.join(totals, COUNTER, "left").select(*COUNTER, value.alias("value"))


def current_counters(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """All counters as of the latest finished micro-batch."""
    t = Tables(spark, tables_dir)
    return with_parents(t.users_nights, t.posts_nights, read_totals(spark, f"{out_dir}/changes", CHANGES, COUNTER, "value"))


def run_stream_counters_with_withdrawals(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None,
                                         max_files_per_trigger: int | None = None, processing_time: str | None = None) -> DataFrame:
    """Like, reply and follow counters kept current from the stream of nightly link copies.

    Options are those of the other streams: progress lives under ``out_dir``, and running again goes on from there.
    """
    out = out_dir or new_output_folder(spark, "stream_counters_with_withdrawals")
    links = read_stream(spark, source or Tables(spark, tables_dir).path("links_nights"), max_files_per_trigger)
    with state_on_disk(spark):
        query = start_changelog(link_changes(links), f"{out}/changes", f"{out}/checkpoint", processing_time, prepare=counter_changes)
    if processing_time is None:
        query.awaitTermination()
    return current_counters(spark, tables_dir, out)


# Reference SQL: the counts over every link's newest copies, without a stream.
_NEWEST = """
links AS (SELECT *, rank() OVER (PARTITION BY kind, CASE WHEN kind IN ('activity_like', 'reply') THEN id WHEN kind = 'content_like' THEN post_id ELSE uid END,
                                 CASE kind WHEN 'content_like' THEN uid WHEN 'follow' THEN following_uid END ORDER BY run_date DESC) AS age FROM links_nights),
live AS (SELECT * FROM links WHERE age = 1 AND del_yn = 'N'),
posts AS (SELECT kind, id, bool_or(coalesce(del_yn = 'N', false)) AS stands FROM posts_nights p
          WHERE run_date = (SELECT max(run_date) FROM posts_nights q WHERE q.kind = p.kind AND q.id = p.id) GROUP BY kind, id)
"""
_POST_COUNT = """
SELECT '{0}' AS table_name, '{1}' AS column_name, id AS parent_id,
       CASE WHEN stands THEN (SELECT count(DISTINCT l.{3}) FROM live l WHERE l.kind = '{2}' AND l.post_id = posts.id) ELSE 0 END AS value
FROM posts WHERE kind = '{0}'
"""
_USER_COUNT = """
SELECT 'users' AS table_name, '{0}' AS column_name, uid AS parent_id,
       (SELECT count(DISTINCT l.{2}) FROM live l WHERE l.kind = 'follow' AND l.{1} = u.uid) AS value
FROM (SELECT DISTINCT uid FROM users_nights) u
"""
STREAM_COUNTERS_WITH_WITHDRAWALS_SQL = "WITH " + _NEWEST + " UNION ALL ".join((
    _USER_COUNT.format("following_num", "uid", "following_uid"), _USER_COUNT.format("follower_num", "following_uid", "uid"),
    _POST_COUNT.format("activity", "like_cnt", "activity_like", "id"), _POST_COUNT.format("activity", "reply_cnt", "reply", "id"),
    _POST_COUNT.format("contents", "like_cnt", "content_like", "uid")))
