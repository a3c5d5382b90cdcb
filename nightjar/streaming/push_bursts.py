"""Bursts of pushes to one user, kept current while the push log streams in.

A burst is a longest run of one user's pushes in which each follows the one before within half an hour.
Spark's streaming session windows drop rows that come later than a watermark, but here a late push still
counts: it may extend a burst or join two. So a small processor keeps the pushes as state. Asking for a
state costs far more than sorting a few pushes, so users are dealt by hash into ``GROUPS`` states. A
micro-batch writes the whole state of every group that it changes.

Each micro-batch writes the bursts that changed. One that was joined to another is written with 0 pushes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from nightjar.sources.sinks import new_output_folder
from nightjar.sources.tables import table_path
from nightjar.streaming.changelog import read_latest, start_changelog, state_on_disk
from nightjar.streaming.counters import read_stream

GAP_MINUTES = 30
GROUPS = 2048
PUSH = ["uid", "sent", "push_type"]
BURSTS = T.StructType([
    T.StructField("uid", T.LongType()), T.StructField("burst_start", T.TimestampNTZType()), T.StructField("burst_end", T.TimestampNTZType()),
    T.StructField("n_pushes", T.LongType()), T.StructField("n_types", T.LongType())])


class UserBursts(StatefulProcessor):
    """Per group of users: the bursts that new pushes start, extend or join. Times are microseconds."""

    def __init__(self, gap_minutes: int):
        self.gap = gap_minutes * 60_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pushes = handle.getValueState("pushes", "uid array<bigint>, sent array<bigint>, push_type array<string>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timer_values) -> Iterator[pd.DataFrame]:
        stored = self.pushes.get() if self.pushes.exists() else ([], [], [])
        known = _pushes(*stored)
        new = [_pushes(part["uid"], part["sent_dt"].astype("datetime64[us]").astype("int64"), part["push_type"]) for part in rows]
        pushes = pd.concat([known, *new], ignore_index=True)
        pushes["new"] = np.arange(len(pushes)) >= len(known)
        # Of equal pushes the first stays, which is the known one.
        pushes = pushes.drop_duplicates(PUSH).sort_values(["uid", "sent"], kind="stable")
        if not pushes["new"].any():
            return
        self.pushes.update(tuple(pushes[c].tolist() for c in PUSH[:2]) + ([None if pd.isna(k) else k for k in pushes["push_type"]],))
        old, now = self._bursts(pushes[~pushes["new"]]), self._bursts(pushes)
        gone = old.loc[~old.index.isin(now.index), []].reset_index()
        gone = gone.assign(burst_end=gone["burst_start"], n_pushes=0, n_types=0)
        found = pd.concat([gone, now[now["new"]].reset_index()], ignore_index=True)[BURSTS.names]
        for name in ("burst_start", "burst_end"):
            found[name] = pd.to_datetime(found[name], unit="us")
        yield found

    def _bursts(self, pushes: pd.DataFrame) -> pd.DataFrame:
        """The bursts of pushes in order of user and time, by user and start."""
        uid, sent = pushes["uid"].to_numpy(), pushes["sent"].to_numpy()
        starts = np.append(True, (uid[1:] != uid[:-1]) | (sent[1:] - sent[:-1] >= self.gap))[:len(pushes)]
        return (pushes.assign(burst_start=sent[starts][np.cumsum(starts) - 1]).groupby(["uid", "burst_start"])
                .agg(burst_end=("sent", "max"), n_pushes=("sent", "size"), n_types=("push_type", "nunique"), new=("new", "any")))

    def close(self) -> None:
        pass


def _pushes(uid, sent, push_type) -> pd.DataFrame:
    return pd.DataFrame({"uid": np.array(uid, dtype=np.int64), "sent": np.array(sent, dtype=np.int64),
                         "push_type": np.array(push_type, dtype=object)})


def burst_changes(pushes: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Streaming: every burst that changed, single pushes included. Rows without a user or time are ignored."""
    named = pushes.where(F.col("uid").isNotNull() & F.col("sent_dt").isNotNull()).select("uid", "sent_dt", "push_type")
    group = F.pmod(F.xxhash64("uid"), F.lit(GROUPS)).alias("group")
    return named.select("*", group).groupBy("group").transformWithStateInPandas(UserBursts(gap_minutes), BURSTS, "Update", "None")


def current_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Bursts of two or more pushes as of the latest finished micro-batch."""
    return read_latest(spark, f"{out_dir}/changes", BURSTS, ["uid", "burst_start"]).where("n_pushes >= 2")


def run_stream_push_bursts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None,
                           max_files_per_trigger: int | None = None, processing_time: str | None = None) -> DataFrame:
    """Bursts of pushes from the push log stream. Options are those of the other streams."""
    out = out_dir or new_output_folder(spark, "stream_push_bursts")
    pushes = read_stream(spark, source or table_path(tables_dir, "push_fatigue"), max_files_per_trigger)
    with state_on_disk(spark):
        query = start_changelog(burst_changes(pushes), f"{out}/changes", f"{out}/checkpoint", processing_time)
    if processing_time is None:
        query.awaitTermination()
    return current_bursts(spark, out)


STREAM_PUSH_BURSTS_SQL = """
WITH p AS (SELECT DISTINCT uid, sent_dt, push_type FROM push_fatigue WHERE uid IS NOT NULL AND sent_dt IS NOT NULL),
s AS (SELECT *, CASE WHEN sent_dt - lag(sent_dt) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts FROM p
      WINDOW w AS (PARTITION BY uid ORDER BY sent_dt, push_type)),
b AS (SELECT *, sum(starts) OVER (PARTITION BY uid ORDER BY sent_dt, push_type) AS burst FROM s)
SELECT uid, min(sent_dt) AS burst_start, max(sent_dt) AS burst_end, count(*) AS n_pushes, count(DISTINCT push_type) AS n_types
FROM b GROUP BY uid, burst HAVING count(*) >= 2
"""
