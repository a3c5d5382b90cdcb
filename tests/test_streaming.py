"""Streaming jobs: split input into files, stop and restart from the checkpoint, redeliver rows.

The final state must equal the batch rule over all rows, with nothing lost or counted twice.
"""

import os

import pytest
from pyspark.sql import functions as F

from nightjar.operators import counters, daily, reports
from nightjar.sources.tables import Tables
from nightjar.streaming import counters as sc
from tests.compare import normalise


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` single-file pieces into ``folder/stream``."""
    with_part = df.withColumn("__part", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        (with_part.where(F.col("__part") == p).drop("__part").coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(folder, f"tmp-{p}")))
        src = [f for f in os.listdir(os.path.join(folder, f"tmp-{p}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"tmp-{p}", src[0]), os.path.join(folder, "stream", f"part-{p:03d}.parquet"))


def _stage(spark, df, scratch, parts=4):
    os.makedirs(os.path.join(scratch, "stream"), exist_ok=True)
    _split(df, scratch, parts)
    return os.path.join(scratch, "stream")


def _hold_back(stream_dir, keep):
    """Move all but the first ``keep`` files aside; returns a function that brings them back."""
    files = sorted(os.listdir(stream_dir))
    aside = os.path.join(os.path.dirname(stream_dir), "aside")
    os.makedirs(aside, exist_ok=True)
    for f in files[keep:]:
        os.rename(os.path.join(stream_dir, f), os.path.join(aside, f))

    def release():
        for f in sorted(os.listdir(aside)):
            os.rename(os.path.join(aside, f), os.path.join(stream_dir, f))
    return release


def test_like_counts_survive_restart_and_redelivery(spark, sf001, scratch):
    t = Tables(spark, sf001)
    stream_dir = _stage(spark, t.activity_like, scratch)
    release = _hold_back(stream_dir, 2)
    out = os.path.join(scratch, "out")
    first = sc.run_stream_activity_like_counts(spark, sf001, out, source=stream_dir, max_files_per_trigger=1)
    assert first.count() == t.activity.count()
    release()
    # Redeliver one file under a new name: its rows must not count twice.
    files = sorted(os.listdir(stream_dir))
    with open(os.path.join(stream_dir, files[0]), "rb") as src, open(os.path.join(stream_dir, "zz-again.parquet"), "wb") as dst:
        dst.write(src.read())
    final = sc.run_stream_activity_like_counts(spark, sf001, out, source=stream_dir, max_files_per_trigger=1)
    expected = counters.activity_like_counts(t.activity, t.activity_like).select("id", "like_cnt")
    assert normalise(final.collect()) == normalise(expected.collect())


def test_follow_counts_stream_equals_batch(spark, odd, scratch):
    t = Tables(spark, odd)
    stream_dir = _stage(spark, t.follow, scratch, parts=3)
    out = os.path.join(scratch, "out")
    release = _hold_back(stream_dir, 1)
    sc.run_stream_follow_counts(spark, odd, out, source=stream_dir, max_files_per_trigger=1)
    release()
    final = sc.run_stream_follow_counts(spark, odd, out, source=stream_dir, max_files_per_trigger=1)
    expected = counters.follower_counts(counters.following_counts(t.users, t.follow), t.follow).select(
        "uid", "following_num", "follower_num")
    assert normalise(final.collect()) == normalise(expected.collect())


RESTARTED = {
    "content_like": (sc.run_stream_content_like_counts,
                     lambda t: counters.content_like_counts(t.contents, t.content_like).select("id", "like_cnt")),
    "activity": (sc.run_stream_user_activity_counts,
                 lambda t: counters.user_activity_counts(t.users, t.activity).select("uid", "activity_num")),
    "push_fatigue": (sc.run_stream_daily_push_counts, lambda t: daily.daily_push_counts(t.push_fatigue)),
    "activity by day": (sc.run_stream_daily_activity_counts, lambda t: reports.daily_activity_counts(t.activity)),
}


@pytest.mark.parametrize("name", RESTARTED)
def test_counts_go_on_after_a_restart(spark, odd, scratch, name):
    run, batch = RESTARTED[name]
    t = Tables(spark, odd)
    stream_dir = _stage(spark, t[name.split()[0]], scratch, parts=3)
    release = _hold_back(stream_dir, 1)
    out = os.path.join(scratch, "out")
    first = run(spark, odd, out, source=stream_dir, max_files_per_trigger=1)
    before = normalise(first.collect())
    release()
    final = run(spark, odd, out, source=stream_dir, max_files_per_trigger=1)
    assert before != normalise(final.collect()) == normalise(batch(t).collect())


def test_daily_push_counts_stream_counts_repeats_and_late_rows(spark, sf001, scratch):
    t = Tables(spark, sf001)
    # Late rows: the last file holds the earliest pushes.
    late_first = t.push_fatigue.orderBy(F.col("sent_dt").desc())
    stream_dir = _stage(spark, late_first, scratch, parts=3)
    out = os.path.join(scratch, "out")
    final = sc.run_stream_daily_push_counts(spark, sf001, out, source=stream_dir, max_files_per_trigger=1)
    expected = daily.daily_push_counts(t.push_fatigue)
    assert normalise(final.collect()) == normalise(expected.collect())


def test_daily_activity_stream_equals_batch(spark, odd, scratch):
    t = Tables(spark, odd)
    stream_dir = _stage(spark, t.activity, scratch, parts=3)
    out = os.path.join(scratch, "out")
    final = sc.run_stream_daily_activity_counts(spark, odd, out, source=stream_dir, max_files_per_trigger=1)
    assert normalise(final.collect()) == normalise(reports.daily_activity_counts(t.activity).collect())


def test_continuous_counts_follow_new_files(spark, sf001, scratch):
    t = Tables(spark, sf001)
    stream_dir = _stage(spark, t.reply, scratch, parts=3)
    release = _hold_back(stream_dir, 1)
    out = os.path.join(scratch, "out")
    before = {q.id for q in spark.streams.active}
    sc.run_stream_activity_reply_counts(spark, sf001, out, source=stream_dir, processing_time="1 second")
    query = [q for q in spark.streams.active if q.id not in before][0]
    try:
        query.processAllAvailable()
        partial = sum(r["reply_cnt"] for r in sc.current(sc.ACTIVITY_REPLIES_STREAM, spark, sf001, out).collect())
        release()
        query.processAllAvailable()
        final = sc.current(sc.ACTIVITY_REPLIES_STREAM, spark, sf001, out)
        expected = counters.activity_reply_counts(t.activity, t.reply).select("id", "reply_cnt")
        assert normalise(final.collect()) == normalise(expected.collect())
        assert partial <= sum(r["reply_cnt"] for r in expected.collect())
    finally:
        query.stop()


def _repeat_an_attempt(folder):
    """Simulate a batch written twice (a replay after a crash): copy one attempt folder under a new id."""
    import shutil

    batches = sorted(d for d in os.listdir(folder) if d.startswith("batch_id=") and d != "batch_id=-1")
    src_batch = os.path.join(folder, batches[-1])
    attempt = sorted(os.listdir(src_batch))[0]
    shutil.copytree(os.path.join(src_batch, attempt), os.path.join(src_batch, "attempt=replayed"))


def test_compacted_changelog_reads_the_same(spark, odd, scratch):
    t = Tables(spark, odd)
    stream_dir = _stage(spark, t.activity_like, scratch, parts=3)
    release = _hold_back(stream_dir, 2)
    out = os.path.join(scratch, "out")
    sc.run_stream_activity_like_counts(spark, odd, out, source=stream_dir, max_files_per_trigger=1)
    upto = sc.compact_counter(sc.ACTIVITY_LIKES_STREAM, spark, out)
    assert upto >= 1
    release()
    final = sc.run_stream_activity_like_counts(spark, odd, out, source=stream_dir, max_files_per_trigger=1)
    expected = counters.activity_like_counts(t.activity, t.activity_like).select("id", "like_cnt")
    assert normalise(final.collect()) == normalise(expected.collect())
    sc.compact_counter(sc.ACTIVITY_LIKES_STREAM, spark, out)
    again = sc.current(sc.ACTIVITY_LIKES_STREAM, spark, odd, out)
    assert normalise(again.collect()) == normalise(expected.collect())
