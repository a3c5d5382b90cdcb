"""Bursts of pushes are the same in every order of arrival, also over a restart."""

import datetime as dt
import os

import pandas as pd

from nightjar.sources.tables import Tables
from nightjar.streaming import push_bursts
from tests.compare import diff
from tests.test_streaming import _hold_back, _stage
from tests.test_withdrawals import Store


def test_restart_with_late_and_repeated_pushes(spark, odd, scratch):
    stream = _stage(spark, Tables(spark, odd).push_fatigue, scratch, parts=3)
    release = _hold_back(stream, 2)
    out = os.path.join(scratch, "out")
    push_bursts.run_stream_push_bursts(spark, odd, out, source=stream, max_files_per_trigger=1)
    release()
    final = push_bursts.run_stream_push_bursts(spark, odd, out, source=stream)
    assert diff(final, odd, push_bursts.STREAM_PUSH_BURSTS_SQL) is None


def test_a_late_push_joins_two_bursts(spark, odd, scratch):
    schema, stream, out = Tables(spark, odd).push_fatigue.schema, os.path.join(scratch, "in"), os.path.join(scratch, "out")
    midnight = dt.datetime(2027, 1, 1)

    def after(*minutes):
        rows = [{"uid": 1, "push_type": kind, "sent_dt": midnight + dt.timedelta(minutes=m)} for m, kind in minutes]
        spark.createDataFrame([tuple(r[f] for f in schema.names) for r in rows], schema).coalesce(1).write.mode("append").parquet(stream)
        found = push_bursts.run_stream_push_bursts(spark, odd, out, source=stream).select("burst_start", "burst_end", "n_pushes", "n_types")
        return [((a - midnight).seconds // 60, (b - midnight).seconds // 60, n, k) for a, b, n, k in sorted(found.collect())]

    assert after((10, "like"), (20, "like"), (60, "reply")) == [(10, 20, 2, 1)]
    assert after((89, None), (60, "reply")) == [(10, 20, 2, 1), (60, 89, 2, 1)]
    assert after((50, "like")) == [(10, 20, 2, 1), (50, 89, 3, 2)]
    assert after((21, "like")) == [(10, 89, 6, 2)]
    assert after((0, "follow")) == [(0, 89, 7, 3)]


def test_many_users_ask_for_one_state():
    state, bursts = Store(), push_bursts.UserBursts(30)
    bursts.init(state)

    def changed(minute):
        rows = pd.DataFrame({"uid": range(1000), "sent_dt": pd.Timestamp(2027, 1, 1, 0, minute), "push_type": "like"})
        return {(r.burst_start.minute, r.n_pushes) for part in bursts.handleInputRows((1,), iter([rows]), None) for r in part.itertuples()}

    assert changed(20) == {(20, 1)}
    assert changed(10) == {(10, 2), (20, 0)}
    assert changed(10) == set()
    assert state.calls <= 5
