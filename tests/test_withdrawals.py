"""Counters from a stream in which links are withdrawn equal a recount over each link's newest copies."""

import datetime as dt
import os

import pandas as pd

from nightjar.sources.tables import Tables
from nightjar.streaming import withdrawals
from nightjar.streaming.changelog import STATE_STORE_KEY
from tests.compare import diff, normalise
from tests.test_streaming import _hold_back, _stage

SQL = withdrawals.STREAM_COUNTERS_WITH_WITHDRAWALS_SQL


def test_equals_a_recount(spark, sf001, odd):
    for folder in (sf001, odd):
        before = spark.conf.get(STATE_STORE_KEY, None)
        assert diff(withdrawals.run_stream_counters_with_withdrawals(spark, folder), folder, SQL) is None
        assert spark.conf.get(STATE_STORE_KEY, None) == before


def test_restart_in_the_middle_with_older_copies_arriving_last(spark, sf001, scratch):
    stream = _stage(spark, Tables(spark, sf001).links_nights, scratch, parts=3)
    release = _hold_back(stream, 1)
    out = os.path.join(scratch, "out")
    withdrawals.run_stream_counters_with_withdrawals(spark, sf001, out, source=stream)
    release()
    final = withdrawals.run_stream_counters_with_withdrawals(spark, sf001, out, source=stream, max_files_per_trigger=1)
    assert diff(final, sf001, SQL) is None


def test_a_like_is_withdrawn_given_again_and_moved(spark, sf001, scratch):
    schema = Tables(spark, sf001).links_nights.schema
    empty = {f.name: None for f in schema.fields}
    stream, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")

    def value(day, post, flag, **columns):
        row = empty | {"kind": "activity_like", "id": 1, "post_id": post, "uid": 5, "del_yn": flag, "run_date": dt.date(2026, 12, day)} | columns
        spark.createDataFrame([tuple(row.values())], schema).coalesce(1).write.mode("append").parquet(stream)
        withdrawals.run_stream_counters_with_withdrawals(spark, sf001, out, source=stream)
        totals = withdrawals.read_totals(spark, f"{out}/changes", withdrawals.CHANGES, withdrawals.COUNTER, "value")
        return normalise(totals.where("value <> 0").select("column_name", "parent_id", "value").collect())

    assert value(25, 7, "N") == [("like_cnt", 7, 1)]
    assert value(27, 7, "Y") == []
    assert value(26, 7, "N") == []
    assert value(28, 7, "N") == [("like_cnt", 7, 1)]
    assert value(29, 8, "N") == [("like_cnt", 8, 1)]
    assert value(29, 8, "N", kind="follow", following_uid=9) == [("follower_num", 9, 1), ("following_num", 5, 1), ("like_cnt", 8, 1)]


class Store:
    """Stands in for Spark's state of one group and counts how often it is asked."""

    def __init__(self):
        self.value, self.calls = None, 0

    def getValueState(self, name, schema):
        return self

    def exists(self):
        return self.value is not None

    def get(self):
        self.calls += 1
        return self.value

    def update(self, value):
        self.calls += 1
        self.value = value


def test_many_links_ask_for_one_state():
    state, links = Store(), withdrawals.NewestCopies()
    links.init(state)

    def changes(day, live):
        rows = pd.DataFrame({"a": range(1000), "b": 0, "day": day, "live": live, "parent": 7 * live})
        return [(r.a, r.parent, r.change) for part in links.handleInputRows(("reply", 1), iter([rows]), None) for r in part.itertuples()]

    assert changes(2, 1) == [(i, 7, 1) for i in range(1000)]
    assert changes(1, 0) == []
    assert changes(3, 0) == [(i, 7, -1) for i in range(1000)]
    assert state.calls <= 5
