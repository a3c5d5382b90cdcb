"""Physical plans: built-in expressions only, filters and columns pushed to the scan, no pair-producing joins."""

import contextlib
import io
import re

import pytest

from nightjar.operators import catalog, counters, daily, quality, reports
from nightjar.plans import nightly
from nightjar.sources.tables import Tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


PLANNED = ("activity_like_counts", "content_like_counts", "nightly_users", "nightly_activity", "load_products",
           "sync_goods", "mutual_follows", "user_engagement_summary", "dangling_follows", "approx_follower_counts",
           "top_liked_activities")


def test_day_filter_is_pushed_to_the_scan(tables):
    plan = plan_of(daily.reset_streaks(tables.users, tables.activity, "2027-01-01"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters") and "reg_dt" in line]
    assert pushed and "GreaterThanOrEqual(reg_dt,2026-12-31T00:00)" in pushed[0]
    assert "LessThan(reg_dt,2027-01-01T00:00)" in pushed[0]


def test_live_filter_is_pushed_to_the_scan(tables):
    plan = plan_of(counters.activity_like_counts(tables.activity, tables.activity_like))
    assert "EqualTo(del_yn,N)" in plan


def test_child_scan_reads_only_the_needed_columns(tables):
    plan = plan_of(counters.activity_like_counts(tables.activity, tables.activity_like))
    assert "ReadSchema: struct<id:bigint,activity_id:bigint,del_yn:string>" in plan


def test_not_in_runs_as_sort_merge_without_broadcast(spark, tables):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(catalog.delist_products(tables.goods, tables.products))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert "SortMergeJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_distinct_count_shuffles_on_key_and_value_first(tables):
    """The viral parent is spread: the first shuffle de-duplicates (key, value) pairs, then counts are partial."""
    plan = plan_of(counters.activity_like_counts(tables.activity, tables.activity_like))
    assert re.search(r"hashpartitioning\(activity_id#\d+L?, id#\d+L?, \d+\)", plan), plan
    assert "partial_count(1)" in plan


def test_follow_counters_share_one_pair_shuffle(spark, tables):
    df = nightly.nightly_users(tables.users, tables.activity, tables.follow, "2027-01-01")
    df.collect()
    plan = plan_of(df)
    assert "ReusedExchange" in plan and "Reuses operator id" in plan


def test_dangling_follows_marks_pairs_without_shuffling_them_by_one_end(tables):
    plan = plan_of(quality.dangling_follows(tables.follow, tables.users))
    assert plan.count("BroadcastHashJoin") >= 2


def test_day_partitioned_activity_is_pruned(spark, tables, scratch):
    import os

    from nightjar.sources.layout import write_by_day

    by_day = write_by_day(tables.activity, os.path.join(scratch, "activity.parquet"))
    plan = plan_of(daily.reset_streaks(tables.users, by_day, "2027-01-01"))
    assert "PartitionFilters: [isnotnull(reg_dt_day" in plan and "reg_dt_day" in plan
    got = daily.reset_streaks(tables.users, by_day, "2027-01-01").select("uid", "continue_num").collect()
    want = daily.reset_streaks(tables.users, tables.activity, "2027-01-01").select("uid", "continue_num").collect()
    assert sorted(got) == sorted(want)


def test_library_runs_no_python_per_row_code():
    """The nightly operators stay in JVM expressions: no UDFs, pandas maps or RDD code."""
    import pathlib

    import nightjar

    root = pathlib.Path(nightjar.__file__).parent
    banned = ("udf(", "pandas_udf", "mapInPandas", "applyInPandas", ".rdd", "localCheckpoint")
    folders = ("functions", "sources", "operators", "plans", "streaming")
    for path in (p for folder in folders for p in (root / folder).rglob("*.py")):
        text = path.read_text(encoding="utf-8")
        assert not [b for b in banned if b in text], path


def test_unusual_like_days_orders_counts_once(tables):
    # Orderings: the counts and their distances from the median.
    plan = reports.unusual_like_days(tables.activity_like)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array") == 2
