"""Approximate reports against brute-force exact values computed here."""

import math

import pytest
from pyspark.sql import functions as F

from nightjar.operators import counters, reports
from nightjar.plans import jobs
from nightjar.sources.tables import Tables
from tests.compare import data_dir


def _within(est, exact, rel=0.10):
    if exact == 0:
        return est == 0
    return abs(est - exact) <= rel * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_follower_counts(spark, folder):
    d = data_dir(folder)
    t = Tables(spark, d)
    exact = {r["uid"]: r["follower_num"] for r in counters.follower_counts(t.users, t.follow).collect()}
    est = {r["uid"]: r["follower_num_est"] for r in jobs.run_approx_follower_counts(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_content_likers(spark, folder):
    d = data_dir(folder)
    t = Tables(spark, d)
    exact = {r["id"]: r["like_cnt"] for r in counters.content_like_counts(t.contents, t.content_like).collect()}
    est = {r["id"]: r["like_cnt_est"] for r in jobs.run_approx_content_likers(spark, d).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_approx_daily_active_users(spark, sf001):
    t = Tables(spark, sf001)
    exact = {r["day"]: r["n_users"] for r in reports.daily_activity_counts(t.activity).collect()}
    est = {r["day"]: r["n_users_est"] for r in jobs.run_approx_daily_active_users(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(_within(est[k], exact[k]) for k in exact)


def test_approx_counts_on_a_large_group(spark):
    # One key with 200k distinct values and another with 3: both estimates stay inside 10%.
    df = spark.range(200000).select(F.lit(1).alias("following_uid"), F.col("id").alias("uid"),
                                    F.lit("N").alias("del_yn"))
    df = df.unionByName(spark.createDataFrame([(2, 5, "N"), (2, 6, "N"), (2, 7, "N")], df.schema))
    users = spark.createDataFrame([(1, "N"), (2, "N"), (3, "N")], "uid long, del_yn string")
    est = {r["uid"]: r["follower_num_est"] for r in reports.approx_follower_counts(users, df).collect()}
    assert _within(est[1], 200000) and est[2] == 3 and est[3] == 0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.001", "odd"])
def test_follower_count_quantiles_rank_bound(spark, folder):
    d = data_dir(folder)
    t = Tables(spark, d)
    values = sorted(r["follower_num"] for r in counters.follower_counts(t.users, t.follow).collect())
    n = len(values)
    got = {r["q"]: r["follower_num"] for r in jobs.run_follower_count_quantiles(spark, d).collect()}
    assert set(got) == set(reports.QUANTILES)
    for q, v in got.items():
        if n < 100:
            assert v == values[math.ceil(q * n) - 1]
        else:
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n


def test_quantiles_of_a_small_input_are_exact(spark):
    users = spark.createDataFrame([(i, "N") for i in range(1, 8)], "uid long, del_yn string")
    edges = [(s, u, "N", None) for u in range(1, 8) for s in range(100, 100 + u * u)]
    follow = spark.createDataFrame(edges, "uid long, following_uid long, del_yn string, reg_dt timestamp_ntz")
    values = sorted(u * u for u in range(1, 8))
    got = {r["q"]: r["follower_num"] for r in reports.follower_count_quantiles(users, follow).collect()}
    assert got == {q: values[math.ceil(q * 7) - 1] for q in reports.QUANTILES}
