"""The nightly run as whole-table next states.

The schedule's jobs each rewrite columns no other job reads, so one night is a composition:

* users: streak reset, then activity, following and follower counts, all from the same inputs;
* activity: like and reply counts;
* goods: feed -> product snapshot -> delist missing codes -> append new codes.

Every join below is keyed on the parent table's key, so after the parent is shuffled once the
later joins reuse its partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import differs
from nightjar.operators.catalog import new_goods_rows
from nightjar.operators.counters import (
    ACTIVITY_LIKES, ACTIVITY_REPLIES, CONTENT_LIKES, USER_ACTIVITY, USER_FOLLOWERS, USER_FOLLOWING,
    refresh_count, with_recount,
)
from nightjar.operators.daily import reset_streaks, with_streak_reset
from nightjar.operators.relational import mark_not_in


def nightly_users(users: DataFrame, activity: DataFrame, follow: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The users table after one night."""
    df = reset_streaks(users, activity, run_date)
    df = refresh_count(df, activity, USER_ACTIVITY)
    df = refresh_count(df, follow, USER_FOLLOWING)
    return refresh_count(df, follow, USER_FOLLOWERS)


def nightly_activity(activity: DataFrame, activity_like: DataFrame, reply: DataFrame) -> DataFrame:
    """The activity table after one night."""
    return refresh_count(refresh_count(activity, activity_like, ACTIVITY_LIKES), reply, ACTIVITY_REPLIES)


def _report_rows(df: DataFrame, table: str, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """One aggregate pass counting, per (column, old, new), the rows whose value changes."""
    aggs = [F.count(F.lit(1)).alias("__nj_rows")] + [
        F.count_if(differs(F.col(old), F.col(new))).alias(f"__nj_c{i}") for i, (_, old, new) in enumerate(pairs)]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{name}', __nj_c{i}" for i, (name, _, _) in enumerate(pairs))
    return row.selectExpr(f"'{table}' AS table_name", f"stack({len(pairs)}, {stack}) AS (column_name, n_changed)",
                          "__nj_rows AS n_rows").select(
        "table_name", "column_name", F.col("n_rows").cast("bigint"), F.col("n_changed").cast("bigint"))


def change_report(users: DataFrame, activity: DataFrame, activity_like: DataFrame, reply: DataFrame,
                  contents: DataFrame, content_like: DataFrame, follow: DataFrame, goods: DataFrame,
                  products: DataFrame, run_date: str | dt.date, run_ts: str | dt.datetime) -> DataFrame:
    """Per rewritten counter or flag: input rows and how many of them the night changes."""
    u = users.select("uid", "del_yn", "continue_num", "activity_num", "following_num", "follower_num")
    u = with_streak_reset(u, activity, run_date, "__nj_cn")
    u = with_recount(u, activity, USER_ACTIVITY, "__nj_an")
    u = with_recount(u, follow, USER_FOLLOWING, "__nj_fg")
    u = with_recount(u, follow, USER_FOLLOWERS, "__nj_fr")
    users_rows = _report_rows(u, "users", [("continue_num", "continue_num", "__nj_cn"),
                                           ("activity_num", "activity_num", "__nj_an"),
                                           ("following_num", "following_num", "__nj_fg"),
                                           ("follower_num", "follower_num", "__nj_fr")])
    a = activity.select("id", "del_yn", "like_cnt", "reply_cnt")
    a = with_recount(a, activity_like, ACTIVITY_LIKES, "__nj_l")
    a = with_recount(a, reply, ACTIVITY_REPLIES, "__nj_r")
    activity_rows = _report_rows(a, "activity", [("like_cnt", "like_cnt", "__nj_l"), ("reply_cnt", "reply_cnt", "__nj_r")])
    c = with_recount(contents.select("id", "del_yn", "like_cnt"), content_like, CONTENT_LIKES, "__nj_l")
    contents_rows = _report_rows(c, "contents", [("like_cnt", "like_cnt", "__nj_l")])
    g = mark_not_in(goods.select("goods_code", "sale_yn"), "goods_code", products, "goodsCode", "__nj_missing")
    g = g.withColumn("__nj_s", F.when(F.col("__nj_missing") & F.col("goods_code").isNotNull(), F.lit("N")).otherwise(F.col("sale_yn")))
    goods_rows = _report_rows(g, "goods", [("sale_yn", "sale_yn", "__nj_s")])
    # Input rows and appended rows in one aggregate over a tagged union (no join needed).
    tagged = goods.select(F.lit(1).alias("__nj_in"), F.lit(0).alias("__nj_add")).unionByName(
        new_goods_rows(goods, products, run_ts).select(F.lit(0).alias("__nj_in"), F.lit(1).alias("__nj_add")))
    inserted_row = tagged.agg(F.sum("__nj_in").alias("n_rows"), F.sum("__nj_add").alias("n_changed")).select(
        F.lit("goods").alias("table_name"), F.lit("inserted").alias("column_name"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_changed"), F.lit(0)).cast("bigint").alias("n_changed"))
    return users_rows.unionByName(activity_rows).unionByName(contents_rows).unionByName(goods_rows).unionByName(inserted_row)

