"""Operational reports over the app's tables: daily figures, leaderboards, engagement, estimates.

Approximate reports use mergeable sketches, so no key's values are ever gathered in one place:
distinct counts use Theta sketches (``theta_sketch_agg``), quantiles Greenwald-Khanna summaries
(``percentile_approx``). Partial sketches are built map-side and merged after the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions import is_live, wall_date
from nightjar.operators.counters import (
    ACTIVITY_LIKES, ACTIVITY_REPLIES, USER_ACTIVITY, USER_FOLLOWERS, USER_FOLLOWING, with_recount,
)

# Theta sketch size: 2^12 = 4096 nominal entries. Below that many distinct values a sketch keeps
# every hash and its estimate is exact; above it the relative standard error is about
# 1/sqrt(4096) = 1.6%, so a 10% bound sits about six standard errors out. A sketch holds at most
# about 2 * 4096 hashes however hot its key, and small keys stay small (the buffer grows with use).
SKETCH_LG_ENTRIES = 12


def approx_distinct(column: str, lg_entries: int = SKETCH_LG_ENTRIES) -> Column:
    """Estimated number of distinct non-NULL values of ``column``; exact for small counts."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, lg_entries)).cast("double")


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def daily_activity_counts(activity: DataFrame) -> DataFrame:
    """Per wall-clock day of reg_dt: distinct live activity ids and distinct non-NULL authors."""
    return (activity.where(is_live("del_yn") & F.col("reg_dt").isNotNull())
            .groupBy(wall_date("reg_dt").alias("day"))
            .agg(F.count_distinct("id").alias("n_activity"), F.count_distinct("uid").alias("n_users")))


def daily_like_counts(activity_like: DataFrame) -> DataFrame:
    """Per wall-clock day of the like: distinct live like ids and distinct likers."""
    return (activity_like.where(is_live("del_yn") & F.col("reg_dt").isNotNull())
            .groupBy(wall_date("reg_dt").alias("day"))
            .agg(F.count_distinct("id").alias("n_likes"), F.count_distinct("uid").alias("n_likers")))


def daily_reply_counts(reply: DataFrame) -> DataFrame:
    """Per wall-clock day of the reply: distinct live reply ids and distinct repliers."""
    return (reply.where(is_live("del_yn") & F.col("reg_dt").isNotNull())
            .groupBy(wall_date("reg_dt").alias("day"))
            .agg(F.count_distinct("id").alias("n_replies"), F.count_distinct("uid").alias("n_repliers")))


def _top(df: DataFrame, value: str, key: str, n: int, cols: list[str]) -> DataFrame:
    """The first ``n`` rows by ``value`` descending, ties by ``key`` ascending, with rank 1..n.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps its own top ``n`` and
    only those reach the final merge, so the ranking window runs over at most ``n`` rows.
    """
    top = df.orderBy(F.col(value).desc(), F.col(key).asc()).limit(n)
    rnk = F.row_number().over(Window.orderBy(F.col(value).desc(), F.col(key).asc()))
    return top.select(rnk.cast("int").alias("rnk"), *cols)


def top_liked_activities(activity: DataFrame, activity_like: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` activities with the most live likes (nightly like-count rule)."""
    counted = with_recount(activity.select("id", "uid", "del_yn"), activity_like, ACTIVITY_LIKES, "like_cnt")
    return _top(counted, "like_cnt", "id", n, ["id", "uid", "like_cnt"])


def top_followed_users(users: DataFrame, follow: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the most followers (nightly follower-count rule)."""
    counted = with_recount(users.select("uid", "del_yn"), follow, USER_FOLLOWERS, "follower_num")
    return _top(counted, "follower_num", "uid", n, ["uid", "follower_num"])


def user_engagement_summary(users: DataFrame, activity: DataFrame, activity_like: DataFrame,
                            reply: DataFrame, follow: DataFrame) -> DataFrame:
    """One row per user: activity, likes and replies received, following and followers, all recomputed."""
    per_activity = with_recount(activity.select("id", "uid", "del_yn"), activity_like, ACTIVITY_LIKES, "like_cnt")
    per_activity = with_recount(per_activity, reply, ACTIVITY_REPLIES, "reply_cnt")
    received = (per_activity.where(F.col("uid").isNotNull()).groupBy(F.col("uid").alias("__nj_u"))
                .agg(F.sum("like_cnt").alias("__nj_likes"), F.sum("reply_cnt").alias("__nj_replies")))
    df = users.select("uid", "del_yn")
    df = with_recount(df, activity, USER_ACTIVITY, "activity_num")
    df = with_recount(df, follow, USER_FOLLOWING, "following_num")
    df = with_recount(df, follow, USER_FOLLOWERS, "follower_num")
    j = df.join(received, df["uid"] == received["__nj_u"], "left")
    return j.select(
        "uid", "activity_num",
        F.coalesce(F.col("__nj_likes"), F.lit(0)).cast("bigint").alias("likes_received"),
        F.coalesce(F.col("__nj_replies"), F.lit(0)).cast("bigint").alias("replies_received"),
        "following_num", "follower_num")


def mutual_follows(follow: DataFrame) -> DataFrame:
    """Unordered pairs (uid_a < uid_b) with live edges in both directions.

    Each live edge is folded onto its unordered pair with a direction bit; a pair is mutual when both
    directions occur. One aggregate on the pair, no self-join, so a heavily followed account never
    produces all pairs of its followers.
    """
    e = follow.where(is_live("del_yn") & F.col("uid").isNotNull() & F.col("following_uid").isNotNull()
                     & (F.col("uid") != F.col("following_uid")))
    folded = e.select(F.least("uid", "following_uid").alias("uid_a"), F.greatest("uid", "following_uid").alias("uid_b"),
                      (F.col("uid") < F.col("following_uid")).alias("__nj_dir"))
    return (folded.groupBy("uid_a", "uid_b").agg(F.bool_or("__nj_dir").alias("__nj_up"), F.bool_or(~F.col("__nj_dir")).alias("__nj_down"))
            .where(F.col("__nj_up") & F.col("__nj_down")).select("uid_a", "uid_b"))


def repeat_content_likers(content_like: DataFrame) -> DataFrame:
    """(content_id, uid) pairs with two or more live likes."""
    return (content_like.where(is_live("del_yn") & F.col("content_id").isNotNull() & F.col("uid").isNotNull())
            .groupBy("content_id", "uid").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2))


def approx_follower_counts(users: DataFrame, follow: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated follower count per user (Theta sketch over live edges); 0 exactly when there are none."""
    est = (follow.where(is_live("del_yn") & F.col("following_uid").isNotNull() & F.col("uid").isNotNull())
           .groupBy(F.col("following_uid").alias("__nj_k")).agg(approx_distinct("uid", lg_entries).alias("__nj_e")))
    u = users.select("uid")
    j = u.join(est, u["uid"] == est["__nj_k"], "left")
    return j.select("uid", F.coalesce(F.col("__nj_e"), F.lit(0)).cast("double").alias("follower_num_est"))


def approx_content_likers(contents: DataFrame, content_like: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct live likers per content; 0 for content that is not live."""
    est = (content_like.where(is_live("del_yn") & F.col("content_id").isNotNull() & F.col("uid").isNotNull())
           .groupBy(F.col("content_id").alias("__nj_k")).agg(approx_distinct("uid", lg_entries).alias("__nj_e")))
    c = contents.select("id", "del_yn")
    j = c.join(est, c["id"] == est["__nj_k"], "left")
    value = F.when(is_live(c["del_yn"]), F.coalesce(F.col("__nj_e"), F.lit(0))).otherwise(F.lit(0))
    return j.select("id", value.cast("double").alias("like_cnt_est"))


def approx_daily_active_users(activity: DataFrame, lg_entries: int = SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct authors of live activity per wall-clock day."""
    return (activity.where(is_live("del_yn") & F.col("reg_dt").isNotNull())
            .groupBy(wall_date("reg_dt").alias("day"))
            .agg(approx_distinct("uid", lg_entries).alias("n_users_est")))


def follower_count_quantiles(users: DataFrame, follow: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of the recomputed follower counts over all users (zeros included).

    ``percentile_approx`` with accuracy A keeps rank error below N/A; with A = 10000 that is far
    inside 1% of N, and small inputs are summarised exactly.
    """
    counted = with_recount(users.select("uid", "del_yn"), follow, USER_FOLLOWERS, "follower_num")
    qs = F.array(*[F.lit(q) for q in quantiles])
    row = counted.agg(F.percentile_approx("follower_num", qs, accuracy).alias("__nj_v"))
    return row.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("__nj_v").alias("follower_num")))).select(
        F.col("q").cast("double"), F.col("follower_num").cast("bigint"))


def signup_retention(users: DataFrame, activity: DataFrame) -> DataFrame:
    """Per sign-up week: its users, and how many of them have live activity in each later week.

    Weeks begin on Monday. Activity is first reduced to one row per user and week, so a very active
    account weighs no more than any other in the join.
    """
    signed_up = (users.where(F.col("uid").isNotNull() & F.col("reg_dt").isNotNull())
                 .select("uid", F.trunc(wall_date("reg_dt"), "week").alias("signup_week")).distinct())
    active = (activity.where(is_live("del_yn") & F.col("uid").isNotNull() & F.col("reg_dt").isNotNull())
              .select("uid", F.trunc(wall_date("reg_dt"), "week").alias("week")).distinct())
    weeks_later = F.floor(F.date_diff("week", "signup_week") / 7).cast("bigint")
    returned = (signed_up.join(active, "uid").where("week >= signup_week")
                .groupBy("signup_week", weeks_later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("n_active")))
    size = signed_up.groupBy("signup_week").agg(F.count(F.lit(1)).alias("n_users"))
    return returned.join(size, "signup_week").select("signup_week", "weeks_later", "n_users", "n_active")


def unusual_like_days(likes: DataFrame, days: int = 28, least_days: int = 7, least_likes: int = 5, factor: float = 5.0) -> DataFrame:
    """Days on which an activity, or the whole app (``activity_id`` NULL), got unusually many live likes.

    A day is compared with up to ``days`` days before it, from the first day with likes on; days between
    without likes count as 0. ``usual`` is their median and ``spread`` the median distance from it, at
    least 1. A day is listed from ``least_likes`` likes on that exceed ``usual`` by more than ``factor``
    spreads, and never with fewer than ``least_days`` days before it.
    """
    live = likes.where(is_live("del_yn") & F.col("id").isNotNull() & F.col("reg_dt").isNotNull())
    per_activity = (live.select("id", "activity_id", wall_date("reg_dt").alias("day")).distinct()
                    .groupBy("activity_id", "day").agg(F.count(F.lit(1)).alias("n_likes")))
    whole_app = per_activity.groupBy("day").agg(F.sum("n_likes").alias("n_likes")).select(
        F.lit(None).cast("long").alias("activity_id"), "day", "n_likes")
    daily = per_activity.where("activity_id is not null").unionByName(whole_app).withColumn("at", F.unix_date("day"))
    # One row per day, so a window holds at most `days` numbers.
    one = Window.partitionBy("activity_id")
    earlier = one.orderBy("at").rangeBetween(-days, -1)
    seen = (daily.withColumn("n_days", F.least(F.lit(days), F.col("at") - F.min("at").over(one)))
            .withColumn("counts", F.collect_list("n_likes").over(earlier))
            .where((F.col("n_days") >= least_days) & (F.col("n_likes") >= least_likes)))

    def once(value: Column, use: Callable[[Column], Column]) -> Column:
        # Spark repeats a column's expression wherever it is used, inside a lambda even for every element.
        return F.transform(F.array(value), use)[0]

    def median(values: Column) -> Column:
        return once(F.sort_array(values), lambda v: (
            F.element_at(v, F.floor((F.size(v) + 1) / 2).cast("int")) + F.element_at(v, F.floor(F.size(v) / 2 + 1).cast("int"))) / 2)

    def judged(counts: Column) -> Column:
        return once(median(counts), lambda usual: F.struct(
            usual.alias("usual"), F.greatest(F.lit(1.0), median(F.transform(counts, lambda n: F.abs(n - usual)))).alias("spread")))

    gaps = F.array_repeat(F.lit(0).cast("long"), F.col("n_days") - F.size("counts"))
    # As an array of one, the result is worked out once per row, before the rows are filtered.
    result = F.transform(F.array(F.concat("counts", gaps)), judged)
    return (seen.select("activity_id", "day", "n_likes", F.inline(result))
            .where(F.col("n_likes") > F.col("usual") + factor * F.col("spread")))


# Reference SQL (DuckDB).
UNUSUAL_LIKE_DAYS_SQL = """
WITH a AS (SELECT activity_id, CAST(reg_dt AS DATE) AS day, count(DISTINCT id) AS n FROM activity_like
           WHERE del_yn = 'N' AND reg_dt IS NOT NULL GROUP BY ALL),
d AS (SELECT * FROM a WHERE activity_id IS NOT NULL UNION ALL SELECT NULL, day, CAST(sum(n) AS BIGINT) FROM a GROUP BY day),
f AS (SELECT activity_id, min(day) AS first_day FROM d GROUP BY activity_id),
b AS (SELECT d.activity_id, d.day, d.n, coalesce(e.n, 0) AS before
      FROM d JOIN f ON d.activity_id IS NOT DISTINCT FROM f.activity_id CROSS JOIN range(1, 29) g(back)
      LEFT JOIN d e ON e.activity_id IS NOT DISTINCT FROM d.activity_id AND e.day = d.day - CAST(g.back AS INTEGER)
      WHERE d.n >= 5 AND d.day - CAST(g.back AS INTEGER) >= f.first_day),
m AS (SELECT activity_id, day, n, median(before) AS usual, list(before) AS counts FROM b GROUP BY ALL HAVING count(*) >= 7),
s AS (SELECT *, greatest(1.0, list_median(list_transform(counts, lambda c: abs(c - usual)))) AS spread FROM m)
SELECT activity_id, day, n AS n_likes, usual, spread FROM s WHERE n > usual + 5 * spread
"""

SIGNUP_RETENTION_SQL = """
WITH u AS (SELECT DISTINCT uid, CAST(date_trunc('week', reg_dt) AS DATE) AS signup_week FROM users WHERE reg_dt IS NOT NULL)
SELECT u.signup_week, date_diff('day', u.signup_week, CAST(date_trunc('week', a.reg_dt) AS DATE)) // 7 AS weeks_later,
       (SELECT count(DISTINCT v.uid) FROM u v WHERE v.signup_week = u.signup_week) AS n_users,
       count(DISTINCT a.uid) AS n_active
FROM u JOIN activity a ON a.uid = u.uid AND a.del_yn = 'N' AND date_trunc('week', a.reg_dt) >= u.signup_week
GROUP BY u.signup_week, weeks_later
"""

DAILY_ACTIVITY_COUNTS_SQL = """
SELECT CAST(reg_dt AS DATE) AS day, count(DISTINCT id) AS n_activity, count(DISTINCT uid) AS n_users
FROM activity WHERE del_yn = 'N' AND reg_dt IS NOT NULL GROUP BY CAST(reg_dt AS DATE)
"""

DAILY_LIKE_COUNTS_SQL = """
SELECT CAST(reg_dt AS DATE) AS day, count(DISTINCT id) AS n_likes, count(DISTINCT uid) AS n_likers
FROM activity_like WHERE del_yn = 'N' AND reg_dt IS NOT NULL GROUP BY CAST(reg_dt AS DATE)
"""

DAILY_REPLY_COUNTS_SQL = """
SELECT CAST(reg_dt AS DATE) AS day, count(DISTINCT id) AS n_replies, count(DISTINCT uid) AS n_repliers
FROM reply WHERE del_yn = 'N' AND reg_dt IS NOT NULL GROUP BY CAST(reg_dt AS DATE)
"""

TOP_LIKED_ACTIVITIES_SQL = """
WITH c AS (
  SELECT a.id, a.uid,
         CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT l.id) FROM activity_like l
                                        WHERE l.activity_id = a.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt
  FROM activity a)
SELECT CAST(row_number() OVER (ORDER BY like_cnt DESC, id) AS INTEGER) AS rnk, id, uid, like_cnt
FROM c ORDER BY like_cnt DESC, id LIMIT 100
"""

TOP_FOLLOWED_USERS_SQL = """
WITH c AS (
  SELECT u.uid, (SELECT count(DISTINCT f.uid) FROM follow f WHERE f.following_uid = u.uid AND f.del_yn = 'N') AS follower_num
  FROM users u)
SELECT CAST(row_number() OVER (ORDER BY follower_num DESC, uid) AS INTEGER) AS rnk, uid, follower_num
FROM c ORDER BY follower_num DESC, uid LIMIT 100
"""

USER_ENGAGEMENT_SUMMARY_SQL = """
WITH act AS (
  SELECT a.id, a.uid,
         CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT l.id) FROM activity_like l WHERE l.activity_id = a.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt,
         CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT r.id) FROM reply r WHERE r.activity_id = a.id AND r.del_yn = 'N') ELSE 0 END AS reply_cnt
  FROM activity a)
SELECT u.uid,
       CASE WHEN u.del_yn = 'N' THEN (SELECT count(DISTINCT a.id) FROM activity a WHERE a.uid = u.uid AND a.del_yn = 'N') ELSE 0 END AS activity_num,
       coalesce((SELECT sum(like_cnt) FROM act WHERE act.uid = u.uid), 0) AS likes_received,
       coalesce((SELECT sum(reply_cnt) FROM act WHERE act.uid = u.uid), 0) AS replies_received,
       (SELECT count(DISTINCT f.following_uid) FROM follow f WHERE f.uid = u.uid AND f.del_yn = 'N') AS following_num,
       (SELECT count(DISTINCT f.uid) FROM follow f WHERE f.following_uid = u.uid AND f.del_yn = 'N') AS follower_num
FROM users u
"""

MUTUAL_FOLLOWS_SQL = """
SELECT DISTINCT f.uid AS uid_a, f.following_uid AS uid_b
FROM follow f JOIN follow g ON g.uid = f.following_uid AND g.following_uid = f.uid
WHERE f.del_yn = 'N' AND g.del_yn = 'N' AND f.uid < f.following_uid
"""

REPEAT_CONTENT_LIKERS_SQL = """
SELECT content_id, uid, count(*) AS n_rows FROM content_like
WHERE del_yn = 'N' AND content_id IS NOT NULL AND uid IS NOT NULL
GROUP BY content_id, uid HAVING count(*) >= 2
"""
