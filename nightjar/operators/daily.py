"""Daily state: streak resets and the per-day push log.

A user's ``continue_num`` is a daily streak kept by the app. The nightly reset breaks (sets to 0)
every positive streak whose owner recorded no activity on the day before the run date. It never
increases a streak, looks at no ``del_yn`` (a deleted activity still keeps a streak, deleted users
are reset too), and leaves NULL, zero and negative streaks and NULL ``uid`` rows alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import in_day_range, on_day, wall_date
from nightjar.operators.relational import mark_matching, replace_column

_ACTIVE = "__nj_active"


def _as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def examined_day(run_date: str | dt.date) -> dt.date:
    """The day the reset of ``run_date`` examines: the previous calendar day."""
    return _as_date(run_date) - dt.timedelta(days=1)


def active_uids(activity: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Activity rows with a non-NULL uid and a reg_dt on a day from ``first`` to ``last`` (uid only).

    The day test is a half-open timestamp range on the raw column, so it is pushed to the scan.
    """
    return activity.where(F.col("uid").isNotNull() & in_day_range(activity, "reg_dt", first, last)).select("uid")


def _breaks(active_flag: str) -> F.Column:
    return (F.col("continue_num") > 0) & F.col("uid").isNotNull() & ~F.col(active_flag)


def with_streak_reset(users: DataFrame, activity: DataFrame, run_date: str | dt.date, out: str) -> DataFrame:
    """``users`` plus column ``out``: the streak after the reset of ``run_date`` (``continue_num`` unchanged)."""
    day = examined_day(run_date)
    marked = mark_matching(users, "uid", active_uids(activity, day, day), "uid", _ACTIVE)
    new = F.when(_breaks(_ACTIVE), F.lit(0).cast("bigint")).otherwise(F.col("continue_num"))
    return marked.withColumn(out, new).drop(_ACTIVE)


def reset_streaks(users: DataFrame, activity: DataFrame, run_date: str | dt.date) -> DataFrame:
    """The users table's next state after the nightly streak reset of ``run_date``."""
    tmp = "__nj_new_continue_num"
    return replace_column(with_streak_reset(users, activity, run_date, tmp), "continue_num", F.col(tmp)).drop(tmp)


def streak_reset_candidates(users: DataFrame, activity: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Users whose streak the reset of ``run_date`` breaks, with the streak they lose."""
    day = examined_day(run_date)
    marked = mark_matching(users.select("uid", "continue_num"), "uid", active_uids(activity, day, day), "uid", _ACTIVE)
    return marked.where(_breaks(_ACTIVE)).select("uid", "continue_num")


def replay_streak_resets(
    users: DataFrame, activity: DataFrame, first_run_date: str | dt.date, last_run_date: str | dt.date
) -> DataFrame:
    """The users table after the nightly reset has run once for every date from first to last run date.

    A reset only ever moves a positive streak to 0, so replaying the nights in order breaks a
    streak exactly when some examined day lacks activity of the user. That is one aggregate (the
    number of distinct active days per user in the window) instead of one join per night.
    """
    first, last = examined_day(first_run_date), examined_day(last_run_date)
    n_days = (last - first).days + 1
    if n_days <= 0:
        return users
    days = (activity.where(F.col("uid").isNotNull() & in_day_range(activity, "reg_dt", first, last))
            .groupBy("uid").agg(F.count_distinct(wall_date("reg_dt")).alias("__nj_days")))
    full = days.where(F.col("__nj_days") >= n_days).select("uid")
    marked = mark_matching(users, "uid", full, "uid", _ACTIVE)
    new = F.when(_breaks(_ACTIVE), F.lit(0).cast("bigint")).otherwise(F.col("continue_num"))
    return replace_column(marked, "continue_num", new).drop(_ACTIVE)


def yesterday_active_users(activity: DataFrame, users: DataFrame, run_date: str | dt.date) -> DataFrame:
    """Users with activity (any del_yn) on the day before ``run_date``: uid, n_activity, in_users."""
    day = examined_day(run_date)
    per_user = (activity.where(F.col("uid").isNotNull() & on_day(activity, "reg_dt", day))
                .groupBy("uid").agg(F.count(F.lit(1)).alias("n_activity")))
    return mark_matching(per_user, "uid", users, "uid", "in_users")


def reset_push_fatigue(push_fatigue: DataFrame) -> DataFrame:
    """The push log's next state: no rows, same columns and types. The filter folds to an empty relation."""
    return push_fatigue.where(F.lit(False))


def daily_push_counts(push_fatigue: DataFrame) -> DataFrame:
    """Pushes per user per wall-clock day: rows (repeats included) and distinct push types."""
    return (push_fatigue.where(F.col("uid").isNotNull() & F.col("sent_dt").isNotNull())
            .groupBy("uid", wall_date("sent_dt").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_pushes"), F.count_distinct("push_type").alias("n_types")))


# Reference SQL. The run date is the night of the landed feed: the date of the latest fetch.
_RUN_DATE = "(SELECT CAST(max(fetched_at) AS DATE) FROM feed_pages)"

RESET_STREAKS_SQL = f"""
SELECT u.uid, u.nickname, u.del_yn,
       CASE WHEN u.continue_num > 0 AND u.uid IS NOT NULL AND NOT EXISTS (
                SELECT 1 FROM activity a WHERE a.uid = u.uid
                  AND CAST(a.reg_dt AS DATE) = {_RUN_DATE} - INTERVAL 1 DAY)
            THEN 0 ELSE u.continue_num END AS continue_num,
       u.activity_num, u.following_num, u.follower_num, u.reg_dt
FROM users u
"""

STREAK_RESET_CANDIDATES_SQL = f"""
SELECT u.uid, u.continue_num FROM users u
WHERE u.continue_num > 0 AND u.uid IS NOT NULL AND NOT EXISTS (
      SELECT 1 FROM activity a WHERE a.uid = u.uid AND CAST(a.reg_dt AS DATE) = {_RUN_DATE} - INTERVAL 1 DAY)
"""

REPLAY_STREAK_RESETS_SQL = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS day
  FROM generate_series(CAST({_RUN_DATE} - INTERVAL 31 DAY AS TIMESTAMP),
                       CAST({_RUN_DATE} - INTERVAL 1 DAY AS TIMESTAMP), INTERVAL 1 DAY) g(d))
SELECT u.uid, u.nickname, u.del_yn,
       CASE WHEN u.continue_num > 0 AND u.uid IS NOT NULL AND EXISTS (
                SELECT 1 FROM days WHERE NOT EXISTS (
                    SELECT 1 FROM activity a WHERE a.uid = u.uid AND CAST(a.reg_dt AS DATE) = days.day))
            THEN 0 ELSE u.continue_num END AS continue_num,
       u.activity_num, u.following_num, u.follower_num, u.reg_dt
FROM users u
"""

YESTERDAY_ACTIVE_USERS_SQL = f"""
SELECT a.uid, count(*) AS n_activity, a.uid IN (SELECT uid FROM users WHERE uid IS NOT NULL) AS in_users
FROM activity a
WHERE a.uid IS NOT NULL AND CAST(a.reg_dt AS DATE) = {_RUN_DATE} - INTERVAL 1 DAY
GROUP BY a.uid
"""

RESET_PUSH_FATIGUE_SQL = "SELECT uid, push_type, sent_dt FROM push_fatigue WHERE false"

DAILY_PUSH_COUNTS_SQL = """
SELECT uid, CAST(sent_dt AS DATE) AS day, count(*) AS n_pushes, count(DISTINCT push_type) AS n_types
FROM push_fatigue WHERE uid IS NOT NULL AND sent_dt IS NOT NULL
GROUP BY uid, CAST(sent_dt AS DATE)
"""
