"""Counter reconciliation: recompute a stored count on every parent row from its live children.

All six nightly counters are one operator with different arguments (``refresh_count``):

=================  =========================  ===============  ==============  ===================
counter            child, foreign key          distinct over    into            parent must be live
=================  =========================  ===============  ==============  ===================
activity likes     activity_like.activity_id   like id          like_cnt        yes
activity replies   reply.activity_id           reply id         reply_cnt       yes
content likes      content_like.content_id     liker uid        like_cnt        yes
user activity      activity.uid                activity id      activity_num    yes
user following     follow.uid                  following_uid    following_num   no
user followers     follow.following_uid        follower uid     follower_num    no
=================  =========================  ===============  ==============  ===================

Children count only when their ``del_yn`` is exactly ``'N'``. A parent that is not live keeps its
row and gets 0 when the counter requires a live parent. No counter is ever NULL.

Plan: the child is filtered and aggregated *before* the join (count-distinct runs as a two-stage
aggregate whose first shuffle is on (key, value), so a viral parent spreads over all tasks), and
the one-row-per-key result is left-joined to the parent. The parent is scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.functions import is_live
from nightjar.operators.relational import replace_column

_KEY = "__nj_ckey"
_N = "__nj_n"


@dataclass(frozen=True)
class CountRule:
    """Where a counter comes from: ``count(DISTINCT child.distinct)`` over live children per ``foreign_key``."""

    key: str
    foreign_key: str
    distinct: str
    into: str
    require_live_parent: bool


ACTIVITY_LIKES = CountRule("id", "activity_id", "id", "like_cnt", True)
ACTIVITY_REPLIES = CountRule("id", "activity_id", "id", "reply_cnt", True)
CONTENT_LIKES = CountRule("id", "content_id", "uid", "like_cnt", True)
USER_ACTIVITY = CountRule("uid", "uid", "id", "activity_num", True)
USER_FOLLOWING = CountRule("uid", "uid", "following_uid", "following_num", False)
USER_FOLLOWERS = CountRule("uid", "following_uid", "uid", "follower_num", False)


def live_pairs(child: DataFrame, foreign_key: str, distinct: str) -> DataFrame:
    """Distinct (foreign_key, distinct) pairs of live children, both non-NULL.

    Columns are taken in name order, so two counters over the same pair of columns (following and
    followers) build the same subplan and Spark shuffles the pairs once and reuses the exchange.
    """
    cols = sorted({foreign_key, distinct})
    cond = is_live("del_yn")
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return child.where(cond).select(*cols).distinct()


def live_counts(child: DataFrame, foreign_key: str, distinct: str, key_name: str = _KEY, count_name: str = _N) -> DataFrame:
    """One row per non-NULL ``foreign_key`` of live children: the number of distinct non-NULL ``distinct`` values.

    A de-duplication shuffle on the (key, value) pair, then a per-key count with map-side partial
    counts, so a parent holding a large share of the children is spread over all tasks.
    """
    return (live_pairs(child, foreign_key, distinct).groupBy(F.col(foreign_key).alias(key_name))
            .agg(F.count(F.lit(1)).alias(count_name)))


def with_recount(parent: DataFrame, child: DataFrame, rule: CountRule, out: str) -> DataFrame:
    """``parent`` plus column ``out`` holding the recomputed counter (never NULL)."""
    counts = live_counts(child, rule.foreign_key, rule.distinct)
    joined = parent.join(counts, parent[rule.key] == counts[_KEY], "left")
    new: Column = F.coalesce(counts[_N], F.lit(0)).cast("bigint")
    if rule.require_live_parent:
        new = F.when(is_live(parent["del_yn"]), new).otherwise(F.lit(0).cast("bigint"))
    return joined.select(*[parent[c] for c in parent.columns], new.alias(out))


def refresh_count(parent: DataFrame, child: DataFrame, rule: CountRule) -> DataFrame:
    """The parent table's next state with ``rule.into`` recomputed; all other columns unchanged."""
    tmp = "__nj_new_" + rule.into
    return replace_column(with_recount(parent, child, rule, tmp), rule.into, F.col(tmp)).drop(tmp)


def activity_like_counts(activity: DataFrame, activity_like: DataFrame) -> DataFrame:
    """``activity.like_cnt`` = distinct live like ids; 0 for an activity that is not live."""
    return refresh_count(activity, activity_like, ACTIVITY_LIKES)


def activity_reply_counts(activity: DataFrame, reply: DataFrame) -> DataFrame:
    """``activity.reply_cnt`` = distinct live reply ids; 0 for an activity that is not live."""
    return refresh_count(activity, reply, ACTIVITY_REPLIES)


def content_like_counts(contents: DataFrame, content_like: DataFrame) -> DataFrame:
    """``contents.like_cnt`` = distinct users with a live like; 0 for content that is not live."""
    return refresh_count(contents, content_like, CONTENT_LIKES)


def user_activity_counts(users: DataFrame, activity: DataFrame) -> DataFrame:
    """``users.activity_num`` = distinct live activity ids; 0 for a user who is not live."""
    return refresh_count(users, activity, USER_ACTIVITY)


def following_counts(users: DataFrame, follow: DataFrame) -> DataFrame:
    """``users.following_num`` = distinct targets of the user's live edges; the user's own flag is ignored."""
    return refresh_count(users, follow, USER_FOLLOWING)


def follower_counts(users: DataFrame, follow: DataFrame) -> DataFrame:
    """``users.follower_num`` = distinct sources of live edges to the user; the user's own flag is ignored."""
    return refresh_count(users, follow, USER_FOLLOWERS)


# Reference SQL (DuckDB, tables as views under their names), written as correlated subqueries so
# that it shares no structure with the join-based Spark plans above.
ACTIVITY_LIKE_COUNTS_SQL = """
SELECT a.id, a.uid, a.reg_dt, a.del_yn,
       CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT l.id) FROM activity_like l
                                      WHERE l.activity_id = a.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt,
       a.reply_cnt
FROM activity a
"""

ACTIVITY_REPLY_COUNTS_SQL = """
SELECT a.id, a.uid, a.reg_dt, a.del_yn, a.like_cnt,
       CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT r.id) FROM reply r
                                      WHERE r.activity_id = a.id AND r.del_yn = 'N') ELSE 0 END AS reply_cnt
FROM activity a
"""

CONTENT_LIKE_COUNTS_SQL = """
SELECT c.id, c.title, c.del_yn,
       CASE WHEN c.del_yn = 'N' THEN (SELECT count(DISTINCT l.uid) FROM content_like l
                                      WHERE l.content_id = c.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt,
       c.reg_dt
FROM contents c
"""

USER_ACTIVITY_COUNTS_SQL = """
SELECT u.uid, u.nickname, u.del_yn, u.continue_num,
       CASE WHEN u.del_yn = 'N' THEN (SELECT count(DISTINCT a.id) FROM activity a
                                      WHERE a.uid = u.uid AND a.del_yn = 'N') ELSE 0 END AS activity_num,
       u.following_num, u.follower_num, u.reg_dt
FROM users u
"""

FOLLOWING_COUNTS_SQL = """
SELECT u.uid, u.nickname, u.del_yn, u.continue_num, u.activity_num,
       (SELECT count(DISTINCT f.following_uid) FROM follow f WHERE f.uid = u.uid AND f.del_yn = 'N') AS following_num,
       u.follower_num, u.reg_dt
FROM users u
"""

FOLLOWER_COUNTS_SQL = """
SELECT u.uid, u.nickname, u.del_yn, u.continue_num, u.activity_num, u.following_num,
       (SELECT count(DISTINCT f.uid) FROM follow f WHERE f.following_uid = u.uid AND f.del_yn = 'N') AS follower_num,
       u.reg_dt
FROM users u
"""
