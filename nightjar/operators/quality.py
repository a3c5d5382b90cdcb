"""Data checks behind the nightly jobs: orphans, duplicates, hot keys, flag spellings and drift.

Each check aggregates first and joins the (much smaller) per-key result afterwards, so a hot key is
collapsed by the map-side partial aggregate before any shuffle.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.functions import differs, is_live, live_flag
from nightjar.operators.counters import (
    ACTIVITY_LIKES, ACTIVITY_REPLIES, CONTENT_LIKES, USER_ACTIVITY, USER_FOLLOWERS, USER_FOLLOWING,
    CountRule, live_counts, with_recount,
)
from nightjar.operators.relational import mark_matching_spread


def orphans(child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL foreign keys that match no parent row, with their row and live-row counts."""
    per_key = (child.where(F.col(foreign_key).isNotNull()).groupBy(foreign_key)
               .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_live("del_yn")).alias("n_live")))
    keys = parent.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias("__nj_pk"))
    return per_key.join(keys, per_key[foreign_key] == keys["__nj_pk"], "left_anti")


def dangling_follows(follow: DataFrame, users: DataFrame) -> DataFrame:
    """Live edges whose follower or followed account is not a known user, per (uid, following_uid) pair.

    One account may follow, or be followed by, a large share of all edges, so the pairs are never
    shuffled by a single end. The unknown ids are found among the distinct ends (a join of unique ids
    with unique users), and the pairs look them up by one end and a part taken from the other.
    """
    pairs = (follow.where(is_live("del_yn")).groupBy("uid", "following_uid")
             .agg(F.count(F.lit(1)).alias("n_rows")))
    ends = (pairs.select(F.col("uid").alias("__nj_id")).unionByName(pairs.select(F.col("following_uid").alias("__nj_id")))
            .where(F.col("__nj_id").isNotNull()).distinct())
    known = users.where(F.col("uid").isNotNull()).select(F.col("uid").alias("__nj_id"))
    # Checkpointed (in the shared checkpoint folder): it is used twice, and its lineage reaches back
    # over the whole follow table.
    unknown = ends.join(known, "__nj_id", "left_anti").checkpoint(eager=True)
    pairs = mark_matching_spread(pairs, "uid", "following_uid", unknown, "__nj_id", "__nj_src_unknown")
    pairs = mark_matching_spread(pairs, "following_uid", "uid", unknown, "__nj_id", "__nj_dst_unknown")
    src_unknown, dst_unknown = F.col("__nj_src_unknown"), F.col("__nj_dst_unknown")
    missing = (F.when(src_unknown & dst_unknown, F.lit("both")).when(src_unknown, F.lit("follower"))
               .when(dst_unknown, F.lit("followed")))
    return pairs.where(src_unknown | dst_unknown).select("uid", "following_uid", missing.alias("missing"), "n_rows")


def duplicate_like_ids(activity_like: DataFrame) -> DataFrame:
    """Like ids held by two or more rows, and how many distinct whole rows they are (NULLs equal)."""
    # Few ids repeat: find them first, then compare whole rows for those only.
    repeated = activity_like.groupBy("id").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= 2)
    repeated = repeated.select(F.col("id").alias("__nj_id"))
    rows = activity_like.join(repeated, F.col("id").eqNullSafe(F.col("__nj_id")), "left_semi")
    return (rows.groupBy(*activity_like.columns).agg(F.count(F.lit(1)).alias("__nj_c"))
            .groupBy("id").agg(F.sum("__nj_c").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")))


def duplicate_follow_edges(follow: DataFrame) -> DataFrame:
    """(uid, following_uid) pairs stored two or more times, whatever ``del_yn`` (NULLs group together)."""
    return (follow.groupBy("uid", "following_uid")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(is_live("del_yn")).alias("n_live"))
            .where(F.col("n_rows") >= 2))


def self_follows(follow: DataFrame) -> DataFrame:
    """Users with a live edge to themselves, and how many such rows."""
    return (follow.where(is_live("del_yn") & F.col("uid").isNotNull() & (F.col("uid") == F.col("following_uid")))
            .groupBy("uid").agg(F.count(F.lit(1)).alias("n_rows")))


def hot_keys(table: DataFrame, table_name: str, column: str, min_share: float = 0.01,
             total: int | None = None) -> DataFrame:
    """Non-NULL key values holding at least ``min_share`` of the table's rows (NULL keys count in the total).

    The total comes from one count (or ``total`` when the caller already has it); the per-key
    counts are a partial-aggregated group-by, and the threshold leaves at most ``1 / min_share`` rows.
    """
    if total is None:
        total = table.count()
    per_key = table.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("key_value")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    share = Fraction(min_share).limit_denominator(10**6)
    # Integer form of n_rows / total >= min_share, so the threshold has no rounding.
    hot = per_key.where(F.col("n_rows") * F.lit(share.denominator) >= F.lit(total * share.numerator))
    return hot.select(F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
                      F.col("key_value").cast("bigint"), "n_rows",
                      (F.col("n_rows") / F.lit(max(total, 1))).cast("double").alias("share"))


def flag_profile(table: DataFrame, table_name: str, column: str) -> DataFrame:
    """Every stored value of a Y/N flag with its row count (NULL included, no trimming)."""
    return table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"), "value", "n_rows")


def live_children_of_deleted_parents(parent: DataFrame, key: str, child: DataFrame, rule: CountRule, name: str) -> DataFrame:
    """Parents with no live row that live children still point at; their counters are forced to 0."""
    dead = (parent.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("parent_id"))
            .agg(F.max(live_flag("del_yn").cast("int")).alias("__nj_any_live")).where(F.col("__nj_any_live") == 0))
    counts = live_counts(child, rule.foreign_key, rule.distinct, "parent_id", "n_live_children")
    return dead.join(counts, "parent_id").where(F.col("n_live_children") > 0).select(
        F.lit(name).alias("child"), "parent_id", F.col("n_live_children").cast("bigint"))


def _drift(parent: DataFrame, key: str, children: list[tuple[DataFrame, CountRule]]) -> DataFrame:
    """Parent rows where some recomputed counter differs (null-safe) from the stored one."""
    df = parent.select(key, "del_yn", *[r.into for _, r in children])
    for child, rule in children:
        df = with_recount(df, child, rule, "__nj_new_" + rule.into)
    changed = None
    cols = [F.col(key)]
    for _, rule in children:
        d = differs(F.col(rule.into), F.col("__nj_new_" + rule.into))
        changed = d if changed is None else (changed | d)
        cols += [F.col(rule.into).alias("stored_" + rule.into), F.col("__nj_new_" + rule.into).alias(rule.into)]
    return df.where(changed).select(*cols)


def counter_drift_users(users: DataFrame, activity: DataFrame, follow: DataFrame) -> DataFrame:
    return _drift(users, "uid", [(activity, USER_ACTIVITY), (follow, USER_FOLLOWING), (follow, USER_FOLLOWERS)])


def counter_drift_activity(activity: DataFrame, activity_like: DataFrame, reply: DataFrame) -> DataFrame:
    return _drift(activity, "id", [(activity_like, ACTIVITY_LIKES), (reply, ACTIVITY_REPLIES)])


def counter_drift_contents(contents: DataFrame, content_like: DataFrame) -> DataFrame:
    return _drift(contents, "id", [(content_like, CONTENT_LIKES)])


# Reference SQL (DuckDB).
def _orphans_sql(child: str, fk: str, parent: str, pk: str) -> str:
    return f"""
SELECT c.{fk}, count(*) AS n_rows, count(*) FILTER (WHERE c.del_yn = 'N') AS n_live
FROM {child} c WHERE c.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pk} = c.{fk})
GROUP BY c.{fk}
"""


ORPHAN_ACTIVITY_LIKES_SQL = _orphans_sql("activity_like", "activity_id", "activity", "id")
ORPHAN_REPLIES_SQL = _orphans_sql("reply", "activity_id", "activity", "id")
ORPHAN_CONTENT_LIKES_SQL = _orphans_sql("content_like", "content_id", "contents", "id")
ORPHAN_ACTIVITY_AUTHORS_SQL = _orphans_sql("activity", "uid", "users", "uid")

DANGLING_FOLLOWS_SQL = """
WITH e AS (
  SELECT uid, following_uid, count(*) AS n_rows,
         uid IS NOT NULL AND uid NOT IN (SELECT uid FROM users) AS src_unknown,
         following_uid IS NOT NULL AND following_uid NOT IN (SELECT uid FROM users) AS dst_unknown
  FROM follow WHERE del_yn = 'N' GROUP BY uid, following_uid)
SELECT uid, following_uid,
       CASE WHEN src_unknown AND dst_unknown THEN 'both' WHEN src_unknown THEN 'follower' ELSE 'followed' END AS missing,
       n_rows
FROM e WHERE src_unknown OR dst_unknown
"""

DUPLICATE_LIKE_IDS_SQL = """
SELECT id, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_like x WHERE x.id = l.id)) AS n_distinct
FROM activity_like l GROUP BY id HAVING count(*) >= 2
"""

DUPLICATE_FOLLOW_EDGES_SQL = """
SELECT uid, following_uid, count(*) AS n_rows, count(*) FILTER (WHERE del_yn = 'N') AS n_live
FROM follow GROUP BY uid, following_uid HAVING count(*) >= 2
"""

SELF_FOLLOWS_SQL = """
SELECT uid, count(*) AS n_rows FROM follow
WHERE del_yn = 'N' AND uid = following_uid GROUP BY uid
"""


def _hot_sql(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS key_value, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM {table}) AS share
FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {table})"""


HOT_KEY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("activity", "uid"), ("activity_like", "activity_id"), ("reply", "activity_id"),
    ("content_like", "content_id"), ("follow", "uid"), ("follow", "following_uid"),
)

HOT_KEY_REPORT_SQL = "\nUNION ALL".join(_hot_sql(t, c) for t, c in HOT_KEY_COLUMNS)

FLAG_COLUMNS: tuple[tuple[str, str], ...] = (
    ("users", "del_yn"), ("activity", "del_yn"), ("activity_like", "del_yn"), ("reply", "del_yn"),
    ("contents", "del_yn"), ("content_like", "del_yn"), ("follow", "del_yn"), ("goods", "del_yn"),
    ("goods", "sale_yn"),
)

FLAG_VALUE_PROFILE_SQL = "\nUNION ALL".join(
    f"\nSELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS n_rows FROM {t} GROUP BY {c}"
    for t, c in FLAG_COLUMNS)

LIVE_CHILDREN_OF_DELETED_PARENTS_SQL = """
WITH dead_users AS (SELECT uid AS id FROM users WHERE uid IS NOT NULL GROUP BY uid
                    HAVING count(*) FILTER (WHERE del_yn = 'N') = 0),
     dead_activity AS (SELECT id FROM activity GROUP BY id HAVING count(*) FILTER (WHERE del_yn = 'N') = 0),
     dead_contents AS (SELECT id FROM contents GROUP BY id HAVING count(*) FILTER (WHERE del_yn = 'N') = 0)
SELECT 'activity' AS child, d.id AS parent_id,
       (SELECT count(DISTINCT a.id) FROM activity a WHERE a.uid = d.id AND a.del_yn = 'N') AS n_live_children
FROM dead_users d WHERE n_live_children > 0
UNION ALL
SELECT 'activity_like', d.id, (SELECT count(DISTINCT l.id) FROM activity_like l WHERE l.activity_id = d.id AND l.del_yn = 'N') AS n
FROM dead_activity d WHERE n > 0
UNION ALL
SELECT 'reply', d.id, (SELECT count(DISTINCT r.id) FROM reply r WHERE r.activity_id = d.id AND r.del_yn = 'N') AS n
FROM dead_activity d WHERE n > 0
UNION ALL
SELECT 'content_like', d.id, (SELECT count(DISTINCT l.uid) FROM content_like l WHERE l.content_id = d.id AND l.del_yn = 'N') AS n
FROM dead_contents d WHERE n > 0
"""

COUNTER_DRIFT_USERS_SQL = """
WITH n AS (
  SELECT u.uid, u.activity_num AS stored_activity_num,
         CASE WHEN u.del_yn = 'N' THEN (SELECT count(DISTINCT a.id) FROM activity a WHERE a.uid = u.uid AND a.del_yn = 'N') ELSE 0 END AS activity_num,
         u.following_num AS stored_following_num,
         (SELECT count(DISTINCT f.following_uid) FROM follow f WHERE f.uid = u.uid AND f.del_yn = 'N') AS following_num,
         u.follower_num AS stored_follower_num,
         (SELECT count(DISTINCT f.uid) FROM follow f WHERE f.following_uid = u.uid AND f.del_yn = 'N') AS follower_num
  FROM users u)
SELECT * FROM n WHERE stored_activity_num IS DISTINCT FROM activity_num
   OR stored_following_num IS DISTINCT FROM following_num OR stored_follower_num IS DISTINCT FROM follower_num
"""

COUNTER_DRIFT_ACTIVITY_SQL = """
WITH n AS (
  SELECT a.id, a.like_cnt AS stored_like_cnt,
         CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT l.id) FROM activity_like l WHERE l.activity_id = a.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt,
         a.reply_cnt AS stored_reply_cnt,
         CASE WHEN a.del_yn = 'N' THEN (SELECT count(DISTINCT r.id) FROM reply r WHERE r.activity_id = a.id AND r.del_yn = 'N') ELSE 0 END AS reply_cnt
  FROM activity a)
SELECT * FROM n WHERE stored_like_cnt IS DISTINCT FROM like_cnt OR stored_reply_cnt IS DISTINCT FROM reply_cnt
"""

COUNTER_DRIFT_CONTENTS_SQL = """
WITH n AS (
  SELECT c.id, c.like_cnt AS stored_like_cnt,
         CASE WHEN c.del_yn = 'N' THEN (SELECT count(DISTINCT l.uid) FROM content_like l WHERE l.content_id = c.id AND l.del_yn = 'N') ELSE 0 END AS like_cnt
  FROM contents c)
SELECT * FROM n WHERE stored_like_cnt IS DISTINCT FROM like_cnt
"""
