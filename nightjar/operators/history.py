"""Landed nights: what the nightly jobs did, read from one copy of each table per ``run_date``.

Rows of different nights never relate, except where a result compares a night with the one before.
Every aggregate and join is keyed on the night and the row's own key, so nights are worked through
side by side and a popular account or post is spread by its pairs before it is counted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions import is_live, wall_date
from nightjar.operators import feed
from nightjar.operators.catalog import as_goods_rows
from nightjar.operators.relational import filter_not_in, mark_matching, replace_column

NIGHT = "run_date"


@dataclass(frozen=True)
class NightCounter:
    """A stored counter: distinct ``value`` of the live children of ``kind`` per ``foreign_key``."""

    column: str
    kind: str
    foreign_key: str
    value: str
    require_live_parent: bool = True


USER_COUNTERS = (
    NightCounter("activity_num", "activity", "uid", "id"),
    NightCounter("following_num", "follow", "uid", "following_uid", False),
    NightCounter("follower_num", "follow", "following_uid", "uid", False),
)
ACTIVITY_COUNTERS = (NightCounter("like_cnt", "activity_like", "post_id", "id"), NightCounter("reply_cnt", "reply", "post_id", "id"))
CONTENT_COUNTERS = (NightCounter("like_cnt", "content_like", "post_id", "uid"),)


def _live_counts(links: DataFrame, counter: NightCounter) -> DataFrame:
    """Per night and parent key: the counter's distinct live values, as ``run_date, key, n``."""
    pair = sorted((counter.foreign_key, counter.value))
    live = links.where((F.col("kind") == counter.kind) & is_live("del_yn")).select(NIGHT, *pair).dropna(subset=pair)
    return live.distinct().groupBy(NIGHT, F.col(counter.foreign_key).alias("key")).agg(F.count(F.lit(1)).alias("n"))


def _drift(parents: DataFrame, key: str, table_name: str, counters: tuple[NightCounter, ...],
           children: dict[str, DataFrame]) -> DataFrame:
    recounted = parents.select(NIGHT, F.col(key).alias("key"), "del_yn", *[c.column for c in counters])
    drifted = []
    for c in counters:
        counts = _live_counts(children[c.kind], c).withColumnRenamed("n", f"n_{c.column}")
        recounted = recounted.join(counts, [NIGHT, "key"], "left")
        n = F.coalesce(f"n_{c.column}", F.lit(0))
        if c.require_live_parent:
            n = F.when(is_live("del_yn"), n).otherwise(F.lit(0))
        drifted.append(F.count_if(~F.col(c.column).eqNullSafe(n)).alias(f"drifted_{c.column}"))
    per_night = recounted.groupBy(NIGHT).agg(F.count(F.lit(1)).alias("n_rows"), *drifted)
    entries = [F.struct(F.lit(c.column).alias("column_name"), F.col(f"drifted_{c.column}").alias("n_drifted")) for c in counters]
    return (per_night.select(NIGHT, "n_rows", F.inline(F.array(*entries)))
            .select(NIGHT, F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_drifted"))


def counter_drift(users: DataFrame, posts: DataFrame, links: DataFrame) -> DataFrame:
    """Per night and stored counter: the table's rows, and those whose value is NULL or not the recount."""
    children = {"activity": posts} | {kind: links for kind in ("activity_like", "reply", "content_like", "follow")}
    return (_drift(users, "uid", "users", USER_COUNTERS, children)
            .unionByName(_drift(posts.where("kind = 'activity'"), "id", "activity", ACTIVITY_COUNTERS, children))
            .unionByName(_drift(posts.where("kind = 'contents'"), "id", "contents", CONTENT_COUNTERS, children)))


def changed_counters(users: DataFrame, posts: DataFrame, links: DataFrame) -> DataFrame:
    """The counters whose recount differs from that of the night before, with both values.

    Each night is counted once. Its counts above 0 then speak for that night as new values and for the
    next one as old values, so one aggregate compares all nights and no two nights are joined.
    """
    nights = sorted(r[0] for r in users.select(NIGHT).union(posts.select(NIGHT)).union(links.select(NIGHT)).distinct().collect())
    parts = []
    for table, parents, key, counters in (
            ("users", users, "uid", USER_COUNTERS), ("activity", posts.where("kind = 'activity'"), "id", ACTIVITY_COUNTERS),
            ("contents", posts.where("kind = 'contents'"), "id", CONTENT_COUNTERS)):
        for c in counters:
            counts = _live_counts(posts if c.kind == "activity" else links, c)
            owners = parents.where(is_live("del_yn")) if c.require_live_parent else parents
            # A parent that the night lacks has no counter, whatever links point at it.
            listed = counts.join(owners.select(NIGHT, F.col(key).alias("key")), [NIGHT, "key"], "left_semi")
            parts.append(listed.select(NIGHT, F.lit(table).alias("table_name"), F.lit(c.column).alias("column_name"),
                                       F.col("key").alias("parent_id"), "n"))
    counted = parts[0]
    for part in parts[1:]:
        counted = counted.unionByName(part)
    if len(nights) < 2:
        return counted.select(NIGHT, "table_name", "column_name", "parent_id", F.col("n").alias("old_count"), F.col("n").alias("new_count")).limit(0)
    after = F.create_map(*[F.lit(n) for pair in zip(nights, nights[1:]) for n in pair])
    zero = F.lit(0).cast("bigint")
    both = F.array(F.struct(F.col(NIGHT).alias("night"), zero.alias("old"), F.col("n").alias("new")),
                   F.struct(after[F.col(NIGHT)].alias("night"), F.col("n").alias("old"), zero.alias("new")))
    return (counted.select("table_name", "column_name", "parent_id", F.inline(both)).where(F.col("night") > F.lit(nights[0]))
            .groupBy(F.col("night").alias(NIGHT), "table_name", "column_name", "parent_id")
            .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count")).where("old_count <> new_count"))


def streak_faults(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Streaks that a night's reset broke (``lost``) or kept (``kept``) by mistake.

    Each copy of a user also speaks for the night after it, so one aggregate per night and user holds
    both streak values and the activity, without a join. Rows without a ``uid`` name no user.
    """
    none = F.lit(None).cast("bigint")
    no, yes = F.lit(False), F.lit(True)

    def entry(night, current, previous, listed):
        return F.struct(night.alias(NIGHT), current.alias("continue_num"), previous.alias("previous_num"), listed.alias("listed"))

    streaks = users.where("uid is not null").select("uid", F.inline(F.array(
        entry(F.col(NIGHT), F.col("continue_num"), none, yes),
        entry(F.date_add(NIGHT, 1), none, F.col("continue_num"), no)))).withColumns({"before": no, "since": no})
    age = F.date_diff(F.col(NIGHT), wall_date("reg_dt"))
    active = (posts.where((F.col("kind") == "activity") & F.col("uid").isNotNull() & age.isin(0, 1))
              .select("uid", NIGHT, none.alias("continue_num"), none.alias("previous_num"), no.alias("listed"),
                      (age == 1).alias("before"), (age == 0).alias("since")))
    nights = streaks.unionByName(active).groupBy(NIGHT, "uid").agg(
        F.max("continue_num").alias("continue_num"), F.max("previous_num").alias("previous_num"),
        *[F.bool_or(c).alias(c) for c in ("listed", "before", "since")])
    fault = (F.when((F.col("continue_num") == 0) & (F.col("previous_num") > 0) & F.col("before"), "lost")
             .when((F.col("continue_num") > 0) & ~F.col("before") & ~F.col("since"), "kept"))
    return (nights.where("listed").withColumn("fault", fault).where("fault is not null")
            .select(NIGHT, "uid", "fault", "previous_num", "continue_num"))


def price_periods(feed_nights: DataFrame) -> DataFrame:
    """The periods during which a vendor code was listed at one pair of prices.

    Only nights that list the code count, so a failed page ends no period. Numbering these nights per
    code, and again per pair of prices, leaves the same difference throughout an unbroken run.
    """
    products = feed.products_from_responses(feed.parse_responses(feed_nights, (NIGHT,)), keep=(NIGHT,))
    pair = ["goodsCode", "salePrice", "discountPrice"]
    listed = products.where("goodsCode is not null").select(NIGHT, *pair).distinct()
    run = (F.dense_rank().over(Window.partitionBy("goodsCode").orderBy(NIGHT))
           - F.row_number().over(Window.partitionBy(*pair).orderBy(NIGHT)))
    return (listed.withColumn("run", run).groupBy(*pair, "run")
            .agg(F.min(NIGHT).alias("first_night"), F.max(NIGHT).alias("last_night"), F.count(F.lit(1)).alias("n_nights"))
            .drop("run"))


def outdated_prices(goods: DataFrame, feeds: DataFrame) -> DataFrame:
    """Catalog prices that the last night listing their code contradicts, and since which night.

    ``feeds`` are landed responses with their ``run_date``. Only nights that list a code judge its prices.
    """
    products = feed.products_from_responses(feed.parse_responses(feeds, (NIGHT,)), keep=(NIGHT,))
    listed = products.where("goodsCode is not null").select(NIGHT, "goodsCode", "salePrice", "discountPrice").distinct()
    prices = ["goods_code", "sale_price", "discount_price"]
    stored = goods.where("goods_code is not null").select(*prices).distinct()
    agrees = F.col("sale_price").eqNullSafe(F.col("salePrice")) & F.col("discount_price").eqNullSafe(F.col("discountPrice"))
    nights = (stored.join(listed, stored["goods_code"] == listed["goodsCode"]).groupBy(*prices, NIGHT)
              .agg(F.bool_or(agrees).alias("agrees"))
              .withColumn("last_right", F.max(F.when(F.col("agrees"), F.col(NIGHT))).over(Window.partitionBy(*prices))))
    return (nights.where(F.col("last_right").isNull() | (F.col(NIGHT) > F.col("last_right"))).groupBy(*prices)
            .agg(F.min(NIGHT).alias("outdated_since"), F.first("last_right").isNotNull().alias("was_right"),
                 F.count(F.lit(1)).alias("n_nights")))


def missing_pages(statuses: DataFrame, requests: DataFrame) -> DataFrame:
    """Pages requested for a landed night that never came back valid."""
    valid = statuses.where(F.col("status") != feed.INVALID).select(NIGHT, "page_no").distinct()
    landed = statuses.select(NIGHT).distinct()
    return requests.select(NIGHT, "page_no").distinct().join(landed, NIGHT, "left_semi").join(valid, [NIGHT, "page_no"], "left_anti")


def replay_goods(goods: DataFrame, snapshots: DataFrame, requests: DataFrame, missing: DataFrame) -> DataFrame:
    """The catalog after the nightly sync has run once for each night of ``snapshots``, in order.

    Nothing returns to sale and no row changes its code, so the nights need no loop: a row goes off
    sale when some complete night lacks its code, and a new code enters with the first night that
    lists it. A night with a NULL code in its snapshot takes nothing off sale (``NOT IN``), and
    neither does one with missing pages. Only one row per night reaches the driver.
    """
    complete = requests.select(NIGHT).distinct().join(missing.select(NIGHT).distinct(), NIGHT, "left_anti")
    per_night = snapshots.groupBy(NIGHT).agg(F.bool_or(F.col("goodsCode").isNull()).alias("unnamed"))
    nights = per_night.join(complete.withColumn("complete", F.lit(True)), NIGHT, "left").orderBy(NIGHT).collect()
    judged = [n[NIGHT] for n in nights if n["complete"] and not n["unnamed"]]
    always = (snapshots.where(F.col(NIGHT).isin(judged)).select("goodsCode", NIGHT).distinct()
              .groupBy("goodsCode").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(judged)))
    kept = goods
    if judged:
        marked = mark_matching(goods, "goods_code", always, "goodsCode", "__nj_listed")
        off = F.col("goods_code").isNotNull() & ~F.col("__nj_listed")
        kept = replace_column(marked, "sale_yn", F.when(off, F.lit("N")).otherwise(F.col("sale_yn"))).drop("__nj_listed")

    entered = filter_not_in(snapshots.groupBy("goodsCode").agg(F.min(NIGHT).alias("entered")), "goodsCode", goods, "goods_code")
    if nights and goods.isEmpty():
        # The first night fills an empty catalog, NULL codes included; these then keep all others out.
        first = F.col("entered") == F.lit(nights[0][NIGHT])
        entered = entered.where(first if nights[0]["unnamed"] else first | F.col("goodsCode").isNotNull())
    entered = entered.withColumnRenamed("goodsCode", "code")
    fresh = snapshots.join(entered, F.col("goodsCode").eqNullSafe(F.col("code")) & (F.col(NIGHT) == F.col("entered")))
    at = F.col(NIGHT).cast("timestamp_ntz") + F.expr("interval '02:30' hour to minute")
    return kept.unionByName(as_goods_rows(fresh, goods, at))


# Reference SQL, written with correlated subqueries and per-night lookups.
def _drift_sql(table_name: str, parents: str, column: str, recount: str, require_live_parent: bool = True) -> str:
    n = f"CASE WHEN p.del_yn = 'N' THEN ({recount}) ELSE 0 END" if require_live_parent else f"({recount})"
    return f"""
SELECT run_date, '{table_name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE stored IS DISTINCT FROM n) AS n_drifted
FROM (SELECT p.run_date, p.{column} AS stored, {n} AS n FROM {parents} p) GROUP BY run_date
"""


_POSTS_SQL = "(SELECT * FROM posts_nights WHERE kind = '{}')"
_LINKS_SQL = "SELECT count(DISTINCT c.{}) FROM links_nights c WHERE c.kind = '{}' AND c.del_yn = 'N' AND c.run_date = p.run_date AND c.{} = p.{}"

COUNTER_DRIFT_HISTORY_SQL = " UNION ALL ".join((
    _drift_sql("users", "users_nights", "activity_num", "SELECT count(DISTINCT c.id) FROM posts_nights c WHERE "
               "c.kind = 'activity' AND c.del_yn = 'N' AND c.run_date = p.run_date AND c.uid = p.uid"),
    _drift_sql("users", "users_nights", "following_num", _LINKS_SQL.format("following_uid", "follow", "uid", "uid"), False),
    _drift_sql("users", "users_nights", "follower_num", _LINKS_SQL.format("uid", "follow", "following_uid", "uid"), False),
    _drift_sql("activity", _POSTS_SQL.format("activity"), "like_cnt", _LINKS_SQL.format("id", "activity_like", "post_id", "id")),
    _drift_sql("activity", _POSTS_SQL.format("activity"), "reply_cnt", _LINKS_SQL.format("id", "reply", "post_id", "id")),
    _drift_sql("contents", _POSTS_SQL.format("contents"), "like_cnt", _LINKS_SQL.format("uid", "content_like", "post_id", "id")),
))

STREAK_RESET_AUDIT_SQL = """
WITH u AS (SELECT run_date, uid, max(continue_num) AS n FROM users_nights WHERE uid IS NOT NULL GROUP BY run_date, uid),
a AS (SELECT DISTINCT run_date, uid, CAST(reg_dt AS DATE) AS day FROM posts_nights WHERE kind = 'activity'),
f AS (
  SELECT u.run_date, u.uid, b.n AS previous_num, u.n AS continue_num,
         EXISTS (SELECT 1 FROM a WHERE a.run_date = u.run_date AND a.uid = u.uid AND a.day = u.run_date - 1) AS before,
         EXISTS (SELECT 1 FROM a WHERE a.run_date = u.run_date AND a.uid = u.uid AND a.day = u.run_date) AS since
  FROM u LEFT JOIN u b ON b.uid = u.uid AND b.run_date = u.run_date - 1)
SELECT run_date, uid, CASE WHEN continue_num = 0 THEN 'lost' ELSE 'kept' END AS fault, previous_num, continue_num
FROM f WHERE (continue_num = 0 AND previous_num > 0 AND before) OR (continue_num > 0 AND NOT before AND NOT since)
"""


def _changes_sql(table_name: str, column: str, parents: str, key: str, recount: str, live: bool = True) -> str:
    gate = f"EXISTS (SELECT 1 FROM {parents} o WHERE o.{key} = k.parent_id AND o.run_date = {{0}}{' AND o.del_yn = ' + chr(39) + 'N' + chr(39) if live else ''})"
    count = f"CASE WHEN {gate} THEN ({recount}) ELSE 0 END"
    return f"""
SELECT * FROM (SELECT k.night AS run_date, '{table_name}' AS table_name, '{column}' AS column_name, k.parent_id,
                      {count.format("k.before")} AS old_count, {count.format("k.night")} AS new_count
               FROM (SELECT night, before, parent_id FROM nights, (SELECT DISTINCT {key} AS parent_id FROM {parents}) WHERE before IS NOT NULL) k)
WHERE old_count <> new_count
"""


def _recount_sql(child: str, kind: str, value: str, foreign_key: str) -> str:
    return (f"SELECT count(DISTINCT c.{value}) FROM {child} c WHERE c.kind = '{kind}' AND c.del_yn = 'N' "
            f"AND c.run_date = {{0}} AND c.{foreign_key} = k.parent_id")


CHANGED_COUNTERS_SQL = """
WITH nights AS (SELECT run_date AS night, lag(run_date) OVER (ORDER BY run_date) AS before
                FROM (SELECT run_date FROM users_nights UNION SELECT run_date FROM posts_nights UNION SELECT run_date FROM links_nights))
""" + " UNION ALL ".join((
    _changes_sql("users", "activity_num", "users_nights", "uid", _recount_sql("posts_nights", "activity", "id", "uid")),
    _changes_sql("users", "following_num", "users_nights", "uid", _recount_sql("links_nights", "follow", "following_uid", "uid"), False),
    _changes_sql("users", "follower_num", "users_nights", "uid", _recount_sql("links_nights", "follow", "uid", "following_uid"), False),
    _changes_sql("activity", "like_cnt", _POSTS_SQL.format("activity"), "id", _recount_sql("links_nights", "activity_like", "id", "post_id")),
    _changes_sql("activity", "reply_cnt", _POSTS_SQL.format("activity"), "id", _recount_sql("links_nights", "reply", "id", "post_id")),
    _changes_sql("contents", "like_cnt", _POSTS_SQL.format("contents"), "id", _recount_sql("links_nights", "content_like", "uid", "post_id")),
))
