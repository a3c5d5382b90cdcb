"""The null and soft-delete rules of the nightly jobs, on small tables built here."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from nightjar import schemas
from nightjar.operators import catalog, counters, daily, reports
from nightjar.operators.relational import filter_not_in, mark_not_in

RUN_DATE = "2024-01-16"


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


def users_df(spark, rows):
    full = [(uid, f"n{uid}", del_yn, cn, 9, 9, 9, ts("2023-01-01 00:00:00")) for uid, del_yn, cn in rows]
    return spark.createDataFrame(full, schemas.USERS)


def activity_df(spark, rows):
    full = [(i, uid, ts(t), del_yn, 7, 7) for i, (uid, t, del_yn) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, schemas.ACTIVITY)


STREAK_CASES = [
    # (user del_yn, streak, activity [(reg_dt, del_yn)], expected)
    ("N", 3, [("2024-01-15 00:00:00", "N")], 3),
    ("N", 3, [("2024-01-15 23:59:59.999999", "N")], 3),
    ("N", 3, [("2024-01-14 23:59:59.999999", "N"), ("2024-01-16 00:00:00", "N")], 0),
    ("N", 3, [("2024-01-15 12:00:00", "Y")], 3),
    ("Y", 3, [], 0),
    ("N", 3, [(None, "N")], 0),
    ("N", -1, [], -1),
    ("N", None, [], None),
    ("N", 0, [], 0),
]


@pytest.mark.parametrize("user_flag,streak,acts,expected", STREAK_CASES)
def test_streak_reset_rules(spark, user_flag, streak, acts, expected):
    users = users_df(spark, [(1, user_flag, streak)])
    activity = activity_df(spark, [(1, t, f) for t, f in acts] + [(2, "2024-01-15 10:00:00", "N")])
    out = daily.reset_streaks(users, activity, RUN_DATE).collect()
    assert [r["continue_num"] for r in out] == [expected]


def test_streak_of_null_uid_is_left_alone(spark):
    users = users_df(spark, [(None, "N", 3)])
    activity = activity_df(spark, [(None, "2024-01-15 10:00:00", "N")])
    assert [r["continue_num"] for r in daily.reset_streaks(users, activity, RUN_DATE).collect()] == [3]


def test_replay_breaks_when_any_day_is_missing(spark):
    users = users_df(spark, [(1, "N", 5), (2, "N", 5)])
    days = [f"2024-01-{d:02d} 08:00:00" for d in range(1, 16)]
    activity = activity_df(spark, [(1, d, "Y") for d in days] + [(2, d, "N") for d in days if d[8:10] != "07"])
    out = {r["uid"]: r["continue_num"] for r in
           daily.replay_streak_resets(users, activity, "2024-01-02", RUN_DATE).collect()}
    assert out == {1: 5, 2: 0}


def test_counter_parent_gate_and_default(spark):
    activity = spark.createDataFrame(
        [(1, 1, None, "N", 9, 9), (2, 1, None, "Y", 9, 9), (3, 1, None, None, 9, 9), (4, 1, None, "N", None, 9)],
        schemas.ACTIVITY)
    likes = spark.createDataFrame(
        [(10, 2, 1, "N", None), (11, 2, 1, "N", None), (12, 3, 1, "N", None)], schemas.ACTIVITY_LIKE)
    out = {r["id"]: r["like_cnt"] for r in counters.activity_like_counts(activity, likes).collect()}
    assert out == {1: 0, 2: 0, 3: 0, 4: 0}


def test_like_ids_count_once_and_repeat_likes_twice(spark):
    activity = spark.createDataFrame([(1, 1, None, "N", None, None)], schemas.ACTIVITY)
    likes = spark.createDataFrame(
        [(1, 1, 7, "N", None), (1, 1, 7, "N", None), (2, 1, 7, "N", None), (None, 1, 7, "N", None),
         (3, 1, 8, "Y", None), (4, 1, 8, None, None), (5, 1, 8, "n", None), (6, 1, 8, "N ", None)],
        schemas.ACTIVITY_LIKE)
    assert counters.activity_like_counts(activity, likes).collect()[0]["like_cnt"] == 2


def test_content_likes_count_people(spark):
    contents = spark.createDataFrame([(1, "t", "N", None, None)], schemas.CONTENTS)
    likes = spark.createDataFrame([(1, 7, "N", None), (1, 7, "N", None), (1, None, "N", None), (1, 8, "Y", None)],
                                  schemas.CONTENT_LIKE)
    assert counters.content_like_counts(contents, likes).collect()[0]["like_cnt"] == 1


def test_follow_counts(spark):
    users = users_df(spark, [(1, "N", 0), (2, "Y", 0), (3, "N", 0)])
    edges = [(1, 2, "N"), (1, 2, "N"), (1, 1, "N"), (1, 99, "N"), (2, 1, "N"), (3, None, "N"), (3, 1, "Y")]
    follow = spark.createDataFrame([(a, b, f, None) for a, b, f in edges], schemas.FOLLOW)
    following = {r["uid"]: r["following_num"] for r in counters.following_counts(users, follow).collect()}
    followers = {r["uid"]: r["follower_num"] for r in counters.follower_counts(users, follow).collect()}
    assert following == {1: 3, 2: 1, 3: 0}
    assert followers == {1: 2, 2: 1, 3: 0}


def test_counters_keep_other_columns_and_rows(spark):
    users = users_df(spark, [(1, "N", 4), (2, None, None)])
    activity = activity_df(spark, [(1, "2024-01-01 00:00:00", "N")])
    out = counters.user_activity_counts(users, activity)
    assert out.columns == users.columns
    rows = {r["uid"]: r.asDict() for r in out.collect()}
    assert rows[1]["activity_num"] == 1 and rows[1]["continue_num"] == 4 and rows[1]["nickname"] == "n1"
    assert rows[2]["activity_num"] == 0 and rows[2]["continue_num"] is None


SYNC_CASES = [
    # catalog codes, feed codes
    (["A", "B"], ["B", "C"]),
    (["A", "B"], ["B", "C", "C"]),
    (["A", "A", "B"], ["B"]),
    (["A", "B"], ["B", "C", None]),
    (["A", "B", None], ["B", "C"]),
    (["A", None], []),
    ([], ["C", None]),
    (["A ", "a"], ["A"]),
]


def _not_in_sql(left, right):
    con = duckdb.connect()
    con.execute("CREATE TABLE l(k VARCHAR)")
    con.execute("CREATE TABLE r(k VARCHAR)")
    for table, values in (("l", left), ("r", right)):
        for x in values:
            con.execute(f"INSERT INTO {table} VALUES (?)", [x])
    rows = con.execute("SELECT k FROM l WHERE k NOT IN (SELECT k FROM r)").fetchall()
    return sorted((r[0] for r in rows), key=lambda x: (x is None, x or ""))


def _codes(spark, codes, column):
    return spark.createDataFrame([(c,) for c in codes], f"{column} string")


@pytest.mark.parametrize("left,right", SYNC_CASES + [(b, a) for a, b in SYNC_CASES])
def test_not_in_matches_sql(spark, left, right):
    got = filter_not_in(_codes(spark, left, "k"), "k", _codes(spark, right, "c"), "c").collect()
    assert sorted((r["k"] for r in got), key=lambda x: (x is None, x or "")) == _not_in_sql(left, right)
    marked = mark_not_in(_codes(spark, left, "k"), "k", _codes(spark, right, "c"), "c", "out").collect()
    assert len(marked) == len(left)
    assert sorted((r["k"] for r in marked if r["out"]), key=lambda x: (x is None, x or "")) == _not_in_sql(left, right)


def _goods(spark, codes):
    rows = [(c, "g", None, None, 1, 1000, 900, None, "b", None, None, "Y", "N", None, None, None, 5, 5, 5)
            for c in codes]
    return spark.createDataFrame(rows, schemas.GOODS)


def _products(spark, codes):
    base = {f: None for f in schemas.FEED_FIELDS}
    rows = [tuple({**base, "goodsCode": c, "salePrice": 4500, "goodsName": f"p{c}"}[f] for f in schemas.FEED_FIELDS)
            for c in codes]
    return spark.createDataFrame(rows, schemas.PRODUCTS)


@pytest.mark.parametrize("goods_codes,feed_codes", SYNC_CASES)
def test_sync_goods_cases(spark, goods_codes, feed_codes):
    goods, products = _goods(spark, goods_codes), _products(spark, feed_codes)
    delisted = catalog.delist_products(goods, products)
    off = sorted((r["goods_code"] for r in delisted.collect() if r["sale_yn"] == "N"), key=lambda x: (x is None, x or ""))
    # A row without a code is never taken off sale, not even by an empty snapshot.
    assert off == [c for c in _not_in_sql(goods_codes, feed_codes) if c is not None]
    assert delisted.count() == len(goods_codes)
    added = catalog.add_new_products(goods, products, "2024-01-16 02:30:00")
    new = added.collect()[len(goods_codes):]
    assert sorted((r["goods_code"] for r in new), key=lambda x: (x is None, x or "")) == _not_in_sql(feed_codes, goods_codes)
    for r in new:
        assert (r["sale_yn"], r["del_yn"], r["buy_cnt"], r["order_num"], r["category_id"]) == ("N", "N", 0, 0, 0)
        assert r["reg_dt"] == r["mod_dt"] == dt.datetime(2024, 1, 16, 2, 30) and r["del_dt"] is None
        assert r["sale_price"] == 4500 and r["goods_name"] == f"p{r['goods_code']}"


def test_existing_rows_keep_prices_and_deleted_rows_block(spark):
    goods = _goods(spark, ["A"]).withColumn("del_yn", F.lit("Y"))
    products = _products(spark, ["A"])
    out = catalog.sync_goods(goods, products, "2024-01-16 02:30:00").collect()
    assert len(out) == 1 and out[0]["sale_price"] == 1000 and out[0]["sale_yn"] == "Y"


# Made-up response bodies for the test: envelope variants of the vendor feed.
BODIES = [
    ('{"code":"0000","result":{"goodsList":[{"goodsCode":"A","salePrice":"4500","extra":1}]}}', "ok", 1),
    ('{"code":"0000","result":{"goodsList":[{"goodsCode":"B","salePrice":4500,"goodsName":"커피"}]}}', "ok", 1),
    ('{"code":"0000","result":{"goodsList":[]}}', "empty", 0),
    ('{"code":"0000","result":{}}', "empty", 0),
    ('{"code":"0000","result":{"goodsList":"x"}}', "empty", 0),
    ('{"code":"0000"}', "invalid", 0),
    ('{"code":"0000","result":null}', "invalid", 0),
    ('{"code":"9999","result":{"goodsList":[{"goodsCode":"A"}]}}', "invalid", 0),
    ('{"code":0,"result":{"goodsList":[{"goodsCode":"A"}]}}', "invalid", 0),
    ('not json', "invalid", 0),
    ('{"code":"0000","result":{"goodsList":[{"goodsCode":"C"', "invalid", 0),
    ('{"code":"0000","result":{"goodsList":[{"goodsCode":"D"}]}', "invalid", 0),
    ('{"code":"0000","result":{"goodsList":[{"goodsCode":"E"}]}} trailing', "invalid", 0),
    ('{"code":"0000","result":[1]}', "invalid", 0),
    ('{"code":"0000","result":{"goodsList":{"goodsCode":"F"}}}', "empty", 0),
    (' \n{"code":"0000","result":{"goodsList":[7, {"goodsCode":"G"}, null]}}\n', "ok", 3),
]


def _pages(spark, bodies):
    rows = [(i, dt.datetime(2024, 1, 16, 1, 0), i, b) for i, b in enumerate(bodies, start=1)]
    return spark.createDataFrame(rows, schemas.FEED_PAGES)


def test_push_fatigue_reset_keeps_schema(spark):
    log = spark.createDataFrame([(1, "like", dt.datetime(2024, 1, 15, 9, 0))], schemas.PUSH_FATIGUE)
    once = daily.reset_push_fatigue(log)
    twice = daily.reset_push_fatigue(once)
    assert once.schema == log.schema and once.count() == 0 and twice.count() == 0


def test_case_insensitive_codes_with_a_collation(spark):
    goods, products = _goods(spark, ["a1", "B2 ", "c3"]), _products(spark, ["A1", "b2 ", "D4"])
    binary = {r["goods_code"]: r["sale_yn"] for r in catalog.delist_products(goods, products).collect()}
    lcase = {r["goods_code"]: r["sale_yn"] for r in catalog.delist_products(goods, products, "UTF8_LCASE").collect()}
    assert binary == {"a1": "N", "B2 ": "N", "c3": "N"}
    assert lcase == {"a1": "Y", "B2 ": "Y", "c3": "N"}
    added = catalog.new_goods_rows(goods, products, "2024-01-16 02:30:00", "UTF8_LCASE").collect()
    assert [r["goods_code"] for r in added] == ["D4"]


def test_spread_key_marking_keeps_the_rows(spark):
    from nightjar.operators.relational import mark_matching_spread

    left = spark.createDataFrame([(1, 5), (2, 6), (None, 7), (2, None), (2, 6)], "k long, other long")
    keys = spark.createDataFrame([(2,), (2,), (None,), (3,)], "c long")
    for salts in (1, 16):
        out = mark_matching_spread(left, "k", "other", keys, "c", "hit", salts=salts).collect()
        assert sorted((r["k"] or 0, r["hit"]) for r in out) == [(0, False), (1, False), (2, True), (2, True), (2, True)]


def test_unusual_like_days_count_days_without_likes(spark):
    day = lambda n: dt.datetime(2026, 10, 1) + dt.timedelta(days=n)
    # Activity 1 has two likes every third day and nine on day 30; activity 2 is new when it gets its nine.
    rows = [(1, day(d)) for d in range(0, 30, 3) for _ in range(2)] + [(1, day(30))] * 9 + [(2, day(24))] + [(2, day(30))] * 9
    likes = spark.createDataFrame([(i, a, "N", d) for i, (a, d) in enumerate(rows)],
                                  "id long, activity_id long, del_yn string, reg_dt timestamp_ntz")
    found = {(r.activity_id, r.n_likes, r.usual, r.spread) for r in reports.unusual_like_days(likes).collect()}
    assert found == {(1, 9, 0.0, 1.0), (None, 18, 0.0, 1.0)}
