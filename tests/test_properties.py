"""Property tests on small random tables with NULLs, odd flags and repeated rows.

Each property is checked against a brute-force computation in plain Python.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nightjar import schemas
from nightjar.operators import catalog, counters, daily

FLAGS = st.sampled_from(["N", "Y", None, "n", "N "])
SMALL_ID = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def live(flag):
    return flag == "N"


@SETTINGS
@given(parents=st.lists(st.tuples(st.integers(1, 8), FLAGS), max_size=8, unique_by=lambda t: t[0]),
       likes=st.lists(st.tuples(SMALL_ID, SMALL_ID, SMALL_ID, FLAGS), max_size=25))
def test_activity_like_counts_brute_force(spark, parents, likes):
    activity = spark.createDataFrame([(i, 1, None, f, 5, 5) for i, f in parents], schemas.ACTIVITY)
    rows = [(like_id, aid, uid, f, None) for like_id, aid, uid, f in likes]
    activity_like = spark.createDataFrame(rows, schemas.ACTIVITY_LIKE)
    out = counters.activity_like_counts(activity, activity_like).collect()
    assert len(out) == len(parents)
    for r in out:
        flag = dict(parents)[r["id"]]
        ids = {lid for lid, aid, _, f in likes if aid == r["id"] and live(f) and lid is not None}
        assert r["like_cnt"] == (len(ids) if live(flag) else 0)
        assert r["reply_cnt"] == 5 and r["uid"] == 1


@SETTINGS
@given(users=st.lists(st.tuples(st.integers(1, 6), FLAGS), max_size=6, unique_by=lambda t: t[0]),
       edges=st.lists(st.tuples(SMALL_ID, SMALL_ID, FLAGS), max_size=25))
def test_follow_counts_brute_force(spark, users, edges):
    u = spark.createDataFrame([(i, None, f, 1, 1, 1, 1, None) for i, f in users], schemas.USERS)
    follow = spark.createDataFrame([(a, b, f, None) for a, b, f in edges], schemas.FOLLOW)
    out = {r["uid"]: r for r in counters.follower_counts(counters.following_counts(u, follow), follow).collect()}
    for uid, _ in users:
        following = {b for a, b, f in edges if a == uid and b is not None and live(f)}
        followers = {a for a, b, f in edges if b == uid and a is not None and live(f)}
        assert (out[uid]["following_num"], out[uid]["follower_num"]) == (len(following), len(followers))


DAYS = st.sampled_from([None, "2024-01-14 23:59:59", "2024-01-15 00:00:00", "2024-01-15 18:30:00",
                        "2024-01-16 00:00:00"])


@SETTINGS
@given(users=st.lists(st.tuples(SMALL_ID, st.one_of(st.none(), st.integers(-1, 3)), FLAGS), max_size=6),
       acts=st.lists(st.tuples(SMALL_ID, DAYS, FLAGS), max_size=12))
def test_streak_reset_brute_force_and_rerun(spark, users, acts):
    u = spark.createDataFrame([(uid, None, f, cn, 0, 0, 0, None) for uid, cn, f in users], schemas.USERS)
    a = spark.createDataFrame([(i, uid, dt.datetime.fromisoformat(t) if t else None, f, 0, 0)
                               for i, (uid, t, f) in enumerate(acts)], schemas.ACTIVITY)
    once = daily.reset_streaks(u, a, "2024-01-16")
    got = sorted(((r["uid"], r["continue_num"]) for r in once.collect()), key=repr)
    active = {uid for uid, t, _ in acts if uid is not None and t is not None and t.startswith("2024-01-15")}
    want = sorted(((uid, 0 if (cn is not None and cn > 0 and uid is not None and uid not in active) else cn)
                   for uid, cn, _ in users), key=repr)
    assert got == want
    twice = daily.reset_streaks(once, a, "2024-01-16")
    assert sorted(((r["uid"], r["continue_num"]) for r in twice.collect()), key=repr) == want


CODES = st.one_of(st.none(), st.sampled_from(["A", "B", "C", "A ", "a"]))


@SETTINGS
@given(goods_codes=st.lists(CODES, max_size=6), feed_codes=st.lists(CODES, max_size=6))
def test_sync_is_stable_on_rerun(spark, goods_codes, feed_codes):
    goods = spark.createDataFrame(
        [(c, "g", None, None, 1, 1, 1, None, None, None, None, "Y", "N", None, None, None, 0, 0, 0) for c in goods_codes],
        schemas.GOODS)
    base = {f: None for f in schemas.FEED_FIELDS}
    products = spark.createDataFrame(
        [tuple({**base, "goodsCode": c}[f] for f in schemas.FEED_FIELDS) for c in feed_codes], schemas.PRODUCTS)
    once = catalog.sync_goods(goods, products, "2024-01-16 02:30:00")
    assert once.count() >= len(goods_codes)
    # A second night with the same snapshot changes nothing: missing codes are already off sale and
    # every appended code now blocks itself (a NULL code appended to an empty catalog blocks all).
    twice = catalog.sync_goods(once, products, "2024-01-16 02:30:00")
    assert sorted(map(repr, twice.collect())) == sorted(map(repr, once.collect()))
