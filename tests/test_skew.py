"""Hot keys holding a third of all rows: results stay exact, checked against plain Python counts."""

import random
from collections import defaultdict

from nightjar import schemas
from nightjar.operators import counters, quality, reports


def test_viral_activity_like_counts(spark):
    rnd = random.Random(7)
    activity = [(i, i % 50, None, "N" if i % 9 else "Y", None, None) for i in range(1, 301)]
    likes = []
    for like_id in range(1, 30001):
        aid = 1 if like_id % 3 == 0 else rnd.randint(1, 320)  # activity 1 holds a third
        likes.append((like_id, aid, rnd.randint(1, 5000), rnd.choice(["N", "N", "N", "Y", None]), None))
    likes += likes[:3000]  # redelivered copies
    out = counters.activity_like_counts(spark.createDataFrame(activity, schemas.ACTIVITY),
                                        spark.createDataFrame(likes, schemas.ACTIVITY_LIKE))
    want = defaultdict(set)
    for like_id, aid, _, flag, _ in likes:
        if flag == "N":
            want[aid].add(like_id)
    got = {r["id"]: r["like_cnt"] for r in out.collect()}
    assert got == {i: (len(want[i]) if flag == "N" else 0) for i, _, _, flag, _, _ in activity}


def test_hot_accounts_in_follow_graph(spark):
    rnd = random.Random(11)
    edges = []
    for _ in range(30000):
        r = rnd.random()
        if r < 0.33:
            edges.append((rnd.randint(2, 3000), 1, "N"))       # account 1 is followed by a third
        elif r < 0.66:
            edges.append((9999, rnd.randint(1, 3500), "N"))     # unknown account 9999 follows a third
        else:
            edges.append((rnd.randint(1, 3000), rnd.randint(1, 3000), rnd.choice(["N", "Y"])))
    users = [(u, None, "N", 0, 0, 0, 0, None) for u in range(1, 3001)]
    follow = spark.createDataFrame([(a, b, f, None) for a, b, f in edges], schemas.FOLLOW)
    u = spark.createDataFrame(users, schemas.USERS)
    live = {(a, b) for a, b, f in edges if f == "N"}
    followers, following = defaultdict(set), defaultdict(set)
    for a, b in live:
        followers[b].add(a)
        following[a].add(b)
    got = {r["uid"]: (r["following_num"], r["follower_num"])
           for r in counters.follower_counts(counters.following_counts(u, follow), follow).collect()}
    assert got == {uid: (len(following[uid]), len(followers[uid])) for uid in range(1, 3001)}
    mutual = {(r["uid_a"], r["uid_b"]) for r in reports.mutual_follows(follow).collect()}
    assert mutual == {(a, b) for a, b in live if a < b and (b, a) in live}
    dangling = {(r["uid"], r["following_uid"]): r["missing"] for r in quality.dangling_follows(follow, u).collect()}
    known = set(range(1, 3001))
    expect = {}
    for a, b in live:
        src, dst = a not in known, b not in known
        if src or dst:
            expect[(a, b)] = "both" if src and dst else ("follower" if src else "followed")
    assert dangling == expect
