"""Influence in the follow graph against a direct solution of its equations."""

import numpy as np
import pytest

from nightjar.operators import graph
from nightjar.operators.graph import influence_rank
from nightjar.sources.tables import Tables


def solution(uids, follows):
    place, n = {u: i for i, u in enumerate(uids)}, len(uids)
    edges = {(place[a], place[b]) for a, b, flag in follows if flag == "N" and a in place and b in place and a != b}
    passed, degree = np.zeros((n, n)), np.zeros(n)
    for a, _ in edges:
        degree[a] += 1
    for a, b in edges:
        passed[b, a] = 1 / degree[a]
    passed[:, degree == 0] = 1 / n
    return dict(zip(uids, np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15))))


def check(users, follow):
    want = solution([r[0] for r in users.select("uid").collect()], [tuple(r) for r in follow.select("uid", "following_uid", "del_yn").collect()])
    got = dict(influence_rank(users, follow).collect())
    assert got.keys() == want.keys()
    for uid, value in want.items():
        assert got[uid] == pytest.approx(value, rel=0.001)


def test_influence_of_the_tables(spark, sf001):
    t = Tables(spark, sf001)
    check(t.users, t.follow)


def test_influence_of_chains_rings_and_stars(spark):
    shapes = {
        "chain": [(i, i + 1) for i in range(9)],
        "ring": [(i, (i + 1) % 10) for i in range(10)],
        "pairs": [(i, i ^ 1) for i in range(10)] + [(0, 2)],
        "star": [(i, 0) for i in range(1, 10)] + [(0, 1), (0, 0), (3, 999), (None, 1)],
        "none": [(0, None)],
    }
    # Each shape has ten users of its own; an edge from a user that doesn't exist adds nothing.
    edges = [(a if a is None else a + 10 * k, b if b is None else b + 10 * k, "N") for k, shape in enumerate(shapes.values()) for a, b in shape]
    check(spark.createDataFrame([(i,) for i in range(50)], "uid long"),
          spark.createDataFrame([*edges, (5, 6, "Y")], "uid long, following_uid long, del_yn string"))
    assert influence_rank(spark.createDataFrame([], "uid long"), spark.createDataFrame([], "uid long, following_uid long, del_yn string")).count() == 0


def test_rounds_move_whom_an_account_follows_as_one_row(spark, sf001, monkeypatch):
    written, write = {}, graph.write_next_state
    monkeypatch.setattr(graph, "write_next_state", lambda df, path: written.setdefault(path.rsplit("/", 1)[1], write(df, path)))
    t = Tables(spark, sf001)
    influence_rank(t.users, t.follow)
    followed = written["followed"]
    assert followed.count() == followed.select("uid").distinct().count() > 0
