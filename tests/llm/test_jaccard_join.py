import random
import re

import numpy as np

from nightjar.llm import jaccard_join
from nightjar.llm.components import connected_components, likely_listed
from tests.llm.rows import documents, given


def shingles(text, n):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, min(len(words), 1)))}


def expected(rows, n, percent):
    """Compare every pair that shares a shingle."""
    sets = {i: shingles(t, n) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    where = {}
    for i, s in sets.items():
        for x in s:
            where.setdefault(x, []).append(i)
    seen = {}
    for i in sorted(sets):
        shared = {}
        for x in sets[i]:
            for j in where[x]:
                if j < i:
                    shared[j] = shared.get(j, 0) + 1
        for j, k in shared.items():
            if 100 * k >= percent * (len(sets[i]) + len(sets[j]) - k):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), root(i)) for i in sets}


def found(docs, **options):
    return {r[0]: (r[1], r[2]) for r in jaccard_join.similar_groups(docs, **options).collect()}


def test_matches_comparing_all_pairs(spark):
    docs = given(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for n, percent in ((4, 85), (5, 80)):
        assert found(docs, n=n, percent=percent) == expected(rows, n, percent)


def test_small_sets_and_edges_of_the_similarity(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 20)
    rng = random.Random(3)
    texts = [None, "", " ", "a", "A", "a b", "a b c d", "a b c d"]
    for length in (5, 9, 14, 20, 40):
        for _ in range(6):
            words = [rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(30)) for _ in range(length)]
            for edits in (0, 0, 1, 1, 1, 2):
                copy = list(words)
                for _ in range(edits):
                    copy[rng.choice([0, 1, length - 1, rng.randrange(length)])] = f"x{rng.randrange(999)}"
                texts.append(" ".join(copy[:len(copy) - (edits > 1)]))
    docs = documents(spark, texts)
    wanted = expected([(r.doc_id, r.text) for r in docs.collect()], 4, 85)
    assert found(docs, n=4, percent=85) == wanted
    assert found(docs, n=4, percent=85, exact=True) == wanted


def test_large_clusters_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 5)
    rng = random.Random(4)
    words, texts = [f"w{i}" for i in range(60)], []
    for _ in range(80):
        # Steps of one word: far copies are linked only through those between them.
        words[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    docs = documents(spark, texts)
    assert found(docs) == expected([(r.doc_id, r.text) for r in docs.collect()], 5, 80)


def test_texts_repeated_for_near_copies_grow_in_proportion(spark):
    members = spark.range(20000).selectExpr("id", "0L cluster", "20 blocks", "int(id % 20) block")
    tasks = jaccard_join._beside_pivot(members).groupBy("task").count().collect()
    assert len(tasks) == 19 and {r["count"] for r in tasks} == {2000}
    links = members.where("id > 0").selectExpr("id a", "0L b")
    assert jaccard_join._outside_largest(members, links).count() == 0


def test_missing_and_repeated_ids(spark):
    text = "one two three four five six seven"
    docs = documents(spark, [text, text, text, "other words here"], ids=[None, 5, 5, 6])
    rows = sorted((tuple(r) for r in jaccard_join.similar_groups(docs).collect()), key=str)
    assert rows == [(5, 3, 5), (5, 3, 5), (6, 1, 6), (None, 3, None)]
    assert jaccard_join.similar_groups(docs.where("false")).count() == 0


def test_similar_sets_share_a_group_key():
    rng = np.random.default_rng(5)
    for size in (6, 12, 13, 30, 200, 1500):
        for _ in range(40):
            common = rng.integers(0, 2**63, size, dtype=np.int64).astype(np.uint64)
            # As many different values on either side as 85% allows.
            spare = int(size * 15 / 85)
            left = int(rng.integers(0, spare + 1))
            a = np.unique(np.append(common, rng.integers(0, 2**63, left).astype(np.uint64)))
            b = np.unique(np.append(common, rng.integers(0, 2**63, spare - left).astype(np.uint64)))
            keys, owner = jaccard_join.group_keys(jaccard_join.Sets(np.append(a, b), np.array([0, len(a), len(a) + len(b)])), 85)
            assert set(keys[owner == 0]) & set(keys[owner == 1])


def test_similar_sets_meet_when_they_share_only_an_empty_group():
    rng = np.random.default_rng(7)
    for percent, common, more in ((80, 16, 4), (80, 24, 6), (85, 23, 4), (80, 40, 10)):
        sets = []
        for _ in range(5000):
            both = rng.integers(0, 2**63, common + more).astype(np.uint64)
            sets += [np.sort(both[:common]), np.sort(both)]
        bounds = np.append(0, np.cumsum([len(s) for s in sets]))
        keys, owner = jaccard_join.group_keys(jaccard_join.Sets(np.concatenate(sets), bounds), percent)
        pairs = np.unique(np.stack([keys, owner]), axis=1)
        same = (pairs[0, 1:] == pairs[0, :-1]) & (pairs[1, 1:] // 2 == pairs[1, :-1] // 2)
        assert len(np.unique(pairs[1, 1:][same] // 2)) == 5000, (percent, common, more)


def test_components(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101), (101, 102), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_a_shared_passage_is_no_key():
    rng = np.random.default_rng(8)
    for size in (60, 150, 600):
        passage = rng.integers(0, 2**63, size // 10).astype(np.uint64)
        sets = [np.sort(np.append(rng.integers(0, 2**63, size - len(passage)).astype(np.uint64), passage)) for _ in range(300)]
        keys, owner = jaccard_join.group_keys(jaccard_join.Sets(np.concatenate(sets), np.arange(301) * size), 80)
        pairs = np.unique(np.stack([keys, owner]), axis=1)
        met = np.unique(np.append(pairs[1, 1:][pairs[0, 1:] == pairs[0, :-1]], pairs[1, :-1][pairs[0, 1:] == pairs[0, :-1]]))
        assert len(met) < 60, (size, len(met))


def test_documents_described_together_send_a_key_once():
    rng = np.random.default_rng(9)
    ids = rng.permutation(500)
    owner = np.repeat(np.arange(500), 3)
    keys = rng.integers(0, 40, 1500)
    left, guest, host = jaccard_join.meet_within(keys, owner, ids)
    least = {k: min(ids[owner[keys == k]]) for k in set(keys.tolist())}
    assert {(int(keys[i]), int(ids[owner[i]])) for i in left} == {(k, int(i)) for k, i in least.items()} and len(left) == len(least)
    want = {(int(o), int(least[k])) for k, o in zip(keys.tolist(), owner.tolist()) if ids[o] != least[k]}
    assert sorted(zip(guest.tolist(), host.tolist())) == sorted(want)
    assert [len(x) for x in jaccard_join.meet_within(keys[:0], owner[:0], ids)] == [0, 0, 0]


def test_rows_that_are_not_listed_are_left_before_the_shuffle(spark):
    rows, ids = spark.range(-5000, 5000), spark.range(0, 5000, 50)
    got = {r.id for r in likely_listed(rows, ids).collect()}
    assert got >= set(range(0, 5000, 50)) and len(got) < 120
    assert likely_listed(rows, ids.where("false")).count() == 0
