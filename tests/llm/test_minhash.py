import random
import re

import numpy as np

from nightjar.llm import minhash
from tests.llm.rows import documents, given


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(max(len(w) - n + 1, min(len(w), 1)))}


def expected(rows, n, percent):
    sets, parent = [shingles(t, n) for _, t in rows], {i: i for i, _ in rows if i is not None}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, (i, _) in enumerate(rows):
        for b, (j, _) in enumerate(rows[:a]):
            if i is not None and j is not None and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sorted(((i, len(s), None if i is None else root(i), i is None or i == root(i)) for (i, _), s in zip(rows, sets)), key=str)


def check(docs, n=2, percent=80):
    got = sorted((tuple(r) for r in minhash.near_copies(docs, n=n, percent=percent).collect()), key=str)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], n, percent)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10 ** 6)}"
    return " ".join(words)


def families(rng, sizes, length=60, most=8):
    """Copies of one text per family, each with some words replaced, so that many pairs lie near the limit."""
    out = []
    for size in sizes:
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(length)]
        out += [edited(rng, base, rng.randrange(most)) for _ in range(size)]
    return out


def test_matches_comparing_all_pairs(spark):
    check(given(spark))
    check(given(spark, "odd"), n=5)
    rng = random.Random(5)
    texts = families(rng, [120, 40, 7, 3, 2, 2]) + families(rng, [60], length=9, most=2)
    check(documents(spark, texts, ids=rng.sample(range(10 ** 6), len(texts))).repartition(5))


def test_blocks_find_the_same_groups(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 12)
    rng = random.Random(6)
    check(documents(spark, families(rng, [150, 30, 20], most=11)))


def test_odd_rows(spark):
    texts = [None, "", " \t", "One", "one", "one two", "ONE  two", "one two three", "É x", "é x", "long " * 5000, "long " * 9]
    check(documents(spark, texts))
    check(documents(spark, ["a b c", "a b c", "a b c", "q r"], ids=[None, 4, 2, None]))
    check(documents(spark, ["a b c"] * 50 + ["x y"], ids=[7] * 50 + [7]))
    assert minhash.near_copies(given(spark).where("false")).count() == 0


def test_estimate_is_corrected_for_chance():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    for shared in (0, 500, 900):
        values = [pool[:1000], np.concatenate([pool[:shared], pool[1000:2000 - shared]])]
        packed = minhash.pack(minhash.minima(np.concatenate(values), np.array([0, 1000])))
        assert abs(minhash.estimate(packed[0], packed[1:])[0] - shared / (2000 - shared)) < 0.15
