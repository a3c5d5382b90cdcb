import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from nightjar.llm import importance_sampling
from tests.llm.rows import documents, folder, given


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(rows, target, longest, buckets, percent, least_words):
    def hits(text):
        w = words(text)
        return [crc32(" ".join(w[i:i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(w) - k + 1)]

    found = [hits(t) for _, t in rows]
    s, t = Counter(b for h in found for b in h), Counter(b for x in target for b in hits(x))
    total_s, total_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in range(buckets)]
    out = []
    for (doc_id, text), h in zip(rows, found):
        weight, score = sum(gain[b] for b in h), None
        if doc_id is not None:
            draw = (int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
            score = weight + math.floor(-1000 * math.log(-math.log(draw)))
        out.append([doc_id, len(h), weight, score, None, len(words(text)) >= least_words and doc_id is not None])
    eligible = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in out), key=str)


def check(docs, target, **options):
    options = {"longest": 2, "buckets": 10_000, "percent": 10, "least_words": 20} | options
    got = sorted((tuple(r) for r in importance_sampling.resample(docs, target, **options).collect()), key=str)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], **options)


def test_matches_counting_every_ngram(spark):
    for name in ("sf0.01", "odd"):
        target = spark.read.parquet(folder(f"{name}/benchmark.parquet"))
        check(given(spark, name), target)
        check(given(spark, name), target, longest=1, percent=35)


def test_odd_rows(spark):
    texts = [None, "", " .!", "One, two\x00two; THREE é-É ß", "x " * 300, "x " * 300, "İ K k", "a1 b2"]
    docs = documents(spark, texts, ids=[None, 1, 2, 3, 4, 5, 6, 6])
    target = documents(spark, ["one two", None])
    check(docs, target, longest=3, buckets=7, percent=50, least_words=0)
    check(docs, target, percent=100, least_words=1)
    check(docs, target.where("false"), percent=0)
    assert importance_sampling.resample(docs.where("false"), target).count() == 0


def test_draws_what_resembles_the_target(spark):
    texts = [("red green blue " if i % 10 == 0 else "one two three ") * 8 for i in range(200)]
    drawn = importance_sampling.resample(documents(spark, texts), documents(spark, ["blue red green"] * 5)).where("rank is not null")
    assert sorted(r.doc_id for r in drawn.collect()) == list(range(0, 200, 10))
