import re

import pytest

from nightjar.llm import source_mix
from tests.llm.rows import documents, given


def shares(sizes, weights=(1, 2, 3), limit=3):
    """Targets by sharing out the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > limit * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        for s in full:
            target[s] = float(limit * sizes[s])
            left -= target[s]
        free -= full
    return target


def check(docs):
    rows = source_mix.mix_sources(docs).collect()
    texts = docs.select("doc_id", "text", "source").collect()
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted(((r.doc_id, r.size) for r in rows), key=str) == sorted(((r.doc_id, size(r.text)) for r in texts), key=str)
    sizes, taken, target = {}, {}, {}
    for r in texts:
        sizes[r.source] = sizes.get(r.source, 0) + size(r.text)
    source = {r.doc_id: r.source for r in texts}
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        s = source[r.doc_id]
        taken[s], target[s] = taken.get(s, 0) + r.taken, r.target
        assert r.source_size == sizes[s]
    want = shares(sizes)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - want[s]) <= 1
    return {r.doc_id: r.taken for r in rows}


def test_sources_reach_their_targets(spark):
    docs = given(spark)
    assert check(docs) == check(docs.repartition(7))


def test_small_and_missing_sources(spark):
    texts = ["one two three"] * 50 + ["a b"] * 2 + ["x " * 400, None, "", "   "]
    check(documents(spark, texts, sources=["big"] * 50 + ["small"] * 2 + [None, "none", "none", "big"]))


def test_a_small_source_of_a_large_corpus_reaches_its_target(spark):
    # 1500 words beside 4 * 10^9, of which a millionth is more than the small source may give.
    sizes = [("big", 2_000_000_000)] * 2 + [("small", 1500)]
    docs = spark.createDataFrame([(i, str(n), s) for i, (s, n) in enumerate(sizes)], "doc_id long, text string, source string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(source_mix, "word_count", lambda text: text.cast("long"))
        taken = {r.doc_id: r.taken for r in source_mix.mix_sources(docs).collect()}
    assert taken[2] == 4500 and taken[0] + taken[1] == 4_000_001_500 - 4500


def test_schedule_is_even_in_every_stretch(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 100), ("c", 100)], "source string, source_size long")
    slots = source_mix.schedule(source_mix.source_targets(sizes), 600).collect()
    assert len(slots) == 600
    for start in range(0, 600, 60):
        part = [r.source for r in slots if start <= r.slot < start + 60]
        assert abs(part.count("a") - 10) <= 2 and abs(part.count("b") - 20) <= 2 and abs(part.count("c") - 30) <= 2
    assert sorted(r.turn for r in slots if r.source == "a") == list(range(sum(r.source == "a" for r in slots)))


def test_repeated_documents_hold_the_words_taken(spark):
    docs = documents(spark, ["one two three"] * 9 + ["a b c d"], sources=["x"] * 9 + ["y"])
    taken = {r.doc_id: r.taken for r in source_mix.mix_sources(docs).collect()}
    mixed = source_mix.repeat_documents(docs)
    assert mixed.columns == docs.columns
    words = {}
    for r in mixed.collect():
        words[r.doc_id] = words.get(r.doc_id, 0) + len(r.text.split())
    assert words == {k: v for k, v in taken.items() if v}


def test_every_stretch_of_the_mixed_corpus_follows_the_weights(spark):
    docs = documents(spark, ["one two three four"] * 900, sources=["a", "b", "c"] * 300)
    mixed = [r.source for r in source_mix.repeat_documents(docs).collect()]
    for first in range(0, 900, 90):
        part = mixed[first:first + 90]
        assert abs(part.count("a") - 15) <= 3 and abs(part.count("b") - 30) <= 3 and abs(part.count("c") - 45) <= 3


def test_a_long_mix_repeats_the_schedule(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "SLOT_WORDS", 1)
    monkeypatch.setattr(source_mix, "CYCLE", 60)
    docs = documents(spark, ["one two three four"] * 900, sources=["a", "b", "c"] * 300)
    read, targets = source_mix._read_streams(docs.select("doc_id", "text", "source"))
    slots = source_mix._with_slot(read, targets, source_mix.F.lit(0), cycle=60).where("taken > 0").select("source", "slot").collect()
    assert max(r.slot for r in slots) > 3500
    for first in range(0, 1200, 120):
        part = [r.source for r in slots if first <= r.slot < first + 120]
        assert abs(part.count("a") - 5) <= 2 and abs(part.count("b") - 10) <= 2


def test_no_rows(spark):
    assert source_mix.mix_sources(documents(spark, ["a"]).where("false")).count() == 0
    assert source_mix.mix_sources(documents(spark, [None, ""])).count() == 2
