import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from nightjar.llm import repeated_passages
from tests.llm.rows import documents, given


def expected(rows, n):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    order = [float("inf") if i is None else i for i, _ in rows]
    first = {}
    for i, w in zip(order, words):
        for p in range(len(w) - n + 1):
            key = tuple(w[p:p + n])
            first[key] = min(first.get(key, i), i)
    out = []
    for (doc_id, _), i, w in zip(rows, order, words):
        gone = {q for p in range(len(w) - n + 1) if first[tuple(w[p:p + n])] < i for q in range(p, p + n)}
        left = " ".join(x for q, x in enumerate(w) if q not in gone)
        out.append((doc_id, len(w), len(gone), hashlib.sha256(left.encode()).hexdigest(), left))
    return sorted(out, key=str)


def check(docs, **options):
    got = sorted((tuple(r) for r in repeated_passages.cut_repeats(docs, **options).collect()), key=str)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], options.get("length", 13))


def test_matches_comparing_all_windows(spark):
    check(given(spark))
    check(given(spark).repartition(5), buckets=3)
    check(given(spark, "odd"))


def test_short_alphabets_runs_and_periods(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(60))) for _ in range(60)]
    texts += ["a " * 30, "a " * 13, "a " * 12, "a b " * 20, "b a " * 9, None, "", "\n", "c " + "a " * 14]
    check(documents(spark, texts, ids=rng.sample(range(1000), len(texts))))
    check(documents(spark, texts).repartition(6), length=10)


def test_missing_and_repeated_ids(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    check(documents(spark, [passage, passage + " x", "y " + passage, passage, "z"], ids=[None, 4, 4, None, 1]))
    assert repeated_passages.cut_repeats(documents(spark, [passage]).where("false")).count() == 0


def test_a_common_passage_is_sent_a_few_times_per_task(monkeypatch):
    rng = random.Random(2)
    passage = " ".join(f"w{i}" for i in range(40))
    texts = [" ".join(f"x{rng.randrange(10**6)}" for _ in range(40)) + " " + passage for _ in range(3000)]
    batch = pa.RecordBatch.from_pydict({"id": pa.array(rng.sample(range(10**6), len(texts))), "text": pa.array(texts)})
    pieces = repeated_passages.chunks
    monkeypatch.setattr(repeated_passages, "chunks", lambda batches, text: pieces(batches, text, 20_000))
    common, sent = set(repeated_passages.windows(pa.array([passage]), 13)[0].tolist()), Counter()
    for part in repeated_passages.deal(iter([batch]), 13, 64):
        for bucket, hashes in zip(part.column("bucket").to_pylist(), part.column("hashes").to_pylist()):
            if bucket < 64:
                sent.update(common.intersection(repeated_passages._unpack(hashes).tolist()))
    assert len(common) == 28 and max(sent.values()) < 20


def test_equal_passages_share_a_symbol_and_runs_have_names():
    rng = random.Random(3)
    for _ in range(200):
        window = " ".join(rng.choice("abc") for _ in range(10))
        texts = pa.array([" ".join([*rng.choices("abc", k=5), window, *rng.choices("abc", k=5)]) for _ in range(2)])
        hashes, names, text = repeated_passages.windows(texts, 10)
        of = [dict(zip(hashes[text == i].tolist(), names[text == i].tolist())) for i in range(2)]
        both = of[0].keys() & of[1].keys()
        assert both and all(of[0][h] == of[1][h] for h in both)


def test_a_group_answers_each_block_in_one_row():
    passage = " ".join(f"w{i}" for i in range(40))
    ids, blocks, parts = list(range(0, 6000, 3)), 8, []
    for start in (0, 1000):
        batch = pa.RecordBatch.from_pydict({"id": pa.array(ids[start:start + 1000]), "text": pa.array([passage] * 1000)})
        parts += repeated_passages.deal(iter([batch]), 13, blocks)
    sent, found = pa.Table.from_batches(parts), set()
    for bucket in set(sent.column("bucket").to_pylist()):
        answers = repeated_passages.repeats_in(sent.filter(pa.array([b == bucket for b in sent.column("bucket").to_pylist()])), blocks)
        assert len(answers) <= blocks
        for block, some in zip(answers.column("block").to_pylist(), answers.column("ids").to_pylist()):
            assert set(repeated_passages.block_of(np.array(some), blocks).tolist()) == {block}
            found.update(some)
    assert found == set(ids[1:])


def test_blocks_are_the_same_in_tasks_and_columns(spark):
    ids = [0, 1, -5, 10**12 + 7, repeated_passages.LAST_ID, -(1 << 63)]
    got = [r[0] for r in documents(spark, ["x"] * len(ids), ids=ids).coalesce(1).select(repeated_passages.block_column("doc_id", 7)).collect()]
    assert got == repeated_passages.block_of(np.array(ids), 7).tolist()
