import hashlib
import random
import re
from fractions import Fraction

from nightjar.llm import periodic_runs
from tests.llm.rows import documents, given


def all_runs(w, exponent, shortest):
    """Every stretch by its definition: for each period, the longest stretches that keep it."""
    best = {}
    for q in range(1, len(w) // exponent + 1):
        i = 0
        while i + q < len(w):
            if w[i] != w[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(shortest, exponent * q):
                best.setdefault((i, j + q - i), q)
            i = j
    return sorted(((s, n, q) for (s, n), q in best.items()), key=lambda r: (r[0], r[2]))


def expected(text, exponent, shortest):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = all_runs(w, exponent, shortest)
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    top = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    return (len(runs), *(top or (None,) * 3), 1000 * top[1] // top[2] if top else None,
            hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest(),
            " ".join(x for i, x in enumerate(w) if i not in gone))


def check(docs, exponent=4, shortest=6):
    got = periodic_runs.strongest_run(periodic_runs.periodic_runs(docs, exponent=exponent, shortest=shortest)).collect()
    rows = [(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed) for r in got]
    wanted = [(r.doc_id, *expected(r.text, exponent, shortest)) for r in docs.collect()]
    assert sorted(rows, key=str) == sorted(wanted, key=str)
    assert all(r.collapsed_sha256 == hashlib.sha256(r.collapsed.encode()).hexdigest() for r in got)


def test_matches_the_definition_on_small_alphabets(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randrange(70))) for _ in range(400)]
    for _ in range(200):
        unit = [rng.choice("ab") for _ in range(rng.randint(1, 9))]
        body = unit * rng.randint(2, 12) + unit[:rng.randrange(len(unit))]
        texts.append(" ".join([*rng.choices("abx", k=rng.randrange(5)), *body, *rng.choices("aby", k=rng.randrange(5))]))
    docs = documents(spark, texts)
    check(docs)
    check(docs, exponent=2, shortest=2)
    check(docs, exponent=3, shortest=1)


def test_odd_rows(spark):
    check(documents(spark, [None, "", " \n", "a", "a " * 5, "a " * 6, "a " * 3000, "x y " * 700 + "x", "é ü\x1c é\tü\x1c " * 9], ids=[None, 1, 1, *range(3, 9)]))
    check(given(spark))
    check(given(spark, "odd"))
    assert periodic_runs.periodic_runs(given(spark).where("false")).count() == 0
