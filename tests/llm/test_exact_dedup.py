import hashlib
from collections import defaultdict

from nightjar.llm import exact_dedup
from tests.llm.rows import documents, given


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        keep = max((i for i in ids if i is not None), default=None)
        out.append((doc_id, keep, len(ids), doc_id == keep, hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


def found(docs, **options):
    return sorted((tuple(r) for r in exact_dedup.find_copies(docs, **options).collect()), key=str)


def test_matches_grouping_by_text(spark):
    for name in ("sf0.01", "odd"):
        docs = given(spark, name)
        assert found(docs) == expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_odd_rows(spark):
    docs = documents(spark, ["a", "a", None, "", "b", "a", "c", "c"], ids=[1, 7, 2, 3, 4, 7, None, None])
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    for runs, fan_in in ((1, 2), (5, 2), (64, 8)):
        assert found(docs, runs=runs, fan_in=fan_in) == expected(rows)


def test_dropping_copies_leaves_each_text_once(spark):
    docs = documents(spark, ["a", "a", None, "", "b", "a", "c", "c"], ids=[1, 7, 2, 3, 4, 7, None, None])
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=str) == [(3, ""), (4, "b"), (7, "a"), (None, "c")]


def test_no_rows_and_other_column_names(spark):
    docs = documents(spark, ["a"]).where("false")
    assert exact_dedup.find_copies(docs).count() == 0
    # Columns of the input may have the names that the operator uses itself.
    clashing = documents(spark, ["a", "a"]).selectExpr("doc_id", "text", "1 as digest", "2 as run", "3 as keep_id", "4 as id")
    assert [tuple(r) for r in exact_dedup.drop_copies(clashing).collect()] == [(1, "a", 1, 2, 3, 4)]
