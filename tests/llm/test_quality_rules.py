import re

from nightjar.llm import quality_rules
from tests.llm.rows import documents, given


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    where = {}
    for i in range(len(words) - 4):
        where.setdefault(tuple(words[i:i + 5]), []).append(i)
    repeated = {j for at in where.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_measurements(spark):
    odd = documents(spark, [None, "", " \t\n", "a", "a b c d e", "a b c d e a b c d e", "x " * 5000, "a\n\na\n a\na\r\n",
                            "café  b \U0001f600 #*$", "a a a a a a", "\x0b\x1c\x00 b"])
    for docs in (odd, given(spark), given(spark, "odd")):
        got = quality_rules.measure(docs, keep=("doc_id", "text")).collect()
        assert len(got) == docs.count()
        for r in got:
            assert tuple(r[c] for c in COLUMNS) == measured(r.text), r.text


def test_clean_documents_stay(spark):
    ledger = quality_rules.build_ledger(quality_rules.measure(given(spark)))
    labels = spark.read.parquet(given(spark).inputFiles()[0].replace("documents", "labels"))
    sound = ledger.where(~quality_rules.fails(quality_rules.POLICIES["base"])).join(labels.where("quality = 1"), "doc_id")
    assert sound.where(quality_rules.fails(quality_rules.POLICIES["v1"])).count() <= 0.01 * sound.count()


def test_policies_and_ablation_read_the_bits(spark):
    rules = (("a", "x > 1"), ("b", "x > 2"), ("c", "x is null"))
    ledger = quality_rules.build_ledger(spark.createDataFrame([(1,), (2,), (3,), (None,)], "x int"), rules)
    assert {r.x: r.failed_bits for r in ledger.collect()} == {1: 0, 2: 1, 3: 3, None: 4}
    assert [r.x for r in ledger.where(quality_rules.fails(["b", "c"], rules)).collect()] == [3, None]
    got = {r.rule: (r.failed, r.failed_only_this, r.kept_without) for r in quality_rules.ablation(ledger, ["a", "b", "c"], rules).collect()}
    assert got == {"a": (2, 1, 2), "b": (1, 0, 1), "c": (1, 1, 2)}
