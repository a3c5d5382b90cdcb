import re

import numpy as np
from pyspark.sql import functions as F

from nightjar.llm import language_id
from tests.llm.rows import documents, given


def test_held_out_accuracy_and_clean_documents_stay(spark):
    docs = given(spark, "sf0.1")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.train_on(docs, ~held_out)
    found = docs.where(held_out).select("lang", "text", language_id.predict(F.col("text"), model).alias("p"))
    right, accepted, score = found.agg(
        F.avg((F.col("p.language") == F.col("lang")).cast("int")), F.avg(F.col("p.accepted").cast("int")), F.avg("p.score")).first()
    assert right >= 0.99 and accepted >= 0.99
    # Calibrated: the mean score is close to the share of right answers.
    assert abs(score - right) < 0.02


def test_odd_texts(spark):
    docs = documents(spark, ["the house and the garden with that"] * 20 + ["das haus und der garten mit dem"] * 20,
                     langs=["en"] * 20 + ["de"] * 20)
    model = language_id.train_on(docs, F.lit(True))
    odd = documents(spark, [None, "", "123 !?", " \n", "the", "of the house and the " * 30_000, "é"], ids=[0, 1, 2, 3, 4, 5, None])
    rows = odd.select("doc_id", language_id.predict(F.col("text"), model).alias("p")).collect()
    assert len(rows) == 7
    for r in rows:
        assert 0 <= r.p.score <= 1
        assert r.p.language == "und" if r.doc_id in (0, 1, 2, 3) else r.p.language in ("en", "de")
    assert odd.where("false").select(language_id.predict(F.col("text"), model)).count() == 0
    assert [r.held for r in odd.select(language_id.held_out(F.col("doc_id")).alias("held")).where("doc_id is null").collect()] in ([True], [])


def test_scores_equal_adding_up_every_ngram(spark):
    texts = ["the house and the garden"] * 20 + ["das haus und der garten"] * 20
    model = language_id.train(texts, ["en"] * 20 + ["de"] * 20)
    odd = ["the haus", "Garten\x1c und", "é the the\t\n der", "x"]
    rows = documents(spark, odd).select("text", language_id.predict(F.col("text"), model).alias("p")).collect()
    for text, p in rows:
        found = np.concatenate([language_id.subwords([w])[0].ravel() for w in re.findall(r"[^\x20\x09-\x0D]+", text)])
        total = np.mean([model.scores[b].astype(float) for b in found if b >= 0], axis=0) + model.bias
        share = np.exp(total / model.temperature) / np.exp(total / model.temperature).sum()
        assert p.language == model.languages[int(share.argmax())] and abs(p.score - share.max()) < 1e-5


def test_tables_without_labels(spark):
    docs = documents(spark, ["some text", None], langs=[None, None])
    for table in (docs, docs.where("false")):
        model = language_id.train_on(table, F.lit(True))
        assert all(tuple(r.p) == ("und", 0.0, False) for r in table.select(language_id.predict(F.col("text"), model).alias("p")).collect())
        assert language_id.keep_recognised(table).count() == table.count()


def test_rare_languages_and_long_texts_are_learned(spark):
    rng = np.random.default_rng(2)
    en, fi = ("the of and house with garden that they".split(), "ja talo on puutarha kanssa hän että olla".split())
    texts = [" ".join(rng.choice(words, 12)) for words in [en] * 4000 + [fi] * 40]
    texts += [" ".join(rng.choice("der das und haus mit garten nicht sie".split(), 6000)) for _ in range(20)]
    docs = documents(spark, texts, langs=["en"] * 4000 + ["fi"] * 40 + ["de"] * 20)
    model = language_id.train_on(docs, F.lit(True), rows=600)
    wrong = docs.where("lang <> 'en'").select("lang", language_id.predict(F.col("text"), model).alias("p")).where("p.language <> lang").count()
    assert wrong == 0
