"""Small document tables for the operator tests. All texts are made up for the tests."""

import os

from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType())])


def documents(spark, texts, sources=None, ids=None, langs=None):
    """A documents table with these texts; ids count from 0 unless given."""
    n = len(texts)
    rows = list(zip(ids or range(n), texts, langs or ["en"] * n, sources or ["a"] * n,
                    [None if t is None else len(t) for t in texts]))
    return spark.createDataFrame(rows, DOCUMENTS)


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def given(spark, name="sf0.01"):
    return spark.read.parquet(os.path.join(folder(name), "documents.parquet"))
