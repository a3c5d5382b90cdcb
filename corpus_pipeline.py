"""From a raw documents table to packed training sequences, one stage after the other.

Every stage takes what its predecessor kept, as written to the shared folder, and returns a DataFrame
with the same columns; the last returns the token pieces of the training sequences. A lost executor
or a restart therefore never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm import exact_dedup, jaccard_join, language_id, packing, source_mix
from nightjar.llm.components import land
from nightjar.llm.queries import TOKENIZER
from nightjar.sources.tables import read_table


def recognise_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language that the model recognises."""
    return language_id.keep_recognised(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its runs of five words."""
    return jaccard_join.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    mixed = source_mix.repeat_documents(docs)
    # A document that the mix cuts short has fewer characters than the table says.
    return mixed.withColumn("n_chars", F.least("n_chars", F.length("text").cast("long"))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", recognise_language),
    ("exact_copies", drop_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = land(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
