"""Every corpus operator applied to the tables of one folder: functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm import (
    exact_dedup, importance_sampling, jaccard_join, language_id, license_scan, minhash, packing, quality_rules, repeated_passages, source_mix,
    url_filter, warc)
from nightjar.sources.sinks import new_output_folder
from nightjar.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces of training sequences. The tokenizer is read from TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def run_warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages under the shared folder and list the records that the archives hold."""
    manifest = warc.write_archives(read_table(spark, tables_dir, "pages"), new_output_folder(spark, "warc"))
    return warc.read_archives(spark, manifest, payloads=False).drop("url", "payload")


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that never learns from the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.train_on(docs, ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted"))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page by its url."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages"))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix at the target source weights reads."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents"))


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each distinct text, and how many rows share it."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def run_quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements, failure bits and the current policy's verdict for each document."""
    ledger = quality_rules.build_ledger(quality_rules.measure(read_table(spark, tables_dir, "documents")))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(quality_rules.POLICIES["base"]).alias("base_failed"),
        (~quality_rules.fails(quality_rules.POLICIES["v1"])).alias("kept"), "failed_bits")


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels found in each document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that remain once passages of earlier documents are removed."""
    return repeated_passages.cut_repeats(read_table(spark, tables_dir, "documents"), texts=False).drop("text")


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their runs of four words."""
    return jaccard_join.similar_groups(read_table(spark, tables_dir, "documents"), n=4, percent=85)


def run_minhash_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their word pairs, found by MinHash."""
    return minhash.near_copies(read_table(spark, tables_dir, "documents"), n=2, percent=80)


def run_target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of all documents whose words resemble those of the benchmark texts."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return importance_sampling.resample(docs, target, longest=1, percent=10)
