"""Drawing documents that resemble a target collection, by importance resampling on hashed n-grams.

Every text is scanned once: separators collapse to single spaces, and one pattern for each n-gram length,
matched with overlaps and bounded by lookarounds, yields all n-grams in place. Their CRC-32 picks one of
``buckets`` counters. A counter's gain is the logarithm of how much more often the target collection
hits it than the documents do, and a document's weight is the sum over its n-grams. A fixed random
amount per document (Gumbel noise, from a hash of its id) is added; the highest sums are then a draw
without replacement in proportion to the weights.

The bucket numbers of each document are written once, and the counters cover all documents; only these
counters (``buckets`` of them, whatever the input) reach Spark's driver. Ranks are counted slice by slice
of the scores, so no task sorts everything.

Defined cases: a NULL text has no words and weighs 0. A NULL id has no score and is never drawn. Equal
scores go to the smaller id; rows that repeat an id are drawn each for itself. Without documents or
target texts all counts are 0 and the result is still defined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.batches import chunks, sums
from nightjar.llm.components import land

# After A to Z are lower-cased, words are made of these: a to z, digits and everything beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEED = 2024
# N-grams whose bucket a task remembers.
REMEMBERED = 1_000_000


class _Buckets(dict):
    """The bucket of each n-gram, worked out when first asked for."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, ngram: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[ngram] = found = crc32(ngram.encode()) % self.buckets
        return found


def _scan(longest: int, buckets: int):
    """Per text the number of its words and the buckets of its n-grams, as packed 32-bit numbers."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        patterns = [regex.compile(rf"(?<![^ ])[^ ]++(?: [^ ]++){{{k}}}(?![^ ])") for k in range(longest)]
        bucket, ngram = _Buckets(buckets), itemgetter(0)
        for batch in chunks(batches, "text"):
            spaced = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(batch.column("text"), "")), SEPARATORS, " ")
            words, packed = [], []
            for text in spaced.to_pylist():
                found = [[bucket[ngram(m)] for m in pattern.finditer(text, overlapped=True)] for pattern in patterns]
                words.append(len(found[0]))
                packed.append(np.array(sum(found[1:], found[0]), dtype=np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words, pa.int64()), pa.array(packed, pa.binary())], names=["id", "words", "hits"])

    return scan


def _hits(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bucket numbers of all texts, and where each text's begin and end."""
    column = batch.column("hits")
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)]) // 4
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32), bounds


def _totals(scanned: DataFrame, buckets: int) -> np.ndarray:
    """How often all texts together hit each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_hits(batch)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    out = np.zeros(buckets)
    for bucket, n in scanned.select("hits").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of each bucket's share in the target over its share in the documents, with
    one hit added to every bucket, rounded down."""
    n = len(documents)
    return np.array([math.floor(1000 * math.log(a)) for a in
                     (target + 1) * (documents.sum() + n) / ((documents + 1) * (target.sum() + n))], dtype=np.int64)


def _weigh(gains: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, bounds = _hits(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("words"), pa.array(np.diff(bounds)),
                 pa.array(sums(gains[hits], bounds).astype(np.int64))], names=["id", "words", "n_features", "weight"])

    return weigh


def _ranked(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``rank`` 1, 2, 3... for the drawn rows, by score and id; NULL for the others."""
    spark = scored.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    some = scored.where(eligible)
    cuts = sorted(set(some.approxQuantile("score", [k / slices for k in range(1, slices)], 0.2 / slices)), reverse=True)
    # Slice 0 has the highest scores; equal scores share a slice.
    place = F.size(F.filter(F.array(*[F.lit(int(c)) for c in cuts]).cast("array<bigint>"), lambda cut: cut > F.col("score")))
    sizes = dict(some.groupBy(place.alias("slice")).count().collect())
    drawn, before, offsets = sum(sizes.values()) * percent // 100, 0, {}
    for number in sorted(sizes):
        if before < drawn:
            offsets[number] = before
        before += sizes[number]
    if not offsets:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    sliced = scored.withColumn("slice", F.when(eligible, place))
    reached = F.coalesce(F.col("slice") <= max(offsets), F.lit(False))
    start = F.create_map(*[F.lit(x) for pair in offsets.items() for x in pair])
    rank = start[F.col("slice")].cast("long") + F.row_number().over(Window.partitionBy("slice").orderBy(F.desc("score"), "id"))
    top = sliced.where(reached).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return top.unionByName(sliced.where(~reached).withColumn("rank", F.lit(None).cast("long"))).drop("slice")


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text",
             longest: int = 2, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = SEED) -> DataFrame:
    """One row per document: ``<id>, n_features, weight, score, rank``.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred are drawn; ``rank``
    counts them from the highest score. Features are the runs of 1 to ``longest`` words.
    """
    schema = "id long, words long, hits binary"
    scanned = land(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                   .mapInArrow(_scan(longest, buckets), schema), "ngram-hits")
    wanted = (target.select(F.lit(0).cast("long").alias("id"), F.col(target_col).alias("text"))
              .mapInArrow(_scan(longest, buckets), schema))
    gains = bucket_gains(_totals(scanned, buckets), _totals(wanted, buckets))

    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10)
              .cast("double") + 0.5) / 2 ** 32
    scored = land(scanned.mapInArrow(_weigh(gains), "id long, words long, n_features long, weight long")
                  .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "resample-scores")
    eligible = (F.col("words") >= least_words) & F.col("id").isNotNull()
    return _ranked(scored, eligible, percent).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
