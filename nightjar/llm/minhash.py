"""Near copies by b-bit MinHash: groups of documents whose sets of word n-grams overlap.

Every distinct set of n-grams gets ``BANDS * ROWS`` minima, one for each hash function. The minima of a
band together are a key, and sets that share a key are candidates: two sets at 80% similarity share none
of the 40 keys once in ten million pairs. Only the lowest ``BITS`` bits of each minimum are kept, packed
into a signature. Equal bits of two signatures are counted in one pass; as different minima agree in
their low bits by chance, the count is corrected for that before it is compared with the similarity.

Candidates (directly or through others) form a cluster, which is compared in a task. Only pairs whose
signatures are close enough, and that no chain of links joins yet, are compared on their full sets.
Clusters beyond ``BLOCK_SETS`` sets are dealt into blocks: first each block meets itself and one pivot
block, then only the sets outside the cluster's largest group meet all blocks. Sets within one group
need no further link, so this finds the same groups as comparing everything.

Copies of a set are compared once, and only links of a spanning forest leave the tasks.

Defined cases: a text without words, or NULL, has an empty set and is linked with nothing. Fewer words
than ``n`` are one n-gram. Rows that repeat an id are each judged by their own text. A NULL id is never
linked; its component is NULL and it is kept. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.batches import chunks, groups, mix, rolling, word_hashes, words_of
from nightjar.llm.components import connected_components, land, likely_listed

BANDS, ROWS, BITS = 40, 5, 2
HASHES = BANDS * ROWS
PER_WORD = 64 // BITS
# One lowest bit for each packed value.
LOWEST = np.uint64(sum(1 << k for k in range(0, 64, BITS)))
# The most sets, and n-grams of sets, in one block of a cluster.
BLOCK_SETS, BLOCK_NGRAMS = 4000, 8_000_000
SAME = ["same_a", "same_b"]


def ngram_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The distinct word n-grams of each text as ascending hashes, A to Z lower-cased."""
    words = words_of(texts)
    hashes = word_hashes(words, lower=True)
    grams, sets = rolling(hashes, n), []
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= n:
            values = np.sort(grams[a:b - n + 1])
            sets.append(values[np.append(True, values[1:] != values[:-1])])
        elif b > a:
            sets.append(rolling(np.append(hashes[a:b], np.uint64(b - a)), b - a + 1))
        else:
            sets.append(hashes[:0])
    return sets


def minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over each set; sets begin at ``starts`` and aren't empty."""
    factors = np.random.default_rng(20).integers(0, 1 << 31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(starts), HASHES), dtype=np.uint32)
    for k, factor in enumerate(factors if len(starts) else []):
        out[:, k] = np.minimum.reduceat(short * factor, starts)
    return out


def band_keys(least: np.ndarray) -> np.ndarray:
    """One key for each band of minima."""
    keys = np.zeros((len(least), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + least[:, row::ROWS])
    return keys.view(np.int64)


def pack(least: np.ndarray) -> np.ndarray:
    """Signatures: ``BITS`` bits of each minimum, ``PER_WORD`` of them in each 64-bit word."""
    # A minimum is a small number whose lowest bits say little; multiplying brings all of it into the highest.
    bits = (least * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.uint64)
    out = np.zeros((len(least), math.ceil(HASHES / PER_WORD)), dtype=np.uint64)
    for k in range(HASHES):
        out[:, k // PER_WORD] |= bits[:, k] << np.uint64(BITS * (k % PER_WORD))
    return out


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one signature to each other: the share of equal values, less those equal by chance."""
    unlike = one ^ others
    for shift in range(1, BITS):
        unlike = unlike | (one ^ others) >> np.uint64(shift)
    equal = 1 - np.bitwise_count(unlike & LOWEST).sum(axis=1, dtype=np.int64) / HASHES
    chance = 0.5 ** BITS
    return (equal - chance) / (1 - chance)


def lowest_estimate(percent: int) -> float:
    """What pairs of this similarity stay below once in a billion times: six standard deviations."""
    chance = 0.5 ** BITS
    equal = chance + (1 - chance) * percent / 100
    return percent / 100 - 6 * math.sqrt(equal * (1 - equal) / HASHES) / (1 - chance)


def links(sets: list[np.ndarray], signatures: np.ndarray, labels: np.ndarray, visits: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets: a spanning forest over groups that ``labels`` does not join already.

    Pairs without a visiting set are left out.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    size = np.array([len(sets[i]) for i in order])
    signatures, labels, visits = signatures[order], labels[order].copy(), visits[order]
    codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(size)])
    marked, least, found = np.zeros(codes.max(initial=0) + 1, dtype=np.int32), lowest_estimate(percent), []
    for row in range(1, len(sets)):
        # A smaller set can't reach the similarity if it has less than that share of this one's n-grams.
        low = int(np.searchsorted(size, math.ceil(size[row] * percent / 100)))
        if low >= row:
            continue
        near = (labels[low:row] != labels[row]) & (visits[low:row] | visits[row])
        near = low + np.flatnonzero(near)
        near = near[estimate(signatures[row], signatures[near]) >= least]
        if not len(near):
            continue
        first, own = int(near[0]), codes[starts[row]:starts[row + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[codes[starts[first]:starts[row]]], starts[first:row] - starts[first])[near - first]
        marked[own] = 0
        for other in near[100 * shared >= percent * (size[row] + size[near] - shared)].tolist():
            if labels[other] != labels[row]:
                labels[labels == labels[other]] = labels[row]
                found.append((int(order[row]), int(order[other])))
    return found


def _describe(n: int):
    """Per document its id, set size, a hash of the whole set in two parts, its signature and band keys."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            sets = ngram_sets(batch.column("text"), n)
            size = np.array([len(s) for s in sets], dtype=np.int64)
            filled = np.flatnonzero(size)
            least = minima(np.concatenate(sets), (np.cumsum(size) - size)[filled])
            same = _fingerprints(sets)
            signatures, keys = [None] * len(sets), [None] * len(sets)
            for i, signature, key in zip(filled.tolist(), pack(least), band_keys(least)):
                signatures[i], keys[i] = signature.tobytes(), key
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size), pa.array(same[:, 0]), pa.array(same[:, 1]), pa.array(signatures, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], names=["id", "size", *SAME, "signature", "keys"])

    return describe


def _fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """Two hashes of each whole set."""
    salts = (np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F))
    return np.array([[mix(s ^ salt).sum(dtype=np.uint64) for salt in salts] for s in sets], dtype=np.uint64).reshape(-1, 2).view(np.int64)


def _join(n: int, percent: int):
    """Links within each task's documents."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "task"):
            sets = ngram_sets(group.column("text").combine_chunks(), n)
            # Rows that repeat an id may bring another text than the one compared here.
            meant = np.flatnonzero(_fingerprints(sets)[:, 0] == group.column(SAME[0]).to_numpy())
            if len(meant) > 1:
                ids = group.column("id").to_numpy()[meant]
                signatures = np.frombuffer(b"".join(group.column("signature").take(meant).to_pylist()), dtype=np.uint64)
                found = links([sets[i] for i in meant], signatures.reshape(len(meant), -1), group.column("label").to_numpy()[meant],
                              group.column("visits").to_numpy()[meant], percent)
                if found:
                    a, b = np.array(found).T
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return join


def _clusters(sets: DataFrame) -> DataFrame:
    """Sets that share a band key, directly or through others: ``id, cluster, block, blocks`` and their columns."""
    keyed = sets.select("id", F.explode("keys").alias("key"))
    least = keyed.groupBy("key").agg(F.min("id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Partitioned otherwise, so that adaptive execution may split the rows of a frequent key.
    meeting = keyed.join(least.repartition("key", "least"), "key").where("id <> least").select("id", "least").distinct()
    members = (sets.drop("keys").join(connected_components(meeting.toDF("a", "b")), "id").withColumnRenamed("component", "cluster"))
    blocks = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("size") / BLOCK_NGRAMS)).cast("int").alias("blocks"))
    return members.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _compare(source: DataFrame, dealt: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between the sets of each ``task``. Texts are joined by sorting at every size: both sides grow."""
    tasks = likely_listed(source, dealt).join(dealt.hint("merge"), "id").select("task", "id", "text", SAME[0], "signature", "label", "visits")
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_join(n, percent), "a long, b long")


def _with_outsiders(members: DataFrame, found: DataFrame) -> DataFrame:
    """In clusters of more than two blocks, the sets outside the largest group visit every block."""
    joined = (members.where("blocks > 2").join(connected_components(found), "id", "left")
              .withColumn("label", F.coalesce("component", "id")).drop("component"))
    largest = (joined.groupBy("cluster", "label").count().groupBy("cluster")
               .agg(F.max_by("label", F.struct("count", "label")).alias("largest"), F.sum("count").alias("sets"), F.max("count").alias("most")))
    parts = largest.withColumn("parts", F.ceil((F.col("sets") - F.col("most")) / BLOCK_SETS).cast("int")).where("parts > 0")
    joined = joined.join(parts.select("cluster", "largest", "parts"), "cluster")
    residents = joined.withColumns({"visits": F.lit(False), "part": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))})
    visitors = joined.where("label <> largest").withColumns({
        "visits": F.lit(True), "part": F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int"),
        "block": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
    return residents.unionByName(visitors).select(
        "id", SAME[0], "signature", "label", "visits", F.xxhash64("cluster", "part", "block").alias("task"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """One row per input row: ``<id>, n_shingles, component_id, kept``.

    ``component_id`` is the smallest id reachable by links, and the document that has it is kept.
    """
    if percent < 80:
        raise ValueError("the bands are made for similarities of 80 percent or more")
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = land(source.mapInArrow(
        _describe(n), "id long, size long, same_a long, same_b long, signature binary, keys array<long>"), "minhash")

    # The smallest id of each distinct set stands for its copies.
    first = described.where("size > 0 and id is not null").groupBy(*SAME).agg(F.min("id").alias("id"))
    sets = described.join(first, [*SAME, "id"], "left_semi").dropDuplicates([*SAME, "id"])
    members = land(_clusters(sets), "minhash-clusters")

    # Block 0 meets all others and is compared with itself in task 1.
    tasks = F.when(F.col("block") > 0, F.array("block")).otherwise(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("blocks") - 1)))
    dealt = members.select("*", F.explode(tasks).alias("with")).select(
        "id", SAME[0], "signature", F.col("id").alias("label"), ((F.col("block") > 0) | (F.col("with") == 1)).alias("visits"),
        F.xxhash64("cluster", "with").alias("task"))
    found = land(_compare(source, dealt, n, percent), "minhash-links")
    if not members.where("blocks > 2").isEmpty():
        found = found.union(_compare(source, _with_outsiders(members, found), n, percent))

    component = first.join(connected_components(found), "id", "left").select(*SAME, F.coalesce("component", "id").alias("component"))
    least = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (described.select("id", "size", *SAME).join(component, SAME, "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), least.alias("component_id"),
                    F.coalesce(F.col("id") == least, F.lit(True)).alias("kept")))
