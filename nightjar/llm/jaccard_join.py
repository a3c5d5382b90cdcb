"""Documents whose sets of word n-grams overlap, as connected groups.

Every document becomes the set of its distinct n-grams. Hashing deals the n-grams of a set into
groups. Two sets that reach the similarity differ in so few n-grams that with one group more than
that, at least one group is the same in both; the hashes of the groups' contents are therefore keys
by which similar documents find each other. A group with very few n-grams may lie within a passage that
many unlike documents share, so larger sets use only fuller groups. Differences spread over the groups at
random and leave over a quarter of them full and untouched: ``TRIED`` groups, dealt anew where a set has fewer,
all fail in about one of 10^9 similar pairs.
With ``exact``, the n-grams at the beginning of each ordered set are the keys instead; similar sets share one
of those for certain, at the price of more keys.

Documents that meet (directly or through others) form a cluster. A cluster is joined in a task with a
tree of count vectors: the numbers of n-grams per group are a point, a node of the tree holds the
largest count of its points in each group, and the sum of the smaller counts bounds the overlap with
a node or a point from above. Only pairs that pass the bound, and that no chain of links joins yet,
are compared exactly. Large clusters are dealt into blocks. Every block is first compared with itself and
with one pivot block, which joins nearly all near copies of a text. Sets of one group need no further link,
so afterwards only those outside the largest group are compared with all blocks.

Only links of a spanning forest leave the tasks, and copies of a set are joined once, so output and
shuffles stay in proportion to the documents.

Defined cases: a text without words, or NULL, has an empty set and is linked with nothing. Fewer words
than ``n`` are one n-gram. Rows that repeat an id are one node; a NULL id is never linked, and its
component is NULL.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.batches import chunks, groups, mix, rolling, word_hashes, words_of
from nightjar.llm.components import connected_components, land, likely_listed

# Sizes of sets are compared within levels; each reaches this many times as far as the one before.
LEVEL_WIDTH = 1.4
# Distinct sets of a cluster that are joined in one task.
BLOCK = 1000
LEAF = 32
# Groups of a larger set that are looked at for keys.
TRIED = 66
# Up to this many groups, all of them give keys, empty ones as well, so that no pair is missed.
MOST_GAPS = 8
# Texts that are described at a time. Their groups take many times this much memory.
DESCRIBED_BYTES = 1 << 20


class Sets(NamedTuple):
    values: np.ndarray  # distinct n-gram hashes, ascending within a document
    bounds: np.ndarray


def ngram_sets(texts: pa.Array, n: int) -> Sets:
    """The set of word n-grams of each text, A to Z lower-cased."""
    words = words_of(texts)
    hashes, length = word_hashes(words, lower=True), np.diff(words.bounds)
    grams = rolling(hashes, n)
    owner = np.repeat(np.arange(len(length)), length)[:len(grams)]
    whole = np.arange(len(grams)) + n <= words.bounds[owner + 1] if len(grams) else np.zeros(0, dtype=bool)
    short = np.flatnonzero((length > 0) & (length < n))
    own = [rolling(np.append(hashes[words.bounds[i]:words.bounds[i + 1]], np.uint64(length[i])), int(length[i]) + 1)[0] for i in short]
    values, owner = np.append(grams[whole], np.array(own, dtype=np.uint64)), np.append(owner[whole], short)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return Sets(values[new], np.searchsorted(owner[new], np.arange(len(length) + 1)))


def _level(size: np.ndarray) -> np.ndarray:
    return np.floor(np.log(np.maximum(size, 1)) / math.log(LEVEL_WIDTH) + 1e-9).astype(np.int64)


def group_keys(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two similar sets share at least one, and the document of each key."""
    size, least = np.diff(sets.bounds), percent / 100
    # Two thirds of the n-grams that a group of the largest sets of a level holds on average.
    fullness = max(1, int((1 + least) / (1 - least) / 3)) if least < 1 else 1
    keys, owners = [], []
    for step in (0, 1):
        level = _level(size) + step
        # Sets of the next level can be this much larger. The first level's sets always take part.
        used = (size > 0) & ((step == 0) | (np.ceil(LEVEL_WIDTH ** level) <= size / least + 1e-9))
        largest = np.ceil(LEVEL_WIDTH ** (level + 1))
        count = np.floor(2 * largest * (1 - least) / (1 + least) + 1e-9).astype(np.int64) + 1
        many = count > MOST_GAPS
        found = []
        for turn in range(math.ceil(TRIED / (MOST_GAPS + 1))):
            dealt = used & ((turn == 0) | (many & (turn * count < TRIED)))
            owner = np.repeat(np.arange(len(size)), np.where(dealt, size, 0))
            value = sets.values[np.repeat(dealt, size)]
            group = ((mix(value + np.uint64(turn)) >> np.uint64(33)).astype(np.int64)) % count[owner] + turn * count[owner]
            chosen = group < TRIED
            value, owner, group = value[chosen], owner[chosen], group[chosen]
            place = owner * TRIED + group
            order = np.argsort(place, kind="stable")
            first = np.flatnonzero(np.diff(place[order], prepend=-1))
            if len(first):
                content = np.add.reduceat(mix(value[order] ^ np.uint64(0x5851F42D4C957F2D)), first)
                full = (np.diff(first, append=len(order)) >= fullness) | ~many[owner[order][first]]
                found.append((content[full], owner[order][first][full], group[order][first][full]))
        content, owner, group = (np.concatenate(c) for c in zip((np.zeros(0, dtype=np.uint64), *[np.zeros(0, dtype=np.int64)] * 2), *found))
        # Where there are few groups, an empty one can be the only one that two sets share. It names too
        # many sets by itself, so it is a key together with each n-gram of the set's beginning.
        few = np.where(used & (count <= MOST_GAPS), count, 0)
        filled = np.zeros((len(size), MOST_GAPS), dtype=bool)
        near = group < MOST_GAPS
        filled[owner[near], group[near]] = True
        holder, gap = np.nonzero(~filled & (np.arange(MOST_GAPS) < few[:, None]))
        # Similar sets differ in too few n-grams to have their smallest common one any later.
        begin = (size - np.ceil(size * least - 1e-9).astype(np.int64) + 1)[holder]
        place = np.arange(begin.sum()) + np.repeat(sets.bounds[holder] - np.cumsum(begin) + begin, begin)
        content = np.append(content, mix(sets.values[place] ^ np.uint64(0x14057B7EF767814F)))
        owner, group = np.append(owner, np.repeat(holder, begin)), np.append(group, np.repeat(gap, begin))
        salt = (level[owner] * 1_000_003 + group).astype(np.uint64)
        keys.append(mix(content + mix(salt)))
        owners.append(owner)
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def first_keys(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams at the beginning of each set, of which similar sets share one, and the document of each."""
    size = np.diff(sets.bounds)
    # Similar sets differ in too few n-grams to have their smallest common one any later.
    begin = np.where(size > 0, size - (size * percent + 99) // 100 + 1, 0)
    owner = np.repeat(np.arange(len(size)), begin)
    place = np.arange(len(owner)) + np.repeat(sets.bounds[:-1] - np.cumsum(begin) + begin, begin)
    return sets.values[place].view(np.int64), owner


def tree_links(sets: list[np.ndarray], labels: np.ndarray, visits: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets: a spanning forest over groups that ``labels`` does not join already.

    Pairs without a visiting set are left out.
    """
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    dims = 1 << max(4, int(np.median(size) / 2).bit_length())
    points = np.zeros((len(sets), dims), dtype=np.int32)
    for row, i in enumerate(order):
        points[row] = np.bincount((sets[i] % np.uint64(dims)).astype(np.int64), minlength=dims)
    ordered, labels, visits = size[order], labels[order].copy(), visits[order]
    starts = np.arange(0, len(sets), LEAF)
    boxes = np.maximum.reduceat(points, starts, axis=0)
    links = []
    for row in range(1, len(sets)):
        n, i = int(ordered[row]), int(order[row])
        # The overlap must reach percent / (100 + percent) of both sizes together.
        lowest = int(np.searchsorted(ordered, math.ceil(n * percent / 100)))
        open_ = lowest + np.flatnonzero((labels[lowest:row] != labels[row]) & (visits[lowest:row] | visits[row]))
        if not len(open_):
            continue
        leaves = np.unique(open_ // LEAF)
        bound = np.minimum(points[row], boxes[leaves]).sum(axis=1)
        leaves = leaves[bound * (100 + percent) >= percent * (n + ordered[np.maximum(starts[leaves], lowest)])]
        near = open_[np.isin(open_ // LEAF, leaves)]
        bound = np.minimum(points[row], points[near]).sum(axis=1)
        for other in near[bound * (100 + percent) >= percent * (n + ordered[near])].tolist():
            if labels[other] != labels[row]:
                j = int(order[other])
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    labels[labels == labels[other]] = labels[row]
                    links.append((i, j))
    return links


def _lists(values: np.ndarray, owner: np.ndarray, count: int) -> pa.ListArray:
    """The values of each of ``count`` owners."""
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(count + 1))
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[order]))


def meet_within(keys: np.ndarray, owner: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Let documents that share a key meet at the smallest of them.

    Returns the places in ``keys`` that are left, one for each key, and who meets whom: an owner and an id.
    """
    order = np.lexsort((ids[owner], keys))
    first = np.append(True, keys[order][1:] != keys[order][:-1])[:len(keys)]
    least = ids[owner[order[first]]][np.cumsum(first) - 1]
    guests = np.flatnonzero(ids[owner[order]] != least)
    met = np.unique(np.stack([owner[order[guests]], least[guests]]), axis=1)
    return order[first], met[0], met[1]


def _describe(n: int, percent: int, exact: bool):
    """Per document its id, set size, a hash of the whole set, its keys, and whom it meets already."""
    keys_of = first_keys if exact else group_keys

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text", DESCRIBED_BYTES):
            sets = ngram_sets(batch.column("text"), n)
            size = np.diff(sets.bounds)
            total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(sets.values), dtype=np.uint64)])
            same = mix(total[sets.bounds[1:]] - total[sets.bounds[:-1]] + size.astype(np.uint64)).view(np.int64)
            # Of the copies within a batch, one finds the similar documents for all.
            known = np.flatnonzero(batch.column("id").is_valid().to_numpy(zero_copy_only=False))
            first = np.zeros(len(size), dtype=bool)
            first[known[np.unique(same[known], return_index=True)[1]]] = True
            keys, owner = keys_of(Sets(
                sets.values[np.repeat(first, size)], np.concatenate([[0], np.cumsum(np.where(first, size, 0))])), percent)
            left, guest, host = meet_within(keys, owner, pc.fill_null(batch.column("id"), 0).to_numpy())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size.astype(np.int64)), pa.array(same), _lists(keys[left], owner[left], len(size)),
                 _lists(host, guest, len(size))], names=["id", "size", "same", "keys", "meets"])

    return describe


def _join(n: int, percent: int):
    """Links within each task's documents."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, "task"):
            if len(group) > 1:
                found = ngram_sets(group.column("text").combine_chunks(), n)
                ids = group.column("id").to_numpy()
                sets = [found.values[a:b] for a, b in zip(found.bounds, found.bounds[1:])]
                if links := tree_links(sets, group.column("label").to_numpy(), group.column("visits").to_numpy(zero_copy_only=False), percent):
                    a, b = np.array(links).T
                    yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], names=["a", "b"])

    return join


def _compare(source: DataFrame, dealt: DataFrame, n: int, percent: int) -> DataFrame:
    """Links between the sets of each ``task``. Texts are joined by sorting at every size: both sides grow."""
    tasks = likely_listed(source, dealt).join(dealt.hint("merge"), "id").select("task", "id", "text", "label", "visits")
    return tasks.repartition("task").sortWithinPartitions("task").mapInArrow(_join(n, percent), "a long, b long")


def _beside_pivot(members: DataFrame) -> DataFrame:
    """Each block as a task that compares it with itself and with block 0."""
    tasks = F.when(F.col("block") > 0, F.array("block")).otherwise(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("blocks") - 1)))
    # Block 0 is compared with itself in the first task only.
    return members.select("id", "cluster", "block", F.explode(tasks).alias("beside")).select(
        "id", F.col("id").alias("label"), ((F.col("block") > 0) | (F.col("beside") == 1)).alias("visits"),
        F.xxhash64("cluster", "beside").alias("task"))


def _outside_largest(members: DataFrame, links: DataFrame) -> DataFrame:
    """Tasks that compare the sets outside the largest group of their cluster with all blocks."""
    grouped = (members.where("blocks > 2").join(connected_components(links), "id", "left")
               .select("id", "cluster", "block", "blocks", F.coalesce("component", "id").alias("label")))
    sizes = grouped.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("sets"))
    rest = (sizes.groupBy("cluster").agg(F.max_by("label", F.struct("sets", "label")).alias("largest"),
                                         F.ceil((F.sum("sets") - F.max("sets")) / BLOCK).cast("int").alias("parts"))
            .where("parts > 0"))
    grouped = grouped.join(rest, "cluster")
    hosts = grouped.select("id", "cluster", "label", "block", F.lit(False).alias("visits"),
                           F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    guests = grouped.where("label <> largest").select(
        "id", "cluster", "label", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        F.lit(True).alias("visits"), F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int").alias("part"))
    return hosts.unionByName(guests).select("id", "label", "visits", F.xxhash64("cluster", "block", "part").alias("task"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80,
                   exact: bool = False) -> DataFrame:
    """One row per input row: ``<id>, n_shingles, component_id``, the smallest id reachable by links."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    described = land(source.mapInArrow(
        _describe(n, percent, exact), "id long, size long, same long, keys array<long>, meets array<long>"), "ngram-sets")

    # Documents that share a key meet at the smallest of them; who meets forms a cluster. Those described together have
    # met already and send the key once, so even a frequent key has few rows, and the keys move only once.
    keyed = described.select("id", F.explode("keys").alias("key"))
    meeting = (keyed.select("id", F.min("id").over(Window.partitionBy("key")).alias("least")).where("id <> least")
               .union(described.select("id", F.explode("meets"))).distinct())
    clusters = connected_components(meeting.toDF("a", "b"))

    # In a cluster the smallest id of each distinct set stands for its copies.
    described = described.drop("keys", "meets")
    sets = described.where("size > 0 and id is not null").groupBy("same").agg(F.min("id").alias("id"))
    dealt = (described.join(clusters, "id").groupBy("same").agg(F.min("component").alias("cluster"))
             .join(sets, "same").select("id", "cluster"))
    blocks = (dealt.groupBy("cluster").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
              .select("cluster", F.ceil(F.col("sets") / BLOCK).cast("int").alias("blocks")))
    members = land(dealt.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")), "clusters")

    links = land(_compare(source, _beside_pivot(members), n, percent), "links")
    if not members.where("blocks > 2").isEmpty():
        links = links.union(_compare(source, _outside_largest(members, links), n, percent))
    found = sets.join(connected_components(links), "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    return (described.join(found, "same", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5, percent: int = 80) -> DataFrame:
    """The input with one document of each group, that with the smallest id; NULL ids always stay."""
    extra = similar_groups(docs, id_col, text_col, n, percent).where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
