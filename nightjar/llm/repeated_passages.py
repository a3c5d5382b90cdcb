"""Removing passages that already stand in an earlier document, found by recompression.

Recompression renames a text in rounds. First, words inside a run of one word take the name of the run.
Then, twice, every symbol is put on the left or right side by its hash, and a left symbol followed by a
right one becomes one symbol, named by the hash of the pair. The name depends on the pair alone, so it is
the same in every document and task without a shared dictionary. Whether two symbols join depends only
on themselves, so equal passages get equal symbols except near their ends. A last round names each
symbol together with the few words that decided it. A window of ``length`` words is sure to hold
symbols that all its copies share; the smallest of them stands for the window.

Equal symbols meet in one group. Only symbols that occur in more than one document are candidates, and
only their windows are compared, by the hash of all their words.

A task sends each window that it finds for its earliest document. Later documents of the same task
need no comparison: their repeats are settled and go to a group chosen by the document. A passage that
a third of all documents share is thus sent a few times per task and not once per document. Only the few
windows that reach over its ends differ between documents, and those still meet at its outer symbols.

The results go back as window hashes. Documents are dealt into blocks for that, and a group answers each
block in one row, not each document: a copied document has windows in many groups, the more of them
there are. A block's answers come before its texts, which are cut in the same pass. The number of groups
and blocks follows the amount of text, so each stays equally small at every size.

Defined cases: a NULL text has no words. Documents with a NULL id come after all others and are not
compared with each other. Rows that repeat an id count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightjar.llm.batches import chunks, mix, rolling, word_hashes, words_of

LENGTH = 13
ROUNDS = 2
# Words before and after a symbol's first word that can influence it.
BEFORE, AFTER = 2, 4
RUN = np.uint64(0x52554E)
LAST_ID = (1 << 63) - 1
# A prime and a factor that spread ids over blocks, whatever steps they come in. Their product fits 63 bits.
SPREAD = (1 << 31) - 1, 2_654_435_769
# Window hashes are kept in 7 bytes; the symbol tells apart what the missing byte would.
HASH_BYTES = 7
# A group compares the windows of about this much text.
GROUP_BYTES = 32 << 20
# Repeated windows that a task remembers. Forgetting some only means sending them again.
REMEMBERED = 1 << 20


def block_of(ids: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each document; ``block_column`` gives the same."""
    return (((ids % SPREAD[0]) * SPREAD[1]) >> 16) % blocks


def block_column(id_col: str, blocks: int) -> Column:
    return (F.shiftright(F.pmod(F.col(id_col), F.lit(SPREAD[0])) * F.lit(SPREAD[1]), 16) % blocks).cast("int")


def symbols(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and first words of the symbols after all rounds. Symbols never reach across a text's end."""
    starts = np.arange(len(words))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    in_run = np.zeros(len(words), dtype=bool)
    in_run[:-1] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    names = np.where(in_run, mix(words + RUN), words)
    for r in range(ROUNDS):
        left = (mix(names + np.uint64(r + 1)) >> np.uint64(40)) & np.uint64(1) == 0
        joined = np.zeros(len(names), dtype=bool)
        joined[:-1] = left[:-1] & ~left[1:] & (text[starts[:-1]] == text[starts[1:]])
        second = np.append(False, joined[:-1])[:len(names)]
        names = np.where(joined, mix(names * np.uint64(3) + np.roll(names, -1)), names)[~second]
        starts = starts[~second]
    return names, starts


def windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, symbol and text of every window of ``length`` words."""
    words = words_of(texts)
    hashes = word_hashes(words)
    whole = rolling(hashes, length) & np.uint64((1 << 8 * HASH_BYTES) - 1)
    if not len(whole):
        return whole, whole, np.zeros(0, dtype=np.int64)
    names, starts = symbols(hashes, words.bounds)
    around = rolling(hashes, BEFORE + 1 + AFTER)
    symbol = np.full(len(hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    inner = (starts >= BEFORE) & (starts + AFTER < len(hashes))
    symbol[starts[inner]] = mix(around[starts[inner] - BEFORE] + names[inner])
    least = symbol[BEFORE:BEFORE + len(whole)].copy()
    for k in range(1, length - BEFORE - AFTER):
        np.minimum(least, symbol[BEFORE + k:BEFORE + k + len(whole)], out=least)
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[:len(whole)]
    inside = np.arange(len(whole)) + length <= words.bounds[text + 1]
    return whole[inside], least[inside], text[inside]


def _pack(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // HASH_BYTES, 8), dtype=np.uint8)
    out[:, :HASH_BYTES] = np.frombuffer(data, dtype=np.uint8).reshape(-1, HASH_BYTES)
    return out.view("<u8").ravel()


def _earliest(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by hash and id without repeats, and which of those have an earlier document."""
    order = np.lexsort((ids, hashes))
    h, d = hashes[order], ids[order]
    later = np.append(False, h[1:] == h[:-1])[:len(h)]
    once = ~later | np.append(True, d[1:] != d[:-1])[:len(h)]
    return order[once], later[once]


def _by_document(ids: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    order = np.argsort(ids, kind="stable")
    ids, packed = ids[order], _pack(hashes[order])
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[:len(ids)])
    return ids[first], [packed[a:b].tobytes() for a, b in zip(first, [*first[1:], len(ids)])]


def _known_earlier(hashes: np.ndarray, ids: np.ndarray, known: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Which windows stand in a smaller document among the ``known`` ones, which are ordered by hash."""
    if not len(known[0]):
        return np.zeros(len(hashes), dtype=bool)
    at = np.minimum(np.searchsorted(known[0], hashes), len(known[0]) - 1)
    return (known[0][at] == hashes) & (known[1][at] < ids)


def deal(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """``id, text`` to the windows per group: by symbol those to compare, by document the settled ones."""
    known = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    for batch in chunks(batches, "text"):
        hashes, names, text = windows(batch.column("text"), length)
        if not len(hashes):
            continue
        ids = batch.column("id").to_numpy()[text]
        order, later = _earliest(hashes, ids)
        hashes, names, ids = hashes[order], names[order], ids[order]
        repeated = ~later & np.append(later[1:], False)
        settled = later | _known_earlier(hashes, ids, known)
        seen = np.append(hashes[repeated], known[0]), np.append(ids[repeated], known[1])
        if len(seen[0]) > REMEMBERED:
            seen = hashes[repeated], ids[repeated]
        order, later = _earliest(*seen)
        known = seen[0][order[~later]], seen[1][order[~later]]

        bucket = np.where(settled, buckets + block_of(ids, buckets), (names % np.uint64(buckets)).astype(np.int64)).astype(np.int32)
        order = np.lexsort((names, ids, bucket))
        hashes, names, ids, bucket = hashes[order], (names[order] >> np.uint64(32)).astype("<u4"), ids[order], bucket[order]
        new_bucket = np.append(True, np.diff(bucket) != 0)
        first = np.flatnonzero(new_bucket | np.append(True, np.diff(ids) != 0))
        counts = np.diff(np.append(first, len(ids))).astype(np.int32)
        cuts = np.flatnonzero(new_bucket)
        stops = np.append(cuts[1:], len(ids))
        lists = pa.array(np.append(np.searchsorted(first, cuts), len(first)).astype(np.int32))
        packed = _pack(hashes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts]), pa.ListArray.from_arrays(lists, pa.array(ids[first])),
             pa.ListArray.from_arrays(lists, pa.array(counts)),
             pa.array([b"" if bucket[a] >= buckets else names[a:b].tobytes() for a, b in zip(cuts, stops)], pa.binary()),
             pa.array([packed[a:b].tobytes() for a, b in zip(cuts, stops)], pa.binary())],
            names=["bucket", "ids", "counts", "symbols", "hashes"])


def repeats_in(table: pa.Table, blocks: int) -> pa.Table:
    """The windows of one group that repeat an earlier document, a row for each block: ``block, ids, repeats``."""
    ids = np.repeat(table.column("ids").combine_chunks().flatten().to_numpy(),
                    table.column("counts").combine_chunks().flatten().to_numpy())
    hashes = _unpack(b"".join(table.column("hashes").to_pylist()))
    names = np.frombuffer(b"".join(table.column("symbols").to_pylist()), dtype="<u4")
    if len(names):
        order = np.argsort(names, kind="stable")
        names, ids, hashes = names[order], ids[order], hashes[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        shared = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)
        candidate = np.repeat(shared, np.diff(np.append(first, len(names))))
        names, ids, hashes = names[candidate], ids[candidate], hashes[candidate]
        order, later = _earliest(hashes | (names.astype(np.uint64) << np.uint64(8 * HASH_BYTES)), ids)
        ids, hashes = ids[order[later]], hashes[order[later]]
    id_, repeats = _by_document(ids, hashes)
    block = block_of(id_, blocks)
    order = np.argsort(block, kind="stable")
    block = block[order]
    first = np.flatnonzero(np.append(True, block[1:] != block[:-1])[:len(block)])
    lists = pa.array(np.append(first, len(block)).astype(np.int32))
    return pa.table({"block": pa.array(block[first], pa.int32()), "ids": pa.ListArray.from_arrays(lists, pa.array(id_[order], pa.int64())),
                     "repeats": pa.ListArray.from_arrays(lists, pa.array([repeats[i] for i in order], pa.binary()))})


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                buckets: int | None = None, texts: bool = True) -> DataFrame:
    """One row per input row: ``<id>, n_words, n_removed, kept_sha256, text``.

    ``text`` is what is left: the kept words joined by single spaces; it is NULL without ``texts``.
    """
    if length < BEFORE + AFTER + 2 ** ROUNDS:
        # Shorter windows may hold no symbol that all copies share.
        raise ValueError(f"length must be at least {BEFORE + AFTER + 2 ** ROUNDS}")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if buckets is None:
        size = docs.agg(F.sum(F.octet_length(F.col(text_col)).cast("long"))).first()[0] or 0
        buckets = max(2 * partitions, size // GROUP_BYTES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return deal(batches, length, buckets)

    def answer(table: pa.Table) -> pa.Table:
        return repeats_in(table, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found = -1, {}
        for batch in chunks(batches, "text"):
            # A block's answers stand before its texts.
            rows = zip(*(batch.column(c).to_pylist() for c in ("block", "id", "ids", "repeats")))
            is_text, repeats_of = batch.column("ids").is_null().to_numpy(zero_copy_only=False), []
            for at, id_, ids, repeats in rows:
                if at != block:
                    block, found = at, {}
                if ids is None:
                    repeats_of.append(found.get(id_))
                else:
                    for i, r in zip(ids, repeats):
                        found.setdefault(i, []).append(r)
            batch = batch.filter(pa.array(is_text))
            words = words_of(batch.column("text"))
            hashes = rolling(word_hashes(words), length) & np.uint64((1 << 8 * HASH_BYTES) - 1)
            spelled = np.array(words.distinct, dtype=object)
            removed, digests, left = [], [], []
            for i, repeats in enumerate(repeats_of):
                a, b = words.bounds[i], words.bounds[i + 1]
                codes, gone = words.codes[a:b], 0
                if repeats and b - a >= length:
                    starts = np.flatnonzero(np.isin(hashes[a:b - length + 1], _unpack(b"".join(repeats))))
                    change = np.zeros(b - a + 1, dtype=np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + length, -1)
                    kept = np.cumsum(change[:-1]) == 0
                    codes, gone = codes[kept], int((~kept).sum())
                text = " ".join(spelled[codes].tolist())
                removed.append(gone)
                digests.append(hashlib.sha256(text.encode()).hexdigest())
                left.append(text if texts else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("own"), pa.array(np.diff(words.bounds)), pa.array(removed, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(left, pa.string())], names=["own", "n_words", "n_removed", "kept_sha256", "text"])

    own = F.col(id_col).cast("long")
    source = docs.select(own.alias("own"), F.coalesce(own, F.lit(LAST_ID)).alias("id"), F.col(text_col).alias("text"))
    sent = source.select("id", "text").mapInArrow(
        send, "bucket int, ids array<long>, counts array<int>, symbols binary, hashes binary")
    tasks = max(partitions, buckets // 2)
    answers = (sent.repartition(tasks, "bucket").groupBy("bucket")
               .applyInArrow(answer, "block int, ids array<long>, repeats array<binary>"))
    both = source.withColumn("block", block_column("id", buckets)).unionByName(answers, allowMissingColumns=True)
    result = (both.repartitionById(tasks, F.col("block")).sortWithinPartitions("block", F.col("ids").isNull())
              .select("block", "own", "id", "text", "ids", "repeats")
              .mapInArrow(cut, "own long, n_words long, n_removed long, kept_sha256 string, text string"))
    return result.withColumnRenamed("own", id_col)
