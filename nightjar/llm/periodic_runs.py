"""Stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with a smallest period q (words q apart are identical) that
reaches a given multiple of q and that no neighbouring word extends. Its last two rounds are a square
whose halves part with the word after them: two suffixes, q words apart, that have exactly q words in
common. An enhanced suffix array finds these. For each interval of suffixes with a common beginning of
q words, the suffixes of the smaller child look up whether the one q words before or after them lies in
the rest of the interval. Each square found is then moved left and right as far as the period holds, and
squares that end up as the same stretch are one run, with the smallest of their periods.

The array is built for all texts of a batch at once by sorting beginnings of 1, 2, 4, ... words. A run of
``exponent`` rounds repeats each of its inner parts that often, so beginnings that occur less often in
their text leave the sort. The time therefore grows with the text's own repeats, and a text of one
repeated word still takes only n log n steps.

Defined cases: a NULL text has no words, and neither runs nor a longest run. Rows are judged each by
itself, so NULL and repeated ids change nothing. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.llm.batches import chunks, words_of


class Runs(NamedTuple):
    """Runs in the order of start and period; positions count over all texts of the batch."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


class _Suffixes(NamedTuple):
    order: np.ndarray  # suffixes that share beginnings, sorted
    common: np.ndarray  # words that each has in common with the one before it
    ranks: list[np.ndarray]  # ranks[k][i] names the 2^k words from i


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _agree(ranks: list[np.ndarray], one: np.ndarray, other: np.ndarray, step: int, limit: np.ndarray) -> np.ndarray:
    """How many words agree from ``one`` and ``other`` on (step 1) or before them (step -1), up to ``limit``."""
    length = np.zeros(len(one), dtype=np.int64)
    for k in reversed(range(len(ranks))):
        open_ = np.arange(len(one))
        while len(open_):
            shift = step * length[open_] - (1 << k if step < 0 else 0)
            inside = length[open_] + (1 << k) <= limit[open_]
            open_, shift = open_[inside], shift[inside]
            same = ranks[k][one[open_] + shift] == ranks[k][other[open_] + shift]
            open_ = open_[same]
            length[open_] += 1 << k
    return length


def suffix_array(codes: np.ndarray, text: np.ndarray, least: int) -> _Suffixes:
    """Suffixes of all texts whose beginnings occur ``least`` times or more in their text, by prefix doubling."""
    n = len(codes)
    rank = np.unique(text * (int(codes.max(initial=0)) + 1) + codes, return_inverse=True)[1].astype(np.int64)
    rank = np.searchsorted(np.sort(rank), rank)
    ranks, order, k = [], np.argsort(rank, kind="stable"), 0
    rank, shared = rank.astype(np.int32), order.copy()
    while len(shared):
        # Groups of equal beginnings stand together; a rank is the place of the group's first suffix.
        first = np.flatnonzero(np.diff(rank[shared], prepend=-1))
        count = np.diff(np.append(first, len(shared)))
        rare = np.repeat(count < least, count)
        rank = rank.copy()
        rank[shared[rare]] += (np.arange(len(shared)) - np.repeat(first, count))[rare]
        ranks.append(rank)
        shared = shared[~rare]
        if not len(shared):
            break
        # Beyond the end of the table every suffix differs from all others.
        ahead = shared + (1 << k)
        following = np.where(ahead < n, rank[np.minimum(ahead, n - 1)], -1 - np.arange(len(shared)))
        sort = np.lexsort((following, rank[shared]))
        shared, following = shared[sort], following[sort]
        own = rank[shared]
        new = np.append(True, (own[1:] != own[:-1]) | (following[1:] != following[:-1]))[:len(shared)]
        group = np.flatnonzero(np.append(True, own[1:] != own[:-1])[:len(shared)])
        offset = np.arange(len(shared)) - np.repeat(group, np.diff(np.append(group, len(shared))))
        order[own + offset] = shared
        rank = rank.copy()
        rank[shared] = own + np.maximum.accumulate(np.where(new, np.arange(len(shared)), 0)) - (np.arange(len(shared)) - offset)
        k += 1
    if not ranks:
        return _Suffixes(order, order, ranks)
    # Only neighbours whose first word is the same, and was not given up as rare, have words in common.
    near = np.flatnonzero(np.append(False, ranks[0][order[1:]] == ranks[0][order[:-1]]))
    common = np.zeros(n, dtype=np.int64)
    common[near] = _agree(ranks, order[near - 1], order[near], 1, n - np.maximum(order[near - 1], order[near]))
    return _Suffixes(order, common, ranks)


def _reach(common: np.ndarray, bounds: np.ndarray, step: int) -> np.ndarray:
    """The nearest place before (step -1) or after each bound that has fewer words in common.

    To the left, an equal number ends the search too, so that each interval splits at one bound at a time.
    """
    to = np.arange(len(common)) + step
    open_ = bounds
    while len(open_):
        target = common[to[open_]]
        open_ = open_[target > common[open_] if step < 0 else target >= common[open_]]
        to[open_] = to[to[open_]]
    return to[bounds]


def _squares(suffixes: _Suffixes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square whose halves part with the next word."""
    order, common, _ = suffixes
    at = np.empty(n, dtype=np.int64)
    at[order] = np.arange(n)
    padded = np.concatenate([[0], common, [-1]])
    padded[1] = -1
    bounds = np.flatnonzero(common > 0) + 1
    if not len(bounds):
        return bounds, bounds
    left, right = _reach(padded, bounds, -1) - 1, _reach(padded, bounds, 1) - 1
    bounds -= 1
    # Suffixes left to bounds - 1 and bounds to right - 1 share exactly common[bounds] words.
    smaller = bounds - left <= right - bounds
    start, length = np.where(smaller, left, bounds), np.where(smaller, bounds - left, right - bounds)
    child, depth = order[_spans(start, length)], np.repeat(common[bounds], length)
    low, high = np.repeat(np.where(smaller, bounds, left), length), np.repeat(np.where(smaller, right, bounds), length)
    squares = []
    for other in (child - depth, child + depth):
        inside = (other >= 0) & (other < n)
        place = at[np.where(inside, other, 0)]
        hit = inside & (place >= low) & (place < high)
        squares.append((np.minimum(child, other)[hit], depth[hit]))
    return np.concatenate([s for s, _ in squares]), np.concatenate([d for _, d in squares])


def find_runs(codes: np.ndarray, bounds: np.ndarray, exponent: int, shortest: int) -> Runs:
    """All runs of ``exponent`` rounds or more and at least ``shortest`` words. Text i has the words
    ``codes[bounds[i]:bounds[i + 1]]``."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    suffixes = suffix_array(codes, text, exponent)
    start, period = _squares(suffixes, len(codes))
    if not len(start):
        return Runs(start, start, period)
    first, last = bounds[text[start]], bounds[text[start] + 1]
    before = _agree(suffixes.ranks, start, start + period, -1, start - first)
    after = _agree(suffixes.ranks, start, start + period, 1, last - start - period)
    start, length = start - before, before + after + period
    long = (length >= exponent * period) & (length >= shortest)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return Runs(start[order], length[order], period[order])


def _report(exponent: int, shortest: int, texts: bool):
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            words = words_of(batch.column("text"))
            runs = find_runs(words.codes, words.bounds, exponent, shortest)
            change = np.zeros(len(words.codes) + 1, dtype=np.int64)
            np.add.at(change, runs.start + runs.period, 1)
            np.add.at(change, runs.start + runs.length, -1)
            kept, spelled = np.cumsum(change[:-1]) == 0, np.array(words.distinct, dtype=object)
            ends, rows = np.searchsorted(runs.start, words.bounds), []
            for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                found = [(int(s) - a, int(n), int(p)) for s, n, p in zip(*(part[ends[i]:ends[i + 1]] for part in runs))]
                left = " ".join(spelled[words.codes[a:b][kept[a:b]]].tolist())
                rows.append({"runs": [dict(zip(Runs._fields, run)) for run in found], "collapsed": left if texts else None,
                             "runs_sha256": hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in found).encode()).hexdigest(),
                             "collapsed_sha256": hashlib.sha256(left.encode()).hexdigest()})
            found = pa.array(rows, pa.struct([("runs", pa.list_(pa.struct([(f, pa.int64()) for f in Runs._fields]))),
                                              ("collapsed", pa.string()), ("runs_sha256", pa.string()), ("collapsed_sha256", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *found.flatten()], names=["id", *(f.name for f in found.type)])

    return report


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exponent: int = 4, shortest: int = 6,
                  texts: bool = True) -> DataFrame:
    """One row per input row: ``<id>, runs, collapsed, runs_sha256, collapsed_sha256``.

    ``runs`` lists start (from 0), length and period in words. ``collapsed`` is the text with each run cut
    down to its first round, words joined by single spaces; it is NULL without ``texts``.
    """
    schema = ("id long, runs array<struct<start: long, length: long, period: long>>, collapsed string, "
              "runs_sha256 string, collapsed_sha256 string")
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(_report(exponent, shortest, texts), schema).withColumnRenamed("id", id_col))


def strongest_run(runs: DataFrame, runs_col: str = "runs") -> DataFrame:
    """The input with ``n_runs`` and the run of most rounds: ``start, length, period, exponent_milli``.

    Rounds are compared exactly, by cross-multiplying lengths and periods; ties go to the earliest run.
    """
    def better(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    best = F.aggregate(runs_col, F.get(F.col(runs_col), F.lit(0)), better)
    return (runs.withColumns({"n_runs": F.size(runs_col).cast("long"), "best": best})
            .withColumns({name: F.col("best")[name] for name in Runs._fields})
            .withColumn("exponent_milli", F.expr("(1000 * length) div period")).drop("best"))
