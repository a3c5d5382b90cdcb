"""Helpers for operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in pieces of about this many bytes, so that a task's memory does not grow with
# the batch size of the session.
CHUNK_BYTES = 4 << 20


def chunks(batches: Iterator[pa.RecordBatch], text_col: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        length = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(length, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words(NamedTuple):
    """The words of a column of texts: their codes in order, and each distinct word once."""

    codes: np.ndarray  # into distinct
    distinct: list[str]
    bounds: np.ndarray  # text i has the words bounds[i] to bounds[i + 1]


def words_of(texts: pa.Array) -> Words:
    """Words are runs of characters other than space and the control characters 9 to 13. NULL has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words, ends = lists.flatten(), pc.cumulative_sum(pc.list_value_length(lists).cast(pa.int64())).to_numpy(zero_copy_only=False)
    # Blanks at either end of a text leave an empty string there.
    filled = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.concatenate([[0], np.cumsum(filled)])[ends]]).astype(np.int64)
    coded = words.filter(pa.array(filled)).dictionary_encode()
    # Much faster than to_pylist() for strings.
    distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return Words(coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), distinct, bounds)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each pair of neighbouring bounds; 0 where they are equal."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), dtype=np.float64), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_hashes(words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash for each word, the same in every task; with ``lower``, A to Z count as a to z."""
    from xxhash import xxh3_64_intdigest

    # bytes.lower() changes A to Z only.
    spelled = (w.encode().lower() for w in words.distinct) if lower else words.distinct
    distinct = np.fromiter(map(xxh3_64_intdigest, spelled), dtype=np.uint64, count=len(words.distinct))
    return distinct[words.codes]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can be used as a hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(28))


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` values in a row, one for each start."""
    out = np.zeros(max(len(values) - length + 1, 0), dtype=np.uint64)
    for k in range(length if len(out) else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + values[k:k + len(out)]
    return mix(out)


def groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key as one table, for batches in which equal keys stand side by side."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waiting and len(keys) and waiting[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for start, stop in zip([0, *cuts], [*cuts, len(keys)]):
            waiting.append(batch.slice(start, stop - start))
            if stop < len(keys):
                yield pa.Table.from_batches(waiting)
                waiting = []
    if waiting:
        yield pa.Table.from_batches(waiting)
