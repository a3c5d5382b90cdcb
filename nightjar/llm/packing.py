"""Packing documents into training sequences by dynamic programming, in document order.

The tokens of a partition's documents form one stream. Cuts are allowed at the ends of documents and
sentences, and in stretches without either at the ends of words. Among all ways to cut the stream
into windows of at most ``size`` tokens, the one with the least padding plus truncation penalties is
chosen. The best earlier cut for a window is the minimum over a sliding range, kept in a monotone
queue, so the work is linear in the number of cuts. A window whose length is a power of two needs no
padding; those transitions are looked up directly.

No row is shuffled: each partition packs its own stream, and only its last windows can be short.

Documents are tokenized by their blank-separated parts, which gives the ids of the whole text because this
kind of tokenizer never joins characters across a blank, nor a letter and the punctuation after it. Each
distinct part is tokenized once and remembered by the worker process for its next texts and tasks. Words of Latin
letters only are a single piece to the tokenizer's model, so they go straight to it; a tokenizer that
treats a sample of letters otherwise gets all parts as text.

Defined cases: a NULL or empty text is only its end token. NULL ids and repeated rows are packed like
other documents. Long documents continue in the next windows.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections import deque
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from types import ModuleType
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from nightjar.llm.batches import chunks, words_of

SIZE = 4096
END_ID = 2
# Penalties in tokens of padding: for a window, and for cutting inside a document.
WINDOW_COST = 32
SENTENCE_COST = 4
WORD_COST = 24
# Longest stretch without a cut.
STRETCH = 256
# Parts of words that a worker process remembers, and the bytes of text that it tokenizes at a time: many distinct
# words occur once only, and both times the number of workers is what an executor needs.
REMEMBERED = 300_000
ENCODED_BYTES = 1 << 20
PUNCTUATION = ".,!?;:"
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Latin letters, then signs that the tokenizer keeps apart from them.
PLAIN_WORD = re.compile(f"([{LETTERS}]+)([.,!?;:#$%&*]*)")
PLAIN_LETTERS = re.compile(f"[{LETTERS}]+")
# Words that are tokenized in one call.
JOINED = 500


def best_cuts(cuts: np.ndarray, costs: np.ndarray, size: int, whole: bool) -> list[int]:
    """Positions in ``cuts`` (ascending, from 0) that end the windows of the cheapest packing.

    With ``whole`` the last window ends at the last cut; otherwise the packing may stop anywhere in
    the last ``size`` tokens, and the rest waits for what follows.
    """
    n = len(cuts)
    exact: list[list[int]] = [[] for _ in range(n)]
    for k in range(size.bit_length()):
        if 1 << k <= size:
            at = np.searchsorted(cuts, cuts - (1 << k))
            met = np.flatnonzero((cuts[np.minimum(at, n - 1)] == cuts - (1 << k)) & (cuts >= 1 << k))
            for j, i in zip(met.tolist(), at[met].tolist()):
                exact[j].append(i)
    at, price = cuts.tolist(), costs.tolist()
    best, back = [0.0] * n, [0] * n
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, n):
        here = at[j]
        while at[queue[0][1]] < here - size:
            queue.popleft()
        total, i = queue[0]
        total += size - here
        for e in exact[j]:
            if best[e] < total:
                total, i = best[e], e
        total += price[j] + WINDOW_COST
        best[j], back[j] = total, i
        key = total + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    j = n - 1
    if not whole:
        first = int(np.searchsorted(cuts, cuts[-1] - size))
        # What is left over still needs a window: count its tokens as used, not as padding.
        j = min(range(max(first, 0), n), key=lambda i: best[i] - (at[i] / size) * WINDOW_COST)
    chosen = []
    while j > 0:
        chosen.append(j)
        j = back[j]
    return chosen[::-1]


class _Stream(NamedTuple):
    """Tokens waiting to be packed, and the documents they belong to."""

    ids: np.ndarray
    starts: np.ndarray  # where each document begins in ids; negative if its head is packed already
    totals: np.ndarray  # tokens of each whole document
    keys: pa.Array
    cuts: np.ndarray
    costs: np.ndarray


def _split_word(word: str) -> tuple[str, str]:
    """A word without the punctuation at its end, and that punctuation.

    Latin letters are lower-cased, as the tokenizer does too; for others that is left to it.
    """
    if plain := PLAIN_WORD.fullmatch(word):
        return plain[1].lower(), plain[2]
    stem = word.rstrip(PUNCTUATION)
    # The letter before it may itself turn into a letter and a sign.
    if not stem or not normalize("NFC", stem[-1]).lower()[-1].isalnum():
        return word, ""
    return stem, word[len(stem):]


def _encoder(tokenizer: str, end_id: int) -> _Encoder:
    """The encoder of this worker process with the words that its earlier tasks learned.

    Tasks bring their own copy of this module, so what is to outlast them is kept in a module beside it.
    """
    memory = sys.modules.setdefault("nightjar_packing_memory", ModuleType("nightjar_packing_memory"))
    if getattr(memory, "key", None) != (tokenizer, end_id):
        memory.key, memory.encoder = (tokenizer, end_id), _Encoder(tokenizer, end_id)
    return memory.encoder


class _Encoder:
    def __init__(self, tokenizer: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer, self.end_id = Tokenizer.from_str(tokenizer), end_id
        self.model = self.tokenizer.model
        self.pieces = self._letter_pieces()
        self.forget_parts()

    def _letter_pieces(self) -> dict[int, str] | None:
        """What the tokenizer's model sees for each lower-case Latin letter; None if it does not see single words."""
        letters = [c for c in map(chr, range(256)) if PLAIN_LETTERS.fullmatch(c) and c == c.lower()]
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str if self.tokenizer.pre_tokenizer else lambda text: []
        pieces = {ord(c): "".join(piece for piece, _ in split(c)) for c in letters}
        # All letters in one word, and in pairs.
        sample = ["".join(letters), *map("".join, zip(letters, letters[1:]))]
        straight = [t.id for word in sample for t in self.model.tokenize(word.translate(pieces))]
        return pieces if self.tokenizer.encode(" ".join(sample), add_special_tokens=False).ids == straight else None

    def forget_parts(self) -> None:
        self.parts: dict[str, int] = {"": 0}
        self.part_ids, self.part_first, self.part_count = np.zeros(0, dtype=np.uint32), np.array([0]), np.array([0])

    def words(self, distinct: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ids of the end token and of these words, one after the other; where each begins, its length, and whether it ends a sentence."""
        split = [_split_word(w) for w in distinct]
        if unseen := [p for p in dict.fromkeys(chain.from_iterable(split)) if p not in self.parts]:
            self.tokenize(unseen)
        at = np.fromiter(map(self.parts.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=2 * len(distinct))
        length = self.part_count[at]
        flat = self.part_ids[np.arange(length.sum()) + np.repeat(self.part_first[at] - np.cumsum(length) + length, length)]
        count = np.append(1, length[::2] + length[1::2])
        closes = np.array([False, *(w.endswith((".", "!", "?")) for w in distinct)])
        return np.append(np.uint32(self.end_id), flat), np.cumsum(count) - count, count, closes

    def tokenize(self, parts: list[str]) -> None:
        """Find and remember the ids of new parts."""
        plain = [p for p in parts if PLAIN_LETTERS.fullmatch(p)] if self.pieces else []
        if plain:
            found = [[t.id for t in self.model.tokenize(p if p.isascii() else p.translate(self.pieces))] for p in plain]
            self.remember(plain, np.fromiter(chain.from_iterable(found), dtype=np.uint32), np.fromiter(map(len, found), dtype=np.int64))
        others = [p for p in parts if p not in self.parts]
        if others:
            self.remember(others, *self.tokenize_text(others))

    def tokenize_text(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize many parts in one text; a token belongs to the part in which it begins."""
        ids, owner = [], []
        for i in range(0, len(parts), JOINED):
            some = parts[i:i + JOINED]
            found = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begins = np.cumsum([0] + [len(w) + 1 for w in some[:-1]])
            at = np.fromiter((a for a, _ in found.offsets), dtype=np.int64, count=len(found))
            ids.append(np.array(found.ids, dtype=np.uint32))
            owner.append(np.searchsorted(begins, at, side="right") - 1 + i)
        return np.concatenate(ids), np.bincount(np.concatenate(owner), minlength=len(parts))

    def remember(self, parts: list[str], ids: np.ndarray, count: np.ndarray) -> None:
        self.parts.update(zip(parts, range(len(self.part_first), len(self.part_first) + len(parts))))
        self.part_first = np.append(self.part_first, len(self.part_ids) + np.cumsum(count) - count)
        self.part_count = np.append(self.part_count, count)
        self.part_ids = np.append(self.part_ids, ids)

    def encode(self, keys: pa.Array, texts: pa.Array) -> _Stream:
        if len(self.parts) > REMEMBERED:
            self.forget_parts()
        words = words_of(texts)
        flat, first, length, closes = self.words(words.distinct)
        bounds = words.bounds
        # The end token, entry 0, follows the words of each text.
        at = np.insert(words.codes + 1, bounds[1:], 0)
        count = length[at]
        ends = np.cumsum(count)
        ids = flat[np.arange(ends[-1]) + np.repeat(first[at] - ends + count, count)]
        last = bounds[1:] + np.arange(len(texts))
        totals = np.diff(ends[last], prepend=0)
        cost = np.where(closes[at], SENTENCE_COST, WORD_COST)
        cost[last] = 0
        # Word ends serve only where a stretch has no better cut.
        good = cost < WORD_COST
        previous = np.concatenate([[0], np.maximum.accumulate(np.where(good, ends, 0))[:-1]])
        keep = good | ((ends - previous) // STRETCH > (ends - count - previous) // STRETCH)
        return _Stream(ids, ends[last] - totals, totals, keys, ends[keep], cost[keep])


def _join(a: _Stream | None, b: _Stream) -> _Stream:
    if a is None:
        return b
    n = len(a.ids)
    return _Stream(np.append(a.ids, b.ids), np.append(a.starts, b.starts + n), np.append(a.totals, b.totals),
                   pa.concat_arrays([a.keys, b.keys]), np.append(a.cuts, b.cuts + n), np.append(a.costs, b.costs))


def _split_last(ends: np.ndarray, size: int) -> np.ndarray:
    """Cut the last window into lengths that are powers of two where that costs less than its padding."""
    begin = int(ends[-2]) if len(ends) > 1 else 0
    length = int(ends[-1]) - begin
    parts = [1 << k for k in range(length.bit_length() - 1, -1, -1) if length >> k & 1]
    if size - length <= (len(parts) - 1) * (WORD_COST + WINDOW_COST):
        return ends
    return np.append(ends[:-1], begin + np.cumsum(parts))


def _pack(s: _Stream, size: int, first_sequence: int, whole: bool) -> tuple[pa.RecordBatch | None, _Stream | None, int]:
    """Pieces of the finished windows, what is left of the stream, and the next sequence number."""
    cuts, costs = s.cuts, s.costs
    # A word can be longer than a window: cut it where it must be.
    longest = np.diff(cuts, prepend=0).max()
    extra = np.arange(size, len(s.ids), size) if longest > size else np.array([], dtype=np.int64)
    extra = np.setdiff1d(extra[extra > 0], cuts)
    cuts, costs = np.append(cuts, extra), np.append(costs, np.full(len(extra), WORD_COST))
    order = np.argsort(cuts, kind="stable")
    cuts, costs = np.append(0, cuts[order]), np.append(0, costs[order])
    ends = cuts[best_cuts(cuts, costs, size, whole)]
    if not len(ends):
        return None, s, first_sequence
    if whole:
        ends = _split_last(ends, size)
    done = int(ends[-1])
    begins = np.append(0, ends[:-1])
    n = int(np.searchsorted(s.starts, done))
    at = np.union1d(np.maximum(s.starts[:n], 0), begins)
    stop = np.append(at[1:], done)
    doc, window = np.searchsorted(s.starts[:n], at, side="right") - 1, np.searchsorted(begins, at, side="right") - 1
    data = memoryview(s.ids.astype("<u4", copy=False)).cast("B")
    out = pa.RecordBatch.from_arrays([
        s.keys.take(pa.array(doc)), pa.array(at - s.starts[doc]), pa.array(stop - at),
        pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(at.tolist(), stop.tolist())], type=pa.int64()),
        pa.array(s.totals[doc]), pa.array(first_sequence + window), pa.array(at - begins[window])],
        names=["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    if done == len(s.ids):
        return out, None, first_sequence + len(ends)
    left = int(np.searchsorted(s.starts, done, side="right")) - 1
    later = s.cuts > done
    return out, _Stream(s.ids[done:], s.starts[left:] - done, s.totals[left:], s.keys.slice(left), s.cuts[later] - done,
                        s.costs[later]), first_sequence + len(ends)


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = SIZE,
                   end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``<id>, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    ``start`` counts the document's tokens before the piece, ``offset`` the sequence's. Sequence
    numbers are unique: the upper bits are the partition.
    """
    tokenizer = Path(tokenizer_file).read_text(encoding="utf-8")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting = _encoder(tokenizer, end_id), None
        sequence = TaskContext.get().partitionId() << 40
        for batch in chunks(batches, "text"):
            for part in chunks(iter([batch]), "text", ENCODED_BYTES):
                waiting = _join(waiting, encoder.encode(part.column("key"), part.column("text")))
            out, waiting, sequence = _pack(waiting, size, sequence, False)
            if out is not None:
                yield out
        if waiting is not None:
            yield _pack(waiting, size, sequence, True)[0]

    key = docs.select(id_col).schema[0].dataType.simpleString()
    packed = docs.selectExpr(f"`{id_col}` as key", f"`{text_col}` as text").mapInArrow(
        pack, f"key {key}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return packed.withColumnRenamed("key", id_col)
