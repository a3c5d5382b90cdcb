import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from nightjar.llm import packing
from tests.llm.rows import documents, given

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(docs, size=4096):
    tokenizer = Tokenizer.from_file(FILE)
    want = sorted(((r.doc_id, np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], dtype="<u4"))
                   for r in docs.collect()), key=lambda x: str((x[0], x[1].tolist())))
    rows = packing.pack_documents(docs, FILE, size=size).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    padding = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at and length > 0
            at += length
        assert at <= size
        padding += 0 if at & (at - 1) == 0 else size - at
    return want, rows, padding


def test_every_token_is_in_one_piece(spark):
    odd = ["  <|endoftext|> a\x1cb ﬁ don't İstanbul x é ΟΔΟΣ ٣٤ 😀😀 \n\n", "", None, "中文 字 abc", "x" * 9000, "Yes. No! " * 3000,
           "<|ENDOFTEXT|>. <|endoftext|>, ΟΔΟΣ. don't. DON'T!? 3.14, x²; a.b.c... (Word), İ: e\u0301. ... .5 \u0301. Ǆ; \u0958.",
           "Éa ÀÖÞ ßü.### thin$$$ Ÿ ÿ ñ×2 ÷a ªº µm a#b *x* AT&T 100% don&t e\u0301a."]
    for docs in (given(spark).repartition(3), documents(spark, odd)):
        want, rows, padding = check(docs)
        pieces = {}
        for r in rows:
            pieces.setdefault(r.doc_id, []).append(r)
        assert len(pieces) == len(want)
        for doc_id, ids in want:
            at = 0
            for r in sorted(pieces[doc_id], key=lambda r: r.start):
                assert r.start == at and r.doc_tokens == len(ids)
                assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
                at += r.length
            assert at == len(ids)
        assert padding <= 0.02 * sum(len(ids) for _, ids in want)


def test_missing_and_repeated_ids(spark):
    want, rows, _ = check(documents(spark, ["a b", "a b", "c", None], ids=[1, 1, None, None]))
    assert sum(r.length for r in rows) == sum(len(ids) for _, ids in want)
    assert packing.pack_documents(documents(spark, ["a"]).where("false"), FILE).count() == 0


def cost(cuts, costs, ends, size):
    total, begin = 0, 0
    for j in ends:
        length = cuts[j] - begin
        total += costs[j] + packing.WINDOW_COST + (0 if length & (length - 1) == 0 else size - length)
        begin = cuts[j]
    return total


def test_cuts_are_the_cheapest():
    rng = random.Random(2)
    for _ in range(60):
        size = rng.choice([16, 64])
        steps = [rng.randrange(1, size // 2) for _ in range(rng.randrange(1, 40))]
        cuts, costs = np.cumsum([0, *steps]), np.array([0] + [rng.choice([0, 4, 24]) for _ in steps])
        best = [0.0] + [float("inf")] * len(steps)
        for j in range(1, len(cuts)):
            for i in range(j):
                n = int(cuts[j] - cuts[i])
                if n <= size:
                    best[j] = min(best[j], best[i] + costs[j] + packing.WINDOW_COST + (0 if n & (n - 1) == 0 else size - n))
        assert cost(cuts, costs, packing.best_cuts(cuts, costs, size, True), size) == best[-1]


def test_a_worker_remembers_each_word_once():
    with open(FILE, encoding="utf-8") as file:
        encoder = packing._Encoder(file.read(), 2)
    # Words made up for the test.
    words = ["".join(random.Random(i).choices("abcdefghij", k=9)) for i in range(3000)]
    encoder.encode(pa.array([1]), pa.array([" ".join(words)]))
    remembered = sum(len(v) for v in vars(encoder).values() if isinstance(v, dict) and v is not encoder.pieces)
    assert remembered <= len(set(words)) + 1
