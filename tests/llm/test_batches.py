import re

import pyarrow as pa

from nightjar.llm.batches import chunks, groups, words_of


def test_words_of_slices():
    texts = [f"Wort{i % 7} é\t ü{i}\n" * (i % 5) if i % 6 else None for i in range(400)] + ["", " ", "\x1c a\x85b \x0b c"]
    for kind in (pa.string(), pa.large_string()):
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, kind)], names=["id", "text"])
        seen = 0
        for part in chunks([batch.slice(3)], "text", size=97):
            words = words_of(part.column("text"))
            for row, text in enumerate(part.column("text").to_pylist()):
                got = [words.distinct[c] for c in words.codes[words.bounds[row]:words.bounds[row + 1]]]
                assert got == re.findall(r"[^\x20\x09-\x0D]+", text or "")
                seen += 1
        assert seen == len(texts) - 3


def test_groups_join_rows_across_batches():
    keys = [1, 1, 2, 2, 2, 3, 4, 4, 5]
    for size in (1, 2, 4, 9):
        batches = [pa.RecordBatch.from_arrays([pa.array(keys[i:i + size])], names=["k"]) for i in range(0, 9, size)]
        assert [t.column("k").to_pylist() for t in groups(batches, "k")] == [[1, 1], [2, 2, 2], [3], [4, 4], [5]]
