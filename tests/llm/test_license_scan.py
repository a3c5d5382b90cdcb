import re

from nightjar.llm import license_scan
from nightjar.llm.license_signatures import signatures
from tests.llm.rows import documents, given


def base(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in license_scan.BASE_PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))


def test_base_phrases(spark):
    odd = documents(spark, [None, "", "..", "CC-BY cc by, cc by", "All rights\nreserved", "xcc by", "cc byy", "all all rights reserved",
                            " cc by", "GENERAL public LICENSE 3 cc by 4.0", "cc by " * 3000])
    for docs in (odd, given(spark), given(spark, "odd")):
        rows = license_scan.scan_licenses(docs, keep=("doc_id", "text")).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(r.text), r.text
            assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_detections_inside_others_are_dropped(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0": "apache",
        "under the terms of the GNU Lesser General Public License": "gpl,lgpl",
        "SPDX-License-Identifier: MIT": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "the MIT License and the Mozilla Public License 2.0": "mit,mpl",
        "released under the CC BY-SA 4.0": "cc-by,cc-by-sa",
        "submit the form to the committee": "",
    }
    rows = license_scan.scan_licenses(documents(spark, list(texts)), keep=("text",)).collect()
    assert {r.text: r.labels for r in rows} == texts


def wordings(parsed):
    """Texts that take every branch and every optional part of a parsed pattern."""
    texts = {""}
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                part = {chr(value)}
            case "SUBPATTERN":
                part = wordings(value[3])
            case "BRANCH":
                part = set().union(*map(wordings, value[1]))
            case "MAX_REPEAT" | "MIN_REPEAT":
                part = wordings(value[2]) | ({""} if value[0] == 0 else set())
            case _:
                part = {"1"}
        texts = {a + b for a in texts for b in part}
    return texts


def test_every_wording_of_a_signature_contains_its_keyword():
    for signature in signatures():
        missed = [t for t in wordings(re._parser.parse(signature.pattern)) if signature.keyword not in t.split(" ")]
        assert not missed, (signature.keyword, missed[0])


def test_keywords_let_every_wording_through(spark):
    texts = {
        "licensed under the FreeBSD License": "bsd",
        "released under the 2-clause FreeBSD license": "bsd",
        "Altered source versions must be plainly marked as such": "zlib",
        "The software is provided as is, without warranty of any kind": "mit",
    }
    rows = license_scan.scan_licenses(documents(spark, list(texts)), keep=("text",)).collect()
    assert {r.text: r.labels for r in rows} == texts
