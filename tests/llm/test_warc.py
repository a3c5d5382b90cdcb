import base64
import hashlib
import os
import struct

import pytest

from nightjar.llm import warc


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip(spark, scratch):
    # Made-up pages, among them header look-alikes inside a payload.
    rows = [(i, f"http://a.example/{i}", f"<html>page {i % 40} WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n" + "text é " * (i % 40)) for i in range(300)]
    rows += [(400, None, None), (401, "x\r\ny", ""), (402, "http://b.example", "only once"), (403, "long", "z" * 3_000_000)]
    manifest = warc.write_archives(pages(spark, rows).repartition(4), scratch + "/out")
    assert sum(r.records for r in manifest.collect()) == len(rows)
    best = {}
    for i, _, html in rows:
        best[html or ""] = max(best.get(html or "", -1), i)
    got = {r.page_id: r for r in warc.read_archives(spark, manifest).collect()}
    assert len(got) == len(rows)
    for i, url, html in rows:
        r, payload = got[i], html or ""
        assert r.payload_bytes == len(payload.encode())
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload.encode()).digest()).decode()
        first = best[payload] == i
        assert (r.record_type, r.refers_to) == (("response", None) if first else ("revisit", best[payload]))
        assert r.payload == (payload if first else None)


def test_archives_carry_their_dictionary(spark, scratch):
    rows = [(i, f"http://a.example/{i}", f"<html><body class='page'>entry number {i} of {i * 7919 % 1000}</body></html>") for i in range(2000)]
    manifest = warc.write_archives(pages(spark, rows).coalesce(1), scratch + "/out").collect()
    with open(manifest[0].path, "rb") as f:
        assert struct.unpack("<I", f.read(4))[0] == warc.SKIPPABLE
    assert manifest[0].bytes == os.path.getsize(manifest[0].path) < 2000 * 150


def test_odd_tables(spark, scratch):
    empty = warc.write_archives(pages(spark, []), scratch + "/none")
    assert warc.read_archives(spark, empty).count() == 0
    rows = [(None, "u", "a"), (None, "u", "a"), (1, "u", "b"), (1, "u", "b"), (None, "u", "b")]
    manifest = warc.write_archives(pages(spark, rows), scratch + "/odd")
    got = sorted(((r.page_id, r.record_type, r.refers_to) for r in warc.read_archives(spark, manifest).collect()), key=str)
    assert got == [(1, "response", None), (1, "response", None), (None, "response", None), (None, "response", None), (None, "revisit", 1)]


def test_a_damaged_payload_is_noticed():
    record = warc._record(1, "u", b"payload", None, "2020-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        warc._parse(record.replace(b"payload", b"pAyload"))


def test_archives_are_read_side_by_side(spark, scratch):
    from pyspark.sql import functions as F

    rows = [(i, "u", f"page {i}") for i in range(400)]
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, False)
    try:
        manifest = warc.write_archives(pages(spark, rows), scratch + "/out")
    finally:
        spark.conf.unset(merging)
    assert manifest.count() > 1
    assert warc.read_archives(spark, manifest).select(F.spark_partition_id()).distinct().count() > 1
