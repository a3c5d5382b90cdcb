"""WARC archives compressed with a Zstandard dictionary, written and read in parallel.

Every partition writes one ``.warc.zst`` file. A dictionary is trained on the file's first records (at
most ``SAMPLE_BYTES``) and stored in a leading skippable frame, as readers of such archives expect.
Each record is a frame of its own, so any record can be read without the others; the dictionary
gives back most of what compressing small records separately costs.

Pages with equal payloads are stored once: the page with the largest id is the response, the others
are revisit records that refer to it and hold only the HTTP header.

Executors may be lost: every attempt writes a new file, and the manifest lists the files of the
attempts that succeeded. A manifest is written beside the archives; readers follow it.

Defined cases: a NULL payload is empty. A NULL url is archived as an empty target. Rows that repeat
both id and payload are archived as often as they occur, all with the same type. A page whose id is
NULL loses to any other; a group with only NULL ids is all responses.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar.llm.exact_dedup import mark_copies

SKIPPABLE = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 2 << 20
READ_BYTES = 64 << 10
LEVEL = 3
RECORDS_PER_BATCH = 256


def _record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + html if refers_to is None else http
    name = lambda i: "<urn:page:" + ("" if i is None else str(i)) + ">"
    # A line break in a url would end the header early.
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}",
             f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {name(refers_to)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> bytes:
    """A dictionary trained on these records, empty if they are too few or too alike to train one."""
    import zstandard

    samples, size = [], 0
    for r in records:
        samples.append(r[:SAMPLE_BYTES - size])
        size += len(samples[-1])
        if size >= SAMPLE_BYTES:
            break
    for share in (8, 32):
        try:
            return zstandard.train_dictionary(min(DICTIONARY_BYTES, size // share), samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            continue
    return b""


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", payload_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write the pages as archives into ``folder`` and return the manifest: ``path, records, bytes``.

    ``date`` is the capture time. Payloads under ``least_bytes`` bytes are always stored whole.
    """
    marked = mark_copies(pages, id_col, payload_col)
    revisit = (F.col("bytes") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("keep_id"))
    rows = marked.select(
        F.col("id").cast("long").alias("id"), F.col(f"row.`{url_col}`").alias("url"),
        F.coalesce(F.col(f"row.`{payload_col}`"), F.lit("")).cast("binary").alias("html"),
        F.when(revisit, F.col("keep_id").cast("long")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        from pyarrow import fs

        records = (_record(i.as_py(), u.as_py(), h.as_py(), r.as_py(), date) for b in batches for i, u, h, r in zip(*b.columns))
        first, size = [], 0
        for record in records:
            first.append(record)
            size += len(record)
            if size >= SAMPLE_BYTES:
                break
        if not first:
            return
        task = TaskContext.get()
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        name = f"part-{task.partitionId():05d}-{task.taskAttemptId()}.warc.zst"
        dictionary, count = _dictionary(first), 0
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=True)
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:
            if dictionary:
                out.write(struct.pack("<II", SKIPPABLE, len(dictionary)) + dictionary)
            for part in (first, records):
                for record in part:
                    out.write(packer.compress(record))
                    count += 1
            written = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [f"{folder.rstrip('/')}/{name}"], "records": [count], "bytes": [written]})

    rows.mapInArrow(write, "path string, records long, bytes long").write.parquet(f"{folder.rstrip('/')}/manifest")
    return pages.sparkSession.read.parquet(f"{folder.rstrip('/')}/manifest")


def _records_of(source) -> Iterator[bytes]:
    """The records of one open archive. Frames are read one at a time."""
    import zstandard

    data = source.read(READ_BYTES)
    dictionary = None
    if len(data) >= 8 and struct.unpack("<I", data[:4])[0] == SKIPPABLE:
        size = struct.unpack("<I", data[4:8])[0]
        while len(data) < 8 + size:
            data += source.read(READ_BYTES)
        dictionary, data = zstandard.ZstdCompressionDict(data[8:8 + size]), data[8 + size:]
    unpacker = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data or (data := source.read(READ_BYTES)):
        frame, parts = unpacker.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            if not (data := source.read(READ_BYTES)):
                raise EOFError("the archive ends inside a record")
        data = frame.unused_data
        yield b"".join(parts)


def _parse(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:"):-1]) else None
    kind, digest = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response":
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
        size, text = len(payload), payload.decode()
    else:
        size, text = int(http.rpartition(b"Content-Length: ")[2]), None
    return number("WARC-Record-ID"), fields["WARC-Target-URI"], size, digest, kind, number("WARC-Refers-To"), text


def read_archives(spark: SparkSession, manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """All records: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``.

    Payloads are checked against their digests; those of revisits are NULL, as all are without ``payloads``.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        for path in (p.as_py() for b in batches for p in b.column(0)):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_stream(name, compression=None) as source:
                found = map(_parse, _records_of(source))
                while rows := list(islice(found, RECORDS_PER_BATCH)):
                    columns = list(zip(*rows))
                    if not payloads:
                        columns[-1] = [None] * len(rows)
                    yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    # The list of archives is short, and adaptive execution would read them all in one task without a given number.
    spread = manifest.select("path").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "path")
    return spread.mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string")
