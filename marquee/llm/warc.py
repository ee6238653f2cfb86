"""WARC archives written and read as chunked records.

Large payloads are cut into chunks, which the format stores as *continuation*
records with segment numbers, so no task holds more than a chunk of a record
besides its input row. Every record is a gzip member of its own, as usual for
``.warc.gz`` files. Spark's text writer puts an empty member between them;
unpackers skip it, and for Spark's text reader it is the line separator that
lets tasks start anywhere in a file.

When archives are read back, digests run on from chunk to chunk.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import scratch_path, ship_package

CHUNK_BYTES = 1 << 20
#: A gzip member without content.
SEPARATOR = b"\x1f\x8b\x08\0\0\0\0\0\0\xff\x03\0" + bytes(8)
_SEPARATED = {"lineSep": SEPARATOR.decode("latin-1"), "encoding": "ISO-8859-1"}
_CHUNKS = (
    "page_id long, record_type string, refers_to long, record string, chunk int, last boolean, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _sha1(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def _member(fields: dict, block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _write_records(date: str, chunk_bytes: int):
    def name(page_id, digest: str) -> str:
        return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{page_id}:{digest}')}>"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                row += 1
                page_id, refers_to = page_id.as_py(), refers_to.as_py()
                payload = memoryview(html.as_buffer()) if html.is_valid and len(html.as_py()) else memoryview(b"")
                digest = _sha1(hashlib.sha1(payload))
                http = (
                    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                    f"Content-Length: {len(payload)}\r\n\r\n"
                ).encode()
                shared = {
                    "WARC-Date": date, "X-Page-Id": page_id, "X-Writer-Row": f"{task}-{row}",
                    "WARC-Target-URI": re.sub(r"\s", "%20", url.as_py()) if url.is_valid else None,
                }
                record = name(page_id, digest)
                first = {"WARC-Record-ID": record, **shared, "WARC-Payload-Digest": f"sha1:{digest}",
                         "Content-Type": "application/http; msgtype=response"}
                if refers_to is not None:
                    out = [_member({"WARC-Type": "revisit", **first,
                                    "WARC-Refers-To": name(refers_to, digest), "X-Refers-To-Page": refers_to,
                                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"},
                                   http)]
                elif len(payload) <= chunk_bytes:
                    out = [_member({"WARC-Type": "response", **first}, http + payload)]
                else:
                    out = _segments(record, shared, first, http, payload, chunk_bytes)
                for member in out:
                    yield pa.RecordBatch.from_arrays([pa.array([member], pa.binary())], ["record"])

    return write


def _segments(record: str, shared: dict, first: dict, http: bytes, payload: memoryview, size: int) -> Iterator[bytes]:
    yield _member({"WARC-Type": "response", **first, "WARC-Segment-Number": 1}, http + payload[:size])
    for number, at in enumerate(range(size, len(payload), size), 2):
        last = at + size >= len(payload)
        yield _member({
            "WARC-Type": "continuation", "WARC-Record-ID": f"{record[:-1]}#{number}>", **shared,
            "WARC-Segment-Number": number, "WARC-Segment-Origin-ID": record,
            "WARC-Segment-Total-Length": len(http) + len(payload) if last else None,
        }, bytes(payload[at:at + size]))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is stored in full and the others refer to it. A null
    page is an empty payload. Rows with null ids refer to a stored page if
    there is one, and are stored in full otherwise.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"))
    pages = pages.withColumns({"key": F.sha1("html"), "size": F.octet_length("html")})
    # who refers to whom is settled on digests; payloads then move by page
    names = pages.select("page_id", "key", "size")
    stored = names.groupBy("key", "size").agg(F.max("page_id").alias("stored_id"))
    revisits = names.where(F.col("size") >= min_revisit_bytes).join(stored, ["key", "size"]).where(
        "stored_id is not null and not (page_id <=> stored_id)"
    ).select(F.col("page_id").alias("r_id"), F.col("key").alias("r_key"), "stored_id").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages.join(revisits, F.col("page_id").eqNullSafe(F.col("r_id")) & (F.col("key") == F.col("r_key")), "left").select(
        "page_id", "url", F.col("html").cast("binary").alias("html"), "stored_id"
    ).mapInArrow(_write_records(date, chunk_bytes), "record binary").select(
        F.col("record").cast("string")
    ).write.options(**_SEPARATED).text(path)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = lambda value: None if value is None else int(value)
    schema = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("record", pa.string()),
        ("chunk", pa.int32()), ("last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ])
    for batch in batches:
        for value in batch.column(0):
            data = gzip.decompress(value.as_py())
            if not data:
                continue
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            block = rest[:int(fields["Content-Length"])]
            if len(block) != int(fields["Content-Length"]):
                raise ValueError(f"record {fields.get('WARC-Record-ID')} is cut short")
            kind, size = fields["WARC-Type"], None
            if kind != "continuation":
                http, _, block = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
            yield pa.RecordBatch.from_pylist([{
                "page_id": whole(fields.get("X-Page-Id")), "record_type": kind,
                "refers_to": whole(fields.get("X-Refers-To-Page")), "record": fields["X-Writer-Row"],
                "chunk": int(fields.get("WARC-Segment-Number", 1)),
                "last": "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields,
                "payload_bytes": size, "payload_digest": fields.get("WARC-Payload-Digest", "")[5:] or None,
                "payload": block,
            }], schema=schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The archives' records as chunk rows.

    ``record`` names a record and ``chunk`` numbers its pieces from 1;
    ``payload_bytes`` and ``payload_digest`` are what the record's head says.
    Revisits have one chunk without payload. A damaged record stops the job.
    """
    ship_package(spark)
    return spark.read.options(**_SEPARATED).text(path).select(F.col("value").cast("binary")).mapInArrow(_parse, _CHUNKS)


def _settle_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the payload of records with one chunk by its size and digest."""
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            if row["chunk"] == 1 and row["last"] and row["record_type"] == "response":
                row["payload_bytes"] = len(row["payload"])
                row["payload_digest"] = _sha1(hashlib.sha1(row["payload"]))
                row["payload"] = None
        yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)


def _run_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest records whose chunks arrive in order, one chunk at a time."""
    first, size, running = None, 0, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["chunk"] == 1:
                first, size, running = row, 0, hashlib.sha1()
            if first is None or first["record"] != row["record"]:
                raise ValueError(f"record {row['record']} has no first chunk")
            if row["payload"]:
                size += len(row["payload"])
                running.update(row["payload"])
            if row["last"]:
                if size:
                    first["payload_bytes"], first["payload_digest"] = size, _sha1(running)
                done.append({**first, "payload": None})
        yield pa.RecordBatch.from_pylist(done, schema=batch.schema)


def payload_digests(chunks: DataFrame) -> DataFrame:
    """One row per record: size and digest of its full payload, its type, and
    the page a revisit refers to. Only records of several chunks have their
    payload moved, and they are digested as their chunks stream by."""
    return (
        chunks.mapInArrow(_settle_short, _CHUNKS)
        .repartition("record").sortWithinPartitions("record", "chunk")
        .mapInArrow(_run_digests, _CHUNKS)
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives on shared storage and digest them."""
    path = scratch_path(spark, "warc")
    write_archives(pages, path)
    return payload_digests(read_archives(spark, path))
