"""Web archives as tables of payload chunks.

Archives hold one gzip member per record. Reading streams each payload as rows
of a record identifier and a chunk number; every row carries the payload's
length and SHA-1 so far, so no task holds a whole record and the last row of a
record describes its full payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.llm.storage import one_task_each, open_new, shared_folder, stored, task_file

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_SCHEMA = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "chunk_no long, chunk binary, payload_bytes long, payload_digest string, is_last boolean"
)


def plan_revisits(records: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` to rows of ``record_key`` and ``payload``.

    Of equal payloads of at least ``least_bytes``, the row with the largest key
    is the response and the others revisit it; rows that repeat the largest key
    are responses too, as are equal payloads that have no key at all. A null
    payload counts as empty.
    """
    sized = records.withColumns({"payload": F.coalesce("payload", F.lit(b""))}).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")}
    )
    repeated = stored(
        sized.filter(F.col("payload_bytes") >= least_bytes)
        .groupBy(F.col("payload_digest").alias("_digest"))
        .agg(F.max("record_key").alias("_response"), F.count("*").alias("_copies"))
        .filter("_copies > 1"),
        "repeated-payloads",
    )
    revisits = F.col("_response").isNotNull() & ~F.col("record_key").eqNullSafe(F.col("_response"))
    return (
        sized.join(repeated, F.col("payload_digest") == F.col("_digest"), "left")
        .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
        .withColumn("refers_to", F.when(revisits, F.col("_response")))
        .drop("_digest", "_response", "_copies")
    )


def _head(kind: str, record_id: str, refers_to, uri, digest: str, size: int, length: int, date: str) -> bytes:
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri and uri.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": SAME_PAYLOAD if kind == "revisit" else None,
        "WARC-Refers-To": f"<{refers_to}>" if refers_to is not None else None,
        "Full-Payload-Length": size if kind == "revisit" else None,  # an extension field
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": length,
    }
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def write_archives(records: DataFrame) -> DataFrame:
    """Write rows of ``record_id, record_type, refers_to, target_uri, payload,
    payload_bytes, payload_digest`` (identifiers are URIs) to new archives in
    the shared folder, one per task. Returns their manifest: ``file, records``.
    """
    folder = shared_folder(records.sparkSession, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, count = None, task_file(folder, ".warc.gz"), 0
        for batch in batches:
            out = out or open_new(name)
            columns = [batch.column(c) for c in names]
            for row in range(batch.num_rows):
                record_id, kind, refers_to, uri, payload, size, digest = (c[row] for c in columns)
                kind, body = kind.as_py(), memoryview(b"" if kind.as_py() == "revisit" else payload.as_buffer())
                head = _head(kind, record_id.as_py(), refers_to.as_py(), uri.as_py(), digest.as_py(), size.as_py(), len(HTTP_HEAD) + len(body), date)
                member = zlib.compressobj(1, zlib.DEFLATED, 31)
                out.write(member.compress(head + HTTP_HEAD))
                for at in range(0, len(body), 1 << 20):
                    out.write(member.compress(body[at : at + (1 << 20)]))
                out.write(member.compress(b"\r\n\r\n") + member.flush())
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    names = ["record_id", "record_type", "refers_to", "target_uri", "payload", "payload_bytes", "payload_digest"]
    return stored(records.select(*names).mapInArrow(write, "file string, records long"), "archive-manifest")


def read_chunks(uri: str, chunk_bytes: int) -> Iterator[dict]:
    """Chunk rows of one archive, plain or gzipped, in file order."""
    from pyarrow import fs

    files, path = fs.FileSystem.from_uri(uri)
    raw = files.open_input_stream(path, compression=None)
    with io.BufferedReader(gzip.GzipFile(fileobj=raw) if uri.endswith(".gz") else raw, 1 << 18) as stream:
        while line := stream.readline():
            if not line.strip():
                continue  # the blank lines between records
            fields = {}
            while (line := stream.readline().strip()) :
                key, _, value = line.partition(b":")
                fields[key.strip().lower().decode()] = value.strip().decode("utf-8", "replace")
            left = int(fields.get("content-length", 0))
            if fields.get("content-type", "").startswith("application/http"):
                while left > 0:
                    line = stream.readline(left)
                    left -= len(line)
                    if not line.strip():
                        break
            kind = fields.get("warc-type")
            about = {
                "record_id": fields.get("warc-record-id", "").strip("<>"),
                "record_type": kind,
                "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
                "target_uri": fields.get("warc-target-uri"),
            }
            sha, size, number = hashlib.sha1(), 0, 0
            while True:
                chunk = stream.read(min(left, chunk_bytes))
                if left and not chunk:
                    raise EOFError(f"{uri} ends inside record {about['record_id']}")
                left -= len(chunk)
                size += len(chunk)
                sha.update(chunk)
                row = about | {"chunk_no": number, "chunk": chunk, "payload_bytes": size, "payload_digest": sha.hexdigest(), "is_last": left == 0}
                if kind == "revisit":  # its payload is the one of the record it refers to
                    row |= {"payload_bytes": int(fields.get("full-payload-length", 0)), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
                yield row
                number += 1
                if not left:
                    break


def read_archives(manifest: DataFrame, chunk_bytes: int = 1 << 20, with_chunks: bool = True) -> DataFrame:
    """The chunk table (``CHUNK_SCHEMA``) of the archives named in ``file``.

    Every record has at least one row; an empty payload makes one with an empty
    chunk. ``with_chunks=False`` leaves the bytes out (null) and keeps the rest.
    """
    fields = ["record_id", "record_type", "refers_to", "target_uri", "chunk_no", "chunk", "payload_bytes", "payload_digest", "is_last"]
    kinds = [pa.string()] * 4 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    schema = pa.schema(list(zip(fields, kinds)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                rows, held = [], 0
                for row in read_chunks(uri, chunk_bytes):
                    held += len(row["chunk"])
                    rows.append(row if with_chunks else row | {"chunk": None})
                    if len(rows) >= 5000 or with_chunks and held >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return one_task_each(manifest.select("file"), "file").mapInArrow(read, CHUNK_SCHEMA)
