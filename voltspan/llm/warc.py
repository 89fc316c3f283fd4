"""WARC archives in which repeated payloads are stored once.

Headers are grouped by payload digest; of records with equal payloads, one keeps it
as a ``response`` and the others become ``revisit`` records that refer to it. Each
record is a gzip member of its own, as readers of WARC files expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltspan.llm.storage import create_file, open_file
from voltspan.session import materialize, new_work_dir

MIN_REVISIT_BYTES = 1000  # a revisit record saves nothing on smaller payloads
ARCHIVE_BYTES = 1 << 30  # compressed; a new file begins beyond it
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Each page with ``digest`` (SHA-1) and ``original``: the page that keeps its payload, null if it does so itself.

    Among equal payloads of at least ``min_bytes`` the largest ``page_id`` keeps it. Only
    headers are grouped, with partial counts before the shuffle; the table of originals has
    a row per repeated payload. Payloads without any ``page_id`` can't be referred to and
    are all kept, as are those of repeated rows of the original itself.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumns({"digest": F.sha1(F.col("html").cast("binary")), "size": F.octet_length("html")})
    originals = (
        rows.filter(F.col("size") >= min_bytes)
        .groupBy("digest", "size")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    same = F.col("page_id").eqNullSafe(F.col("original"))
    return rows.join(originals, ["digest", "size"], "left").withColumn("original", F.when(~same, F.col("original")))


def _record(kind: str, record_id: str, url: str, date: str, digest: str, body: bytes, *more: tuple[str, str]) -> bytes:
    """One WARC record as a gzip member."""
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~") or "about:blank"),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        *more,
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(body))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return gzip.compress(head.encode() + body + b"\r\n\r\n", 4, mtime=0)


def record_urn(page_id: int | None) -> str:
    """A record id that names the page; a random one for a page without id."""
    return f"urn:page:{page_id}" if page_id is not None else uuid.uuid4().urn


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES, date: datetime | None = None) -> DataFrame:
    """Write a record per page; returns the stored manifest of archives (``path``, ``records``).

    ``date`` is the capture time given to all records (default: now). Files of tasks that
    ran twice are not in the manifest. Null urls become ``about:blank``, null pages are empty.
    """
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, records = "", None, 0
        for batch in batches:
            for page_id, url, html, digest, original in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "original"))):
                if out is None:
                    path = f"{folder}/pages-{uuid.uuid4().hex}.warc.gz"
                    out = create_file(path)
                page_id, original, payload = page_id.as_py(), original.as_py(), html.as_buffer().to_pybytes()
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
                if original is None:
                    record = _record("response", record_urn(page_id), url.as_py(), stamp, digest.as_py(), http + payload)
                else:
                    refers = (("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{record_urn(original)}>"))
                    record = _record("revisit", record_urn(page_id), url.as_py(), stamp, digest.as_py(), http, *refers)
                out.write(record)
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
                    out, records = None, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    rows = resolve_revisits(pages, min_bytes).select("page_id", "url", "html", "digest", "original")
    return materialize(rows.mapInArrow(write, "path string, records long"), "warc-manifest")


def read_records(uri: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and content of each record of an archive, one in memory at a time."""
    with open_file(uri) as f:
        data = f.read(READ_BYTES)
        while data:
            member, parts = zlib.decompressobj(31), []
            while not member.eof:
                if not data and not (data := f.read(READ_BYTES)):
                    raise EOFError(f"{uri} ends within a record")
                parts.append(member.decompress(data))
                data = member.unused_data
            head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            fields = {k.lower(): v for k, v in fields.items()}
            yield fields, rest[: int(fields["content-length"])]
            data = data or f.read(READ_BYTES)


def read_archives(manifest: DataFrame) -> DataFrame:
    """Each record of the archives: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    A response's figures come from its stored payload. A revisit has none: its length is
    that which its HTTP header states, its digest that of the payload it refers to.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    number = lambda urn: int(urn.removeprefix("<urn:page:")[:-1]) if urn.startswith("<urn:page:") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for fields, content in read_records(path):
                    http, _, payload = content.partition(b"\r\n\r\n")
                    kind, size, digest = fields["warc-type"], len(payload), hashlib.sha1(payload).hexdigest()
                    if kind == "revisit":
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((number(fields["warc-record-id"]), size, digest, kind, number(fields.get("warc-refers-to", ""))))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    files = manifest.select("path")
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)


def archive_pages(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write all pages to archives in the shared folder and list their records as read back."""
    return read_archives(write_archives(pages, new_work_dir(pages.sparkSession, "warc"), min_bytes))
