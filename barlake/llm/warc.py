"""Web archives: write pages as WARC records with an index, and read selected records by byte range."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.grouping import slice_of, with_group
from barlake.session import materialize

GAP = 1 << 16
READ = 8 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, payload_digest string, record_type string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder named as Spark names it."""
    parts = urlparse(folder)
    return (fs.LocalFileSystem(), parts.path) if parts.scheme in ("", "file") else fs.FileSystem.from_uri(folder)


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[str, bytes]:
    """Payload digest and compressed record; a revisit keeps the HTTP header and leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;=-._~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<urn:x-page:{refers_to}>",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return digest, pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _parse(data: bytes) -> tuple:
    """The fields of RECORDS from one compressed record."""
    head, _, block = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(next(line for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))[16:])
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:x-page:").rstrip(">")) else None
    whole = fields["WARC-Type"] == "response"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return number("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], number("WARC-Refers-To"), size, digest, payload if whole else None


def with_originals(pages: DataFrame) -> DataFrame:
    """Add `refers_to`: of pages with equal payloads the one with the largest page_id, null for that page itself."""
    rows = pages.select(
        "page_id", F.sha1(F.coalesce("html", F.lit(""))).alias("digest"), (-F.col("page_id")).alias("best"),
        slice_of(pages.sparkSession, "page_id").alias("part"),
    ).distinct()
    first = with_group(rows, ["digest"], "part", "best").where(-F.col("best") != F.col("page_id"))
    first = first.select("page_id", "digest", (-F.col("best")).alias("refers_to"))
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    return own.join(first, ["page_id", "digest"], "left").drop("digest")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as WARC files in `folder`, a place all executors reach; returns the index.

    Each payload is stored once, in the response record of the page with the largest page_id that has
    it; the others are revisits that refer to it.  Null html is an empty payload, a null url leaves
    the record without one.  A task writes one file under a name of its own and lists its records; the list is
    written last, so files of tasks that were lost or ran twice are in no index.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, path = _open(folder)
        place.create_dir(path, recursive=True)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                digest, record = _record(page_id, url, html.encode(), refers_to, date)
                out = out or place.open_output_stream(f"{path}/{name}", compression=None)
                out.write(record)
                rows.append((page_id, url, digest, "response" if refers_to is None else "revisit", name, at, len(record)))
                at += len(record)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), index_types)], index_names)
        if out:
            out.close()

    index_names = [f.split()[0] for f in INDEX.split(", ")]
    index_types = [pa.int64() if f.endswith("long") else pa.string() for f in INDEX.split(", ")]
    return materialize(with_originals(pages).select("page_id", "url", "html", "refers_to").mapInArrow(run, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records that the rows of an index name, each payload's digest computed anew.

    Rows are sorted by file and offset; records at most `GAP` bytes apart are fetched by one read of up to `READ` bytes.
    A revisit has the length and digest of the full payload, but no payload.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[f.split()[1]] for f in RECORDS.split(", ")]
    kept = len(names) - (not payloads)

    def spans(batch: pa.RecordBatch) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        name, run = None, []
        for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
            if run and (file != name or offset > run[-1][0] + run[-1][1] + GAP or offset + length > run[0][0] + READ):
                yield name, run
                run = []
            name = file
            run.append((offset, length))
        if run:
            yield name, run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, path = _open(folder)
        for batch in batches:
            for name, run in spans(batch):
                first = run[0][0]
                with place.open_input_file(f"{path}/{name}") as file:
                    data = file.read_at(run[-1][0] + run[-1][1] - first, first)
                rows = [_parse(data[offset - first : offset - first + length]) for offset, length in run]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in list(zip(zip(*rows), types))[:kept]], names[:kept])

    places = index.select("file", "offset", "length").repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, ", ".join(RECORDS.split(", ")[:kept]))
