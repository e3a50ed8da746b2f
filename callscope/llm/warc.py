"""Write web pages as WARC archives and read them back in byte ranges.

Each record is a gzip member of its own. A reading task gets a byte range of a
file, looks for the first gzip header inside it that decodes to a WARC header,
and from there reads every record that starts in its range, also past its end.
So large archives are read by many tasks without an index.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 8 << 20
_MAGIC, _CHUNK, _LEVEL = b"\x1f\x8b\x08", 1 << 20, 3
_PAGE = "urn:x-page:"
RECORDS = "page_id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, payload binary"


def storage_uri(path: str) -> str:
    """A path as Spark names it, as pyarrow does: s3a is s3, and dbfs is a folder of every machine."""
    return re.sub(r"^(file:)?/+", "file:///", re.sub(r"^dbfs:/+", "/dbfs/", re.sub(r"^s3[an]:", "s3:", path)))


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(storage_uri(path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. With refers_to it is a revisit, which keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{_PAGE}{'' if page_id is None else page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=~"), "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<{_PAGE}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None).encode() + b"\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per row of pages (page_id, url, html) and return path and size of the archives.

    The html is the payload (null: empty). Of rows with equal payloads, the
    largest page_id is written as response and the others as revisits of it;
    repeated rows of that page are responses too. Rows without page_id are
    revisits if another row of their payload has one. A task that runs again
    writes a new file, and only files that finished tasks report are returned.
    folder must be on storage that all executors share.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    first = rows.groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    rows = rows.join(first, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))

    def write(batches):
        path, size = f"{folder}/{uuid.uuid4()}.warc.gz", 0
        storage, name = _storage(path)
        storage.create_dir(name.rsplit("/", 1)[0], recursive=True)
        with storage.open_output_stream(name, compression=None) as out:
            for batch in batches:
                for page_id, url, text, digest, refers_to in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")), strict=True):
                    packer = zlib.compressobj(_LEVEL, wbits=31)
                    digest = base64.b32encode(bytes.fromhex(digest)).decode()
                    member = packer.compress(record(page_id, url, text.encode(), digest, refers_to, date)) + packer.flush()
                    out.write(member)
                    size += len(member)
        yield pa.RecordBatch.from_pydict({"path": [path], "size": [size]})

    written = rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, "path string, size long")
    written.write.parquet(f"{folder}/archives.parquet")
    return pages.sparkSession.read.parquet(f"{folder}/archives.parquet")


def _member(file, at: int, size: int) -> tuple[bytes, int] | None:
    """The gzip member that begins at a byte, and where the next begins; None if it isn't a WARC record."""
    unpacker, parts, known = zlib.decompressobj(wbits=31), [], 0
    while not unpacker.eof and at < size:
        data = file.read_at(min(_CHUNK if known else 4096, size - at), at)
        at += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        known += len(parts[-1])
        if known >= 7 and not b"".join(parts[:8])[:7] == b"WARC/1.":
            return None
    return (b"".join(parts), at - len(unpacker.unused_data)) if unpacker.eof and known >= 7 else None


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records of an open archive that begin at start or later and before end."""
    size, at = file.size(), start
    while at < end:
        if found := _member(file, at, size):
            yield found[0]
            at = found[1]
            continue
        at += 1
        while at < end:
            data = file.read_at(min(_CHUNK, end - at) + len(_MAGIC) - 1, at)
            place = data.find(_MAGIC)
            if place >= 0:
                at += place
                break
            at += max(1, len(data) - len(_MAGIC) + 1)


def parse(data: bytes) -> dict:
    """The fields of RECORDS of one record."""
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    page = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix(_PAGE)) else None
    return {
        "page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "url": unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload), "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of the archives (path, size), with the columns of RECORDS.

    Digest and size of a response are those of the payload that was read;
    revisits have no payload, and their digest and size come from the headers.
    """
    ranges = archives.where("size > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    count = max(1, ranges.count())
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                storage, name = _storage(path)
                with storage.open_input_file(name) as file:
                    rows, held = [], 0
                    for data in records_in_range(file, start, min(start + range_bytes, file.size())):
                        rows.append(parse(data))
                        held += len(data)
                        if held > _CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return ranges.repartition(count, "path", "start").mapInArrow(read, RECORDS)
