"""Web archives packaged as ZIP files, written once and read by byte range.

An archive holds WARC records, each compressed on its own, in one stored (not
compressed) member ``archive/data.warc.gz``, and the place of each record in the
stored member ``indexes/index.cdxj``.  A reader takes the ZIP directory from the
end of the file, then the index, then only the ranges of the records it wants;
nothing is extracted, and one archive is read by many tasks.

Pages whose payload another page already has are written as ``revisit`` records
that name it.  Files go to any store that :mod:`pyarrow.fs` knows by its URI.
"""

from __future__ import annotations

import base64
import gzip
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED = 1000
#: Bytes of compressed records that a task reads at a time.
SPAN = 8 << 20

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_SCHEME = "urn:page:"
_TASK = "path string, records long"
_SPANS = "path string, start long, lengths array<long>"
_RECORDS = """record_id string, uri string, record_type string, refers_to string,
    payload_digest string, payload_bytes long, payload binary"""


def storage_uri(path: str) -> str:
    """The path as :mod:`pyarrow.fs` names it: Spark's ``s3a`` and ``s3n`` stores are ``s3`` there."""
    scheme, mark, rest = path.partition("://")
    return f"s3{mark}{rest}" if scheme in ("s3a", "s3n") else path


def _record(page: dict) -> bytes:
    """One WARC record: the page itself, or a reference to the page that has its payload."""
    revisit = page["refers_to"] is not None
    block = b"" if revisit else _HTTP + page["payload"]
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": None if page["page_id"] is None else f"<{_SCHEME}{page['page_id']}>",
        "WARC-Target-URI": page["url"] and "".join(c if c.isprintable() else f"%{ord(c):02X}" for c in page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Payload-Length": len(page["payload"]),
        "WARC-Refers-To": f"<{_SCHEME}{page['refers_to']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n", 6, mtime=0)


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task that runs again writes another file; only files of finished tasks are listed.
        name = f"{folder}/{uuid.uuid4().hex}.wacz"
        store, path = fs.FileSystem.from_uri(storage_uri(name))
        places, at = [], 0
        with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    for row in range(batch.num_rows):
                        page = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                        record = _record(page)
                        data.write(record)
                        places.append((page["page_id"], at, len(record)))
                        at += len(record)
            with archive.open(INDEX, "w", force_zip64=True) as index:
                for page_id, offset, length in places:
                    index.write(f"{page_id} {json.dumps({'offset': offset, 'length': length})}\n".encode())
        yield pa.RecordBatch.from_pylist([{"path": name, "records": len(places)}])
    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to archives below ``folder``, one per task.

    Returns ``path`` and ``records`` of each archive, from a list that is written
    beside them.  Null html counts as empty.  Of pages with equal payloads of at
    least ``LEAST_SHARED`` bytes those with the largest id hold it, others refer
    to that id.
    """
    spark = pages.sparkSession
    target = f"{folder if ':' in folder else f'file://{folder}'}/archives"
    store, path = fs.FileSystem.from_uri(storage_uri(target))
    store.create_dir(path, recursive=True)
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("digest", F.sha1("payload"))
    shared = (rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
              .where("n > 1").select(F.col("digest").alias("_digest"), "holder"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    written = (rows.join(shared, F.col("digest") == F.col("_digest"), "left")
               .select("page_id", "url", "payload", "digest", refers.alias("refers_to"))
               .mapInArrow(_writer(target), _TASK))
    written.write.parquet(f"{folder}/list")
    return spark.read.parquet(f"{folder}/list")


def zip_members(source, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of the data of each stored member, from a file's ZIP or ZIP64 directory.

    ``source(offset, length)`` reads a range of a file of ``size`` bytes.
    """
    tail_at = max(0, size - 22 - 65535 - 20)
    tail = source(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of directory")
    count, length, start = struct.unpack_from("<H2L", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        directory = source(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, start = struct.unpack_from("<3Q", directory, 32)
    listing, at, members = source(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", listing, at + 10)
        packed, full, name_size, extra_size, note_size = struct.unpack_from("<2L3H", listing, at + 20)
        header, = struct.unpack_from("<L", listing, at + 42)
        name = listing[at + 46:at + 46 + name_size].decode()
        extra, stop = at + 46 + name_size, at + 46 + name_size + extra_size
        while extra + 4 <= stop:
            tag, width = struct.unpack_from("<2H", listing, extra)
            if tag == 1:  # values that need 64 bits, in this order
                long = iter(struct.unpack_from(f"<{width // 8}Q", listing, extra + 4))
                full, packed, header = (next(long) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra += 4 + width
        if method == 0:
            local = struct.unpack("<2H", source(header + 26, 4))
            members[name] = (header + 30 + sum(local), packed)
        at = stop + note_size
    return members


def _open(path: str):
    store, inner = fs.FileSystem.from_uri(storage_uri(path))
    file = store.open_input_file(inner)
    return file, lambda offset, length: file.read_at(length, offset)


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of neighbouring records, from each archive's directory and index."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            file, source = _open(path)
            with file:
                members = zip_members(source, file.size())
                index = source(*members[INDEX])
            data, spans = members[DATA][0], []
            for line in index.splitlines():
                place = json.loads(line[line.index(b"{"):])
                if not spans or spans[-1]["bytes"] + place["length"] > SPAN:
                    spans.append({"path": path, "start": data + place["offset"], "lengths": [], "bytes": 0})
                spans[-1]["lengths"].append(place["length"])
                spans[-1]["bytes"] += place["length"]
            schema = pa.schema([("path", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_pylist([{k: s[k] for k in schema.names} for s in spans], schema)


def parse_record(data: bytes) -> dict:
    """Fields and payload of one compressed record."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    plain = lambda name: fields[name][1 + len(_SCHEME):-1] if name in fields else None
    block = block[:int(fields["Content-Length"])]
    return {
        "record_id": plain("WARC-Record-ID"), "uri": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": plain("WARC-Refers-To"),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "payload_bytes": int(fields["WARC-Payload-Length"]),
        "payload": block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None,
    }


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                        for n in ("record_id", "uri", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload")])
    for batch in batches:
        for span in batch.to_pylist():
            file, source = _open(span["path"])
            with file:
                data = source(span["start"], sum(span["lengths"]))
            at, records = 0, []
            for length in span["lengths"]:
                records.append(parse_record(data[at:at + length]))
                at += length
            yield pa.RecordBatch.from_pylist(records, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives whose ``path`` is listed.

    ``payload`` is null for revisits; digest and length are those of the full payload.
    """
    return archives.select("path").mapInArrow(_locate, _SPANS).repartition("path", "start").mapInArrow(_read, _RECORDS)
