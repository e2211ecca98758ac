"""WARC archives: write them as one gzip stream each, and normalise such streams.

A reader can only jump to a record of a gzipped archive if the record is a gzip member of its own.
`normalise` inflates each archive once from front to back, writes every record as its own member, and
puts an index of their offsets beside the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamrank.llm.shared import saved

CHUNK = 1 << 20
GZIP = 16 + zlib.MAX_WBITS
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD = "path string, offset long, length long, type string, record_id string"


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file that Spark names, and its path there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri if ":" in uri else f"file://{uri}"))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    payload = (html or "").encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    block = HTTP + payload
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        block = HTTP
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """One archive per partition; a task that is tried again writes a new file, and only returned files count."""
    out = None
    for batch in batches:
        if batch.num_rows and out is None:
            system, path = file_system(f"{folder}/{uuid.uuid4().hex}.warc.gz")
            out, stream = system.open_output_stream(path, compression=None), zlib.compressobj(6, zlib.DEFLATED, GZIP)
        for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
            out.write(stream.compress(_record(*row, date)))
    if out is not None:
        out.write(stream.flush())
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", floor: int = 0) -> DataFrame:
    """Write every row of `pages` (page_id, url, html) as a record into gzipped archives in `folder`.

    Of rows with equal payloads of at least `floor` bytes, the one with the smallest page_id holds the
    payload and the others refer to it.  A null html is an empty payload; rows with a null page_id always
    hold theirs, as do rows that repeat the smallest page_id.  Returns the archives' paths.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("_sha"))
    firsts = (
        pages.where((F.coalesce(F.octet_length("html"), F.lit(0)) >= floor) & F.col("page_id").isNotNull())
        .groupBy("_sha").agg(F.min("page_id").alias("_first"), F.max("page_id").alias("_last"))
        .where("_first < _last").drop("_last")
    )
    refers = F.when(F.col("page_id") > F.col("_first"), F.col("_first")).alias("refers_to")
    return saved(pages.join(saved(firsts), "_sha", "left").select("page_id", "url", "html", refers).mapInArrow(partial(_write, folder=folder, date=date), "path string"))


def _head(stream) -> dict[str, str]:
    """The header fields of the next record, empty at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    fields = {"": line.decode().strip()} if line else {}
    while line and (line := stream.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _split(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    for source in (path for batch in batches for path in batch["path"].to_pylist()):
        system, target = file_system(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        rows, offset = [], 0
        with system.open_input_stream(source, compression=None) as raw, gzip.open(raw) as records, system.open_output_stream(target, compression=None) as out:
            while fields := _head(records):
                member = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                names = {"warc-type": "WARC-Type", "warc-record-id": "WARC-Record-ID", "content-length": "Content-Length"}
                head = fields[""] + "\r\n" + "".join(f"{names.get(k, k)}: {v}\r\n" for k, v in fields.items() if k) + "\r\n"
                length = out.write(member.compress(head.encode()))
                left = int(fields["content-length"])
                while left:
                    if not (part := records.read(min(left, CHUNK))):
                        raise ValueError(f"{source} ends inside a record")
                    left -= len(part)
                    length += out.write(member.compress(part))
                length += out.write(member.compress(b"\r\n\r\n") + member.flush())
                rows.append({"path": target, "offset": offset, "length": length, "type": fields["warc-type"], "record_id": fields["warc-record-id"]})
                offset += length
        with system.open_output_stream(f"{target}.index", compression=None) as index:
            for row in rows:
                index.write(json.dumps(row | {"path": target.rpartition("/")[2]}).encode() + b"\n")
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite whole-stream gzip archives (a column `path`) into `folder`, a gzip member per record.

    Beside each new archive lies `<archive>.index`, a JSON line per record: its file, offset, length,
    type and record id.  The same rows are returned, with whole paths.  Archives of any size are read in
    pieces, each by a task of its own; one that ends inside a record raises an error.
    """
    return saved(archives.repartition(max(1, archives.count())).mapInArrow(partial(_split, folder=folder), RECORD))


def _read(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    system, _ = file_system(folder)
    number = lambda field: int(found[1]) if (found := re.search(r"urn:page:(-?\d+)", field or "")) else None
    file, opened = None, None
    for batch in batches:
        rows = []
        for path, offset, length in zip(*(batch[c].to_pylist() for c in ("path", "offset", "length"))):
            if path != opened:
                file, opened = system.open_input_file(path), path
            file.seek(offset)
            head, _, block = zlib.decompress(file.read(length), GZIP).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
            fields = {k.lower(): v for k, v in fields.items()}
            payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")[2]
            kept = fields["warc-type"] == "response"
            rows.append({
                "page_id": number(fields["warc-record-id"]),
                "payload_bytes": len(payload) if kept else int(fields["warc-payload-length"]),
                "payload_digest": payload_digest(payload) if kept else fields["warc-payload-digest"].removeprefix("sha1:"),
                "record_type": fields["warc-type"],
                "refers_to": number(fields.get("warc-refers-to")),
                "url": fields.get("warc-target-uri"),
                "payload": payload if kept else None,
            })
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]))


def read_records(records: DataFrame, folder: str) -> DataFrame:
    """Read records by the index rows that `normalise` returned, each from its own offset.

    A revisit has no payload of its own (null); its length and digest are those of the full payload.
    """
    kind = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"
    return records.select("path", "offset", "length").mapInArrow(partial(_read, folder=folder), kind)
