"""WARC archives: write pages as records, and read archives back in splits.

Every record is a gzip member of its own. A payload stored before is kept once
and referred to by `revisit` records. The reader deals byte ranges of the
archives to tasks: each looks for the gzip magic from the start of its range,
accepts a candidate once its header decodes as a WARC record, and owns all
records that start inside the range.

Defined results: a null payload is empty; a null page id or url is returned as
null; rows that share the group's largest page id all keep their payload; an
empty table gives no archives and no rows. Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recruitflow.llm import shared_files

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
READ_BYTES = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload groups are dealt over this many tasks each, so that one widely copied page cannot fill one task.
SALTS = 16

RECORD = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Payload, digest, and for repeated payloads of at least `min_bytes` the page that keeps it (`original`)."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    originals = (
        pages.where(F.octet_length("payload") >= min_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1")
        .select("digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    )
    salted = pages.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    return salted.join(originals, ["digest", "salt"], "left").drop("salt")


def _record_id(page_id: int | None) -> str:
    """A custom (version 8) UUID that holds the page id; a random one without it."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    bits = page_id & (1 << 64) - 1
    return f"<urn:uuid:{uuid.UUID(int=(8 << 76) | (bits >> 62 << 64) | (2 << 62) | (bits & (1 << 62) - 1))}>"


def _page_id(record_id: str | None) -> int | None:
    value = uuid.UUID(record_id[10:-1]) if record_id else None
    if value is None or value.version != 8:
        return None
    bits = (value.int >> 64 & 3) << 62 | value.int & (1 << 62) - 1
    return bits - (1 << 64) if bits >> 63 else bits


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """One gzip member: a response, or a revisit that only names the page whose payload is the same."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = original is not None and original != page_id
    block = http if revisit else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe='')}" if not url.isascii() or not url.isprintable() or "%" in url or " " in url else f"WARC-Target-URI: {url}")
    headers.append(f"WARC-Payload-Digest: sha1:{digest}")
    if revisit:
        headers += [f"WARC-Refers-To: {_record_id(original)}", f"WARC-Profile: {REVISIT_PROFILE}", "WARC-Truncated: length"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write `pages` (page_id, url, html) into archives under `folder`; returns their manifest (path, bytes)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = next((b for b in batches if b.num_rows), None)
        if batch is None:
            return
        uri = shared_files.new_file(folder, ".warc.gz")
        store, path = shared_files.locate(uri)
        size = 0
        with store.open_output_stream(path, compression=None) as out:
            while batch is not None:
                for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "digest", "original"))):
                    page_id, url, payload, digest, original = row
                    size += out.write(record(page_id, url, payload, base64.b32encode(bytes.fromhex(digest)).decode(), original))
                batch = next(batches, None)
        yield pa.RecordBatch.from_pydict({"path": [uri], "bytes": [size]})

    return shared_files.commit(mark_revisits(pages, min_revisit_bytes).mapInArrow(write, "path string, bytes long"), folder)


def members(file: BinaryIO, start: int, end: int) -> Iterator[bytes]:
    """The WARC records whose gzip members start in bytes [start, end) of an archive."""
    file.seek(start)
    pending = b""
    while True:
        if len(pending) < READ_BYTES:
            pending += file.read(READ_BYTES)
        at = pending.find(MAGIC)
        if at < 0:
            at = max(len(pending) - len(MAGIC) + 1, 0) if len(pending) >= READ_BYTES else len(pending)
            if at == len(pending):
                return
            pending = pending[at:]
            continue
        pending = pending[at:]
        here = file.tell()
        if here - len(pending) >= end:
            return
        found = _inflate(file, pending)
        if found is None:
            file.seek(here)
            pending = pending[1:]
        else:
            text, pending = found
            yield text


def _inflate(file: BinaryIO, pending: bytes) -> tuple[bytes, bytes] | None:
    """The record in the member at the start of `pending`, and what follows it; None if no record starts there."""
    unpacker = zlib.decompressobj(31)
    try:
        parts = [unpacker.decompress(pending, 16)]
        while len(parts[0]) < len(VERSION) and not unpacker.eof:  # the first bytes of a member yield no text yet
            more = unpacker.unconsumed_tail or file.read(READ_BYTES)
            if not more:
                return None
            parts[0] += unpacker.decompress(more, 16)
        if not parts[0].startswith(VERSION):
            return None
        parts.append(unpacker.decompress(unpacker.unconsumed_tail))
        while not unpacker.eof:
            more = file.read(READ_BYTES)
            if not more:
                return None
            parts.append(unpacker.decompress(more))
    except zlib.error:
        return None
    return b"".join(parts), unpacker.unused_data


def parse(text: bytes) -> dict:
    """A record's columns. A response's digest and length are those of the payload read, a revisit's those it states."""
    head, _, rest = text.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    url = headers.get("WARC-Target-URI")
    return {
        "page_id": _page_id(headers["WARC-Record-ID"]),
        "url": unquote(url) if url and "%" in url else url,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "record_type": headers["WARC-Type"],
        "refers_to": _page_id(headers.get("WARC-Refers-To")),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, split_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """Every record of the archives listed in `archives` (path, bytes), read in ranges of `split_bytes`."""
    fields = [f for f in RECORD if with_payload or f.name != "payload"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = shared_files.locate(split["path"])
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for text in members(file, split["start"], split["start"] + split_bytes):
                        rows.append(parse(text))
                        held += len(text) if with_payload else 200
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    ranges = archives.select("path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes))).alias("start"))
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, schema + ", payload binary" * with_payload)
