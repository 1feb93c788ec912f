"""WARC archives of pages, compressed record by record with a shared Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from its own first
records; every record is then a Zstandard frame of its own, so a reader can start at any
record's offset.  Pages with the same payload are stored once and referred to by ``revisit``
records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import saved, shared_folder

#: First four bytes of the skippable frame with the dictionary (little-endian).
DICTIONARY_FRAME = 0x184D2A5D


@dataclass(frozen=True)
class ArchiveRules:
    """``revisit_bytes``: smaller payloads are stored each time.

    ``sample_bytes`` of an archive's first records train its dictionary of ``dictionary_bytes``;
    a new archive is begun after ``archive_bytes`` of compressed records.
    """

    revisit_bytes: int = 1000
    sample_bytes: int = 1 << 20
    dictionary_bytes: int = 32 << 10
    archive_bytes: int = 256 << 20
    level: int = 3


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of an earlier page's payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if refers_to is not None else payload)
    target = (url or "").translate({13: "%0D", 10: "%0A"})
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Target-URI: {target}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"X-Refers-To-Page-ID: {refers_to}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """A record's header fields (names in lower case) and its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    fields = {name.lower(): value for name, value in fields.items()}
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    fields["payload-length"] = http.rpartition(b"Content-Length: ")[2].decode()
    return fields, payload


def write_archive(records: Iterator[bytes], stream, rules: ArchiveRules) -> int:
    """Write records until the archive is full or they end; returns how many were written."""
    first, held = [], 0
    for record in records:
        first.append(record)
        held += len(record)
        if held >= rules.sample_bytes:
            break
    samples = [part[:4096] for part in first]
    try:
        dictionary = zstandard.train_dictionary(rules.dictionary_bytes, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few or too small records to learn from
        dictionary = zstandard.ZstdCompressionDict(b"".join(samples)[: rules.dictionary_bytes])
    content = dictionary.as_bytes()
    stream.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    packer = zstandard.ZstdCompressor(level=rules.level, dict_data=dictionary)
    written = size = 0
    for group in (first, records):
        for record in group:
            frame = packer.compress(record)
            stream.write(frame)
            written += 1
            size += len(frame)
            if size >= rules.archive_bytes and group is records:
                return written
    return written


def read_archive(stream) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary frame")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    one, parts, rest = unpacker.decompressobj(), [], b""
    while chunk := rest or stream.read(1 << 20):
        parts.append(one.decompress(chunk))
        rest = b""
        if one.eof:
            yield b"".join(parts)
            rest = one.unused_data
            one, parts = unpacker.decompressobj(), []


def _with_revisits(pages: DataFrame, rules: ArchiveRules) -> DataFrame:
    """Pages with their payload, its SHA-1 and the page whose equal payload they refer to."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    groups = (
        rows.where(F.octet_length("payload") >= rules.revisit_bytes)
        .groupBy("digest").agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("digest", "newest")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    return rows.join(groups, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, rules: ArchiveRules | None = None) -> DataFrame:
    """Write a record per page below ``folder`` and return the archives: path, records.

    ``folder`` is a URI that all executors reach.  Every attempt of a task writes files of its
    own, and only those of finished tasks are listed, so a lost executor leaves no half archive
    in the list.

    Of the pages with one payload of at least ``rules.revisit_bytes``, the one with the largest
    page_id is the response.  A null html is an empty payload; a null url is an empty target.
    Pages without page_id refer to the response like others; rows that repeat the largest
    page_id are responses each.  Only page_id, url and html are read.
    """
    rules = rules or ArchiveRules()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (
            record_bytes(page, url, html, digest, refers)
            for batch in batches
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256))
            for page, url, html, digest, refers in zip(*(c.to_pylist() for c in part.columns), strict=True)
        )
        for record in rows:
            name = f"pages-{uuid.uuid4().hex}.warc.zst"
            with store.open_output_stream(f"{root}/{name}") as stream:
                # Unlike a generator that delegates, a chain leaves the rest open for the next archive.
                n = write_archive(chain([record], rows), stream, rules)
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [n]})

    return saved(_with_revisits(pages, rules).mapInArrow(write, "archive string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the listed archives: page_id, url, record_type, refers_to, payload_bytes,
    payload_digest (hex SHA-1) and payload (null for revisits).

    The payload of every response is checked against the digest in its header.  Each archive is read by
    a task of its own.
    """

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _RECORDS, strict=True)], schema=_RECORDS
        )

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for name in (name for b in batches for name in b.column(0).to_pylist()):
            rows, size = [], 0
            with store.open_input_stream(f"{root}/{name}") as stream:
                for record in read_archive(stream):
                    fields, payload = parse_record(record)
                    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                    kind, page, refers = (fields.get(k) for k in ("warc-type", "x-page-id", "x-refers-to-page-id"))
                    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged payload of page {page} in {name}")
                    rows.append((
                        page and int(page), fields.get("warc-target-uri", ""), kind, refers and int(refers),
                        int(fields["payload-length"]), digest, payload if kind == "response" else None,
                    ))
                    size += len(record)
                    if size > 8 << 20:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    # Without a fixed number, adaptive execution would merge the few names into one task.
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(
        read,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary",
    )


_RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
])


def archived_pages(pages: DataFrame) -> DataFrame:
    """Pages written to new archives in the shared folder and read back from them."""
    folder = shared_folder(pages.sparkSession, "warc")
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    return read_archives(write_archives(pages, folder), folder)
