"""WARC archives of single Zstandard frames (``.warc.zst``).

Each record is a frame of its own, so a reader can start at any record.  Where
records share a dictionary, it leads the file in a skippable frame.

Files are written and read through the folder's URI, inside tasks.  A retried
task writes a new file; the returned list names those of the finished tasks,
and only files in the list are ever read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard as zstd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import store

DICTIONARY_FRAME = 0x184D2A5D
# A file's dictionary is trained on its first records, up to so many bytes of them.
SAMPLE_BYTES, DICTIONARY_BYTES = 2 << 20, 64 << 10
# Uncompressed bytes after which a task begins the next file.
FILE_BYTES = 256 << 20
LEAST_REVISIT_BYTES = 1000
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_PREFIX = "urn:page:"

FILES = "path string, n_records long"
RECORDS = "record_id long, record_type string, refers_to long, target_uri string, payload binary, payload_bytes long, payload_digest string, problem string"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(?:file:)?/+", "file:///", path))


def _name(key: int | None) -> str:
    return f"<{RECORD_PREFIX}{'' if key is None else key}>"


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the response with the same payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if revisit else head + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _name(key)), ("WARC-Date", date)]
    if url is not None:  # blanks and control characters would break the header
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: quote(c[0]), url)))
    if revisit:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", _name(refers_to))]
    fields += [("WARC-Payload-Digest", _digest(payload)), ("WARC-Block-Digest", _digest(block)),
               ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(samples: list[bytes]) -> zstd.ZstdCompressionDict | None:
    """A shared dictionary, or none where the samples are too few or too unlike for one."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, samples)
    except zstd.ZstdError:
        return None


def write_file(records: Iterator[bytes], folder: str) -> tuple[str, int]:
    """Write one archive of the given records, up to FILE_BYTES of them; returns its path and their number."""
    samples, size = [], 0
    for data in records:
        samples.append(data)
        size += len(data)
        if size >= SAMPLE_BYTES:
            break
    path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
    system, place = _open(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    dictionary = train_dictionary(samples)
    compressor = zstd.ZstdCompressor(dict_data=dictionary)
    count = 0
    with system.open_output_stream(place, compression=None) as out:
        if dictionary:
            content = zstd.ZstdCompressor().compress(dictionary.as_bytes())
            out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for data in samples:
            out.write(compressor.compress(data))
        count, samples = len(samples), []
        while size < FILE_BYTES and (data := next(records, None)) is not None:
            out.write(compressor.compress(data))
            count, size = count + 1, size + len(data)
    return path, count


def frames(source) -> Iterator[bytes]:
    """The content of each frame of an open archive, decoded with the dictionary that leads it."""
    head = source.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_FRAME:
        content = source.read(struct.unpack("<II", head)[1])
        if content[:4] == b"\x28\xb5\x2f\xfd":
            content = zstd.ZstdDecompressor().decompress(content)
        dictionary, head = zstd.ZstdCompressionDict(content), b""
    decompressor = zstd.ZstdDecompressor(dict_data=dictionary)
    data = head or source.read(READ_BYTES)
    while data:
        frame, parts = decompressor.decompressobj(), []
        while data and not frame.eof:
            parts.append(frame.decompress(data))
            data = frame.unused_data if frame.eof else source.read(READ_BYTES)
        if not frame.eof:
            raise ValueError("the archive ends within a frame")
        yield b"".join(parts)
        data = data or source.read(READ_BYTES)


def parse(data: bytes) -> dict:
    """A record's fields as in RECORDS; ``problem`` says what is wrong with its headers, length or digests."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    size = int(length) if length.isdecimal() else -1
    block = rest[:max(size, 0)]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    digest = fields.get("warc-payload-digest", "")
    full = re.search(rb"(?i)^content-length: *(\d+)", http, re.M)
    checks = {
        "not a WARC record": version.startswith("WARC/1."),
        "header missing": {"warc-type", "warc-record-id", "warc-date", "content-length"} <= fields.keys(),
        "wrong length": size >= 0 and rest[size:] == b"\r\n\r\n" and bool(full) and (kind == "revisit" or int(full[1]) == len(payload)),
        "wrong digest": fields.get("warc-block-digest") == _digest(block) and (kind == "revisit" or digest == _digest(payload)),
    }
    key = lambda name: int(x[1]) if (x := re.fullmatch(rf"<{RECORD_PREFIX}(-?\d+)>", fields.get(name, ""))) else None
    plain = re.fullmatch(r"sha1:([A-Z2-7]{32})", digest)
    return {"record_id": key("warc-record-id"), "record_type": kind, "refers_to": key("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"), "payload": None if kind == "revisit" else payload,
            "payload_bytes": int(full[1]) if full else None, "payload_digest": base64.b32decode(plain[1]).hex() if plain else None,
            "problem": next((what for what, fine in checks.items() if not fine), None)}


def with_revisits(pages: DataFrame, *, key: str = "page_id", body: str = "html") -> DataFrame:
    """(key, url, payload, refers_to, revisit): which pages repeat the payload of the one with the largest key.

    Payloads under LEAST_REVISIT_BYTES, empty and null ones included, are never
    revisits.  Rows that share the largest key are all responses.
    """
    rows = pages.select(F.col(key).alias("key"), F.col("url"), F.coalesce(F.col(body), F.lit("")).cast("binary").alias("payload"))
    digest = F.when(F.length("payload") >= LEAST_REVISIT_BYTES, F.sha1("payload"))
    repeated = (rows.select("key", digest.alias("digest")).where("digest is not null").groupBy("digest")
                .agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"))
    revisit = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first"))
    return (rows.withColumn("digest", digest).join(store(repeated, "repeated-payloads"), "digest", "left")
            .select("key", "url", "payload", F.when(revisit, F.col("first")).alias("refers_to"), revisit.alias("revisit")))


def write_archives(pages: DataFrame, folder: str, *, key: str = "page_id", body: str = "html") -> DataFrame:
    """Write a record for every page to archives in ``folder``; returns the stored list (path, n_records).

    The payload is the body in UTF-8, empty for null.  ``key`` is a whole number or null.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*(x.as_py() for x in row), date) for batch in batches for row in zip(*batch.columns))
        while (first := next(records, None)) is not None:
            path, count = write_file(chain([first], records), folder)
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [count]})

    return store(with_revisits(pages, key=key, body=body).mapInArrow(write, FILES), "archive-list")


def read_archives(files: DataFrame) -> DataFrame:
    """Every record of the archives in a list with a ``path`` column; see RECORDS for the columns.

    A revisit has no payload of its own, but its full length and digest.  An
    archive that breaks off gives a last row with only a ``problem``.
    """
    schema = pa.schema([("record_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("target_uri", pa.string()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("problem", pa.string())])

    def records(path: str) -> Iterator[dict]:
        system, place = _open(path)
        with system.open_input_stream(place, compression=None) as source:
            try:
                yield from map(parse, frames(source))
            except (ValueError, zstd.ZstdError) as error:
                yield {"problem": f"{path}: {error}"}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for path in (x.as_py() for batch in batches for x in batch.column(0)):
            for row in records(path):
                rows.append(row)
                size += 500 + len(row.get("payload") or b"")
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    spread = files.select("path").repartition(max(1, files.count()))
    return spread.mapInArrow(read, RECORDS)
