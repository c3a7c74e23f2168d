"""Web archives in WARC format, compressed with a shared Zstandard dictionary.

Every file starts with a skippable frame that holds the dictionary, trained on the
file's own records.  Each record is a frame of its own, so it can be read alone
given the dictionary.  Pages with equal payloads are stored once; the others
become revisit records that name the first.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from methyloom.llm.files import create, listed, open_file
from methyloom.llm.tables import written
from methyloom.session import scratch_path
from methyloom.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 * 1024
TRAINING_BYTES = 2 * 1024 * 1024  # records that a dictionary is trained on, per file
FILE_BYTES = 64 * 1024 * 1024  # records in one file before compression
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


def _name(page) -> str:
    return f"<urn:page:{'none' if page is None else page}>"


def _page(name: str):
    value = name[len("<urn:page:") : -1]
    return None if value == "none" else int(value)


def record(page, url, payload: bytes, first, date: str) -> bytes:
    """One WARC record; ``first`` names the page that a revisit refers to."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_name(page)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f-\x9f]", lambda m: f"%{ord(m[0]):02X}", url))
    if first is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {_name(first)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Trained on records spread over the whole file; too few of them for
    training serve as the dictionary themselves."""
    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    sample = records[::step]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_file(folder: str, records: list[bytes]) -> str:
    """Write one archive and return its address."""
    words = _dictionary(records)
    press = zstandard.ZstdCompressor(level=9, dict_data=words)
    address, out = create(folder, ".warc.zst")
    with out:
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(words.as_bytes())) + words.as_bytes())
        for x in records:
            out.write(press.compress(x))
    return address


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_file(address: str) -> Iterator[dict]:
    """The records of one archive, in order."""
    with open_file(address) as file:
        kind, size = struct.unpack("<II", file.read(8))
        if kind != DICTIONARY_FRAME:
            raise ValueError(f"{address} does not start with a dictionary frame")
        words = zstandard.ZstdCompressionDict(file.read(size))
        unpack = zstandard.ZstdDecompressor(dict_data=words)
        stream = io.BufferedReader(unpack.stream_reader(file, read_across_frames=True), 1 << 20)
        while stream.readline():
            head = _headers(stream)
            block = io.BytesIO(stream.read(int(head["content-length"])))
            stream.read(4)
            block.readline()
            size = int(_headers(block)["content-length"])
            payload = block.read() if head["warc-type"] == "response" else None
            digest = head["warc-payload-digest"].removeprefix("sha1:")
            if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"{head['warc-record-id']} in {address} does not match its digest")
            yield {"id": _page(head["warc-record-id"]), "url": head.get("warc-target-uri"), "record_type": head["warc-type"],
                   "refers_to": _page(head["warc-refers-to"]) if "warc-refers-to" in head else None,
                   "payload_bytes": size, "payload_digest": digest, "payload": payload}


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive pages (id long, url string, payload binary); returns the list of
    files (address, records).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest id is stored in full and the others refer to it; rows that repeat that
    id are stored in full too.  A null payload is stored as an empty one; pages
    without an id never stand for others unless no page of the payload has one.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    keyed = pages.select("id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = written(
        keyed.where(F.length("payload") >= least_bytes).groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"), "warc-shared")
    linked = keyed.join(shared, "digest", "left").select(
        "id", "url", "payload", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def flush():
            return pa.RecordBatch.from_pylist([{"address": write_file(folder, waiting), "records": len(waiting)}])

        for part in parts:
            for x in range(part.num_rows):
                waiting.append(record(*(part[c][x].as_py() for c in ("id", "url", "payload", "first")), date))
                size += len(waiting[-1])
                if size >= FILE_BYTES:
                    yield flush()
                    waiting, size = [], 0
        if waiting:
            yield flush()

    return listed(linked.mapInArrow(write, "address string, records long"), "warc-files")


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the listed archives.  Revisits have no payload, but
    its size and digest."""
    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for address in part["address"].to_pylist():
                rows, size = [], 0
                for x in read_file(address):
                    rows.append(x)
                    size += x["payload_bytes"]
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=RECORDS)

    return files.select("address").mapInArrow(
        read, "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to archives and list the records found in them."""
    pages = read_table(spark, root, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").cast("binary").alias("payload"))
    found = read_archives(write_archives(pages, scratch_path(spark, "warc")))
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
