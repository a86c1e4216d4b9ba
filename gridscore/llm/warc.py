"""Web archives: WARC records, each in a Zstandard frame of its own.

An archive begins with a skippable frame that holds the dictionary all its
records are compressed with, so small records compress well and can still be
read one by one.  Writing makes one or more archives per task.  Reading takes
one archive per task, decodes frame after frame in bounded memory, and checks
every record's header, lengths and digest.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridscore.llm.files import MAX_TASKS, located
from gridscore.sources.scratch import fresh_folder, materialize

# Uncompressed size from which on a new archive is begun.
ARCHIVE_BYTES = 256 << 20
# Payloads of this many bytes or more are stored once; equal ones refer to the stored record.
MIN_SHARED_BYTES = 0

_DICTIONARY_FRAME = 0x184D2A5D
_ZSTD_FRAME = (0xFD2FB528).to_bytes(4, "little")
_DICTIONARY_BYTES = 64 << 10
_SAMPLES = 200
_SAMPLE_BYTES = 16 << 10
_CHUNK = 64 << 10

ARCHIVES = pa.schema([("path", pa.string()), ("records", pa.int64())])
RECORDS = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or without the payload a revisit record of `refers_to`."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    # A line break or control character in an address would end the header line.
    address = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "")
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date,
              "WARC-Target-URI": address, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if revisit:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": _urn(refers_to)}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    samples = [s[:_SAMPLE_BYTES] for s in samples]
    size = min(_DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8)
    except zstandard.ZstdError:  # too few or too small samples: the archive does without
        return None


def write_archive(path: str, records: Iterator[bytes]) -> int:
    """Writes records until there are none or the archive is full; returns how many."""
    first = list(islice(records, _SAMPLES))
    dictionary, n, size = _dictionary(first), 0, 0
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    system, place = located(path)
    with system.open_output_stream(place, compression=None) as out:
        if dictionary is not None:
            content = dictionary.as_bytes()
            out.write(struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content)
        for data in chain(first, records):
            out.write(compressor.compress(data))
            n, size = n + 1, size + len(data)
            if size >= ARCHIVE_BYTES and n >= len(first):
                break
    return n


def write_archives(pages: DataFrame, min_shared_bytes: int = MIN_SHARED_BYTES,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives (`page_id`, `url`, `html`) rows in the shared folder; returns `path` and `records` of each archive.

    The payload is the page in UTF-8; a null page is empty.  Of pages with
    equal payloads of at least `min_shared_bytes` the one with the largest
    page_id is stored, and the others refer to it.  Rows that repeat the
    largest page_id are all stored, and so are equal pages without any id.
    """
    spark, folder = pages.sparkSession, fresh_folder(pages.sparkSession, "warc")
    system, place = located(folder)
    system.create_dir(place)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn(
        "digest", F.when(F.octet_length("payload") >= min_shared_bytes, F.sha1("payload")))
    stored = pages.where("digest IS NOT NULL").groupBy("digest").agg(
        F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written first, so that the join deals out both sides anew and can split a payload with very many pages.
    pages = pages.join(materialize(stored, "warc-shared"), "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(*row.values(), date=date) for batch in batches for row in batch.to_pylist())
        for row in rows:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            n = write_archive(path, chain([row], rows))
            yield pa.RecordBatch.from_pylist([{"path": path, "records": n}], ARCHIVES)

    return materialize(pages.mapInArrow(write, "path string, records bigint"), "warc-archives")


def _frames(path: str) -> Iterator[bytes]:
    """The decoded frames of an archive."""
    system, place = located(path)
    with system.open_input_stream(place, compression=None) as file:
        dictionary, waiting = None, file.read(8)
        if len(waiting) == 8 and struct.unpack("<I", waiting[:4])[0] == _DICTIONARY_FRAME:
            length = struct.unpack("<I", waiting[4:])[0]
            content, waiting = file.read(length), b""
            if len(content) < length:
                raise ValueError(f"{path}: the dictionary is cut off")
            if content.startswith(_ZSTD_FRAME):
                content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
            dictionary = zstandard.ZstdCompressionDict(content)
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        while waiting := waiting or file.read(_CHUNK):
            frame, parts = decompressor.decompressobj(), []
            while waiting:
                parts.append(frame.decompress(waiting))
                if frame.eof:
                    break
                waiting = file.read(_CHUNK)
            if not frame.eof:
                raise ValueError(f"{path}: the last record is cut off")
            waiting = frame.unused_data
            yield b"".join(parts)


def _header(data: bytes, start: int) -> tuple[str, dict[str, str], int]:
    """First line and fields of a header, and where it ends."""
    end = data.find(b"\r\n\r\n", start)
    if end < 0:
        raise ValueError("a header has no end")
    first, *lines = data[start:end].decode().split("\r\n")
    return first, {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}, end + 4


def parsed(data: bytes) -> dict:
    """Checks a record and takes it apart."""
    version, fields, start = _header(data, 0)
    if not version.startswith("WARC/1."):
        raise ValueError(f"not a WARC record: {version[:40]}")
    stop = start + int(fields.get("content-length", -1))
    if stop < start or data[stop:] != b"\r\n\r\n":
        raise ValueError("the record's length is not the stated one")
    _, http, body = _header(data, start)
    length, digest = int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:")
    payload = data[body:stop]
    if fields["warc-type"] == "response" and (len(payload) != length or payload_digest(payload) != digest):
        raise ValueError("the payload is not the one that was archived")
    return {"page_id": _page_id(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
            "payload_bytes": length, "payload_digest": digest, "record_type": fields["warc-type"],
            "refers_to": _page_id(fields.get("warc-refers-to")),
            "payload": payload if fields["warc-type"] == "response" else None}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of archives, given by `path`.  A damaged record fails the job.

    Revisit records have the length and digest of the payload they refer to,
    but no `payload`.  Without `payloads` no record brings one along.
    """
    schema = RECORDS if payloads else pa.schema(list(RECORDS)[:-1])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            rows, size = [], 0
            for n, data in enumerate(_frames(path)):
                try:
                    rows.append(parsed(data))
                except (KeyError, ValueError) as error:
                    raise ValueError(f"{path}, record {n}: {error}") from error
                size += len(data)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    fields = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return archives.select("path").repartition(min(max(1, archives.count()), MAX_TASKS)).mapInArrow(
        read, fields + ", payload binary" * payloads)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and reads the records back."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
    return read_archives(archives, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
