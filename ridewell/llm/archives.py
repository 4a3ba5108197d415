"""Web pages in Zstandard-compressed WARC archives: a writer and a checking reader.

An archive begins with a skippable frame that holds its dictionary, and each record is
one frame.  Spark's text writer puts archives into any store it reaches: each is one row and
one file, and an empty skippable frame takes the place of the line separator.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = b"\x5d\x2a\x4d\x18"
FRAME = b"\x28\xb5\x2f\xfd"
EMPTY_FRAME = "\x50\x2a\x4d\x18\x00\x00\x00\x00"
DICTIONARY_BYTES = 32 << 10
#: Records of an archive from which its dictionary is trained.
SAMPLES = 200
RECORD_ID = "urn:page:"
#: An archive is closed before it would exceed this, as tasks hold one at a time.
ARCHIVE_BYTES = 64 << 20


def record(page_id: int | None, url: str | None, html: bytes, first_id: int | None, date: str) -> bytes:
    """One WARC record: the page, or with ``first_id`` a revisit of the page that has the same payload."""
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http if first_id is not None else http + html
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first_id is None else 'revisit'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if first_id is not None:
        head[2:2] = [f"WARC-Refers-To: <{RECORD_ID}{first_id}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every row of ``pages`` into archives in the new folder ``path``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A null html is
    an empty payload.  Of pages with equal payloads of ``revisit_from`` bytes or more, that with
    the largest page_id is stored whole and the others revisit it.  Rows without a page_id
    are stored whole, as are all rows that repeat the largest one.  An archive exceeds
    ``archive_bytes`` only if a single record does.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html")).withColumn("payload", F.sha1("html"))
    whole = rows.groupBy("payload").agg(F.max("page_id").alias("first_id"))
    revisits = (F.col("page_id") < F.col("first_id")) & (F.octet_length("html") >= revisit_from)
    rows = rows.join(whole, "payload").select("page_id", "url", "html", F.when(revisits, F.col("first_id")).alias("first_id"))

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def archive() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([lead + b"".join(frames)], pa.binary())], ["archive"])

        compressor, lead, frames, size = None, b"", [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SAMPLES):
                columns = (batch[c].slice(start, SAMPLES).to_pylist() for c in ("page_id", "url", "html", "first_id"))
                records = [record(*row, date) for row in zip(*columns, strict=True)]
                if compressor is None:
                    try:
                        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records)
                    except zstandard.ZstdError:  # too few or too small records to learn from
                        trained = None
                    if trained:
                        data = trained.as_bytes()
                        lead = DICTIONARY_FRAME + len(data).to_bytes(4, "little") + data
                    compressor = zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)
                for frame in map(compressor.compress, records):
                    if frames and len(lead) + size + len(frame) + len(EMPTY_FRAME) > archive_bytes:
                        yield archive()
                        frames, size = [], 0
                    frames.append(frame)
                    size += len(frame)
        if frames:
            yield archive()

    written = rows.mapInArrow(archives, "archive binary").select(F.col("archive").cast("string"))
    written.write.option("maxRecordsPerFile", 1).text(path, lineSep=EMPTY_FRAME)


def frames_of(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, each from one frame; raises ValueError where it is no such archive."""
    view, at, decompressor = memoryview(archive), 0, None
    while at < len(view):
        magic = bytes(view[at : at + 4])
        if magic != FRAME:
            size = int.from_bytes(view[at + 4 : at + 8], "little")
            if magic[1:] != DICTIONARY_FRAME[1:] or magic[0] >> 4 != 5 or at + 8 + size > len(view):
                raise ValueError(f"no whole frame at byte {at}")
            if at == 0 and magic == DICTIONARY_FRAME:
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[8 : 8 + size])))
            at += 8 + size
            continue
        decompressor = decompressor or zstandard.ZstdDecompressor()
        frame, parts, step = decompressor.decompressobj(), [], 1 << 14
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the last frame is cut off")
            piece = view[at : at + step]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
            step *= 2
        yield b"".join(parts)


def parse(data: bytes) -> tuple[int | None, str, int | None, str, int, str, bytes | None]:
    """Page id, type, id revisited, URL, payload length, digest and payload of a record, once its headers hold true."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)}
    length = int(fields["content-length"])
    if not re.fullmatch(r"WARC/1\.[01]", first) or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the lengths of {fields.get('warc-record-id')} do not fit")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(re.search(rb"(?im)^content-length: (\d+)", http)[1])
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    whole = fields["warc-type"] == "response"
    if whole and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields.get('warc-record-id')} is damaged")
    page, refers = (fields.get(f, "").strip("<>").removeprefix(RECORD_ID) for f in ("warc-record-id", "warc-refers-to"))
    return int(page) if page else None, fields["warc-type"], int(refers) if refers else None, fields["warc-target-uri"], size, digest, payload if whole else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all records of the archives in a folder.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``url``, ``payload_bytes``,
    ``payload_digest`` (base32 SHA-1) and ``payload``, which is null for a revisit.  An archive
    with a damaged frame, header or payload raises an error that names it.
    """
    names = ["page_id", "record_type", "refers_to", "url", "payload_bytes", "payload_digest", "payload"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names)

        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows: list[tuple] = []
                try:
                    for data in frames_of(content.as_py()):
                        rows.append(parse(data))
                        if len(rows) == SAMPLES:
                            yield batch_of(rows)
                            rows = []
                except (ValueError, KeyError, TypeError, zstandard.ZstdError) as error:
                    raise ValueError(f"{file} is no valid archive: {error}") from error
                yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"
    return files.mapInArrow(read, schema)
