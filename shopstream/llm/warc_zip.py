"""Web archives packed in ZIP files: written in parallel, read back by byte range.

An archive is a ZIP file with two members stored as they are: WARC records, each
compressed on its own, and an index with the place of each record.  The reader finds the members through the
central directory, in its ZIP64 form too, and fetches single records by their
range, so nothing is extracted and one archive can be read by many tasks.

Files are reached through Arrow's file systems, which take the folder's URI.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored

RECORDS, INDEX = "records.warc.gz", "index.jsonl"
ARCHIVE_BYTES = 1 << 30
#: Bytes of records that a task reads.
READ_BYTES = 8 << 20
_END, _END64, _LOCATOR, _ENTRY, _LOCAL = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04"


class Member(NamedTuple):
    """A file in a ZIP archive; ``method`` 0 means stored as it is."""

    name: str
    method: int
    packed: int
    size: int
    header: int


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    file.seek(offset)
    data = file.read(length)
    if len(data) != length:
        raise ValueError(f"the archive ends before byte {offset + length}")
    return data


def zip_members(file: pa.NativeFile) -> list[Member]:
    """The members of an archive, from its central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = read_range(file, tail_at, size - tail_at)
    at = tail.rfind(_END)
    while at >= 0 and (at + 22 > len(tail) or at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail)):
        at = tail.rfind(_END, 0, at)  # the same bytes inside the comment
    if at < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    count, length, start = struct.unpack_from("<10xHII", tail, at)
    if at >= 20 and tail[at - 20 : at - 16] == _LOCATOR:
        end64 = read_range(file, struct.unpack_from("<Q", tail, at - 12)[0], 56)
        if end64[:4] != _END64:
            raise ValueError("no ZIP64 end of central directory where its locator points")
        count, length, start = struct.unpack_from("<32xQQQ", end64)
    directory, members, place = read_range(file, start, length), [], 0
    for _ in range(count):
        if directory[place : place + 4] != _ENTRY:
            raise ValueError("broken central directory")
        flags, method, packed, full, name_length, extra_length, comment_length, header = struct.unpack_from("<8xHH8xIIHHH8xI", directory, place)
        name = directory[place + 46 : place + 46 + name_length]
        extra = directory[place + 46 + name_length : place + 46 + name_length + extra_length]
        while len(extra) >= 4:
            kind, length = struct.unpack_from("<HH", extra)
            if kind == 1:  # holds only the fields that did not fit
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, 4))
                full, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, header))
            extra = extra[4 + length :]
        members.append(Member(name.decode("utf-8" if flags & 0x800 else "cp437"), method, packed, full, header))
        place += 46 + name_length + extra_length + comment_length
    return members


def stored_start(file: pa.NativeFile, member: Member) -> int:
    """Where the bytes of a stored member begin in the archive."""
    if member.method != 0:
        raise ValueError(f"{member.name} is compressed and cannot be read by range")
    local = read_range(file, member.header, 30)
    if local[:4] != _LOCAL:
        raise ValueError(f"no local header for {member.name}")
    return member.header + 30 + sum(struct.unpack_from("<HH", local, 26))


def _record(key: str, url: str | None, payload: bytes, digest: str, original: str | None, date: str) -> bytes:
    """A response record, or a revisit of ``original`` that leaves the payload out; the HTTP header keeps its length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if original else 'response'}", f"WARC-Record-ID: <urn:page:{key}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if original:
        lines += [f"WARC-Refers-To: <urn:page:{original}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if original else http + payload
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame, folder: str, key_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    revisit_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page into archives under ``folder``; returns their paths (``archive``) and ``records``.

    Among pages with equal payloads of at least ``revisit_bytes`` the one with
    the largest key is a response and the others revisit it.  Null html is an
    empty payload.  A retried task writes new files; those of the lost attempt
    are not in the result, which is what readers go by.  Repeated rows have a
    record each, and without pages there are no archives.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(key_col).alias("key"), F.col(url_col).alias("url"), html.cast("binary").alias("payload"), F.sha1(html).alias("sha1"))
    shared = rows.filter(F.length("payload") >= revisit_bytes).groupBy("sha1").agg(F.max("key").alias("newest"), F.count("*").alias("n"))
    rows = rows.join(shared.filter("n > 1").drop("n"), "sha1", "left")
    original = F.when((F.length("payload") >= revisit_bytes) & (F.col("newest") != F.col("key")), F.col("newest").cast("string"))
    rows = rows.select(F.col("key").cast("string").alias("key"), "url", "payload", original.alias("original"))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        records = (tuple(v.as_py() for v in row) for batch in batches for row in zip(*batch.columns))
        record = next(records, None)
        while record is not None:
            name = f"pages-{uuid.uuid4().hex}.zip"
            index, at = [], 0
            with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while record is not None and at < archive_bytes:
                        key, url, payload, original = record
                        data = gzip.compress(_record(key, url, payload, base32_sha1(payload), original, date), 5)
                        member.write(data)
                        index.append(json.dumps({"offset": at, "length": len(data)}))
                        at += len(data)
                        record = next(records, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [len(index)]})

    return stored(rows.mapInArrow(write, "archive string, records long"), "archives")


def record_ranges(archives: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and ``length`` of every record, from the archives' directories and indexes."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = pafs.FileSystem.from_uri(path)
                with files.open_input_file(name) as file:
                    members = {m.name: m for m in zip_members(file)}
                    start = stored_start(file, members[RECORDS])
                    index = read_range(file, stored_start(file, members[INDEX]), members[INDEX].size)
                places = [json.loads(line) for line in index.splitlines()]
                yield pa.RecordBatch.from_pydict(
                    {"archive": [path] * len(places), "offset": [start + p["offset"] for p in places], "length": [p["length"] for p in places]}
                )

    return archives.select("archive").mapInArrow(locate, "archive string, offset long, length long")


def parse_record(data: bytes) -> dict[str, str | int | bytes | None]:
    """The fields of one record; the payload of a revisit is null."""
    head, _, block = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"no WARC record: {version[:20]!r}")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *([0-9]+)", http)
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": fields.get("warc-target-uri"),
        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if revisit else base32_sha1(payload),
        "payload_bytes": int(length[1]) if revisit and length else len(payload),
        "payload": None if revisit else payload,
    }


def read_records(archives: DataFrame) -> DataFrame:
    """Every record of the archives whose paths ``archives`` lists.

    Digest and length of a response are those of the payload as read; of a
    revisit, those its header states for the payload it leaves out.  Repeated paths
    give their records again; without archives there are no rows.

    Each task reads about READ_BYTES of an archive.  Their number is given, as the
    rows that say where the records lie are too small for Spark to judge by.
    """
    ranges = record_ranges(archives).withColumn("piece", F.floor(F.col("offset") / READ_BYTES))
    tasks = ranges.groupBy("archive").agg(F.max("piece").alias("last")).agg(F.sum(F.col("last") + 1)).first()[0] or 1
    ranges = ranges.repartition(tasks, "archive", "piece").sortWithinPartitions("archive", "offset").drop("piece")
    names = ["record_id", "record_type", "refers_to", "target_uri", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            for start in range(0, len(batch), 500):
                found = []
                for archive, offset, length in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    if archive != path:
                        if file is not None:
                            file.close()
                        files, name = pafs.FileSystem.from_uri(archive)
                        path, file = archive, files.open_input_file(name)
                    found.append(parse_record(gzip.decompress(read_range(file, offset, length))))
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in found], k) for n, k in zip(names, kinds)], names)
        if file is not None:
            file.close()

    return ranges.mapInArrow(fetch, ", ".join(f"{n} string" for n in names[:5]) + ", payload_bytes long, payload binary")
