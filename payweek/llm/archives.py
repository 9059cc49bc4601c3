"""Web archives packaged as ZIP files: written by Spark tasks, read in place.

A package holds a WARC file of gzip members, one a record, and an index of
their offsets, both stored without further compression.  The reader parses the
ZIP directory at the end of a package (ZIP64 too), finds the stored members,
and cuts the WARC file into ranges along its index.  Ranges are spread over
the cluster and read directly; nothing is extracted.

Files are opened through pyarrow's file systems, so a folder can be a local or
shared path or an object store that every executor reaches.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RANGE_BYTES = 8 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


# Writing

def record_bytes(page: dict, date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, with the length of
    the payload it leaves out."""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n".encode()
    block = http if revisit else http + page["payload"]
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page['page_id']}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", page["url"] or ""),
              "WARC-Payload-Digest": f"sha1:{page['digest']}",
              "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else "", "WARC-Profile": PROFILE if revisit else "",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value != "")
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def package_writer(folder: str):
    """Write each partition as one package and return its path.  The name is
    new for each attempt, so a repeated task leaves the named files whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in rows_of(batch))
        first = next(pages, None)
        if first is None:
            return
        system, base = opened(folder)
        system.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.wacz"
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        index, offset = [], 0
        with system.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            with package.open(DATA, "w", force_zip64=True) as warc:
                for page in chain_one(first, pages):
                    packer = zlib.compressobj(6, wbits=31)
                    member = packer.compress(record_bytes(page, date)) + packer.flush()
                    warc.write(member)
                    index.append((page["url"] or "", offset, len(member)))
                    offset += len(member)
            with package.open(INDEX, "w", force_zip64=True) as lines:
                stamp = re.sub(r"\D", "", date)
                for url, at, length in sorted(index):
                    entry = json.dumps({"url": url, "offset": at, "length": length, "filename": os.path.basename(DATA)})
                    lines.write(f"{re.sub(r'\s', '', url) or '-'} {stamp} {entry}\n".encode())
        yield pa.record_batch({"path": [f"{folder}/{name}"], "records": pa.array([len(index)], pa.int64())})

    def rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
        for i in range(batch.num_rows):
            page = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            payload = (page.pop("html") or "").encode()
            yield page | {"payload": payload, "digest": base64.b32encode(bytes.fromhex(page["sha1"])).decode()}

    def chain_one(first: dict, rest: Iterator[dict]) -> Iterator[dict]:
        yield first
        yield from rest
    return run


def write_packages(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html; other columns are ignored) as
    packages in ``folder``, one a partition; returns (path, records), which
    names the files to read.  Evaluate the result once and keep it.

    The payload is the html in UTF-8, empty if null.  Of equal payloads of at
    least ``revisit_bytes`` bytes, only the one with the largest page_id is
    written; the others refer to it."""
    sized = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    keepers = pages.select("page_id", F.coalesce("html", F.lit("")).alias("html")).where(
        F.octet_length("html") >= revisit_bytes).groupBy(F.sha1("html").alias("sha1")).agg(F.max("page_id").alias("keeper"))
    return (sized.join(keepers, "sha1", "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("keeper"), F.col("keeper"))).drop("keeper")
            .mapInArrow(package_writer(folder), "path string, records long"))


# Reading

def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int, int]]:
    """Name -> (offset of the data, length, method) from the ZIP directory."""
    size = file.size()
    tail_at = max(0, size - 65_557 - 20)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: no directory at its end")
    count, length, start = struct.unpack_from("<10xHII", tail, end)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        at = struct.unpack_from("<8xQ", tail, end - 20)[0]
        count, length, start = struct.unpack("<32xQQQ", file.read_at(56, at))
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        method, packed, plain, name_size, extra_size, note_size, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, spot = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while spot + 4 <= len(extra):
            kind, width = struct.unpack_from("<HH", extra, spot)
            if kind == 1:  # ZIP64: only the fields that do not fit above, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, spot + 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            spot += 4 + width
        names, extras = struct.unpack("<26xHH", file.read_at(30, header))
        members[name] = header + 30 + names + extras, packed, method
        at += 46 + name_size + extra_size + note_size
    return members


def stored_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of whole records in the WARC members of each package.  A member
    that no index covers is one range."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, name = opened(path)
            with system.open_input_file(name) as file:
                members = {k: v for k, v in zip_members(file).items() if v[2] == 0}
                offsets: dict[str, list[int]] = {}
                for index, (start, length, _) in members.items():
                    if index.endswith(".cdxj"):
                        for line in file.read_at(length, start).splitlines():
                            entry = json.loads(line[line.index(b"{"):])
                            offsets.setdefault(entry["filename"], []).append(int(entry["offset"]))
                found = []
                for member, (start, length, _) in members.items():
                    if member.endswith((".warc.gz", ".warc")):
                        cut = 0
                        for at in [*sorted(offsets.get(os.path.basename(member), [])), length]:
                            if at - cut >= RANGE_BYTES or at == length > cut:
                                found.append((path, start + cut, start + at))
                                cut = at
            columns = list(zip(*found)) or [[]] * 3
            yield pa.record_batch([pa.array(columns[0], pa.string()), *(pa.array(x, pa.int64()) for x in columns[1:])],
                                  names=["path", "start", "end"])


def plain_bytes(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Unpacked content of a range of gzip members (or of plain bytes), piece by piece."""
    unpacker, gzip = None, file.read_at(2, start) == b"\x1f\x8b"
    while start < end:
        data = file.read_at(min(1 << 20, end - start), start)
        start += len(data)
        while data and gzip:
            unpacker = unpacker or zlib.decompressobj(31)
            yield unpacker.decompress(data)
            data = unpacker.unused_data
            if unpacker.eof:
                unpacker = None
        yield data


def parsed_records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each WARC record."""
    buffer = bytearray()

    def fill(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            buffer.extend(piece)
        return True

    while fill(lambda: b"\r\n\r\n" in buffer):
        head = buffer.index(b"\r\n\r\n")
        lines = buffer[:head].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        end = head + 4 + int(fields["content-length"])
        if not fill(lambda: len(buffer) >= end + 4):
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, bytes(buffer[head + 4:end])
        del buffer[:end + 4]


RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("refers_to", pa.string()), ("payload", pa.binary())])


def described(fields: dict[str, str], block: bytes) -> dict:
    """A record's row; the payload of a response must match its digest."""
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    whole = fields["warc-type"] != "revisit"
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if whole and digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
        raise ValueError(f"record {fields.get('warc-record-id')} does not match its digest")
    return {"record_id": fields.get("warc-record-id"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
            "payload_digest": digest or None, "payload_bytes": len(payload) if whole else int(length[1]) if length else None,
            "refers_to": fields.get("warc-refers-to"), "payload": payload if whole else None}


def range_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            system, name = opened(row["path"])
            with system.open_input_file(name) as file:
                found, held = [], 0
                for fields, block in parsed_records(plain_bytes(file, row["start"], row["end"])):
                    found.append(described(fields, block))
                    held += len(block)
                    if held > RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(found, RECORDS)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, RECORDS)


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in ``path``: record_id, record_type,
    url, payload_digest, payload_bytes, refers_to, payload (null for a revisit)."""
    ranges = packages.select("path").mapInArrow(stored_ranges, "path string, start long, end long")
    # A range is a small row with much to read: a fixed number of partitions keeps Spark from joining them.
    parts = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(parts, "path", "start").mapInArrow(
        range_records, "record_id string, record_type string, url string, payload_digest string, payload_bytes long, "
                       "refers_to string, payload binary")
