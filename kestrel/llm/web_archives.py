"""Web pages as WARC records in ZIP-packaged archives, written and read in parallel.

An archive is a ZIP file whose members are stored, not compressed: ``archive/data.warc.gz`` holds the
records, each a gzip member of its own, and ``indexes/index.cdxj`` tells where each begins. Because members
are stored, a record is read as a byte range of the ZIP file; nothing is extracted.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.storage import shared_folder, stored

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: An archive is closed, and the next one begun, beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Neighbouring records are read together up to this size.
RANGE_BYTES = 4 << 20
#: Equal payloads shorter than this are stored each time.
REVISIT_BYTES = 1000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "record_id string, record_type string, url string, payload_bytes long, payload_digest string, refers_to string, payload binary"


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI; a plain path is local."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def _line(text: str | None) -> str:
    return " ".join((text or "").split())


def warc_record(page_id, url: str | None, payload: bytes, refers_to, now: str) -> bytes:
    """One record; a revisit keeps the HTTP headers, with the payload's length, but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {now}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_line(url)}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORDS`` for one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    name = lambda key: fields[key].strip("<>") if key in fields else None
    digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
    if fields["warc-type"] == "revisit":
        size = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        payload = None
    else:
        size, found = len(payload), hashlib.sha1(payload).hexdigest()
        if found != digest:
            raise ValueError(f"payload of {name('warc-record-id')} has digest {found}, its header says {digest}")
    return name("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), size, digest, name("warc-refers-to"), payload


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write every page as a record into archives in ``folder``; returns their paths (column ``archive``).

    Of equal payloads of at least ``REVISIT_BYTES`` bytes, the page with the largest id is a response and the
    others revisit it. A null html is an empty payload. Each task writes archives of its own under new names,
    so an attempt that was lost or repeated leaves a file that nothing refers to.
    """
    payload = F.encode(F.coalesce(html_col, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.when(F.octet_length(payload) >= REVISIT_BYTES, F.sha1(payload)).alias("digest"))
    shared = rows.where("digest is not null").groupBy("digest").agg(F.max("id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared.select("digest", "kept"), "digest", "left").select(
        "id", "url", "payload", F.when(F.col("id") != F.col("kept"), F.col("kept")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(4))))
        paths = []
        while (first := next(records, None)) is not None:
            paths.append(f"{folder.rstrip('/')}/{uuid.uuid4().hex}.zip")
            _write_archive(paths[-1], first, records)
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["archive"])

    system, path = opened(folder)
    system.create_dir(path, recursive=True)
    return stored(rows.mapInArrow(write, "archive string"))


def _write_archive(uri: str, first: tuple, records: Iterator[tuple]) -> None:
    """Fill one archive with ``first`` and what follows, up to its size limit."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    system, path = opened(uri)
    index, at, row = io.StringIO(), 0, first
    with system.open_output_stream(path) as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(DATA, "w", force_zip64=True) as out:
            while row is not None:
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                page_id, url, payload, refers_to = row
                packed = packer.compress(warc_record(page_id, url, payload, refers_to, now)) + packer.flush()
                out.write(packed)
                index.write(f"{_line(url).replace(' ', '%20') or '-'} {json.dumps({'id': page_id, 'offset': at, 'length': len(packed)})}\n")
                at += len(packed)
                row = next(records, None) if at < ARCHIVE_BYTES else None
        archive.writestr(INDEX, index.getvalue())


def zip_members(source, size: int) -> dict[str, tuple[int, int]]:
    """(offset, length) of each stored member's data in a ZIP file; reads only its directories.

    ``source`` has ``read_at(length, offset)``. Offsets, sizes and counts that do not fit the plain fields are
    taken from the ZIP64 records.
    """
    tail_at = max(0, size - 65_557)
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        wide_at, = struct.unpack_from("<Q", tail, end - 12)
        length, start = struct.unpack_from("<QQ", source.read_at(56, wide_at), 40)
    directory, at, out = source.read_at(length, start), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, size_ = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{size_ // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + size_:]
        if method != 0:
            raise ValueError(f"member {name} is compressed, so it has no byte ranges to read")
        local_name, local_extra = struct.unpack("<HH", source.read_at(4, header + 26))
        out[name] = header + 30 + local_name + local_extra, packed
        at += 46 + name_size + extra_size + note_size
    return out


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of whole records in each archive: by its index, or the whole data member without one."""
    for batch in batches:
        for uri in batch.column(0).to_pylist():
            system, path = opened(uri)
            out = []
            with system.open_input_file(path) as source:
                members = zip_members(source, source.size())
                for name, (start, length) in members.items():
                    if not name.startswith("archive/"):
                        continue
                    cuts = [0]
                    if name == DATA and INDEX in members:
                        lines = source.read_at(*members[INDEX][::-1]).decode().splitlines()
                        for offset in sorted(json.loads(x.partition(" ")[2])["offset"] for x in lines):
                            if offset - cuts[-1] >= RANGE_BYTES:
                                cuts.append(offset)
                    out += [(uri, start + a, b - a) for a, b in zip(cuts, [*cuts[1:], length]) if b > a]
            uris, starts, lengths = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(uris, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                                             ["archive", "start", "length"])


def _unpacked(source, start: int, length: int) -> Iterator[bytes]:
    """The records in a range, one gzip member each, read piece by piece."""
    end, held, packer, out = start + length, b"", zlib.decompressobj(31), []
    while start < end or held:
        if not held:
            held = source.read_at(min(1 << 20, end - start), start)
            start += len(held)
            if not held:
                raise ValueError("the archive ends within a record")
        out.append(packer.decompress(held))
        held = packer.unused_data
        if packer.eof:
            yield b"".join(out)
            packer, out = zlib.decompressobj(31), []


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in RECORDS.split(", ")]
    kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]

    def packed(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    for batch in batches:
        for uri, start, length in zip(*(batch.column(i).to_pylist() for i in range(3))):
            system, path = opened(uri)
            rows, size = [], 0
            with system.open_input_file(path) as source:
                for data in _unpacked(source, start, length):
                    rows.append(parse_record(data))
                    size += len(data)
                    if size > RANGE_BYTES:
                        yield packed(rows)
                        rows, size = [], 0
            if rows:
                yield packed(rows)


def read_archives(archives: DataFrame) -> DataFrame:
    """All records of the archives in column ``archive``, with the columns of ``RECORDS``.

    Each archive's directory and index give byte ranges, which are dealt out to tasks; a range is
    read straight from the ZIP file. Payload digests are checked. A revisit has no payload of its own.
    """
    ranges = archives.select("archive").mapInArrow(_ranges, "archive string, start long, length long")
    return ranges.repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(_records, RECORDS)


def pages_through_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all ``pages`` in the session's shared folder and report the records read back.

    Columns: page_id, payload_bytes, payload_digest (hex SHA-1), record_type, refers_to (page_id).
    """
    archives = write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}")
    number = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) as bigint)")
    return read_archives(archives).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                                          "record_type", number("refers_to").alias("refers_to"))
