"""Web pages in WARC records, packed in ZIP archives that are read by ranges.

A package is a ZIP file with two stored members: the records, each compressed
on its own, and an index with the place of every record. Because the members
are stored, a record can be read at its offset without unpacking anything.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import open_storage
from revlens.session import materialize, new_work_path

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
RANGE_BYTES = 4 << 20  # neighbouring records are fetched together up to this size
PAGE = "urn:page:"


# Writing


def warc_record(row: dict) -> bytes:
    """One page as a compressed record; a revisit holds the headers without the payload."""
    revisit = row["refers_to"] is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{'' if row['id'] is None else row['id']}>",
        "WARC-Date": row["date"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if row["url"]:
        headers["WARC-Target-URI"] = quote(row["url"], safe=punctuation)
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<{PAGE}{row['refers_to']}>"
    else:
        block += row["payload"]
    headers["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


def mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add refers_to: the largest id with an equal payload, where that is another page.

    Payloads below ``min_bytes`` are never shared. Only digests are grouped.
    """
    copies = (
        pages.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    path = new_work_path(pages.sparkSession, "shared-payloads")
    copies.select("digest", "first").write.parquet(path)  # stored, so that its size is known to the join
    joined = pages.join(pages.sparkSession.read.parquet(path), "digest", "left")
    return joined.withColumn("refers_to", F.when(F.col("first") != F.col("id"), F.col("first"))).drop("first")


def write_packages(
    pages: DataFrame,
    folder: str,
    date: str,
    min_revisit_bytes: int = 1000,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page into packages below ``folder``; returns their paths.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the largest id is stored, the others refer to it. A null page is stored as
    an empty payload, repeated rows are stored each, and a page without an id
    is always a response that reads back without one. Tasks name their files
    anew, and only finished ones are returned.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
        F.lit(date).alias("date"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_storage(folder)
        files.create_dir(root)
        name, index = f"{uuid.uuid4().hex}.wacz", []
        with files.open_output_stream(f"{root}/{name}") as target, zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                at = 0
                for batch in batches:
                    for row in batch.to_pylist():
                        record = warc_record(row)
                        records.write(record)
                        index.append(json.dumps({"url": row["url"], "offset": at, "length": len(record)}))
                        at += len(record)
            package.writestr(INDEX, "\n".join(index))
        if index:
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}"}])

    return materialize(mark_revisits(rows, min_revisit_bytes).mapInArrow(write, "path string"))


# Reading


def zip_members(source: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(offset of the data, length) of every stored member, from the central directory.

    Sizes and offsets beyond 32 bits are taken from the ZIP64 records.
    """
    size = source.size()
    tail_start = max(0, size - 65557)  # the end record and the longest comment
    source.seek(tail_start)
    tail = source.read()
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack_from("<10xHII", tail, end)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):
        (at,) = struct.unpack_from("<8xQ", tail, tail.rindex(b"PK\6\7", 0, end))
        source.seek(at)
        count, length, start = struct.unpack_from("<32xQQQ", source.read(56))
    source.seek(start)
    directory, at, members = source.read(length), 0, {}
    for _ in range(count):
        method, packed, plain, n, extra_n, comment_n, header = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + n].decode()
        extra = directory[at + 46 + n : at + 46 + n + extra_n]
        while len(extra) >= 4:
            kind, width = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: only the fields that did not fit, in this order
                wide = iter(struct.unpack_from(f"<{width // 8}Q", extra, 4))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            extra = extra[4 + width :]
        if method == zipfile.ZIP_STORED:
            source.seek(header)
            name_n, more_n = struct.unpack("<26xHH", source.read(30))
            members[name] = (header + 30 + name_n + more_n, packed)
        at += 46 + n + extra_n + comment_n
    return members


def record_ranges(path: str) -> list[dict]:
    """Ranges of whole records in a package, from its index, each a few megabytes long."""
    files, name = open_storage(path)
    with files.open_input_file(name) as source:
        members = zip_members(source)
        start, length = members[INDEX]
        source.seek(start)
        entries = [json.loads(line) for line in source.read(length).splitlines()]
    ranges: list[dict] = []
    for entry in entries:
        at = members[RECORDS][0] + entry["offset"]
        if not ranges or ranges[-1]["offset"] + sum(ranges[-1]["lengths"]) != at or at - ranges[-1]["offset"] > RANGE_BYTES:
            ranges.append({"path": path, "offset": at, "lengths": []})
        ranges[-1]["lengths"].append(entry["length"])
    return ranges


def page_number(uri: str) -> int | None:
    number = uri.strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def parse_record(packed: bytes) -> dict:
    """Fields of a response or revisit record; sizes and digests are of the full payload."""
    head, _, block = gzip.decompress(packed).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    declared = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return {
        "page_id": page_number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": int(declared["Content-Length"]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
        "refers_to": page_number(fields["WARC-Refers-To"]) if revisit else None,
        "payload": None if revisit else payload,
    }


RECORD = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of packages (column ``path``), one row each; revisits have no payload.

    Indexes are read first; the ranges they name are then dealt over all
    tasks, so one large package is read by many.
    """
    schema = RECORD if with_payload else RECORD.remove(len(RECORD) - 1)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                if ranges := record_ranges(path):
                    yield pa.RecordBatch.from_pylist(ranges)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                files, name = open_storage(part["path"])
                with files.open_input_file(name) as source:
                    source.seek(part["offset"])
                    records = [parse_record(source.read(length)) for length in part["lengths"]]
                yield pa.RecordBatch.from_pylist(records, schema)

    ranges = materialize(packages.mapInArrow(locate, "path string, offset long, lengths array<long>"))
    types = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    tasks = max(1, min(ranges.count(), 10 * packages.sparkSession.sparkContext.defaultParallelism))
    return ranges.repartition(tasks).mapInArrow(read, types + ", payload binary" * with_payload)
