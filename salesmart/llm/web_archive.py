"""Web pages in WARC files inside ZIP packages, written and read without unpacking.

A package stores, uncompressed, ``archive/pages.warc.gz`` with one gzip member
per record and ``indexes/records.jsonl`` with each record's place in it.  The
reader finds both through the package's central directory, in its ZIP64 form
where needed, and fetches byte ranges of single records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import locate, publish
from salesmart.runtime import materialize

ARCHIVE, INDEX = "archive/pages.warc.gz", "indexes/records.jsonl"
_RECORD_ID = re.compile(r"<urn:page:(-?\d+)>")
RECORDS = "page_id long, url string, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary"


def mark_repeats(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to``: of equal payloads of at least
    ``least_bytes``, the smallest ``page_id``, null on that page itself."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    read = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    long_enough = read.where(F.length("payload") >= least_bytes)
    shared = long_enough.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return read.join(shared, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def _record(page_id, url, payload: bytes, refers_to, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    name = lambda number: f"<urn:page:{'' if number is None else number}>"
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}"]
    head += [f"WARC-Target-URI: {target}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {name(refers_to)}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The columns of RECORDS from one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda key: int(m[1]) if (m := _RECORD_ID.fullmatch(fields.get(key, ""))) else None
    response = fields["WARC-Type"] == "response"
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": len(payload) if response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "refers_to": number("WARC-Refers-To"),
        "payload": payload if response else None,
    }


def write_packages(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one package per partition; returns ``path`` and ``n_records`` of each.

    A page whose content another page has too becomes a revisit record of the one
    with the smallest ``page_id``.  Null html is an empty payload.  Every row is
    written, rows with a repeated ``page_id`` or none included.  ``date`` stands in
    every record, as the pages carry no capture time.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = locate(folder)
        store.create_dir(root)
        path = f"{root}/pages-{task.partitionId():06d}.wacz"
        unfinished, places, at = f"{path}.attempt-{task.taskAttemptId()}", [], 0
        with store.open_output_stream(unfinished) as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
            with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                for rows in batches:
                    for row in rows.to_pylist():
                        packed = gzip.compress(_record(**row, date=date), 4, mtime=0)
                        archive.write(packed)
                        places.append(json.dumps({"page": row["page_id"], "offset": at, "length": len(packed)}))
                        at += len(packed)
            package.writestr(INDEX, "\n".join(places))
        if places:
            publish(store, unfinished, path)
            yield pa.record_batch([pa.array([path]), pa.array([len(places)])], names=["path", "n_records"])
        else:
            store.delete_file(unfinished)

    return materialize(mark_repeats(pages).mapInArrow(write, "path string, n_records long"), "web-packages")


class Package:
    """Stored members of a ZIP file by name, read in ranges."""

    def __init__(self, file, size: int):
        self._file = file
        self.members = dict(self._directory(size))

    def _read(self, at: int, length: int) -> bytes:
        self._file.seek(at)
        return self._file.read(length)

    def _directory(self, size: int) -> Iterator[tuple[str, tuple[int, int]]]:
        """Name, place of the local header and length of each stored member."""
        tail_at = max(0, size - 65_557)  # the end record and the longest comment
        tail = self._read(tail_at, size - tail_at)
        end = tail.rindex(b"PK\5\6")
        length, start = struct.unpack_from("<II", tail, end + 12)
        locator = tail_at + end - 20
        if locator >= 0 and (found := self._read(locator, 20))[:4] == b"PK\6\7":
            length, start = struct.unpack_from("<QQ", self._read(struct.unpack_from("<Q", found, 8)[0], 56), 40)
        entries, at = self._read(start, length), 0
        while entries[at : at + 4] == b"PK\1\2":
            method, packed, whole, n_name, n_extra, n_comment = *struct.unpack_from("<H", entries, at + 10), *struct.unpack_from("<IIHHH", entries, at + 20)
            header = struct.unpack_from("<I", entries, at + 42)[0]
            name = entries[at + 46 : at + 46 + n_name].decode()
            extra, n = entries[at + 46 + n_name : at + 46 + n_name + n_extra], 0
            while n + 4 <= len(extra):
                kind, n_field = struct.unpack_from("<HH", extra, n)
                if kind == 1:  # 64-bit values, present for those fields only that are full
                    large = iter(struct.unpack_from(f"<{n_field // 8}Q", extra, n + 4))
                    whole, packed, header = (next(large) if v == 0xFFFFFFFF else v for v in (whole, packed, header))
                n += 4 + n_field
            if method == 0:
                yield name, (header, packed)
            at += 46 + n_name + n_extra + n_comment

    def start(self, name: str) -> int:
        """Where the bytes of a member begin in the file."""
        header = self.members[name][0]
        return header + 30 + sum(struct.unpack("<HH", self._read(header + 26, 4)))

    def read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        return self._read(self.start(name) + offset, self.members[name][1] - offset if length is None else length)


def read_packages(spark: SparkSession, folder: str, packages: DataFrame) -> DataFrame:
    """The records of all packages, each fetched by its range; revisits have no payload."""
    paths = [r.path for r in packages.select("path").collect()]  # one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        store, _ = locate(folder)
        for rows in batches:
            for path in rows.column("path").to_pylist():
                with store.open_input_file(path) as file:
                    package = Package(file, file.size())
                    archive, found = package.start(ARCHIVE), []
                    for line in package.read(INDEX).splitlines():
                        place = json.loads(line)
                        file.seek(archive + place["offset"])
                        found.append(parse_record(gzip.decompress(file.read(place["length"]))))
                        if len(found) == 500:
                            yield pa.RecordBatch.from_pylist(found, schema=kinds)
                            found = []
                    yield pa.RecordBatch.from_pylist(found, schema=kinds)

    listed = spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)), "path")
    return listed.mapInArrow(read, RECORDS)
