"""Web archives: pages written as WARC records and read back by range.

Each record is a gzip member of its own, so it can be read alone.  Every task
writes its own files and returns where each record lies; these rows are stored as
a table, which names the files of finished tasks only.  What a lost executor left
behind is thus never read.

The folder of an archive must be one that pyarrow can open from all executors: a
shared mount, S3, Google Cloud Storage or HDFS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.plans.storage import replace_table

ARCHIVE_BYTES = 1 << 30
# Ranges of one file that are read by the same task, and at once.
_SHARE_BYTES, _READ_BYTES = 64 << 20, 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_NAME = "urn:page:"
CAPTURE = "key string, file string, at long, length long"


def open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of ``folder`` and the path in it."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def page_address(url: Column, page: Column) -> Column:
    """The address under which a page is stored: its URL without white space, or else its record's name."""
    clean = F.regexp_replace(F.trim(url.cast("string")), r"[\s\p{Cntrl}]", "%20")
    return F.when(clean != "", clean).otherwise(F.concat(F.lit(_RECORD_NAME), F.coalesce(page.cast("string"), F.lit(""))))


def address_key(address: Column) -> Column:
    """The sort key of an address: the host's parts from right to left, then the path; any scheme.

    All pages of a domain, and of a host within it, lie side by side in this order.
    """
    parts = r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*://)?([^/?#]*)(.*)$"
    host = F.split(F.lower(F.regexp_extract(address, parts, 1)), r"\.")
    return F.concat(F.array_join(F.reverse(host), ","), F.lit(")"), F.regexp_extract(address, parts, 2))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    whole = f"WARC/1.1\r\nWARC-Type: {kind}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(whole) + packer.flush()


def page_record(page: str, address: str, payload: bytes, original: str | None, date: str) -> bytes:
    """The record of one page: a response, or a revisit of the page ``original`` with the same payload."""
    headers = {"WARC-Record-ID": f"<{_RECORD_NAME}{urllib.parse.quote(page)}>", "WARC-Target-URI": address, "WARC-Date": date,
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
               "Content-Type": "application/http; msgtype=response"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if original is None:
        return _record("response", headers, http + payload)
    headers |= {"WARC-Refers-To": f"<{_RECORD_NAME}{urllib.parse.quote(original)}>", "WARC-Profile": _PROFILE}
    return _record("revisit", headers, http)


def parse_record(member: bytes) -> dict:
    """A page's record: ``page, address, record_type, refers_to, payload_digest, payload_bytes, payload``.

    A revisit has no payload of its own; its digest and size are those of the full one.
    """
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    whole = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if whole and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")

    def name(field: str) -> str | None:
        return urllib.parse.unquote(fields[field][1 + len(_RECORD_NAME):-1]) if field in fields else None
    return {"page": name("WARC-Record-ID"), "address": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": name("WARC-Refers-To"), "payload_digest": digest, "payload_bytes": size,
            "payload": payload if whole else None}


class _Archive:
    """Record files of one task; a new one is begun when a file is full."""

    def __init__(self, folder: str, date: str, largest: int):
        self._files, self._folder = open_folder(folder)
        self._date, self._largest, self._out = date, largest, None
        self.file, self.at = "", 0

    def add(self, record: bytes) -> tuple[str, int, int]:
        if self._out is None or self.at + len(record) > self._largest:
            self.close()
            self._files.create_dir(self._folder, recursive=True)
            self.file, self.at = f"{uuid.uuid4().hex}.warc.gz", 0
            self._out = self._files.open_output_stream(f"{self._folder}/{self.file}", compression=None)
            about = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": self._date,
                     "Content-Type": "application/warc-fields"}
            self._put(_record("warcinfo", about, b"format: WARC File Format 1.1\r\n"))
        place = self.file, self.at, len(record)
        self._put(record)
        return place

    def _put(self, record: bytes) -> None:
        self._out.write(record)
        self.at += len(record)

    def close(self) -> None:
        if self._out is not None:
            self._out.close()


def mark_revisits(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """``page, address, html`` of every page and ``original``, the page that it revisits or null.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with the
    smallest ``page_id`` is stored whole, the others revisit it.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    stored = pages.select("page_id", page_address(F.col("url"), F.col("page_id")).alias("address"), html.alias("html"),
                          F.sha2(html, 256).alias("payload"))
    first = (stored.where(F.octet_length("html") >= smallest).groupBy("payload")
             .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    return stored.join(first, "payload", "left").select(
        F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("page"), "address", "html",
        F.when(revisits, F.col("original").cast("string")).alias("original"))


def write_archive(pages: DataFrame, folder: str, smallest: int = 0, captured: datetime | None = None,
                  archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id, url, html``) and return where they lie.

    The returned rows (``key, file, at, length``) are stored in ``folder``.  A null
    ``html`` is an empty page; a page without an address is stored under its record's
    name.  ``page_id`` should be unique: rows that repeat it are stored each, under one
    record name, and where it belongs to the whole copy of a payload all are whole.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Archive(f"{folder}/records", date, archive_bytes)
        for batch in batches:
            rows = zip(*(batch.column(i) for i in range(1, batch.num_columns)))
            places = [archive.add(page_record(page.as_py(), address.as_py(), html.as_py().encode(), original.as_py(), date))
                      for page, address, html, original in rows]
            files, starts, lengths = zip(*places) if places else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(files, pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())],
                names=["key", "file", "at", "length"])
        archive.close()

    rows = mark_revisits(pages, smallest).select(address_key(F.col("address")).alias("key"), "page", "address", "html",
                                                 "original")
    return replace_table(rows.mapInArrow(write, CAPTURE), f"{folder}/captures")


def read_records(captures: DataFrame, folder: str, payload: bool = True) -> DataFrame:
    """The records at ``captures`` (``file, at, length``) of the archive in ``folder``; see ``parse_record``.

    Each task takes a stretch of a file and reads records that lie side by side at once.
    """
    columns = ("page string, address string, record_type string, refers_to string, payload_digest string, "
               "payload_bytes long" + ", payload binary" * payload)
    names = [c.split()[0] for c in columns.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(f"{folder}/records")
        name, source, start, held = None, None, 0, b""
        for batch in batches:
            places = list(zip(*(batch.column(i).to_pylist() for i in range(3))))
            found, size = [], 0
            for i, (file, at, length) in enumerate(places):
                if file != name:
                    name, source, start, held = file, files.open_input_file(f"{root}/{file}"), 0, b""
                if at + length > start + len(held):
                    end = at + length
                    for other, other_at, other_length in places[i + 1:]:
                        if (other, other_at) != (file, end) or end + other_length > at + _READ_BYTES:
                            break
                        end += other_length
                    start, held = at, source.read_at(end - at, at)
                found.append(parse_record(held[at - start:at - start + length]))
                size += found[-1]["payload_bytes"] * payload
                if size > _READ_BYTES:
                    yield _table(found, names)
                    found, size = [], 0
            yield _table(found, names)

    share = F.floor(F.col("at") / _SHARE_BYTES)
    # Records are far larger than the rows that point to them: with a fixed number of
    # tasks, adaptive execution does not join these into a few long ones.
    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return captures.select("file", "at", "length").repartition(tasks, "file", share).sortWithinPartitions(
        "file", "at").mapInArrow(read, columns)


def _table(records: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in records], kinds.get(n, pa.string())) for n in names],
                                      names=names)
