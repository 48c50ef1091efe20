"""Archives read back through the index against the pages themselves."""

import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillflow.llm.capture_index import archived_pages, find_captures, write_index
from tillflow.llm.warc import address_key, page_address, read_records, write_archive


def expected(pages):
    first = {}
    for page, html in pages:
        first[html or ""] = min(page, first.get(html or "", page))
    return Counter((page, len((html or "").encode()),
                    base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode(),
                    "response" if first[html or ""] == page else "revisit",
                    None if first[html or ""] == page else first[html or ""]) for page, html in pages)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_pages_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()]
    assert Counter(map(tuple, archived_pages(spark, folder).collect())) == expected(pages)


# Made up for the test: addresses and pages that could break a record or a line of the index.
PAGES = [(1, "https://a.example.com/x", "same"), (2, "http://a.example.com/x", "same"), (3, None, None), (4, "", ""),
         (5, "https://b.example.com/a b\r\nX: y\tz", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n"), (6, "no-host", "é\x00"),
         (7, "https://A.Example.com/x", "other"), (8, "ftp://b.example.com:21?q#f", "y" * 300_000)]


def test_odd_pages_small_files_and_blocks(spark, scratch_dir):
    folder = f"file:{scratch_dir}/small-archive"
    many = [(100 + i, "https://hot.example.com/same", f"page {i}") for i in range(200)]
    pages = spark.createDataFrame(PAGES + many, "page_id long, url string, html string")
    captures = write_archive(pages, folder, smallest=1, archive_bytes=2000)
    assert captures.count() == len(PAGES + many) and captures.select("file").distinct().count() > 10
    shards = write_index(captures, folder, block_lines=7)
    key = address_key(page_address(F.col("url"), F.col("page_id"))).alias("key")
    found = find_captures(pages.select(key).union(spark.createDataFrame([("zz)/",), ("",), (None,)], "key string")),
                          shards, folder)
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, captures.collect()))
    records = {int(r.page): r for r in read_records(found, folder).collect()}
    for page, _, html in PAGES + many:
        assert records[page].payload is None if page == 2 else records[page].payload.decode() == (html or "")
    assert [records[i].record_type for i in (1, 2, 3, 4)] == ["response", "revisit", "response", "response"]
    assert records[3].address == "urn:page:3" and records[5].address == "https://b.example.com/a%20b%20%20X:%20y%20z"
    one = find_captures(spark.createDataFrame([("com,example,a)/x",)], "key string"), shards, folder)
    assert sorted(r.page for r in read_records(one, folder).collect()) == ["1", "2", "7"]


def test_files_are_plain_archives(spark, scratch_dir):
    """Any reader that unpacks a file sees whole records, one after the other."""
    import pathlib
    folder = f"{scratch_dir}/plain-archive"
    write_archive(spark.createDataFrame([(1, "https://a.example.com/", "hello")], "page_id int, url string, html string"), folder)
    text = b"".join(gzip.decompress(p.read_bytes()) for p in pathlib.Path(folder, "records").glob("*.warc.gz"))
    about, response, rest = text.split(b"WARC/1.1\r\n")[1:] + [b""]
    assert about.startswith(b"WARC-Type: warcinfo") and response.startswith(b"WARC-Type: response") and rest == b""
    assert response.endswith(b"\r\n\r\nhello\r\n\r\n")


def test_no_pages(spark, scratch_dir):
    folder = f"{scratch_dir}/empty-archive"
    pages = spark.createDataFrame([], "page_id long, url string, html string, key int, file string")
    captures = write_archive(pages, folder)
    assert read_records(find_captures(captures, write_index(captures, folder), folder), folder).count() == 0
