"""A two-level index that finds the records of an archive by address.

Captures are sorted by their key, in which a host's parts stand from right to
left.  Each task writes one shard: compressed blocks of sorted lines, and a sparse
directory with the first key and the place of every block.  A look-up picks the
shard by its first and last key, searches the directory by halving, and reads only
the blocks that can hold the key.  No one holds more than one shard's directory.
"""

from __future__ import annotations

import functools
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.warc import CAPTURE, address_key, open_folder, page_address, read_records, write_archive
from tillflow.plans.storage import replace_table
from tillflow.session import run_folder
from tillflow.sources.tables import read_table

BLOCK_LINES = 3000
# Look-ups in one shard are shared among so many tasks.
_SLICES = 4


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Index ``captures`` (``key, file, at, length``); the returned list of shards is stored in ``folder``.

    A key that many captures share may fill several shards.
    """
    order = ["key", "file", "at"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(f"{folder}/blocks")
        name, directory, lines, first, last, at, out = uuid.uuid4().hex, [], [], None, None, 0, None

        def end_block() -> None:
            nonlocal at
            block = zlib.compress("\n".join(lines).encode())
            out.write(block)
            directory.append(f"{lines[0].partition('\t')[0]}\t{at}\t{len(block)}")
            at += len(block)
            lines.clear()

        for batch in batches:
            for key, *place in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    files.create_dir(root, recursive=True)
                    first, out = key, files.open_output_stream(f"{root}/{name}.blocks")
                last = key
                lines.append("\t".join([key, *map(str, place)]))
                if len(lines) == block_lines:
                    end_block()
        if out is None:
            return
        if lines:
            end_block()
        out.close()
        with files.open_output_stream(f"{root}/{name}.directory") as target:
            target.write("\n".join(directory).encode())
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (name, first, last)], names=["shard", "first", "last"])

    ranged = captures.select("key", "file", "at", "length").repartitionByRange(*order).sortWithinPartitions(*order)
    return replace_table(ranged.mapInArrow(write, "shard string, first string, last string"), f"{folder}/shards")


class Shard:
    """The blocks of one shard, found by key."""

    def __init__(self, folder: str, name: str):
        files, root = open_folder(f"{folder}/blocks")
        with files.open_input_stream(f"{root}/{name}.directory") as source:
            blocks = [line.split("\t") for line in source.read().decode().split("\n")]
        self._first = [key for key, _, _ in blocks]
        self._places = [(int(at), int(length)) for _, at, length in blocks]
        self._source = files.open_input_file(f"{root}/{name}.blocks")
        # Keys come in order, so the block just read is mostly the next one needed.
        self._block = functools.lru_cache(maxsize=2)(self._read)

    def _read(self, number: int) -> tuple[list[str], list[list[str]]]:
        at, length = self._places[number]
        rows = [line.split("\t") for line in zlib.decompress(self._source.read_at(length, at)).decode().split("\n")]
        return [row[0] for row in rows], rows

    def find(self, key: str) -> Iterator[list[str]]:
        """``[key, file, at, length]`` of each capture of ``key``."""
        # The captures of a key may begin in the block before the first one that it opens.
        number = max(bisect_left(self._first, key) - 1, 0)
        while number < len(self._first) and self._first[number] <= key:
            keys, rows = self._block(number)
            at = bisect_left(keys, key)
            while at < len(keys) and keys[at] == key:
                yield rows[at]
                at += 1
            number += 1


def find_captures(keys: DataFrame, shards: DataFrame, folder: str) -> DataFrame:
    """The captures of every distinct ``key`` of ``keys``; a key that was never captured has none."""
    # One row for each task that wrote the index.
    listed = sorted((r["first"], r["last"], r["shard"]) for r in shards.collect())
    lasts = [last for _, last, _ in listed]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key in batch.column(0).to_pylist():
                number = bisect_left(lasts, key)
                while number < len(listed) and listed[number][0] <= key:
                    found.append((key, listed[number][2]))
                    number += 1
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)],
                                             names=["key", "shard"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, shard = None, None
        for batch in batches:
            found = []
            for key, wanted in zip(*(column.to_pylist() for column in batch.columns)):
                if wanted != name:
                    name, shard = wanted, Shard(folder, wanted)
                for capture in shard.find(key):
                    found.append(capture)
                    if len(found) == 10_000:
                        yield _captures(found)
                        found = []
            yield _captures(found)

    routed = keys.select("key").where("key is not null").distinct().mapInArrow(route, "key string, shard string")
    return (routed.repartition("shard", F.pmod(F.xxhash64("key"), F.lit(_SLICES))).sortWithinPartitions("shard", "key")
            .mapInArrow(search, CAPTURE))


def _captures(found: list[list[str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string()),
         pa.array([int(f[2]) for f in found], pa.int64()), pa.array([int(f[3]) for f in found], pa.int64())],
        names=["key", "file", "at", "length"])


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to an archive, find each by its address and read it back."""
    pages, folder = read_table(spark, tables_dir, "pages"), run_folder(spark, "page-archive")
    shards = write_index(write_archive(pages, folder), folder)
    keys = pages.select(address_key(page_address(F.col("url"), F.col("page_id"))).alias("key"))
    kind = pages.schema["page_id"].dataType
    return read_records(find_captures(keys, shards, folder), folder, payload=False).select(
        F.col("page").try_cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast(kind).alias("refers_to"))
