"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillflow.operators.joins import bounded_broadcast

# Texts are handled in chunks of at most this many characters (or one text), so
# that a worker's memory follows the chunk and not the number of rows in a batch.
CHUNK_CHARS = 16_000_000
# A file holds fewer rows than this power of two.
_ROW_BITS = 40
# Marks for rows: 64 to a row of a broadcast table, 262,144 rows at most.
_MARK_BITS = 24


def with_text(docs: DataFrame) -> DataFrame:
    """``docs`` with null texts read as empty ones."""
    return docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))


def schema_with(docs: DataFrame, added: list[tuple[str, T.DataType]],
                dropped: tuple[str, ...] = ()) -> T.StructType:
    """The schema of ``docs`` plus ``added``; an input column of the same name gives way."""
    names = {name.lower() for name, _ in added} | {name.lower() for name in dropped}
    kept = [f for f in docs.schema.fields if f.name.lower() not in names]
    return T.StructType(kept + [T.StructField(name, kind, True) for name, kind in added])


def text_chunks(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of ``batch`` with their texts, each slice bounded in characters."""
    texts = batch.column(batch.schema.get_field_index(column))
    start = size = 0
    found: list[str] = []
    for i in range(len(texts)):
        text = texts[i].as_py() or ""
        if found and size + len(text) > CHUNK_CHARS:
            yield batch.slice(start, i - start), found
            start, size, found = i, 0, []
        found.append(text)
        size += len(text)
    if found:
        yield batch.slice(start, len(texts) - start), found


def extend_batch(rows: pa.RecordBatch, schema: T.StructType, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """``rows`` restricted to the columns of ``schema``, with the ``added`` ones."""
    names = [f.name for f in schema.fields]
    columns = [added[n] if n in added else rows.column(rows.schema.get_field_index(n)) for n in names]
    return pa.RecordBatch.from_arrays(columns, names=names)


def unused_name(docs: DataFrame, name: str = "row") -> str:
    """``name``, with as many underscores before it as it takes to clash with no column of ``docs``."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def numbered(docs: DataFrame, name: str = "row") -> DataFrame:
    """``docs`` with a number for each row, the same in every read of the stored table.

    It joins the row's place in its file to the file's place among all files, however
    these are split into tasks.  Rows that do not come from Parquet files are numbered
    in the order of their partitions, so such a frame must keep these.
    """
    file, place = unused_name(docs, "file"), unused_name(docs, "place")
    try:
        located = docs.withColumns({file: F.col("_metadata.file_path"), place: F.col("_metadata.row_index")})
    except AnalysisException:
        return docs.withColumn(name, F.monotonically_increasing_id())
    # One path for each file of the table.
    paths = sorted(r[0] for r in located.select(file).distinct().collect())
    files = docs.sparkSession.createDataFrame([*zip(paths, range(len(paths)))], f"{file} string, {name} long")
    return located.join(bounded_broadcast(files), file).withColumn(
        name, F.shiftleft(name, _ROW_BITS) + F.col(place)).select(*docs.columns, name)


def with_mark(docs: DataFrame, rows: DataFrame, row: str, name: str) -> DataFrame:
    """``docs`` with ``name``: true where ``rows`` has the row's number ``row``, and for a few others.

    The numbers are marked by their hash in a table of fixed size, so no row of
    ``docs`` is moved; joins on the result must still name the row.
    """
    word, marks = unused_name(docs, "word"), unused_name(docs, "marks")
    slot = F.pmod(F.xxhash64(row), F.lit(1 << _MARK_BITS))
    place, bit = F.shiftright(slot, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    marked = rows.groupBy(place.alias(word)).agg(F.bit_or(bit).alias(marks))
    return docs.withColumn(word, place).join(F.broadcast(marked), word, "left").withColumn(
        name, F.coalesce(F.col(marks).bitwiseAND(bit) != 0, F.lit(False))).select(*docs.columns, name)


def keep_rows(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judged`` (``row, kept``) does not keep."""
    row = unused_name(docs)
    gone = judged.where("not kept").select(F.col("row").alias(row))
    return numbered(docs, row).join(gone, row, "left_anti").select(*docs.columns)
