"""Alignment of two tokenizers' tokens, text by text.

A text's bytes end tokens of both vocabularies at some of the same places; these
cut its tokens into groups.  Most groups hold one token of each side, in long
runs, so the aligner keeps the shift between the two indexes and probes how far
both arrays of ends agree at that shift, in steps that double.  Only where they
part does it walk token by token, up to the next common end, where the new shift
is taken.

How many texts link a pair of tokens is counted over all texts.  The pairs are
too many to send to every task, so texts are handled in blocks of bounded size:
each block asks for the counts of its own pairs and gets just these back.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import with_text
from tillflow.plans.storage import materialize
from tillflow.sources.tables import read_table

BYTE_VOCABULARY_FILE, PIECE_MODEL_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Characters of a block of texts (or one longer text); bounds a worker's memory.
BLOCK_CHARS = 8_000_000
# Texts encoded in one call of a tokenizer.
_CALL_CHARS = 500_000
_BITS = 32
# How byte-level vocabularies cut a text before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_GAP = 2000
_GAP = re.compile(rf"\s{{{_LONG_GAP}}}")


def _byte_of_character() -> dict[str, int]:
    """The byte that each printable character of a byte-level vocabulary stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokenizer:
    """A byte-level vocabulary of the ``tokenizers`` library; special tokens' strings are plain text.

    The vocabulary's ids are also its merge ranks, so the faster ``tiktoken`` gives the
    same tokens.  It fails on very long runs of white space; these texts go to the library.
    """

    def __init__(self, path: str):
        from tiktoken import Encoding
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_of_character()
        ids, special = spec["model"]["vocab"], {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._path, self.pieces = path, [b""] * (1 + max([*ids.values(), *special.values()]))
        for string, number in (ids | special).items():
            self.pieces[number] = string.encode() if string in special else bytes(map(letters.__getitem__, string))
        ranks = {self.pieces[number]: number for string, number in ids.items() if string not in special}
        self._encode = Encoding(path, pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    @functools.cached_property
    def _library(self):
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(self._path)
        library.encode_special_tokens = True
        return library

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._library.encode(" " + t, add_special_tokens=False).ids if len(t) > _LONG_GAP and _GAP.search(t)
                else self._encode(" " + t) for t in texts]


class PieceTokenizer:
    """A ``sentencepiece`` model, which puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self._library = SentencePieceProcessor(model_file=path)
        raw = re.compile("<0x([0-9A-F]{2})>")
        pieces = map(self._library.id_to_piece, range(self._library.get_piece_size()))
        self.pieces = [bytes([int(m[1], 16)]) if (m := raw.fullmatch(p)) else p.replace("▁", " ").encode()
                       for p in pieces]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._library.encode(texts, num_threads=1)


@functools.lru_cache(maxsize=4)
def load_tokenizer(path: str) -> ByteTokenizer | PieceTokenizer:
    """The tokenizer in a file; its name tells the kind."""
    return (ByteTokenizer if path.endswith(".json") else PieceTokenizer)(path)


def align(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links and groups of two rising lists of ends, of which the last is common.

    Returns the indexes in ``a`` and in ``b`` of each pair of tokens that overlap, in
    order, and whether the pair is the last of its group.
    """
    # Stretches of links along a diagonal: where they begin in a and in b, and their length.
    found = []
    i = j = 0
    n = len(a)
    while i < n:
        # At the present shift j - i, probe how far the ends agree, then halve the step that failed.
        size, step = 0, 1
        while a[i + size:i + size + step] == b[j + size:j + size + step]:
            size += step
            step *= 2
            if i + size >= n:
                break
        while step > 1:
            step //= 2
            if a[i + size:i + size + step] == b[j + size:j + size + step]:
                size += step
        if size:
            size = min(size, n - i)
            found += i, j, size
            i += size
            j += size
            if i == n:
                break
        # An irregular group: step on the side that ends first until both end together.
        x, y = a[i], b[j]
        while x != y:
            found += i, j, 1
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        found += i, j, 1
        i += 1
        j += 1
    from_a, from_b, sizes = np.array(found).reshape(-1, 3).T
    before = np.cumsum(sizes) - sizes
    along = np.arange(sizes.sum())
    left, right = np.repeat(from_a - before, sizes) + along, np.repeat(from_b - before, sizes) + along
    return left, right, np.array(a)[left] == np.array(b)[right]


def group_text(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, marks: np.ndarray) -> bytes:
    """The groups as ``a1,a2|b1;a3|b2,b3``, from each group's last token in ``a`` and in ``b``.

    ``marks`` holds the text of each id with the character that follows it.
    """
    a, b = a * 2, b * 2 + 1
    a[ends_a] += _AFTER
    b[ends_b] += _AFTER
    # Before a token stand all of its own side before it and the other side's earlier groups.
    before_a = np.repeat(np.append(0, ends_b[:-1] + 1), np.diff(ends_a, prepend=-1))
    before_b = np.repeat(ends_a + 1, np.diff(ends_b, prepend=-1))
    woven = np.empty(len(a) + len(b), np.int64)
    woven[np.arange(len(a)) + before_a] = a
    woven[np.arange(len(b)) + before_b] = b
    letters = marks[woven].view(np.uint8)
    return letters[letters != 0][:-1].tobytes()


# Place of the texts of tokens that end their side of a group, behind those of all other tokens.
_AFTER = 2 * 10**6


@functools.lru_cache(maxsize=1)
def _marks(size: int) -> np.ndarray:
    """The ids below ``size`` as text, padded with zero bytes: twice with a comma, and from ``_AFTER`` on with | and ;."""
    marks = np.zeros(_AFTER + 2 * size, "S8")
    for i in range(size):
        marks[2 * i:2 * i + 2] = b"%d," % i
        marks[_AFTER + 2 * i:_AFTER + 2 * i + 2] = b"%d|" % i, b"%d;" % i
    return marks.view(np.uint64)


def _calls(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in lists of bounded size, one longer text alone."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > _CALL_CHARS:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of consecutive rows, in blocks of at most ``BLOCK_CHARS`` characters or one text."""
    keys, texts, size = [], [], 0
    for batch in batches:
        ids, column = batch.column(0), batch.column(1)
        start = 0
        for i in range(len(ids)):
            text = column[i].as_py()
            if texts and size + len(text) > BLOCK_CHARS:
                yield pa.concat_arrays([*keys, ids.slice(start, i - start)]), texts
                keys, texts, size, start = [], [], 0, i
            texts.append(text)
            size += len(text)
        keys.append(ids.slice(start))
    if texts:
        yield pa.concat_arrays(keys), texts


def link_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """A row for each text, and one without ``groups_sha256`` for each block of texts.

    A block's row lists the pairs of tokens linked in it (``links``: the ids, a's in
    the upper half) and in how many of its texts (``times``).  A text's row refers to
    these by place and says how often it links each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = load_tokenizer(tokenizer_a), load_tokenizer(tokenizer_b)
        marks = _marks(max(len(first.pieces), len(second.pieces)))
        sizes_a, sizes_b = (np.fromiter(map(len, t.pieces), np.int64) for t in (first, second))
        piece_a, piece_b = first.pieces.__getitem__, second.pieces.__getitem__
        nothing = np.empty(0, np.int64)
        for keys, texts in _blocks(batches):
            counts, digests, pairs, times = [], [], [], []
            for part in _calls(texts):
                for text, a, b in zip(part, first.encode(part), second.encode(part)):
                    raw = (" " + text).encode()
                    if not text or b"".join(map(piece_a, a)) != raw or b"".join(map(piece_b, b)) != raw:
                        counts.append((0, 0, 0, 0))
                        digests.append("")
                        pairs.append(nothing)
                        times.append(nothing)
                        continue
                    a, b = np.array(a), np.array(b)
                    left, right, last = align(np.cumsum(sizes_a[a]).tolist(), np.cumsum(sizes_b[b]).tolist())
                    counts.append((len(a), len(b), np.count_nonzero(last), len(left)))
                    digests.append(hashlib.sha256(group_text(a, b, left[last], right[last], marks)).hexdigest())
                    linked, often = np.unique(a[left] << _BITS | b[right], return_counts=True)
                    pairs.append(linked)
                    times.append(often)
            known, place, texts_with = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            ends = np.array([0, *accumulate(map(len, pairs))], np.int32)
            n = len(texts)
            columns = np.array([*counts, (0, 0, 0, 0)], np.int64).T
            links = pa.ListArray.from_arrays(np.append(ends, ends[-1] + len(known)).astype(np.int32),
                                             np.concatenate([place, known]))
            often = pa.ListArray.from_arrays(np.append(ends, ends[-1] + len(known)).astype(np.int32),
                                             np.concatenate([*times, texts_with]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex] * (n + 1)), pa.concat_arrays([keys, pa.nulls(1, keys.type)]),
                 *map(pa.array, columns), pa.array([*digests, None], pa.string()), links, often],
                names=["block", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times"])

    return docs.select("doc_id", "text").mapInArrow(
        link, f"block string, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
              "links array<long>, times array<int>")


def align_tokenizers(docs: DataFrame, tokenizer_a: str, tokenizer_b: str) -> DataFrame:
    """One row for each row of ``docs``: how the tokens of two tokenizers line up in its text.

    ``tokenizer_a`` is a byte-level vocabulary file and ``tokenizer_b`` a sentencepiece
    model (or the other way round).  Returns ``doc_id``; the numbers of tokens
    ``n_a`` and ``n_b``, of groups and of links (pairs of tokens that overlap);
    ``n_best``, the links whose pair is linked in as many texts as any of its a-token;
    ``count_sum``, the sum over links of the number of texts that link the pair; and
    ``groups_sha256``, a digest of the groups.  Null and empty texts, and those that
    a tokenizer changes, have no tokens and an empty digest.  Repeated rows count and
    are returned each.  Only ``doc_id`` and ``text`` are read.
    """
    linked = materialize(link_tokens(with_text(docs), tokenizer_a, tokenizer_b), "linked-tokens")
    asked = linked.where("groups_sha256 is null").select("block", F.posexplode(F.arrays_zip("links", "times"))).select(
        "block", F.col("pos").alias("place"), "col.links", "col.times")
    # A token overlaps no more different tokens than the other vocabulary has.
    same_token = Window.partitionBy(F.shiftright("links", _BITS))
    texts_with = asked.groupBy("links").agg(F.sum("times").alias("texts")).select(
        "links", "texts", (F.col("texts") == F.max("texts").over(same_token)).alias("best"))
    known = asked.select("block", "place", "links").join(texts_with, "links").select("block", "place", "texts", "best")
    rows = linked.where("groups_sha256 is not null").withColumnRenamed("block", "own_block")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def add_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["place"].to_numpy())
        values = np.array([counts["best"].to_numpy()[order], counts["texts"].to_numpy()[order]], np.int64)
        links, times = texts["links"].combine_chunks(), texts["times"].combine_chunks()
        ends = np.append(0, np.cumsum(links.value_lengths().to_numpy()))
        each = values[:, links.flatten().to_numpy()] * times.flatten().to_numpy()
        best, total = np.diff(np.concatenate([np.zeros((2, 1), np.int64), each.cumsum(axis=1)], axis=1)[:, ends])
        return texts.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total)).select(names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("own_block").cogroup(known.groupBy("block")).applyInArrow(
        add_up, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                "groups_sha256 string")


def document_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and of the piece vocabulary line up in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, tables_dir, "documents"), os.path.join(folder, BYTE_VOCABULARY_FILE),
                            os.path.join(folder, PIECE_MODEL_FILE))
