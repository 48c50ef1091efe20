"""Language-model scores by prediction by partial matching.

The model predicts each byte of a lower-cased text, and then its end, from the
``ORDER`` bytes before it.  A context that has not seen the byte escapes to the
next shorter one, and symbols that the longer context knows are excluded there
(escape estimation: as many escapes as distinct symbols).  A text's score is the
sum of the logarithms, its code length.

The context trie grows with the corpus, so no task holds all of it.  Documents
form blocks of consecutive rows.  Each block asks for the contexts and words it
holds; the trie is evaluated once for each distinct context and symbol, by joins
between its levels; and each block is scored with its own answers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.tables import with_text
from tillflow.llm.words import lower_bytes, placed_words
from tillflow.plans.storage import materialize
from tillflow.sources.tables import read_table

ORDER = 5
# 256 byte values and the end of a text.
SYMBOLS = 257
# Bytes that UTF-8 never uses stand for the place before a text and for its end.
_BEFORE, _END = b"\xff", b"\xfe"
# Words have negative keys, contexts with a symbol positive ones.
_WORD = np.uint64(1 << 63)
_END_WORD = np.uint64((1 << 63) | 1)
_BLOCK_ROWS_BITS = 14
_GROUP_BYTES = 1 << 19
# Keys of several groups that wait to be counted together, and keys handed on at a time.
_WAITING_KEYS = 1 << 19
_BATCH_KEYS = 1 << 16


def _groups(texts: Iterable[pa.Scalar]) -> Iterator[list[bytes]]:
    """The lower-cased texts, a bounded number of bytes (or one text) at a time."""
    group, size = [], 0
    for text in texts:
        content = lower_bytes(text.as_py()).tobytes()
        if group and size + len(content) > _GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(content)
        size += len(content)
    if group:
        yield group


def context_keys(contents: list[bytes]) -> np.ndarray:
    """For each byte and end of the texts, its context and itself as one integer."""
    symbols = np.frombuffer(b"".join(_BEFORE * ORDER + c + _END for c in contents), np.uint8)
    size = len(symbols) - ORDER
    keys = np.zeros(size, np.uint64)
    for i in range(ORDER + 1):
        keys = keys << np.uint64(8) | symbols[i:i + size]
    return keys[symbols[ORDER:] != _BEFORE[0]]


def word_keys(contents: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A key for every word of the texts and for each text's end, and the number of words in each."""
    joined = np.frombuffer(b"\n".join(contents) + b"\n", np.uint8)
    words, starts = placed_words(joined)
    ends = np.cumsum([len(c) + 1 for c in contents])
    return words | _WORD | np.uint64(2), np.diff(np.append(0, np.searchsorted(starts, ends)))


class _Counts:
    """Distinct keys in order with their counts; at most ``_WAITING_KEYS`` more wait to be merged into them."""

    def __init__(self):
        self._keys, self._counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        self._pieces, self._waiting = [], 0

    def add(self, keys: np.ndarray, learn: bool) -> None:
        keys, counts = np.unique(keys, return_counts=True)
        if self._waiting + len(keys) > _WAITING_KEYS:
            self._merge()
        self._pieces.append((keys, counts * learn))
        self._waiting += len(keys)

    def _merge(self) -> None:
        if not self._waiting:
            return
        keys, counts = (np.concatenate(parts) for parts in zip(*self._pieces))
        self._pieces, self._waiting = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        places = np.searchsorted(self._keys, keys)
        held = places < len(self._keys)
        held[held] = self._keys[places[held]] == keys[held]
        self._counts[places[held]] += counts[held]
        self._keys = np.insert(self._keys, places[~held], keys[~held])
        self._counts = np.insert(self._counts, places[~held], counts[~held])

    def batches(self, block: int) -> Iterator[pa.RecordBatch]:
        """All keys and counts as rows of ``block``, a bounded number at a time."""
        self._merge()
        for start in range(0, len(self._keys), _BATCH_KEYS):
            keys, counts = (a[start:start + _BATCH_KEYS] for a in (self._keys, self._counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), block, np.int64)), pa.array(keys.view(np.int64)), pa.array(counts)],
                names=["block", "key", "n"])


def ask(docs: DataFrame) -> DataFrame:
    """``block, key, n``: what each block holds, and how often its training texts do."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, current = _Counts(), None
        for batch in batches:
            blocks = batch.column(0).to_numpy()
            # A block's rows follow each other, so it is a slice of the batch, which copies no text.
            starts = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])) if len(blocks) else []
            for start, end in zip(starts, [*starts[1:], len(blocks)]):
                if current is not None and blocks[start] != current:
                    yield from counts.batches(current)
                    counts = _Counts()
                current = blocks[start]
                own = batch.slice(start, end - start)
                for learn in (True, False):
                    texts = (text for text, kind in zip(own.column(2), own.column(1)) if kind.as_py() == learn)
                    for contents in _groups(texts):
                        counts.add(context_keys(contents), learn)
                        words, _ = word_keys(contents)
                        counts.add(np.concatenate([words, np.full(len(contents), _END_WORD)]), learn)
        if current is not None:
            yield from counts.batches(current)

    return docs.select("block", "learn", "text").mapInArrow(count, "block long, key long, n long")


def _escape(total: Column, distinct: Column) -> Column:
    return F.when(total + distinct == 0, 0.0).otherwise(F.log10(distinct) - F.log10(total + distinct))


def context_scores(counts: DataFrame) -> DataFrame:
    """``key, value``: log10 of the probability of each symbol after its context.

    ``counts`` holds every context and symbol asked for, also with ``n`` = 0.
    Level by level from the empty context up, ``lower`` is the logarithm for a
    symbol that the context has not seen: what it gets after the escape, where the
    context's own symbols no longer count.
    """
    def level(length: int) -> DataFrame:
        mask = (1 << 8 * (length + 1)) - 1
        return counts.groupBy(F.col("key").bitwiseAND(F.lit(mask)).alias("key")).agg(F.sum("n").alias("n"))

    seen = F.col("n") > 0
    everything = level(0).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("t"), F.count_if(seen).alias("d")).first()
    rows = level(0).select("key", "n", F.lit(everything.t).alias("total"), F.lit(everything.d).alias("distinct"),
                           F.lit(-float(np.log10(SYMBOLS - everything.d))).alias("lower"))
    for length in range(1, ORDER + 1):
        # At most one row for each symbol shares a context.
        context = Window.partitionBy(F.shiftright("key", 8))
        shorter = rows.select(F.col("key").alias("suffix"), F.col("n").alias("n2"), F.col("total").alias("total2"),
                              F.col("distinct").alias("distinct2"), F.col("lower").alias("lower2"))
        suffix = F.col("key").bitwiseAND(F.lit((1 << 8 * length) - 1))
        joined = level(length).withColumn("suffix", suffix).join(shorter, "suffix").select(
            "key", "n", "n2", "lower2", F.sum("n").over(context).alias("total"),
            F.sum(seen.cast("long")).over(context).alias("distinct"),
            (F.col("total2") - F.sum(F.when(seen, F.col("n2")).otherwise(0)).over(context)).alias("rest"),
            "distinct2")
        left = F.col("distinct2") - F.col("distinct")
        rows = joined.select(
            "key", "n", "total", "distinct",
            F.when(F.col("n2") > 0, F.log10("n2") - F.log10(F.col("rest") + left))
            .otherwise(_escape(F.col("rest"), left) + F.col("lower2")).alias("lower"))
    value = F.when(seen, F.log10("n") - F.log10(F.col("total") + F.col("distinct"))).otherwise(
        _escape(F.col("total"), F.col("distinct")) + F.col("lower"))
    return rows.select("key", value.alias("value"))


class _Lookup:
    """Values by key, mostly found by one look into a hashed table of places."""

    _BITS = 21

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._keys, self._values = keys, values
        self._places = np.zeros(1 << self._BITS, np.int32)
        self._places[self._slots(keys)] = np.arange(len(keys), dtype=np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self._BITS)).astype(np.int32)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        places = self._places[self._slots(keys)]
        # Keys that lost their slot to another one are searched for.
        lost = np.flatnonzero(self._keys[places] != keys)
        places[lost] = np.searchsorted(self._keys, keys[lost])
        return self._values[places]


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """A score for each row of ``docs`` from a model of the rows where ``learn`` is true.

    Returns ``doc_id, learn, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words between ASCII white space and one end; ``base_score`` is their
    add-one unigram log10 probability, ``score`` that of the text by the byte model.
    Null texts count as empty (one token); without any training text all symbols are
    equally likely.  Repeated rows count and are scored each.
    """
    row = F.monotonically_increasing_id()
    docs = with_text(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))).withColumn(
        "block", F.shiftright(row, _BLOCK_ROWS_BITS))
    asked = materialize(ask(docs), "asked-keys")
    counts = materialize(asked.groupBy("key").agg(F.sum("n").alias("n")), "key-counts")
    words = counts.where("key < 0")
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count_if(F.col("n") > 0).alias("v")).first()
    answers = materialize(words.select("key", F.col("n").cast("double").alias("value")).union(
        context_scores(counts.where("key >= 0"))), "key-values")
    known = asked.select("block", "key").join(answers, "key").select("block", "key", "value")
    train_tokens, unit = totals.n, float(np.log10(totals.n + totals.v + 1))

    def score(texts: pa.Table, values: pa.Table) -> pa.Table:
        keys = values["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, values = keys[order], values["value"].to_numpy()[order]
        middle = np.searchsorted(keys, _WORD)
        context_values = _Lookup(keys[:middle], values[:middle])
        word_counts = _Lookup(keys[middle:], values[middle:])
        end = word_counts[np.array([_END_WORD])][0]
        out = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for contents in _groups(texts["text"]):
            each = context_values[context_keys(contents)]
            sizes = np.array([len(c) + 1 for c in contents])
            out["score"].append(np.add.reduceat(each, np.cumsum(sizes) - sizes))
            found, number = word_keys(contents)
            seen = word_counts[found]
            owner = np.repeat(np.arange(len(contents)), number)
            out["n_tokens"].append(number + 1)
            out["n_known"].append(np.bincount(owner, seen > 0, len(contents)).astype(np.int64) + (end > 0))
            out["base_score"].append(np.bincount(owner, np.log10(seen + 1), len(contents))
                                     + np.log10(end + 1) - unit * (number + 1))
        result = {"doc_id": texts["doc_id"], "learn": texts["learn"]}
        for name, parts in out.items():
            result[name] = pa.array(np.concatenate(parts))
        return pa.table(result)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, learn boolean, n_tokens long, n_known long, base_score double, score double"
    ).withColumn("train_tokens", F.lit(train_tokens).cast("long"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and byte-model scores of every document; a seventh of them is held out of the training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
