"""Language-model scores against plain Python counts and a recursive model."""

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillflow.llm.scoring import ORDER, _Counts, document_scores, score_texts


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


class PlainModel:
    """Prediction by partial matching, one symbol at a time."""

    def __init__(self, texts):
        self.seen = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.steps(text):
                for length in range(ORDER + 1):
                    self.seen[context[ORDER - length:]][symbol] += 1

    @staticmethod
    def steps(text):
        symbols = [-1] * ORDER + list(lower(text).encode()) + [256]
        return [(tuple(symbols[i - ORDER:i]), symbols[i]) for i in range(ORDER, len(symbols))]

    def probability(self, context, symbol):
        excluded, p = set(), 1.0
        for length in range(ORDER, -1, -1):
            counts = {s: n for s, n in self.seen[context[ORDER - length:]].items() if s not in excluded}
            total = sum(counts.values()) + len(counts)
            if symbol in counts:
                return p * counts[symbol] / total
            if counts:
                p *= len(counts) / total
            excluded |= counts.keys()
        return p / (257 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*s)) for s in self.steps(text))


def expected(rows, learn):
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lower(t)) + [None] for _, t in rows]
    counts = Counter(w for r, own in zip(rows, tokens) if learn(r) for w in own)
    n, model = sum(counts.values()), PlainModel([r[1] for r in rows if learn(r)])
    return [(r[0], len(own), sum(counts[w] > 0 for w in own), n,
             sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in own), model.score(r[1]))
            for r, own in zip(rows, tokens)]


def same(got, want):
    def key(row):
        return (row[0] is None, row[0] or 0, row[1], round(row[4], 4))
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        assert a[:4] == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-9)


COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]


def test_scores_of_small_texts(spark):
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices("abcAé \n", k=rng.randint(0, 50)))) for i in range(120)]
    rows += [(None, None), (3, "abc"), (3, "abc"), (500, "zebra never seen 世界")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = score_texts(docs, F.col("doc_id") % 3 != 2).select(*COLUMNS).collect()
    same([tuple(r) for r in got], expected(rows, lambda r: r[0] is not None and r[0] % 3 != 2))


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.lit(False)).collect()}
    assert got[1].score == pytest.approx(-3 * math.log10(257)) and got[2].n_tokens == 1 and got[2].n_known == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_counting_a_large_block_takes_memory_for_its_distinct_keys_only():
    rng = np.random.default_rng(5)
    pieces = [rng.integers(0, 400_000, 300_000, dtype=np.uint64) for _ in range(25)]
    counts = _Counts()
    tracemalloc.start()
    try:
        for i, piece in enumerate(pieces):
            counts.add(piece, i % 5 > 0)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 48_000_000
    found = pa.Table.from_batches(counts.batches(7))
    everything = np.bincount(np.concatenate(pieces).astype(np.int64), minlength=400_000)
    learned = np.bincount(np.concatenate([p for i, p in enumerate(pieces) if i % 5]).astype(np.int64), minlength=400_000)
    held = np.flatnonzero(everything)
    assert set(found["block"].to_pylist()) == {7}
    assert (found["key"].to_numpy() == held).all() and (found["n"].to_numpy() == learned[held]).all()


def test_documents_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    got = document_scores(spark, sf0001).collect()
    same([tuple(r[c] for c in COLUMNS) for r in got],
         expected(rows, lambda r: zlib.crc32(str(r[0]).encode()) % 7 != 2))


def test_the_byte_model_beats_word_counts_on_held_out_text(spark, data_root):
    scores = document_scores(spark, f"{data_root}/sf0.1").where("held_out")
    total = scores.agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first()
    assert total.score > total.base
