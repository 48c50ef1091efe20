"""Lexicon fingerprints: equal texts, edits, unrelated texts."""

import random

from pyspark.sql import functions as F

from tillflow.llm.imatch import build_lexicon, likeness, with_fingerprint


def test_likeness_follows_the_edit(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(20_000)]
    rows = []
    for i in range(200):
        text = rng.choices(words, k=rng.choice([12, 60, 300, 3000])) + ["the", "of"] * 5
        edited = [rng.choice(words) if rng.random() < 0.1 else w for w in text]
        rng.shuffle(edited)
        rows.append((i, " ".join(text), " ".join(edited), " ".join(rng.choices(words, k=len(text)))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    lexicon = build_lexicon(docs)
    signed = docs
    for column in ("text", "edited", "other"):
        signed = with_fingerprint(signed, lexicon, column, f"{column}_print")
    near = signed.select(likeness("text_print", "edited_print").alias("edited"),
                         likeness("text_print", "other_print").alias("other")).collect()
    assert all(0 <= r.other <= r.edited <= 1 for r in near)
    assert sum(r.edited for r in near) / 200 > 0.5 and sum(r.other for r in near) / 200 < 0.05


def test_odd_rows(spark):
    rows = [(None, None), (1, ""), (1, "One  two\n"), (2, "two one"), (3, "word " * 100_000), (3, "é世界 " * 9)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")
    got = [r.fingerprint for r in with_fingerprint(docs, build_lexicon(docs)).collect()]
    # The order and number of terms do not count.
    assert got[0] == got[1] and got[2] == got[3] and len(set(got)) == 4
    both = spark.createDataFrame([(got[0], got[1]), (got[2], got[4])], "a string, b string")
    assert [r[0] for r in both.select(likeness("a", "b")).collect()] == [1.0, 0.0]
    assert with_fingerprint(docs.limit(0), build_lexicon(docs.limit(0))).count() == 0
    assert with_fingerprint(docs, build_lexicon(docs)).where(F.col("fingerprint").isNull()).count() == 0
