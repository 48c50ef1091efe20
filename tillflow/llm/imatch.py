"""I-Match fingerprints over randomised lexicon subsets.

Only terms within a band of inverse document frequency count: very common ones
say nothing about a document, very rare ones are often slips.  A fingerprint
hashes the sorted distinct terms that a document shares with each of several
random subsets of that lexicon.  An edit changes the hashes of the subsets it
touches and leaves the others.

A subset is useful if about one term of a document falls into it, so subsets are
drawn at rates that fall by four from level to level.  A fingerprint keeps the
level that suits its number of terms and the next one; two fingerprints are
compared at a level that both have.

Frequencies are counted in a table of fixed size, indexed by hash, so the lexicon
that every task needs does not grow with the data.  Everything is a column
expression; only the counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.plans.storage import materialize

SLOTS = 1 << 18
# Terms in more than 2 % of the documents or less than one in a million are left out.
MIN_IDF, MAX_IDF = 3.9, 13.8
SUBSETS = 32
# Texts with fewer terms in the lexicon are fingerprinted by all their terms.
MIN_TERMS = 4
_EMPTY = "...."


def term_hashes(text: Column) -> Column:
    """Hashes of the distinct terms: lower-cased strings between white space."""
    spaced = F.translate(F.lower(text), "\t\n\x0b\f\r", "     ")
    return F.array_distinct(F.transform(F.filter(F.split(spaced, " "), lambda t: t != ""), lambda t: F.xxhash64(t)))


def _slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 46).cast("int")


def build_lexicon(docs: DataFrame, min_idf: float = MIN_IDF, max_idf: float = MAX_IDF) -> bytes:
    """One byte for each slot of the frequency table: 1 if its terms are within the band."""
    hashes = F.array_distinct(F.transform(term_hashes(F.col("text")), _slot))
    counts = materialize(docs.select(F.explode(F.concat(hashes, F.array(F.lit(-1)))).alias("slot"))
                         .groupBy("slot").count(), "term-frequencies")
    total = counts.where("slot = -1").select("count").first()
    idf = F.log(F.lit(total[0] if total else 1) / F.col("count"))
    lexicon = bytearray(b"\1" * SLOTS)
    for row in counts.where("slot >= 0").where(~idf.between(min_idf, max_idf)).select("slot").collect():
        lexicon[row.slot] = 0
    return bytes(lexicon)


def with_fingerprint(docs: DataFrame, lexicon: bytes, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of column ``text`` in column ``name`` (replaced if there).

    Equal texts have equal fingerprints.  A null or empty text has no terms; such
    texts share one fingerprint.  Each row is taken by itself, so repeated rows and
    null keys pass through.
    """
    flags = F.lit(bytearray(lexicon))
    terms, kept, level, sample = (f"_{name}_{part}" for part in ("terms", "kept", "level", "sample"))

    def inside(term: Column) -> Column:
        return F.substring(flags, _slot(term) + 1, F.lit(1)) == F.lit(bytearray(b"\1"))

    def hashes(terms: Column) -> Column:
        def subset(number: Column) -> Column:
            own = F.filter(terms, lambda t: F.shiftrightunsigned(t, 20).bitwiseAND(F.lit(SUBSETS - 1)) == number)
            digits = F.lpad(F.hex(F.xxhash64(own).bitwiseAND(F.lit(0xFFFF))), 4, "0")
            return F.when(F.size(own) == 0, _EMPTY).otherwise(digits)
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)).cast("array<long>"), subset), "")

    def drawn(terms: Column, at: Column) -> Column:
        """The terms in the subsets of a level: one in 4 ** level."""
        mask = F.pow(F.lit(4.0), at).cast("long") - 1
        return F.filter(terms, lambda t: t.bitwiseAND(mask) == 0)

    dropped = [terms, kept, level, sample]
    return (docs.withColumn(terms, term_hashes(F.coalesce(F.col(text), F.lit(""))))
            .withColumn(kept, F.filter(terms, inside))
            .withColumn(kept, F.sort_array(F.when(F.size(kept) >= MIN_TERMS, F.col(kept)).otherwise(F.col(terms))))
            .withColumn(level, F.greatest(F.lit(0), F.least(F.lit(9), F.floor(
                F.log(4.0, F.greatest(F.size(kept), F.lit(1)) / (SUBSETS / 2))))).cast("int"))
            .withColumn(sample, drawn(F.col(kept), F.col(level)))
            .withColumn(name, F.concat(F.col(level).cast("string"), hashes(F.col(sample)),
                                       hashes(drawn(F.col(sample), F.col(level) + 1))))
            .drop(*dropped))


def likeness(left: str | Column, right: str | Column) -> Column:
    """The share of lexicon subsets in which two fingerprints agree, 0 to 1.

    Subsets without terms of either text do not count.  Equal fingerprints give 1,
    those of texts whose sizes differ too much to share a level 0.
    """
    left, right = (F.col(c) if isinstance(c, str) else c for c in (left, right))
    a, b = (F.substring(c, 1, 1).cast("int") for c in (left, right))
    width = 4 * SUBSETS
    start_a = F.when(a < b, 2 + width).otherwise(2)
    start_b = F.when(b < a, 2 + width).otherwise(2)
    pairs = F.transform(F.sequence(F.lit(0), F.lit(width - 4), F.lit(4)), lambda i: F.struct(
        F.substring(left, start_a + i, F.lit(4)).alias("a"), F.substring(right, start_b + i, F.lit(4)).alias("b")))
    used = F.filter(pairs, lambda p: (p["a"] != _EMPTY) | (p["b"] != _EMPTY))
    share = F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.greatest(F.size(used), F.lit(1))
    return F.when(left == right, 1.0).when(F.abs(a - b) > 1, 0.0).otherwise(share)
