"""Personal data found from anchors.

One Aho-Corasick pass over a text finds its anchors: at-signs, digits, plus
signs, schemes and the words that announce an identifier.  From each anchor a
small deterministic parser expands to the boundaries of the item and validates
it.  Text without anchors costs nothing more than that pass.

Kinds, in their order: ``email``, ``ip``, ``card`` (Luhn digits), ``phone``
(international), ``url``, ``account`` (an identifier after a cue such as "IBAN",
or a handle that begins with an at-sign).
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.tables import extend_batch, schema_with, text_chunks, with_text
from tillflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
SCHEMES = ("http://", "https://", "ftp://")
IDENTIFIER_CUES = ("iban", "account number", "account no", "passport", "social security", "ssn")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_URL = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)*(:[0-9]+)?([/?#][^\s\"'<>()]*)?")
_HANDLE = re.compile(r"[A-Za-z0-9_]{3,30}(?![A-Za-z0-9_@])")
# Joining words in capitals stand alone; NO and IS also begin the bank account numbers of two countries.
_IDENTIFIER = re.compile(r"(?:\s|[:#=]|number|no\.?|is|(?!NO(?:\x20?[0-9]){13}(?![0-9])|IS(?:\x20?[0-9]){24})"
                         r"(?i:number|no|is)(?![A-Za-z0-9])\.?){0,4}([A-Z0-9](?:[\x20-]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")

SPAN_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for word, name in [("@", "at"), ("+", "plus"), *((s, "scheme") for s in SCHEMES)]:
        automaton.add_word(word, (name, len(word)))
    for cue in IDENTIFIER_CUES:
        automaton.add_word(cue, ("cue", len(cue)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def is_iban(text: str) -> bool:
    """The check-digit rule of international bank account numbers."""
    if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", text):
        return False
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every item, by start and then kind.

    Items of one kind never overlap: the leftmost is expanded as far as it goes,
    and the search for that kind goes on behind it, also where validation fails.
    """
    found: list[tuple[int, int, str]] = []
    done = dict.fromkeys(KINDS, 0)

    def digit(at: int) -> None:
        if at >= done["card"] and (m := _CARD.match(text, at)):
            done["card"] = m.end()
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((at, m.end(), "card"))
        if at >= done["ip"]:
            if m := _IP.match(text, at):
                done["ip"] = m.end()
                if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                    found.append((at, m.end(), "ip"))
            else:
                done["ip"] = _DIGITS.match(text, at).end()

    def at_sign(at: int) -> None:
        start = at
        while start > done["email"] and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at:
            if m := _DOMAIN.match(text, at + 1):
                done["email"] = m.end()
                found.append((start, m.end(), "email"))
        elif (at == 0 or text[at - 1].isspace()) and (m := _HANDLE.match(text, at + 1)):
            found.append((at, m.end(), "account"))

    def plus(at: int) -> None:
        if at >= done["phone"] and (m := _PHONE.match(text, at)):
            done["phone"] = m.end()
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((at, m.end(), "phone"))

    def scheme(at: int, behind: int) -> None:
        if at >= done["url"] and (m := _URL.match(text, behind)):
            done["url"] = behind + len(m[0].rstrip(".,;:!?"))
            found.append((at, done["url"], "url"))

    def cue(at: int, behind: int) -> None:
        if at and text[at - 1].isalnum() or not (m := _IDENTIFIER.match(text, behind)):
            return
        number = re.sub(r"[\x20-]", "", m[1])
        if m.start(1) >= done["account"] and (is_iban(number) or sum(map(str.isdigit, number)) >= 6
                                              and text[at:behind].lower() != "iban"):
            done["account"] = m.end(1)
            found.append((m.start(1), m.end(1), "account"))

    # Only the dotted capital I changes its length in lower case.
    for last, (name, length) in _anchors().iter(text.replace("\u0130", " ").lower()):
        start = last - length + 1
        if name == "digit":
            digit(start)
        elif name == "at":
            at_sign(start)
        elif name == "plus":
            plus(start)
        elif name == "scheme":
            if text.startswith(SCHEMES, start):
                scheme(start, last + 1)
        else:
            cue(start, last + 1)
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (exclusive) in code points.

    Null and empty texts have no spans.  Rows are searched one by one, so repeated
    rows and null keys pass through; an input column named ``spans`` is replaced.
    """
    schema = schema_with(docs, [("spans", SPAN_TYPE)])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_chunks(batch):
                spans = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(t)] for t in texts]
                yield extend_batch(rows, schema, {"spans": pa.array(spans, _ARROW_SPANS)})

    return with_text(docs).mapInArrow(search, schema)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    spans = F.col("spans")

    def of_kinds(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(spans_text(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), spans_text(spans).alias("spans"))
