"""Anchor expansion against plain regular expressions.  All personal data here is made up."""

import hashlib
import random
import re

from tillflow.llm.pii import BASE_KINDS, document_personal_data, find_personal_data, find_spans, is_iban

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def brute_force(text):
    found = [(m.start(), m.end(), k) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]
    return sorted(found, key=lambda s: (s[0], BASE_KINDS.index(s[2])))


def test_random_texts():
    rng = random.Random(3)
    parts = ["1.2.3.4", "300.1.1.1", "a@b.c", "@", ".", "+1 ", "(", ") ", "-", " ", "4111 1111 1111 1111", "7", "12",
             "x", "é", "+49 30 1234567", "0" * 12, "b.de", "\n", "%", "999"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert [s for s in find_spans(text) if s[2] in BASE_KINDS] == brute_force(text), repr(text)


def test_added_kinds():
    text = "See https://example.org/u?id=7. IBAN: DE89 3704 0044 0532 0130 00, ask @some_one or SSN 078-05-1120."
    assert [(k, text[a:b]) for a, b, k in find_spans(text) if k in ("url", "account")] == [
        ("url", "https://example.org/u?id=7"), ("account", "DE89 3704 0044 0532 0130 00"),
        ("account", "@some_one"), ("account", "078-05-1120")]
    assert is_iban("GB82WEST12345698765432") and not is_iban("GB83WEST12345698765432")
    assert not find_spans("The iban of the account number was passport to none.")


def test_identifiers_after_cues_in_any_case():
    for text, number in [
            ("Account Number: 12345678", "12345678"), ("Social Security Number: 123-45-6789", "123-45-6789"),
            ("Passport No. X1234567", "X1234567"), ("PASSPORT NO X1234567", "X1234567"),
            ("\u0130 Account No: 12345678", "12345678"), ("IBAN NO93 8601 1117 947", "NO93 8601 1117 947"),
            ("Iban Number: NO 9386011117947", "NO 9386011117947")]:
        assert [text[a:b] for a, b, k in find_spans(text) if k == "account"] == [number], text


def test_odd_rows(spark):
    rows = [(None, None, 1), (1, "", 2), (2, "é a@b.cd", 3), (2, "é a@b.cd", 3), (3, "1" * 200_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    got = [[(s.kind, s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()]
    assert sorted(got) == [[], [], [], [("email", 2, 8)], [("email", 2, 8)]]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_documents_table(spark, odd):
    texts = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    expected = []
    for doc_id, text in texts:
        spans = brute_force(text)
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()
        expected.append((doc_id, *(sum(s[2] == k for s in spans) for k in BASE_KINDS), digest))
    got = [tuple(r)[:6] for r in document_personal_data(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
