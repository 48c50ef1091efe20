"""Token alignment against a plain comparison of all token spans."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tillflow.llm import alignment
from tillflow.llm.alignment import align, align_tokenizers, document_alignment

# Made up for the test: texts that one of the tokenizers may treat in a special way.
ODD_TEXTS = ["", None, " ", "a", "  two  spaces ", "tab\tline\n\nend\r\n", "<|endoftext|> <s> </s> <unk>", "▁x ▁", "<0x41>",
             "ﬁ ½ Å", "éé naïve", "中文字符 한국어", "👩‍💻😀", "\x00\x1c", " x y", "x" * 3000, "12345 67,89",
             "don't we'LL", "Ünïcödé " * 50]


def brute_force(texts):
    """The query's columns for each text, by comparing spans and counting in dictionaries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    a_library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_library.encode_special_tokens = True
    b_library = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = alignment._byte_of_character()

    def b_bytes(piece):
        return bytes.fromhex(piece[3:5]) if len(piece) == 6 and piece[:3] == "<0x" else piece.replace("▁", " ").encode()

    found, texts_with = [], Counter()
    for text in texts:
        raw = (" " + (text or "")).encode()
        a = a_library.encode(raw.decode(), add_special_tokens=False).ids
        b = b_library.encode(text or "")
        spans = []
        for pieces in ([bytes(map(letters.get, a_library.id_to_token(i))) for i in a], [b_bytes(b_library.id_to_piece(i)) for i in b]):
            ends = list(accumulate(map(len, pieces)))
            spans.append([*zip([0, *ends], ends)] if b"".join(pieces) == raw and text else None)
        if None in spans:
            found.append(((0, 0, 0), [], ""))
            continue
        links = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (t, f) in zip(b, spans[1]) if s < f and t < e]
        common = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
        groups = ";".join(
            "|".join(",".join(str(i) for i, (s, e) in zip(ids, own) if start <= s and e <= end)
                     for ids, own in zip((a, b), spans)) for start, end in zip([0, *common], common))
        texts_with.update(set(links))
        found.append(((len(a), len(b), len(common)), links, hashlib.sha256(groups.encode()).hexdigest()))
    most = defaultdict(int)
    for (i, _), n in texts_with.items():
        most[i] = max(most[i], n)
    return [(*sizes, len(links), sum(texts_with[k] == most[k[0]] for k in links), sum(texts_with[k] for k in links), digest)
            for sizes, links, digest in found]


def test_links_and_groups_of_random_ends():
    rng = random.Random(4)
    for _ in range(3000):
        size = rng.randint(1, 60)
        a, b = (sorted({*rng.sample(range(1, size + 1), rng.randint(0, size)), size}) for _ in "ab")
        left, right, last = align(a, b)
        spans = [[*zip([0, *ends], ends)] for ends in (a, b)]
        assert [*zip(left, right)] == [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1])
                                       if s < f and t < e]
        assert [a[i] for i in left[last]] == [b[j] for j in right[last]] == sorted({*a} & {*b})


def test_odd_texts_repeated_rows_and_clashing_names(spark, monkeypatch):
    rng = random.Random(9)
    texts = ODD_TEXTS + ["".join(rng.choice("abc é\n.,1中") for _ in range(rng.randint(0, 80))) for _ in range(200)] + ODD_TEXTS
    rows = [(None if i == 3 else i % 230, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n_a int")
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    expected = Counter((row[0], *rest) for row, rest in zip(rows, brute_force(texts)))
    assert Counter(map(tuple, align_tokenizers(docs, *files).collect())) == expected
    assert align_tokenizers(docs.limit(0), *files).count() == 0
    assert align_tokenizers(docs.where("text is null"), *files).select("groups_sha256").first()[0] == ""


@pytest.mark.parametrize("folder", ["odd"])
def test_documents_table(spark, request, folder):
    folder = request.getfixturevalue(folder)
    table = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    short = [r for r in table if len(r.text or "") < 800]
    got = {r.doc_id: tuple(r) for r in document_alignment(spark, folder).collect()}
    assert len(got) == len(table)
    for row, expected in zip(short, brute_force([r.text for r in short])):
        # Counts over the corpus need every text; the rest is a text's own.
        assert got[row.doc_id][1:5] == expected[:4] and got[row.doc_id][7] == expected[6]
