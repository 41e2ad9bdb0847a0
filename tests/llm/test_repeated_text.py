import hashlib
import random
from collections import Counter

import pytest

from signalframe.llm import repeated_text
from signalframe.llm.repeated_text import (
    documents_without_repeats, remove_repeated_text, whole_characters,
)

rnd = random.Random(9)


def noise(n):
    return "".join(rnd.choices("abcdeé \n", k=n))


A, B, C = noise(900), noise(420), noise(405)
TEXTS = [
    None, "", "short", A, A, noise(200) + A[100:700] + noise(300), B + noise(50), noise(90) + B,
    C[:399] + "#" + noise(500), "x" + C, noise(300) + C[1:] + A[500:] + "y", "z" * 399, "z" * 2000,
    A[:450] + "!" + A[451:], noise(700) + "é" * 400, "ü" + "é" * 200, noise(5000),
    B[:410] + A[:410] + B[5:] + A[3:],
]


def brute(texts, size=400):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + size] for r in raw for i in range(len(r) - size + 1))
    for r in raw:
        gone = [False] * len(r)
        for i in range(len(r) - size + 1):
            if seen[r[i:i + size]] > 1:
                gone[i:i + size] = [True] * size
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(r, gone) if not g)
        yield len(r), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("piece", [1 << 19, 300])
def test_matches_a_plain_search(spark, make_docs, save_docs, monkeypatch, piece):
    monkeypatch.setattr(repeated_text, "PIECE", piece)
    rows = sorted(documents_without_repeats(spark, save_docs(documents=make_docs(TEXTS))).collect())
    assert [tuple(r)[1:] for r in rows] == list(brute(TEXTS))


def test_shorter_strings(make_docs):
    found = remove_repeated_text(make_docs(TEXTS), 60, 20).orderBy("doc_id").collect()
    assert [(r.repeats.n_removed, r.repeats.n_spans) for r in found] == [x[1:3] for x in brute(TEXTS, 60)]


def test_odd_rows_and_text_stays_valid(make_docs):
    docs = make_docs([(None, "aé" + "é" * 250), (1, "é" * 250), (1, None)]).withColumnRenamed("lang", "row")
    out = remove_repeated_text(docs).withColumn("text", whole_characters("repeats.kept"))
    assert sorted(r.text for r in out.collect()) == ["", "", "a"]
    assert remove_repeated_text(docs.limit(0)).count() == 0
