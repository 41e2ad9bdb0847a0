import hashlib
import random
import re

import pytest

from signalframe.llm import exact_copies as module
from signalframe.llm.exact_copies import document_copies, exact_copies

rnd = random.Random(5)
LONG = " ".join(rnd.choice(["Zähler", "beta", "g", "日本"]) + str(rnd.randrange(99)) for _ in range(900))


def brute(pairs):
    groups, out = {}, []
    for place, (doc_id, text) in enumerate(pairs):
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        key = (-len(text or ""), doc_id is None, doc_id or 0, place)
        groups.setdefault(bare, []).append((key, doc_id))
    for place, (doc_id, text) in enumerate(pairs):
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        key, keep_id = min(groups[bare], key=lambda x: x[0])
        out.append((doc_id, keep_id, len(groups[bare]), key[3] == place,
                    hashlib.sha256(bare.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("block", [256, 4])
def test_matches_a_plain_comparison(spark, make_docs, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK", block)
    texts = [None, "", " \n\v", "a b", "ab", "a\tb\r", "a b", "ba", LONG, LONG.replace(" ", "\n "),
             LONG[:-1] + "x", "x" + LONG[1:], LONG + "x", LONG[1:], LONG, "abcd" * 3, "abcd" * 4,
             "abcd" * 2 + "abce", "dabc" * 3] + ["same text"] * 40
    pairs = [(100 - i, t) for i, t in enumerate(texts)]
    got = [tuple(r) for r in exact_copies(make_docs(pairs).coalesce(1)).collect()]
    assert sorted(got) == sorted(brute(pairs))


def test_odd_ids_repeated_rows_and_empty_table(spark, make_docs):
    pairs = [(None, "q"), (7, "q"), (7, "q"), (None, "z"), (None, "z"), (3, "q ")]
    docs = make_docs(pairs).coalesce(1).withColumnRenamed("lang", "name").withColumnRenamed("source", "a.b")
    assert sorted(map(str, (tuple(r) for r in exact_copies(docs).collect()))) == sorted(map(str, brute(pairs)))
    assert exact_copies(docs.limit(0)).count() == 0


def test_job_reads_every_document(spark, make_docs, save_docs):
    folder = save_docs(documents=make_docs(["one", "o n e", "two"]))
    rows = {r.doc_id: (r.keep_id, r.kept) for r in document_copies(spark, folder).collect()}
    assert rows == {0: (1, False), 1: (1, True), 2: (2, True)}
