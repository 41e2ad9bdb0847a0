import hashlib
import random

import pytest

from signalframe.llm import decontamination
from signalframe.llm.decontamination import benchmark_contamination, find_passages
from tests.llm.conftest import alphanumeric_words

rnd = random.Random(5)
LONG = [rnd.choice("the of a b c dd ee é1 ff".split()) for _ in range(40)]
ITEMS = [
    ("b", " ".join(LONG)), ("a", " ".join(LONG[10:30])), ("10", "one two"), ("9", "Solo"),
    ("e", ""), ("n", None), (None, "null id here"), ("r", "x " * 20), ("r", "one two three"),
    ("t", " ".join(LONG[:12])),
]
TEXTS = [
    None, "", "...", "one", "ONE, two.", "one two three", "solo solo", "null id here",
    " ".join(LONG), " ".join(LONG[:12]), " ".join(LONG[5:18]), " ".join(LONG[5:17]),
    "pad " * 300 + " ".join(LONG[20:34]) + " q " + " ".join(LONG[3:20]), "x " * 13, "x " * 12,
    "x " * 5000, " ".join(LONG[:20] + ["new"] + LONG[20:]), "sol o", "one", "two",
]


def brute(text):
    words, hit, items = alphanumeric_words(text), set(), set()
    for item, passage in ITEMS:
        p = alphanumeric_words(passage)
        size = min(13, len(p))
        windows = {tuple(p[i:i + size]) for i in range(len(p) - size + 1)} if p else ()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit.update(range(i, i + size))
                items.add(item)
    items = sorted(items - {None})
    digest = hashlib.sha256(",".join(items).encode()).hexdigest()
    return len(words), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_bytes", [4 << 20, 150])
def test_matches_a_plain_search(spark, make_docs, save_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    rows = benchmark_contamination(
        spark, save_docs(documents=make_docs(TEXTS), benchmark=items)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        assert tuple(r)[1:] == brute(TEXTS[r.doc_id]), TEXTS[r.doc_id]


def test_empty_tables_and_clashing_columns(spark, make_docs):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    docs = make_docs([(None, "one two"), (1, None), (1, "one two")]).withColumnRenamed("lang", "found")
    out = find_passages(docs, items)
    assert out.where("size(found.items) > 0").count() == 2
    assert out.count() == 3
    assert find_passages(docs.limit(0), items).count() == 0
    assert find_passages(docs, items.limit(0)).where("size(found.items) > 0").count() == 0
