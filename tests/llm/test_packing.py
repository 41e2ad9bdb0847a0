import random
from collections import Counter, defaultdict
from itertools import combinations

from signalframe.llm import packing
from signalframe.llm.packing import bucket_lengths, length_batches, pack_texts


def padding(histogram, borders):
    return sum(n * (min(b for b in borders if b >= length) - length) for length, n in histogram.items())


def test_buckets_are_optimal():
    rnd = random.Random(4)
    for _ in range(200):
        histogram = {rnd.randrange(40): rnd.randint(1, 9) for _ in range(rnd.randint(1, 9))}
        n = rnd.randint(1, 5)
        got = bucket_lengths(histogram, n)
        most = max(histogram)
        best = min(padding(histogram, (*c, most)) for c in combinations(
            [x for x in histogram if x != most], min(n, len(histogram)) - 1))
        assert len(got) <= n and padding(histogram, got) == best
    assert bucket_lengths({}, 3) == []


def test_batches_hold_all_texts_within_the_budget(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLOT_ROWS", 50)
    rnd = random.Random(1)
    lengths = [None, 0, 5000] + [min(900, int(rnd.expovariate(0.01))) for _ in range(600)]
    docs = spark.createDataFrame(
        [(i if i % 50 else None, n, "x") for i, n in enumerate(lengths)],
        "doc_id long, n_tokens long, batch string")
    rows = length_batches(docs, n_buckets=5, batch_tokens=2000).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in rows) == Counter(
        (i if i % 50 else None, n or 0) for i, n in enumerate(lengths))
    batches = defaultdict(list)
    for r in rows:
        assert r.n_tokens <= r.padded_length
        batches[r.padded_length, r.batch].append(r)
    for (length, _), members in batches.items():
        assert len(members) == 1 or len(members) * length <= 2000
    for length in {r.padded_length for r in rows}:
        own = [len(m) for (k, _), m in batches.items() if k == length]
        assert sum(n < max(own) for n in own) <= 1  # only the last batch has room left


def test_texts_and_empty_table(spark, make_docs):
    docs = make_docs(["Hello world", None, "", "a " * 500])
    assert {r.doc_id: r.n_tokens for r in pack_texts(docs).collect()} == {0: 2, 1: 0, 2: 0, 3: 501}
    assert pack_texts(docs.limit(0)).count() == 0
