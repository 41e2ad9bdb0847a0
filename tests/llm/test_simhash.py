import random
import re

import numpy as np
import pytest
import xxhash

from signalframe.llm import simhash
from signalframe.llm.components import connected_components
from signalframe.llm.simhash import near_duplicates, near_pairs
from tests.llm.conftest import ascii_lower

rnd = random.Random(2)
BASE = [rnd.choice(["Alpha", "beta", "gamma", "É", "x1", "of", "the"]) + str(rnd.randrange(9))
        for _ in range(300)]
TEXTS = [None, "", " \n", "one", "ONE", "one two", "one\ttwo ", "one two three",
         " ".join(BASE), "  ".join(BASE).upper().replace("É", "É"), " ".join(BASE[:-1]),
         " ".join(BASE[:150] + ["new"] + BASE[150:]), " ".join(BASE[::-1]), "spam " * 30000,
         "spam " * 3, " ".join(BASE[2:] + ["z"])]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)]
    shingles = shingles or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, max_distance=3):
    label = list(range(len(values)))
    for _ in values:
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= max_distance:
                    label[i] = label[j] = min(label[i], label[j])
    return label


@pytest.mark.parametrize("block_rows", [8192, 2])
def test_matches_a_plain_comparison(spark, make_docs, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    rows = sorted(near_duplicates(make_docs(TEXTS)).collect())
    values = [brute_fingerprint(t) for t in TEXTS]
    assert [r.fingerprint for r in rows] == [f"{v:016x}" for v in values]
    assert [r.component_id for r in rows] == brute_components(values)
    assert len({r.component_id for r in rows}) < len(TEXTS) - 4


@pytest.mark.parametrize("max_distance", [0, 1, 3, 5])
def test_bit_sliced_distances(max_distance):
    gen = np.random.default_rng(1)
    base = gen.integers(0, 1 << 63, 5, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in gen.choice(64, k, replace=False)) for k in gen.integers(0, 7, 300)]
    values = np.array([int(base[i % 5]) ^ f for i, f in enumerate(flips)], dtype=np.uint64)
    got = set(zip(*near_pairs(values[:70], values, max_distance).tolist()))
    want = {(i, j) for i in range(70) for j in range(300)
            if (int(values[i]) ^ int(values[j])).bit_count() <= max_distance}
    assert got == want


def test_long_chains_and_stars_form_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    out = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(out) == 41 + 60
    assert all(r.root == (0 if r.node < 50 else 100) for r in out)


def test_odd_ids_and_empty_table(spark, make_docs):
    docs = make_docs([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "q r s t")])
    rows = near_duplicates(docs.withColumnRenamed("lang", "fingerprint")).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [
        ("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert near_duplicates(docs.limit(0)).count() == 0
