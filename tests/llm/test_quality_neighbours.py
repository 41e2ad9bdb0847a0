import random
import zlib

import numpy as np
import pytest

from signalframe.llm.quality_neighbours import NEIGHBOURS, NeighbourModel, document_quality

rnd = random.Random(8)


def text(good):
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 8))) for _ in range(rnd.randint(30, 90))]
    return " ".join(words) + "." if good else rnd.choice([
        " ".join(w + "$#%" for w in words), " ".join([words[0]] * 60), " | ".join(words)])


def test_held_out_accuracy(spark, make_docs, save_docs):
    good = [rnd.random() < 0.7 for _ in range(500)]
    docs = make_docs([text(g) for g in good] + [None, "", "a", "spam " * 50000])
    labels = spark.createDataFrame(
        [(i, int(g)) for i, g in enumerate(good)] + [(None, 0), (501, None)], "doc_id long, quality int")
    rows = sorted(document_quality(spark, save_docs(documents=docs, labels=labels)).collect())
    assert len(rows) == 504
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
    held = [r for r in rows[:500] if r.held_out]
    assert sum(r.predicted == good[r.doc_id] for r in held) > 0.95 * len(held)
    assert rows[503].predicted == 0


def test_without_labels_or_documents(spark, make_docs, save_docs, tmp_path):
    none = spark.createDataFrame([], "doc_id long, quality int")
    d = save_docs(documents=make_docs([(None, "a b"), (1, "a b"), (1, "a b")]), labels=none)
    assert [r.score for r in document_quality(spark, d).collect()] == [0.5] * 3


def test_votes_match_a_plain_search_in_any_row_order():
    gen = np.random.default_rng(1)
    vectors = gen.normal(0, 1, (60, 4))
    vectors = np.repeat(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 2, axis=0)  # all tied
    labels = gen.integers(0, 2, 120).astype(float)
    directions, weights = gen.normal(0, 1, (6, 4)), np.ones(6)
    counts = np.concatenate([gen.integers(1, 9, (9, 6)), np.zeros((1, 6), dtype=int)])
    for order in (np.arange(120), gen.permutation(120)):
        model = NeighbourModel(weights, directions, vectors[order], labels[order])
        for text, score in zip(model.place(counts), model.vote(counts)):
            near = sorted(((round(float(text @ v), 9), y) for v, y in zip(vectors, labels)), reverse=True)
            near = [x for x in near if x[0] >= near[NEIGHBOURS - 1][0]]
            votes = [np.exp(20 * (c - near[0][0])) for c, _ in near]
            plain = sum(w * y for w, (_, y) in zip(votes, near)) / sum(votes)
            assert score == pytest.approx(plain if text.any() else labels.mean(), abs=1e-6)
    # A labelled text without terms decides for others like it.
    model = NeighbourModel(weights, directions, np.vstack([vectors, np.zeros(4)]), np.append(labels, 0.0))
    assert model.vote(counts)[-1] == 0
