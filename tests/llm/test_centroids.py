import hashlib
import math

import numpy as np
import pytest

from signalframe.llm.centroids import Rotation, cluster_vectors, embedding_clusters, nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, clusters=16, rounds=3, width=64):
    kept = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]
    for final in range(rounds + 1):
        where = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
                 for i, v in kept.items()}
        if final == rounds:
            break
        for k in range(len(centroids)):
            own = [kept[i] for i in kept if where[i][1] == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    total = sum(d for d, _ in where.values())
    return {(i, k, d, sum(e for e, j in where.values() if j == k), total,
             hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for i, (d, k) in where.items()}


def test_matches_a_plain_clustering(spark):
    gen = np.random.default_rng(3)
    centres = gen.normal(0, 3, (5, 64))
    rows = [(i, (centres[i % 5] + gen.normal(0, 0.5, 64)).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]  # one third are the same vector
    rows += [(500, None), (501, []), (502, [1.0] * 63), (503, [1.0] * 63 + [None]),
             (504, [math.nan] * 64), (505, [math.inf] + [0.0] * 63), (506, [0.0] * 64)]
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(5)
    got = [tuple(r) for r in cluster_vectors(df).collect()]
    assert len(got) == 421 and set(got) == brute(rows)


def test_bounds_spare_comparisons_but_keep_ties(spark):
    gen = np.random.default_rng(4)
    vectors = gen.integers(-900, 900, (500, 8)) * np.array([40, 20, 1, 1, 1, 1, 1, 1])
    centroids = np.concatenate([vectors[:9], vectors[:1]])  # the last one ties with the first
    axes = np.linalg.eigh(np.cov(vectors.T))[1][:, ::-1]
    rotation = Rotation(vectors.mean(axis=0), axes)
    cluster, distance, compared = nearest(vectors, rotation.short(vectors, 2), centroids,
                                          rotation.short(centroids, 2))
    full = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (cluster == full.argmin(axis=1)).all() and (distance == full.min(axis=1)).all()
    assert compared < full.size / 3


@pytest.mark.parametrize("n", [0, 3])
def test_few_vectors(spark, n):
    rows = [(i, [float(i)] * 64, 0) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("label", "cluster")
    got = cluster_vectors(df).collect()
    assert sorted((r.vec_id, r.distance) for r in got) == [(i, 0) for i in range(n)]


def test_repeated_and_null_ids(spark):
    df = spark.createDataFrame([(i, [float(i or 9)] * 64, 0) for i in (None, 1, 1, None)], SCHEMA)
    got = cluster_vectors(df, clusters=2).collect()
    assert sorted(str(r.vec_id) for r in got) == ["1", "1", "None", "None"]


def test_job_covers_the_table(spark, save_docs):
    df = spark.createDataFrame([(i, [0.25 * i] * 64, 0) for i in range(40)], SCHEMA)
    rows = embedding_clusters(spark, save_docs(embeddings=df)).collect()
    assert {tuple(r) for r in rows} == brute([(i, [0.25 * i] * 64) for i in range(40)])
