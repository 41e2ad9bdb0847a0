"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Comparing each vector with each centroid in all dimensions is the main cost of such a job. Here
a rotation onto the principal axes of the data puts most of a vector's length into its first
few coordinates. Each vector is stored with these and with the length of the rest. For a vector
and a centroid, the squared distance of the leading parts plus the squared difference of the two
remaining lengths is never more than their squared distance. Only centroids whose bound
does not exceed the best distance so far are compared in full, in 64-bit integers, so the
rotation and its rounding change the speed but never the result.

A task sums its vectors by cluster, and Spark adds these sums. Only the centroids and one
square matrix reach the driver; their size depends on the dimensions, not on the number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.session import checkpoint_dir
from signalframe.sources.tables import table_path

LEADING = 12
# Integers up to this size keep squared distances of up to 256 dimensions within 64 bits.
LARGEST = 1 << 26
# Relative error allowed for in a bound. The rounding of doubles stays far below it.
SLACK = 1e-9


@dataclass
class Rotation:
    """Principal axes of the data, most important first, around its mean."""

    mean: np.ndarray
    axes: np.ndarray

    def short(self, vectors: np.ndarray, leading: int) -> np.ndarray:
        """Leading coordinates, then the length of the rest, then the squared length."""
        turned = (vectors - self.mean) @ self.axes
        rest = np.sqrt((turned[:, leading:] ** 2).sum(axis=1))
        return np.column_stack([turned[:, :leading], rest, (turned ** 2).sum(axis=1)])


def nearest(vectors: np.ndarray, short: np.ndarray, centroids: np.ndarray,
            centroid_short: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid (the smaller number on a tie) and squared distance.

    Also returns how many distances were computed in full.
    """
    a, b = short[:, :-1], centroid_short[:, :-1]
    size = short[:, -1:] + centroid_short[:, -1]
    bound = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T - SLACK * size - 1e-3
    cluster = bound.argmin(axis=1)
    distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
    compared = len(vectors)
    first = cluster.copy()
    for k in range(len(centroids)):
        left = np.flatnonzero((bound[:, k] <= distance) & (first != k))
        compared += len(left)
        full = ((vectors[left] - centroids[k]) ** 2).sum(axis=1)
        better = (full < distance[left]) | (full == distance[left]) & (k < cluster[left])
        cluster[left[better]], distance[left[better]] = k, full[better]
    return cluster, distance, compared


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(df: DataFrame, add, size: int, kind: str) -> list:
    """Add up arrays of ``size`` numbers that ``add`` returns for the batches of each task."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                total = add(batch) if total is None else total + add(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["cell", "value"])

    wide = "double" if kind == "double" else "decimal(38,0)"
    rows = df.mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(
        F.sum(F.col("value").cast(wide)).alias("value")).collect()
    out = [0] * size
    for cell, value in rows:
        out[cell] = value if kind == "double" else int(value)
    return out


def _principal_axes(kept: DataFrame, width: int) -> Rotation:
    def add(batch: pa.RecordBatch) -> np.ndarray:
        x = _matrix(batch.column("vector"), width).astype(float)
        return np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x).ravel()])

    total = np.array(_sums(kept, add, 1 + width + width * width, "double"), dtype=float)
    n = max(total[0], 1)
    mean = total[1:width + 1] / n
    _, axes = np.linalg.eigh(total[width + 1:].reshape(width, width) / n - np.outer(mean, mean))
    return Rotation(mean, axes[:, ::-1])


def usable_vectors(rows: DataFrame, width: int, scale: int) -> DataFrame:
    """(vec_id, vector) of the embeddings that can be compared, as integers floor(scale * x)."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (
        F.abs(x.cast("double")) < LARGEST / scale))
    return rows.where((F.size("embedding") == width) & whole).select("vec_id", scaled.alias("vector"))


def cluster_vectors(rows: DataFrame, clusters: int = 16, rounds: int = 3, width: int = 64,
                    scale: int = 64) -> DataFrame:
    """Assign each embedding of ``rows(vec_id, embedding)`` to one of ``clusters`` centroids.

    The first centroids are vectors drawn by a hash of their ids. In each round every vector
    goes to its nearest centroid (squared Euclidean distance, the smaller number on a tie), and
    each centroid moves to the rounded-down mean of its vectors. One without vectors stays.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed
    over the cluster and over all) and centroid_sha256 (of the centroid's comma-joined
    numbers).

    Left out are vectors of another width than ``width``, with a component that is null or not
    finite, or with one of 2^26 / ``scale`` or more, for which distances could pass 64 bits. Fewer vectors
    than ``clusters`` give fewer centroids; none give an empty result. Repeated rows count
    each time. Null ids are drawn last as first centroids. Other columns are not used.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    kept = usable_vectors(rows, width, scale)
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], dtype=np.int64).reshape(-1, width)
    rotation, leading = _principal_axes(kept, width), min(LEADING, width)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            short = rotation.short(vectors, leading)
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1])
                     for x in (vectors.astype(np.int32), short)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), *(x.cast(pa.list_(x.type.value_type)) for x in lists)],
                names=["vec_id", "vector", "short"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    stored = kept.mapInArrow(
        shorten, f"vec_id {id_type}, vector array<int>, short array<double>").checkpoint()

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(batch.column("vector"), width).astype(np.int64)
        short = _matrix(batch.column("short"), leading + 2)
        cluster, distance, _ = nearest(vectors, short, centroids, rotation.short(centroids, leading))
        return vectors, cluster, distance

    def members(batch: pa.RecordBatch) -> np.ndarray:
        vectors, cluster, distance = assign(batch)
        total = np.zeros((len(centroids), width + 2), dtype=np.int64)
        for k in np.unique(cluster):
            own = cluster == k
            total[k] = [*vectors[own].sum(axis=0), own.sum(), distance[own].sum()]
        return total.ravel()

    def gather() -> np.ndarray:
        total = _sums(stored, members, len(centroids) * (width + 2), "long")
        return np.array(total, dtype=object).reshape(-1, width + 2)

    for _ in range(rounds if len(centroids) else 0):
        total = gather()
        centroids = np.array(
            [[x // row[width] for x in row[:width]] if row[width] else old
             for row, old in zip(total, centroids.tolist())], dtype=np.int64)
    spread = [int(x) for x in gather()[:, -1]] if len(centroids) else []
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame(
        [(k, s, sum(spread), d) for k, (s, d) in enumerate(zip(spread, digests))],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assign(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                names=["vec_id", "cluster", "distance"])

    return (stored.mapInArrow(label, f"vec_id {id_type}, cluster int, distance long")
            .join(F.broadcast(about), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of all usable embeddings."""
    return cluster_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
