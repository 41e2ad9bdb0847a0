"""Pairwise-complete Pearson correlation of many columns.

Each task reduces its rows to the count, means, extremes and centred second
moments of every column pair over the rows where both are present, using
matrix products on Arrow batches.  The tasks' moments are then merged (one
row per pair and task), so the data is read once and the numbers keep their
precision.  The extremes tell a constant column from one that varies little.

One wide aggregate with hundreds of co-moment expressions gives the same
numbers but spends seconds generating and compiling code; the per-task
matrix products cost microseconds per batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalframe.config import FEATURES

_MOMENTS = "n double, ma double, mb double, caa double, cbb double, cab double, " \
    "low_a double, high_a double, low_b double, high_b double"


class _PairMoments:
    """Running sums of every column pair, of values shifted by their first batch's means."""

    def __init__(self, first: np.ndarray):
        present = ~np.isnan(first)
        sums = np.where(present, first, 0.0).sum(axis=0)
        self.shift = sums / np.maximum(present.sum(axis=0), 1)
        pairs = (first.shape[1],) * 2
        self.n, self.sa, self.saa, self.sab = (np.zeros(pairs) for _ in range(4))
        self.low, self.high = np.full(pairs, np.inf), np.full(pairs, -np.inf)

    def add(self, x: np.ndarray) -> None:
        present = ~np.isnan(x)
        m = present.astype(np.float64)
        x0 = np.where(present, x - self.shift, 0.0)
        self.n += m.T @ m
        self.sa += x0.T @ m            # column a over the rows where b is present
        self.saa += (x0 * x0).T @ m
        self.sab += x0.T @ x0
        for b in range(x.shape[1]):
            both = present & present[:, [b]]
            self.low[:, b] = np.minimum(self.low[:, b], np.where(both, x, np.inf).min(axis=0))
            self.high[:, b] = np.maximum(self.high[:, b], np.where(both, x, -np.inf).max(axis=0))

    def columns(self, a: np.ndarray, b: np.ndarray) -> dict[str, np.ndarray]:
        n = np.maximum(self.n, 1)
        mean, square = self.sa / n, self.saa - self.sa * self.sa / n
        product = self.sab - self.sa * self.sa.T / n
        return {"n": self.n[a, b], "ma": mean[a, b] + self.shift[a], "mb": mean[b, a] + self.shift[b],
                "caa": square[a, b], "cbb": square[b, a], "cab": product[a, b],
                "low_a": self.low[a, b], "high_a": self.high[a, b],
                "low_b": self.low[b, a], "high_b": self.high[b, a]}


def _moments_fn(cols: Sequence[str], group: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments: dict[object, _PairMoments] = {}
        for batch in batches:
            x = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64)
                                 for c in cols])
            keys = np.asarray([None] * len(x) if group is None else batch.column(group).to_pylist(),
                              dtype=object)
            for key in set(keys):
                part = x[keys == key]
                moments.setdefault(key, _PairMoments(part)).add(part)
        a, b = (i.ravel() for i in np.indices((len(cols), len(cols))))
        for key, own in moments.items():
            label = {} if group is None else {"g": pa.array([key] * len(a), pa.string())}
            yield pa.RecordBatch.from_pydict(
                label | {"a": pa.array(a, pa.int32()), "b": pa.array(b, pa.int32())}
                | {name: pa.array(column) for name, column in own.columns(a, b).items()})

    return run


def correlation_matrix(df: DataFrame, cols: Sequence[str] = FEATURES,
                       group: str | None = None) -> DataFrame:
    """Pearson r and pair count for every ordered pair of ``cols``.

    r is over the rows where both columns are present; it is NULL with fewer
    than two such rows or when either column is constant on them.  With
    ``group`` the matrix is computed per group value (column ``label``).
    """
    cols = list(cols)
    data = df.select(*([F.col(group).cast("string").alias(group)] if group else []),
                     *[F.col(c).cast("double").alias(c) for c in cols])
    keys = (["g"] if group else []) + ["a", "b"]
    schema = ("g string, " if group else "") + "a int, b int, " + _MOMENTS
    tasks = data.mapInArrow(_moments_fn(cols, group), schema)
    pair = Window.partitionBy(*keys)
    n_all = F.greatest(F.sum("n").over(pair), F.lit(1.0))
    off_a = F.col("ma") - F.sum(F.col("n") * F.col("ma")).over(pair) / n_all
    off_b = F.col("mb") - F.sum(F.col("n") * F.col("mb")).over(pair) / n_all
    tot = tasks.select("*", off_a.alias("off_a"), off_b.alias("off_b")).groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum(F.expr("caa + n * off_a * off_a")).alias("vaa"),
        F.sum(F.expr("cbb + n * off_b * off_b")).alias("vbb"),
        F.sum(F.expr("cab + n * off_a * off_b")).alias("vab"),
        ((F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))).alias("varies"))
    n = F.col("n")
    r = F.when((n >= 2) & F.col("varies") & (F.col("vaa") > 0) & (F.col("vbb") > 0),
               F.least(F.greatest(F.col("vab") / (F.sqrt("vaa") * F.sqrt("vbb")), F.lit(-1.0)),
                       F.lit(1.0)))
    name = F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("a") + 1)
    name_b = F.element_at(F.array(*[F.lit(c) for c in cols]), F.col("b") + 1)
    return tot.select(*([F.col("g").alias("label")] if group else []),
                      name.alias("feature_a"), name_b.alias("feature_b"),
                      n.cast("long").alias("n_pairs"), r.alias("r"))
